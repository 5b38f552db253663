"""Intermediate tables in the folder that driver and executors share, and joins that spare long rows."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parklens.session import checkpoint_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a Parquet table in the checkpoint folder and read them back.

    Like a checkpoint this cuts the lineage and survives lost executors; besides, the planner knows
    the table's size, and joins can choose to broadcast it.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Bits of a key filter for each key, and most bits in all (1 MB).  With more keys the filter lets more
# rows through to the join, which stays exact.
FILTER_BITS, MOST_FILTER_BITS = 32, 1 << 23


def may_be_among(keys: DataFrame, value: Column) -> Column:
    """Condition on a BIGINT hash that holds for every value in the only column of ``keys``, and for few others.

    The driver gets one bit for each hash bucket, a bounded number however many keys there are.
    """
    wanted = FILTER_BITS * keys.count()
    bits = min(MOST_FILTER_BITS, max(64, 1 << (wanted - 1).bit_length()))

    def bucket(hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(bits))

    key = F.col(keys.columns[0])
    filled = dict(keys.groupBy(F.floor(bucket(key) / 64).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bucket(key) % 64).cast("int")))).collect())
    # One text that the planner turns into an array, not a literal for each number.
    table = F.from_json(F.lit(json.dumps([filled.get(i, 0) for i in range(bits // 64)])), "array<bigint>")
    return F.getbit(F.get(table, F.floor(bucket(value) / 64).cast("int")), (bucket(value) % 64).cast("int")) == 1


def split_by_keys(rows: DataFrame, keys: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``value`` is surely not in ``keys``, and those that a join has to decide about.

    Where few rows are concerned, the others need not be shuffled.
    """
    among = F.coalesce(may_be_among(keys, value), F.lit(False))
    return rows.where(~among), rows.where(among)
