"""Grouped totals over text-typed count columns.

Totals use ``groupBy().agg()``, which Spark plans as a partial (map-side) aggregation followed
by one shuffle on the group keys, so a park holding a large share of the rows is reduced to one
row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parklens.functions.text import to_count

# Rows that a task takes at a time where nearly every row is a group of its own.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks share the rows of ``tables``, so that none holds more groups in larger tables.

    Grouping before the shuffle doesn't shrink rows that are nearly all different: it only gathers
    them in the memory of the scan.  Such rows are dealt by their keys to this many tasks first.
    """
    rows = sum(table.count() for table in tables)
    return max(rows // ROWS_PER_TASK + 1, tables[0].sparkSession.sparkContext.defaultParallelism)


def total_by(df: DataFrame, keys: Sequence[str | Column], value: str = "RecreationVisits",
             alias: str = "total", strict: bool = True) -> DataFrame:
    """Sum of ``value`` cast to BIGINT per group; NULLs skipped, an all-NULL group is NULL.

    Keys are compared as exact values and NULL keys form a group of their own.
    """
    return df.groupBy(*keys).agg(F.sum(to_count(value, strict)).alias(alias))
