"""Reading and writing the raw (CSV) and processed (Parquet) zones.

CSV follows RFC 4180: a header row, fields with commas, quotes or line breaks are quoted and
inner quotes doubled.  Padding is kept as written on both sides, and an empty field reads as
NULL.  A write replaces the previous copy of the folder, so reruns are idempotent, and a failed one
leaves that copy as it was: partitions are replaced by Spark once all rows are written, and an
unpartitioned folder is computed into one of its own first.  Large tables don't need that second
write; they are published as new folders, see :func:`parklens.sources.catalog.publish_table`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parklens.session import checkpoint_root

# How landed CSV is written and read: quotes inside a field are doubled.
CSV_QUOTING = {"quote": '"', "escape": '"'}

# A line that is a record of its own: every quoted field is closed in it, and carriage returns only end it.
# Lines of nothing but blanks are left out, as readers differ on them.
_RECORD = (r'^(?![\x00-\x0C\x0E-\x20]+\r?\z)'
           r'(?:"(?:[^"\r]|"")*+"|[^",\r]*+)(?:,(?:"(?:[^"\r]|"")*+"|[^",\r]*+))*+\r?\z')


def _computed(df: DataFrame) -> DataFrame:
    """``df`` computed in full and read back from the checkpoint folder."""
    staged = f"{checkpoint_root(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(staged)
    return df.sparkSession.read.schema(df.schema).parquet(staged)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Land ``df`` as header CSV in ``path``, replacing the previous landing.

    With ``partition_by`` only the partitions present in ``df`` are replaced.
    """
    if partition_by:
        writer = df.write.mode("overwrite").partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    else:
        writer = _computed(df).write.mode("overwrite")
    (writer
       .options(header=True, **CSV_QUOTING)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read header CSV as the columns of ``schema``, found by their names in the header.

    The order of the columns and further ones don't matter; a missing one is an error, and so are
    files of one folder whose headers differ, unless one is blank.  A blank first header stands for the first column of
    ``schema``.  Files are split over tasks; only ``multi_line``, for fields with line breaks, reads
    each file as a whole.
    """
    reader = spark.read.options(header=True, multiLine=multi_line, mode="FAILFAST", **CSV_QUOTING)
    found = reader.csv(path)
    if not found.columns:
        return spark.createDataFrame([], schema)
    if "_c0" not in found.columns:  # the reader's name for a blank header, which no file repeats
        found = reader.option("enforceSchema", False).csv(path)
    if schema.fields[0].name not in found.columns:
        found = found.withColumnRenamed("_c0", schema.fields[0].name)
    return conform(found, schema)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType,
                    fmt: str = "csv") -> DataFrame:
    """Read a landed table as text with ``schema``: header CSV, or Parquet already holding text."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported input format {fmt!r}")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  dynamic_partitions: bool = False) -> None:
    """Write Snappy Parquet to ``path``, replacing it.

    With ``dynamic_partitions`` only the partitions present in ``df`` are replaced and all
    others are left untouched.  A partitioned write is rebalanced on its partition columns first,
    so each partition value is written by a few tasks (adaptive execution splits a value that
    holds a large share of the rows and merges small ones) instead of one file per task and value.
    """
    if not dynamic_partitions:
        df = _computed(df)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared names, order and types; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"declared columns missing from the data: {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def has_record_per_line(spark: SparkSession, file: str) -> bool:
    """Whether each line of a CSV file is a record of its own, so that tasks can share the file.

    Not so if a field holds a line break, or if only some lines end with a carriage return.
    """
    lines = spark.read.option("lineSep", "\n").text(file)
    returns = F.col("value").endswith("\r")
    found = lines.agg(F.every(F.col("value").rlike(_RECORD)), F.min(returns) == F.max(returns)).first()
    return all(found)


def list_files(spark: SparkSession, folder: str, larger_than: int = -1) -> list[str]:
    """Paths of all files below ``folder`` with more bytes than ``larger_than``, in order.

    Names starting with ``_`` or ``.`` are left out.  Only the listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return sorted(row.path for row in files.where(F.col("length") > larger_than).select("path").toLocalIterator())


def of_each_file(files: Sequence[str], describe: Callable[[str], Any]) -> list[Any]:
    """``describe(file)`` for every file, such as its header or schema, sixteen at a time."""
    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(describe, files))
