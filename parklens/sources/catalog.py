"""Registering stored folders as catalog tables.

Tables are unmanaged (``LOCATION``): dropping one never deletes data.  A load publishes its result
at once: it writes a new folder and, when all of it is there, moves the table's location to it.
Running queries go on reading the folder that they began with, and a failed load changes nothing.
Older copies stay until the storage's retention removes them.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parklens.sources.files import list_files, of_each_file

# Folders of published copies are named by this prefix, the time in UTC and a random part.
COPY_PREFIX = "load-"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _quote_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bare(location: str) -> str:
    """A location without scheme, host and trailing slash, for comparing paths of one storage."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", location.rstrip("/"))


def _same_place(registered: str | None, path: str) -> bool:
    """Whether a catalog location is ``path``, which may leave out the default file system."""
    return registered is not None and _bare(registered) == _bare(path) and (
        path.startswith("/") or registered.split(":")[0] == path.split(":")[0] == "file"
        or registered.rstrip("/") == path.rstrip("/"))


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a registered table, if the catalog reports one."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row.col_name == "Location":
            return row.data_type
    return None


def _create(spark: SparkSession, name: str, schema: T.StructType | None, path: str,
            partition_by: Sequence[str]) -> None:
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"{_quote_column(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
    partitions = ""
    if partition_by:
        partitions = "PARTITIONED BY (" + ", ".join(_quote_column(c) for c in partition_by) + ")"
    spark.sql(f"CREATE TABLE {_quote(name)} {columns} USING parquet {partitions} LOCATION {_literal(path)}")
    if partition_by:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")


def register_table(spark: SparkSession, name: str, schema: T.StructType | None, path: str,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``name`` the table of the Parquet folder ``path``, and return it.

    With a ``schema`` the declared shape is applied on read (partition values stay text, so
    ``007`` is not read as 7); without one the schema is taken from the files.  Partitioned
    tables have their partitions recovered from the folder, so every partition is visible.  A table
    that is registered on another folder moves to ``path``, in one step if only the place changes.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    if not spark.catalog.tableExists(name):
        _create(spark, name, schema, path, partition_by)
    elif not _same_place(table_location(spark, name), path) or _shape(spark.table(name).schema) != _shape(schema):
        if partition_by or _shape(spark.table(name).schema) != _shape(schema):
            # The catalog keeps a place for every partition, so the new table is built beside the old one.
            following = f"{name}_{uuid.uuid4().hex}"
            _create(spark, following, schema, path, partition_by)
            spark.sql(f"DROP TABLE {_quote(name)}")
            spark.sql(f"ALTER TABLE {_quote(following)} RENAME TO {_quote(name)}")
        else:
            spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_literal(path)}")
    elif partition_by:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_table(df: DataFrame, name: str, folder: str, schema: T.StructType | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once, as a new copy inside ``folder``, and then make it the table ``name``."""
    spark = df.sparkSession
    copy = f"{folder.rstrip('/')}/{COPY_PREFIX}{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    writer = df.write.option("compression", "snappy")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.option("compression", "snappy").partitionBy(*partition_by)
    writer.parquet(copy)
    return register_table(spark, name, schema or df.schema, copy, partition_by)


def _below(root: str, path: str) -> list[str]:
    """The names of the folders and the file that lead from ``root`` to ``path``."""
    return _bare(path)[len(_bare(root)) + 1:].split("/")


def newest_copy(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest complete copy that :func:`publish_table` wrote into ``folder``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{COPY_PREFIX}*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return max((mark.getPath().getParent().toString() for mark in found or []), default=None)


def find_tables(spark: SparkSession, root: str) -> dict[str, tuple[str, list[str]]]:
    """Place and Parquet files of every table folder directly below ``root``, by the folder's name.

    Of a folder with published copies only the newest copy counts.
    """
    files = defaultdict(list)
    for path in list_files(spark, root):
        folder, *rest = _below(root, path)
        if rest and path.endswith(".parquet"):
            files[folder].append(path)
    places = {folder: newest_copy(spark, f"{root.rstrip('/')}/{folder}") or f"{root.rstrip('/')}/{folder}"
              for folder in sorted(files)}
    return {folder: (place, [path for path in files[folder] if _bare(path).startswith(f"{_bare(place)}/")])
            for folder, place in places.items()}


def _merge_schemas(spark: SparkSession, schemas: Iterable[T.StructType]) -> T.StructType:
    """All columns of ``schemas``, each in the widest of its types, by Spark's rules for unions."""
    empty = [spark.createDataFrame([], schema) for schema in dict.fromkeys(schemas)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), empty).schema


def register_folders(spark: SparkSession, database: str, root: str) -> dict[str, DataFrame]:
    """Register every folder of Parquet files below ``root`` as a table of ``database``.

    A table has the columns of all its files, in the wider type where files differ; rows of files
    without a column hold NULL there.  Run it again to take in new folders, files and columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    found = {}
    for folder, (place, files) in find_tables(spark, root).items():
        schema = _merge_schemas(spark, of_each_file(files, lambda file: spark.read.parquet(file).schema))
        partitions = [name.split("=")[0] for name in _below(place, files[0])[:-1]]
        schema = T.StructType([*schema.fields, *[T.StructField(name, T.StringType()) for name in partitions]])
        found[folder] = register_table(spark, f"{database}.{folder}", schema, place, partitions)
    return found
