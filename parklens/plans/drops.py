"""Monthly report files as they are dropped into a landing folder, with differing columns.

Offices send their reports with the columns in any order and with columns of their own.  Each file's
values are found by its own header; a file that lacks a needed column is set aside and reported,
and the others are loaded.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parklens.functions.text import empty_as_null
from parklens.plans.ingest import ingest
from parklens.sources.files import CSV_QUOTING, has_record_per_line, list_files, of_each_file
from parklens.sources.tables import VISITS_BY_MONTH, text_schema

# Reports of more bytes are read by several tasks where their lines allow it.
WHOLE_BYTES = 128 * 1024 * 1024


def read_drops(spark: SparkSession, folder: str, columns: list[str]) -> tuple[DataFrame, dict[str, list[str]]]:
    """``columns`` of all header CSV files below ``folder`` as text, and the files set aside.

    Returns the rows and, for each file without some of the columns, the names that it lacks; a
    name that a header repeats is taken as lacking.  Files without any text are passed over.  Text is kept as written, line breaks included;
    empty text is NULL.  Files with the same header are read in one scan.  A file is read by one task,
    or by several if it is larger than ``WHOLE_BYTES`` and none of its fields holds a line break.
    A row whose number of fields differs from its header's is an error.
    """
    reader = spark.read.options(header=True, multiLine=True, **CSV_QUOTING)
    files = list_files(spark, folder)
    headers = {file: tuple(name.removeprefix("\ufeff") for name in header)
               for file, header in zip(files, of_each_file(files, lambda file: reader.csv(file).columns))}
    lacking = {file: [name for name in columns if name not in header] for file, header in headers.items()}
    set_aside = {file: names for file, names in lacking.items() if names}
    usable = [file for file in files if file not in set_aside]
    large = [file for file in list_files(spark, folder, WHOLE_BYTES) if file in usable]
    shared = dict(zip(large, of_each_file(large, lambda file: has_record_per_line(spark, file))))
    scans = defaultdict(list)
    for file in usable:
        scans[headers[file], shared.get(file, False)].append(file)
    rows = [spark.read.schema(text_schema(list(header)))
                 .options(header=True, multiLine=not split, columnPruning=False, mode="FAILFAST", **CSV_QUOTING)
                 .csv(found)
                 .select(*[empty_as_null(f"`{name}`").alias(name) for name in columns])
            for (header, split), found in scans.items()]
    return reduce(DataFrame.union, rows, spark.createDataFrame([], text_schema(columns))), set_aside


def load_report_drops(spark: SparkSession, folder: str, storage: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Load the report files below ``folder`` as the monthly visits table.

    Returns the stored table and the files set aside with the columns they lack.  The order of files
    and columns doesn't matter.  If reading any other file fails, or every file is set aside, the
    table keeps its previous rows.
    """
    rows, set_aside = read_drops(spark, folder, VISITS_BY_MONTH.columns)
    if set_aside and len(set_aside) == len(list_files(spark, folder)):
        raise ValueError(f"no usable report below {folder}: {set_aside}")
    return ingest(spark, rows, VISITS_BY_MONTH, storage), set_aside
