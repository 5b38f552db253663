"""Ingest jobs: landed text tables into the processed Parquet zone and the catalog.

Each job reads its input with an all-STRING schema and publishes it: Snappy Parquet is written once,
as a new copy in the dataset's folder under ``<storage>/processed``, and the catalog table moves to
it when it is complete.  Reruns never append, and a failed load leaves the table as it was.  Values
are never trimmed or re-cased, except by the typed revenue job, whose purpose is to clean them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parklens.plans.economics import SQL_CLEAN_REVENUE, clean_revenue
from parklens.session import storage_root
from parklens.sources import tables
from parklens.sources.catalog import publish_table, register_table
from parklens.sources.files import conform, write_parquet
from parklens.sources.tables import (ACTIVITIES, PARK_CODES, REVENUE, REVENUE_RAW,
                                     REVENUE_TYPED_SCHEMA, VISITS_BY_MONTH, VISITS_BY_YEAR, Dataset)

BACKFILL_TABLE = "park_visits_by_month_by_year"
BACKFILL_FOLDER = "nationalparkvisitsbymonthbyyear"


def processed_path(storage: str, dataset: Dataset) -> str:
    return f"{storage.rstrip('/')}/processed/{dataset.folder}"


def ingest(spark: SparkSession, source: DataFrame, dataset: Dataset, storage: str) -> DataFrame:
    """Publish ``source`` as the dataset's table and return the stored table.

    Partitioned datasets are written one folder per partition value; a NULL value goes to the
    default partition.
    """
    stored = publish_table(source.select(*dataset.columns), dataset.table, processed_path(storage, dataset),
                           dataset.schema, dataset.partition_by)
    return stored.select(*dataset.columns)


def ingest_revenue_typed(spark: SparkSession, source: DataFrame, storage: str) -> DataFrame:
    """Clean the economic report, conform it to the declared table and publish it."""
    typed = conform(clean_revenue(source), REVENUE_TYPED_SCHEMA)
    return publish_table(typed, REVENUE.table, processed_path(storage, REVENUE),
                         REVENUE_TYPED_SCHEMA).select(*REVENUE.columns)


def backfill_monthly_by_year(spark: SparkSession, source: DataFrame, storage: str) -> DataFrame:
    """Rewrite the monthly visits table partitioned by Year, replacing only the input's years.

    Dynamic partition overwrite replaces exactly the Year partitions present in ``source`` and
    leaves every other year as it was; a NULL Year is a partition of its own.
    """
    target = f"{storage.rstrip('/')}/processed/{BACKFILL_FOLDER}"
    write_parquet(source.select(*VISITS_BY_MONTH.columns), target, ["Year"], dynamic_partitions=True)
    stored = register_table(spark, BACKFILL_TABLE, VISITS_BY_MONTH.schema, target, ["Year"])
    return stored.select(*VISITS_BY_MONTH.columns)


# Jobs over the tables stored under a root folder; outputs go to the session's storage root.

def run_ingest_visits_by_year(spark: SparkSession, root: str) -> DataFrame:
    source = spark.read.schema(VISITS_BY_YEAR.schema).parquet(f"{root}/visits_yearly.parquet")
    return ingest(spark, source, VISITS_BY_YEAR, storage_root(spark))


def run_ingest_visits_by_month(spark: SparkSession, root: str) -> DataFrame:
    source = spark.read.schema(VISITS_BY_MONTH.schema).parquet(f"{root}/visits_monthly.parquet")
    return ingest(spark, source, VISITS_BY_MONTH, storage_root(spark))


def run_ingest_activities(spark: SparkSession, root: str) -> DataFrame:
    source = spark.read.schema(ACTIVITIES.schema).parquet(f"{root}/park_activities.parquet")
    return ingest(spark, source, ACTIVITIES, storage_root(spark))


def run_ingest_park_codes(spark: SparkSession, root: str) -> DataFrame:
    source = spark.read.schema(PARK_CODES.schema).parquet(f"{root}/park_units.parquet")
    return ingest(spark, source, PARK_CODES, storage_root(spark))


def run_ingest_revenue_raw(spark: SparkSession, root: str) -> DataFrame:
    source = spark.read.schema(REVENUE_RAW.schema).parquet(f"{root}/revenue_raw.parquet")
    return ingest(spark, source, REVENUE_RAW, storage_root(spark))


def run_ingest_revenue_typed(spark: SparkSession, root: str) -> DataFrame:
    return ingest_revenue_typed(spark, tables.revenue_raw(spark, root), storage_root(spark))


def run_backfill_monthly_by_year(spark: SparkSession, root: str) -> DataFrame:
    return backfill_monthly_by_year(spark, tables.visits_monthly(spark, root), storage_root(spark))


# Reference SQL (DuckDB): loads keep every row and value; the typed load applies the cleaning
# rules of the economic report.

INGEST_REVENUE_TYPED_SQL = SQL_CLEAN_REVENUE

INGEST_VISITS_BY_YEAR_SQL = "SELECT ParkName, Region, State, Year, RecreationVisits FROM visits_yearly"
INGEST_VISITS_BY_MONTH_SQL = ("SELECT ParkName, UnitCode, ParkType, Region, State, Year, Month, "
                              "RecreationVisits FROM visits_monthly")
BACKFILL_MONTHLY_BY_YEAR_SQL = INGEST_VISITS_BY_MONTH_SQL
INGEST_ACTIVITIES_SQL = ("SELECT park_states, park_parkCode, park_designation, park_fullName, park_url, "
                         "park_name, id, name FROM park_activities")
INGEST_PARK_CODES_SQL = "SELECT row_index, park_id, full_name, park_code, states FROM park_units"
INGEST_REVENUE_RAW_SQL = ("SELECT report_year, visitation, visitor_spending, jobs_supported, local_jobs, "
                          "total_output FROM revenue_raw")
