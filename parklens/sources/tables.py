"""Datasets the pipeline reads and writes: names, text schemas and how to load them.

Landed report files carry every column as text, so each dataset has an all-STRING schema that
is applied on read; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VISITS_YEARLY_COLUMNS = ["ParkName", "Region", "State", "Year", "RecreationVisits"]
VISITS_MONTHLY_COLUMNS = ["ParkName", "UnitCode", "ParkType", "Region", "State", "Year",
                          "Month", "RecreationVisits"]
ACTIVITY_COLUMNS = ["park_states", "park_parkCode", "park_designation", "park_fullName",
                    "park_url", "park_name", "id", "name"]
PARK_UNIT_COLUMNS = ["row_index", "park_id", "full_name", "park_code", "states"]
REVENUE_RAW_COLUMNS = ["report_year", "visitation", "visitor_spending", "jobs_supported",
                       "local_jobs", "total_output"]

# Declared shape of the typed economic table.
REVENUE_TYPED_SCHEMA = T.StructType([
    T.StructField("Year", T.IntegerType()),
    T.StructField("Visitation", T.IntegerType()),
    T.StructField("Visitor_Spending", T.DoubleType()),
    T.StructField("Jobs_Supported", T.IntegerType()),
    T.StructField("Local_Jobs", T.IntegerType()),
    T.StructField("Total_Output", T.DoubleType()),
])

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def text_schema(columns: list[str]) -> T.StructType:
    """All-STRING schema with the given column names, in order."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


@dataclass(frozen=True)
class Dataset:
    """A dataset of the pipeline: its table name, processed folder and text columns."""

    table: str
    folder: str
    columns: list[str]
    partition_by: list[str] = field(default_factory=list)

    @property
    def schema(self) -> T.StructType:
        return text_schema(self.columns)


VISITS_BY_YEAR = Dataset("park_visits_by_year", "nationalparkvisitsbyyear", VISITS_YEARLY_COLUMNS)
VISITS_BY_MONTH = Dataset("park_visits_by_month", "nationalparkvisitsbymonth", VISITS_MONTHLY_COLUMNS)
ACTIVITIES = Dataset("parks_activity_data", "nationalparkactivities", ACTIVITY_COLUMNS, ["id"])
PARK_CODES = Dataset("park_codes", "nationalparkcode", PARK_UNIT_COLUMNS)
REVENUE_RAW = Dataset("parks_revenue_raw", "nationalparkrevenueraw", REVENUE_RAW_COLUMNS)
REVENUE = Dataset("parks_revenue_data", "nationalparkrevenue",
                  [f.name for f in REVENUE_TYPED_SCHEMA.fields])


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def visits_yearly(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "visits_yearly").select(*VISITS_YEARLY_COLUMNS)


def visits_monthly(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "visits_monthly").select(*VISITS_MONTHLY_COLUMNS)


def park_activities(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "park_activities").select(*ACTIVITY_COLUMNS)


def park_units(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "park_units").select(*PARK_UNIT_COLUMNS)


def revenue_raw(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "revenue_raw").select(*REVENUE_RAW_COLUMNS)


def activity_pages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "activity_pages").select(*FEED_PAGE_SCHEMA.names)
