"""Yearly totals that follow restated reports.

Each delivery of the monthly report holds whole years and replaces what earlier deliveries said about
them.  The stored totals keep, for every year, what its first and its last delivery said, so a new
delivery is taken in without the rows of earlier ones, in any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.plans.common import unit_month_totals
from parklens.sources.catalog import newest_copy, publish_table

TOTALS_TABLE = "park_visit_totals_by_delivery"
TOTALS_SCHEMA = "UnitCode string, Year int, total bigint, delivery int"


def _with_deliveries(totals: DataFrame) -> DataFrame:
    """``totals`` with the numbers of their year's first and last delivery."""
    span = totals.groupBy("Year").agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))
    return totals.join(span, "Year")


def restate(totals: DataFrame, rows: DataFrame, delivery: int) -> DataFrame:
    """``totals`` after a delivery of monthly rows; one that is taken in again replaces itself."""
    new = (unit_month_totals(rows).groupBy("UnitCode", "Year").agg(F.sum("TotalVisits").alias("total"))
                                  .withColumn("delivery", F.lit(delivery)))
    known = totals.where(F.col("delivery") != delivery).unionByName(new)
    return (_with_deliveries(known).where("delivery IN (first, last)")
                                   .select("UnitCode", "Year", "total", "delivery"))


def revisions(totals: DataFrame) -> DataFrame:
    """Each park's total of each year as last delivered, and how far that is from the first delivery."""
    said = {name: F.max(F.when(F.col("delivery") == F.col(name), F.struct("total"))) for name in ("first", "last")}
    return (_with_deliveries(totals).groupBy("UnitCode", "Year")
            .agg(*[value.alias(f"_{name}") for name, value in said.items()], F.max("last").alias("delivery"))
            .where("_last IS NOT NULL")
            .select("UnitCode", "Year", F.col("_last.total").alias("total_visits"),
                    F.col("_first.total").alias("first_total"),
                    (F.col("_last.total") - F.col("_first.total")).alias("revision"), "delivery"))


def read_totals(spark: SparkSession, storage: str) -> DataFrame:
    """The stored totals, empty before the first delivery."""
    copy = newest_copy(spark, f"{storage.rstrip('/')}/processed/{TOTALS_TABLE}")
    return spark.read.schema(TOTALS_SCHEMA).parquet(copy) if copy else spark.createDataFrame([], TOTALS_SCHEMA)


def take_in_delivery(spark: SparkSession, rows: DataFrame, delivery: int, storage: str) -> DataFrame:
    """Update the stored totals by one delivery and return the revisions.

    If the delivery fails, for example at a count that is no integer, the stored totals stay.
    """
    updated = restate(read_totals(spark, storage), rows, delivery)
    return revisions(publish_table(updated, TOTALS_TABLE, f"{storage.rstrip('/')}/processed/{TOTALS_TABLE}"))
