"""The park directory over time: how each park was named and designated when.

The directory endpoint shows only today's parks.  Its weekly crawls are kept as a history of
versions, each valid from the first crawl that shows it to the first complete crawl that doesn't.
The history is stored as changes: for every record the crawls at which its state became another one,
being absent included.  A crawl can therefore be taken in at any time, also between earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parklens.functions.text import empty_as_null, int_or_null, month_number
from parklens.plans.crawls import crawls, listed_records
from parklens.session import working_folder
from parklens.sources import tables
from parklens.sources.catalog import newest_copy, publish_table

HISTORY_TABLE = "park_directory_changes"
# Fields of a directory record that make up its state, and their columns.
STATE = {"fullName": "full_name", "parkCode": "park_code", "states": "states", "designation": "designation"}
CHANGES_SCHEMA = ("section bigint, park_id string, since timestamp, "
                  "state struct<full_name: string, park_code: string, states: string, designation: string>, "
                  "is_crawl boolean")
RECORD = ["section", "park_id"]


def take_in_crawls(changes: DataFrame, crawled: DataFrame, listed: DataFrame) -> DataFrame:
    """``changes`` after further complete crawls, whenever these took place.

    ``crawled`` has the crawls' ``section`` and ``fetched_at``, ``listed`` the records they show.  In
    ``changes`` a row says that a record has ``state`` since that crawl (NULL: is absent); rows with
    ``is_crawl`` list the crawls taken in so far.  One that was taken in before changes nothing.

    Between crawls a record keeps the state of the earlier one.  So a new crawl can only add changes
    at its own time and at the next known crawl, where the state stays what it was; only these times
    are looked at.
    """
    known = changes.where("is_crawl").select("section", F.col("since").alias("at"), F.lit(False).alias("is_new"))
    seen = crawled.select("section", F.col("fetched_at").alias("at"), F.lit(True).alias("is_new"))
    times = (known.union(seen).groupBy("section", "at").agg(F.min("is_new").alias("is_new"))
                  .withColumn("follows_new", F.lag("is_new", 1, False).over(
                      Window.partitionBy("section").orderBy("at"))))
    looked_at = times.where("is_new OR follows_new").select("section", "at", "is_new")

    nothing = F.lit(None).cast(changes.schema["state"].dataType)
    before = changes.where("NOT is_crawl").select(
        *RECORD, F.col("since").alias("at"), F.struct("state").alias("stored"), nothing.alias("shown"), F.lit(False).alias("is_new"))
    shown = listed.select(
        "section", F.col("id").alias("park_id"), F.col("fetched_at").alias("at"),
        F.struct(*[empty_as_null(source).alias(name) for source, name in STATE.items()]).alias("shown"))
    records = before.select(*RECORD).union(shown.select(*RECORD)).distinct()
    stored_type = "struct<state: " + changes.schema["state"].dataType.simpleString() + ">"
    points = (before
              .unionByName(shown.select(*RECORD, "at", F.lit(None).cast(stored_type).alias("stored"), "shown",
                                        F.lit(False).alias("is_new")))
              .unionByName(records.join(looked_at, "section").select(
                  *RECORD, "at", F.lit(None).cast(stored_type).alias("stored"), nothing.alias("shown"), "is_new"))
              .groupBy(*RECORD, "at")
              .agg(F.max("stored").alias("stored"), F.max("shown").alias("shown"), F.max("is_new").alias("is_new")))

    history = Window.partitionBy(*RECORD).orderBy("at")
    earlier = F.last("stored", ignorenulls=True).over(history)
    states = points.withColumn("state", F.when(F.col("is_new"), F.col("shown")).otherwise(earlier.state))
    changed = (states.withColumn("previous", F.lag("state").over(history))
                     .where(~F.col("state").eqNullSafe(F.col("previous")))
                     .select(*RECORD, F.col("at").alias("since"), "state", F.lit(False).alias("is_crawl")))
    return changed.unionByName(times.select("section", F.lit(None).cast("string").alias("park_id"),
                                            F.col("at").alias("since"), nothing.alias("state"),
                                            F.lit(True).alias("is_crawl")))


def versions(changes: DataFrame) -> DataFrame:
    """The versions of each record with ``valid_from`` and ``valid_to``, NULL for those still valid."""
    until = F.lead("since").over(Window.partitionBy(*RECORD).orderBy("since"))
    return (changes.where("NOT is_crawl").withColumn("valid_to", until).where("state IS NOT NULL")
                   .select(*RECORD, "state.*", F.col("since").alias("valid_from"), "valid_to"))


def park_directory_history(spark: SparkSession, responses: DataFrame, storage: str) -> DataFrame:
    """Take the complete directory crawls among ``responses`` into the stored history; return its versions.

    Responses may hold crawls that the history knows already, late ones, and crawls that were
    incomplete before.
    """
    folder = f"{storage.rstrip('/')}/processed/{HISTORY_TABLE}"
    copy = newest_copy(spark, folder)
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(copy) if copy else spark.createDataFrame([], CHANGES_SCHEMA)
    found = crawls(responses.where(F.col("endpoint") == "parks")).where("complete")
    updated = take_in_crawls(changes, found, listed_records(responses, found, "parks"))
    return versions(publish_table(updated, HISTORY_TABLE, folder))


def _month_index(moment: Column) -> Column:
    """Months since year 0 of the first month that begins at ``moment`` or later."""
    month = F.year(moment) * 12 + F.month(moment) - 1
    return month + F.when(F.date_trunc("month", moment) < moment, 1).otherwise(0)


def visits_as_of_month(monthly: DataFrame, versions: DataFrame) -> DataFrame:
    """Every monthly visit row with the park's name and designation on the first day of its month.

    A row meets each version with its code, whatever the case, that is valid on that day; without any,
    or without a readable month, it stays once with NULLs.  The versions, a few per park, are sent to
    every task, so that the visit rows stay where they are.
    """
    month = int_or_null("Year").cast("bigint") * 12 + month_number("Month") - 1
    rows = monthly.withColumn("_code", F.lower("UnitCode")).withColumn("_month", month)
    dated = versions.where(F.col("park_code").isNotNull()).select(
        F.lower("park_code").alias("_code"), "park_id", "full_name", "designation",
        F.col("valid_from").cast("date").alias("valid_from"),
        _month_index(F.col("valid_from").cast("timestamp")).alias("_from"),
        _month_index(F.col("valid_to").cast("timestamp")).alias("_to"))
    is_valid = (rows["_code"] == dated["_code"]) & F.expr("_from <= _month AND (_to IS NULL OR _month < _to)")
    return (rows.join(F.broadcast(dated), is_valid, "left")
                .select(*monthly.columns, "park_id", "full_name", "designation", "valid_from"))


# Jobs over the tables stored under a root folder.

def run_park_directory_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of the stored crawls alone, kept in a folder of this run."""
    return park_directory_history(spark, tables.load(spark, root, "endpoint_pages"), working_folder(spark))
