"""Structured Streaming jobs over the activity feed's page deliveries.

* ``land_feed_pages``           -- append every response exactly once to a raw table.
* ``activity_feed_latest``      -- upsert which parks offer each activity; late pages of an
                                   older fetch never overwrite a newer one.
* ``activity_parks_per_fetch``  -- parks and pages per fetch and activity, updated when late
                                   pages arrive.

Each job reads a folder of Parquet delivery files as a stream, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point.  A maintained table holds what
each batch brought, in a folder named by the batch: one that is run again after a crash replaces its
own folder, and readers pick the newest rows.
"""

from __future__ import annotations

import argparse
import hashlib
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from parklens.plans.feed import SQL_FEED_ELEMENTS, SQL_FEED_ENTRIES
from parklens.session import build_session, storage_root, stream_checkpoint_root
from parklens.sources.feed import elements
from parklens.sources.rest import follow_endpoint
from parklens.sources.tables import FEED_PAGE_SCHEMA

LATEST_COLUMNS = ["id", "name", "park_parkCode", "park_fullName", "park_states",
                  "park_designation", "park_url", "park_name", "fetched_at"]
# Park entry field -> column of the current table, in the table's order.
_ENTRY_SOURCES = [("parkCode", "park_parkCode"), ("fullName", "park_fullName"), ("states", "park_states"),
                  ("designation", "park_designation"), ("url", "park_url"), ("name", "park_name")]
_ENTRY_FIELDS = ["name", "park_fullName", "park_states", "park_designation", "park_url",
                 "park_name", "fetched_at"]


def page_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed deliveries as a stream: Parquet files appearing in ``folder`` (optionally only
    those matching ``file_glob``), in the order they arrive."""
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def land_feed_pages(pages: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append each delivered response once to the Parquet table at ``target``.

    A redelivery is the same row again.  The de-duplication state keeps every ``response_id`` seen
    (one key per response), so no delivery is ever dropped, whatever order files are picked up in
    after a restart.  The file sink commits each batch atomically.
    """
    deduped = pages.dropDuplicates(["response_id"])
    writer = deduped.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def _latest_rows(batch: DataFrame) -> DataFrame:
    """Park entries of a batch's usable pages; an element without parks gives one marker row.

    The marker records that an activity was listed in a fetch even when its parks array is
    empty, so such a listing still supersedes older fetches.  Bodies are parsed once.
    """
    listed = elements(batch).select(
        "fetched_at", F.col("_el.id").alias("_id"), F.col("_el.name").alias("_name"),
        F.explode_outer("_el.parks").alias("_p"))
    return listed.select(
        F.nullif(F.col("_id"), F.lit("")).alias("id"),
        F.nullif(F.col("_name"), F.lit("")).alias("name"),
        *[F.nullif(F.col(f"_p.{src}"), F.lit("")).alias(dst) for src, dst in _ENTRY_SOURCES],
        "fetched_at", F.col("_p").isNull().alias("is_marker"))


def keep_current_fetch(rows: DataFrame) -> DataFrame:
    """Rows of each activity's newest fetch, one per ``(id, park_parkCode, is_marker)``."""
    newest = F.max("fetched_at").over(Window.partitionBy("id"))
    current = rows.withColumn("_newest", newest).where(F.col("fetched_at") == F.col("_newest"))
    picked = (current.groupBy("id", "park_parkCode", "is_marker")
                     .agg(F.min(F.struct(*_ENTRY_FIELDS)).alias("_v")))
    return picked.select("id", "park_parkCode", "is_marker", *[F.col(f"_v.{c}").alias(c) for c in _ENTRY_FIELDS])


def _keep_batches(pages: DataFrame, rows_of: Callable[[DataFrame], DataFrame], target: str) -> DataStreamWriter:
    """Write what each batch of ``pages`` brings to a folder of its own below ``target``."""
    def keep(batch: DataFrame, number: int) -> None:
        rows_of(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={number}")

    return pages.writeStream.foreachBatch(keep)


def activity_feed_latest(pages: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep at ``target`` what is needed for the parks listed in each activity's newest fetch.

    A batch adds the rows of the newest fetches among its own pages, so its cost does not grow with
    the table.  The result does not depend on the order in which pages arrive.
    """
    writer = _keep_batches(pages, lambda batch: keep_current_fetch(_latest_rows(batch)), target)
    return _start(writer, checkpoint, available_now, processing_time)


def read_feed_latest(spark: SparkSession, target: str) -> DataFrame:
    """The current activity-park table kept by :func:`activity_feed_latest`.

    Rows of an activity's newest fetch win, parks absent from it are gone, and pages of an older
    fetch change nothing.
    """
    stored = keep_current_fetch(spark.read.parquet(target).drop("batch"))
    return stored.where(~F.col("is_marker")).select(*LATEST_COLUMNS)


def parks_per_fetch_counts(pages: DataFrame) -> DataFrame:
    """Streaming counts of distinct parks and pages per fetch and activity id.

    Members ``(fetched_at, id, kind, value)`` are de-duplicated in the state store and then
    counted, so a redelivered or late page only adds what is new.  No page is ever dropped: the
    state keeps every member.
    """
    listed = elements(pages)
    parks = (listed.select("fetched_at", F.nullif(F.col("_el.id"), F.lit("")).alias("id"),
                           F.explode("_el.parks").alias("_p"))
                   .select("fetched_at", "id", F.lit("park").alias("kind"),
                           F.nullif(F.col("_p.parkCode"), F.lit("")).alias("value"))
                   .where(F.col("value").isNotNull()))
    page_members = listed.select("fetched_at", F.nullif(F.col("_el.id"), F.lit("")).alias("id"),
                                 F.lit("page").alias("kind"),
                                 F.col("response_id").cast("string").alias("value"))
    members = parks.unionByName(page_members)
    return (members.dropDuplicates(["fetched_at", "id", "kind", "value"])
                   .groupBy("fetched_at", "id")
                   .agg(F.count_if(F.col("kind") == "park").alias("parks"),
                        F.count_if(F.col("kind") == "page").alias("pages")))


def activity_parks_per_fetch(pages: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Maintain at ``target`` the parks and pages per fetch and activity.

    Each batch adds the new counts of the groups that it changed.
    """
    counts = parks_per_fetch_counts(pages)
    writer = _keep_batches(counts, lambda changed: changed, target).outputMode("update")
    return _start(writer, checkpoint, available_now, processing_time)


def read_parks_per_fetch(spark: SparkSession, target: str) -> DataFrame:
    """The latest counts of every fetch and activity."""
    return (spark.read.parquet(target).groupBy("fetched_at", "id")
                 .agg(F.max_by(F.struct("parks", "pages"), "batch").alias("_latest"))
                 .select("fetched_at", "id", "_latest.*"))


# Jobs over the delivery table stored under a root folder, run until caught up.

# Version of the on-disk layout of stream outputs and checkpoints; a new layout starts afresh
# instead of resuming state written by an older one.
STREAM_LAYOUT = 4


def _tag(*parts: str) -> str:
    return hashlib.sha1("|".join([*parts, str(STREAM_LAYOUT)]).encode("utf-8")).hexdigest()[:12]


def _found(spark: SparkSession, pattern: str) -> int:
    """How many files or folders match ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return len(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or [])


def _locations(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    """Output and checkpoint folders of a job reading the deliveries under ``root``.

    The checkpoint folder is named after the output folder too: a checkpoint records progress
    into one output, so a different output (another storage root) never resumes it.  If the output
    is gone, its progress is worthless: the job begins again with a new, numbered checkpoint.
    """
    target = f"{storage_root(spark)}/streams/{job}-{_tag(root.rstrip('/'))}"
    progress = f"{stream_checkpoint_root(spark)}/{job}-{_tag(root.rstrip('/'), target)}"
    begun = _found(spark, f"{progress}/*")
    return target, f"{progress}/{max(begun - 1, 0) if _found(spark, target) else begun}"


def _stored_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored delivery table as a stream, whether it is one file or a folder of files.

    A stream takes a plain path for a folder; a pattern may also stand for a file.
    """
    return page_stream(spark, f"{root.rstrip('/')}/activity_pages[.]parquet")


def run_land_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _locations(spark, "land_feed_pages", root)
    land_feed_pages(_stored_pages(spark, root), target, checkpoint).awaitTermination()
    return spark.read.schema(FEED_PAGE_SCHEMA).parquet(target)


def run_activity_feed_latest(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _locations(spark, "activity_feed_latest", root)
    activity_feed_latest(_stored_pages(spark, root), target, checkpoint).awaitTermination()
    return read_feed_latest(spark, target)


def run_activity_parks_per_fetch(spark: SparkSession, root: str) -> DataFrame:
    target, checkpoint = _locations(spark, "activity_parks_per_fetch", root)
    activity_parks_per_fetch(_stored_pages(spark, root), target, checkpoint).awaitTermination()
    return read_parks_per_fetch(spark, target)


# Reference SQL (DuckDB) for the final tables once the whole delivery table has streamed.

LAND_FEED_PAGES_SQL = """
SELECT DISTINCT ON (response_id) response_id, fetched_at, received_at, page, http_status, body
FROM activity_pages
"""

ACTIVITY_FEED_LATEST_SQL = "WITH " + SQL_FEED_ENTRIES + """,
cur AS (SELECT NULLIF(el.id, '') AS id, MAX(fetched_at) AS f FROM e GROUP BY 1)
SELECT DISTINCT r.id, r.name, r.park_parkCode, r.park_fullName, r.park_states, r.park_designation,
       r.park_url, r.park_name, r.fetched_at
FROM r JOIN cur ON r.id IS NOT DISTINCT FROM cur.id AND r.fetched_at = cur.f
"""

ACTIVITY_PARKS_PER_FETCH_SQL = "WITH " + SQL_FEED_ELEMENTS + """,
ids AS (SELECT fetched_at, NULLIF(el.id, '') AS id, response_id FROM e),
pk AS (SELECT fetched_at, NULLIF(el.id, '') AS id, unnest(el.parks) AS p FROM e),
c AS (SELECT fetched_at, id, COUNT(DISTINCT NULLIF(p.parkCode, '')) AS parks FROM pk GROUP BY 1, 2),
g AS (SELECT fetched_at, id, COUNT(DISTINCT response_id) AS pages FROM ids GROUP BY 1, 2)
SELECT g.fetched_at, g.id, COALESCE(c.parks, 0) AS parks, g.pages
FROM g LEFT JOIN c ON g.fetched_at = c.fetched_at AND g.id IS NOT DISTINCT FROM c.id
"""


# Command line.

def main(argv: list[str] | None = None) -> int:
    """Run one feed stream: until caught up (default) or continuously with ``--every``."""
    parser = argparse.ArgumentParser(description="parklens feed streams")
    parser.add_argument("job", choices=["land_feed_pages", "activity_feed_latest", "activity_parks_per_fetch"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder receiving feed delivery files (Parquet)")
    source.add_argument("--url", help="address of a growing endpoint, with {start} and {limit} for the records to send")
    parser.add_argument("--key-variable", help="environment variable that holds the endpoint's API key")
    parser.add_argument("--glob", default=None, help="only read files whose name matches this pattern")
    parser.add_argument("--target", required=True, help="folder of the maintained table")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--every", default=None,
                        help="trigger interval such as '1 minute'; without it, stop when caught up")
    args = parser.parse_args(argv)

    spark = build_session("parklens-" + args.job)
    if args.url:
        headers = {"X-Api-Key": os.environ[args.key_variable]} if args.key_variable else None
        pages = follow_endpoint(spark, args.url, headers=headers)
    else:
        pages = page_stream(spark, args.source, args.glob)
    timing = {"available_now": args.every is None, "processing_time": args.every}
    if args.job == "land_feed_pages":
        query = land_feed_pages(pages, args.target, args.checkpoint, **timing)
    elif args.job == "activity_feed_latest":
        query = activity_feed_latest(pages, args.target, args.checkpoint, **timing)
    else:
        query = activity_parks_per_fetch(pages, args.target, args.checkpoint, **timing)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
