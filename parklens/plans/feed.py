"""Batch plans over the paged activity feed: the flat extract, page parsing, quarantine of
unusable pages, arrival lateness and the change log between fetches.

A fetch is all pages sharing one ``fetched_at``.  Only usable pages (HTTP 200, a ``data``
array in the body) carry rows, and a redelivered page (same ``response_id``) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parklens.functions.text import empty_as_null
from parklens.session import checkpoint_root, storage_root
from parklens.sources import tables
from parklens.sources.feed import elements, entry_rows, is_usable, usable_pages, with_document
from parklens.sources.files import read_csv, write_csv, write_parquet
from parklens.sources.rest import fetch_endpoint
from parklens.sources.tables import ACTIVITIES, ACTIVITY_COLUMNS

EXTRACT_FOLDER = "parks_data"
QUARANTINE_FOLDER = "feed_quarantine"
LATE_AFTER_SECONDS = 7200


def _path(storage: str, *parts: str) -> str:
    return "/".join([storage.rstrip("/"), *parts])


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Pages of the most recent fetch (greatest ``fetched_at``)."""
    return pages.where(F.col("fetched_at") == pages.agg(F.max("fetched_at")).scalar())


def flatten_activities(pages: DataFrame) -> DataFrame:
    """Flat activity-park rows of usable pages, in the extract's column order."""
    return entry_rows(pages).select(*ACTIVITY_COLUMNS)


def quarantine(pages: DataFrame) -> DataFrame:
    """Unusable pages, each ``response_id`` once, with the reason and the body.

    The reason is the HTTP status when it is not 200, else ``invalid_body``.
    """
    parsed = with_document(pages).where(~is_usable()).dropDuplicates(["response_id"])
    reason = (F.when(F.col("http_status") != 200, F.col("http_status").cast("string"))
               .otherwise(F.lit("invalid_body")))
    return parsed.select("response_id", "fetched_at", "page", "http_status", reason.alias("reason"), "body")


def extract_activities(spark: SparkSession, pages: DataFrame, storage: str) -> DataFrame:
    """Land the latest fetch as flat activity-park rows in header CSV; return the landing.

    Unusable pages of that fetch are written with their bodies to the quarantine folder of
    the raw zone, so the extract goes on without them and they can be inspected later.
    """
    current = latest_fetch(pages)
    write_csv(flatten_activities(current), _path(storage, "raw", EXTRACT_FOLDER))
    write_parquet(quarantine(current), _path(storage, "raw", "extract_quarantine"))
    return read_extract(spark, storage)


def read_extract(spark: SparkSession, storage: str) -> DataFrame:
    """The landed extract; its names may hold line breaks."""
    return read_csv(spark, _path(storage, "raw", EXTRACT_FOLDER), ACTIVITIES.schema, multi_line=True)


def fetch_activities(spark: SparkSession, url: str, storage: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Fetch all pages of the activity endpoint and land them as ``extract_activities`` does.

    If a page can't be fetched, nothing is landed and the previous extract stays.
    """
    pages = fetch_endpoint(spark, url, headers)
    failed = pages.where(~F.col("http_status").eqNullSafe(200)).select("page", "http_status").sort("page").first()
    if failed:
        raise RuntimeError(f"page {failed.page} of the activity endpoint failed with status {failed.http_status}")
    return extract_activities(spark, pages, storage)


def parse_activity_pages(pages: DataFrame) -> DataFrame:
    """One row per ``data`` element of usable pages of all fetches, with its park count."""
    parks = F.col("_el.parks")
    return elements(pages).select(
        "response_id", "fetched_at", "page", "_place",
        F.col("_el.id").alias("activity_id"), F.col("_el.name").alias("activity_name"),
        F.when(parks.isNull(), F.lit(0)).otherwise(F.size(parks)).cast("int").alias("park_count")
    ).dropDuplicates(["response_id", "_place"]).drop("_place")


def feed_arrival_lateness(pages: DataFrame) -> DataFrame:
    """Per fetch: pages, deliveries, redeliveries, late pages and the longest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    per_page = (pages.groupBy("fetched_at", "response_id")
                     .agg(F.count(F.lit(1)).alias("_deliveries"),
                          F.max(delay).alias("_delay")))
    return per_page.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_deliveries").alias("deliveries"),
        (F.sum("_deliveries") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if(F.col("_delay") > LATE_AFTER_SECONDS).alias("late_pages"),
        F.max("_delay").alias("max_delay_seconds"))


def fetch_pairs(pages: DataFrame) -> DataFrame:
    """Distinct ``(fetched_at, id, park_parkCode, listed)`` of the usable pages of each fetch.

    A fetch whose pages list no park at all still has a row, with ``listed`` false.
    """
    activities = usable_pages(pages).select("fetched_at", F.explode_outer("_doc.data").alias("_el"))
    parks = activities.select("fetched_at", F.col("_el.id").alias("id"), F.explode_outer("_el.parks").alias("_p"))
    return parks.select("fetched_at", F.when(F.col("_p").isNotNull(), empty_as_null("id")).alias("id"),
                        empty_as_null(F.col("_p.parkCode")).alias("park_parkCode"),
                        F.col("_p").isNotNull().alias("listed")).distinct()


def activity_feed_changes(pages: DataFrame) -> DataFrame:
    """Activity-park pairs added or removed between consecutive fetches.

    The pairs listed per fetch are computed once and checkpointed (page bodies are parsed a
    single time).  Fetches are numbered in time order in one small window over the distinct
    fetch times; then, per pair, the fetches listing it are ordered: a pair is added at a fetch
    whose predecessor did not list it, and removed at the fetch after one that listed it when
    that next fetch does not.
    """
    checkpoint_root(pages.sparkSession)
    pairs = fetch_pairs(pages).checkpoint()
    ordinals = (pairs.select("fetched_at").distinct()
                     .withColumn("_k", F.row_number().over(Window.orderBy("fetched_at"))))
    last = ordinals.agg(F.max("_k")).scalar()
    per_pair = Window.partitionBy("id", "park_parkCode").orderBy("_k")
    listed = (pairs.where("listed").drop("listed").join(ordinals, on="fetched_at")
                   .withColumn("_prev", F.lag("_k").over(per_pair))
                   .withColumn("_next", F.lead("_k").over(per_pair)))
    added = (listed.where((F.col("_k") > 1)
                          & (F.col("_prev").isNull() | (F.col("_prev") != F.col("_k") - 1)))
                   .select("fetched_at", F.lit("added").alias("change"), "id", "park_parkCode"))
    gone = (listed.where((F.col("_k") < last)
                         & (F.col("_next").isNull() | (F.col("_next") != F.col("_k") + 1)))
                  .select((F.col("_k") + 1).alias("_k"), "id", "park_parkCode"))
    removed = (gone.join(ordinals, on="_k")
                   .select("fetched_at", F.lit("removed").alias("change"), "id", "park_parkCode"))
    return added.unionByName(removed)


# Jobs over the tables stored under a root folder.

def run_extract_activities(spark: SparkSession, root: str) -> DataFrame:
    return extract_activities(spark, tables.activity_pages(spark, root), storage_root(spark))


def run_parse_activity_pages(spark: SparkSession, root: str) -> DataFrame:
    return parse_activity_pages(tables.activity_pages(spark, root))


def run_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable pages with their bodies to the quarantine table; return it without bodies."""
    target = _path(storage_root(spark), "processed", QUARANTINE_FOLDER)
    write_parquet(quarantine(tables.activity_pages(spark, root)), target)
    return spark.read.parquet(target).drop("body")


def run_feed_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    return feed_arrival_lateness(tables.activity_pages(spark, root))


def run_activity_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    return activity_feed_changes(tables.activity_pages(spark, root))


# Reference SQL (DuckDB).

SQL_FEED_DOCUMENT = ('{"data":[{"id":"VARCHAR","name":"VARCHAR","parks":[{"states":"VARCHAR",'
            '"parkCode":"VARCHAR","designation":"VARCHAR","fullName":"VARCHAR","url":"VARCHAR",'
            '"name":"VARCHAR"}]}]}')

SQL_FEED_ELEMENTS = f"""
p AS (SELECT DISTINCT ON (response_id) * FROM activity_pages),
u AS (SELECT *, from_json(body, '{SQL_FEED_DOCUMENT}') AS doc FROM p
      WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT response_id, fetched_at, page, unnest(doc.data) AS el FROM u)
"""

SQL_FEED_ENTRIES = SQL_FEED_ELEMENTS + """,
x AS (SELECT response_id, fetched_at, page, el.id AS id, el.name AS name, unnest(el.parks) AS pk FROM e),
r AS (SELECT response_id, fetched_at, page,
             NULLIF(pk.states, '') AS park_states, NULLIF(pk.parkCode, '') AS park_parkCode,
             NULLIF(pk.designation, '') AS park_designation, NULLIF(pk.fullName, '') AS park_fullName,
             NULLIF(pk.url, '') AS park_url, NULLIF(pk.name, '') AS park_name,
             NULLIF(id, '') AS id, NULLIF(name, '') AS name
      FROM x)
"""

PARSE_ACTIVITY_PAGES_SQL = "WITH " + SQL_FEED_ELEMENTS + """
SELECT response_id, fetched_at, page, el.id AS activity_id, el.name AS activity_name,
       CAST(COALESCE(len(el.parks), 0) AS INTEGER) AS park_count
FROM e
"""

EXTRACT_ACTIVITIES_SQL = "WITH " + SQL_FEED_ENTRIES + """
SELECT park_states, park_parkCode, park_designation, park_fullName, park_url, park_name, id, name
FROM r WHERE fetched_at = (SELECT MAX(fetched_at) FROM activity_pages)
"""

FEED_QUARANTINE_SQL = """
WITH p AS (SELECT DISTINCT ON (response_id) * FROM activity_pages)
SELECT response_id, fetched_at, page, http_status,
       CASE WHEN http_status <> 200 THEN CAST(http_status AS VARCHAR) ELSE 'invalid_body' END AS reason
FROM p
WHERE http_status <> 200 OR NOT json_valid(body) OR json_type(body, '$.data') IS DISTINCT FROM 'ARRAY'
"""

FEED_ARRIVAL_LATENESS_SQL = f"""
WITH d AS (SELECT *, (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM activity_pages)
SELECT fetched_at, COUNT(DISTINCT response_id) AS pages, COUNT(*) AS deliveries,
       COUNT(*) - COUNT(DISTINCT response_id) AS redelivered,
       COUNT(DISTINCT response_id) FILTER (WHERE delay > {LATE_AFTER_SECONDS}) AS late_pages,
       MAX(delay) AS max_delay_seconds
FROM d GROUP BY fetched_at
"""

ACTIVITY_FEED_CHANGES_SQL = "WITH " + SQL_FEED_ENTRIES + """,
s AS (SELECT DISTINCT fetched_at, id, park_parkCode FROM r),
f AS (SELECT fetched_at, LAG(fetched_at) OVER (ORDER BY fetched_at) AS prev
      FROM (SELECT DISTINCT fetched_at FROM u)),
now AS (SELECT s.*, f.prev FROM s JOIN f USING (fetched_at) WHERE f.prev IS NOT NULL),
bef AS (SELECT f.fetched_at, s.id, s.park_parkCode FROM s JOIN f ON s.fetched_at = f.prev)
SELECT fetched_at, 'added' AS change, id, park_parkCode FROM now n
WHERE NOT EXISTS (SELECT 1 FROM bef b WHERE b.fetched_at = n.fetched_at
                  AND b.id IS NOT DISTINCT FROM n.id AND b.park_parkCode IS NOT DISTINCT FROM n.park_parkCode)
UNION ALL
SELECT fetched_at, 'removed', id, park_parkCode FROM bef b
WHERE NOT EXISTS (SELECT 1 FROM now n WHERE b.fetched_at = n.fetched_at
                  AND b.id IS NOT DISTINCT FROM n.id AND b.park_parkCode IS NOT DISTINCT FROM n.park_parkCode)
"""
