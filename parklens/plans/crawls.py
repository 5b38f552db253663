"""Paged API endpoints, crawled section by section: which crawls are whole, and their records.

Every answer names the endpoint's number of records and the page size, so the pages that a crawl
needs follow from the answers themselves.  Only whole crawls replace what an earlier one landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.functions.text import bigint_or_null, ratio
from parklens.plans.common import unit_month_totals
from parklens.session import checkpoint_root, storage_root
from parklens.sources import tables
from parklens.sources.files import write_csv

CRAWL = ["endpoint", "section", "fetched_at"]
SUMMARY_COLUMNS = [*CRAWL, "total", "pages_needed", "missing_starts", "records", "complete"]

# Records stay JSON text until their endpoint is known.
_ENVELOPE = "array<struct<total: string, limit: string, data: array<string>>>"

# Fields of each endpoint's records, and the columns they are landed as.
RECORDS = {
    "parks": ("id string, fullName string, parkCode string, states string, designation string, url string, name string",
              ["id", "fullName", "parkCode", "states", "designation", "url", "name"]),
    "campgrounds": ("id string, name string, parkCode string, campsites struct<totalSites: string>",
                    ["id", "name", "parkCode", "campsites.totalSites"]),
}


def _good_pages(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is one whole JSON document with a ``data`` array."""
    documents = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), _ENVELOPE)
    return (responses.where(F.col("http_status") == 200)
                     .select("response_id", *CRAWL, "start", documents.alias("_documents"))
                     .where(F.size("_documents") == 1)
                     .select("response_id", *CRAWL, "start", F.get("_documents", F.lit(0)).alias("_document"))
                     .where(F.col("_document.data").isNotNull()))


def crawls(responses: DataFrame) -> DataFrame:
    """One row per crawl: what it needed, what is missing, and ``_used``, the pages that count.

    Of several good responses for a start, the last one counts.  A crawl is complete when no start
    is missing and its pages hold as many records as the endpoint announced.
    """
    document = F.col("_document")
    pages = (_good_pages(responses)
             .select(*CRAWL, "start", F.struct("response_id", bigint_or_null(document.total).alias("total"),
                                               bigint_or_null(document.limit).alias("limit"),
                                               F.size(document.data).alias("n")).alias("_page"))
             .groupBy(*CRAWL, "start").agg(F.max("_page").alias("_page"))
             .select(*CRAWL, "start", "_page.*"))
    good = pages.groupBy(*CRAWL).agg(F.min(F.struct("start", "total", "limit")).alias("_first"),
                                     F.collect_list(F.struct("start", "response_id", "n")).alias("_pages"))
    total, limit = F.col("_first.total"), F.col("_first.limit")
    needed = F.when((total > 0) & (limit > 0), F.sequence(F.lit(0), (total - 1).cast("int"), limit.cast("int")))
    found = (responses.select(*CRAWL).distinct().join(good, CRAWL, "left")
             .withColumn("_needed", F.coalesce(needed, F.array(F.lit(0))))
             .withColumn("_used", F.filter(F.coalesce("_pages", F.array()),
                                           lambda p: F.array_contains("_needed", p.start))))
    return (found.withColumn("missing_starts", F.array_except("_needed", "_used.start"))
                 .withColumn("records", F.aggregate("_used", F.lit(0).cast("bigint"), lambda n, p: n + p.n))
                 .select(*CRAWL, total.alias("total"), F.size("_needed").cast("bigint").alias("pages_needed"),
                         "missing_starts", "records",
                         F.coalesce((F.size("missing_starts") == 0) & (F.col("records") == total),
                                    F.lit(False)).alias("complete"), "_used"))


def listed_records(responses: DataFrame, found: DataFrame, endpoint: str) -> DataFrame:
    """Records that the crawls ``found`` of an endpoint list: ``section, fetched_at`` and the fields.

    A record listed twice in a crawl counts once, as listed last.
    """
    pages = found.select(F.explode("_used.response_id").alias("response_id"))
    fields, _ = RECORDS[endpoint]
    listed = (_good_pages(responses.where(F.col("endpoint") == endpoint)).join(pages, "response_id", "left_semi")
              .select("section", "fetched_at", "start", F.posexplode("_document.data").alias("_place", "_text"))
              .withColumn("_record", F.from_json("_text", f"struct<{fields}>")))
    return (listed.groupBy("section", "fetched_at", F.col("_record.id").alias("_id"))
                  .agg(F.max_by("_record", F.struct("start", "_place")).alias("_record"))
                  .select("section", "fetched_at", "_record.*"))


def latest_records(responses: DataFrame, found: DataFrame, endpoint: str) -> DataFrame:
    """Records of the latest complete crawl of each section."""
    latest = (found.where(F.col("complete") & (F.col("endpoint") == endpoint))
                   .groupBy("section").agg(F.max_by("_used", "fetched_at").alias("_used")))
    return listed_records(responses, latest, endpoint)


def crawl_endpoints(spark: SparkSession, responses: DataFrame, storage: str) -> DataFrame:
    """Land the records of each endpoint's latest complete crawls and report on every crawl.

    Records go to ``raw/endpoints/<endpoint>`` as header CSV, one folder per section.  A section
    without a complete crawl keeps what was landed before; one whose latest complete crawl lists no
    record is left with the header alone.
    """
    checkpoint_root(spark)
    found = crawls(responses).checkpoint()
    for endpoint, (_, columns) in RECORDS.items():
        flat = latest_records(responses, found, endpoint).select(
            "section", "fetched_at", *[F.col(c).alias(c.replace(".", "_")) for c in columns])
        target = f"{storage.rstrip('/')}/raw/endpoints/{endpoint}"
        write_csv(flat, target, ["section"])
        latest = (found.where(F.col("complete") & (F.col("endpoint") == endpoint))
                       .groupBy("section").agg(F.max_by("records", "fetched_at").alias("records")))
        for row in latest.where("records = 0").toLocalIterator():
            write_csv(flat.drop("section").limit(0), f"{target}/section={row.section}")
    return found.select(*SUMMARY_COLUMNS)


def camping_pressure(responses: DataFrame, monthly: DataFrame) -> DataFrame:
    """Visits of each park's busiest month in its latest year against its number of campsites."""
    sites = (latest_records(responses, crawls(responses), "campgrounds")
             .where(F.col("parkCode").isNotNull())
             .groupBy(F.lower("parkCode").alias("park_code"))
             .agg(F.count(F.lit(1)).alias("campgrounds"),
                  F.sum(bigint_or_null("campsites.totalSites")).alias("campsites")))
    peaks = (unit_month_totals(monthly.withColumn("UnitCode", F.lower("UnitCode")), alias="total")
             .where(F.col("total").isNotNull())
             .groupBy(F.col("UnitCode").alias("park_code"))
             .agg(F.max(F.struct("Year", "total", (-F.col("Month")).alias("_month"))).alias("_peak")))
    return (sites.join(peaks, "park_code", "left")
                 .select("park_code", "campgrounds", "campsites", F.col("_peak.Year").alias("Year"),
                         (-F.col("_peak._month")).alias("Month"), F.col("_peak.total").alias("peak_visits"),
                         ratio("_peak.total", "campsites").alias("visits_per_site")))


# Jobs over the tables stored under a root folder.

def run_crawl_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return crawl_endpoints(spark, tables.load(spark, root, "endpoint_pages"), storage_root(spark))


def run_camping_pressure(spark: SparkSession, root: str) -> DataFrame:
    return camping_pressure(tables.load(spark, root, "endpoint_pages"), tables.visits_monthly(spark, root))
