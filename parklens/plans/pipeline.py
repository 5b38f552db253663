"""The refresh pipeline and the curated dashboard tables, runnable with ``spark-submit``.

``refresh_all`` runs every load of a refresh in one Spark application: the feed extract, then
activities (from that fresh extract), revenue, monthly and yearly visits.  A failed load is
reported and the others still run.  ``curate_reports`` writes the dashboard tables to the
curated zone and registers them with schemas taken from the written files.

Command line (``--input`` holds the landed tables, ``--root`` is the storage root)::

    spark-submit --py-files parklens.zip parklens/plans/pipeline.py refresh_all \\
        --input s3://bucket/landing --root s3://bucket/lake

The process exits with status 1 when any load failed; with ``--curate`` a fully successful
refresh also rebuilds the curated tables from the tables it just published.
"""

from __future__ import annotations

import argparse
import os
import re
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parklens.plans.crawls import crawl_endpoints
from parklens.plans.directory import park_directory_history
from parklens.plans.drops import load_report_drops
from parklens.plans.economics import ECONOMIC_IMPACT_SQL
from parklens.plans.feed import EXTRACT_ACTIVITIES_SQL, extract_activities, fetch_activities, read_extract
from parklens.plans.ingest import backfill_monthly_by_year, ingest, ingest_revenue_typed
from parklens.plans.reports import (MOST_POPULAR_PARKS_SQL, SEASONAL_PATTERN_SQL, VISIT_TREND_SQL,
                                    economic_impact, most_popular_parks, seasonal_pattern,
                                    visit_trend)
from parklens.plans.restated import take_in_delivery
from parklens.session import build_session, storage_root
from parklens.sources import tables
from parklens.sources.catalog import publish_table, register_folders
from parklens.sources.files import read_text_table
from parklens.sources.tables import (ACTIVITIES, FEED_PAGE_SCHEMA, PARK_CODES, REVENUE_RAW,
                                     VISITS_BY_MONTH, VISITS_BY_YEAR)

STATUS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])

FILL_SCHEMA = "table_name string, column_name string, data_type string, rows bigint, filled bigint"

CURATED_DATABASE = "curated"

_CREDENTIAL = re.compile(
    r"(?i)((?:api[_-]?key|token|password|secret|authorization)[\"']?\s*[=:]\s*[\"']?)[^\s&\"',;]+")
_URL_USER = re.compile(r"(//)[^/@\s:]+:[^/@\s]+@")


def safe_message(error: BaseException) -> str:
    """The whole error message with anything that looks like a credential masked."""
    text = f"{type(error).__name__}: {str(error).strip()}"
    text = _CREDENTIAL.sub(r"\1***", text)
    return _URL_USER.sub(r"\1***@", text)


Loader = Callable[[], DataFrame]


def refresh_all(spark: SparkSession, sources: Mapping[str, Loader], storage: str,
                concurrency: int = 3) -> DataFrame:
    """Run every load of a refresh and return one status row per dataset.

    ``sources`` maps ``activity_pages``, ``revenue_raw``, ``visits_monthly`` and
    ``visits_yearly`` to functions that read them, so that a missing input fails only its own
    load.  Independent loads run as concurrent Spark jobs (``concurrency`` at a time); the
    activity load follows the extract it reads.  ``row_count`` is the number of rows stored;
    ``error`` never contains credentials.
    """

    def attempt(name: str, load: Loader) -> tuple:
        try:
            stored = load()
            return (name, "ok", stored.count(), None)
        except Exception as error:  # each load's failure is reported, not raised
            return (name, "failed", None, safe_message(error))

    def feed_chain() -> list[tuple]:
        extract = attempt("activity_extract",
                          lambda: extract_activities(spark, sources["activity_pages"](), storage))
        if extract[1] != "ok":
            return [extract, ("activities", "failed", None, "skipped: the activity extract failed")]
        return [extract, attempt("activities", lambda: ingest(
            spark, read_extract(spark, storage), ACTIVITIES, storage))]

    loads = [
        feed_chain,
        lambda: [attempt("revenue", lambda: ingest(spark, sources["revenue_raw"](), REVENUE_RAW,
                                                   storage))],
        lambda: [attempt("visits_by_month",
                         lambda: ingest(spark, sources["visits_monthly"](), VISITS_BY_MONTH, storage))],
        lambda: [attempt("visits_by_year",
                         lambda: ingest(spark, sources["visits_yearly"](), VISITS_BY_YEAR, storage))],
    ]
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        results = [row for rows in pool.map(lambda run: run(), loads) for row in rows]
    return spark.createDataFrame(results, STATUS_SCHEMA)


def curate_reports(spark: SparkSession, yearly: DataFrame, monthly: DataFrame,
                   revenue_raw: DataFrame, storage: str,
                   database: str = CURATED_DATABASE) -> DataFrame:
    """Write the dashboard tables to ``<storage>/curated`` and register them in ``database``.

    Returns one row per table: its name, stored row count and number of columns.
    """
    reports = {
        "visit_trend": visit_trend(yearly, ordered=False),
        "most_popular_parks": most_popular_parks(yearly),
        "seasonal_pattern": seasonal_pattern(monthly),
        "economic_impact": economic_impact(revenue_raw),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    registered = {name: publish_table(df, f"{database}.{name}", f"{storage.rstrip('/')}/curated/{name}")
                  for name, df in reports.items()}
    summaries = [stored.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count",
                               F.lit(len(stored.columns)).alias("column_count"))
                 for name, stored in registered.items()]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def register_curated_folders(spark: SparkSession, root: str, database: str = CURATED_DATABASE) -> DataFrame:
    """Register every table folder below ``root`` and report how far its columns are filled.

    Folders and columns are found in the storage, see :func:`parklens.sources.catalog.register_folders`.
    Returns one row per table and column: its type, the table's rows, and how many are not NULL in it.
    """
    reports = []
    for name, table in register_folders(spark, database, root).items():
        filled = F.array(*[F.struct(F.lit(field.name).alias("column_name"),
                                    F.lit(field.dataType.simpleString()).alias("data_type"),
                                    F.count(f"`{field.name}`").alias("filled")) for field in table.schema.fields])
        reports.append(table.agg(F.count(F.lit(1)).alias("rows"), filled.alias("_columns"))
                            .select(F.lit(name).alias("table_name"), "rows", F.inline("_columns"))
                            .select("table_name", "column_name", "data_type", "rows", "filled"))
    return reduce(DataFrame.union, reports, spark.createDataFrame([], FILL_SCHEMA))


# Jobs over the tables stored under a root folder; outputs go to the session's storage root.

def _table_loaders(spark: SparkSession, root: str) -> dict[str, Loader]:
    return {
        "activity_pages": lambda: tables.activity_pages(spark, root),
        "revenue_raw": lambda: spark.read.schema(REVENUE_RAW.schema).parquet(f"{root}/revenue_raw.parquet"),
        "visits_monthly": lambda: spark.read.schema(VISITS_BY_MONTH.schema).parquet(f"{root}/visits_monthly.parquet"),
        "visits_yearly": lambda: spark.read.schema(VISITS_BY_YEAR.schema).parquet(f"{root}/visits_yearly.parquet"),
    }


def run_refresh_all(spark: SparkSession, root: str) -> DataFrame:
    return refresh_all(spark, _table_loaders(spark, root), storage_root(spark))


def run_curate_reports(spark: SparkSession, root: str) -> DataFrame:
    return curate_reports(spark, tables.visits_yearly(spark, root), tables.visits_monthly(spark, root),
                          tables.revenue_raw(spark, root), storage_root(spark))


CURATE_REPORTS_SQL = f"""
SELECT 'visit_trend' AS table_name, (SELECT COUNT(*) FROM ({VISIT_TREND_SQL})) AS row_count, 5 AS column_count
UNION ALL SELECT 'most_popular_parks', (SELECT COUNT(*) FROM ({MOST_POPULAR_PARKS_SQL})), 4
UNION ALL SELECT 'seasonal_pattern', (SELECT COUNT(*) FROM ({SEASONAL_PATTERN_SQL})), 4
UNION ALL SELECT 'economic_impact', (SELECT COUNT(*) FROM ({ECONOMIC_IMPACT_SQL})), 4
"""


# Command line.

def _landed_loaders(spark: SparkSession, input_root: str, fmt: str) -> dict[str, Loader]:
    ext = "csv" if fmt == "csv" else "parquet"

    def text(name: str, dataset) -> Loader:
        return lambda: read_text_table(spark, f"{input_root}/{name}.{ext}", dataset.schema, fmt)

    return {
        "activity_pages": lambda: spark.read.schema(FEED_PAGE_SCHEMA).parquet(f"{input_root}/activity_pages.parquet"),
        "endpoint_pages": lambda: spark.read.parquet(f"{input_root}/endpoint_pages.parquet"),
        "revenue_raw": text("revenue_raw", REVENUE_RAW),
        "visits_monthly": text("visits_monthly", VISITS_BY_MONTH),
        "visits_yearly": text("visits_yearly", VISITS_BY_YEAR),
        "park_activities": text("park_activities", ACTIVITIES),
        "park_units": text("park_units", PARK_CODES),
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="parklens ingest and refresh jobs")
    parser.add_argument("job", choices=["refresh_all", "extract_activities", "ingest_activities",
                                        "ingest_visits_by_year", "ingest_visits_by_month",
                                        "ingest_park_codes", "ingest_revenue_raw",
                                        "ingest_revenue_typed", "backfill_monthly_by_year",
                                        "curate_reports", "crawl_endpoints", "fetch_activities",
                                        "load_report_drops", "park_directory_history", "take_in_delivery",
                                        "register_curated_folders"])
    parser.add_argument("--input", help="folder holding the landed tables (for load_report_drops: the report files); "
                                        "all jobs but fetch_activities and register_curated_folders need it")
    parser.add_argument("--delivery", type=int, help="for take_in_delivery: number of the delivery of monthly visits")
    parser.add_argument("--url", help="for fetch_activities: address of the endpoint, with {start} for the offset")
    parser.add_argument("--key-variable", help="for fetch_activities: environment variable that holds the API key")
    parser.add_argument("--root", required=True, help="storage root of the raw/processed/curated zones")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"],
                        help="format of the landed text tables")
    parser.add_argument("--curate", action="store_true",
                        help="after a refresh in which every load succeeded, rebuild the curated tables")
    args = parser.parse_args(argv)
    needed = {"fetch_activities": ["url"], "register_curated_folders": [], "take_in_delivery": ["input", "delivery"]}
    for name in needed.get(args.job, ["input"]):
        if getattr(args, name) is None:
            parser.error(f"{args.job} needs --{name}")

    spark = build_session("parklens-" + args.job)
    loaders = _landed_loaders(spark, (args.input or "").rstrip("/"), args.format)
    storage = args.root.rstrip("/")
    if args.job == "refresh_all":
        statuses = refresh_all(spark, loaders, storage)
        rows = statuses.collect()
        for r in rows:
            print(f"{r.dataset}\t{r.status}\t{r.row_count}\t{r.error or ''}")
        if not all(r.status == "ok" for r in rows):
            return 1
        if args.curate:
            # Curated tables are built from the tables this refresh just published.
            curated = curate_reports(spark, spark.table(VISITS_BY_YEAR.table),
                                     spark.table(VISITS_BY_MONTH.table), spark.table(REVENUE_RAW.table),
                                     storage)
            for r in curated.collect():
                print(f"curated.{r.table_name}\tok\t{r.row_count}")
        return 0
    if args.job == "load_report_drops":
        stored, set_aside = load_report_drops(spark, args.input, storage)
        for file, lacking in set_aside.items():
            print(f"{file}\tset aside\tlacks {', '.join(lacking)}")
        print(f"{args.job}\tok\t{stored.count()}")
        return 0
    jobs = {
        "park_directory_history": lambda: park_directory_history(spark, loaders["endpoint_pages"](), storage),
        "take_in_delivery": lambda: take_in_delivery(spark, loaders["visits_monthly"](), args.delivery, storage),
        "register_curated_folders": lambda: register_curated_folders(spark, f"{storage}/curated"),
        "extract_activities": lambda: extract_activities(spark, loaders["activity_pages"](), storage),
        "fetch_activities": lambda: fetch_activities(
            spark, args.url, storage, {"X-Api-Key": os.environ[args.key_variable]} if args.key_variable else None),
        "crawl_endpoints": lambda: crawl_endpoints(spark, loaders["endpoint_pages"](), storage),
        "ingest_activities": lambda: ingest(spark, loaders["park_activities"](), ACTIVITIES, storage),
        "ingest_visits_by_year": lambda: ingest(spark, loaders["visits_yearly"](), VISITS_BY_YEAR, storage),
        "ingest_visits_by_month": lambda: ingest(spark, loaders["visits_monthly"](), VISITS_BY_MONTH, storage),
        "ingest_park_codes": lambda: ingest(spark, loaders["park_units"](), PARK_CODES, storage),
        "ingest_revenue_raw": lambda: ingest(spark, loaders["revenue_raw"](), REVENUE_RAW, storage),
        "ingest_revenue_typed": lambda: ingest_revenue_typed(spark, loaders["revenue_raw"](), storage),
        "backfill_monthly_by_year": lambda: backfill_monthly_by_year(spark, loaders["visits_monthly"](), storage),
        "curate_reports": lambda: curate_reports(spark, loaders["visits_yearly"](), loaders["visits_monthly"](),
                                                 loaders["revenue_raw"](), storage),
    }
    stored = jobs[args.job]()
    print(f"{args.job}\tok\t{stored.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())


REFRESH_ALL_SQL = f"""
WITH x AS ({EXTRACT_ACTIVITIES_SQL})
SELECT 'activity_extract' AS dataset, 'ok' AS status, (SELECT COUNT(*) FROM x) AS row_count,
       CAST(NULL AS VARCHAR) AS error
UNION ALL SELECT 'activities', 'ok', (SELECT COUNT(*) FROM x), NULL
UNION ALL SELECT 'revenue', 'ok', (SELECT COUNT(*) FROM revenue_raw), NULL
UNION ALL SELECT 'visits_by_month', 'ok', (SELECT COUNT(*) FROM visits_monthly), NULL
UNION ALL SELECT 'visits_by_year', 'ok', (SELECT COUNT(*) FROM visits_yearly), NULL
"""
