"""Ingest reruns, backfill by year, refresh failure handling and curated-table registration."""

import os
import tempfile

from pyspark.sql import functions as F

from parklens.plans.ingest import backfill_monthly_by_year, ingest
from parklens.plans.pipeline import refresh_all, safe_message
from parklens.sources import tables
from parklens.sources.tables import VISITS_BY_YEAR
from tests.conftest import sf_dir


def test_ingest_rerun_replaces(spark):
    storage = tempfile.mkdtemp(prefix="run-")
    source = tables.visits_yearly(spark, sf_dir())
    for _ in range(2):
        stored = ingest(spark, source, VISITS_BY_YEAR, storage)
    assert stored.count() == source.count()


def test_backfill_replaces_only_the_input_years(spark):
    storage = tempfile.mkdtemp(prefix="run-")
    monthly = tables.visits_monthly(spark, sf_dir())
    full = backfill_monthly_by_year(spark, monthly, storage)
    before = full.groupBy("Year").count().collect()
    subset = monthly.where(F.col("Year") == "2001").limit(3)
    after = backfill_monthly_by_year(spark, subset, storage)
    counts = {r.Year: r["count"] for r in after.groupBy("Year").count().collect()}
    for r in before:
        assert counts[r.Year] == (3 if r.Year == "2001" else r["count"])


def test_refresh_reports_each_failure_and_goes_on(spark):
    storage = tempfile.mkdtemp(prefix="run-")
    root = sf_dir()

    def broken():
        # A made-up credential inside an error message must not reach the status table.
        raise RuntimeError("GET https://feed.example.org/activities?api_key=MADEUPKEY123 failed")

    sources = {
        "activity_pages": broken,
        "revenue_raw": lambda: tables.revenue_raw(spark, root),
        "visits_monthly": lambda: tables.visits_monthly(spark, root),
        "visits_yearly": lambda: tables.visits_yearly(spark, root),
    }
    rows = {r.dataset: r for r in refresh_all(spark, sources, storage).collect()}
    assert rows["activity_extract"].status == "failed" and rows["activities"].status == "failed"
    assert "MADEUPKEY123" not in rows["activity_extract"].error
    assert rows["visits_by_year"].status == "ok"
    assert rows["visits_by_year"].row_count == tables.visits_yearly(spark, root).count()


def test_safe_message_masks_urls_with_users():
    # A made-up URL with a user, password and token.
    msg = safe_message(ValueError("cannot open s3://user:pw@bucket/x; token=abc"))
    assert "pw" not in msg and "abc" not in msg
