"""Approximate answers in one pass with bounded memory: distinct counts (HyperLogLog++),
quantiles (Greenwald-Khanna summaries), heavy hitters (frequent-item sketches) and sampling.

All four merge partial results across tasks, so a unit holding a third of all rows is
summarised inside each task rather than gathered in one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.functions.text import int_or_null, to_count
from parklens.plans.common import SQL_UNIT_MONTH_TOTALS, sql_int, unit_month_totals
from parklens.sources import tables


def approx_distinct_units_per_year(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct units per integer Year (relative standard deviation ``rsd``),
    with the exact number of rows of the year."""
    rows = (monthly.where(F.col("UnitCode").isNotNull())
                   .select("UnitCode", int_or_null("Year").alias("Year"))
                   .where(F.col("Year").isNotNull()))
    return rows.groupBy("Year").agg(F.approx_count_distinct("UnitCode", rsd).alias("units_estimate"),
                                    F.count(F.lit(1)).alias("rows"))


def approx_monthly_quantiles(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each unit's monthly totals.

    The rank error is at most ``months / accuracy``.
    """
    totals = unit_month_totals(monthly).where(F.col("TotalVisits").isNotNull())
    q = F.percentile_approx("TotalVisits", [0.5, 0.9], accuracy)
    return (totals.groupBy("UnitCode").agg(F.count(F.lit(1)).alias("months"), q.alias("_q"))
                  .select("UnitCode", "months", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90")))


def heavy_hitters(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows: ``(item, est_count)``.

    Every such value is reported, none below ``support - 2 * error`` is, and each estimate is within
    ``error * rows`` of the true count.  NULLs are rows, but never reported.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    # The sketch errs by at most 3.5 rows for each of its counters, of which it fills three quarters.
    counters = math.ceil(3.5 / error)
    most = math.ceil(1 / (support - error)) + 1
    sketch = F.expr(f"approx_top_k(_item, {most}, {max(most, counters)})").alias("_top")
    rows = df.select().agg(F.count(F.lit(1))).scalar()  # from the files' metadata
    return (df.select(F.col(column).alias("_item")).where("_item IS NOT NULL").agg(sketch).select(F.inline("_top"))
              .where(F.col("count") >= F.lit(support - error) * rows)
              .select("item", F.col("count").alias("est_count")))


def approx_heavy_units(monthly: DataFrame, support: float = 0.01,
                       error: float = 0.0005) -> DataFrame:
    """Units holding at least ``support`` of all monthly rows, with estimated row counts.

    Every unit at ``support`` or above is reported, none below ``support - 2 * error``, and
    each estimate is within ``error`` of all rows of the true count.
    """
    return (heavy_hitters(monthly.select("UnitCode"), "UnitCode", support, error)
            .select(F.col("item").alias("UnitCode"), F.col("est_count").alias("est_rows")))


def sampled_region_totals(monthly: DataFrame, fraction: float = 0.01,
                          seed: int | None = None) -> DataFrame:
    """Visits per Region and integer Year estimated from a Bernoulli sample of the rows.

    Each row is kept independently with probability ``fraction``; sums are scaled by
    ``1 / fraction``.  Sampling happens in the scan's tasks, before any shuffle.
    """
    sample = monthly.sample(withReplacement=False, fraction=fraction, seed=seed)
    rows = (sample.select("Region", int_or_null("Year").alias("Year"),
                          to_count("RecreationVisits").alias("_visits"))
                  .where(F.col("Region").isNotNull() & F.col("Year").isNotNull()
                         & F.col("_visits").isNotNull()))
    return rows.groupBy("Region", "Year").agg(
        (F.sum("_visits").cast("double") / F.lit(fraction)).alias("est_visits"),
        F.count(F.lit(1)).alias("sampled_rows"))


# Jobs over the tables stored under a root folder.

def run_approx_distinct_units_per_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_units_per_year(tables.visits_monthly(spark, root))


def run_approx_monthly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_quantiles(tables.visits_monthly(spark, root))


def run_approx_heavy_units(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_units(tables.visits_monthly(spark, root))


def run_sampled_region_totals(spark: SparkSession, root: str) -> DataFrame:
    return sampled_region_totals(tables.visits_monthly(spark, root))


# Exact answers (DuckDB) that the estimates are checked against.

EXACT_DISTINCT_UNITS_PER_YEAR_SQL = f"""
SELECT {sql_int('Year')} AS Year, COUNT(DISTINCT UnitCode) AS units, COUNT(*) AS rows
FROM visits_monthly WHERE UnitCode IS NOT NULL AND {sql_int('Year')} IS NOT NULL GROUP BY 1
"""

EXACT_UNIT_MONTH_TOTALS_SQL = SQL_UNIT_MONTH_TOTALS

EXACT_UNIT_ROWS_SQL = """
SELECT UnitCode, COUNT(*) AS rows, (SELECT COUNT(*) FROM visits_monthly) AS all_rows
FROM visits_monthly WHERE UnitCode IS NOT NULL GROUP BY UnitCode
"""

EXACT_REGION_TOTALS_SQL = f"""
SELECT Region, {sql_int('Year')} AS Year, CAST(SUM(CAST(RecreationVisits AS BIGINT)) AS BIGINT) AS visits,
       COUNT(RecreationVisits) AS rows
FROM visits_monthly WHERE Region IS NOT NULL AND {sql_int('Year')} IS NOT NULL GROUP BY 1, 2
"""
