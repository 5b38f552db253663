"""Statistical views of the visit series: anomalies against a robust seasonal baseline,
straight-line trends, a seasonal forecast and seasonal-shape segments.

Everything is computed with built-in aggregates over one row per unit (or park) and period,
so per-entity work is bounded by the length of its series and no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parklens.plans.common import (SQL_PARK_YEAR_TOTALS, SQL_UNIT_MONTH_TOTALS, park_year_totals,
                                   unit_month_totals)
from parklens.sources import tables

# Scale that makes the median absolute deviation comparable to a standard deviation, and the
# modified z-score above which a month is flagged.
MAD_SCALE = 0.6745
ANOMALY_THRESHOLD = 3.5


def visit_anomalies(monthly: DataFrame, min_years: int = 5,
                    threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Unit-months far from the unit's usual level for that calendar month.

    For each unit and calendar month with at least ``min_years`` totals: the median ``M`` and
    the median absolute deviation ``MAD``; a total ``x`` is flagged when
    ``|0.6745 * (x - M) / MAD| > threshold``.  Nothing is flagged where ``MAD`` is 0.
    """
    totals = unit_month_totals(monthly).where(F.col("TotalVisits").isNotNull())
    same_month = Window.partitionBy("UnitCode", "Month")
    with_median = (totals.withColumn("_n", F.count(F.lit(1)).over(same_month))
                         .where(F.col("_n") >= min_years)
                         .withColumn("median", F.percentile("TotalVisits", 0.5).over(same_month)))
    with_mad = with_median.withColumn(
        "mad", F.percentile(F.abs(F.col("TotalVisits") - F.col("median")), 0.5).over(same_month))
    z = F.lit(MAD_SCALE) * (F.col("TotalVisits") - F.col("median")) / F.col("mad")
    return (with_mad.where(F.col("mad") > 0)
                    .select("UnitCode", "Year", "Month", "TotalVisits", "median", "mad", z.alias("z"))
                    .where(F.abs(F.col("z")) > threshold))


def trend_fit(yearly: DataFrame, min_years: int = 3, level_year: int = 2023) -> DataFrame:
    """Least-squares line of each park's yearly total on Year.

    ``slope`` is visits per year, ``level_2023`` the line at ``level_year`` and ``r2`` the
    coefficient of determination (NULL when every total is equal).
    """
    totals = park_year_totals(yearly).where(F.col("total").isNotNull())
    x, y = F.col("Year").cast("double"), F.col("total").cast("double")
    stats = totals.groupBy("ParkName").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.covar_pop(x, y).alias("_sxy"), F.var_pop(x).alias("_sxx"), F.var_pop(y).alias("_syy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.col("_sxy") / F.col("_sxx")
    r2 = F.when(F.col("_syy") > 0, F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))
    return (stats.where(F.col("years") >= min_years)
                 .select("ParkName", "years", slope.alias("slope"),
                         (F.col("_my") + slope * (F.lit(float(level_year)) - F.col("_mx"))).alias("level_2023"),
                         r2.alias("r2")))


def monthly_visit_forecast(monthly: DataFrame, horizon: int = 12, fading: float = 0.5) -> DataFrame:
    """Forecast each unit's visits for the ``horizon`` months after its last reported month.

    The forecast for a calendar month is the weighted mean of all that month's totals; a total
    counts ``fading`` times as much as one a year younger, so recent levels prevail, yet a month
    last reported long ago still has a forecast.  Only months the unit never reported get NULL.
    """
    totals = (unit_month_totals(monthly).where(F.col("TotalVisits").isNotNull())
              .withColumn("_index", F.col("Year") * 12 + F.col("Month") - 1))
    # One pass: per calendar month the weights relate to that month's newest year, where they
    # cancel out of the mean; then one aggregate per unit keeps its (at most twelve) means.
    newest = F.max("Year").over(Window.partitionBy("UnitCode", "Month"))
    weight = F.pow(F.lit(fading), newest - F.col("Year"))
    per_month = totals.withColumn("_weight", weight).groupBy("UnitCode", "Month").agg(
        (F.sum(F.col("_weight") * F.col("TotalVisits")) / F.sum("_weight")).alias("_base"),
        F.count(F.lit(1)).alias("_years"), F.max("_index").alias("_last"))
    per_unit = per_month.groupBy("UnitCode").agg(
        F.map_from_entries(F.collect_list(F.struct("Month", F.struct("_base", "_years")))).alias("_by_month"),
        F.sum("_years").alias("history_months"), F.max("_last").alias("_last"))
    future = (per_unit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
                      .withColumn("_index", F.col("_last") + F.col("horizon"))
                      .withColumn("Month", (F.pmod(F.col("_index"), F.lit(12)) + 1).cast("int"))
                      .withColumn("_entry", F.try_element_at("_by_month", F.col("Month"))))
    return future.select("UnitCode", F.floor(F.col("_index") / 12).cast("int").alias("Year"), "Month",
                         F.col("horizon").cast("int").alias("horizon"), F.col("_entry._base").alias("forecast"),
                         F.coalesce(F.col("_entry._years"), F.lit(0).cast("bigint")).alias("baseline_years"),
                         "history_months")


SEASONS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8), "autumn": (9, 10, 11)}


def seasonality_segments(monthly: DataFrame, flat_share: float = 0.12,
                         peaked_share: float = 0.45) -> DataFrame:
    """Group units by the shape of their seasonal profile over all years.

    A unit's profile is each calendar month's share of its visits.  Its segment is
    ``year-round`` when no month holds more than ``flat_share``; otherwise
    ``<season>-peaked`` when one season holds at least ``peaked_share``, else
    ``<season>-leaning`` after the season with the most visits.  Units without visits are
    ``no visits``.
    """
    per_month = (unit_month_totals(monthly).groupBy("UnitCode", "Month")
                 .agg(F.sum("TotalVisits").alias("_total")))
    month_sums = [F.sum(F.when(F.col("Month") == m, F.col("_total"))).alias(f"_m{m}") for m in range(1, 13)]
    profile = per_month.groupBy("UnitCode").agg(
        *month_sums, F.sum("_total").alias("total_visits"),
        F.count("_total").cast("int").alias("months_with_data"),
        F.max_by("Month", F.struct(F.col("_total"), -F.col("Month"))).alias("peak_month"))
    total = F.col("total_visits").cast("double")

    def share(months) -> F.Column:
        return F.try_divide(sum(F.coalesce(F.col(f"_m{m}"), F.lit(0)) for m in months).cast("double"), total)

    seasons = {name: share(months) for name, months in SEASONS.items()}
    max_share = F.greatest(*[share([m]) for m in range(1, 13)])
    top_season = F.when(seasons["summer"] >= F.greatest(*seasons.values()), "summer")
    for name in ("winter", "spring", "autumn"):
        top_season = top_season.when(seasons[name] >= F.greatest(*seasons.values()), name)
    top_season_share = F.greatest(*seasons.values())
    segment = (F.when(F.col("total_visits").isNull() | (F.col("total_visits") <= 0), "no visits")
                .when(max_share <= flat_share, "year-round")
                .when(top_season_share >= peaked_share, F.concat(top_season, F.lit("-peaked")))
                .otherwise(F.concat(top_season, F.lit("-leaning"))))
    return profile.select("UnitCode", "months_with_data", "total_visits", "peak_month",
                          seasons["summer"].alias("summer_share"),
                          seasons["winter"].alias("winter_share"),
                          max_share.alias("max_month_share"), segment.alias("segment"))


# Jobs over the tables stored under a root folder.

def run_visit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return visit_anomalies(tables.visits_monthly(spark, root))


def run_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return trend_fit(tables.visits_yearly(spark, root))


def run_monthly_visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    return monthly_visit_forecast(tables.visits_monthly(spark, root))


def run_seasonality_segments(spark: SparkSession, root: str) -> DataFrame:
    return seasonality_segments(tables.visits_monthly(spark, root))


# Reference SQL (DuckDB).

VISIT_ANOMALIES_SQL = f"""
WITH t AS ({SQL_UNIT_MONTH_TOTALS}),
n AS (SELECT *, COUNT(*) OVER w AS n, MEDIAN(TotalVisits) OVER w AS median
      FROM t WHERE TotalVisits IS NOT NULL WINDOW w AS (PARTITION BY UnitCode, Month)),
m AS (SELECT *, MEDIAN(abs(TotalVisits - median)) OVER (PARTITION BY UnitCode, Month) AS mad
      FROM n WHERE n >= 5),
z AS (SELECT UnitCode, Year, Month, TotalVisits, CAST(median AS DOUBLE) AS median,
             CAST(mad AS DOUBLE) AS mad, {MAD_SCALE} * (TotalVisits - median) / mad AS z
      FROM m WHERE mad > 0)
SELECT * FROM z WHERE abs(z) > {ANOMALY_THRESHOLD}
"""

TREND_FIT_SQL = f"""
WITH t AS ({SQL_PARK_YEAR_TOTALS}),
s AS (SELECT ParkName, CAST(COUNT(*) AS INTEGER) AS years,
             covar_pop(CAST(Year AS DOUBLE), CAST(total AS DOUBLE)) AS sxy,
             var_pop(CAST(Year AS DOUBLE)) AS sxx, var_pop(CAST(total AS DOUBLE)) AS syy,
             AVG(CAST(Year AS DOUBLE)) AS mx, AVG(CAST(total AS DOUBLE)) AS my
      FROM t WHERE total IS NOT NULL GROUP BY ParkName)
SELECT ParkName, years, sxy / sxx AS slope, my + (sxy / sxx) * (2023.0 - mx) AS level_2023,
       CASE WHEN syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s WHERE years >= 3
"""
