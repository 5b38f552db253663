"""Visit analytics beyond the three core reports: totals by geography and designation, shares,
growth, moving averages, ranks, pivots, rollups, streaks and reconciliation.

Every plan first reduces the visit rows to one row per entity and period with a partial
(map-side) aggregation, then applies windows or joins on that small result.  Windows are
partitioned by park or unit, whose series holds at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parklens.functions.text import int_or_null, month_number, ratio, split_list, to_count, trend_label
from parklens.operators.series import spread_rank, with_calendar_previous
from parklens.plans.common import (SQL_PARK_YEAR_TOTALS, SQL_UNIT_MONTH_TOTALS, park_year_totals,
                                   sql_int, sql_month, sql_sum, unit_month_totals)
from parklens.plans.reports import visit_trend
from parklens.session import checkpoint_root
from parklens.sources import tables


def region_year_totals(yearly: DataFrame) -> DataFrame:
    """Visits and number of distinct parks per Region and Year (exact text, NULL a group)."""
    per_park = (yearly.groupBy("Region", "Year", "ParkName")
                      .agg(F.sum(to_count("RecreationVisits")).alias("_total")))
    return per_park.groupBy("Region", "Year").agg(F.sum("_total").alias("total_visits"),
                                                  F.count("ParkName").alias("parks"))


def state_year_totals(monthly: DataFrame) -> DataFrame:
    """Visits per state and year, a multi-state park's count credited in full to each state.

    Rows are reduced per raw State text, year and unit before the state lists are split, so the
    split multiplies aggregated rows, not visit rows.
    """
    rows = (monthly.select("State", "UnitCode", int_or_null("Year").alias("Year"),
                           to_count("RecreationVisits").alias("_visits"))
                   .where(F.col("Year").isNotNull() & F.col("State").isNotNull()))
    per_list = rows.groupBy("State", "Year", "UnitCode").agg(F.sum("_visits").alias("_total"))
    per_state = (per_list.select(F.explode(F.array_distinct(split_list("State"))).alias("state"),
                                 "Year", "UnitCode", "_total")
                         .groupBy("state", "Year", "UnitCode").agg(F.sum("_total").alias("_total")))
    return per_state.groupBy("state", "Year").agg(F.sum("_total").alias("total_visits"),
                                                  F.count("UnitCode").alias("units"))


def park_type_year_totals(monthly: DataFrame) -> DataFrame:
    """Visits and number of distinct units per ParkType (exact text) and integer Year."""
    rows = (monthly.select("ParkType", "UnitCode", int_or_null("Year").alias("Year"),
                           to_count("RecreationVisits").alias("_visits"))
                   .where(F.col("Year").isNotNull()))
    per_unit = rows.groupBy("ParkType", "Year", "UnitCode").agg(F.sum("_visits").alias("_total"))
    return per_unit.groupBy("ParkType", "Year").agg(F.sum("_total").alias("total_visits"),
                                                    F.count("UnitCode").alias("units"))


def region_share(yearly: DataFrame) -> DataFrame:
    """Each park's share of its Region's visits in each Year."""
    rows = yearly.where(F.col("ParkName").isNotNull() & F.col("Region").isNotNull()
                        & F.col("Year").isNotNull())
    parks = (rows.groupBy("ParkName", "Region", "Year")
                 .agg(F.sum(to_count("RecreationVisits")).alias("park_total")))
    # Totals are joined back, so no task holds all parks of a region; the source is read once.
    checkpoint_root(yearly.sparkSession)
    parks = parks.checkpoint()
    regions = parks.groupBy("Region", "Year").agg(F.sum("park_total").alias("region_total"))
    return (parks.join(regions, on=["Region", "Year"])
                 .select("ParkName", "Region", "Year", "park_total", "region_total",
                         ratio("park_total", "region_total").alias("share")))


def yoy_growth_rate(yearly: DataFrame) -> DataFrame:
    """Percent change of each park's total against the calendar year before."""
    totals = park_year_totals(yearly)
    with_prev = with_calendar_previous(totals, ["ParkName"], "Year", "total", "prev_total")
    growth = F.try_divide((F.col("total") - F.col("prev_total")).cast("double") * 100.0,
                          F.col("prev_total").cast("double"))
    return with_prev.select("ParkName", "Year", "total", "prev_total", growth.alias("growth_pct"))


def rolling_three_year_average(yearly: DataFrame) -> DataFrame:
    """Mean of the park's non-NULL totals over the calendar years Year-2 .. Year."""
    totals = park_year_totals(yearly)
    w = Window.partitionBy("ParkName").orderBy("Year").rangeBetween(-2, 0)
    return totals.select("ParkName", "Year", "total",
                         F.count("total").over(w).cast("int").alias("years_used"),
                         F.avg("total").over(w).alias("avg3"))


def cumulative_visits(yearly: DataFrame) -> DataFrame:
    """Running total of each park's non-NULL yearly totals, in year order."""
    totals = park_year_totals(yearly)
    w = (Window.partitionBy("ParkName").orderBy("Year")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select("ParkName", "Year", "total", F.sum("total").over(w).alias("cumulative"))


def popularity_rank_change(yearly: DataFrame) -> DataFrame:
    """Each park's rank per year (ties shared) and the places moved since the year before.

    No task needs to sort all parks of a year.
    """
    totals = park_year_totals(yearly).where(F.col("total").isNotNull())
    ranked = spread_rank(totals, ["Year"], "total", "rank").withColumn(
        "rank", F.col("rank").cast("int"))
    with_prev = with_calendar_previous(ranked, ["ParkName"], "Year", "rank", "prev_rank")
    return with_prev.select("ParkName", "Year", "total", "rank", "prev_rank",
                            (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def peak_month_per_park_year(monthly: DataFrame) -> DataFrame:
    """Busiest month or months of each unit and year; ties kept, NULL totals ignored."""
    totals = unit_month_totals(monthly).where(F.col("TotalVisits").isNotNull())
    w = Window.partitionBy("UnitCode", "Year")
    return (totals.withColumn("_top", F.max("TotalVisits").over(w))
                  .where(F.col("TotalVisits") == F.col("_top"))
                  .select("UnitCode", "Year", "Month", "TotalVisits"))


def monthly_pivot(monthly: DataFrame) -> DataFrame:
    """One row per unit and year with the twelve monthly totals side by side.

    A single aggregation with one conditional sum per month, so the pivot costs one shuffle of
    partially aggregated rows and no second pass to discover the months.
    """
    rows = (monthly.where(F.col("UnitCode").isNotNull())
                   .select("UnitCode", int_or_null("Year").alias("Year"),
                           month_number("Month").alias("Month"),
                           to_count("RecreationVisits").alias("_visits"))
                   .where(F.col("Year").isNotNull() & F.col("Month").isNotNull()))
    months = [F.sum(F.when(F.col("Month") == m, F.col("_visits"))).alias(f"m{m}") for m in range(1, 13)]
    return rows.groupBy("UnitCode", "Year").agg(*months, F.sum("_visits").alias("year_total"))


def visits_rollup(yearly: DataFrame) -> DataFrame:
    """Yearly visits per park with subtotals per state, region and year.

    Rows are first reduced to one per Year, Region, State and ParkName; the rollup's expansion
    then runs on that small result instead of on every visit row.
    """
    base = (yearly.groupBy("Year", "Region", "State", "ParkName")
                  .agg(F.sum(to_count("RecreationVisits")).alias("_total")))
    level = (F.when(F.grouping("Region") == 1, "year")
              .when(F.grouping("State") == 1, "region")
              .when(F.grouping("ParkName") == 1, "state")
              .otherwise("park"))
    return (base.rollup("Year", "Region", "State", "ParkName")
                .agg(F.sum("_total").alias("total_visits"), level.alias("level"),
                     F.grouping("Year").alias("_all_years"))
                .where(F.col("_all_years") == 0)
                .select("Year", "level", "Region", "State", "ParkName", "total_visits"))


def decade_totals(yearly: DataFrame) -> DataFrame:
    """Visits per park and decade with the number of distinct years reported in it."""
    totals = park_year_totals(yearly)
    decade = (F.col("Year") - F.pmod(F.col("Year"), F.lit(10))).alias("decade")
    return (totals.select("ParkName", decade, "total")
                  .groupBy("ParkName", "decade")
                  .agg(F.sum("total").alias("total_visits"),
                       F.count(F.lit(1)).cast("int").alias("years_reported")))


def growth_streaks(yearly: DataFrame) -> DataFrame:
    """Each park's longest run of adjacent ``Increasing`` rows of the trend report.

    Adjacent means consecutive in the report's order (a missing year does not break a run);
    the earliest run wins a tie.
    """
    trend = visit_trend(yearly, ordered=False).where(F.col("ParkName").isNotNull())
    order = Window.partitionBy("ParkName").orderBy(F.col("Year").asc_nulls_last())
    numbered = trend.withColumn("_pos", F.row_number().over(order))
    rising = numbered.where(F.col("Trend") == "Increasing")
    runs = (rising.withColumn("_run", F.col("_pos") - F.row_number().over(
                        Window.partitionBy("ParkName").orderBy("_pos")))
                  .groupBy("ParkName", "_run")
                  .agg(F.count(F.lit(1)).cast("int").alias("streak_length"),
                       F.min("_pos").alias("_first"),
                       F.min_by("Year", "_pos").alias("streak_start"),
                       F.max_by("Year", "_pos").alias("streak_end")))
    best = Window.partitionBy("ParkName").orderBy(F.col("streak_length").desc(), F.col("_first"))
    return (runs.withColumn("_pick", F.row_number().over(best))
                .where(F.col("_pick") == 1)
                .select("ParkName", "streak_length", "streak_start", "streak_end"))


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of each unit against the calendar month before."""
    totals = unit_month_totals(monthly).withColumn(
        "_index", F.col("Year") * 12 + F.col("Month") - 1)
    with_prev = with_calendar_previous(totals, ["UnitCode"], "_index", "TotalVisits", "_prev")
    change = F.col("TotalVisits") - F.col("_prev")
    return with_prev.select("UnitCode", "Year", "Month", "TotalVisits",
                            change.alias("MonthlyChange"), trend_label(change).alias("Trend"))


def yearly_monthly_gap(yearly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each park-year's yearly total against the sum of its monthly rows."""
    y = (yearly.where(F.col("ParkName").isNotNull() & F.col("Year").isNotNull())
               .groupBy("ParkName", "Year")
               .agg(F.sum(to_count("RecreationVisits")).alias("yearly_total")))
    # Months present are kept as a 12-bit mask, so one partial aggregation counts them.
    m = (monthly.where(F.col("ParkName").isNotNull() & F.col("Year").isNotNull())
                .select("ParkName", "Year", to_count("RecreationVisits").alias("_visits"),
                        month_number("Month").alias("_month"))
                .groupBy("ParkName", "Year")
                .agg(F.sum("_visits").alias("monthly_total"),
                     F.expr("bit_count(coalesce(bit_or(shiftleft(1, _month)), 0))").cast("int")
                      .alias("_months")))
    return (y.join(m, on=["ParkName", "Year"], how="full")
             .select("ParkName", "Year", "yearly_total", "monthly_total",
                     (F.col("yearly_total") - F.col("monthly_total")).alias("difference"),
                     F.coalesce(F.col("_months"), F.lit(0)).alias("months_reported")))


def region_visit_trend(yearly: DataFrame) -> DataFrame:
    """Year-over-year change of each region's visits against the calendar year before.

    Totals per Region and integer Year (NULL regions and non-integer years ignored); the
    change and percent change are NULL when the year before is absent (or zero, for percent).
    """
    rows = (yearly.where(F.col("Region").isNotNull())
                  .select("Region", int_or_null("Year").alias("Year"),
                          to_count("RecreationVisits").alias("_visits"))
                  .where(F.col("Year").isNotNull()))
    totals = rows.groupBy("Region", "Year").agg(F.sum("_visits").alias("total_visits"))
    with_prev = with_calendar_previous(totals, ["Region"], "Year", "total_visits", "prev_total")
    change = F.col("total_visits") - F.col("prev_total")
    return with_prev.select("Region", "Year", "total_visits", "prev_total", change.alias("change"),
                            F.try_divide(change.cast("double") * 100.0, F.col("prev_total").cast("double"))
                             .alias("pct_change"),
                            trend_label(change).alias("Trend"))


def monthly_yoy_change(monthly: DataFrame) -> DataFrame:
    """Change of each unit's monthly total against the same month of the year before.

    Comparing a month with itself a year earlier removes the seasonal swing that month-over-
    month changes carry.  The window holds one unit's totals for one calendar month.
    """
    totals = unit_month_totals(monthly)
    with_prev = with_calendar_previous(totals, ["UnitCode", "Month"], "Year", "TotalVisits",
                                       "prev_year_visits")
    change = F.col("TotalVisits") - F.col("prev_year_visits")
    return with_prev.select("UnitCode", "Year", "Month", "TotalVisits", "prev_year_visits",
                            change.alias("change"),
                            F.try_divide(change.cast("double") * 100.0,
                                         F.col("prev_year_visits").cast("double")).alias("pct_change"),
                            trend_label(change).alias("Trend"))


# Jobs over the tables stored under a root folder.

def run_region_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return region_year_totals(tables.visits_yearly(spark, root))


def run_state_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return state_year_totals(tables.visits_monthly(spark, root))


def run_park_type_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return park_type_year_totals(tables.visits_monthly(spark, root))


def run_region_share(spark: SparkSession, root: str) -> DataFrame:
    return region_share(tables.visits_yearly(spark, root))


def run_yoy_growth_rate(spark: SparkSession, root: str) -> DataFrame:
    return yoy_growth_rate(tables.visits_yearly(spark, root))


def run_rolling_three_year_average(spark: SparkSession, root: str) -> DataFrame:
    return rolling_three_year_average(tables.visits_yearly(spark, root))


def run_cumulative_visits(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_visits(tables.visits_yearly(spark, root))


def run_popularity_rank_change(spark: SparkSession, root: str) -> DataFrame:
    return popularity_rank_change(tables.visits_yearly(spark, root))


def run_peak_month_per_park_year(spark: SparkSession, root: str) -> DataFrame:
    return peak_month_per_park_year(tables.visits_monthly(spark, root))


def run_monthly_pivot(spark: SparkSession, root: str) -> DataFrame:
    return monthly_pivot(tables.visits_monthly(spark, root))


def run_visits_rollup(spark: SparkSession, root: str) -> DataFrame:
    return visits_rollup(tables.visits_yearly(spark, root))


def run_decade_totals(spark: SparkSession, root: str) -> DataFrame:
    return decade_totals(tables.visits_yearly(spark, root))


def run_growth_streaks(spark: SparkSession, root: str) -> DataFrame:
    return growth_streaks(tables.visits_yearly(spark, root))


def run_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_trend(tables.visits_monthly(spark, root))


def run_region_visit_trend(spark: SparkSession, root: str) -> DataFrame:
    return region_visit_trend(tables.visits_yearly(spark, root))


def run_monthly_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return monthly_yoy_change(tables.visits_monthly(spark, root))


def run_yearly_monthly_gap(spark: SparkSession, root: str) -> DataFrame:
    return yearly_monthly_gap(tables.visits_yearly(spark, root), tables.visits_monthly(spark, root))


# Reference SQL (DuckDB).

_YEAR = sql_int("Year")

REGION_YEAR_TOTALS_SQL = f"""
SELECT Region, Year, {sql_sum('RecreationVisits')} AS total_visits,
       COUNT(DISTINCT ParkName) AS parks
FROM visits_yearly GROUP BY Region, Year
"""

STATE_YEAR_TOTALS_SQL = f"""
WITH r AS (
  SELECT UnitCode, {_YEAR} AS Year, CAST(RecreationVisits AS BIGINT) AS v,
         list_distinct(list_filter(list_transform(string_split(State, ','), lambda x: trim(x)),
                                   lambda x: x <> '')) AS states
  FROM visits_monthly WHERE State IS NOT NULL AND {_YEAR} IS NOT NULL),
e AS (SELECT unnest(states) AS state, Year, UnitCode, v FROM r)
SELECT state, Year, CAST(SUM(v) AS BIGINT) AS total_visits, COUNT(DISTINCT UnitCode) AS units
FROM e GROUP BY state, Year
"""

PARK_TYPE_YEAR_TOTALS_SQL = f"""
SELECT ParkType, {_YEAR} AS Year, {sql_sum('RecreationVisits')} AS total_visits,
       COUNT(DISTINCT UnitCode) AS units
FROM visits_monthly WHERE {_YEAR} IS NOT NULL GROUP BY ALL
"""

REGION_SHARE_SQL = f"""
WITH p AS (
  SELECT ParkName, Region, Year, {sql_sum('RecreationVisits')} AS park_total
  FROM visits_yearly
  WHERE ParkName IS NOT NULL AND Region IS NOT NULL AND Year IS NOT NULL
  GROUP BY ParkName, Region, Year),
r AS (SELECT *, CAST(SUM(park_total) OVER (PARTITION BY Region, Year) AS BIGINT) AS region_total FROM p)
SELECT ParkName, Region, Year, park_total, region_total,
       CAST(park_total AS DOUBLE) / NULLIF(CAST(region_total AS DOUBLE), 0) AS share
FROM r
"""

YOY_GROWTH_RATE_SQL = f"""
WITH t AS ({SQL_PARK_YEAR_TOTALS})
SELECT a.ParkName, a.Year, a.total, b.total AS prev_total,
       (CAST(a.total - b.total AS DOUBLE) * 100.0) / NULLIF(CAST(b.total AS DOUBLE), 0) AS growth_pct
FROM t a LEFT JOIN t b ON a.ParkName = b.ParkName AND b.Year = a.Year - 1
"""

ROLLING_THREE_YEAR_AVERAGE_SQL = f"""
WITH t AS ({SQL_PARK_YEAR_TOTALS})
SELECT ParkName, Year, total,
       CAST(COUNT(total) OVER w AS INTEGER) AS years_used, AVG(total) OVER w AS avg3
FROM t
WINDOW w AS (PARTITION BY ParkName ORDER BY Year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_VISITS_SQL = f"""
WITH t AS ({SQL_PARK_YEAR_TOTALS})
SELECT ParkName, Year, total,
       CAST(SUM(total) OVER (PARTITION BY ParkName ORDER BY Year
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM t
"""

POPULARITY_RANK_CHANGE_SQL = f"""
WITH t AS ({SQL_PARK_YEAR_TOTALS}),
r AS (SELECT ParkName, Year, total,
             CAST(RANK() OVER (PARTITION BY Year ORDER BY total DESC) AS INTEGER) AS rank
      FROM t WHERE total IS NOT NULL)
SELECT a.ParkName, a.Year, a.total, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON a.ParkName = b.ParkName AND b.Year = a.Year - 1
"""

PEAK_MONTH_PER_PARK_YEAR_SQL = f"""
WITH t AS ({SQL_UNIT_MONTH_TOTALS}),
m AS (SELECT *, MAX(TotalVisits) OVER (PARTITION BY UnitCode, Year) AS top
      FROM t WHERE TotalVisits IS NOT NULL)
SELECT UnitCode, Year, Month, TotalVisits FROM m WHERE TotalVisits = top
"""

MONTHLY_PIVOT_SQL = f"""
WITH t AS ({SQL_UNIT_MONTH_TOTALS})
SELECT UnitCode, Year,
       {', '.join(f'CAST(SUM(TotalVisits) FILTER (WHERE Month = {m}) AS BIGINT) AS m{m}' for m in range(1, 13))},
       CAST(SUM(TotalVisits) AS BIGINT) AS year_total
FROM t GROUP BY UnitCode, Year
"""

VISITS_ROLLUP_SQL = """
WITH b AS (SELECT Year, Region, State, ParkName, CAST(RecreationVisits AS BIGINT) AS v FROM visits_yearly)
SELECT Year,
       CASE WHEN GROUPING(Region) = 1 THEN 'year' WHEN GROUPING(State) = 1 THEN 'region'
            WHEN GROUPING(ParkName) = 1 THEN 'state' ELSE 'park' END AS level,
       Region, State, ParkName, CAST(SUM(v) AS BIGINT) AS total_visits
FROM b GROUP BY ROLLUP (Year, Region, State, ParkName)
HAVING GROUPING(Year) = 0
"""

DECADE_TOTALS_SQL = f"""
WITH t AS ({SQL_PARK_YEAR_TOTALS})
SELECT ParkName, CAST(Year - (((Year % 10) + 10) % 10) AS INTEGER) AS decade,
       CAST(SUM(total) AS BIGINT) AS total_visits, CAST(COUNT(*) AS INTEGER) AS years_reported
FROM t GROUP BY ALL
"""

GROWTH_STREAKS_SQL = f"""
WITH t AS (
  SELECT ParkName, Year, {sql_sum('RecreationVisits')} AS total
  FROM visits_yearly WHERE ParkName IS NOT NULL GROUP BY ParkName, Year),
l AS (
  SELECT ParkName, Year,
         total - LAG(total) OVER (PARTITION BY ParkName ORDER BY Year ASC NULLS LAST) AS change,
         ROW_NUMBER() OVER (PARTITION BY ParkName ORDER BY Year ASC NULLS LAST) AS pos
  FROM t),
i AS (
  SELECT *, pos - ROW_NUMBER() OVER (PARTITION BY ParkName ORDER BY pos) AS run
  FROM l WHERE change > 0),
s AS (
  SELECT ParkName, run, CAST(COUNT(*) AS INTEGER) AS streak_length, MIN(pos) AS first,
         arg_min_null(Year, pos) AS streak_start, arg_max_null(Year, pos) AS streak_end
  FROM i GROUP BY ParkName, run),
b AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ParkName ORDER BY streak_length DESC, first) AS pick
  FROM s)
SELECT ParkName, streak_length, streak_start, streak_end FROM b WHERE pick = 1
"""

MONTHLY_TREND_SQL = f"""
WITH t AS ({SQL_UNIT_MONTH_TOTALS}),
p AS (
  SELECT a.UnitCode, a.Year, a.Month, a.TotalVisits, a.TotalVisits - b.TotalVisits AS MonthlyChange
  FROM t a LEFT JOIN t b ON a.UnitCode = b.UnitCode
       AND b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1)
SELECT *, CASE WHEN MonthlyChange IS NULL THEN 'No Data' WHEN MonthlyChange > 0 THEN 'Increasing'
               WHEN MonthlyChange < 0 THEN 'Decreasing' ELSE 'No Change' END AS Trend
FROM p
"""

YEARLY_MONTHLY_GAP_SQL = f"""
WITH y AS (
  SELECT ParkName, Year, {sql_sum('RecreationVisits')} AS yearly_total
  FROM visits_yearly WHERE ParkName IS NOT NULL AND Year IS NOT NULL GROUP BY ParkName, Year),
m AS (
  SELECT ParkName, Year, {sql_sum('RecreationVisits')} AS monthly_total,
         CAST(COUNT(DISTINCT {sql_month('Month')}) AS INTEGER) AS months
  FROM visits_monthly WHERE ParkName IS NOT NULL AND Year IS NOT NULL GROUP BY ParkName, Year)
SELECT COALESCE(y.ParkName, m.ParkName) AS ParkName, COALESCE(y.Year, m.Year) AS Year,
       y.yearly_total, m.monthly_total, y.yearly_total - m.monthly_total AS difference,
       COALESCE(m.months, 0) AS months_reported
FROM y FULL OUTER JOIN m ON y.ParkName = m.ParkName AND y.Year = m.Year
"""

_TREND_SQL = ("CASE WHEN change IS NULL THEN 'No Data' WHEN change > 0 THEN 'Increasing' "
              "WHEN change < 0 THEN 'Decreasing' ELSE 'No Change' END")

REGION_VISIT_TREND_SQL = f"""
WITH t AS (SELECT Region, {_YEAR} AS Year, {sql_sum('RecreationVisits')} AS total_visits
           FROM visits_yearly WHERE Region IS NOT NULL AND {_YEAR} IS NOT NULL GROUP BY 1, 2),
c AS (SELECT a.Region, a.Year, a.total_visits, b.total_visits AS prev_total,
             a.total_visits - b.total_visits AS change
      FROM t a LEFT JOIN t b ON a.Region = b.Region AND b.Year = a.Year - 1)
SELECT Region, Year, total_visits, prev_total, change,
       (CAST(change AS DOUBLE) * 100.0) / NULLIF(CAST(prev_total AS DOUBLE), 0) AS pct_change,
       {_TREND_SQL} AS Trend
FROM c
"""

MONTHLY_YOY_CHANGE_SQL = f"""
WITH t AS ({SQL_UNIT_MONTH_TOTALS}),
c AS (SELECT a.UnitCode, a.Year, a.Month, a.TotalVisits, b.TotalVisits AS prev_year_visits,
             a.TotalVisits - b.TotalVisits AS change
      FROM t a LEFT JOIN t b ON a.UnitCode = b.UnitCode AND a.Month = b.Month AND b.Year = a.Year - 1)
SELECT UnitCode, Year, Month, TotalVisits, prev_year_visits, change,
       (CAST(change AS DOUBLE) * 100.0) / NULLIF(CAST(prev_year_visits AS DOUBLE), 0) AS pct_change,
       {_TREND_SQL} AS Trend
FROM c
"""
