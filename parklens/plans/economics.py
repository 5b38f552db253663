"""Cleaning the system-wide economic report and the checks built on it.

The report is written for people: years such as `` 2024 (prelim.)``, counts with thousands
commas, and money such as ``$14.7 billion``.  ``clean_revenue`` gives the typed table; the
two ``parse_*`` views show, value by value, what each rule made of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.functions.text import grouped_int, int_or_null, money, money_legacy, ratio, to_count
from parklens.plans.common import sql_int, sql_sum
from parklens.sources import tables

COUNT_COLUMNS = ["visitation", "jobs_supported", "local_jobs"]
MONEY_COLUMNS = ["visitor_spending", "total_output"]


def clean_revenue(revenue_raw: DataFrame) -> DataFrame:
    """Typed economic table: ``Year, Visitation, Visitor_Spending, Jobs_Supported, Local_Jobs,
    Total_Output``; values that do not follow their format become NULL."""
    return revenue_raw.select(
        int_or_null("report_year").alias("Year"),
        grouped_int("visitation").alias("Visitation"),
        money("visitor_spending").alias("Visitor_Spending"),
        grouped_int("jobs_supported").alias("Jobs_Supported"),
        grouped_int("local_jobs").alias("Local_Jobs"),
        money("total_output").alias("Total_Output"),
    )


def _long_form(revenue_raw: DataFrame, columns: list[str]) -> DataFrame:
    """One row per input row and listed column: ``label, source, text``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("text")) for c in columns])
    return revenue_raw.select(F.col("report_year").alias("label"),
                              F.inline(pairs))


def parse_grouped_counts(revenue_raw: DataFrame) -> DataFrame:
    """Each count cell of the report with the integer read from it (NULL when unreadable)."""
    return _long_form(revenue_raw, COUNT_COLUMNS).withColumn("value", grouped_int("text"))


def parse_money_modes(revenue_raw: DataFrame) -> DataFrame:
    """Each money cell with the exact reading and the legacy single-precision reading."""
    return (_long_form(revenue_raw, MONEY_COLUMNS)
            .withColumn("dollars", money("text"))
            .withColumn("dollars_compat", money_legacy("text")))


def visits_vs_revenue(revenue_raw: DataFrame, monthly: DataFrame) -> DataFrame:
    """System-wide visitation of each economic report row against the monthly report's sum."""
    revenue = clean_revenue(revenue_raw).where(F.col("Year").isNotNull())
    per_year = (monthly.select(int_or_null("Year").alias("Year"),
                               F.col("RecreationVisits").cast("bigint").alias("_visits"))
                       .where(F.col("Year").isNotNull())
                       .groupBy("Year").agg(F.sum("_visits").alias("monthly_total")))
    return (revenue.join(per_year, on="Year", how="left")
                   .select("Year", "Visitation", "monthly_total",
                           ratio("monthly_total", "Visitation").alias("ratio")))


def park_economic_contribution(revenue_raw: DataFrame, monthly: DataFrame) -> DataFrame:
    """System-wide spending, jobs and output of each year, spread over the parks by their visits.

    A year that the economic report states in several versions gives a row per park and version.
    """
    versions = clean_revenue(revenue_raw).where(F.col("Year").isNotNull()).distinct()
    units = (monthly.select("UnitCode", int_or_null("Year").alias("Year"),
                            to_count("RecreationVisits").alias("_visits"))
                    .where(F.col("UnitCode").isNotNull() & F.col("Year").isNotNull())
                    .groupBy("UnitCode", "Year").agg(F.sum("_visits").alias("visits"))
                    .where(F.col("visits").isNotNull()))
    years = units.groupBy("Year").agg(F.sum("visits").alias("_all"))
    shares = units.join(years, on="Year").withColumn("visit_share", ratio("visits", "_all"))
    figures = {"spending": "Visitor_Spending", "jobs": "Jobs_Supported", "local_jobs": "Local_Jobs",
               "output": "Total_Output"}
    return shares.join(versions, on="Year").select(
        "UnitCode", "Year", "visits", "visit_share",
        *[(F.col("visit_share") * F.col(source)).alias(name) for name, source in figures.items()])


def run_park_economic_contribution(spark: SparkSession, root: str) -> DataFrame:
    return park_economic_contribution(tables.revenue_raw(spark, root), tables.visits_monthly(spark, root))


def run_parse_grouped_counts(spark: SparkSession, root: str) -> DataFrame:
    return parse_grouped_counts(tables.revenue_raw(spark, root))


def run_parse_money_modes(spark: SparkSession, root: str) -> DataFrame:
    return parse_money_modes(tables.revenue_raw(spark, root))


def run_visits_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    return visits_vs_revenue(tables.revenue_raw(spark, root), tables.visits_monthly(spark, root))


# Reference SQL (DuckDB).

def _sql_grouped_int(column: str) -> str:
    s = f"trim(replace({column}, ',', ''))"
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END"


_MONEY_RE = ("'(?i)^\\$\\s*((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\\.[0-9]+)?)"
             "\\s*(thousand|million|billion|trillion)?$'")


def _sql_money(column: str) -> str:
    s = f"trim({column})"
    number = f"replace(regexp_extract({s}, {_MONEY_RE}, 1), ',', '')"
    unit = f"lower(regexp_extract({s}, {_MONEY_RE}, 2))"
    exponent = (f"CASE {unit} WHEN 'thousand' THEN 3 WHEN 'million' THEN 6 "
                f"WHEN 'billion' THEN 9 WHEN 'trillion' THEN 12 ELSE 0 END")
    return (f"CASE WHEN regexp_matches({s}, {_MONEY_RE}) "
            f"THEN TRY_CAST({number} || 'e' || CAST({exponent} AS VARCHAR) AS DOUBLE) END")


def _sql_money_legacy(column: str) -> str:
    return (f"CAST(TRY_CAST(regexp_replace({column}, '[$, bilon]', '', 'g') AS FLOAT) AS DOUBLE)"
            f" * 1e9")


SQL_CLEAN_REVENUE = f"""
SELECT {sql_int('report_year')} AS Year,
       {_sql_grouped_int('visitation')} AS Visitation,
       {_sql_money('visitor_spending')} AS Visitor_Spending,
       {_sql_grouped_int('jobs_supported')} AS Jobs_Supported,
       {_sql_grouped_int('local_jobs')} AS Local_Jobs,
       {_sql_money('total_output')} AS Total_Output
FROM revenue_raw
"""

PARSE_GROUPED_COUNTS_SQL = f"""
WITH l AS (
  SELECT report_year AS label, 'visitation' AS source, visitation AS text FROM revenue_raw
  UNION ALL SELECT report_year, 'jobs_supported', jobs_supported FROM revenue_raw
  UNION ALL SELECT report_year, 'local_jobs', local_jobs FROM revenue_raw)
SELECT label, source, text, {_sql_grouped_int('text')} AS value FROM l
"""

PARSE_MONEY_MODES_SQL = f"""
WITH l AS (
  SELECT report_year AS label, 'visitor_spending' AS source, visitor_spending AS text FROM revenue_raw
  UNION ALL SELECT report_year, 'total_output', total_output FROM revenue_raw)
SELECT label, source, text, {_sql_money('text')} AS dollars,
       {_sql_money_legacy('text')} AS dollars_compat
FROM l
"""

ECONOMIC_IMPACT_SQL = f"""
WITH r AS ({SQL_CLEAN_REVENUE})
SELECT Year,
       CAST(Visitor_Spending AS DOUBLE) / NULLIF(CAST(Visitation AS DOUBLE), 0) AS SpendPerVisit,
       CAST(Total_Output AS DOUBLE) / NULLIF(CAST(Visitor_Spending AS DOUBLE), 0) AS OutputMultiplier,
       CAST(Local_Jobs AS DOUBLE) / NULLIF(CAST(Jobs_Supported AS DOUBLE), 0) AS LocalJobShare
FROM r
"""

VISITS_VS_REVENUE_SQL = f"""
WITH r AS ({SQL_CLEAN_REVENUE}),
m AS (SELECT {sql_int('Year')} AS Year, {sql_sum('RecreationVisits')} AS monthly_total
      FROM visits_monthly WHERE {sql_int('Year')} IS NOT NULL GROUP BY 1)
SELECT r.Year, r.Visitation, m.monthly_total,
       CAST(m.monthly_total AS DOUBLE) / NULLIF(CAST(r.Visitation AS DOUBLE), 0) AS ratio
FROM r LEFT JOIN m ON r.Year = m.Year
WHERE r.Year IS NOT NULL
"""
