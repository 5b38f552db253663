"""Building blocks shared by the plans: the standard totals of the visit reports.

Each helper states one grouping rule once, so every report that says "totals as in the trend
report" computes them the same way.  SQL fragments with the same meaning, for DuckDB, sit
beside them and are used by the reference queries of the plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parklens.functions.text import int_or_null, month_number, to_count
from parklens.operators.aggregate import total_by


def park_year_totals(yearly: DataFrame, alias: str = "total") -> DataFrame:
    """Totals per exact ``ParkName`` and integer ``Year``; NULL names and non-integer years ignored."""
    rows = (yearly.where(F.col("ParkName").isNotNull())
                  .withColumn("Year", int_or_null("Year"))
                  .where(F.col("Year").isNotNull()))
    return total_by(rows, ["ParkName", "Year"], alias=alias)


def unit_month_totals(monthly: DataFrame, alias: str = "TotalVisits") -> DataFrame:
    """Totals per exact ``UnitCode``, integer ``Year`` and ``Month`` 1-12 (``07`` is 7).

    Rows with a NULL unit, or a year or month that is not a valid integer, are dropped.
    """
    rows = (monthly.where(F.col("UnitCode").isNotNull())
                   .select("UnitCode",
                           int_or_null("Year").alias("Year"),
                           month_number("Month").alias("Month"),
                           to_count("RecreationVisits").alias("_visits"))
                   .where(F.col("Year").isNotNull() & F.col("Month").isNotNull()))
    return rows.groupBy("UnitCode", "Year", "Month").agg(F.sum("_visits").alias(alias))


# DuckDB equivalents of the text rules, used in reference SQL.
def sql_int(column: str) -> str:
    """DuckDB: integer text as INTEGER, else NULL (guards DuckDB's rounding of ``12.7``)."""
    return (f"CASE WHEN regexp_matches({column}, '^\\s*[+-]?[0-9]+\\s*$') "
            f"THEN TRY_CAST(trim({column}) AS INTEGER) END")


def sql_month(column: str) -> str:
    """DuckDB: month text as 1-12, else NULL."""
    m = sql_int(column)
    return f"CASE WHEN ({m}) BETWEEN 1 AND 12 THEN ({m}) END"


def sql_sum(column: str) -> str:
    """DuckDB: BIGINT sum of count text."""
    return f"CAST(SUM(CAST({column} AS BIGINT)) AS BIGINT)"


SQL_PARK_YEAR_TOTALS = f"""
SELECT ParkName, {sql_int('Year')} AS Year, {sql_sum('RecreationVisits')} AS total
FROM visits_yearly
WHERE ParkName IS NOT NULL AND {sql_int('Year')} IS NOT NULL
GROUP BY ParkName, {sql_int('Year')}
"""

SQL_UNIT_MONTH_TOTALS = f"""
SELECT UnitCode, {sql_int('Year')} AS Year, {sql_month('Month')} AS Month,
       {sql_sum('RecreationVisits')} AS TotalVisits
FROM visits_monthly
WHERE UnitCode IS NOT NULL AND {sql_int('Year')} IS NOT NULL AND {sql_month('Month')} IS NOT NULL
GROUP BY ALL
"""
