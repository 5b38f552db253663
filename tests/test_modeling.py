"""Forecast and seasonal segments against brute-force Python on small made-up series."""

import math
import os

from pyspark.sql import functions as F

from parklens.functions.text import int_or_null
from parklens.plans.common import unit_month_totals
from parklens.plans.modeling import monthly_visit_forecast, seasonality_segments, trend_fit
from parklens.sources import tables
from tests.conftest import DATA_DIR

M_SCHEMA = ("ParkName string, UnitCode string, ParkType string, Region string, State string, "
            "Year string, Month string, RecreationVisits string")


def _rows(unit, series):
    return [("P", unit, "Park", "R", "S", str(y), str(m), None if v is None else str(v))
            for (y, m), v in series.items()]


def test_forecast_matches_brute_force(spark):
    series = {}
    for y in range(2015, 2021):
        for m in range(1, 13):
            series[(y, m)] = 100 * m + 10 * (y - 2015)
    series[(2020, 12)] = None  # a NULL count is ignored
    df = spark.createDataFrame(_rows("AAA", series), M_SCHEMA)
    got = {(r.Year, r.Month): r.forecast for r in monthly_visit_forecast(df, fading=0.25).collect()}
    valid = {k: v for k, v in series.items() if v is not None}
    last = max(y * 12 + m - 1 for (y, m) in valid)
    assert len(got) == 12
    for h in range(1, 13):
        y, m = (last + h) // 12, (last + h) % 12 + 1
        weighted = [(0.25 ** (2020 - yy), v) for (yy, mm), v in valid.items() if mm == m]
        expected = sum(w * v for w, v in weighted) / sum(w for w, _ in weighted)
        assert math.isclose(got[(y, m)], expected, rel_tol=1e-12)


def test_segments(spark):
    summer = {(2020, m): (1000 if m in (6, 7, 8) else 10) for m in range(1, 13)}
    flat = {(2020, m): 100 for m in range(1, 13)}
    winter = {(2020, m): (300 if m in (12, 1, 2) else 120 if m == 3 else 60) for m in range(1, 13)}
    df = spark.createDataFrame(_rows("SUM", summer) + _rows("FLT", flat) + _rows("WIN", winter), M_SCHEMA)
    got = {r.UnitCode: r.segment for r in seasonality_segments(df).collect()}
    assert got == {"SUM": "summer-peaked", "FLT": "year-round", "WIN": "winter-peaked"}


def test_trend_fit_exact_line(spark):
    rows = [(f"P{k}", "R", "S", str(y), str(1000 + 50 * (y - 2000) * k)) for k in (1, 2) for y in range(2000, 2005)]
    rows += [("Flat", "R", "S", str(y), "7") for y in range(2000, 2004)]
    df = spark.createDataFrame(rows, "ParkName string, Region string, State string, Year string, RecreationVisits string")
    got = {r.ParkName: r for r in trend_fit(df).collect()}
    assert math.isclose(got["P2"].slope, 100.0) and math.isclose(got["P2"].r2, 1.0)
    assert math.isclose(got["P1"].level_2023, 1000 + 50 * 23)
    assert got["Flat"].r2 is None and got["Flat"].slope == 0.0


def test_forecast_beats_baselines_on_a_held_out_year(spark):
    monthly = tables.visits_monthly(spark, os.path.join(DATA_DIR, "sf0.01"))
    train = monthly.where(int_or_null("Year") < 2023)
    actual = unit_month_totals(monthly).where((F.col("Year") == 2023) & F.col("TotalVisits").isNotNull())
    history = unit_month_totals(train).where((F.col("Year") == 2022) & F.col("TotalVisits").isNotNull())
    flat = history.groupBy("UnitCode").agg(F.avg("TotalVisits").alias("flat"))
    last_year = history.select("UnitCode", "Month", F.col("TotalVisits").alias("last_year"))
    forecast = monthly_visit_forecast(train).where(F.col("Year") == 2023)
    joined = (actual.join(forecast, ["UnitCode", "Year", "Month"])
                    .join(flat, "UnitCode").join(last_year, ["UnitCode", "Month"]))
    mae = joined.agg(*[F.avg(F.abs(F.col(c) - F.col("TotalVisits"))).alias(c)
                       for c in ("forecast", "flat", "last_year")]).first()
    assert mae.forecast < mae.last_year < mae.flat


def test_forecast_uses_months_last_reported_long_ago(spark):
    history = {(2000, 7): 700} | {(y, 1): 100 for y in range(2000, 2015)}
    got = {r.Month: r.forecast for r in monthly_visit_forecast(
        spark.createDataFrame(_rows("OLD", history), M_SCHEMA)).collect()}
    assert got[7] == 700 and math.isclose(got[1], 100) and got[3] is None
