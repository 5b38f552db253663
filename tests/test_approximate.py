"""Estimates against exact answers computed by DuckDB, within the stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from parklens.plans.approximate import (EXACT_DISTINCT_UNITS_PER_YEAR_SQL, EXACT_REGION_TOTALS_SQL,
                                        EXACT_UNIT_MONTH_TOTALS_SQL, EXACT_UNIT_ROWS_SQL,
                                        approx_distinct_units_per_year, approx_heavy_units,
                                        approx_monthly_quantiles, heavy_hitters, sampled_region_totals)
from parklens.sources import tables
from tests.conftest import sf_dir
from tests.oracle import duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def monthly(spark):
    return tables.visits_monthly(spark, sf_dir(SCALE))


@pytest.fixture(scope="module")
def con():
    return duck(sf_dir(SCALE))


def test_distinct_units_within_five_percent(monthly, con):
    exact = {r[0]: (r[1], r[2]) for r in con.execute(EXACT_DISTINCT_UNITS_PER_YEAR_SQL).fetchall()}
    got = {r.Year: (r.units_estimate, r.rows) for r in approx_distinct_units_per_year(monthly).collect()}
    assert set(got) == set(exact)
    for year, (units, rows) in exact.items():
        assert abs(got[year][0] - units) <= 0.05 * units
        assert got[year][1] == rows


def test_quantiles_within_rank_tolerance(monthly, con):
    totals = {}
    for unit, _, _, total in con.execute(EXACT_UNIT_MONTH_TOTALS_SQL).fetchall():
        if total is not None:
            totals.setdefault(unit, []).append(total)
    got = approx_monthly_quantiles(monthly).collect()
    assert len(got) == len(totals)
    for r in got:
        values = sorted(totals[r.UnitCode])
        n = len(values)
        assert r.months == n
        slack = max(1.0, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= slack + 1


def test_heavy_units_bounds(monthly, con):
    exact = {u: c for u, c, _ in con.execute(EXACT_UNIT_ROWS_SQL).fetchall()}
    n = con.execute("SELECT COUNT(*) FROM visits_monthly").fetchone()[0]
    got = {r.UnitCode: r.est_rows for r in approx_heavy_units(monthly).collect()}
    for unit, count in exact.items():
        if count >= 0.01 * n:
            assert unit in got
        if count < 0.009 * n:
            assert unit not in got
    for unit, est in got.items():
        assert abs(est - exact[unit]) <= 0.001 * n


def test_heavy_hitters_with_one_key_holding_a_third_of_rows(spark):
    # Made-up keys: 'hot' holds a third of the rows, spread over every partition.
    df = (spark.range(0, 90_000, numPartitions=12)
               .select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                        .otherwise((F.col("id") % 997).cast("string")).alias("k")))
    got = {r.item: r.est_count for r in heavy_hitters(df, "k", support=0.01, error=0.0005).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 30_000) <= 0.0005 * 90_000


def test_sampled_totals_close_to_exact(monthly, con):
    exact = sum(r[2] or 0 for r in con.execute(EXACT_REGION_TOTALS_SQL).fetchall())
    rows = con.execute(EXACT_REGION_TOTALS_SQL).fetchall()
    est = sampled_region_totals(monthly, fraction=0.2, seed=7).agg(
        F.sum("est_visits"), F.sum("sampled_rows")).first()
    assert math.isclose(est[0], exact, rel_tol=0.1)
    assert math.isclose(est[1], 0.2 * sum(r[3] for r in rows), rel_tol=0.1)
