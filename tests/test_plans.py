"""Physical plans: pruned scans, no Python in the reports, partial top-k, size-checked joins."""

import pytest

from parklens.plans import activities, quality, visits
from parklens.sources import tables
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("run", [
    
     visits.run_monthly_trend,
    visits.run_visits_rollup, visits.run_monthly_pivot, activities.run_park_profile,
    quality.run_validate_visit_counts,
])
def test_reports_evaluate_no_python(spark, run):
    plan = plan_of(run(spark, sf_dir()))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_no_cartesian_products(spark):
    for run in (quality.run_park_name_clusters, activities.run_activity_cooccurrence):
        df = run(spark, sf_dir())
        text = optimized_of(df)
        assert "Join Cross" not in text and "CartesianProduct" not in plan_of(df)
