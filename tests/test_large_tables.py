"""Reports whose rows stay where they are, or leave their tasks before they fill the memory."""

import pytest

from parklens.operators import aggregate
from parklens.plans import activities, directory, quality
from parklens.sources import rest, tables
from tests.conftest import sf_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def monthly(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield tables.visits_monthly(spark, sf_dir())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_blocks_of_parks_do_not_change_the_alternatives(spark, monkeypatch):
    whole = sorted(activities.run_quieter_alternatives(spark, sf_dir("sf0.01")).collect())
    monkeypatch.setattr(activities, "PARKS_AT_ONCE", 2)
    assert whole and sorted(activities.run_quieter_alternatives(spark, sf_dir("sf0.01")).collect()) == whole


def test_dated_names_do_not_move_the_visits(spark, monthly):
    versions = spark.createDataFrame([], "park_code string, park_id string, full_name string, designation string, "
                                         "valid_from date, valid_to date")
    assert "SortMergeJoin" not in _plan(directory.visits_as_of_month(monthly, versions))


def test_parks_by_name_do_not_move_the_visits(spark, monthly):
    found = activities.park_visits_enriched_by_name(monthly, tables.park_units(spark, sf_dir()))
    assert "SortMergeJoin" not in _plan(found)


def test_parks_by_code_do_not_move_the_visits(spark, monthly):
    assert "SortMergeJoin" not in _plan(activities.park_visits_enriched(monthly, tables.park_units(spark, sf_dir())))


def test_answers_are_not_gathered_in_arrow_batches(spark):
    assert "ArrowEvalPython" not in _plan(rest.fetch(spark.createDataFrame([("data:,x",)], "url string")))


def test_different_rows_are_not_gathered_where_they_are_read(spark, monthly):
    assert "HashAggregate" not in _plan(quality.duplicate_monthly_rows(monthly)).rsplit("Exchange", 1)[1]
