"""Hand-made rows and expected results of the reports that join several sources by code or name.

All parks, counts and API answers are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from parklens.plans import activities, crawls, economics
from parklens.sources.tables import (ACTIVITY_COLUMNS, PARK_UNIT_COLUMNS, REVENUE_RAW_COLUMNS, VISITS_MONTHLY_COLUMNS,
                                     VISITS_YEARLY_COLUMNS, text_schema)


def table(spark, columns, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], text_schema(columns))


def visit(unit, month="1", count="10", year="2020", name=None):
    return {"UnitCode": unit, "Month": month, "RecreationVisits": count, "Year": year, "ParkName": name}


def test_activity_visits_by_month(spark):
    monthly = table(spark, VISITS_MONTHLY_COLUMNS, visit("ALDE", "07", "30"), visit("alde", "7", "30", None),
                    visit("CEDA", "7", None), visit("CEDA", "8", "40"), visit("ALDE", "13", "99"), visit(None, "7", "5"))
    offered = table(spark, ACTIVITY_COLUMNS, {"park_parkCode": "alde", "id": "a", "name": "Hiking"},
                    {"park_parkCode": "alde", "id": "a", "name": "Hiking"},
                    {"park_parkCode": "Ceda", "id": "a", "name": "Hike"}, {"id": "b", "name": "Caving"})
    got = activities.activity_visits_by_month(monthly, offered).collect()
    assert sorted(tuple(r) for r in got) == [("a", 7, "Hike", 2, 60, 0.6), ("a", 8, "Hike", 1, 40, 0.4)]


def test_ids_by_code_and_by_name(spark):
    units = table(spark, PARK_UNIT_COLUMNS, {"park_id": "1", "full_name": "Alder", "park_code": "alde"},
                  {"park_id": "2", "full_name": "Cedar", "park_code": "ceda"},
                  {"park_id": "3", "full_name": "Cedar", "park_code": "cedx"})
    monthly = table(spark, VISITS_MONTHLY_COLUMNS, visit("ALDE", name="Alder"), visit("ALDE", name="Alder"),
                    visit("CEDA", name="Cedar"), visit("ALDE", name="alder"), visit(None, name="Alder"), visit("ZZ"))
    got = activities.park_visits_enriched_by_name(monthly, units)
    assert got.columns == [*VISITS_MONTHLY_COLUMNS, "ids_by_code", "ids_by_name", "agreement"]
    assert sorted((r.agreement, r.ids_by_code, r.ids_by_name) for r in got.collect()) == [
        ("code_only", ["1"], []), ("different", ["2"], ["2", "3"]), ("name_only", [], ["1"]), ("none", [], []),
        ("same", ["1"], ["1"]), ("same", ["1"], ["1"])]
    assert {tuple(r) for r in activities.agreement_counts(got).collect()} == {
        ("same", 2), ("code_only", 1), ("name_only", 1), ("different", 1), ("none", 1)}


def test_yearly_rows_get_the_code_of_their_name(spark):
    yearly = table(spark, VISITS_YEARLY_COLUMNS, *[{"ParkName": n, "Year": "2020"} for n in
                                                  ("ALDER  Park ", "Cedar", "Cedar", "Elm", None)])
    monthly = table(spark, VISITS_MONTHLY_COLUMNS, visit("ALDE", name="Alder Park"), visit("CEDA", name="cedar"))
    units = table(spark, PARK_UNIT_COLUMNS, {"full_name": "Alder  Park", "park_code": "alde"})
    offered = table(spark, ACTIVITY_COLUMNS, {"park_fullName": "Cedar", "park_parkCode": "cedx"})
    got = activities.yearly_visits_coded(yearly, monthly, units, offered).collect()
    assert sorted((str(r.ParkName), r.park_code, r.candidates) for r in got) == [
        ("ALDER  Park ", "alde", ["alde"]), ("Cedar", None, ["ceda", "cedx"]), ("Cedar", None, ["ceda", "cedx"]),
        ("Elm", None, []), ("None", None, [])]


def test_economic_figures_are_spread_by_visits(spark):
    report = {"report_year": "2020", "visitation": "100", "visitor_spending": "$1,000", "jobs_supported": "40",
              "total_output": "$2 thousand"}
    revenue = table(spark, REVENUE_RAW_COLUMNS, report, report, {**report, "jobs_supported": "80"}, {**report, "report_year": None})
    monthly = table(spark, VISITS_MONTHLY_COLUMNS, visit("A", "1", "10"), visit("A", "2", "20"), visit("B", "1", "10"),
                    visit("C", "1", None), visit(None, "1", "7"), visit("A", "1", "5", "2019"))
    got = economics.park_economic_contribution(revenue, monthly).collect()
    assert sorted(tuple(r) for r in got) == [
        ("A", 2020, 30, 0.75, 750.0, 30.0, None, 1500.0), ("A", 2020, 30, 0.75, 750.0, 60.0, None, 1500.0),
        ("B", 2020, 10, 0.25, 250.0, 10.0, None, 500.0), ("B", 2020, 10, 0.25, 250.0, 20.0, None, 500.0)]


WEEKS = [dt.datetime(2024, 1, d) for d in (1, 8, 15)]


def camp(number, code="alde", sites="5"):
    return {"id": str(number), "name": f"Camp {number}", "parkCode": code, "campsites": {"totalSites": sites}}


def answers(spark, *rows):
    """Rows of (week, start, status, total, records or body)."""
    made = [(i, "campgrounds", 0, WEEKS[week], start, status,
             data if isinstance(data, str) else json.dumps({"total": str(total), "limit": "2", "start": str(start), "data": data}))
            for i, (week, start, status, total, data) in enumerate(rows)]
    return spark.createDataFrame(made, "response_id long, endpoint string, section long, fetched_at timestamp, "
                                       "start int, http_status int, body string")


@pytest.fixture
def three_crawls(spark):
    return answers(
        spark,
        (0, 0, 200, 3, [camp(1), camp(2)]), (0, 2, 500, 3, "{}"), (0, 2, 200, 3, [camp(3, "CEDA", "")]),
        (0, 4, 200, 3, [camp(9)]),  # beyond the end
        (1, 0, 200, 5, [camp(1), camp(2)]), (1, 2, 200, 5, '{"total":"5","limit":"2","data":[]} x'),
        (2, 0, 503, 0, "busy"))


def test_crawls_find_their_own_end(spark, three_crawls):
    got = crawls.crawls(three_crawls).select(*crawls.SUMMARY_COLUMNS[2:]).collect()
    assert sorted(tuple(r) for r in got) == [
        (WEEKS[0], 3, 2, [], 3, True), (WEEKS[1], 5, 3, [2, 4], 2, False), (WEEKS[2], None, 1, [0], 0, False)]


def test_only_complete_crawls_replace_landed_records(spark, three_crawls):
    root = tempfile.mkdtemp(prefix="crawl-")
    landed = os.path.join(root, "raw", "endpoints", "campgrounds")

    def ids():
        return sorted(r.id for r in spark.read.option("header", True).csv(landed).collect())

    crawls.crawl_endpoints(spark, three_crawls, root)
    assert ids() == ["1", "2", "3"]
    crawls.crawl_endpoints(spark, three_crawls.where("fetched_at > '2024-01-02'"), root)
    assert ids() == ["1", "2", "3"]
    crawls.crawl_endpoints(spark, answers(spark, (2, 0, 200, 1, [camp(7)])), root)
    assert ids() == ["7"]


def test_camping_pressure(spark, three_crawls):
    monthly = table(spark, VISITS_MONTHLY_COLUMNS, visit("ALDE", "6", "50"), visit("alde", "5", "50"),
                    visit("ALDE", "1", "900", "2019"), visit("ALDE", "1", None, "2021"))
    got = crawls.camping_pressure(three_crawls, monthly).collect()
    assert sorted(tuple(r) for r in got) == [("alde", 2, 10, 2020, 5, 50, 5.0), ("ceda", 1, None, None, None, None, None)]
