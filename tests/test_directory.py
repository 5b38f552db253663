"""The dated park directory: any order of arrival, against plain Python; visits as of their month."""

import itertools
import json
import random
import tempfile
from datetime import date, datetime, timedelta

import pytest

from parklens.plans.crawls import crawl_endpoints, crawls, listed_records
from parklens.plans.directory import (CHANGES_SCHEMA, park_directory_history, run_park_directory_history, take_in_crawls,
                                      versions, visits_as_of_month)
from parklens.sources.files import read_csv
from parklens.sources.tables import VISITS_BY_MONTH, text_schema
from tests.conftest import sf_dir

START = datetime(2026, 1, 5)
RESPONSE_SCHEMA = ("response_id long, endpoint string, section long, fetched_at timestamp, start int, "
                   "http_status int, body string")


def _response(number, week, records, section=0, endpoint="parks", total=None):
    """A made-up answer that holds a whole crawl."""
    body = json.dumps({"total": str(len(records) if total is None else total), "limit": "50", "start": "0",
                       "data": records})
    return (number, endpoint, section, START + timedelta(weeks=week), 0, 200, body)


def _plain_versions(crawled):
    """``crawled`` maps (section, time) to {id: state}; versions by a loop over each section's crawls."""
    found = set()
    for section in {s for s, _ in crawled}:
        times = sorted(t for s, t in crawled if s == section)
        for park in {p for (s, _), shown in crawled.items() if s == section for p in shown}:
            states = [crawled[section, t].get(park) for t in times]
            for state, run in itertools.groupby(range(len(times)), key=lambda i: states[i]):
                run = list(run)
                if state is not None:
                    until = times[run[-1] + 1] if run[-1] + 1 < len(times) else None
                    found.add((section, park, *state, times[run[0]], until))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_crawls_in_any_order_give_the_same_history(spark, seed):
    draw = random.Random(seed)
    crawled = {(s, START + timedelta(weeks=w)): {
        p: (draw.choice(["Elm", "Elm Park", None]), "code", None, draw.choice([None, "Park"]))
        for p in ["A", "B", "C", None] if draw.random() < 0.7} for s in (0, 1) for w in range(6)}
    order = list(crawled)
    draw.shuffle(order)
    changes = spark.createDataFrame([], CHANGES_SCHEMA)
    for batch in (order[:5], order[5:6], order[3:9], order[9:]):  # some crawls come twice
        times = spark.createDataFrame(batch, "section long, fetched_at timestamp")
        listed = spark.createDataFrame([(*key, p, *state) for key in batch for p, state in crawled[key].items()],
                                       "section long, fetched_at timestamp, id string, fullName string, "
                                       "parkCode string, states string, designation string")
        changes = spark.createDataFrame(take_in_crawls(changes, times, listed).collect(), CHANGES_SCHEMA)
    rows = [tuple(r) for r in versions(changes).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_versions(crawled)


def test_stored_history_takes_in_late_and_completed_crawls(spark):
    storage = tempfile.mkdtemp(prefix="run-history-")
    elm, oak = [{"id": "E", "fullName": "Elm"}], [{"id": "E", "fullName": "Oak", "designation": ""}]

    def take_in(*responses):
        rows = park_directory_history(spark, spark.createDataFrame(responses, RESPONSE_SCHEMA), storage).collect()
        return sorted((r.full_name, (r.valid_from - START).days // 7, r.valid_to and (r.valid_to - START).days // 7)
                      for r in rows)

    assert take_in(_response(1, 0, elm), _response(2, 4, elm)) == [("Elm", 0, None)]
    assert take_in(_response(3, 2, oak, total=2)) == [("Elm", 0, None)]  # incomplete
    late = [("Elm", 0, 2), ("Elm", 4, None), ("Oak", 2, 4)]
    assert take_in(_response(4, 2, oak)) == late
    assert take_in(_response(4, 2, oak)) == late


def test_history_of_stored_crawls(spark):
    responses = spark.read.parquet(f"{sf_dir()}/endpoint_pages.parquet").where("endpoint = 'parks'")
    found = crawls(responses).where("complete")
    crawled = {(r.section, r.fetched_at): {} for r in found.collect()}
    for r in listed_records(responses, found, "parks").collect():
        crawled[r.section, r.fetched_at][r.id] = tuple(v or None for v in (r.fullName, r.parkCode, r.states, r.designation))
    assert {tuple(r) for r in run_park_directory_history(spark, sf_dir()).collect()} == _plain_versions(crawled)


def test_visits_meet_the_versions_of_their_month(spark):
    dated = [("1", "Old", None, "abcd", date(1990, 1, 1), date(1990, 3, 1)),
             ("1", "New", "Park", "ABCD", date(1990, 3, 2), None),
             ("2", "Twin", None, "abcd", date(1990, 2, 1), date(1990, 2, 2)),
             ("3", "Nameless", None, None, date(1980, 1, 1), None)]
    visits = [("x", code, None, None, None, year, month, "1")
              for code in ("ABCD", "abcd", None, "none") for year in ("1989", "1990", "n/a", None)
              for month in ("1", "02", "3", "4", "13", None)] * 2
    got = visits_as_of_month(
        spark.createDataFrame(visits, VISITS_BY_MONTH.schema),
        spark.createDataFrame(dated, "park_id string, full_name string, designation string, park_code string, "
                                     "valid_from date, valid_to date"))
    expected = []
    for row in visits:
        try:
            day = date(int(row[5]), int(row[6]), 1)
        except (TypeError, ValueError):
            day = None
        met = [(i, n, d, f) for i, n, d, c, f, t in dated
               if day and row[1] and c and c.lower() == row[1].lower() and f <= day and (t is None or day < t)]
        expected += [(*row, *version) for version in met or [(None,) * 4]]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_empty_complete_crawl_empties_the_landing(spark):
    storage = tempfile.mkdtemp(prefix="run-crawls-")
    schema = text_schema(["id", "name"])
    sites = [{"id": "1", "name": "Camp"}]

    def land(*responses):
        crawl_endpoints(spark, spark.createDataFrame(responses, RESPONSE_SCHEMA), storage)
        return sorted(r.section for r in spark.read.option("header", True).csv(f"{storage}/raw/endpoints/campgrounds").collect())

    full = [_response(i, 0, sites, section=i, endpoint="campgrounds") for i in (1, 2)]
    assert land(*full) == [1, 2]
    assert land(*full, _response(3, 1, [], section=1, endpoint="campgrounds")) == [2]
    assert read_csv(spark, f"{storage}/raw/endpoints/campgrounds/section=2", schema).count() == 1
