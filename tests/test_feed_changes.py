"""The change log of the feed on made-up fetches, one of which lists no park."""

import json
from datetime import datetime

from parklens.plans.feed import activity_feed_changes, quarantine


def pages(spark, fetches):
    rows = [(i, datetime(2026, 6, 1, i), datetime(2026, 6, 1, i), 1, 200, body) for i, body in enumerate(fetches)]
    return spark.createDataFrame(rows + rows[:1], "response_id long, fetched_at timestamp, received_at timestamp, "
                                                  "page int, http_status int, body string")


def body(*parks):
    return json.dumps({"data": [{"id": "A", "name": "Hiking", "parks": [{"parkCode": p} for p in parks]}]})


def test_empty_fetch_removes_and_next_one_adds(spark):
    changes = activity_feed_changes(pages(spark, [body("elm"), '{"data": []}', body("elm")]))
    assert sorted((r.fetched_at.hour, r.change, r.id, r.park_parkCode) for r in changes.collect()) == [
        (1, "removed", "A", "elm"), (2, "added", "A", "elm")]


def test_unusable_pages_are_set_aside_once(spark):
    bad = quarantine(pages(spark, ['{"data": []} trailing', body("elm"), body("elm")[:-4]]))
    assert sorted((r.response_id, r.reason) for r in bad.collect()) == [(0, "invalid_body"), (2, "invalid_body")]
