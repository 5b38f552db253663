"""The submitted-job entry point over landed CSV tables."""

import json
import os
import tempfile

import pytest

from parklens.plans.pipeline import main
from parklens.sources import tables
from parklens.sources.files import write_csv
from tests.conftest import sf_dir


def test_refresh_exits_non_zero_when_a_load_fails(spark):
    landing = tempfile.mkdtemp(prefix="run-landing-")
    storage = tempfile.mkdtemp(prefix="run-lake-")
    write_csv(tables.visits_yearly(spark, sf_dir()), os.path.join(landing, "visits_yearly.csv"))
    assert main(["refresh_all", "--input", landing, "--root", storage]) == 1


def test_activities_from_url_to_landed_csv(spark):
    served = tempfile.mkdtemp(prefix="run-pages-")
    storage = tempfile.mkdtemp(prefix="run-lake-")
    # Made-up answers of an endpoint with five records, two on a page.
    for start in (0, 2, 4):
        data = [{"id": f"A{i}", "name": f"Activity {i}", "parks": [{"parkCode": "abcd", "fullName": "Made Up"}]}
                for i in range(start, min(5, start + 2))]
        with open(os.path.join(served, f"{start}.json"), "w") as file:
            json.dump({"total": "5", "limit": "2", "start": str(start), "data": data}, file)
    job = ["fetch_activities", "--url", f"file://{served}/{{start}}.json", "--root", storage]
    assert main(job) == 0
    landed = spark.read.option("header", True).csv(os.path.join(storage, "raw", "parks_data"))
    assert sorted(r.id for r in landed.collect()) == ["A0", "A1", "A2", "A3", "A4"]

    with open(os.path.join(served, "0.json"), "w") as file:
        json.dump({"total": "7", "limit": "2", "start": "0", "data": []}, file)
    with pytest.raises(RuntimeError, match="page 4"):  # announced, but it doesn't exist
        main(job)
    assert landed.count() == 5
