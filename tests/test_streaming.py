"""Streaming feed jobs: stop and restart at any point, any arrival order, same final table."""

import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from parklens.sources.rest import follow_endpoint
from parklens.sources.tables import FEED_PAGE_SCHEMA
from parklens.streaming.feed import (ACTIVITY_FEED_LATEST_SQL, ACTIVITY_PARKS_PER_FETCH_SQL,
                                     LAND_FEED_PAGES_SQL, activity_feed_latest,
                                     activity_parks_per_fetch, land_feed_pages, page_stream,
                                     read_feed_latest, read_parks_per_fetch,
                                     run_activity_feed_latest, run_activity_parks_per_fetch,
                                     run_land_feed_pages)
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck

PARTS = 6


@pytest.fixture(scope="module")
def delivery_files():
    """The stored deliveries split, in arrival order, into several files."""
    table = pq.read_table(os.path.join(sf_dir(), "activity_pages.parquet"))
    folder = tempfile.mkdtemp(prefix="run-deliveries-")
    size = -(-table.num_rows // PARTS)
    names = []
    for i in range(PARTS):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _feed_in(folder, files):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def _run_in_two_legs(spark, files, start_job, order=None):
    files = list(files if order is None else order(files))
    work = tempfile.mkdtemp(prefix="run-stream-")
    incoming, target, checkpoint = (os.path.join(work, p) for p in ("in", "out", "ck"))
    _feed_in(incoming, files[:2])
    start_job(page_stream(spark, incoming, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    _feed_in(incoming, files[2:])  # more deliveries arrive while the job is stopped
    start_job(page_stream(spark, incoming, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    start_job(page_stream(spark, incoming, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    return target


def test_land_feed_pages_exactly_once_across_restarts(spark, delivery_files):
    target = _run_in_two_legs(spark, delivery_files, land_feed_pages)
    landed = spark.read.parquet(target)
    assert_same_rows(landed, duck(sf_dir()), LAND_FEED_PAGES_SQL)


def test_land_feed_pages_keeps_deliveries_picked_up_out_of_order(spark, delivery_files):
    # Deliveries span more than a day; files read newest first must still all land.
    target = _run_in_two_legs(spark, delivery_files, land_feed_pages, lambda fs: list(reversed(fs)))
    assert_same_rows(spark.read.parquet(target), duck(sf_dir()), LAND_FEED_PAGES_SQL)


def test_feed_latest_is_order_independent(spark, delivery_files):
    expected_sql = ACTIVITY_FEED_LATEST_SQL
    for order in (None, lambda fs: list(reversed(fs))):
        target = _run_in_two_legs(spark, delivery_files, activity_feed_latest, order)
        assert_same_rows(read_feed_latest(spark, target), duck(sf_dir()), expected_sql)


def test_parks_per_fetch_counts_late_pages(spark, delivery_files):
    target = _run_in_two_legs(spark, delivery_files, activity_parks_per_fetch,
                              lambda fs: [fs[3], fs[0], fs[5], fs[1], fs[4], fs[2]])
    assert_same_rows(read_parks_per_fetch(spark, target), duck(sf_dir()), ACTIVITY_PARKS_PER_FETCH_SQL)


@pytest.mark.parametrize("job, read, sql", [
    (activity_parks_per_fetch, read_parks_per_fetch, ACTIVITY_PARKS_PER_FETCH_SQL),
    (activity_feed_latest, read_feed_latest, ACTIVITY_FEED_LATEST_SQL),
])
def test_batch_replayed_after_a_crash_counts_once(spark, delivery_files, job, read, sql):
    work = tempfile.mkdtemp(prefix="run-replay-")
    incoming, target, checkpoint = (os.path.join(work, p) for p in ("in", "out", "ck"))
    _feed_in(incoming, delivery_files[:3])
    job(page_stream(spark, incoming, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    # Simulate a crash after the table stored the last batch but before Spark recorded it.
    commits = os.path.join(checkpoint, "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _feed_in(incoming, delivery_files[3:])
    job(page_stream(spark, incoming, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    assert_same_rows(read(spark, target), duck(sf_dir()), sql)


def test_stream_checkpoints_do_not_depend_on_the_application(spark):
    from parklens.session import stream_checkpoint_root
    root = stream_checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/") + "/streams"
    assert spark.sparkContext.getCheckpointDir() is None or not spark.sparkContext.getCheckpointDir().startswith(root)


def test_command_line_runs_a_stream_until_caught_up(spark):
    from parklens.streaming.feed import main
    work = tempfile.mkdtemp(prefix="run-cli-stream-")
    target, checkpoint = os.path.join(work, "out"), os.path.join(work, "ck")
    args = ["activity_feed_latest", "--source", sf_dir(), "--glob", "activity_pages.parquet",
            "--target", target, "--checkpoint", checkpoint]
    assert main(args) == 0 and main(args) == 0
    assert_same_rows(read_feed_latest(spark, target), duck(sf_dir()), ACTIVITY_FEED_LATEST_SQL)


def test_each_storage_root_gets_its_own_stream_progress(spark):
    from parklens.streaming.feed import run_activity_feed_latest
    before = spark.conf.get("parklens.storage.root")
    try:
        for _ in range(2):
            spark.conf.set("parklens.storage.root", tempfile.mkdtemp(prefix="run-storage-"))
            assert_same_rows(run_activity_feed_latest(spark, sf_dir()), duck(sf_dir()), ACTIVITY_FEED_LATEST_SQL)
    finally:
        spark.conf.set("parklens.storage.root", before)


@pytest.fixture(scope="module")
def split_table(delivery_files):
    """A root folder whose delivery table is a folder of several files."""
    root = tempfile.mkdtemp(prefix="run-split-")
    _feed_in(os.path.join(root, "activity_pages.parquet"), delivery_files)
    return root


@pytest.mark.parametrize("job, sql", [
    (run_activity_feed_latest, ACTIVITY_FEED_LATEST_SQL),
    (run_land_feed_pages, LAND_FEED_PAGES_SQL),
    (run_activity_parks_per_fetch, ACTIVITY_PARKS_PER_FETCH_SQL),
])
def test_stored_table_may_be_a_folder_of_files(spark, split_table, job, sql):
    for _ in range(2):
        assert_same_rows(job(spark, split_table), duck(sf_dir()), sql)


@pytest.mark.parametrize("job, sql", [
    (run_activity_parks_per_fetch, ACTIVITY_PARKS_PER_FETCH_SQL),
    (run_activity_feed_latest, ACTIVITY_FEED_LATEST_SQL),
    (run_land_feed_pages, LAND_FEED_PAGES_SQL),
])
def test_lost_output_is_built_again(spark, job, sql):
    before, storage = spark.conf.get("parklens.storage.root"), tempfile.mkdtemp(prefix="run-lost-")
    try:
        spark.conf.set("parklens.storage.root", storage)
        job(spark, sf_dir())
        os.rename(os.path.join(storage, "streams"), os.path.join(storage, "moved"))
        for _ in range(2):
            assert_same_rows(job(spark, sf_dir()), duck(sf_dir()), sql)
    finally:
        spark.conf.set("parklens.storage.root", before)


def test_endpoint_records_arrive_once_across_restarts(spark):
    served, work = tempfile.mkdtemp(prefix="run-pages-"), tempfile.mkdtemp(prefix="run-endpoint-")
    target, checkpoint = os.path.join(work, "out"), os.path.join(work, "ck")

    def serve(total):
        """Made-up answers of an endpoint with ``total`` records, for every request it may get."""
        for start in range(total + 1):
            for limit in (1, 2):
                data = [{"id": f"A{i}", "name": "x", "parks": []} for i in range(start, min(total, start + limit))]
                with open(os.path.join(served, f"{start}-{limit}.json"), "w") as file:
                    json.dump({"total": str(total), "limit": str(limit), "data": data}, file)

    def landed():
        pages = follow_endpoint(spark, f"file://{served}/{{start}}-{{limit}}.json", page_size=2)
        land_feed_pages(pages, target, checkpoint).awaitTermination()
        bodies = spark.read.schema(FEED_PAGE_SCHEMA).parquet(target).collect()
        return sorted(element["id"] for row in bodies for element in json.loads(row.body)["data"])

    for total in (3, 3, 6):
        serve(total)
        assert landed() == [f"A{i}" for i in range(total)]
    # The last batch wrote its pages, but Spark did not record it: the same records are fetched again.
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    serve(7)
    assert landed() == [f"A{i}" for i in range(6)]  # that run ends with the repeated batch
    assert landed() == [f"A{i}" for i in range(7)]
