"""Report files with differing columns, and totals that follow restated years."""

import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parklens.plans import drops
from parklens.plans.drops import load_report_drops
from parklens.plans.feed import extract_activities
from parklens.plans.ingest import ingest
from parklens.plans.pipeline import main
from parklens.plans.restated import read_totals, revisions, take_in_delivery
from parklens.sources.tables import ACTIVITIES, FEED_PAGE_SCHEMA, VISITS_BY_MONTH


def _write(folder, name, text, encoding="utf-8"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as file:
        file.write(text)


# Made-up reports: another order, a byte order mark, a further column, quotes, padding and a line break.
FIRST = "ParkName,UnitCode,ParkType,Region,State,Year,Month,RecreationVisits\nElm,ELMA,,West,AZ,2001,07,5\nElm,ELMA,,West,AZ,2001,07,5\n"
SECOND = ('Year,Note,Month,RecreationVisits,ParkName,UnitCode,ParkType,Region,State\n'
          '2002,x,1,3,"Oak, ""Old""\nGrove ",OAKA,"",East,"AZ,UT"\n')
ROWS = [("Elm", "ELMA", None, "West", "AZ", "2001", "07", "5")] * 2 + [
    ('Oak, "Old"\nGrove ', "OAKA", None, "East", "AZ,UT", "2002", "1", "3")]


def test_report_files_are_loaded_by_header(spark, capsys):
    folder, storage = tempfile.mkdtemp(prefix="run-drops-"), tempfile.mkdtemp(prefix="run-lake-")
    _write(folder, "a.csv", FIRST)
    _write(os.path.join(folder, "sub"), "b.csv", SECOND, "utf-8-sig")
    _write(folder, "c.csv", "ParkName,Year,Month\nAsh,2001,1\n")
    _write(folder, "d.csv", "")
    stored, set_aside = load_report_drops(spark, folder, storage)
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, ROWS))
    lacking = {os.path.basename(file): names for file, names in set_aside.items()}
    assert lacking == {"c.csv": ["UnitCode", "ParkType", "Region", "State", "RecreationVisits"]}

    assert main(["load_report_drops", "--input", folder, "--root", storage]) == 0  # again: the same rows
    assert "lacks UnitCode, ParkType" in capsys.readouterr().out
    assert spark.table(VISITS_BY_MONTH.table).count() == 3

    _write(folder, "e.csv", FIRST + "Elm,too few fields\n")
    with pytest.raises(Exception):
        load_report_drops(spark, folder, storage)
    assert spark.table(VISITS_BY_MONTH.table).count() == 3


# Made-up reports: what follows a thousand plain rows, and whether several tasks may read the file.
@pytest.mark.parametrize("last, ends, shared", [
    ('"Oak, ""Old"" Grove ", OAKA,"",East,"AZ,UT",2002,01,3\n\nÉlm,,,,,,,\n', "\n", True),
    ('"Oak, ""Old"" Grove ", OAKA,"",East,"AZ,UT",2002,01,3\n\nÉlm,,,,,,,\n', "\r\n", True),
    ('"Oak\nGrove",OAKA,,East,AZ,2002,1,3\n', "\n", False),
    ("Oak\rGrove,OAKA,,East,AZ,2002,1,3\n", "\n", False),
    ("Oak,OAKA,,East,AZ,2002,1,3\r\n", "\n", False),
    ('Oak 5" tall,OAKA,,East,AZ,2002,1,"3\n4"\n', "\n", False),
])
def test_tasks_share_a_large_report(spark, monkeypatch, last, ends, shared):
    folder = tempfile.mkdtemp(prefix="run-drops-")
    header, row = FIRST.splitlines()[:2]
    text = "\n".join([header, *[f"{row}{n}" for n in range(1000)], last])
    _write(folder, "a.csv", text.replace("\n", ends), "utf-8-sig")
    whole = drops.read_drops(spark, folder, VISITS_BY_MONTH.columns)[0].collect()
    assert len(whole) > 1000
    monkeypatch.setattr(drops, "WHOLE_BYTES", 10_000, raising=False)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = drops.read_drops(spark, folder, VISITS_BY_MONTH.columns)[0]
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, whole))
        tasks = rows.select(F.spark_partition_id()).distinct().count()
        assert tasks > 3 if shared else tasks == 1
        if shared:
            _write(folder, "a.csv", text + "Elm,too few fields\n")
            with pytest.raises(Exception, match="MALFORMED"):
                drops.read_drops(spark, folder, VISITS_BY_MONTH.columns)[0].select("ParkName").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_unusable_reports_change_nothing(spark):
    folder, storage = tempfile.mkdtemp(prefix="run-drops-"), tempfile.mkdtemp(prefix="run-lake-")
    ingest(spark, spark.createDataFrame(ROWS, VISITS_BY_MONTH.schema), VISITS_BY_MONTH, storage)
    _write(folder, "c.csv", "ParkName,Year,Month\nAsh,2001,1\n")
    with pytest.raises(ValueError, match="no usable report"):
        load_report_drops(spark, folder, storage)
    assert spark.table(VISITS_BY_MONTH.table).count() == 3


def test_extract_keeps_line_breaks(spark):
    storage = tempfile.mkdtemp(prefix="run-lake-")
    body = '{"data": [{"id": "A", "name": "Hike, \\"far\\"", "parks": [{"fullName": "Two\\nLines"}]}]}'
    pages = spark.createDataFrame([(1, None, None, 1, 200, body)], FEED_PAGE_SCHEMA).selectExpr(
        "response_id", "timestamp'2026-01-01' AS fetched_at", "received_at", "page", "http_status", "body")
    landed = extract_activities(spark, pages, storage)
    for rows in (landed, ingest(spark, landed, ACTIVITIES, storage)):
        assert [(r.park_fullName, r.name) for r in rows.collect()] == [("Two\nLines", 'Hike, "far"')]


def _delivery(spark, *rows):
    return spark.createDataFrame([("x", unit, None, None, None, year, month, n) for unit, year, month, n in rows],
                                 VISITS_BY_MONTH.schema)


def test_deliveries_in_any_order_give_the_same_totals(spark):
    delivered = {
        1: _delivery(spark, ("A", "2001", "1", "5"), ("A", "2001", "01", "5"), ("B", "2001", "1", "7"), ("A", "2000", "2", None)),
        2: _delivery(spark, ("A", "2001", "1", "100"), (None, "2001", "1", "1"), ("A", "x", "1", "1")),
        3: _delivery(spark, ("A", "2001", "1", "6"), ("C", "2001", "1", "2"), ("A", "2002", "3", "4")),
    }
    expected = {("A", 2000, None, None, None, 1), ("A", 2001, 6, 10, -4, 3), ("C", 2001, 2, None, None, 3),
                ("A", 2002, 4, 4, 0, 3)}
    for order in itertools.permutations([1, 2, 3]):
        storage = tempfile.mkdtemp(prefix="run-totals-")
        for number in (*order, order[0]):
            totals = take_in_delivery(spark, delivered[number], number, storage)
        assert {tuple(r) for r in totals.collect()} == expected
    with pytest.raises(Exception):
        take_in_delivery(spark, _delivery(spark, ("A", "2001", "1", "n/a")), 4, storage)
    assert {tuple(r) for r in revisions(read_totals(spark, storage)).collect()} == expected
