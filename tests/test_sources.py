"""Round trips through the raw and processed zones, the catalog, feed parsing and REST pages."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parklens.sources.catalog import publish_table, register_folders, register_table
from parklens.sources.feed import entry_rows, usable_pages
from parklens.sources.files import conform, read_csv, write_csv, write_parquet
from parklens.sources.rest import mask_url, read_rest_pages
from parklens.sources.tables import ACTIVITIES, FEED_PAGE_SCHEMA, REVENUE_TYPED_SCHEMA, text_schema


def fresh(prefix="run-"):
    return tempfile.mkdtemp(prefix=prefix)


def test_csv_round_trip_keeps_quotes_commas_padding_and_nulls(spark):
    # Made-up park names with quotes, commas, ampersands, padding and a line break.
    rows = [("0", 'Birch, the "Old" Grove', " padded ", "AZ,UT"),
            ("1", "Alder's Point & Preserve", None, "ME"),
            ("2", "Two\nLines", "x", None)]
    schema = text_schema(["row_index", "full_name", "note", "states"])
    path = os.path.join(fresh(), "landing")
    write_csv(spark.createDataFrame(rows, schema), path)
    write_csv(spark.createDataFrame(rows, schema), path)  # a rerun replaces, never appends
    back = sorted(tuple(r) for r in read_csv(spark, path, schema, multi_line=True).collect())
    assert back == sorted(rows)


def test_csv_columns_are_found_by_name(spark):
    folder = fresh()
    with open(os.path.join(folder, "a.csv"), "w") as file:
        file.write(",Year,Extra,ParkName\n0,2001,x,Elm\n")
    rows = read_csv(spark, folder, text_schema(["row_index", "ParkName", "Year"])).collect()
    assert [tuple(r) for r in rows] == [("0", "Elm", "2001")]
    with pytest.raises(ValueError, match="Region"):
        read_csv(spark, folder, text_schema(["row_index", "Region"]))


def test_failed_write_keeps_the_previous_copy(spark):
    path = os.path.join(fresh(), "table")
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        write_parquet(spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3


def test_parquet_overwrite_and_dynamic_partitions(spark):
    path = os.path.join(fresh(), "t")
    df = spark.createDataFrame([("a", "2001"), ("b", "2002"), ("c", None)], "v string, Year string")
    write_parquet(df, path, ["Year"], dynamic_partitions=True)
    write_parquet(spark.createDataFrame([("z", "2002")], "v string, Year string"), path, ["Year"],
                  dynamic_partitions=True)
    back = sorted(tuple(r) for r in spark.read.schema("v string, Year string").parquet(path).collect())
    assert back == [("a", "2001"), ("c", None), ("z", "2002")]


def test_partitioned_table_keeps_text_ids_and_recovers_partitions(spark):
    path = os.path.join(fresh(), "acts")
    rows = [("ME", "alde", None, "Alder", None, "Ald", "007", "Hiking"),
            ("TX", "ceda", None, "Cedar", None, "Ced", None, "Caving")]
    df = spark.createDataFrame(rows, ACTIVITIES.schema)
    write_parquet(df, path, ["id"])
    name = "parks_activity_data_test"
    register_table(spark, name, ACTIVITIES.schema, path, ["id"])
    register_table(spark, name, ACTIVITIES.schema, path, ["id"])
    back = spark.table(name).select(*ACTIVITIES.columns)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert back.where(F.col("id") == "007").count() == 1


def test_register_folders_and_rerun(spark):
    root = fresh()
    write_parquet(spark.createDataFrame([(1, "x")], "n int, s string"), os.path.join(root, "a"))
    register_folders(spark, "curated_test", root)
    write_parquet(spark.createDataFrame([(1, "x"), (2, "y")], "n int, s string"), os.path.join(root, "a"))
    tables = register_folders(spark, "curated_test", root)
    assert tables["a"].count() == 2
    assert spark.table("curated_test.a").columns == ["n", "s"]


def test_registered_folders_unite_the_columns_of_all_files(spark):
    root = fresh()
    spark.createDataFrame([(1, "x")], "n int, s string").write.parquet(os.path.join(root, "a"))
    publish_table(spark.createDataFrame([("old",)], "v string"), "united_b", os.path.join(root, "b"))
    publish_table(spark.createDataFrame([("new",)], "v string"), "united_b", os.path.join(root, "b"))
    assert set(register_folders(spark, "united", root)) == {"a", "b"}
    # Later files: a wider type and another column; a new folder, partitioned.
    more = spark.createDataFrame([(2 ** 40, True)], "n long, extra boolean")
    more.write.mode("append").parquet(os.path.join(root, "a"))
    spark.createDataFrame([("z", "007")], "v string, k string").write.partitionBy("k").parquet(os.path.join(root, "c"))
    register_folders(spark, "united", root)
    rows = sorted(tuple(r) for r in spark.table("united.a").select("n", "s", "extra").collect())
    assert rows == [(1, "x", None), (2 ** 40, None, True)]
    assert dict(spark.table("united.a").dtypes)["n"] == "bigint"
    assert [r.v for r in spark.table("united.b").collect()] == ["new"]
    assert [tuple(r) for r in spark.table("united.c").collect()] == [("z", "007")]


def test_published_table_changes_only_when_complete(spark):
    folder = fresh()
    publish_table(spark.range(3), "published_test", folder)
    reader = spark.table("published_test")
    with pytest.raises(Exception, match="broken"):
        publish_table(spark.range(3).selectExpr("if(id = 2, raise_error('broken'), id) AS id"), "published_test", folder)
    assert spark.table("published_test").count() == 3
    publish_table(spark.range(5), "published_test", folder)
    assert (spark.table("published_test").count(), reader.count()) == (5, 3)  # a reader keeps the copy it began with
    for rows in ([("a", "1"), ("b", "2")], [("c", "2")]):
        publish_table(spark.createDataFrame(rows, "v string, k string"), "published_parts", folder, partition_by=["k"])
    assert [tuple(r) for r in spark.table("published_parts").collect()] == [("c", "2")]


def test_conform_raises_on_missing_column(spark):
    df = spark.createDataFrame([(2001, 5)], "Year int, Visitation int")
    with pytest.raises(ValueError, match="Visitor_Spending"):
        conform(df, REVENUE_TYPED_SCHEMA)


def _pages(spark, bodies):
    rows = [(i, None, None, i, status, body) for i, (status, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, received_at timestamp, "
                                     "page int, http_status int, body string")
    return df.select(*FEED_PAGE_SCHEMA.names)


def test_feed_parsing_skips_unusable_pages(spark):
    good = json.dumps({"total": "2", "limit": "1", "start": "0", "data": [
        {"id": "A1", "name": "Hiking", "parks": [
            {"states": "AZ,UT", "parkCode": "abcd", "designation": "", "fullName": 'Big "Rock", Park',
             "url": "https://example.org/abcd", "name": "Big Rock"},
            {"states": "ME", "parkCode": "efgh", "fullName": "Elm", "name": "Elm"}]},
        {"id": "A2", "name": "Caving", "parks": []}]})
    pages = _pages(spark, [(200, good), (200, good[: len(good) // 2]), (429, '{"error": {}}'),
                           (200, '{"error": "no data"}'), (200, '{"data": []} x')])
    assert usable_pages(pages).count() == 1
    rows = sorted(tuple(r) for r in entry_rows(pages).select(*ACTIVITIES.columns).collect())
    assert rows == [("AZ,UT", "abcd", None, 'Big "Rock", Park', "https://example.org/abcd", "Big Rock", "A1", "Hiking"),
                    ("ME", "efgh", None, "Elm", None, "Elm", "A1", "Hiking")]


def test_rest_pages_read_in_parallel_from_files(spark):
    folder = fresh()
    for page in (1, 2, 3):
        with open(os.path.join(folder, f"p{page}.json"), "w") as fh:
            fh.write(json.dumps({"page": page}))
    # A made-up key: it must reach the request headers but never the rows.
    df = read_rest_pages(spark, f"file://{folder}/p{{page}}.json", pages=4,
                         headers={"X-Api-Key": "made-up-key-for-test"})
    assert df.rdd.getNumPartitions() == 4
    rows = sorted(df.collect(), key=lambda r: r.page)
    assert [r.http_status for r in rows[:3]] == [200, 200, 200]
    assert json.loads(rows[1].body) == {"page": 2}
    assert rows[3].http_status is None
    assert all("made-up-key" not in (r.body or "") + r.url for r in rows)


def test_mask_url_hides_credentials():
    assert mask_url("https://x.org/a?api_key=SECRET&limit=5") == "https://x.org/a?api_key=***&limit=5"


def test_saved_responses_read_with_declared_schema(spark):
    folder = fresh()
    body = {"total": "1", "limit": "1", "start": "0",
            "data": [{"id": "A1", "name": "Hiking", "parks": [{"parkCode": "abcd", "fullName": "Made Up"}]}]}
    with open(os.path.join(folder, "page-1.json"), "w") as fh:
        json.dump(body, fh, indent=2)
    from parklens.sources.feed import read_saved_responses
    df = read_saved_responses(spark, folder)
    row = df.select(F.explode("data").alias("el")).select("el.id", F.explode("el.parks").alias("p")).first()
    assert row.id == "A1" and row.p.parkCode == "abcd" and row.p.url is None
