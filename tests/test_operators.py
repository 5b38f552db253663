"""Generic operators against brute-force Python on generated tables with NULLs and ties."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parklens.operators.aggregate import total_by
from parklens.operators.series import competition_rank, peak_rows, with_calendar_previous

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.integers(min_value=2000, max_value=2006),
                          st.one_of(st.none(), st.integers(min_value=0, max_value=5))),
                max_size=30)


@settings(max_examples=20, deadline=None)
@given(ROWS)
def test_peak_rows_equals_join_with_group_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k string, y int, v int")
    got = sorted(map(tuple, peak_rows(df, ["k"], "v").collect()), key=repr)
    top = df.groupBy(F.col("k").alias("tk")).agg(F.max("v").alias("m"))
    joined = (df.join(top, F.col("k").eqNullSafe(F.col("tk")))
                .where(F.col("v") == F.col("m")).select("k", "y", "v"))
    assert got == sorted(map(tuple, joined.collect()), key=repr)


@settings(max_examples=20, deadline=None)
@given(ROWS, st.integers(min_value=1, max_value=4))
def test_competition_rank_with_limit(spark, rows, limit):
    df = spark.createDataFrame(rows, "k string, y int, v int").where(F.col("v").isNotNull())
    got = sorted(map(tuple, competition_rank(df, ["k"], "v", "r", limit=limit).collect()), key=repr)
    data = [r for r in rows if r[2] is not None]
    expected = []
    for k, y, v in data:
        rank = 1 + sum(1 for k2, _, v2 in data if k2 == k and v2 > v)
        if rank <= limit:
            expected.append((k, y, v, rank))
    assert got == sorted(expected, key=repr)


@settings(max_examples=20, deadline=None)
@given(ROWS)
def test_calendar_previous_and_totals(spark, rows):
    df = spark.createDataFrame([(k, y, None if v is None else str(v)) for k, y, v in rows],
                               "k string, y int, RecreationVisits string")
    totals = total_by(df, ["k", "y"])
    got = {(r.k, r.y): (r.total, r.prev) for r in
           with_calendar_previous(totals, ["k"], "y", "total", "prev").collect()}
    sums = {}
    for k, y, v in rows:
        cur = sums.get((k, y), None)
        sums[(k, y)] = cur if v is None else (cur or 0) + v
    expected = {key: (total, sums.get((key[0], key[1] - 1))) for key, total in sums.items()}
    assert got == expected
