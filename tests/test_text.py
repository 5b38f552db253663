"""Parsers of human-formatted text."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parklens.functions.text import (grouped_int, int_or_null, money, money_legacy, month_number,
                                     name_key, split_list, trend_label)

COUNTS = [("1,234,567", 1234567), ("42", 42), ("-1,000", -1000), ("3,000,000,000", None),
          ("12.7", None), ("n/a", None), (None, None), (" 248,192,836 ", 248192836), ("TBD", None)]

MONEY = [("$14.7 billion", 14700000000.0, 14699999809.265137),
         ("$8 billion", 8000000000.0, 8000000000.0),
         ("$1,000.5 billion", 1000500000000.0, 1000500000000.0),
         ("$5 million", 5000000.0, None),
         ("$980.4 million", 980400000.0, None),
         ("$1,200", 1200.0, 1200000000000.0),
         ("$2.5 Thousand", 2500.0, None),
         ("n/a", None, None),
         (None, None, None)]


def test_grouped_counts(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNTS], "text string")
    got = [r[0] for r in df.select(grouped_int("text")).collect()]
    assert got == [v for _, v in COUNTS]


def test_money_both_modes(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in MONEY], "text string")
    rows = df.select(money("text"), money_legacy("text")).collect()
    for (text, exact, legacy), (got_exact, got_legacy) in zip(MONEY, rows):
        assert got_exact == exact, text
        if legacy is None:
            assert got_legacy is None, text
        else:
            assert math.isclose(got_legacy, legacy, rel_tol=1e-15), text


def test_integer_text_and_months(spark):
    df = spark.createDataFrame([("07",), (" 2019 ",), ("12.7",), ("13",), ("0",), (None,), ("x",)], "t string")
    rows = df.select(int_or_null("t"), month_number("t")).collect()
    assert [tuple(r) for r in rows] == [(7, 7), (2019, None), (None, None), (13, None), (0, None),
                                        (None, None), (None, None)]


def test_name_key_split_and_trend(spark):
    df = spark.createDataFrame([("  Big   Bend\tPark ", "AZ, UT,,", 5), ("ÑANDÚ Park", None, None),
                                ("x", "", 0), ("y", "CA", -3)], "n string, s string, c long")
    rows = df.select(name_key("n"), split_list("s"), trend_label("c")).collect()
    assert [tuple(r) for r in rows] == [("big bend park", ["AZ", "UT"], "Increasing"),
                                        ("ñandú park", None, "No Data"),
                                        ("x", [], "No Change"), ("y", ["CA"], "Decreasing")]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-2_147_483_648, max_value=2_147_483_647))
def test_grouped_int_round_trip(spark, value):
    # Formatting with thousands commas and parsing back is the identity.
    df = spark.createDataFrame([(f"{value:,}",)], "t string")
    assert df.select(grouped_int("t")).first()[0] == value


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10**6), st.integers(min_value=0, max_value=9),
       st.sampled_from([("thousand", 3), ("million", 6), ("billion", 9), ("trillion", 12)]))
def test_money_round_trip(spark, whole, tenth, unit):
    # "$<whole>.<tenth> <unit>" reads back as the exact value rounded once to a double.
    word, power = unit
    text = f"${whole:,}.{tenth} {word}"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(money("t")).first()[0] == float(f"{whole}.{tenth}e{power}")


def test_strict_count_cast_fails_on_grouped_text(spark):
    from parklens.functions.text import to_count
    df = spark.createDataFrame([("1,234",)], "t string")
    with pytest.raises(Exception):
        df.select(F.sum(to_count("t"))).collect()
