"""Damaged names against a list of parks, some of which it lacks."""

import itertools
import math
import random

import pytest

from parklens.functions.text import name_key
from parklens.plans import matching
from parklens.plans.matching import learn_odds, match_names
from parklens.sources import tables
from tests.conftest import sf_dir


@pytest.mark.parametrize("damage", ["swap", "drop", "retype"])
def test_damaged_names_find_their_park(spark, damage):
    draw = random.Random(damage)
    units = tables.park_units(spark, sf_dir("sf0.01"))
    keys = {r.park_code: (r.key, r.states) for r in units.select("park_code", "states", name_key("full_name").alias("key")).collect()}
    names = []
    for code, (name, states) in keys.items():
        letters = list(name)
        for _ in range(3):  # made-up misspellings
            i = draw.randrange(len(letters) - 1)
            if damage == "swap":
                letters[i:i + 2] = letters[i:i + 2][::-1]
            elif damage == "drop":
                del letters[i]
            else:
                letters[i] = draw.choice("abcdefgh")
        names.append((code, "".join(letters).upper(), states if draw.random() < 0.8 else None, 1))
    listed = {code for code in keys if draw.random() < 0.8}
    got = match_names(spark.createDataFrame([*names, names[0]], "code string, ParkName string, State string, park int"),
                      units.where(units.park_code.isin(list(listed)))).collect()
    assert len(got) == len(names) + 1
    found = [r for r in got if r.park_code]
    right = sum(r.code == r.park_code for r in found)
    assert right >= 0.97 * len(found) and right >= 0.95 * sum(r.code in listed for r in got)
    assert abs(sum(r.probability for r in found) / len(found) - right / len(found)) < 0.05


def test_names_without_a_candidate(spark):
    units = spark.createDataFrame([("0", "x", "Elm Park", "elma", None), ("1", "y", "Elm Park", "elmb", None)],
                                  "row_index string, park_id string, full_name string, park_code string, states string")
    names = spark.createDataFrame([(None, "AZ"), ("", None), ("Zzz", "AZ"), ("elm  PARK", None)], "ParkName string, State string")
    rows = {r.ParkName: r for r in match_names(names, units).collect()}
    assert len(rows) == 4 and all(rows[n].park_code is None and rows[n].probability == 0 for n in (None, "", "Zzz"))
    assert 0 < rows["elm  PARK"].probability <= 0.5  # two parks have that name
    assert all(r.probability == 0 for r in match_names(names, units.limit(0)).collect())


def test_odds_are_learnt_from_the_pairs():
    # Made-up pairs: 100 matches agree in each respect nine times in ten, 400 others once in ten.
    patterns = {}
    for levels in itertools.product((0, 5), (0, 1), (0, 1)):
        agree = levels.count(0)
        patterns[levels] = 100 * 0.9 ** agree * 0.1 ** (3 - agree) + 400 * 0.1 ** agree * 0.9 ** (3 - agree)
    odds = learn_odds(patterns, 400)
    for levels, value in odds.items():
        assert math.isclose(math.log(value), math.log(0.25) + (2 * levels.count(0) - 3) * math.log(9), abs_tol=0.2)
    assert learn_odds({}, 3) == {}


def test_blocks_do_not_change_the_answers(spark, monkeypatch):
    units = tables.park_units(spark, sf_dir("sf0.01"))
    names = tables.visits_yearly(spark, sf_dir("sf0.01")).select("ParkName", "State").distinct()
    whole = sorted(match_names(names, units).collect(), key=str)
    monkeypatch.setattr(matching, "NAMES_AT_ONCE", 50)
    monkeypatch.setattr(matching, "PARKS_AT_ONCE", 30)
    split = sorted(match_names(names, units).collect(), key=str)
    assert [r[:3] for r in split] == [r[:3] for r in whole]
    assert all(math.isclose(a.probability, b.probability, abs_tol=1e-3) for a, b in zip(split, whole, strict=True))
