"""Level shifts against all possible splits, and ranks that no single task computes."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parklens.operators.series import competition_rank, spread_rank
from parklens.plans.shifts import cheapest_split, visit_level_shifts
from parklens.sources.tables import VISITS_BY_YEAR


def _best_of_all(totals):
    """The cheapest split, by trying every one."""
    n = len(totals)
    usual = sum((b - a) ** 2 for a, b in itertools.pairwise(totals)) / (2 * (n - 1))
    costs = []
    for runs in range(n):
        for starts in itertools.combinations(range(1, n), runs):
            parts = [totals[a:b] for a, b in itertools.pairwise([0, *starts, n])]
            cost = sum((x - sum(part) / len(part)) ** 2 for part in parts for x in part) + 2 * usual * math.log(n) * runs
            costs.append((cost, runs, list(starts)))
    least = min(costs)[0]
    return min(c[1:] for c in costs if c[0] <= least * (1 + 1e-9) + 1e-9)[1]


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_split_is_the_best_of_all(seed):
    draw = random.Random(seed)
    levels = [draw.choice([10, 100, 1000]) for _ in range(3)]
    totals = [draw.choice(levels) + draw.randint(0, 20) * (seed % 3) for _ in range(draw.randint(2, 10))]
    split = cheapest_split(np.array(totals, float))
    assert split == _best_of_all(totals)
    assert split == cheapest_split(np.array(totals, float) * 3e6)


def test_equal_and_single_totals_never_shift():
    assert cheapest_split(np.array([5.0] * 9)) == cheapest_split(np.array([5.0])) == cheapest_split(np.array([])) == []
    assert cheapest_split(np.array([0.0, 0, 0, 0, 9, 9, 9, 9])) == [4]


def test_shifts_of_made_up_parks(spark):
    rows = [("Elm", None, None, str(year), str(n)) for year, n in
            zip(range(2000, 2012), [10, 11, 9, 10, 10, 50, 51, 49, 50, 0, 0, 0], strict=True) if year != 2003]
    rows += [("Elm", None, None, "2005", None), ("Oak", None, None, "2001", "3"), (None, None, None, "2001", "3"),
             ("Ash", None, None, "2001", None), ("Elm", None, None, "n/a", "900")]
    got = sorted(tuple(r) for r in visit_level_shifts(spark.createDataFrame(rows, VISITS_BY_YEAR.schema)).collect())
    assert got == [("Elm", 2005, 4, 10.0, 50.0, 400.0), ("Elm", 2009, 3, 50.0, 0.0, -100.0)]


def test_spread_rank_equals_a_plain_rank(spark):
    # Made-up totals with many ties, one of them held by a third of the rows.
    rows = (spark.range(3000).withColumn("g", F.col("id") % 2)
                 .withColumn("v", F.when(F.col("id") % 3 == 0, 0).otherwise(F.pmod(F.xxhash64("id"), F.lit(700)))))
    plain = competition_rank(rows, ["g"], "v", "rank").select("id", "rank")
    assert sorted(spread_rank(rows, ["g"], "v", "rank", ranges=7).select("id", "rank").collect()) == sorted(plain.collect())
