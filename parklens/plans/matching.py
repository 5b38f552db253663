"""Which listed park a damaged or misspelt name means, and how sure that is.

Names are compared with the parks that share rare letter groups with them.  Each pair is described by
how well its parts agree: the letters, the beginning and the state.  How much an agreement tells is
not given but learnt from the pairs themselves by expectation maximisation: it tells much if it is
common among pairs that match and rare among the others.  At most one listed park can be right, so
the odds of a name's candidates share one probability.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parklens.functions.text import name_key, split_list
from parklens.session import checkpoint_root

# Parks that a name is compared with: those that share most with it.
CANDIDATES = 5
# Names and parks that a task compares at a time.
NAMES_AT_ONCE, PARKS_AT_ONCE = 20_000, 50_000
# Share of different letters up to which two names are on the same level of agreement.
DISTANCES = [0.03, 0.1, 0.17, 0.25, 0.35, 0.5]
EVIDENCE = ["letters", "beginning", "state"]
ROUNDS = 200


def _letter_groups(key: Column) -> Column:
    """All runs of three characters of a name, with its edges marked; each once."""
    edged = F.concat(F.lit("^"), key, F.lit("$"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(edged) - 2, F.lit(1))),
                                        lambda i: F.substring(edged, i, F.lit(3))))


def _sharing_most(names: pd.DataFrame, parks: pd.DataFrame) -> pd.DataFrame:
    """For each of ``names`` up to ``CANDIDATES`` of ``parks``, by the summed weight of the shared groups."""
    parks = parks.sort_values("park")  # equal sums go to the smaller code
    codes = parks["park"].tolist()
    found: list[tuple[int, str, float]] = []
    if codes:
        group, weight = (np.concatenate(parks[column].tolist()) for column in ("groups", "weights"))
        order = np.argsort(group, kind="stable")
        place = np.repeat(np.arange(len(codes)), parks["groups"].str.len())[order]
        group, weight = group[order], weight[order]
        for name_id, asked in zip(names["name_id"].tolist(), names["groups"].tolist(), strict=True):
            begin, end = (np.searchsorted(group, asked, side) for side in ("left", "right"))
            shared = np.flatnonzero(begin < end)
            if not len(shared):
                continue
            begin, end = begin[shared], end[shared]
            places = np.concatenate([place[i:j] for i, j in zip(begin.tolist(), end.tolist(), strict=True)])
            sums = np.bincount(places, np.repeat(weight[begin], end - begin), len(codes))
            for _ in range(CANDIDATES):
                best = sums.argmax()
                if not sums[best]:
                    break
                found.append((name_id, codes[best], sums[best]))
                sums[best] = 0
    return pd.DataFrame(found, columns=["name_id", "park", "weight"])


def candidates(names: DataFrame, parks: DataFrame) -> DataFrame:
    """``names`` with up to ``CANDIDATES`` parks each, those sharing the most telling letter groups.

    Both have ``key`` and ``groups``; letter groups found in more than a twentieth of the parks (such as
    those of "National Park") tell too little to be looked up.  Names and parks are dealt into blocks, and
    every block of names meets every block of parks in a task, so that only the best parks of a block
    leave it, not every pair that shares a group.
    """
    listed = parks.select("park", F.explode("groups").alias("group"))
    total = parks.count()
    telling = (listed.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max(3, total / 20))
                     .select("group", F.log(F.lit(total + 1.0) / F.col("n")).alias("weight")))
    name_blocks, park_blocks = names.count() // NAMES_AT_ONCE + 1, total // PARKS_AT_ONCE + 1
    known = (listed.join(telling, "group").groupBy("park")
                   .agg(F.collect_list(F.struct(F.xxhash64("group").alias("group"), "weight")).alias("known"))
                   .select("park", F.col("known.group").alias("groups"), F.col("known.weight").alias("weights"),
                           F.pmod(F.xxhash64("park"), F.lit(park_blocks)).cast("int").alias("park_block"),
                           F.explode(F.sequence(F.lit(0), F.lit(name_blocks - 1))).alias("name_block")))
    asked = names.select("name_id", F.transform("groups", lambda group: F.xxhash64(group)).alias("groups"),
                         F.pmod("name_id", F.lit(name_blocks)).cast("int").alias("name_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(park_blocks - 1))).alias("park_block"))
    shared = (asked.groupBy("name_block", "park_block").cogroup(known.groupBy("name_block", "park_block"))
                   .applyInPandas(_sharing_most, "name_id long, park string, weight double"))
    order = Window.partitionBy("name_id").orderBy(F.desc("weight"), "park")
    best = shared.withColumn("place", F.row_number().over(order)).where(F.col("place") <= CANDIDATES)
    return names.join(best.select("name_id", "park"), "name_id").join(
        parks.select("park", F.col("key").alias("park_key"), F.col("in_states").alias("park_states")), "park")


def evidence() -> list[Column]:
    """How well a name and a park agree, as small whole numbers: the lower, the better."""
    apart = F.levenshtein("key", "park_key") / F.greatest(F.char_length("key"), F.char_length("park_key"), F.lit(1))
    letters = F.size(F.filter(F.array(*map(F.lit, DISTANCES)), lambda limit: limit < apart))
    beginning = F.when(F.substring("key", 1, 5) == F.substring("park_key", 1, 5), 0).otherwise(1)
    state = F.when(F.arrays_overlap("in_states", "park_states"), 0).when(
        (F.size("in_states") > 0) & (F.size("park_states") > 0), 1).otherwise(2)
    return [letters.alias("letters"), beginning.alias("beginning"), state.alias("state")]


def learn_odds(patterns: dict[tuple[int, ...], int], names: int) -> dict[tuple[int, ...], float]:
    """Odds that a pair with a pattern of evidence is a match, by expectation maximisation.

    ``patterns`` counts the pairs of each pattern.  The evidence is taken as independent among matches
    and among the other pairs; every level starts with a little weight, so none is impossible.
    """
    pairs = sum(patterns.values())
    if not pairs:
        return {}
    levels = [sorted({p[i] for p in patterns}) for i in range(len(next(iter(patterns))))]
    # At the start better agreement counts for a match, whatever it is worth.
    chance = {p: 0.9 if p[0] <= len(DISTANCES) // 2 else 0.05 for p in patterns}
    odds: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        matches = min(sum(n * chance[p] for p, n in patterns.items()), float(names))
        prior = (matches + 0.5) / (pairs - matches + 0.5)
        ratios = []
        for i, known in enumerate(levels):
            among = {level: [sum(n * (c if match else 1 - c) for p, n in patterns.items() if p[i] == level
                                 for c in [chance[p]]) + 0.1 for match in (True, False)] for level in known}
            totals = [sum(a[k] for a in among.values()) for k in (0, 1)]
            ratios.append({level: (a[0] / totals[0]) / (a[1] / totals[1]) for level, a in among.items()})
        odds = {p: prior * math.prod(r[level] for r, level in zip(ratios, p, strict=True)) for p in patterns}
        before, chance = chance, {p: o / (1 + o) for p, o in odds.items()}
        if max(abs(chance[p] - before[p]) for p in patterns) < 1e-9:
            break
    return odds


def match_names(names: DataFrame, units: DataFrame, name: str = "ParkName", state: str = "State") -> DataFrame:
    """``names`` with ``park_code`` of the likeliest listed park and the ``probability`` that it is right.

    ``park_code`` is NULL where that is below one half; a name that shares nothing telling with any
    park has probability 0.  Case and spacing don't count, nor does a missing state.  ``names`` may
    have further columns; its rows are kept as they are.
    """
    spark = names.sparkSession
    checkpoint_root(spark)
    asked = names.select(F.col(name).alias("_name"), F.col(state).alias("_state")).distinct().select(
        "_name", "_state", F.xxhash64("_name", "_state").alias("name_id"), name_key("_name").alias("key"),
        F.coalesce(split_list("_state"), F.array().cast("array<string>")).alias("in_states"))
    parks = (units.where("park_code IS NOT NULL AND full_name IS NOT NULL")
                  .select(F.col("park_code").alias("park"), name_key("full_name").alias("key"),
                          F.coalesce(split_list("states"), F.array().cast("array<string>")).alias("in_states"))
                  .dropDuplicates(["park"]).withColumn("groups", _letter_groups(F.col("key"))))
    pairs = candidates(asked.where("_name IS NOT NULL").withColumn("groups", _letter_groups(F.col("key"))), parks).select(
        "name_id", "park", *evidence()).checkpoint()
    counted = {tuple(row)[:-1]: row["count"] for row in pairs.groupBy(*EVIDENCE).count().collect()}
    odds = learn_odds(counted, pairs.select("name_id").distinct().count())
    learnt = spark.createDataFrame([(*pattern, value) for pattern, value in odds.items()],
                                   ", ".join(f"{e} int" for e in EVIDENCE) + ", odds double")
    likeliest = F.max(F.struct("odds", "park")).alias("best")
    found = (pairs.join(F.broadcast(learnt), EVIDENCE).groupBy("name_id").agg(likeliest, F.sum("odds").alias("all"))
                  .select("name_id", "best.park", (F.col("best.odds") / (1 + F.col("all"))).alias("_probability")))
    answers = asked.join(found, "name_id", "left").select(
        "_name", "_state", F.col("park").alias("_park"), "_probability")
    same = F.col(name).eqNullSafe(F.col("_name")) & F.col(state).eqNullSafe(F.col("_state"))
    probability = F.coalesce("_probability", F.lit(0.0))
    return names.join(answers, same, "left").select(
        *names.columns, F.when(probability >= 0.5, F.col("_park")).alias("park_code"), probability.alias("probability"))
