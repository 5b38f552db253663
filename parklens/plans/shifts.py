"""Lasting changes of a park's level of visits, such as after a closure or a new road.

A park's yearly totals are split into runs, each with its own mean.  Every further run must pay for
itself: it costs as much as the usual change from year to year explains.  Dynamic programming finds
the cheapest split of all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.functions.text import ratio
from parklens.plans.common import park_year_totals
from parklens.sources import tables

# Costs that differ by less than this share are equal, which rounding would hide otherwise.
SAME = 1e-10


def cheapest_split(totals: np.ndarray) -> list[int]:
    """Where the runs after the first one begin, in the cheapest split of ``totals``.

    A split costs the squared differences from the runs' means, and ``2 V ln(n)`` for every run after
    the first, ``V`` being half the mean squared difference between neighbours.  Equally cheap splits
    are decided by fewer runs, then by an earlier first difference.
    """
    n = len(totals)
    if n < 2:
        return []
    # Costs in units of the overall spread: sums stay exact enough, and the scale doesn't matter.
    spread = float(np.abs(totals - totals.mean()).max())
    if not spread:
        return []
    values = (totals - totals.mean()) / spread
    further_run = float((np.diff(values) ** 2).sum()) / (n - 1) * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    # For each number of leading totals: cost, number of runs and beginnings of their best split.
    best: list[tuple[float, int, list[int]]] = [(-further_run, 0, [])]
    costs = np.array([-further_run])
    for end in range(1, n + 1):
        sizes = np.arange(end, 0, -1)
        last_run = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / sizes
        found = costs + np.maximum(last_run, 0) + further_run
        cheapest = float(found.min())
        _, starts, start = min((best[i][1], [*best[i][2], i], i)
                               for i in np.flatnonzero(found <= cheapest + SAME * n).tolist())
        best.append((cheapest, best[start][1] + 1, starts))
        costs = np.append(costs, cheapest)
    return best[n][2][1:]


def visit_level_shifts(yearly: DataFrame) -> DataFrame:
    """One row for each run of years after a park's first: when it began, and both levels.

    Years without a total are passed over.  A park's series is one value per year, so it fits into a
    task however many rows were reported.
    """
    series = (park_year_totals(yearly).where("total IS NOT NULL").groupBy("ParkName")
              .agg(F.array_sort(F.collect_list(F.struct("Year", "total"))).alias("series")))

    @F.pandas_udf("array<int>")
    def beginnings(totals: pd.Series) -> pd.Series:
        return totals.map(lambda values: cheapest_split(np.asarray(values, float)))

    bounds = F.concat(F.array(F.lit(0)), "starts", F.array(F.size("series")))
    runs = F.transform(F.sequence(F.lit(0), F.size("starts")), lambda i: F.slice(
        F.col("series"), F.get("bounds", i) + 1, F.get("bounds", i + 1) - F.get("bounds", i)))

    def level(run: Column) -> Column:
        return F.aggregate(run, F.lit(0.0), lambda total, year: total + year["total"]) / F.size(run)

    shifts = (series.withColumn("starts", beginnings("series.total")).where(F.size("starts") > 0)
                    .withColumn("bounds", bounds).withColumn("runs", runs)
                    .select("ParkName", F.inline(F.transform(F.sequence(F.lit(1), F.size("starts")), lambda i: F.struct(
                        F.get(F.get("runs", i), F.lit(0))["Year"].alias("Year"), F.size(F.get("runs", i)).alias("years"),
                        level(F.get("runs", i - 1)).alias("level_before"), level(F.get("runs", i)).alias("level_after"))))))
    change = 100 * (F.col("level_after") - F.col("level_before"))
    return shifts.withColumn("change_pct", ratio(change, "level_before"))


# Jobs over the tables stored under a root folder.

def run_visit_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return visit_level_shifts(tables.visits_yearly(spark, root))
