"""Per-entity time-series operators: previous period, calendar lags, peaks and ranks.

Windows over a series are partitioned by the entity (a park or unit) and hold one row per period, so
they are small whatever the table size.  Ranks go over all entities of a period; where these are very
many, :func:`spread_rank` divides them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parklens.session import checkpoint_root


def with_previous(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  alias: str) -> DataFrame:
    """Add the previous row's ``value`` within ``keys``, ordered by ``order`` (NULLs last).

    The previous row is the previous listed period, so gaps in the series are crossed.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn(alias, F.lag(value).over(w))


def with_calendar_previous(df: DataFrame, keys: Sequence[str], period: str | Column,
                           value: str, alias: str, step: int = 1) -> DataFrame:
    """Add ``value`` of the period exactly ``step`` before (NULL when that period is absent).

    ``period`` is an integer column (a year, or a month index such as ``year * 12 + month``).
    """
    p = F.col(period) if isinstance(period, str) else period
    w = Window.partitionBy(*keys).orderBy(p)
    return df.withColumn(
        alias,
        F.when(F.lag(p).over(w) == p - step, F.lag(value).over(w)),
    )


def peak_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest of their ``keys`` group; ties are all kept.

    Equivalent to joining the rows to their per-group maximum, but done in one pass with a
    rank window; rows with a NULL value never qualify.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
              .withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def competition_rank(df: DataFrame, keys: Sequence[str], value: str, alias: str,
                     limit: int | None = None) -> DataFrame:
    """Rank by ``value`` descending within ``keys``: 1 plus the number of larger values.

    With ``limit`` only ranks up to it are kept; Spark then cuts each group to its top rows
    in every task before the shuffle (a partial window group limit).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    ranked = df.withColumn(alias, F.rank().over(w))
    if limit is not None:
        ranked = ranked.where(F.col(alias) <= limit)
    return ranked


def spread_rank(df: DataFrame, keys: Sequence[str], value: str, alias: str, ranges: int = 100) -> DataFrame:
    """The same rank as :func:`competition_rank`, for groups too large for one task.

    Each group's different values are dealt into about ``ranges`` ranges of similar size.  A rank is
    one plus the rows in higher ranges plus those with a larger value in the same range, so tasks
    sort single ranges.  ``keys`` and ``value`` must not be NULL.  ``df`` is computed once.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 100 * ranges).alias("_bounds"))
    ranged = counts.join(bounds, list(keys)).withColumn(
        "_range", F.size(F.filter("_bounds", lambda bound: bound > F.col(value)))).drop("_bounds")
    higher = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    above = (ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_rows"))
                   .withColumn("_above", F.coalesce(F.sum("_rows").over(higher), F.lit(0))).drop("_rows"))
    larger = (Window.partitionBy(*keys, "_range").orderBy(F.col(value).desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    ranks = ranged.join(above, [*keys, "_range"]).select(
        *keys, value, (F.col("_above") + F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).alias(alias))
    return df.join(ranks, [*keys, value])


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Global sort with NULLs last, comparing text by code point."""
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)
