"""Connected components of an undirected graph held as a DataFrame of edges.

The edges are rewritten round after round until every component is a star around its smallest
vertex.  A round links each vertex's larger neighbours to its smallest one (large star) and then
does the same for the smaller neighbours (small star); components of any shape, long chains
included, settle after a number of rounds that grows with the logarithm of their size, and the
number of edges never grows.  Every step is checkpointed to the session's checkpoint folder: the
edges' sources are read once, lost executors cost one step, and each join reads plain shuffled
rows, which adaptive execution can split when one vertex has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parklens.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = (both.groupBy("high").agg(F.min("low").alias("low"))
                    .select(F.col("high").alias("vertex"), F.least("high", "low").alias("smallest"))
                    .checkpoint())
    return (edges.join(smallest, edges.low == smallest.vertex)
                 .select("high", F.col("smallest").alias("low")).distinct().checkpoint())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = (edges.groupBy("high").agg(F.min("low").alias("smallest"))
                     .withColumnRenamed("high", "vertex").checkpoint())
    moved = (edges.join(smallest, edges.high == smallest.vertex)
                  .where(F.col("low") > F.col("smallest"))
                  .select(F.col("low").alias("high"), F.col("smallest").alias("low")))
    return moved.union(smallest).distinct().checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of ``edges`` with the smallest vertex id of its component.

    ``edges`` has columns ``src`` and ``dst`` (direction ignored; rows with a NULL end or with
    equal ends link nothing).  Returns one row ``(id, component)`` per linked vertex; vertices
    without a link to another one have no row.
    """
    checkpoint_root(edges.sparkSession)
    current = (edges.where(F.col("src") != F.col("dst"))
                    .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                    .distinct().checkpoint())
    before = _fingerprint(current)
    while before[0]:
        current = _small_star(_large_star(current))
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    centres = current.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("id"), F.col("low").alias("component")).union(centres)
