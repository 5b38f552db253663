"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key made of random hyperplane hashes, sorts the vectors by it, and
compares each with the vectors in a bounded window around it; similar vectors agree in most
hashes, so they tend to stand close together.  How surely a pass finds the links of a vector depends
on how crowded its surroundings are, and is measured in the sorted rows.  Passes go on as long as
they are the cheaper way; vectors whose links are not sure to be found by then are compared with all
others of their label.  Links verified in any way are united into groups.

Within a group the links are then counted in full.  Vectors within half the linking angle of the
group's centre are all linked to one another, so a dense group of any size needs no comparisons;
only the vectors further out are compared with the members of their group, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.llm.storage import stored
from parklens.operators.graph import connected_components

WINDOW = 256
HASHES = 63
ROWS_PER_TASK = 32_768
# Chance that a pair that is just similar enough is found; others are found more surely.
RECALL = 0.995
# Passes that are sorted together at most.
PASSES_AT_ONCE = 8
BLOCK = 4_096


def _has_direction(vector: str) -> Column:
    """Not NULL, only finite values, not all of them zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of very large or small values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash_keys(rows: DataFrame, number: int) -> DataFrame:
    """``rows`` with the number and the sort key of a pass."""
    @F.pandas_udf("long")
    def hashed(vectors: pd.Series) -> pd.Series:
        keys = np.zeros(len(vectors), np.int64)
        for size in vectors.map(len).unique():
            same = (vectors.map(len) == size).to_numpy()
            planes = np.random.default_rng([number, int(size)]).normal(size=(int(size), HASHES))
            bits = _unit(vectors[same]) @ planes > 0
            keys[same] = bits @ (1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64))
        return pd.Series(keys)

    return rows.withColumns({"pass": F.lit(number), "key": hashed("vector")})


def _chances(keys: np.ndarray, threshold: float, window: int, first: bool, last: bool) -> np.ndarray:
    """For each row of a label, sorted by ``keys``, the chance that a vector at ``threshold`` is in its window.

    It is if it agrees in one hash more than the rows at the ends of the window do.  Where the label
    is the ``first`` or ``last`` of a task, it may go on in another one, and windows end with the task.
    """
    at = np.arange(len(keys))
    agreed = np.zeros(len(keys), int)
    before, after = at - window, at + window
    if first:
        before = np.maximum(before, 0)
    if last:
        after = np.minimum(after, len(keys) - 1)
    for end in (before, after):
        inside = (end >= 0) & (end < len(keys))
        # The 52 leading hashes, which a float holds exactly.
        differing = (keys[inside] ^ keys[end[inside]]) >> (HASHES - 52)
        agreed[inside] = np.maximum(agreed[inside], 53 - np.frexp(differing.astype(float))[1])
    return np.where(agreed > 52, 0.0, (1 - math.acos(threshold) / math.pi) ** agreed)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its connected part."""
    root = np.arange(len(linked))
    while True:
        lower = np.where(linked, root[None, :], len(root)).min(1, initial=len(root))
        lower = np.minimum(root, lower)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _window_links(sorted_rows: DataFrame, tasks: int, threshold: float, window: int) -> DataFrame:
    """Links ``(src, dst)`` that join all rows with a verified link inside a window of one of the ``tasks``.

    Besides, one row ``(src, NULL, missed)`` for each row and pass, with the logarithm of the chance
    that a link of ``src`` is missed.
    """
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, places = None, []
        for batch in batches:
            places.append(batch.drop(columns="vector"))
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            rest = rows.tail(window)
            for _, same in rows.groupby(["pass", "group", "size"], sort=False):
                ids, units = same["id"].to_numpy(), _unit(same["vector"])
                for start in range(0, max(1, len(ids) - window), window):
                    near = units[start:start + 2 * window]
                    root = _forest(near @ near.T >= threshold)
                    moved = np.flatnonzero(root != np.arange(len(root)))
                    yield pd.DataFrame({"src": ids[start + moved], "dst": ids[start + root[moved]], "missed": None})
        if places:
            task = pd.concat(places, ignore_index=True)
            for _, same in task.groupby(["pass", "group", "size"], sort=False):
                chances = _chances(same["key"].to_numpy(), threshold, window,
                                   tasks > 1 and same.index[0] == 0, tasks > 1 and same.index[-1] == len(task) - 1)
                yield pd.DataFrame({"src": same["id"], "dst": None, "missed": np.log1p(-np.minimum(chances, 1 - 1e-12))})

    return sorted_rows.select("id", "pass", "group", "size", "key", "vector").mapInPandas(
        compared, "src long, dst long, missed double")


def _full_links(rows: DataFrame, unsure: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` that join the ``unsure`` rows with all rows of their label that they are linked to.

    Both meet block by block, so no task holds a whole label.
    """
    dealt = rows.join(labels.select("group", "size", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"),
                                    F.ceil(F.col("unsure") / BLOCK).cast("int").alias("unsure_blocks")), ["group", "size"])
    whole = dealt.withColumn("a", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "b", F.explode(F.sequence(F.lit(0), F.col("unsure_blocks") - 1)))
    some = dealt.join(unsure, "id", "left_semi").withColumn(
        "b", F.pmod(F.xxhash64("id"), "unsure_blocks").cast("int")).withColumn(
        "a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compared(both: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"src": [], "dst": []})]
        left, right = ((part["id"].to_numpy(), np.array(part["vector"].tolist()))
                       for part in (both[~both["unsure"]], both[both["unsure"]]))
        step = 4 * WINDOW
        for i in range(0, len(left[0]), step):
            for j in range(0, len(right[0]), step):
                a, b = left[0][i:i + step], right[0][j:j + step]
                linked = (left[1][i:i + step] @ right[1][j:j + step].T >= threshold) & (a[:, None] != b[None, :])
                rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
                linked = linked[np.ix_(rows, columns)]
                ids = np.r_[a[rows], b[columns]]
                root = _forest(np.block([[np.zeros((len(rows),) * 2, bool), linked],
                                         [linked.T, np.zeros((len(columns),) * 2, bool)]]))
                found.append(pd.DataFrame({"src": ids, "dst": ids[root]}))
        return pd.concat(found)

    columns = ["group", "size", "a", "b", "id", "vector"]
    both = whole.select(*columns, F.lit(False).alias("unsure")).union(some.select(*columns, F.lit(True).alias("unsure")))
    return both.groupBy("group", "size", "a", "b").applyInPandas(compared, "src long, dst long")


def _all_links(rows: DataFrame, threshold: float) -> DataFrame:
    """Links ``(src, dst)`` that join all linked ``rows``, each pair found with a chance of ``RECALL`` at least."""
    sizes = stored(rows.groupBy("group", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    order = ["pass", "group", "size", "key", "id"]
    found, done, more = [], 0, 1
    while True:
        keyed = reduce(DataFrame.union, [_hash_keys(rows, number) for number in range(done, done + more)])
        tasks = max(1, math.ceil(total * more / ROWS_PER_TASK))
        found.append(stored(_window_links(keyed.repartitionByRange(tasks, *order).sortWithinPartitions(*order),
                                          tasks, threshold, WINDOW), "links"))
        done += more
        passes = reduce(DataFrame.union, found)
        links = passes.where(F.col("dst").isNotNull()).select("src", "dst")
        missed = passes.where(F.col("dst").isNull()).groupBy(F.col("src").alias("id")).agg(F.sum("missed").alias("missed"))
        unsure = stored(rows.select("id", "group", "size").join(
            missed.where(F.col("missed") > math.log(1 - RECALL)), "id"), "unsure")
        labels = stored(unsure.groupBy("group", "size").agg(
            F.count(F.lit(1)).alias("unsure"), F.sum("missed").alias("missed")).join(sizes, ["group", "size"]), "labels")
        count, reached, pairs = labels.agg(F.sum("unsure"), F.sum("missed"), F.sum(F.col("unsure") * F.col("rows"))).first()
        if not count:
            return links
        # Passes that the unsure rows still need if the next ones find as much as those before.
        needed = done * (math.log(1 - RECALL) * count / min(reached, -1e-9) - 1)
        if needed * 2 * WINDOW * total >= pairs:
            return links.union(_full_links(rows, unsure, labels, threshold))
        more = min(PASSES_AT_ONCE, max(1, math.ceil(needed)))


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``(id, n_links)`` for members ``(id, component, vector)`` of groups found before."""
    units = members.select("component", F.posexplode("vector").alias("place", "value"))
    centres = stored(units.groupBy("component", "place").agg(F.sum("value").alias("value"))
                          .groupBy("component").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("c"))
                          .select("component", F.col("c.value").alias("centre")), "centres")
    half_angle = math.cos(math.acos(threshold) / 2) + 1e-9

    @F.pandas_udf("boolean")
    def central(vectors: pd.Series, centre: pd.Series) -> pd.Series:
        # A sum of unit vectors may vanish; nothing is near such a centre.
        return pd.Series([bool(np.dot(v, c) > half_angle * np.linalg.norm(c)) for v, c in zip(vectors, centre, strict=True)])

    placed = stored(members.join(centres, "component").withColumn("core", central("vector", "centre")).drop("centre"),
                    "placed")
    sizes = stored(placed.groupBy("component").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("core").alias("cores")), "sizes")
    cores = placed.where("core").select("id", "component").join(sizes, "component").select(
        "id", (F.col("cores") - 1).alias("n_links"))

    # The others meet the members of their group block by block, so no task holds a whole group.
    outer = sizes.where(F.col("cores") < F.col("members")).select(
        "component", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("members") - F.col("cores")) / BLOCK).cast("int").alias("outer_blocks"))
    dealt = placed.join(outer, "component")
    whole = dealt.withColumn("a", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "b", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)))
    fringe = dealt.where(~F.col("core")).withColumn("b", F.pmod(F.xxhash64("id"), "outer_blocks").cast("int")).withColumn(
        "a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[~rows["outer"]], rows[rows["outer"]]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "n_links": []})
        linked = np.array(left["vector"].tolist()) @ np.array(right["vector"].tolist()).T >= threshold
        linked &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()[None, :]
        core = left["core"].to_numpy()
        return pd.DataFrame({"id": np.r_[left["id"].to_numpy()[core], right["id"]],
                             "n_links": np.r_[linked.sum(1)[core], linked.sum(0)]})

    columns = ["component", "a", "b", "id", "core", "vector"]
    both = whole.select(*columns, F.lit(False).alias("outer")).union(fringe.select(*columns, F.lit(True).alias("outer")))
    more = both.groupBy("component", "a", "b").applyInPandas(compared, "id long, n_links long")
    return cores.union(more).groupBy("id").agg(F.sum("n_links").alias("n_links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id",
                    vector: str = "embedding", group: str = "label") -> DataFrame:
    """One row ``(key, n_links, component_id)`` for each row of ``vectors``.

    Two vectors of the same length and ``group`` are linked if their cosine is at least
    ``threshold``; ``component_id`` is the smallest key reachable over links.  Rows with a NULL
    group, and vectors that are NULL, empty, zero or hold NULL or non-finite values, are linked with
    nothing.  Keys must be unique integers, not NULL.
    """
    @F.pandas_udf("array<double>")
    def unit(found: pd.Series) -> pd.Series:
        return found.map(lambda v: _unit(pd.Series([v]))[0])

    usable = stored(vectors.select(F.col(key).cast("long").alias("id"), F.col(group).cast("string").alias("group"),
                                   F.col(vector).cast("array<double>").alias("vector"))
                           .where(F.col("group").isNotNull() & _has_direction("vector"))
                           .select("id", "group", F.size("vector").alias("size"), unit("vector").alias("vector")),
                    "vectors")
    # Of equal vectors one is searched for; the others are linked to it.
    different = stored(usable.groupBy("group", "size", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                       "different")
    repeated = different.where("copies > 1").select("group", "vector", F.col("id").alias("dst"))
    copies = usable.join(repeated, ["group", "vector"]).select(F.col("id").alias("src"), "dst")
    groups = stored(connected_components(_all_links(different.drop("copies"), threshold).union(copies)), "groups")
    counts = _count_links(stored(usable.join(groups, "id").select("id", "component", "vector"), "members"), threshold)
    return (vectors.select(F.col(key).cast("long").alias("id"))
                   .join(groups, "id", "left").join(stored(counts, "counts"), "id", "left")
                   .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                           F.coalesce("component", "id").alias("component_id")))


def run_embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings; one vector of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
