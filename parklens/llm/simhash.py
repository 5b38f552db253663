"""Near-duplicate texts by SimHash fingerprints and a generalised pigeonhole search.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of
the text's word shingles.  Texts are linked if their fingerprints differ in few bits.

The search splits the 64 bits into partitions and gives each a threshold of its own.  If the
thresholds of ``m`` partitions add up to ``distance - m + 1`` (a threshold of -1 leaves the
partition out), two fingerprints within ``distance`` bits are within the threshold in at least
one partition, so no link is lost.  Bits that tend to agree are put into the same partition,
because they tell texts apart less well than their number suggests, and dynamic programming then
allocates the thresholds for the fewest expected candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.operators.graph import connected_components
from parklens.session import checkpoint_root

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's shingles of ``shingle`` words; 0 without a word."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    count = max(1, len(words) - shingle + 1) if words else 0
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, 65_536):
        part = words[start:min(count, start + 65_536) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > count).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a BIGINT column ``name``, replacing one that exists; NULL texts have no words."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, hashed(F.col(text)))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            raw = batch["fingerprint"].to_numpy(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        yield pd.DataFrame({"counts": [[rows, *both.astype(np.int64).ravel().tolist()]]})

    parts = prints.select("fingerprint").mapInPandas(counted, "counts array<long>")
    totals = dict(parts.select(F.posexplode("counts").alias("place", "n"))
                       .groupBy("place").agg(F.sum("n")).collect())
    both = np.array([totals.get(i + 1, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)
    return int(totals.get(0, 0)), both


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Partitions of equal size; each takes the bits most correlated with those it has."""
    share = both.diagonal() / rows
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(both / rows - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: (related[b, sorted(left - {b})].sum() if len(left) > 1 else 0, -b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(rows: int, share: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Expected work for each fingerprint, and the thresholds that make it least.

    ``best[s]`` holds the cheapest choice for the groups so far whose thresholds add up to ``s``.
    A group's work is its probes plus the candidates expected from how often its bits agree.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.zeros(len(group) + 1)
        differ[0] = 1
        for bit in group:
            unequal = 2 * share[bit] * (1 - share[bit])
            differ[1:] = differ[1:] * (1 - unequal) + differ[:-1] * unequal
            differ[0] *= 1 - unequal
        work = {-1: 0.0} | {t: sum(math.comb(len(group), k) for k in range(t + 1)) + rows * differ[:t + 1].sum()
                            for t in range(distance + 1)}
        options: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold, more in work.items():
                if total + threshold not in options or cost + more < options[total + threshold][0]:
                    options[total + threshold] = (cost + more, [*chosen, threshold])
        best = options
    return best[distance - len(groups) + 1]


def _signed(bits: list[int] | tuple[int, ...]) -> int:
    """The given bits set in a signed 64-bit integer, as Spark's BIGINT holds it."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64))


def plan_search(rows: int, both: np.ndarray, distance: int) -> list[tuple[int, list[int]]]:
    """``(mask of the partition's bits, patterns to flip in a probe)`` for each partition in use."""
    share = both.diagonal() / rows
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(rows, both, parts)
        plans.append((*allocate_thresholds(rows, share, groups, distance), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [(_signed(group), [_signed(flips) for k in range(t + 1) for flips in combinations(group, k)])
            for group, t in zip(groups, thresholds, strict=True) if t >= 0]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(src, dst)`` between the ids of different fingerprints within ``distance`` bits.

    ``prints`` has one row ``(id, fingerprint)`` for each different fingerprint.  Every
    fingerprint is listed once and probed with a few patterns for each partition; the join is on
    partition and bits, and keeps the pairs whose whole fingerprints are near enough.
    """
    rows, both = bit_statistics(prints)
    if not rows:
        return prints.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    plan = plan_search(rows, both, distance)

    def keys(part: int, mask: int, flips: list[int]) -> Column:
        return F.transform(F.array(*[F.lit(f) for f in flips]), lambda flip: F.struct(
            F.lit(part).alias("part"),
            F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(flip).alias("bits")))

    def expanded(arrays: list[Column]) -> DataFrame:
        return prints.select("id", "fingerprint", F.explode(F.concat(*arrays)).alias("key")).select(
            "id", "fingerprint", "key.*")

    listed = expanded([keys(part, mask, [0]) for part, (mask, _) in enumerate(plan)])
    probes = expanded([keys(part, mask, flips) for part, (mask, flips) in enumerate(plan)])
    a, b = listed.alias("a"), probes.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    return a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.bits") == F.col("b.bits"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near).select(
        F.col("a.id").alias("src"), F.col("b.id").alias("dst"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row ``(key, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links, the row's own included.
    Texts with equal fingerprints are linked without being paired: only different fingerprints
    are searched.  NULL, empty and wordless texts share the fingerprint 0 and are linked like any
    others.  Keys must be unique and not NULL.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprint(docs.select(key, text), shingle, text).select(
        F.col(key).alias("id"), "fingerprint").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    components = connected_components(linked_fingerprints(first, distance))
    named = (first.join(components, "id", "left")
                  .select("fingerprint", F.coalesce("component", "id").alias("component_id")).checkpoint())
    return prints.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def run_simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
