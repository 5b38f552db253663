"""Benchmark passages in training texts, by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words; a text is contaminated where it holds
a whole window.  Windows and texts are compared by shingles of a few words.  A text that contains
a window contains each of its shingles, so one of them, the rarest in all texts, is enough to find
every candidate: windows with a shingle that no text has are out, the others are joined on that
one shingle.  The shingle's place in window and text tells where the window would begin; places
that don't fit into the text are out, and at the rest the words are compared one by one.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.llm.storage import may_be_among, split_by_keys, stored

WINDOW = 13
SHINGLE = 5


def words_of(text: Column) -> Column:
    """Words in order: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _shingles(words: str, size: int) -> Column:
    """Array of ``(place from 1, hash)`` of the runs of ``size`` words."""
    last = F.size(words) - (size - 1)
    return F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")),
                       lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i, size)).alias("shingle")))


def benchmark_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``(item, words)``: runs of ``window`` words; shorter items are one window, wordless ones none."""
    count = F.greatest(F.size("words") - (window - 1), F.lit(1))
    return (items.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
                 .where(F.size("words") > 0)
                 .select("item", F.explode(F.transform(F.sequence(F.lit(1), count),
                                                       lambda i: F.slice("words", i, window))).alias("words"))
                 .distinct())


def find_benchmark_words(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                         item_key: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row ``(key, n_words, n_hit, items)`` for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` lists the
    items (as text, sorted) that have one.  NULL and wordless texts have no words and no hits;
    repeated items count once; a NULL item key is not listed.  Keys must be unique and not NULL.
    """
    windows = stored(benchmark_windows(items, item_key, item_text, window), "windows")
    different = windows.select("words").distinct()
    sizes = sorted({min(SHINGLE, r.size) for r in different.select(F.size("words").alias("size")).distinct().collect()})
    texts = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    if not sizes:
        return texts.select(F.col("key").alias(key), F.size("words").cast("long").alias("n_words"),
                            F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    by_size = F.lit(None)
    for size in sizes:
        by_size = F.when(F.least(F.size("words"), F.lit(SHINGLE)) == size, _shingles("words", size)).otherwise(by_size)
    parts = stored(different.select("words", F.inline(by_size)), "shingles")
    # All places in the texts of shingles that the benchmark has.
    places = stored(texts.select("key", F.size("words").alias("n_words"), F.explode(
        F.concat(*[_shingles("words", size) for size in sizes])).alias("at"))
        .select("key", "n_words", "at.*").where(may_be_among(parts.select("shingle").distinct(), F.col("shingle"))), "places")

    frequency = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = stored(parts.join(frequency, "shingle", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"))
        .where(F.col("rarest.n") > 0)
        .select("words", F.col("rarest.shingle").alias("shingle"), F.col("rarest.place").alias("offset")), "prefixes")
    start = F.col("place") - F.col("offset") + 1
    candidates = stored(places.join(rarest, "shingle")
                              .where((start >= 1) & (start + F.size("words") - 1 <= F.col("n_words")))
                              .groupBy("key").agg(F.sort_array(F.collect_set(
                                  F.struct(start.alias("start"), F.col("words").alias("window")))).alias("candidates")),
                        "candidates")

    # Most texts have no candidate: they needn't meet the others' in a join.
    others, asked = split_by_keys(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                  candidates.select(F.xxhash64("key")), F.xxhash64("key"))
    nothing = F.lit(None).cast(candidates.schema["candidates"].dataType).alias("candidates")
    checked = others.select("key", "text", nothing).union(asked.join(candidates, "key", "left")).select("key", words_of(F.col("text")).alias("words"), "candidates").select(
        "key", F.size("words").cast("long").alias("n_words"),
        F.filter("candidates", lambda c: F.slice("words", c["start"], F.size(c["window"])) == c["window"]).alias("found"))
    # Starts are sorted: each window adds the words beyond the end of those before it.
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda state, c: F.struct(
            (state["n"] + F.greatest(F.lit(0), c["start"] + F.size(c["window"]) - 1
                                     - F.greatest(state["end"], c["start"] - 1))).alias("n"),
            F.greatest(state["end"], c["start"] + F.size(c["window"]) - 1).alias("end")),
        lambda state: state["n"])
    hits = stored(checked.select("key", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                                 F.array_distinct("found.window").alias("found")), "hits")
    listed = (hits.select("key", F.explode("found").alias("words")).join(windows, "words")
                  .groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return hits.join(listed, "key", "left").select(
        F.col("key").alias(key), "n_words", "n_hit",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least one word in twenty stands in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def run_benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_benchmark_words(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
