"""Toxicity scores from subword embeddings and a linear softmax, trained jointly.

A word is the average of the embeddings of its character n-grams, so a misspelt insult shares
most of its vector with the insults seen in training.  A text is read in short stretches, each the
average of its words, and a softmax over two classes turns a stretch's vector into a probability.  The
stretch that speaks most for toxicity decides, so that a single insult counts in a long text too.  Embeddings,
softmax weights and offset are learnt together in numpy from a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
BUCKETS = 1 << 15
DIMENSIONS = 16
# Words in a stretch: so many at least, unless the text is shorter, and less than twice as many.
STRETCH = 2
# How far the training turns to the stretches that speak most for toxicity, in the end.
FOCUS = 8.0
# Labelled texts that are learnt from at most: toxic ones and others.  The rare toxic texts get
# more than their share, so that insults of less common languages are among them.
SAMPLE_TOXIC, SAMPLE_OTHERS = 1_000, 1_500
# Remembered word scores per Python worker; the memory starts anew when it is full.
MEMORY = 300_000


def ngrams(word: str) -> list[int]:
    """Buckets of a word's n-grams of 3 to 5 bytes, with its edges marked."""
    edged = f"<{word}>".encode()
    return [zlib.crc32(edged[i:i + n]) % BUCKETS for n in (3, 4, 5) for i in range(len(edged) - n + 1)]


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def stretches(words: int) -> np.ndarray:
    """Where the stretches of a text with so many words begin."""
    count = max(1, words // STRETCH)
    return np.arange(count) * words // count


class Model:
    """Each n-gram's share of the log-odds for toxicity, and the offset."""

    def __init__(self, weights: np.ndarray, offset: float):
        self.weights, self.offset = weights, offset
        self._shares = weights.tolist()
        self.memory: dict[str, float] = {}

    def _word(self, word: str) -> float:
        found = self.memory.get(word)
        if found is None:
            if len(self.memory) >= MEMORY:
                self.memory.clear()
            shares, grams = self._shares, ngrams(word)
            found = self.memory[word] = sum([shares[g] for g in grams]) / len(grams)
        return found

    def score(self, text: str | None) -> float:
        words = words_of(text)
        odds = self.offset
        if words:
            memory = self.memory
            values = np.array([memory[w] if w in memory else self._word(w) for w in words])
            starts = stretches(len(values))
            odds += float((np.add.reduceat(values, starts) / np.diff(starts, append=len(values))).max())
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def fit(texts: list[list[str]], labels: list[int], epochs: int = 150, rate: float = 1.0, seed: int = 7) -> Model:
    """Train on word lists and their labels (1: toxic); with one class or none, its share is the score."""
    known = [(t, y) for t, y in zip(texts, labels, strict=True) if len(t)]
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    offset = float(np.log(share / (1 - share)))
    if len({y for _, y in known}) < 2:
        return Model(np.zeros(BUCKETS), offset)
    vocabulary: dict[str, int] = {}
    members = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in t]) for t, _ in known]
    grams, counts = array("i"), array("i")
    for word in vocabulary:
        found = ngrams(word)
        grams.extend(found)
        counts.append(len(found))
    gram_at, gram_counts = np.array(grams), np.array(counts)
    word_at_gram = np.repeat(np.arange(len(vocabulary), dtype=np.int32), gram_counts)
    word_at = np.concatenate(members)
    parts = [stretches(len(m)) for m in members]
    before = np.cumsum([0, *map(len, members)])
    part_starts = np.concatenate([part + start for part, start in zip(parts, before[:-1], strict=True)])
    part_sizes = np.diff(part_starts, append=len(word_at))
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    text_at = np.repeat(np.arange(len(known)), [len(part) for part in parts])
    target = np.array([y for _, y in known], float)

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    direction = rng.normal(0, DIMENSIONS ** -0.5, DIMENSIONS)  # difference of the two softmax rows
    seen_e, seen_d, seen_o = np.full((BUCKETS, 1), 1e-8), 1e-8, 1e-8
    for epoch in range(epochs):
        focus = FOCUS * min(1.0, 2 * epoch / epochs)  # all stretches alike first
        by_word = np.bincount(word_at_gram, (embeddings @ direction)[gram_at], len(vocabulary)) / gram_counts
        values = np.add.reduceat(by_word[word_at], part_starts) / part_sizes
        weight = np.exp(focus * (values - np.maximum.reduceat(values, starts)[text_at]))
        weight /= np.add.reduceat(weight, starts)[text_at]
        odds = np.clip(np.add.reduceat(weight * values, starts) + offset, -50, 50)
        error = (1 / (1 + np.exp(-odds)) - target) / len(target)
        part_error = np.repeat(weight * error[text_at] / part_sizes, part_sizes)
        word_error = np.bincount(word_at, part_error, len(vocabulary)) / gram_counts
        gram_error = np.bincount(gram_at, word_error[word_at_gram], BUCKETS)
        step_e, step_d, step_o = np.outer(gram_error, direction), gram_error @ embeddings, error.sum()
        seen_e += (step_e ** 2).mean(1, keepdims=True)
        seen_d += (step_d ** 2).mean()
        seen_o += step_o ** 2
        embeddings -= rate * step_e / np.sqrt(seen_e)
        direction -= 0.1 * rate * step_d / np.sqrt(seen_d)
        offset -= 0.1 * rate * float(step_o / np.sqrt(seen_o))
    return Model(embeddings @ direction, offset)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: tuple[int, int] = (SAMPLE_TOXIC, SAMPLE_OTHERS)) -> Model:
    """Learn from at most ``sample`` toxic and other texts, chosen by a hash of their key.

    Only labels 0 and 1 count; all words of the chosen texts are learnt from.
    """
    known = labels.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    toxic, others = (known.where(F.col("label") == y).orderBy(F.xxhash64("key"), "key").limit(n)
                     for y, n in zip((1, 0), sample, strict=True))
    chosen = toxic.union(others)

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(words_of)

    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "key")
                .select("key", words("text").alias("words"), "label").toPandas())
    rows = rows.sort_values(["key", "label"])
    return fit([list(w) for w in rows["words"]], rows["label"].tolist())


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that the whole ``text`` is toxic.

    NULL, empty and wordless texts get the share that the offset stands for.  An existing column
    ``name`` is replaced.
    """
    weights, offset = model.weights.astype(np.float32), model.offset

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        local = Model(weights, offset)
        for texts in batches:
            yield pd.Series([local.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, scored(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """Rows whose labels are never learnt from: a quarter of all, by a checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def run_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Score every stored document; the labels of ``held_out`` rows measure the accuracy."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
