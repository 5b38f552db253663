"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by how it is written: counts of three characters in a row after every letter,
digit and mark has been replaced by its class, with long runs of lower-case letters cut short.
Weighted by rarity and projected onto the main directions of a labelled sample, the counts become
a short vector; how often words repeat is added to it.  The labelled vectors go to all executors,
every text is compared with all of them by cosine in blocks, and the nearest ones vote with weights
that rise with similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled texts that vote at most.
SAMPLE_TEXTS = 2_000
DIMENSIONS = 32
NEIGHBOURS = 25
CLASSES = 16
SPACE, LINE, LOWER, UPPER, DIGIT, MARK = range(6)
BLOCK = 256


def _character_classes() -> np.ndarray:
    """Class of every character of the basic plane; marks are spread over the last classes."""
    classes = np.full(1 << 16, LOWER, np.int64)
    for code in range(1 << 16):
        letter = chr(code)
        if letter == "\n":
            classes[code] = LINE
        elif letter.isspace():
            classes[code] = SPACE
        elif letter.isupper():
            classes[code] = UPPER
        elif letter.isdigit():
            classes[code] = DIGIT
        elif not letter.isalpha():
            classes[code] = MARK + code % (CLASSES - MARK)
    return classes


class Features:
    """Raw features of a text: class trigram counts, then the shares of repeated words."""

    def __init__(self):
        self.classes = _character_classes()

    def counts(self, text: str | None) -> np.ndarray:
        text = text or ""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        line = np.r_[LINE, self.classes[np.minimum(codes, (1 << 16) - 1)], LINE]
        run = (line[2:] == LOWER) & (line[1:-1] == LOWER) & (line[:-2] == LOWER)
        line = line[np.r_[True, True, ~run]]
        found = np.bincount((line[:-2] * CLASSES + line[1:-1]) * CLASSES + line[2:],
                            minlength=CLASSES ** 3) if len(line) > 2 else np.zeros(CLASSES ** 3)
        words = text.split()
        total = max(1, len(words))
        again = sum(a == b for a, b in zip(words, words[1:], strict=False)) / total
        return np.r_[found, again, len(set(words)) / total].astype(np.float32)


@dataclass
class Voters:
    """The projection and the labelled vectors; a few hundred KB."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of rows of raw features."""
        trigrams = counts[:, :-2]
        shares = np.sqrt(trigrams / np.maximum(1, trigrams.sum(1, keepdims=True))) * self.weights
        shares /= np.maximum(1e-9, np.linalg.norm(shares, axis=1, keepdims=True))
        placed = np.c_[shares @ self.projection, counts[:, -2:]]
        return placed / np.maximum(1e-9, np.linalg.norm(placed, axis=1, keepdims=True))

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of the nearest labelled texts that are good, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.place(counts) @ self.vectors.T
        nearest = min(NEIGHBOURS, len(self.labels))
        index = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        weight = np.maximum(np.take_along_axis(cosines, index, 1), 1e-3) ** 8
        return np.clip((weight * self.labels[index]).sum(1) / weight.sum(1), 0, 1)


def fit(counts: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent-semantic projection of the labelled rows' raw features, and their vectors in it."""
    trigrams = counts[:, :-2]
    weights = np.log1p(len(counts) / (1 + (trigrams > 0).sum(0))).astype(np.float32)
    voters = Voters(weights, np.zeros((trigrams.shape[1], 0), np.float32), np.zeros((0, 2)), labels)
    if len(counts):
        shares = np.sqrt(trigrams / np.maximum(1, trigrams.sum(1, keepdims=True))) * weights
        shares /= np.maximum(1e-9, np.linalg.norm(shares, axis=1, keepdims=True))
        used = np.flatnonzero(shares.any(0))
        _, _, directions = np.linalg.svd(shares[:, used], full_matrices=False)
        voters.projection = np.zeros((trigrams.shape[1], min(DIMENSIONS, len(directions))), np.float32)
        voters.projection[used] = directions[:DIMENSIONS].T
        voters.vectors = voters.place(counts).astype(np.float32)
    return voters


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", sample: int = SAMPLE_TEXTS) -> Voters:
    """Voters from at most ``sample`` labelled texts, chosen by a hash of their key.

    Only labels 0 and 1 count.  The driver gets feature counts, not texts.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
                    .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
                    .orderBy(F.xxhash64("key"), "key", "label").limit(sample))

    @F.pandas_udf("binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            yield texts.map(lambda t: features.counts(t).tobytes())

    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "key")
                .select("key", described(F.coalesce("text", F.lit(""))).alias("counts"), "label").toPandas())
    rows = rows.sort_values(["key", "label"])
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, CLASSES ** 3 + 2)
    return fit(counts, rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, voters: Voters, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the quality (0 to 1) of each whole ``text``.

    NULL texts are scored like empty ones.  Without voters every score is 0.5.  An existing
    column ``name`` is replaced.
    """
    @F.pandas_udf("double")
    def voted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            scores = [voters.vote(np.array([features.counts(t) for t in texts[i:i + BLOCK]]))
                      for i in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return docs.withColumn(name, voted(F.col(text)))


def held_out(key: str = "doc_id") -> Column:
    """Rows whose labels are never learnt from: a third of all, by a checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document; the labels of ``held_out`` rows measure the accuracy."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
