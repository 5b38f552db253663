"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are bound into one
vector by multiplying their vectors, the first rotated twice and the second once, so that order
counts.  The sum of a text's bound vectors is its profile; the sum of many texts' profiles is the
prototype of their language, and a text gets the language whose prototype has the highest cosine
with its own profile.  Only letters count: everything else separates words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
# Bound vectors that a Python worker remembers (1 KB each) before it starts anew.
MEMORY = 60_000
# Labelled texts of each language that are learnt from, on average over the choices of the hash.
SAMPLE = 4_000
NOT_LETTERS = re.compile(r"[\W\d_]+")


class Profiles:
    """Profiles of texts; the vectors depend on the letters alone, so all workers agree."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.bound = np.empty((1024, self.dimensions), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            signs = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8)
            self.letters[code] = signs * 2 - 1
        return self.letters[code]

    def _place(self, key: int) -> int:
        """Row of a bound vector: three code points of 21 bits in one integer."""
        place = self.places.get(key)
        if place is None:
            place = self.places[key] = len(self.places)
            if place == len(self.bound):
                self.bound = np.concatenate([self.bound, np.empty_like(self.bound)])
            first, second, third = key >> 42, key >> 21 & 0x1FFFFF, key & 0x1FFFFF
            self.bound[place] = np.roll(self._letter(first), 2) * np.roll(self._letter(second), 1) * self._letter(third)
        return place

    def profile(self, text: str | None) -> np.ndarray | None:
        """Unit vector of a text, or None if it has no letter."""
        words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
        if not words:
            return None
        codes = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4").astype(np.int64)
        keys, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
        if len(self.places) > MEMORY:
            self._forget()
        total = np.zeros(self.dimensions, np.float32)
        keys = keys.tolist()
        for start in range(0, len(keys), 4096):
            places = [self._place(k) for k in keys[start:start + 4096]]
            total += counts[start:start + 4096].astype(np.float32) @ self.bound[places].astype(np.float32)
        norm = float(np.linalg.norm(total))
        return total / norm if norm else total


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                     sample: int = SAMPLE) -> dict[str, list[float]]:
    """Unit prototype vector of every language in ``labelled``.

    About ``sample`` texts of each language are learnt from, or all if it has fewer; a hash of
    their key chooses them, so the rare languages keep all they have.  Rows without a language or
    without a letter teach nothing.  Each text counts once however long it is.  Tasks sum the profiles of their rows first, so what is shuffled and returned
    depends on the number of languages, not of texts.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            for language, content in zip(batch["lang"], batch["text"], strict=True):
                vector = profiles.profile(content)
                if vector is not None:
                    sums[language] = sums.get(language, 0) + vector.astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"),
                           F.xxhash64(key).alias("_draw")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(sample) / F.count(F.lit(1))).alias("_share")))
    chosen = rows.join(share, "lang").where(F.pmod("_draw", F.lit(1 << 30)) < F.col("_share") * (1 << 30))
    parts = chosen.select("lang", "text").mapInPandas(summed, "lang string, vector array<double>")
    totals = (parts.select("lang", F.posexplode("vector").alias("place", "value"))
                   .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for row in totals:
        prototypes.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {k: (v / (np.linalg.norm(v) or 1)).tolist() for k, v in sorted(prototypes.items())}


def identify(docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text",
             lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with its language and the cosine behind that choice (0 to 1).

    NULL texts and texts without a letter get ``und`` with score 0, as does every text when there
    are no prototypes.  Equal cosines go to the first language by name.  Existing columns called
    ``lang`` or ``score`` are replaced; all others stay.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("language string, cosine double")
    def compared(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiles = Profiles()
        for texts in batches:
            found = []
            for content in texts:
                vector = profiles.profile(content) if names else None
                if vector is None:
                    found.append((UNKNOWN, 0.0))
                else:
                    cosines = matrix @ vector
                    best = int(cosines.argmax())
                    found.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
            yield pd.DataFrame(found, columns=["language", "cosine"])

    result = "_identified_language"
    # Non-deterministic for the optimizer, so that a filter on the result doesn't compute it twice.
    return (docs.withColumn(result, compared.asNondeterministic()(F.col(text)))
                .withColumns({lang: F.col(f"{result}.language"), score: F.col(f"{result}.cosine")})
                .drop(result))


def held_out(key: str = "doc_id") -> Column:
    """Rows never learnt from: a third of all, chosen by a checksum of their id."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def run_language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document; ``held_out`` rows measure the accuracy."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    prototypes = learn_prototypes(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
