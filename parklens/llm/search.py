"""Ranked lexical search: the best documents for each item, without scoring all of them.

Documents are kept as sparse vectors over the items' terms.  Within a task the vectors of a batch make
up one posting list for each term.  A list is cut into blocks of documents that are similar to each
other, and a block's summary holds the largest value of every term among them.  No document can score
higher than its block's summary does, so a block is skipped when even that is below the tenth best
score so far, and a whole list when all terms from there on are.  Nothing else is skipped: the
results are those of scoring every document.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parklens.llm.storage import stored

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BEST = 10
# Items searched together, and documents in a block.
ITEMS, BLOCK = 500, 32
# Coordinates by which documents are compared when a list is cut into blocks.
SKETCH = 16
VECTORS = "n long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[str]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are put into lower case."""
    return TERMS.findall((text or "").encode().lower().decode())


def term_vectors(docs: DataFrame, numbers: dict[str, int], key: str, text: str) -> DataFrame:
    """``(key, n, terms, counts)``: length of each text, and its counts of the numbered terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @F.pandas_udf(VECTORS)
    def vectors(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for content in texts:
            words = terms_of(content)
            found = sorted((known[w], n) for w, n in Counter(words).items() if w in known)
            rows.append((len(words), [t for t, _ in found], [n for _, n in found]))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select(F.col(key).alias("key"), vectors(F.col(text)).alias("vector")).select("key", "vector.*")


class Postings:
    """Vectors of one batch of documents, as rows and as one list of documents for each term."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], damping: np.ndarray, size: int):
        lengths = np.array([len(t) for t in terms], np.int64)
        self.start = np.append(0, np.cumsum(lengths))
        self.term = np.concatenate(terms).astype(np.int64)
        count = np.concatenate(counts).astype(np.int64)
        self.doc = np.repeat(np.arange(len(terms)), lengths)
        self.value = 1_000_000_000 * count // (1000 * count + 8 * damping[self.doc])
        order = np.argsort(self.term, kind="stable")
        self.by_term = self.doc[order]
        self.term_start = np.searchsorted(self.term[order], np.arange(size + 1))
        self.largest = np.zeros(size, np.int64)
        np.maximum.at(self.largest, self.term, self.value)

    def places(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors of ``docs`` stand, one behind the other, and where each one begins there."""
        lengths = self.start[docs + 1] - self.start[docs]
        begin = np.cumsum(lengths) - lengths
        return np.repeat(self.start[docs] - begin, lengths) + np.arange(lengths.sum()), begin

    def sketches(self, weights: np.ndarray) -> np.ndarray:
        """A few coordinates for each document, in which similar vectors are close."""
        directions = np.random.default_rng(0).standard_normal((len(weights), SKETCH)).astype(np.float32)
        total = np.zeros((len(self.start) - 1, SKETCH), np.float32)
        filled = np.flatnonzero(np.diff(self.start))
        if len(filled):
            scaled = (self.value * weights[self.term]).astype(np.float32)[:, None] * directions[self.term]
            total[filled] = np.add.reduceat(scaled, self.start[filled])
        return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with ``term``, the block of each, and the blocks' summaries as dense rows.

        Every 32nd document of the list is a centre; the others join the one they are most similar to.
        """
        docs = self.by_term[self.term_start[term]:self.term_start[term + 1]]
        centres = sketches[docs[::BLOCK]]
        block = (sketches[docs] @ centres.T).argmax(1) if len(centres) > 1 else np.zeros(len(docs), np.int64)
        summaries = np.zeros((len(centres), len(self.largest)))
        places, _ = self.places(docs)
        rows = np.repeat(block, self.start[docs + 1] - self.start[docs])
        np.maximum.at(summaries.ravel(), rows * len(self.largest) + self.term[places], self.value[places].astype(float))
        return docs, block, summaries


class Search:
    """The best documents so far for some items, given as rows of term weights."""

    def __init__(self, weights: np.ndarray, idf: np.ndarray, best: int):
        self.weights, self.idf, self.best = weights, idf, best
        self.top: list[list[tuple]] = [[] for _ in weights]

    def least(self, item: int) -> int:
        """A score below this one changes nothing any more."""
        return -self.top[item][-1][0] if len(self.top[item]) == self.best else 1

    def add(self, postings: Postings, keys: list) -> None:
        """Take in a batch of documents, the most telling terms first."""
        sketches = postings.sketches(self.idf)
        gain = self.weights * postings.largest
        order = np.argsort(-self.idf * postings.largest, kind="stable")
        # What the terms from here on can add up to, for each item.
        ahead = np.cumsum(gain[:, order[::-1]], axis=1)[:, ::-1]
        scored = np.zeros((len(self.weights), len(keys)), bool)
        least = np.array([self.least(i) for i in range(len(self.weights))])
        for place, term in enumerate(order.tolist()):
            items = np.flatnonzero((gain[:, term] > 0) & (ahead[:, place] >= least))
            if not len(items):
                continue
            docs, block, summaries = postings.blocks(term, sketches)
            # Sums stay below 2**53, so floating-point arithmetic is exact here.
            bounds = summaries @ self.weights[items].T.astype(float)
            for column, item in enumerate(items.tolist()):
                chosen = docs[(bounds[:, column] >= least[item])[block]]
                chosen = chosen[~scored[item, chosen]]
                if len(chosen):
                    scored[item, chosen] = True
                    self._score(postings, keys, item, chosen)
                    least[item] = self.least(item)

    def _score(self, postings: Postings, keys: list, item: int, docs: np.ndarray) -> None:
        places, begin = postings.places(docs)
        scores = np.add.reduceat(postings.value[places] * self.weights[item][postings.term[places]], begin)
        good = scores >= self.least(item)
        found = [(-score, keys[doc] is None, 0 if keys[doc] is None else keys[doc])
                 for score, doc in zip(scores[good].tolist(), docs[good].tolist(), strict=True)]
        self.top[item] = heapq.nsmallest(self.best, self.top[item] + found)


def _search_block(docs: DataFrame, items: list[tuple], key: str, text: str, best: int) -> DataFrame:
    """``(item, key, score)``: for each of ``items`` the best documents of every task."""
    asked = [Counter(terms_of(content)) for _, content in items]
    numbers = {term: n for n, term in enumerate(sorted(set().union(*asked)))}
    vectors = stored(term_vectors(docs, numbers, key, text), "vectors")
    filled, total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    idf = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * holding.get(n, 0) + 1)))
                    for n in range(len(numbers))], np.int64)
    weights = np.zeros((len(items), len(numbers)), np.int64)
    for row, counts in enumerate(asked):
        for term, n in counts.items():
            weights[row, numbers[term]] = n * idf[numbers[term]]
    key_type = vectors.schema["key"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((weights, idf))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search(*shared.value, best)
        for batch in batches:
            damping = 25 + 75 * batch["n"].to_numpy(np.int64) * filled // total
            postings = Postings(batch["terms"].tolist(), batch["counts"].tolist(), damping, len(numbers))
            search.add(postings, batch["key"].astype(object).where(batch["key"].notna(), None).tolist())
        rows = [(item, None if unnamed else name, -score)
                for item, top in enumerate(search.top) for score, unnamed, name in top]
        yield pd.DataFrame(rows, columns=["item", "key", "score"])

    return (vectors.where(F.size("terms") > 0)
                   .mapInPandas(searched, f"item int, key {key_type}, score long"))


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
           item_text: str = "text", best: int = BEST) -> DataFrame:
    """``(item_key, rank, key, score)``: the ``best`` documents for each item by the terms they share.

    Rare terms count more, and further occurrences of a term ever less, the sooner the longer the
    document.  Scores are above 0, ranks unique; equal scores are ranked by key, NULL keys last.
    Items without a document, and NULL or empty texts, have no rows.  An item that is repeated with
    the same text counts once.  Items are searched in blocks, so that a task holds a bounded number.
    """
    spark = docs.sparkSession
    names = items.select(F.col(item_key).alias(item_key), F.col(item_text).alias("_text")).where("_text IS NOT NULL").distinct()
    found = None
    for block in batched(names.toLocalIterator(), ITEMS):
        rows = [tuple(row) for row in block]
        if not any(terms_of(content) for _, content in rows):
            continue
        numbered = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(rows)],
                                         f"item int, name {names.schema[item_key].dataType.simpleString()}")
        ranks = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key")))
        best_rows = (_search_block(docs, rows, key, text, best).withColumn("rank", ranks).where(F.col("rank") <= best)
                     .join(F.broadcast(numbered), "item")
                     .select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score"))
        found = best_rows if found is None else found.unionByName(best_rows)
    if found is None:
        item_type, key_type = (frame.schema[name].dataType.simpleString() for frame, name in ((items, item_key), (docs, key)))
        return spark.createDataFrame([], f"`{item_key}` {item_type}, rank int, `{key}` {key_type}, score long")
    return found


def run_lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best stored documents for each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
