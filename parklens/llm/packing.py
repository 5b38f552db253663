"""Packing tokenized documents into training sequences with a grouping genetic algorithm.

Documents are cut only where they are longer than a sequence.  All pieces that leave room for others
are dealt into chunks of bounded size, and every chunk is packed by several islands.  An island keeps
a few packings.  A child takes over whole well-filled sequences from one parent; the other parent's
sequences that share a document with them are dissolved, like its emptiest ones, and what they held
besides is put where it fits best.  Between epochs each island passes its best packing on to the next one.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.llm.storage import stored
from parklens.llm.tokens import byte_letters

CAPACITY = 1024
# Pieces in a chunk, on average, and how its islands work.
CHUNK, ISLANDS, EPOCHS, POPULATION, GENERATIONS = 16_384, 3, 2, 6, 60
MOST_TASKS = 10_000
# Documents that a task turns into tokens at a time.
TEXTS = 200

# How byte-level vocabularies split a text: contractions, letters, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def encoder(definition: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary given as JSON; its tokens are numbered in merge order."""
    data, letters = json.loads(definition), byte_letters()
    added = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): number
             for token, number in data["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, vocabulary: str, end: int, capacity: int = CAPACITY, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``: ``(key, piece, start, token_ids)``.

    ``token_ids`` holds 4 bytes for each id, little-endian, and ``end`` closes every document.  Names
    of special tokens inside a text count as such.  Only the first piece may be shorter than
    ``capacity``; ``start`` counts the document's tokens before the piece.  NULL texts count as empty.
    Repeated rows and NULL keys are documents like any other.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(definition.value)
        for batch in batches:
            # A few documents at a time, as their tokens take more room than their texts.
            for part in (batch.slice(at, TEXTS) for at in range(0, batch.num_rows, TEXTS)):
                rows, places, starts, tokens = [], [], [], []
                for row, content in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(content, allowed_special="all"), end).astype("<u4")
                    stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    rows += [row] * len(stops)
                    places += range(len(stops))
                    starts += [max(0, stop - capacity) for stop in stops]
                    tokens += [ids[max(0, stop - capacity):stop].tobytes() for stop in stops]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], ["key", "piece", "start", "token_ids"])

    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {texts.schema['key'].dataType.simpleString()}, piece int, start long, token_ids binary"
    return texts.mapInArrow(cut, schema).withColumnRenamed("key", key)


def best_fit(bins: np.ndarray, sizes: np.ndarray, items: np.ndarray, capacity: int) -> None:
    """Put ``items``, in their order, into the fullest bin with room for them, or into new bins.

    ``bins`` has the bin of every item, -1 for those not placed yet, and is changed in place.  One bit
    for each amount of room tells whether a bin has just that much left.
    """
    placed = bins >= 0
    count = int(bins.max(initial=-1)) + 1
    room = capacity - np.bincount(bins[placed], sizes[placed], count).astype(int)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    not_full = np.flatnonzero(room)
    for number, left in zip(not_full.tolist(), room[not_full].tolist(), strict=True):
        with_room[left].append(number)
    open_rooms = sum(1 << left for left in np.unique(room[not_full]).tolist())
    found = []
    for size in sizes[items].tolist():
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            number = with_room[left].pop()
            if not with_room[left]:
                open_rooms ^= 1 << left
        else:
            left, number, count = capacity, count, count + 1
        found.append(number)
        left -= size
        if left:
            with_room[left].append(number)
            open_rooms |= 1 << left
    bins[items] = found


def crossover(receiver: np.ndarray, donor: np.ndarray, sizes: np.ndarray, capacity: int,
              draw: np.random.Generator) -> np.ndarray:
    """A child of two packings: well-filled bins of ``donor`` come whole into ``receiver``.

    Bins of the receiver that hold one of their items are dissolved, and so are most of its emptiest
    ones; the items left over are placed by best fit, larger ones first, but for some chance.
    """
    loads, received = np.bincount(donor, sizes), np.bincount(receiver, sizes)
    chosen = (loads >= np.median(loads)) & (draw.random(len(loads)) < draw.uniform(0.01, 0.2))
    injected = chosen[donor]
    dissolved = (received <= np.quantile(received, 0.05)) & (draw.random(len(received)) < 0.8)
    dissolved[receiver[injected]] = True
    child = np.where(dissolved[receiver], -1, receiver)
    child[injected] = donor[injected] + len(dissolved)
    displaced = np.flatnonzero(child < 0)
    used = np.append(np.bincount(child[child >= 0]) > 0, False)
    child = np.where(child < 0, -1, np.cumsum(used)[child] - 1)
    chance = 1 + draw.choice([0, 0.05, 0.5]) * draw.random(len(displaced))
    best_fit(child, sizes, displaced[np.argsort(-sizes[displaced] * chance, kind="stable")], capacity)
    return child


def fitness(bins: np.ndarray, sizes: np.ndarray) -> tuple[int, int]:
    """Fewer bins are better, then fuller ones."""
    loads = np.bincount(bins, sizes).astype(np.int64)
    return -len(loads), int((loads * loads).sum())


def evolve(sizes: np.ndarray, elites: list[np.ndarray], seed: int, capacity: int) -> list[np.ndarray]:
    """The two best packings after some generations on one island, the best one first."""
    draw = np.random.default_rng(seed)
    population = list(elites)
    while len(population) < POPULATION:
        # The first one is plain best fit, larger items first; the others change that order somewhat.
        order = np.argsort(-sizes * (1 + draw.random(len(sizes)) * 0.1 * min(len(population), 1)), kind="stable")
        bins = np.full(len(sizes), -1)
        best_fit(bins, sizes, order, capacity)
        population.append(bins)
    ranked = sorted(((fitness(bins, sizes), n, bins) for n, bins in enumerate(population)), reverse=True)
    fewest = math.ceil(sizes.sum() / capacity)
    for n in range(GENERATIONS):
        if -ranked[0][0][0] == fewest:
            break
        receiver, donor = draw.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[receiver][2], ranked[donor][2], sizes, capacity, draw)
        ranked = sorted([*ranked, (fitness(child, sizes), POPULATION + n, child)], reverse=True)[:POPULATION]
    return [bins for _, _, bins in ranked[:2]]


def offsets(bins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each item begins in its bin, without gaps."""
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.append(True, np.diff(bins[order]) != 0)
    result = np.empty_like(before)
    result[order] = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(bins))))
    return result


def _packed_chunks(items: DataFrame, tasks: int, capacity: int) -> DataFrame:
    """``items`` (``chunk``, ``rows``, ``sizes``) with the best packing found: ``bins`` and ``offsets``."""
    @F.pandas_udf("score array<long>, elites array<array<int>>")
    def evolved(chunks: pd.Series, islands: pd.Series, sizes: pd.Series, elites: pd.Series) -> pd.DataFrame:
        found = []
        for chunk, island, size, given in zip(chunks, islands, sizes, elites, strict=True):
            size = np.asarray(size, np.int64)
            best = evolve(size, [np.array(e, np.int64) for e in given], hash((chunk, island, len(given))) % 2**32, capacity)
            found.append((fitness(best[0], size), best))
        return pd.DataFrame(found, columns=["score", "elites"])

    @F.pandas_udf("array<long>")
    def placed(bins: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([offsets(np.asarray(b), np.asarray(s, np.int64)) for b, s in zip(bins, sizes, strict=True)])

    state = items.select("chunk", "sizes", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                         F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        if epoch:
            passed_on = state.select("chunk", ((F.col("island") + 1) % ISLANDS).alias("island"),
                                     F.slice("elites", 1, 1).alias("migrants"))
            state = state.join(passed_on, ["chunk", "island"]).withColumn("elites", F.concat("elites", "migrants"))
        state = stored(state.repartition(tasks, "chunk", "island").withColumn(
            "found", evolved("chunk", "island", "sizes", "elites")).select(
            "chunk", "island", "sizes", "found.score", "found.elites"), "islands")
    best = state.groupBy("chunk").agg(F.max_by(F.get("elites", F.lit(0)), "score").alias("bins"))
    return items.join(best, "chunk").withColumn("offsets", placed("bins", "sizes"))


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with the sequence each one is in, and where: BIGINT ``sequence_id`` and ``offset``.

    No sequence holds more than ``capacity``, and there are as few as the algorithm finds.  Offsets
    are gapless from 0.  Pieces that fill a sequence have one of their own, as do NULL and impossible
    lengths.  Repeated rows are packed each.  Existing columns called ``sequence_id`` or ``offset``
    are replaced, all others stay.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = stored(pieces.select(F.struct(*columns).alias("piece"), F.col(length).cast("int").alias("size"),
                                    F.monotonically_increasing_id().alias("row")), "pieces")
    short = numbered.where(F.col("size").between(1, capacity - 1))
    chunks = math.ceil(short.count() / CHUNK) or 1
    items = stored(short.groupBy(F.pmod(F.xxhash64("row"), F.lit(chunks)).alias("chunk"))
                        .agg(F.sort_array(F.collect_list(F.struct("row", "size"))).alias("items"))
                        .select("chunk", F.col("items.row").alias("rows"), F.col("items.size").alias("sizes")), "chunks")
    packed = _packed_chunks(items, min(chunks * ISLANDS, MOST_TASKS), capacity).select(
        F.col("chunk"), F.inline(F.arrays_zip("rows", "bins", "offsets")))
    places = packed.select(F.col("rows").alias("row"), (F.shiftleft("chunk", 32) + F.col("bins")).alias("sequence_id"),
                           F.col("offsets").alias("offset"))
    return numbered.join(places, "row", "left").select(
        "piece.*", F.coalesce("sequence_id", -1 - F.col("row")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0).cast("long")).alias("offset"))


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all stored documents, each closed by token 2; a checksum stands for a piece's token ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end=2)
    return pack(pieces.select("doc_id", "piece", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                              F.crc32("token_ids").alias("ids_crc32")))
