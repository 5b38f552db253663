"""BPE encoding and decoding with an automaton compiled from a tokenizer's merges.

Byte pair encoding applies its merges in order; the automaton gives the same tokens in one pass
over a word.  It reads token arcs, and starts with one arc per byte.  The gadget of the merge
``u v -> w`` then cuts the arc ``v`` behind ``u`` and adds an arc ``w`` that leaves wherever
``u v`` could be read.  The state behind ``w`` is a copy of the state behind ``v``, so it is
stored as a reference to what was copied and when, and a gadget costs constant space.  The only
path left for a word is its encoding.  Decoding emits the labels of the arcs.

Words are matched byte by byte through a table of suffix transitions; at each byte the longest
token that may follow what was read before it ends the only path to that place.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_END = "</w>"
# The split pattern of the vocabulary: contractions, runs of letters, single digits, the rest.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The same for lower-case ASCII texts, where it is faster.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
# Remembered words and pairs of tokens per Python worker; either memory starts anew when it is full.
MEMORY, ARCS = 100_000, 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Automaton:
    """Token automaton of one vocabulary file (``vocab``, ``merges`` and added tokens as JSON)."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        self.labels = arc_labels(data)
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.added_pattern = regex.compile("|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")

        size = max(self.labels) + 1
        self.head, self.tail, self.born = [0] * size, [0] * size, [0] * size
        self.cut: dict[int, int] = {}
        for order, (u, v) in enumerate(merges, 1):
            self._add_gadget(vocab[u], vocab[v], vocab[u + v], order)
        self.arcs: dict[int, bool] = {}
        self._compile_matching(vocab)
        self.memory: dict[str, bytes] = {}

    def _add_gadget(self, u: int, v: int, w: int, order: int) -> None:
        self.cut[u << 32 | v] = order
        self.head[w], self.tail[w], self.born[w] = u, v, order

    def follows(self, x: int, y: int) -> bool:
        """Whether the finished automaton has an arc ``y`` in the state behind ``x``."""
        known = self.arcs.get(x << 32 | y)
        if known is None:
            if len(self.arcs) >= ARCS:
                self.arcs.clear()
            known = self.arcs[x << 32 | y] = self._trace(x, y)
        return known

    def _trace(self, x: int, y: int) -> bool:
        """Follow the copied states back to the arcs of single bytes."""
        when = len(self.cut)
        while self.cut.get(x << 32 | y, when + 1) > when:
            if self.born[x] >= self.born[y] > 0 or self.born[y] == 0 < self.born[x]:
                when = min(when, self.born[x] - 1)  # the state as it was before x's own gadget
                x = self.tail[x]
            elif self.born[y]:
                when = min(when, self.born[y])  # a cut by y's own gadget comes first, from the left
                y = self.head[y]
            else:
                return True
        return False

    def _compile_matching(self, vocab: dict[str, int]) -> None:
        """Suffix transitions over bytes; the last byte of a word counts as a letter of its own.

        ``step[node]`` maps a letter to the node of the longest suffix read that begins a token,
        ``ending[node]`` lists the tokens (with their lengths) that end there, longest first.
        """
        letters = byte_letters()
        self.step: list[dict[int, int]] = [{}]
        self.length = [0] * len(self.head)
        token_at: dict[int, int] = {}
        parents = [(0, 0, 0)]
        for token, number in vocab.items():
            symbols = [letters[c] for c in token.removesuffix(WORD_END)]
            if token.endswith(WORD_END):
                symbols[-1] += 256
            node = 0
            for depth, s in enumerate(symbols, 1):
                if s not in self.step[node]:
                    self.step[node][s] = len(parents)
                    parents.append((depth, node, s))
                    self.step.append({})
                node = self.step[node][s]
            token_at[node] = number
            self.length[number] = len(symbols)
        self.back = [0] * len(parents)
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(parents)
        for node in sorted(range(1, len(parents)), key=parents.__getitem__):
            depth, parent, s = parents[node]
            if parent:
                self.back[node] = self._next(self.back[parent], s)
            self.ending[node] = self.ending[self.back[node]]
            if node in token_at:
                self.ending[node] = ((token_at[node], depth), *self.ending[node])

    def _next(self, node: int, s: int) -> int:
        """The transition for a letter, stored at first use where it leads back to a suffix."""
        found = self.step[node].get(s)
        if found is None:
            found = self.step[node][s] = self._next(self.back[node], s) if node else 0
        return found

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word."""
        symbols = list(word.encode())
        symbols[-1] += 256
        step, ending, arcs, length = self.step, self.ending, self.arcs, self.length
        node, last = 0, []
        for place, s in enumerate(symbols):
            node = step[node][s] if s in step[node] else self._next(node, s)
            for token, size in ending[node]:
                if size > place:
                    break
                pair = last[place - size] << 32 | token
                if arcs[pair] if pair in arcs else self.follows(last[place - size], token):
                    break
            last.append(token)
        tokens, place = [], len(last) - 1
        while place >= 0:
            tokens.append(last[place])
            place -= length[last[place]]
        return tokens[::-1]

    def _encode_plain(self, text: str, out: list[bytes]) -> None:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Letters are lower-cased one by one, so a final sigma is like any other.
        memory = self.memory
        words = ASCII_WORDS if text.isascii() else WORDS
        for word in words.findall(text.replace("Σ", "σ").lower()):
            code = memory.get(word)
            if code is None:
                if len(memory) >= MEMORY:
                    memory.clear()
                code = memory[word] = np.array(self.encode_word(word), "<u4").tobytes()
            out.append(code)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        start = 0
        for found in self.added_pattern.finditer(text or ""):
            self._encode_plain(text[start:found.start()], out)
            out.append(np.array([self.added[found[0]]], "<u4").tobytes())
            start = found.end()
        self._encode_plain((text or "")[start:], out)
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        return joined_labels(self.labels, ids)


def arc_labels(data: dict) -> dict[int, str]:
    """The text of every token id, added tokens included."""
    return ({number: token for token, number in data["model"]["vocab"].items()}
            | {t["id"]: t["content"] for t in data["added_tokens"]})


def joined_labels(labels: dict[int, str], ids: bytes | None) -> str:
    """The labels of the arcs, separated by spaces; ids outside the vocabulary have none."""
    return " ".join([labels[i] for i in np.frombuffer(ids or b"", "<u4").tolist() if i in labels])


@lru_cache(maxsize=2)
def automaton(definition: str) -> Automaton:
    """The compiled automaton; every Python worker compiles a vocabulary once."""
    return Automaton(definition)


def _shared_definition(spark: SparkSession, vocabulary: str):
    """The vocabulary file (a few MB), sent to each executor once."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a BINARY column ``ids``: the token ids of ``text``, 4 bytes each, little-endian.

    The tokens are those of the vocabulary's own library without special tokens around the text;
    names of special tokens inside a text count as such.  NULL and empty texts have no tokens
    (an empty value, never NULL).  An existing column called ``ids`` is replaced; all other
    columns stay as they are.
    """
    definition = _shared_definition(docs.sparkSession, vocabulary)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = automaton(definition.value)
        for texts in batches:
            yield texts.map(compiled.encode)

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with a column ``text``: the tokens' labels in order, separated by spaces.

    NULL or empty ``ids`` give an empty text.
    """
    definition = _shared_definition(tokens.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels = arc_labels(json.loads(definition.value))
        for codes in batches:
            yield codes.map(lambda code: joined_labels(labels, code))

    return tokens.withColumn(text, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """``docs`` with the columns of both ``encode`` and ``decode``, computed in one pass.

    One Python worker per task does both, which takes less memory than one after the other.
    """
    definition = _shared_definition(docs.sparkSession, vocabulary)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = automaton(definition.value)
        for texts in batches:
            codes = texts.map(compiled.encode)
            yield pd.DataFrame({"ids": codes, "decoded": codes.map(compiled.decode)})

    result = "_round_trip"
    return (docs.withColumn(result, both(F.coalesce(F.col(text), F.lit(""))))
                .withColumns({ids: F.col(f"{result}.ids"), decoded: F.col(f"{result}.decoded")})
                .drop(result))


def default_vocabulary() -> str:
    """The word-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every stored document; digests tell whether two runs or tools agree."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, default_vocabulary()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
