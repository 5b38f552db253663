"""Packing, spelling variants and ranked search against plain versions.  All texts are made up."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from parklens.llm import packing, search, spelling
from tests.llm.test_training_data import ODD, frame, sentences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_pieces_join_to_the_library_s_ids(spark):
    library = Tokenizer.from_file(VOCABULARY)
    texts = ODD + ["x" * 5000, "a b" * 700, "l'été — naïve ½ ǆ", *sentences(1, 20, 60)]
    pieces = defaultdict(list)
    for row in packing.token_pieces(frame(spark, texts), VOCABULARY, end=2, capacity=64).collect():
        pieces[row.doc_id].append((row.piece, row.start, np.frombuffer(row.token_ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        ids, found = [*library.encode(text or "", add_special_tokens=False).ids, 2], sorted(pieces[i])
        assert [t for _, _, part in found for t in part] == ids
        assert [n for n, _, _ in found] == list(range(math.ceil(len(ids) / 64)))
        assert all(len(part) == 64 for _, _, part in found[1:])
        assert [start for _, start, _ in found] == [sum(len(p) for _, _, p in found[:n]) for n in range(len(found))]


def check_packing(rows, capacity):
    """Sequences without gaps or overlaps, none too long; returns their number."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length or 0))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packing_is_gapless_and_tight(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK", 400)
    draw = random.Random(5)
    sizes = [draw.randint(1, 100) for _ in range(1000)] + [100, 100, None, 50, 50]
    pieces = spark.createDataFrame([(n, "x", "clash") for n in sizes], "length int, name string, sequence_id string")
    rows = packing.pack(pieces, 100).collect()
    assert sorted(map(str, sizes)) == sorted(str(r.length) for r in rows) and rows[0].name == "x"
    fewest = math.ceil(sum(n or 0 for n in sizes) / 100)
    assert check_packing(rows, 100) <= fewest * 1.02 + 3
    assert packing.pack(pieces.limit(0), 100).collect() == []


def test_crossover_keeps_every_item_and_whole_bins():
    draw = np.random.default_rng(1)
    sizes = draw.integers(1, 60, 300)
    parents = []
    for order in (np.argsort(-sizes), draw.permutation(300)):
        bins = np.full(300, -1)
        packing.best_fit(bins, sizes, order, 100)
        parents.append(bins)
    child = packing.crossover(*parents, sizes, 100, np.random.default_rng(7))
    assert child.min() == 0 and len(np.unique(child)) == child.max() + 1
    assert np.bincount(child, sizes).max() <= 100

    def members(bins):
        return [set(np.flatnonzero(bins == b).tolist()) for b in range(bins.max() + 1)]
    assert sum(any(taken <= held for held in members(child)) for taken in members(parents[1])) >= 3
    best = packing.evolve(sizes, [], 3, 100)[0]
    assert packing.fitness(best, sizes) >= max(packing.fitness(p, sizes) for p in parents)


def within_one_letter(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.mark.parametrize("cell", [25, 40_000])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)  # small cells: many of them, and some dealt into parts
    monkeypatch.setattr(spelling, "LEAF", 4)
    draw = random.Random(2)
    words = {"".join(draw.choices("abcéÀ", weights=[5, 3, 1, 1, 1], k=draw.randint(4, 7))) for _ in range(400)}
    words |= {"".join(draw.sample("abcdef", 6)) for _ in range(120)} | {"y", "z" * 300, "z" * 299}
    counts = {w: draw.choice([1, 2, 30, 400, 5000]) for w in words}
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms = {}
    for w in words:
        near = [x for x in words if within_one_letter(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if near and counts[best] >= 10 * counts[w] else None
        assert got[w][3] == len(near)
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert got[w] == (forms[w], root, counts[w], got[w][3], counts.get(forms[w]))
    assert len(got) == len(words)


def test_words_are_counted_with_their_misspellings(spark):
    texts = [*ODD, "Straße Été étéx", *sentences(3, 30, 40), *["repeated words again"] * 3]
    expected = Counter()
    for i, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            draw = zlib.crc32(f"{i}:{word}".encode())
            expected[word[:draw % len(word)] + word[draw % len(word) + 1:] if draw % 5 == 0 else word] += 1
    got = spelling.count_words(frame(spark, texts), "[A-Za-zÀ-ÿ]+", noise=5).collect()
    assert {r.word: r.n for r in got} == expected
    empty = frame(spark, []).select("doc_id", "text")
    assert spelling.spelling_variants(spelling.count_words(empty, "[a-z]+")).collect() == []


@pytest.mark.parametrize("items_at_once", [3, 500])
def test_search_equals_scoring_every_document(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(search, "ITEMS", items_at_once)
    monkeypatch.setattr(search, "BLOCK", 3)  # many blocks, so that some are skipped
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = [*ODD, *[" ".join(draw.choices(words, range(60, 0, -1), k=draw.randint(1, 40))) for _ in range(300)]]
    texts += texts[20:24] * 4  # equal scores
    items = [(n, " ".join(draw.choices(words, k=8))) for n in range(6)] + [(6, "W1 w1 É"), (7, "nowhere"), (8, None), (9, ""), (0, None)]

    vectors = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
               for t in texts]
    filled, total = sum(map(bool, vectors)), sum(v.total() for v in vectors)
    expected = set()
    for item, content in items:
        terms = (content or "").lower().split()
        scores = []
        for doc, vector in enumerate(vectors):
            damping = 25 + 75 * vector.total() * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in v for v in vectors) + 1)))
                        * (10**9 * vector[t] // (1000 * vector[t] + 8 * damping)) for t in terms if t in vector)
            scores += [(-score, doc)] if score else []
        expected |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    found = search.search(frame(spark, texts).repartition(3), asked)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert search.search(frame(spark, texts), asked.where("item_id > 7")).collect() == []
    assert search.search(frame(spark, []), asked).collect() == []
