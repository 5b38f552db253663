"""Spelling variants: words that differ by one letter, and the common form of the rare ones.

Every word is a point whose coordinates count its letters.  Replacing a letter moves the point by two
steps, inserting or deleting one by a single step, so near words lie close to each other.  For each
word length a k-d tree over these points is begun with a sample; every word belongs to one of its
cells, and is sent to all cells that its neighbours can be in, of its own length and of the next one.
Within a cell the tree goes on, boxes out of reach are pruned, and the letters' order decides about
the words that are left.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parklens.llm.storage import stored

LEAST_LETTERS, LEAST_COUNT, DOMINANCE = 7, 2, 10
# Words counted in a task before it passes its counts on.
MEMORY = 200_000
# Words in a cell, as far as a sample can tell, and the size of that sample.
CELL, SAMPLE = 40_000, 400_000
# Words in the last boxes of a cell's tree.
LEAF = 48
LETTERS = 32


def _coordinates(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Latin-1 codes of words of one length, and how often each letter occurs.

    Letters beyond a to z share the last coordinates, which never moves two words further apart.
    """
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
    place = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (LETTERS - 26)).astype(np.int64)
    flat = (np.arange(len(words))[:, None] * LETTERS + place).ravel()
    return codes, np.bincount(flat, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(np.int16)


@dataclass
class Cell:
    """A box of the tree: either a cut at ``letter <= most`` with two children, or a numbered cell.

    A cell that counts of letters can't divide any further is dealt into ``parts`` at random.
    """

    number: int = 0
    parts: int = 1
    letter: int = 0
    most: int = 0
    children: tuple[Cell, Cell] | None = None


def _best_cut(points: np.ndarray) -> tuple[int, int, int] | None:
    """``(size of the smaller side, letter, most)`` of the most even cut; None if all points are equal."""
    ordered = np.sort(points, axis=0)
    middle = ordered[len(points) // 2]
    cuts = [(min(side, len(points) - side), letter, int(most))
            for letter in range(LETTERS) for most in {middle[letter], middle[letter] - 1}
            if 0 < (side := int(np.searchsorted(ordered[:, letter], most, "right"))) < len(points)]
    return max(cuts, default=None)


def build_cells(points: np.ndarray, share: float, first: int) -> tuple[Cell, int]:
    """A tree whose cells hold about ``CELL`` words if ``points`` are that ``share`` of all; the next number."""
    cut = _best_cut(points) if len(points) / share > CELL else None
    if cut is None:
        parts = max(1, math.ceil(len(points) / share / CELL))
        return Cell(first, parts), first + parts
    _, letter, most = cut
    low = points[:, letter] <= most
    left, following = build_cells(points[low], share, first)
    right, following = build_cells(points[~low], share, following)
    return Cell(letter=letter, most=most, children=(left, right)), following


def find_cells(cell: Cell, points: np.ndarray, rows: np.ndarray, reach: int, used: np.ndarray,
               bounds: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[Cell, np.ndarray]]:
    """Cells within ``reach`` steps of the points, with the rows for which they are.

    ``used`` has the steps from each point to the present box, whose sides are ``bounds``.
    """
    if cell.children is None:
        yield cell, rows
        return
    value = points[rows, cell.letter]
    low, high = bounds
    before = np.maximum(0, np.maximum(low[cell.letter] - value, value - high[cell.letter]))
    for side, child in enumerate(cell.children):
        box = (low.copy(), high.copy())
        box[1 - side][cell.letter] = cell.most + side
        after = used - before + np.maximum(0, np.maximum(box[0][cell.letter] - value, value - box[1][cell.letter]))
        near = after <= reach
        if near.any():
            yield from find_cells(child, points, rows[near], reach, after[near], box)


def _everywhere() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(LETTERS, np.int64), np.full(LETTERS, 1 << 40)


def near_boxes(points: np.ndarray, asked: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``points`` in small boxes, each with the rows of ``asked`` that are within reach of the box."""
    everything = np.arange(len(points)), np.arange(len(asked)), np.zeros(len(asked), np.int64), _everywhere()
    boxes = [everything] if len(points) and len(asked) else []
    while boxes:
        inside, near, used, (low, high) = boxes.pop()
        cut = _best_cut(points[inside]) if len(inside) > LEAF else None
        if cut is None:
            yield inside, near
            continue
        _, letter, most = cut
        value = asked[near, letter]
        before = np.maximum(0, np.maximum(low[letter] - value, value - high[letter]))
        is_low = points[inside, letter] <= most
        for side, members in enumerate((inside[is_low], inside[~is_low])):
            box = (low.copy(), high.copy())
            box[1 - side][letter] = most + side
            after = used - before + np.maximum(0, np.maximum(box[0][letter] - value, value - box[1][letter]))
            reached = after <= reach
            if reached.any():
                boxes.append((members, near[reached], after[reached], box))


def _signatures(points: np.ndarray) -> np.ndarray:
    """64 bits for each point, two for each letter, of which at most as many differ as there are steps."""
    return np.where(points > 0, np.uint64(1) << np.arange(LETTERS, dtype=np.uint64), np.uint64(0)).sum(1, np.uint64) | (
        np.where(points > 1, np.uint64(1) << np.arange(32, 32 + LETTERS, dtype=np.uint64), np.uint64(0)).sum(1, np.uint64))


def near_words(words: list[str], asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``words``, row of ``asked``) that differ by exactly one letter.

    Words of one length each; those of ``words`` are as long as the others or longer by one.
    """
    if not words or not asked:
        return np.empty(0, int), np.empty(0, int)
    codes, points = _coordinates(words)
    other_codes, other_points = _coordinates(asked)
    longer = codes.shape[1] - other_codes.shape[1]
    reach = 1 if longer else 2
    bits, other_bits = _signatures(points), _signatures(other_points)
    found = []
    for inside, near in near_boxes(points, other_points, reach):
        for start in range(0, len(inside), 4096):
            part = inside[start:start + 4096]
            for begin in range(0, len(near), 4096):
                some = near[begin:begin + 4096]
                a, b = np.nonzero(np.bitwise_count(bits[part][:, None] ^ other_bits[some]) <= reach)
                a, b = part[a], some[b]
                x, y = codes[a], other_codes[b]
                if longer:
                    # y is x without one letter: equal before some place, and shifted by one behind it.
                    width = y.shape[1]
                    unequal, shifted = x[:, :width] != y, x[:, 1:] != y
                    same = np.where(unequal.any(1), unequal.argmax(1), width)
                    last = np.where(shifted.any(1), width - shifted[:, ::-1].argmax(1), 0)
                    right = same >= last
                else:
                    right = (x != y).sum(1) == 1
                found.append((a[right], b[right]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def count_words(docs: DataFrame, pattern: str, key: str = "doc_id", text: str = "text", noise: int = 0) -> DataFrame:
    """``(word, n)``: every match of ``pattern`` in the texts, only A-Z in lower case, with its occurrences.

    With ``noise`` about one in so many words of a document loses a letter, which a checksum of key
    and word chooses; this makes misspellings to measure by.  NULL texts have no words.
    """
    words = re.compile(pattern)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for name, content in zip(batch["key"], batch["text"], strict=True):
                for word, n in Counter(words.findall(content.encode().lower().decode())).items():
                    if noise:
                        draw = zlib.crc32(f"{name}:{word}".encode())
                        if draw % noise == 0:
                            place = draw % len(word)
                            word = word[:place] + word[place + 1:]
                    counts[word] += n
                if len(counts) > MEMORY:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": "str", "n": "int64"})

    texts = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _search_trees(words: DataFrame) -> tuple[dict[int, Cell], int]:
    """The beginning of a tree for each word length, and the number of cells.

    It is made from a sample of at most about ``SAMPLE`` words; which words are near does not depend on it.
    """
    total = words.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))
    by_length: dict[int, list[str]] = {}
    for word, in sample.select("word").toLocalIterator():
        by_length.setdefault(len(word), []).append(word)
    trees, following = {}, 0
    for length, known in sorted(by_length.items()):
        trees[length], following = build_cells(_coordinates(known)[1], share, following)
    return trees, following


def _sent_words(words: DataFrame, trees: dict[int, Cell], cells: int) -> DataFrame:
    """Every word in its own cell (``is_own``) and as a question in all cells where near words can be.

    Words of a length that the sample lacks share one more cell for each length.
    """
    def cell_of(length: int) -> Cell:
        return trees.get(length) or Cell(cells + length)

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["word"].str.len().to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch[lengths == length]
                points = _coordinates(rows["word"].tolist())[1]
                everyone = np.arange(len(rows))
                spread = np.array([zlib.crc32(w.encode()) for w in rows["word"]])
                for target, reach in ((length, 0), (length, 2), (length + 1, 1)):
                    for cell, near in find_cells(cell_of(target), points, everyone, reach,
                                                 np.zeros(len(rows), np.int64), _everywhere()):
                        chosen = rows.iloc[near]
                        if reach == 0:
                            yield chosen.assign(cell=cell.number + spread[near] % cell.parts, is_own=True)
                        else:
                            for part in range(cell.parts):
                                yield chosen.assign(cell=cell.number + part, is_own=False)

    return words.select("word", "n").mapInPandas(sent, "word string, n long, cell long, is_own boolean")


def near_summaries(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word with a near one.

    ``form`` is the near word with the most occurrences, the first by code points among equals.
    """
    trees, cells = _search_trees(words)

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        own, asked = group[group["is_own"]], group[~group["is_own"]]
        length = own["word"].str.len().max() if len(own) else 0
        pairs = []
        for size in (length, length - 1):
            others = asked[asked["word"].str.len() == size]
            a, b = near_words(own["word"].tolist(), others["word"].tolist())
            pairs.append((own.iloc[a], others.iloc[b]))
            if size < length:  # a longer word isn't sent to the cells of shorter ones: they answer for both
                pairs.append((others.iloc[b], own.iloc[a]))
        links = pd.DataFrame({"word": np.concatenate([w["word"].to_numpy(object) for _, w in pairs]),
                              "near": np.concatenate([w["word"].to_numpy(object) for w, _ in pairs]),
                              "near_n": np.concatenate([w["n"].to_numpy(np.int64) for w, _ in pairs])})
        links = links.sort_values(["near_n", "near"], ascending=[False, True])
        return links.groupby("word", sort=False).agg(
            n_near=("near", "size"), form=("near", "first"), form_n=("near_n", "first")).reset_index()

    found = (_sent_words(words, trees, cells).groupBy("cell")
             .applyInPandas(compared, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                 .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n")))


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Group words that differ by one letter around their common forms.

    ``words`` has different ``word`` values, none NULL, of letters up to U+00FF, and their occurrences
    ``n``.  A word's ``form`` is its most frequent near word if that is at least ``dominance`` times as
    frequent, else NULL; ``root`` is where the forms lead to in the end, the word itself without a
    form; ``n_near`` counts all near words.
    """
    near = near_summaries(words)
    has_form = F.col("form_n") >= dominance * F.col("n")
    named = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "forms")
    # Each step joins every chain of forms to the chain behind it, so its length halves.  A form is
    # more frequent by a factor each time, so there is always an end.
    steps = stored(named.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        behind = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(behind, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return named.join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Variants among the words of all stored documents, some of which are misspelt on purpose."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Shorter matches can't become words of the least length, as misspelling only deletes.
    words = count_words(docs, rf"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}", noise=31)
    return spelling_variants(stored(words.where((F.char_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "words"))
