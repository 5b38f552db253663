"""License scans with a generalised suffix automaton over words.

The automaton holds every run of words of all license templates.  A text is streamed through it
word by word; at each word it tells the longest run ending there that some template has too.  Long
runs that follow one another in a template's order are chained, and a chain that covers enough of
the template is reported with its span.  Each paragraph or list item of a
license text is a template of its own, so a text that quotes only a part of a license is recognised
too.  Short phrases that name a license are templates as well, and count wherever they stand in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening or operative words of common licenses, by label.
TEMPLATES = {
    "apache": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
    "mit-notice": "released under the mit license",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
# Words of a section of a license text at least.
LEAST_SECTION = 12
# Words of a run that is chained, words that may be missing between two runs, and the share of a
# template that a chain must cover.
LEAST_RUN, LARGEST_GAP, LEAST_COVERAGE = 3, 8, 0.8

# A-Z to lower case; every other ASCII character but letters and digits separates words.
_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; characters beyond ASCII belong to words."""
    return (text or "").encode().translate(_BYTES).split()


def sections(text: str) -> list[str]:
    """The paragraphs and list items of a license text; short ones that follow one another make one section.

    What is too short even so, such as a heading, tells nothing by itself and is left out, unless it is all.
    """
    found, short = [], ""
    for part in [*re.split(r"\n\s*\n|\n(?=\s*(?:\(?[a-z0-9]{1,2}[.)]|[*-])\s)", text), None]:
        if part is not None and len(words_of(part)) < LEAST_SECTION:
            short += part + "\n"
            continue
        if len(words_of(short)) >= LEAST_SECTION:
            found.append(short)
        short = ""
        if part is not None:
            found.append(part)
    return found or [text]


@cache
def default_templates() -> tuple[tuple[str, str], ...]:
    """``(label, words)`` of the short templates and of all sections of the license texts kept with this module.

    The texts' file names begin with the label.
    """
    texts = sorted((f.name, f.read_text("utf-8")) for f in (files(__package__) / "license_texts").iterdir())
    return (*TEMPLATES.items(), *((name.split(".")[0], part) for name, text in texts for part in sections(text)))


class Scanner:
    """Suffix automaton of the phrases and templates, and the search in a text."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: Iterable[tuple[str, str]] | None = None):
        templates = default_templates() if templates is None else list(templates)
        self.names = [*phrases.values(), *(label for label, _ in templates)]
        sources = [words_of(t) for t in (*phrases, *(words for _, words in templates))]
        self.sizes = [len(s) for s in sources]
        self.phrases = len(phrases)
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # by template, where its first such run ends
        whole = []
        for number, source in enumerate(sources):
            state = 0
            for place, word in enumerate(source, 1):
                state = self._extend(state, self.words.setdefault(word, len(self.words)))
                self.ends[state].setdefault(number, place)
            whole.append(state)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, place in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[number] = min(place, above.get(number, place))
        # Phrases that every run of a state ends with, found over the suffix links.
        self.complete: list[tuple[int, ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple(n for n in range(self.phrases) if self._state_of(sources[n]) == state)
            self.complete[state] = self.complete[self.link[state]] + own

    def _state_of(self, source: list[bytes]) -> int:
        state = 0
        for word in source:
            state = self.next[state][self.words[word]]
        return state

    def _add(self, length: int, follow: dict[int, int], link: int, ends: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(ends)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the runs no longer than the one that reaches it from ``state``."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target], {})
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """State of the run behind ``last`` with one more word."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, {}, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Number of words, phrase places ``(label, first word)``, and template spans
        ``(label, first word, end, covered share)``."""
        follow, link, length, complete = self.next, self.link, self.length, self.complete
        known = self.words.get
        words = words_of(text)
        places, runs = [], []
        state = size = 0
        for place, word in enumerate(map(known, words)):
            if word is None:
                if size >= LEAST_RUN:
                    runs.append((place, size, state))
                state = size = 0
                continue
            if word not in follow[state]:
                if size >= LEAST_RUN:
                    runs.append((place, size, state))
                while state > 0 and word not in follow[state]:
                    state = link[state]
                    size = length[state]
            if word in follow[state]:
                state = follow[state][word]
                size += 1
            for number in complete[state]:
                if size >= self.sizes[number]:
                    places.append((self.names[number], place + 1 - self.sizes[number]))
        if size >= LEAST_RUN:
            runs.append((len(words), size, state))
        return len(words), places, self._chain(runs)

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join runs ``(end in the text, words, state)`` that keep a template's order."""
        open_chains: dict[int, list[int]] = {}  # template: start, end in text, end in template, words covered
        spans = []

        def close(number: int) -> None:
            start, end, _, covered = open_chains.pop(number)
            if covered >= LEAST_COVERAGE * self.sizes[number]:
                spans.append((self.names[number], start, end, covered / self.sizes[number]))

        for end, size, state in runs:
            for number, there in self.ends[state].items():
                if number < self.phrases:
                    continue
                chain = open_chains.get(number)
                if chain and end - size - chain[1] <= LARGEST_GAP and there > chain[2]:
                    open_chains[number] = [chain[0], end, there, chain[3] + min(size, there - chain[2], end - chain[1])]
                else:
                    if chain:
                        close(number)
                    open_chains[number] = [end - size, end, there, size]
        for number in list(open_chains):
            close(number)
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))


RESULT = ("n_words long, phrases array<struct<label: string, first: long>>, "
          "licenses array<struct<label: string, first: long, end: long, coverage: double>>")


def scan(docs: DataFrame, text: str = "text", name: str = "scan",
         templates: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with a struct ``name``: number of words, phrase places and license spans.

    Positions count words from 0, ends are exclusive.  NULL, empty and wordless texts have 0 words
    and empty lists.  An existing column ``name`` is replaced.  ``templates`` holds pairs ``(label, words)``
    to look for instead of ``default_templates``; ``sections`` splits a whole license text.
    """
    wanted = None if templates is None else list(templates)

    @F.pandas_udf(RESULT)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates=wanted)
        for texts in batches:
            rows = [scanner.scan(t) for t in texts]
            yield pd.DataFrame({
                "n_words": [r[0] for r in rows],
                "phrases": [[{"label": a, "first": b} for a, b in r[1]] for r in rows],
                "licenses": [[{"label": a, "first": b, "end": c, "coverage": d} for a, b, c, d in r[2]] for r in rows]})

    return docs.withColumn(name, scanned(F.col(text)))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that the stored documents name or quote; ``score`` is the best coverage found."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = scan(docs).select("doc_id", "scan.*")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"), F.array_max("phrases.first").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.least(F.lit(1.0), F.greatest(F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)),
                                       F.when(F.size("phrases") > 0, 1.0).otherwise(0.0))).alias("score"))
