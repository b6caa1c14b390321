"""Stretches of a text that repeat the same words with a fixed period.

A run is a longest stretch whose words equal those a period before them. Runs
are found with the suffix automaton of the words. Its links form a tree whose
path from a prefix to the root holds all suffixes of that prefix. Appending a
word exposes this path as a link-cut tree does: the path's segments, each with
the place where its words last ended, are recoloured with the new end. A segment
of words that ended ``period`` words earlier and are at least as long shows a
square, and the earliest word of that segment and the last append that meets it
are the ends of a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Words of the text that are compared at once to find where runs can be.
_GRAM = 4
_MIX = 0x9E3779B97F4A7C15

RESULT_DDL = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
)


class Run(NamedTuple):
    start: int
    length: int
    period: int


class SuffixTree:
    """The suffix automaton of some words, with its links' tree cut into heavy chains.

    ``expose`` recolours the path of a prefix. Along a chain the recoloured part
    is always the upper end, so a stack holds a chain's segments: the length of
    the longest words in each and where they last ended.
    """

    def __init__(self, words: Sequence[int]):
        self.lengths, self.links, self.prefixes = [0], [-1], []
        follow: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            new = self._add(self.lengths[last] + 1, 0)
            follow.append({})
            at = last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = self.links[at]
            if at >= 0:
                target = follow[at][word]
                if self.lengths[target] > self.lengths[at] + 1:
                    whole = target
                    target = self._add(self.lengths[at] + 1, self.links[whole])
                    follow.append(follow[whole].copy())
                    self.links[whole] = target
                    while at >= 0 and follow[at].get(word) == whole:
                        follow[at][word] = target
                        at = self.links[at]
                self.links[new] = target
            self.prefixes.append(new)
            last = new
        self.tops = self._chains()
        self.segments: dict[int, list[tuple[int, int]]] = {}

    def _add(self, length: int, link: int) -> int:
        self.lengths.append(length)
        self.links.append(link)
        return len(self.lengths) - 1

    def _chains(self) -> list[int]:
        """The upper end of each state's chain. A chain goes on to the child with most states below it."""
        below, heavy = [1] * len(self.links), [0] * len(self.links)
        by_length = np.argsort(self.lengths, kind="stable").tolist()
        for state in reversed(by_length[1:]):
            parent = self.links[state]
            below[parent] += below[state]
            if not heavy[parent] or below[state] > below[heavy[parent]]:
                heavy[parent] = state
        tops = list(range(len(self.links)))
        for state in by_length[1:]:
            if heavy[self.links[state]] == state:
                tops[state] = tops[self.links[state]]
        return tops

    def expose(self, end: int) -> Iterator[tuple[int, int]]:
        """Recolour the suffixes of the words up to ``end``; yield ``(length, earlier end)`` of the longest that ended at each place."""
        state, newest = self.prefixes[end], -1
        while state > 0:
            top, length = self.tops[state], self.lengths[state]
            segments = self.segments.setdefault(top, [])
            last = newest
            while segments:
                longest, ended = segments[-1]
                if ended > newest:
                    yield min(longest, length), ended
                last = max(last, ended)
                if longest > length:
                    break
                segments.pop()
            newest = last
            segments.append((length, end))
            state = self.links[top]


def find_runs(words: Sequence[int]) -> list[Run]:
    """All runs of at least ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods, by start, then period."""
    tree, ends = SuffixTree(words), {}
    for end in range(len(words)):
        for length, ended in tree.expose(end):
            period = end - ended
            if length >= (LEAST_REPEATS - 1) * period and length + period >= LEAST_WORDS:
                ends[end - length - period + 1, period] = end + 1
    return [Run(start, end - start, period) for (start, period), end in sorted(ends.items())]


def repeated_ranges(words: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of ``words`` that hold every run whole, and little else.

    From its second period on, each four words of a run occur at most one
    period earlier too, and this goes on for almost three periods or more. Ranges
    come from the stretches of such places, and begin one period earlier.
    """
    if len(words) < LEAST_WORDS:
        return []
    grams = np.zeros(len(words) - _GRAM + 1, dtype=np.uint64)
    for i in range(_GRAM):
        grams = grams * np.uint64(_MIX) + words[i : i + len(grams)].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    gaps = np.zeros(len(grams), dtype=np.int64)
    gaps[order[1:][again]] = (order[1:] - order[:-1])[again]
    places = np.flatnonzero(gaps)
    while len(places):
        firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        sizes = np.diff(firsts, append=len(places))
        periods = (sizes + _GRAM - 1) // (LEAST_REPEATS - 1)
        near = gaps[places] <= np.repeat(periods, sizes)
        if near.all():
            break
        places = places[near]
    else:
        return []
    ranges: list[tuple[int, int]] = []
    lows, highs = np.maximum(places[firsts] - periods, 0), places[firsts] + sizes + _GRAM - 1
    for low, high in zip(lows.tolist(), highs.tolist(), strict=True):
        while ranges and ranges[-1][1] >= low:
            low = min(low, ranges.pop()[0])
        ranges.append((low, high))
    return ranges


def text_runs(words: list[bytes]) -> list[Run]:
    """The runs of a text's words."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    numbered = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    return [
        Run(low + run.start, run.length, run.period)
        for low, high in repeated_ranges(numbered) for run in find_runs(numbered[low:high].tolist())
    ]


def _without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that any run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for run in runs:
        kept[run.start + run.period : run.start + run.length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_repeats(text: bytes | None) -> tuple[list[Run], bytes]:
    """A text's runs, and its words with one period left of each run, joined by spaces."""
    words = (text or b"").split()
    runs = text_runs(words)
    return runs, b" ".join(_without_repeats(words, runs))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each document repeats itself.

    ``n_runs`` counts its runs. ``start`` (from 0), ``length`` and ``period``, in
    words, and ``exponent_milli``, thousandths of length by period, describe the
    run with most repeats; ties go to the earliest start, then the shortest
    period. ``runs_sha256`` is the digest of all runs, one ``start,length,period``
    a line, and ``collapsed_sha256`` that of the text with one period left of
    each run. Words are separated by ASCII white space.

    A NULL or empty text has no words and no runs; the run's columns are NULL
    without a run. Documents are read one by one, without a shuffle: repeated
    rows stay repeated and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                runs, collapsed = collapse_repeats(text.as_py())
                best = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
                figures = (None,) * 4 if best is None else (*best, 1000 * best.length // best.period)
                listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
                rows.append((len(runs), *figures, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest()))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            values = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], names=[c.split()[0] for c in RESULT_DDL.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, RESULT_DDL)
