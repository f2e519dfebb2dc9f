"""Stretches of a text that repeat themselves, like looping boilerplate.

A run is a stretch of words with a period: words ``period`` apart are equal.
Runs are found on a grid.  One that repeats three times holds, for its period
``q``, at least ``2 * q`` neighbouring positions that equal the one ``q``
further on, so comparing every ``2 * q``-th position with its partner meets it.
All such pairs together grow only as n * log n.

How far a pair stays equal, in both directions, comes from a sampled suffix
array.  Only suffixes that start at a difference cover are sorted (4 of 13
positions).  Any two positions reach, within 12 words, two that are sampled;
from there the smallest entry between their ranks, read from a sparse table,
gives the common length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamscope.llm.frames import over_batches, texts_of

MIN_WORDS = 24
MIN_REPEATS = 3

# Every difference modulo 13 is one between two members of the cover.
MODULUS = 13
COVER = np.array([0, 1, 3, 9])
# SHIFT[a, b]: the least number of steps that takes both residues into the cover.
SHIFT = np.array([
    [min(d for d in range(MODULUS) if {(a + d) % MODULUS, (b + d) % MODULUS} <= set(COVER.tolist())) for b in range(MODULUS)]
    for a in range(MODULUS)
])
# Pairs compared at a time.
BLOCK_PAIRS = 1 << 20


def named(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """One number for each distinct pair, in the order of the pairs."""
    return np.unique(values * (others.max(initial=0) + 1) + others, return_inverse=True)[1]


class CommonLengths:
    """How many words from two positions on are equal."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # Past the end every word is unlike all others, so nothing matches there.
        past = words.max(initial=0) + 1 + np.arange(3 * MODULUS)
        self.words = np.concatenate([words, past])
        every = np.arange(self.size + MODULUS)
        self.places = every[np.isin(every % MODULUS, COVER)]
        self.table = self.rank = None

    def _sort(self) -> None:
        """Rank the sampled suffixes by blocks of ``MODULUS`` words."""
        blocks = self.words
        for step in (1, 2, 4):
            blocks = named(blocks[:-step], blocks[step:])
        blocks = named(blocks[self.places], blocks[self.places + MODULUS - 8])  # 8 words and 8 more, 3 of them twice
        index = np.full(self.size + 2 * MODULUS + 1, -1)
        index[self.places] = np.arange(len(self.places))
        levels, step = [blocks], MODULUS
        while levels[-1].max() + 1 < len(self.places):
            further = index[np.minimum(self.places + step, len(index) - 1)]
            levels.append(named(levels[-1], np.where(further >= 0, levels[-1][further] + 1, 0)))
            step *= 2
        self.rank = np.full(len(index), -1)
        self.rank[self.places] = levels[-1]
        order = np.argsort(levels[-1])
        # Blocks that neighbours in this order share: double steps, largest first.
        left, right = self.places[order[:-1]], self.places[order[1:]]
        shared = np.zeros(len(left), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ours, theirs = (index[np.minimum(side + shared * MODULUS, len(index) - 1)] for side in (left, right))
            equal = (ours >= 0) & (theirs >= 0) & (levels[level][ours] == levels[level][theirs])
            shared += equal << level
        self.table = [shared]
        while 2 << len(self.table) - 1 <= len(shared):
            last, reach = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-reach], last[reach:]))

    def _step(self, a: np.ndarray, b: np.ndarray, length: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
        """Go on word by word up to ``limit``; returns who is still equal."""
        going = np.arange(len(a))
        for _ in range(MODULUS):
            going = going[length[going] < (limit if np.isscalar(limit) else limit[going])]
            going = going[self.words[a[going] + length[going]] == self.words[b[going] + length[going]]]
            length[going] += 1
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For two arrays of different positions."""
        shift = SHIFT[a % MODULUS, b % MODULUS]
        length = self._step(a, b, np.zeros(len(a), np.int64), shift)
        far = np.flatnonzero(length == shift)
        if len(far):
            if self.rank is None:
                self._sort()
            low, high = np.sort([self.rank[a[far] + shift[far]], self.rank[b[far] + shift[far]]], axis=0)
            level = np.frexp(high - low)[1] - 1
            blocks = np.empty(len(far), np.int64)
            for i in np.unique(level).tolist():
                at = level == i
                blocks[at] = np.minimum(self.table[i][low[at]], self.table[i][high[at] - (1 << i)])
            beyond = length[far] + blocks * MODULUS
            length[far] = self._step(a[far], b[far], beyond, beyond + MODULUS)
        return length


def _step_of(period: np.ndarray, least: int) -> np.ndarray:
    """A run of this period has so many neighbouring equal pairs at least."""
    return np.maximum(least - period, (MIN_REPEATS - 1) * period)


def _grid(periods: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions to compare with the one a period further on, and periods."""
    steps = _step_of(periods, least)
    counts = (size - periods - 1) // steps + 1
    first = np.repeat(np.cumsum(counts) - counts, counts)
    return (np.arange(counts.sum()) - first) * np.repeat(steps, counts), np.repeat(periods, counts)


@lru_cache(maxsize=16)
def _kept_grid(size: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of all periods that fit ``size`` words, those that fit fewer
    words first, and how many words each pair needs."""
    at, period = _grid(np.arange(1, size // MIN_REPEATS + 1), size, least)
    needed = np.maximum(at + period + 1, MIN_REPEATS * period)
    order = np.argsort(needed, kind="stable")
    return at[order], period[order], needed[order]


def _grids(size: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if size <= 4096:
        at, period, needed = _kept_grid(1 << (size - 1).bit_length(), least)
        fitting = np.searchsorted(needed, size, side="right")
        yield at[:fitting], period[:fitting]
        return
    periods = np.arange(1, size // MIN_REPEATS + 1)
    pairs = np.cumsum((size - periods - 1) // _step_of(periods, least) + 1)
    for some in np.split(periods, np.flatnonzero(np.diff(pairs // BLOCK_PAIRS)) + 1):
        yield _grid(some, size, least)


def _likely(words: np.ndarray, at: np.ndarray, period: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that may lie in a run.  Half of a run's equal pairs, or more,
    are on one side of each, so a few of them tell nearly all others apart."""
    equal = np.flatnonzero(words[at] == words[at + period])
    at, period = at[equal], period[equal]
    half = (_step_of(period, least) + 1) // 2
    after = before = np.ones(len(at), bool)
    for side in (1, 2, 3, 5, 8, 13):
        near = np.minimum(side, half - 1)
        right, left = at + near, at - near
        after = after & (right + period < len(words))
        after[after] = words[right[after]] == words[(right + period)[after]]
        before = before & (left >= 0)
        before[before] = words[left[before]] == words[(left + period)[before]]
        likely = np.flatnonzero(after | before)
        at, period, half, after, before = (x[likely] for x in (at, period, half, after, before))
        if not len(at):
            break
    return at, period


def runs_of(words: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run among ``words``
    (numbers that stand for words), by start, then period."""
    size = len(words)
    found = [np.empty((0, 3), np.int64)]
    if size < least:
        return found[0]
    ahead = behind = None
    for at, period in _grids(size, least):
        at, period = _likely(words, at, period, least)
        if not len(at):
            continue
        ahead = ahead or CommonLengths(words)
        behind = behind or CommonLengths(words[::-1])
        stop = at + period + ahead(at, at + period)
        start = at + 1 - behind(size - 1 - at, size - 1 - at - period)
        long = stop - start >= np.maximum(least, MIN_REPEATS * period)
        found.append(np.unique(np.column_stack([start, stop - start, period])[long], axis=0))
    runs = np.concatenate(found)
    # A stretch is found with multiples of its period too; the smallest is it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Numbers of the words that no run merely repeats: all but those after
    the first period of a run."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.flatnonzero(np.cumsum(edges)[:-1] == 0)


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of at least ``min_words`` words and three periods.

    Words are what ASCII white space parts, compared exactly.  A run has its
    smallest period and cannot be extended on either side.  Returns ``doc_id``,
    ``n_words``, ``runs`` (``start``, counted in words from 0, ``length`` and
    ``period``; by start, then period) and ``collapsed``: the words but those
    after the first period of a run, joined by one space.  One row for each
    input row; null and empty texts have no words and an empty ``collapsed``.
    Other columns are not read.
    """
    fields = ("start", "length", "period")

    def search(batch: pa.RecordBatch) -> list:
        counts, runs, collapsed = [], [], []
        for text in texts_of(batch.column(1)):
            words = text.encode().split()
            numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
            coded = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            own = runs_of(coded, min_words)
            counts.append(len(words))
            runs.append([dict(zip(fields, run)) for run in own.tolist()])
            collapsed.append(b" ".join([words[i] for i in kept_words(len(words), own)] if len(own) else words).decode())
        return [batch.column(0), counts, runs, collapsed]

    schema = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
    return over_batches(documents.select(documents[id_column].cast("bigint"), documents[text_column]), schema, search)


def run_summary(found: DataFrame) -> DataFrame:
    """For each row of :func:`periodic_runs` the number of runs, the one that
    repeats most often (ties: the first, then the shorter period; nulls if
    there is none), and digests of all runs and of the collapsed text."""
    best = F.expr(
        "aggregate(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>), (best, run) -> "
        "IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
