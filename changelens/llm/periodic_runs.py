"""Runs of periodically repeated words, caught as the words arrive.

A square is a sequence of words written twice in a row. Every completed block
of 2^k words becomes a catcher for squares of 2 to 4 times its length: when a
word is appended, the last 2^k words are compared with the catchers that lie
one such period back. On a match, the comparison of the text with itself,
moved by that period, goes on to both sides; once it spans a full period, a
square is found. Squares of one period that overlap form a run, which lasts
for as long as appended words continue it.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changelens.llm import text

# Shorter runs are ordinary language.
LEAST_WORDS = 12
# Words appended at a time, which bounds the memory of the comparisons.
_APPENDED = 1 << 18
# Two primes below 2^31 and a base for each: digests of any stretch of words follow from sums over the words before.
_PRIMES = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_664_525_001))


class SquareCatcher:
    """Finds all runs of a growing sequence of word hashes.

    The runs don't depend on how many words are appended at a time. ``longest``
    bounds the period of the squares looked for, if a bound is known.
    """

    def __init__(self, longest: int | None = None):
        self.longest = longest or 1 << 62
        self.words = np.zeros(0, np.uint64)
        self.sums = [np.zeros(1, np.int64) for _ in _PRIMES]
        self.powers = [np.ones(1, np.int64) for _ in _PRIMES]
        # Per level, digests not yet used by the next level, and the last catchers.
        self.fresh: list[np.ndarray] = []
        self.catchers: list[np.ndarray] = []
        self.open = np.zeros((3, 0), np.int64)
        self.closed: list[np.ndarray] = []

    def _sum_up(self, words: np.ndarray) -> None:
        """Extend the sums that digests are taken from."""
        begin = len(self.words)
        self.words = np.concatenate([self.words, words])
        for k, (prime, base) in enumerate(_PRIMES):
            powers = self.powers[k]
            while len(powers) < len(self.words) + 1:
                powers = np.concatenate([powers, powers * (powers[-1] * base % prime) % prime])
            terms = (words % np.uint64(prime)).astype(np.int64) * powers[begin : begin + len(words)] % prime
            self.powers[k], self.sums[k] = powers, np.concatenate([self.sums[k], (np.cumsum(terms) + self.sums[k][-1]) % prime])

    def _agree(self, start: np.ndarray, size: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from each start equal those one period later."""
        same = np.ones(len(start), bool)
        for (prime, _), sums, powers in zip(_PRIMES, self.sums, self.powers):
            early, late = sums[start + size] - sums[start], sums[start + period + size] - sums[start + period]
            same &= early % prime * powers[period] % prime == late % prime
        return same

    def _reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How far the agreement with the words one period later goes on from ``at``, by bisection."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (low < high).any():
            size = (low + high + 1) // 2
            same = self._agree(at - size if back else at, size, period)
            low, high = np.where(same, size, low), np.where(same, high, size - 1)
        return low

    def append(self, words: np.ndarray) -> None:
        """Take in the next words of the sequence."""
        old = len(self.words)
        self._sum_up(words)
        total = len(self.words)
        period, start, end = self.open
        found = [np.stack([period, start, end + self._reach(end, period, total - period - end, back=False)])]
        level, size, digests = 0, 1, words
        while True:
            first = max(0, old - size + 1)
            if level == len(self.fresh):
                self.fresh.append(np.zeros(0, np.uint64))
                self.catchers.append(np.zeros(0, np.uint64))
            # digests[i] stands for the words from first + i on.
            completed = digests[-first % size :: size]
            blocks = np.concatenate([self.catchers[level], completed])
            base = -(-first // size) - len(self.catchers[level])
            for shortest in (2 * size - 1, 3 * size - 1):
                since = np.arange(len(digests)) + first - shortest
                due = max(0, shortest - first)
                block = since[due:] // size - base
                caught = np.zeros(len(digests), bool)
                caught[due:] = blocks[block] == digests[due:]
                # The next block of the same period belongs to the same comparison.
                caught[size:] &= ~caught[:-size].copy() if len(caught) > size else True
                at = np.flatnonzero(caught)
                start = since[at] // size * size
                # Inside a run of a period up to the block's length, longer periods are multiples of that.
                at, start = (x[~_inside(found, start, at + first + size, size)] for x in (at, start))
                period = at + first - start
                begin = start - self._reach(start, period, start, back=True)
                found.append(np.stack([period, begin, start + self._reach(start, period, total - period - start, back=False)]))
            self.catchers[level] = blocks[-6:]
            waiting = np.concatenate([self.fresh[level], digests])
            if total < 2 * size or 4 * size - 1 > self.longest:
                self.fresh[level] = waiting
                break
            digests = text.mix(waiting[:-size] * np.uint64(0x9E3779B97F4A7C15) + waiting[size:])
            self.fresh[level] = waiting[len(digests) :]
            level, size = level + 1, 2 * size
        found = np.unique(np.concatenate(found, axis=1), axis=1)
        going_on = found[2] + found[0] == total
        self.open = found[:, going_on]
        self._close(found[:, ~going_on])

    def _close(self, found: np.ndarray) -> None:
        self.closed.append(found[:, found[2] - found[1] >= found[0]])

    def runs(self, least: int = LEAST_WORDS) -> np.ndarray:
        """``(start, length, period)`` of all runs of at least ``least`` words so far, by start, then period."""
        ends = self.open[:, self.open[2] - self.open[1] >= self.open[0]]
        runs: list[tuple[int, int, int]] = []
        found: set[tuple[int, int]] = set()
        for period, start, end in sorted(np.concatenate([*self.closed, ends], axis=1).T.tolist()):
            # Multiples of a run's period give the same stretch of words again.
            if end - start + period >= least and (start, end + period) not in found:
                # Digests may agree by chance, so the words themselves decide.
                cuts = start + np.flatnonzero(self.words[start:end] != self.words[start + period : end + period])
                exact = [(a, b + period) for a, b in zip([start, *cuts + 1], [*cuts, end]) if b - a >= max(period, least - period)]
                runs += [(a, b - a, period) for a, b in exact if (a, b) not in found]
                found.update(exact)
        return np.array(sorted(runs, key=itemgetter(0, 2)), np.int64).reshape(-1, 3)


def _inside(found: list[np.ndarray], starts: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """Whether each span lies inside one of the runs found with a period up to ``longest``."""
    period, start, end = np.concatenate(found, axis=1)
    runs = np.flatnonzero((period <= longest) & (end - start >= period))
    runs = runs[np.argsort(start[runs])]
    reach = np.concatenate([[0], np.maximum.accumulate(end[runs] + period[runs])])
    return reach[np.searchsorted(start[runs], starts, side="right")] >= ends


def _runs_of_texts(hashes: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts, with the number of the text of each; starts count from the text's first word."""
    texts = len(first) - 1
    # One sequence for all texts, with a word of its own behind each, so that no run reaches over an end.
    stream = np.empty(len(hashes) + texts, np.uint64)
    ends = first[1:] + np.arange(texts)
    inner = np.ones(len(stream), bool)
    inner[ends] = False
    stream[inner], stream[ends] = hashes, text.mix(np.arange(texts, dtype=np.uint64) + np.uint64(1 << 63))
    catcher = SquareCatcher(longest=int(np.diff(first).max(initial=0)) // 2)
    for start in range(0, len(stream), _APPENDED):
        catcher.append(stream[start : start + _APPENDED])
    runs = catcher.runs(least)
    of = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] -= (first[:-1] + np.arange(texts))[of]
    return runs, of


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    size = np.where(keep, ends - starts + 1, 0)
    kept = np.concatenate([[0], np.cumsum(keep)])
    filled = np.diff(kept[first]) > 0
    place = np.repeat(starts[keep], size[keep]) + np.arange(size.sum()) - np.repeat(np.cumsum(size[keep]) - size[keep], size[keep])
    joined = np.append(data, np.uint8(32))[place]
    joined[np.cumsum(size[keep]) - 1] = 32
    # The space behind each text's last word goes.
    bounds = np.concatenate([[0], np.cumsum(size)])[first]
    joined = np.delete(joined, bounds[1:][filled] - 1)
    bounds = bounds - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)).cast(pa.string())


def _find_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        data, bounds = text.flat_bytes(batch.column(1))
        starts, ends, first = text.word_spans(data, bounds)
        runs, of = _runs_of_texts(text.span_hashes(data, starts, ends), first, least)
        start, length, period = runs.T
        repeated = np.zeros(len(starts) + 1, np.int64)
        np.add.at(repeated, first[of] + start + period, 1)
        np.add.at(repeated, first[of] + start + length, -1)
        rows = pa.StructArray.from_arrays([pa.array(column) for column in (start, length, period)], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)), rows)
        keep = np.cumsum(repeated)[:-1] == 0
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, _joined(data, starts, ends, first, keep)], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs(doc_id, text)``.

    Words are what stands between ASCII white space, numbered from 0. A run is
    a stretch of at least ``least`` words in which words one ``period`` apart
    are equal, which holds at least two periods, has no smaller period, and
    can't be extended. ``runs(start, length, period)`` are sorted by start,
    then period. ``collapsed`` is the text with only the first period of each
    run, its words joined by single spaces.

    Null and empty texts have no runs and collapse to an empty text. Null and
    repeated ids stay as they are, and other columns are ignored. Nothing is
    shuffled.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(
        lambda batches: _find_batches(batches, least), f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
