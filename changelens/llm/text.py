"""Words and word runs of whole Arrow batches as numpy arrays.

All texts of a batch lie one after another in a single byte buffer. The
functions here find and hash the words of that buffer at once, so that the
cost per text is a few array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds the
# memory of the arrays derived from them: up to a hundred bytes for each one
# of text. A longer text forms its own slice.
SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)

# ASCII capitals become small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that words are made of: all but the space and the five control
# characters tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text begins and ends in it."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Growing tables of the powers of a constant, modulo 2^64."""

    def __init__(self, base: int):
        self.base, self.table = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, 2 * len(self.table)), self.base, np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_up, _down = _Powers(_BASE), _Powers(_INVERSE)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text (one more entry than texts).

    A word never reaches over the end of its text.
    """
    inside = in_word[data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    full = bounds[:-1][np.diff(bounds) > 0]
    before[full] = False
    after[full[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    return span_digests(_BYTE[data], starts, ends)


def span_digests(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a sequence of hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _up.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _down.upto(len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case (A-Z), and the first word of each text."""
    data, bounds = flat_bytes(texts)
    data = LOWER[data]
    starts, ends, words = word_spans(data, bounds)
    return span_hashes(data, starts, ends), words


def shingles(hashes: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the first run of each text.

    A text with fewer words has one run, its whole word sequence; a text
    without words has none.
    """
    count = np.diff(words)
    runs = np.where(count >= width, count - width + 1, (count > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(runs)])
    start = np.arange(first[-1]) + np.repeat(words[:-1] - first[:-1], runs)
    left = np.repeat(np.minimum(count, width), runs)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = left.astype(np.uint64)
    for k in range(width):
        total = mix(total) + np.where(k < left, padded[start + k], np.uint64(0))
    return mix(total), first


def counts_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, how often each occurs in it, and the first of each text."""
    values = values.copy()
    for a, b in zip(first[:-1], first[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    times = np.diff(np.concatenate([np.flatnonzero(new), [len(values)]]))
    return values[new], times, np.concatenate([[0], np.cumsum(new)])[first]


def distinct_per_text(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and the first of each text."""
    distinct, _, bounds = counts_per_text(values, first)
    return distinct, bounds


def lists(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column of longs from flat values and list bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat.view(np.int64)))
