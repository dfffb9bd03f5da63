"""Text quality by gradient-boosted trees over document statistics.

Statistics of a text are binned by the quantiles of the training rows. Each
tree is grown level by level from histograms of gradients over these bins.
All trees have the same full shape, so a model is three arrays, and scoring
walks all rows of a batch down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm import text

STATISTICS = (
    "log_bytes", "log_words", "word_length", "longest_word", "upper", "digits", "spaces", "line_ends", "enders", "commas",
    "signs", "other_bytes", "distinct_words", "repeated_neighbours", "wordless", "shouted", "words_per_line",
)
# Labelled rows a model is trained on at most, chosen by a hash of their id.
TRAINING_ROWS = 50_000
BINS, DEPTH, TREES, RATE, SMOOTH = 64, 4, 60, 0.2, 5.0

# The kind of each byte, in the order of the eight shares above; 8 is for the rest.
_KIND = np.full(256, 8, np.uint8)
for _kind, _bytes in enumerate(
    (range(65, 91), range(48, 58), b" ", b"\n", b"!.?", b",:;", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256))
):
    _KIND[list(_bytes)] = _kind


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are of bytes or words, and all are 0 for an empty text."""
    data, bounds = text.flat_bytes(texts)
    size = np.diff(bounds)
    per = lambda values, by: np.diff(np.concatenate([[0], np.cumsum(values)])[by])
    starts, ends, words = text.word_spans(data, bounds)
    hashes = text.span_hashes(text.LOWER[data], starts, ends)
    count = np.diff(words)
    owner = np.repeat(np.arange(len(count)), count)
    again = np.zeros(len(hashes), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    kind = _KIND[data]
    in_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([starts, ends])], axis=0)[0]
    letters, capitals = in_word(((data | 32) - np.uint8(97) < 26) | (kind == 7)), in_word(kind == 0)
    shouted = (capitals >= 2) & (capitals == letters)
    distinct = np.diff(text.distinct_per_text(hashes, words)[1])
    longest = np.zeros(len(count), np.int64)
    np.maximum.at(longest, owner, ends - starts)
    marks = np.bincount(np.repeat(np.arange(len(size)) * 9, size) + kind, minlength=len(size) * 9).reshape(-1, 9).T[:8]
    bytes_, n = np.maximum(size, 1), np.maximum(count, 1)
    return np.stack(
        [
            np.log1p(size), np.log1p(count), per(ends - starts, words) / n, np.log1p(longest), *(m / bytes_ for m in marks),
            distinct / n, per(again, words) / n, per(letters == 0, words) / n, per(shouted, words) / n, count / (marks[3] + 1),
        ],
        axis=1,
    ).astype(np.float32)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: per inner node a statistic and the greatest value that goes left, per leaf its score."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for 0/1 ``labels``; without rows, or with one label only, the score is that label's smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    if len(rows) == 0 or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner), np.float32), np.zeros((0, inner + 1)), start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    width = rows.shape[1]
    cell = binned + np.arange(width) * BINS
    total, trees = np.full(len(rows), start), ([], [], [])
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf, np.float32)
        for depth in range(DEPTH):
            first, nodes = 2**depth - 1, 2**depth
            at = (cell + (node - first)[:, None] * width * BINS).ravel()
            sums = [np.bincount(at, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS) for v in (slope, bend)]
            (g, h), (all_g, all_h) = (np.cumsum(s, axis=2) for s in sums), (s.sum(axis=2, keepdims=True) for s in sums)
            gain = g**2 / (h + SMOOTH) + (all_g - g) ** 2 / (all_h - h + SMOOTH) - all_g**2 / (all_h + SMOOTH)
            for i, best in enumerate(gain.reshape(nodes, -1).argmax(axis=1)):
                column, bin_ = divmod(int(best), BINS)
                feature[first + i] = column
                if bin_ < len(edges[column]):
                    limit[first + i] = edges[column][bin_]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        at = node - inner
        leaf = RATE * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + SMOOTH)
        total += leaf[at]
        for kept, new in zip(trees, (feature, limit, leaf)):
            kept.append(new)
    return Trees(*map(np.array, trees), start)


def _statistics_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        rows = statistics(batch.column(1))
        flat = pa.array(rows.reshape(-1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)), flat)
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "statistics"])


def _as_rows(lists: pa.Array) -> np.ndarray:
    return np.asarray(lists.flatten(), np.float32).reshape(-1, len(STATISTICS))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(_statistics_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, statistics array<float>")


def fit(found: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Trees:
    """Train on the rows of ``found`` (from ``document_statistics``) that ``labels(doc_id, label)`` marks 0 or 1.

    At most ``limit`` rows are used, those whose ids have the smallest
    hashes, and only their statistics reach Spark's driver.
    """
    marked = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    rows = found.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit).select("statistics", "label").toArrow().combine_chunks()
    if not rows.num_rows:
        return train(np.zeros((0, len(STATISTICS)), np.float32), np.zeros(0))
    return train(_as_rows(rows["statistics"].chunk(0)), rows["label"].to_numpy())


def score(found: DataFrame, trees: Trees) -> DataFrame:
    """``(doc_id, score)`` for every row of ``found``: 0 to 1, higher where label 1 is likelier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(_as_rows(batch.column(1))))], names=["doc_id", "score"])

    return found.select("doc_id", "statistics").mapInArrow(run, f"doc_id {dict(found.dtypes)['doc_id']}, score double")


def text_scorer(trees: Trees):
    """A column function from a text to its score, for filtering whole rows."""
    from pyspark.sql.types import DoubleType

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate([np.zeros(0), *(trees.score(statistics(part.column(0))) for part in text.slices([batch]))]))

    return scored
