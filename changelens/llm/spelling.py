"""Groups spelling variants: words that a single edit turns into a much more frequent one.

Two words are one edit apart exactly if their common prefix and their common
suffix together reach the length of the longer word less one. Then at least
half of the longer word stands unchanged at one of its ends, so only words
that share such a half are compared. Words that do are cut into blocks of
bounded size, and each pair of blocks is compared at once, as matrices of code
points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm import text
from changelens.llm.work import Workspace, if_small

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word counts as a variant of one that occurs at least so many times as often.
RATIO = 5
# Words of one block, and the pairs of code points compared at a time.
BLOCK = 128
_CELLS = 4_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the longest runs of A-Z, a-z and U+00C0 to U+00FF, and the first run of each text."""
    # In UTF-8 the letters beyond ASCII are 0xC3 and one more byte.
    letter = _LETTER[data] | (data == 0xC3)
    letter[1:] |= data[:-1] == 0xC3
    return text.word_spans(letter.view(np.uint8), bounds, np.array([False, True]))


def _count_batches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        data, bounds = text.flat_bytes(batch.column(0))
        data = text.LOWER[data]
        starts, ends, _ = letter_runs(data, bounds)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = letters[ends] - letters[starts] >= least
        starts, ends = starts[long], ends[long]
        _, at, count = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_counts=True)
        whole = data.tobytes()
        words = [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(count)], names=["word", "n"])


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the runs of Latin letters in ``docs(text)``, with A-Z in lower case, and how often each occurs.

    Only words of at least ``least_length`` letters and ``least_count``
    occurrences are returned. Null texts have none.
    """
    found = docs.selectExpr("cast(text as string) as text").mapInArrow(lambda batches: _count_batches(batches, least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _code_points(words: pa.Array, length: int) -> np.ndarray:
    """Words as the rows of a matrix of code points, padded with zeros to ``length``."""
    return np.array(words.to_pylist(), f"<U{length}").view(np.uint32).reshape(len(words), length)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each two rows; padding never agrees."""
    return np.minimum.accumulate((a == b) & (a > 0), axis=1).sum(axis=1)


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words one edit apart, each in both directions, from rows ``(longer, kept, head, same, left, right)`` of two blocks."""
    for batch in batches:
        longer, kept, head, same = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4))
        blocks = [batch.column(4), batch.column(5)]
        words = [b.flatten().field("word") for b in blocks]
        counts = [b.flatten().field("n").to_numpy() for b in blocks]
        size = [b.value_lengths().to_numpy() for b in blocks]
        begin = [np.cumsum(s) - s for s in size]
        for length in np.unique(longer):
            rows = np.flatnonzero(longer == length)
            pairs = size[0][rows].astype(np.int64) * size[1][rows]
            # Whole block pairs, as many at a time as fit.
            group = np.cumsum(pairs) * length // _CELLS
            for part in np.split(rows, np.flatnonzero(np.diff(group)) + 1):
                across = size[1][part].astype(np.int64)
                n = size[0][part] * across
                tile = np.repeat(np.arange(len(part)), n)
                cell = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                left, right = begin[0][part][tile] + cell // across[tile], begin[1][part][tile] + cell % across[tile]
                # A block is compared with itself once.
                once = ~same[part].astype(bool)[tile] | (cell // across[tile] < cell % across[tile])
                left, right, tile = left[once], right[once], tile[once]
                matrix, place = [], []
                for side, used in enumerate((left, right)):
                    distinct, at = np.unique(used, return_inverse=True)
                    matrix.append(_code_points(words[side].take(pa.array(distinct)), length))
                    place.append(at)
                sizes = [(m > 0).sum(axis=1) for m in matrix]
                backwards = [np.take_along_axis(m, (s[:, None] - 1 - np.arange(length)) % length, axis=1) * (np.arange(length) < s[:, None]) for m, s in zip(matrix, sizes)]
                prefix = _common(matrix[0][place[0]], matrix[1][place[1]])
                suffix = _common(backwards[0][place[0]], backwards[1][place[1]])
                near = (np.maximum(sizes[0][place[0]], sizes[1][place[1]]) == length) & (prefix + suffix >= length - 1)
                # Words that share both halves meet twice; their common prefix counts.
                near &= (head[part][tile] == 1) | (prefix < kept[part][tile])
                a, b = words[0].take(pa.array(left[near])), words[1].take(pa.array(right[near]))
                n_a, n_b = pa.array(counts[0][left[near]]), pa.array(counts[1][right[near]])
                for columns in ([a, b, n_b], [b, a, n_a]):
                    yield pa.RecordBatch.from_arrays(columns, names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all pairs of ``words(word, n)``, which are distinct, that one inserted, deleted or replaced code point separates."""
    length = F.char_length("word")
    # A word is compared as the longer or an equally long one, and as the shorter one.
    halves = F.explode(F.array(*[F.struct((length + more).alias("longer"), F.lit(head).alias("head")) for more in (0, 1) for head in (1, 0)]))
    keyed = words.select("word", "n", halves.alias("h")).select("word", "n", "h.*").withColumn("kept", F.floor(F.col("longer") / 2).cast("int"))
    half = F.when(F.col("head") == 1, F.substr("word", F.lit(1), F.col("kept"))).otherwise(F.substr("word", F.char_length("word") - F.col("kept") + 1))
    key = ["longer", "kept", "head", "half"]
    keyed = keyed.withColumn("half", half)
    # Two words of the shorter length meet under their own length.
    some = keyed.groupBy(*key).agg(F.count("*").alias("size"), F.max(F.char_length("word")).alias("most")).where("size > 1 and most = longer")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    blocks = keyed.join(some.select(*key, parts.alias("parts")), key).withColumn("block", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    blocks = blocks.groupBy(*key, "parts", "block").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    # Every block goes to all pairs it is part of, so that a large group is compared by many tasks.
    paired = blocks.select(*key, "block", "words", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    gathered = paired.groupBy(*key, *pair).agg(F.min_by("words", "block").alias("left"), F.max_by("words", "block").alias("right"), F.count("*").alias("found"))
    # A block may have got no words.
    gathered = gathered.where("low = high or found = 2")
    tiles = gathered.select("longer", "kept", "head", (F.col("low") == F.col("high")).cast("int").alias("same"), "left", "right")
    return tiles.mapInArrow(_compare_batches, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words(word, n)``, whose words are distinct.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent
    of them (of equally frequent ones, the first in code-point order) if it
    occurs at least ``ratio`` times as often as the word, else null. ``root``
    is where the forms lead to, or the word itself.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms lead to ever more frequent words")
    work = Workspace(words.sparkSession, "spelling")
    words = work.keep(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(near, "word", "left")
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = work.keep(
        joined.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n")), "forms"
    )
    # Each step doubles the way that a root has been followed; counts grow along it, so it ends.
    roots, step = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = if_small(roots.select(F.col("word").alias("root"), F.col("root").alias("next")))
        moved = work.keep(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        roots, step = moved.select("word", "root"), step + 1
        if not moved.where("moved").limit(1).count():
            break
    return found.join(if_small(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
