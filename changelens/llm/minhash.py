"""Near-duplicate texts by MinHash sketches of their word shingles.

A sketch has one coordinate per bin. In each round every shingle is hashed to
a bin and a value, and a bin still empty keeps the smallest value that falls
into it. Once a round ends with all bins full, the sketch is done. Should
random placement leave bins empty for as many rounds as there are bins, then
further rounds place every shingle in one given bin each, so that every
coordinate is sure to fill. Two texts agree in a coordinate with a probability
equal to the Jaccard similarity of their shingle sets, and more evenly than
with independent hash functions, at the cost of about one pass over the
shingles.

Sketches are cut into bands. Texts that agree in a whole band are candidates,
and every link between candidates is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm import text
from changelens.llm.components import connected_components
from changelens.llm.work import Workspace, if_small

ROWS_PER_BAND = 5
_GOLDEN = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(2**64 - 1)
_NIBBLES = 16  # coordinates in one long of the digest, four bits each


def bands_for(percent: int, rows: int = ROWS_PER_BAND, missed: float = 1e-5) -> int:
    """Bands needed so that a pair at exactly ``percent`` similarity shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-((percent / 100) ** rows)))


def sketch(values: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set; ``values`` are hashes, set after set. An empty set has no values."""
    out = np.full((len(first) - 1, bins), _EMPTY)
    open_ = np.flatnonzero(np.diff(first))  # sets with empty bins; only these take part in the next round
    row = np.repeat(np.arange(len(open_)), np.diff(first)[open_])
    for turn in range(2 * bins):
        if not len(open_):
            break
        drawn = text.mix(values + np.uint64((turn + 1) * _GOLDEN % 2**64))
        if turn < bins:
            place = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - bins
        least = np.full(len(open_) * bins, _EMPTY)
        np.minimum.at(least, row * bins + place, text.mix(drawn) >> np.uint64(1))
        now = out[open_]
        now = np.where(now == _EMPTY, least.reshape(-1, bins), now)
        out[open_] = now
        left = (now == _EMPTY).any(axis=1)
        if not left.all():
            values, row, open_ = values[left[row]], (np.cumsum(left) - 1)[row[left[row]]], open_[left]
    return out


def _digest(coordinates: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, sixteen coordinates in a long."""
    sets, bins = coordinates.shape
    bits = np.zeros((sets, -(-bins // _NIBBLES) * _NIBBLES), np.uint64)
    bits[:, :bins] = coordinates & np.uint64(15)
    return np.bitwise_or.reduce(bits.reshape(sets, -1, _NIBBLES) << (np.arange(_NIBBLES, dtype=np.uint64) * np.uint64(4)), axis=2)


def _sketch_batches(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        sets, first = text.distinct_per_text(*text.shingles(*text.word_hashes(batch.column(1)), width))
        count = np.diff(first)
        coordinates = sketch(sets, first, bands * rows)
        keys = np.zeros((batch.num_rows, bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
        for row in range(rows):
            keys = text.mix(keys) + coordinates.reshape(-1, bands, rows)[:, :, row]
        digest = _digest(coordinates)
        mixed = np.concatenate([[np.uint64(0)], text.mix(sets + np.uint64(_GOLDEN))])
        added, parity = np.cumsum(mixed)[first], np.bitwise_xor.accumulate(text.mix(mixed))[first]
        every = lambda n: np.arange(batch.num_rows + 1) * n
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(count),
                pa.array(np.diff(added).view(np.int64)),
                pa.array((parity[1:] ^ parity[:-1]).view(np.int64)),
                text.lists(text.mix(keys).reshape(-1), every(bands)),
                text.lists(digest.reshape(-1), every(digest.shape[1])),
            ],
            names=["doc_id", "n_shingles", "set_sum", "set_xor", "bands", "digest"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        sets, first = text.distinct_per_text(*text.shingles(*text.word_hashes(batch.column(1)), width))
        yield pa.RecordBatch.from_arrays([batch.column(0), text.lists(sets, first)], names=["doc_id", "shingles"])


def _confirm_batches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        sides = [batch.column(i) for i in (2, 3)]
        flat, at = zip(*((np.asarray(s.values), np.asarray(s.offsets)) for s in sides))
        for i in range(batch.num_rows):
            x, y = (f[o[i] : o[i + 1]] for f, o in zip(flat, at))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _may_link(x: str, y: str, bins: int, percent: int) -> Column:
    """Whether set sizes and sketches of two rows allow the similarity asked for.

    Sizes rule out exactly. Sketches rule out a pair that differs in more
    coordinates than one at the threshold does, by over five standard
    deviations.
    """
    n = f"least({x}.n_shingles, {y}.n_shingles) * 100 >= greatest({x}.n_shingles, {y}.n_shingles) * {percent}"
    differ = []
    for k in range(-(-bins // _NIBBLES)):
        d = f"({x}.digest[{k}] ^ {y}.digest[{k}])"
        differ.append(f"bit_count(({d} | shiftright({d}, 1) | shiftright({d}, 2) | shiftright({d}, 3)) & {int('1' * _NIBBLES, 16)})")
    share = (1 - percent / 100) * 15 / 16
    return F.expr(f"{n} AND {' + '.join(differ)} <= {math.ceil(bins * share + 5.2 * math.sqrt(bins * share * (1 - share)))}")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text's set holds its distinct runs of ``width`` words, or its whole word
    sequence if it is shorter. Two texts are linked if 100 times the size of
    the intersection is at least ``percent`` times that of the union, and
    ``component_id`` is the smallest id that links lead to. ``kept`` marks the
    row whose id that is.

    Null texts, empty texts and texts without words have an empty set and are
    linked with nothing. Ids should be unique; rows repeated whole get the
    same result each. A null id is its own component. Other columns of
    ``docs`` are ignored.

    Equal sets are first merged into one representative, so a group of exact
    copies costs one row from there on. Within a band's bucket every member is
    compared with the bucket's hub, the member that shares buckets with the
    most others. Members that are then still in different components are
    compared with each other through their rarest shingles. So a large group
    of near copies costs about one comparison per member and hub, and yet no
    link between candidates that joins two components is lost.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near_duplicates")
    bands = bands_for(percent)
    bins = bands * ROWS_PER_BAND
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = work.keep(
        texts.mapInArrow(
            lambda batches: _sketch_batches(batches, width, bands, ROWS_PER_BAND),
            "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>, digest array<long>",
        ),
        "sketches",
    )
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = work.keep(sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id")).where("id is not null"), "classes")

    # Buckets of two or more distinct sets.
    one_each = sketches.withColumnRenamed("doc_id", "id").join(classes, ["id", *same_set], "left_semi").dropDuplicates(["id"])
    spread = one_each.select("id", "n_shingles", "digest", F.explode("bands").alias("bucket"))
    sizes = spread.groupBy("bucket").count().where("count > 1")
    members = work.keep(spread.join(sizes, "bucket"), "members")

    busy = members.groupBy("id").agg(F.sum("count").alias("busy"))
    hubs = members.join(busy, "id").groupBy("bucket").agg(F.max(F.struct("busy", -F.col("id"), "id", "n_shingles", "digest")).alias("hub")).select("bucket", "hub.*")
    stars = members.alias("m").join(hubs.alias("h"), "bucket").where("m.id != h.id").where(_may_link("m", "h", bins, percent))
    stars = work.keep(stars.select(F.col("h.id").alias("a"), F.col("m.id").alias("b")).distinct(), "stars")
    ids = stars.select(F.col("a").alias("doc_id")).union(stars.select("b")).distinct()
    links = _confirmed(_sets(texts, ids, width, work, "hub"), stars, percent, work, "hub")
    joined = work.keep(connected_components(links, work, "hub-components"), "hub-joined")

    # Texts that share a bucket with one that is not yet in their component.
    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    apart = work.keep(placed.join(split, "bucket").select("id", "component").distinct(), "apart")
    sets = _sets(texts, apart.select(F.col("id").alias("doc_id")), width, work, "apart")
    late = _confirmed(sets, _across(apart, sets, percent), percent, work, "across")
    component = connected_components(links.union(late), work) if not late.isEmpty() else joined

    of_class = classes.join(component, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("doc_id", *same_set)
        .join(of_class, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _sets(texts: DataFrame, ids: DataFrame, width: int, work: Workspace, name: str) -> DataFrame:
    """``(doc_id, shingles)`` of the texts with these ids."""
    chosen = texts.join(if_small(work.keep(ids, f"{name}-ids")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return work.keep(chosen.mapInArrow(lambda batches: _set_batches(batches, width), "doc_id long, shingles array<long>"), f"{name}-sets")


def _across(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may be similar enough, from ``apart(id, component)``.

    Shingles are put in order of how many of these texts have them, rarest
    first. If the first shingle that two sets share stands at places i and j,
    they share at most 1 + min(|x| - i, |y| - j). A text edited in many places
    starts with many shingles of its own, so this rules it out against a whole
    group of copies at once, and no pair that is similar enough is lost.
    """
    entries = sets.select(F.col("doc_id").alias("id"), F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle"))
    # A set shares at least this part of itself with any similar one.
    early = entries.join(common, "shingle").withColumn("place", place).where(f"texts > 1 and (n - place + 1) * 100 >= n * {percent}")
    early = early.join(apart, "id").select("shingle", "id", "component", "n", "place")
    mixed = early.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    early = early.join(mixed, "shingle")
    shared = f"(1 + least(x.n - x.place, y.n - y.place)) * {100 + percent} >= (x.n + y.n) * {percent}"
    pairs = early.alias("x").join(early.alias("y"), F.expr(f"x.shingle = y.shingle AND x.component < y.component AND {shared}"))
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int, work: Workspace, name: str) -> DataFrame:
    """Those of the candidate pairs ``(a, b)`` whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")) for side in "ab")
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "a_set", "b_set")
    return work.keep(both.mapInArrow(lambda batches: _confirm_batches(batches, percent), "a long, b long"), f"{name}-links")
