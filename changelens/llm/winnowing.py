"""Benchmark passages in documents by winnowing, in Spark SQL functions.

A document's words are hashed in runs of ``GRAM``. Of every ``WINDOW``
consecutive runs only the one with the smallest hash is kept, so that two
texts sharing ``GRAM + WINDOW - 1`` words in a row are sure to share a kept
hash. Kept hashes of documents and benchmark items are joined, and only
documents with a hit are then compared in full, word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.once import with_computed
from changelens.llm.work import Workspace, if_small

# Consecutive words that count as a shared passage.
SPAN = 10
GRAM = 4
WINDOW = SPAN - GRAM + 1

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """Runs of ASCII letters (in lower case), digits and all characters beyond ASCII."""
    small = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _CAPITALS, _SMALL)
    return F.array_remove(F.split(small, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(array: str, length: int, each: str) -> Column:
    """``each`` with ``i`` for all places, from 1, where a run of ``length`` entries of ``array`` begins."""
    return F.expr(f"if(size({array}) < {length}, array(), transform(sequence(1, greatest(size({array}) - {length - 1}, 1)), i -> {each}))")


def kept_hashes(df: DataFrame, array: str = "words") -> DataFrame:
    """``df`` with ``kept``: the distinct winnowed hashes of its ``array`` of words, none for fewer than ``SPAN``."""
    grams = with_computed(df, {"grams": _runs(array, GRAM, f"xxhash64(slice({array}, i, {GRAM}))")})
    return with_computed(grams, {"kept": F.array_distinct(_runs("grams", WINDOW, f"array_min(slice(grams, i, {WINDOW}))"))}).drop("grams")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs(doc_id, text)``, given ``benchmark(item_id, text)``.

    Every ``SPAN`` consecutive words of an item are a window; an item with
    fewer words, but not none, is one window. A document's word is hit if it
    lies in an occurrence of any window. ``n_hit`` counts these words, and
    ``items`` has the distinct ids, as sorted strings, of the items whose
    windows occur. Null texts have no words. Ids of documents should be
    unique: rows with equal ids share their hits. Rows with a null id have
    their words counted but no hits. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "benchmark_hits")
    items = work.keep(benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where("size(words) > 0"), "items")
    texts = docs.select("doc_id", "text")
    counted = with_computed(texts, {"words": words("text")})

    long, short = items.where(F.size("words") >= SPAN), items.where(F.size("words") < SPAN)
    marks = kept_hashes(long).select(F.explode("kept").alias("mark"))
    kept = F.col("kept")
    lengths = [row[0] for row in short.select(F.size("words")).distinct().collect()]
    if lengths:
        # A short item is found by one of its words, the one with the smallest hash.
        word_hashes = "transform(words, w -> xxhash64(w))"
        marks = marks.union(short.select(F.expr(f"array_min({word_hashes})")))
        kept = F.concat(kept, F.expr(f"array_distinct({word_hashes})"))
    marks = work.keep(marks.distinct().withColumn("hit", F.lit(True)), "marks")

    # The null mark counts the row itself, so that repeated rows are not lost.
    entries = kept_hashes(counted).select("doc_id", F.size("words").alias("n_words"), F.explode(F.concat(F.array(F.lit(None).cast("long")), kept)).alias("mark"))
    found = entries.join(if_small(marks), "mark", "left").groupBy("doc_id", "n_words")
    found = work.keep(found.agg(F.max("hit").alias("hit"), F.count_if(F.col("mark").isNull()).alias("rows")), "found")

    suspects = found.where("hit and doc_id is not null").select("doc_id").distinct()
    windows = _windows(items.where(F.size("words") >= SPAN), "item_id", SPAN)
    for length in lengths:
        windows = windows.union(_windows(items.where(F.size("words") == length), "item_id", length))
    windows = work.keep(windows.groupBy("length", "high", "low").agg(F.collect_set("item_id").alias("items")), "windows")
    again = with_computed(texts.join(if_small(suspects), "doc_id", "left_semi"), {"words": words("text")})
    places = _windows(again, "doc_id", SPAN)
    for length in lengths:
        places = places.union(_windows(again, "doc_id", length))
    spans = work.keep(places.join(if_small(windows), ["length", "high", "low"]).select("doc_id", "start", "length", "items"), "spans")

    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    covered = spans.select("doc_id", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0)))).alias("new"))
    covered = covered.groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    named = spans.select("doc_id", F.explode("items").alias("item")).distinct().groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return (
        found.select("doc_id", "n_words", F.explode(F.sequence(F.lit(1), "rows")))
        .join(covered.join(named, "doc_id"), "doc_id", "left")
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def _windows(df: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, place and a 96-bit hash of every run of ``length`` words."""
    run = f"struct(i as start, xxhash64(slice(words, i, {length})) as high, hash(slice(words, i, {length})) as low)"
    return df.select(key, F.explode(_runs("words", length, run)).alias("w")).select(key, F.lit(length).alias("length"), "w.start", "w.high", "w.low")
