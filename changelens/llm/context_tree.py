"""A language model over bytes by context-tree weighting, with a word-count baseline.

Each byte is predicted bit by bit. For every context of 0 to ``DEPTH``
preceding bytes, a node of the context tree counts the zeros and ones that
followed, and the Krichevsky-Trofimov estimate turns these into a
probability. At each node the estimate is mixed with what the longer contexts
below say; the weight is the posterior one, given how well either explains
the training texts.

A text also follows its own habits: it repeats names and phrases, or is in a
language that the corpus hardly has. So each byte is predicted from the tree
together with what came after the same ``DEPTH`` bytes earlier in the text. A
text's probability is the product over its bytes, so its code length in bits is
-log2 of that.

The tree grows with the corpus and is never held in one place. What a longer
context says depends only on texts in which the same bytes came just before, so
Spark groups the contexts by their ``NEAR`` nearest bytes, and a task works out
whole branches of the tree. Only the few nodes above them are shared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm import text
from changelens.llm.work import Workspace

DEPTH = 5
# Contexts with the same nearest bytes, so many, form a branch. A branch has at
# most 256 entries for each way to choose the other bytes, and as many nodes lie
# above all branches as there are runs of NEAR bytes in the texts, times eight.
NEAR = 3
# Bytes in context and words that occur more than once in so many training
# bytes are looked up where the texts are read; of either there are fewer than
# this many. All others are joined.
FREQUENT = 4_000_000
# A task counts the values of so many bytes at once before Spark adds up the counts.
TALLIED = 20_000_000
# What the tree says about the next byte counts as much as so many earlier
# occurrences of the same context in the text.
TREE_WEIGHT = 16

_END = 0xFF  # never occurs in UTF-8


def _bytes_in_context(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and each text's end mark: the ``DEPTH`` bytes before it, nearest highest, then the byte itself."""
    data, bounds = text.flat_bytes(texts)
    bounds = bounds + np.arange(len(bounds))
    symbols = np.full(bounds[-1], _END, np.uint8)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[1:] - 1] = False
    symbols[inner] = data
    # Eight bytes from the farthest one on, read as one number, have the context in their lowest DEPTH bytes.
    padded = np.concatenate([np.zeros(DEPTH, np.uint8), symbols, np.zeros(8 - DEPTH, np.uint8)])
    packed = np.lib.stride_tricks.sliding_window_view(padded, 8).view("<u8")[: len(symbols), 0] << np.uint64(64 - 8 * DEPTH)
    packed >>= np.uint64(56 - 8 * DEPTH)
    for since in range(DEPTH):
        # The first bytes of a text have nothing of the text before it in their context.
        at = bounds[:-1][np.diff(bounds) > since] + since
        packed[at] = packed[at] >> np.uint64(8 * (DEPTH + 1 - since)) << np.uint64(8 * (DEPTH + 1 - since))
    packed |= symbols
    return packed, bounds


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text. All are negative; bytes in context never are."""
    hashes, first = text.word_hashes(texts)
    return (hashes | np.uint64(1 << 63)).view(np.int64), first


def _tally(values: np.ndarray, counted: np.ndarray | None = None) -> pa.RecordBatch:
    """How often each of the sorted values occurs, or how often it is ``counted``."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(values))) if counted is None else np.add.reduceat(counted, first, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(values[first]), pa.array(times)], names=["value", "n"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte in context and each word occurs in the texts to learn from; 0 for contexts of other texts."""
    symbols, used, words = np.empty(TALLIED, np.int64), 0, []

    def tallies() -> Iterator[pa.RecordBatch]:
        held = symbols[:used]
        held.sort()
        counted = held.astype(np.int8) & 1
        held >>= 1
        yield _tally(held, counted)
        held = np.concatenate([np.zeros(0, np.int64), *words])
        words.clear()
        held.sort()
        yield _tally(held)

    for batch in text.slices(batches):
        packed, bounds = _bytes_in_context(batch.column(0))
        # The lowest bit says whether to learn from the text.
        packed = packed << np.uint64(1) | np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
        for start in range(0, len(packed), TALLIED):
            part = packed[start : start + TALLIED]
            if used + len(part) > TALLIED:
                yield from tallies()
                used = 0
            symbols[used : used + len(part)] = part.view(np.int64)
            used += len(part)
            if not start:
                words.append(_word_keys(batch.column(0).filter(batch.column(1)))[0])
    if used:
        yield from tallies()


def _log_gamma(x, log: Callable):
    """Stirling's series, after moving the argument up by six; for columns and arrays."""
    y = x + 6
    return (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _estimate(zeros, ones, log: Callable):
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - math.log(math.pi) - _log_gamma(zeros + ones + 1, log)


def _blend(one: np.ndarray, stop: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """A node's own estimate mixed with that of longer contexts, where there is one."""
    return np.where(np.isnan(longer), one, stop * one + (1 - stop) * longer)


def grow_branches(value: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What contexts of ``NEAR`` and more bytes say about each of the eight bits of every byte in context.

    The first result is the probability of a one, or NaN where no training
    text has the context. The second holds, at one entry of each node with
    ``NEAR`` bytes, how well its branch explains the training texts.
    """
    context, byte = value >> 8, value & 255
    one, evidence = np.full((len(value), 8), np.nan), np.zeros((len(value), 8))
    levels = []
    for depth in range(DEPTH, NEAR - 1, -1):
        key = (context >> 8 * (DEPTH - depth) << 8) + byte
        order = np.argsort(key, kind="stable")
        levels.append((order, key[order]))
    for k in range(8):
        bit, node = byte >> (7 - k) & 1, np.empty(len(value), np.int64)
        first, mixed = np.zeros(0, np.int64), np.zeros(0)
        for order, key in levels:
            # A node is a context with the bits already known of the next byte.
            known = key >> (8 - k)
            new = np.concatenate([[True], known[1:] != known[:-1]])
            node[order] = np.cumsum(new) - 1
            ones, total = np.bincount(node, n * bit), np.bincount(node, n)
            own = _estimate(total - ones, ones, np.log)
            if len(first):
                below = np.bincount(node[first], mixed, len(own))
                mixed, stop = np.logaddexp(own, below) - math.log(2), 1 / (1 + np.exp(np.minimum(700, below - own)))
            else:
                mixed, stop = own, np.ones(len(own))
            first = order[new]
            blended = _blend(((ones + 0.5) / (total + 1))[node], stop[node], one[:, k])
            one[:, k] = np.where(total[node] > 0, blended, np.nan)
        evidence[first, k] = mixed
    return one, evidence


def _branch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Branches from rows sorted by ``value``; one that spans several batches is put together first."""

    def grown(rows: pa.Table) -> pa.RecordBatch:
        value, n = (rows[name].to_numpy() for name in ("value", "n"))
        ends = np.arange(0, 8 * len(value) + 1, 8, dtype=np.int32)
        floats = [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())) for found in grow_branches(value, n)]
        return pa.RecordBatch.from_arrays([pa.array(value), pa.array(n), *floats], names=["value", "n", "one", "evidence"])

    held, branch = [], None
    for batch in batches:
        if batch.num_rows:
            near = batch.column(0).to_numpy() >> 8 * (DEPTH - NEAR + 1)
            cut = int(np.searchsorted(near, near[-1]))
            if held and near[0] != branch:
                yield grown(pa.Table.from_batches(held))
                held = []
            if cut:
                yield grown(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
            branch = near[-1]
    if held:
        yield grown(pa.Table.from_batches(held))


def grow_top(branches: DataFrame, work: Workspace) -> DataFrame:
    """``(node, one, stop)`` of the nodes with fewer than ``NEAR`` bytes of context.

    ``one`` is the probability of a one, ``stop`` the weight of this node's
    own estimate against those of longer contexts.
    """
    # A byte passes eight nodes: the bits before the next one, behind a leading one.
    byte = F.col("value").bitwiseAND(255)
    bits = [F.struct((F.shiftright(byte, 8 - k) + (1 << k)).alias("bits"), F.shiftright(byte, 7 - k).bitwiseAND(1).alias("one"), F.col("evidence")[k].alias("below")) for k in range(8)]
    level = branches.select(F.shiftright("value", 8 * (DEPTH - NEAR + 2)).alias("context"), "n", F.explode(F.array(*bits)).alias("b"))
    level = level.select("context", "b.bits", (F.col("n") * (1 - F.col("b.one"))).alias("zeros"), (F.col("n") * F.col("b.one")).alias("ones"), "b.below")
    tree = None
    for depth in range(NEAR - 1, -1, -1):
        level = level.groupBy("context", "bits").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below"))
        level = level.where("zeros + ones > 0").withColumn("own", _estimate(F.col("zeros").cast("double"), F.col("ones").cast("double"), F.log))
        # ln(e^a / 2 + e^b / 2), where a is the own estimate and b that of the nodes below.
        high, low = F.greatest("own", "below"), F.least("own", "below")
        mixed = high + F.log1p(F.exp(low - high)) - math.log(2)
        stop = 1 / (1 + F.exp(F.least(F.lit(700.0), F.col("below") - F.col("own"))))
        level = work.keep(level.select("context", "bits", "zeros", "ones", mixed.alias("below"), stop.alias("stop")), f"depth-{depth}")
        node = F.shiftleft(F.lit(depth).cast("long"), 48) + F.shiftleft(F.col("context"), 8) + F.col("bits")
        nodes = level.select(node.alias("node"), ((F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)).alias("one"), "stop")
        tree = tree.union(nodes) if tree else nodes
        # The farthest byte of a context is its lowest.
        level = level.withColumn("context", F.shiftright("context", 8))
    return tree


class Top:
    """The nodes above all branches in the order of their keys."""

    def __init__(self, node: np.ndarray, one: np.ndarray, stop: np.ndarray):
        order = np.argsort(node)
        self.node, self.one, self.stop = node[order], one[order].astype(np.float32), stop[order].astype(np.float32)

    def log10(self, value: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Log probability of each byte in its context, given what its branch says about each bit."""
        byte, context = value & 255, value >> 8
        total = np.zeros(len(value))
        for k in range(8):
            bits, bit, one = (byte >> (8 - k)) + (1 << k), byte >> (7 - k) & 1, longer[:, k]
            for depth in range(NEAR - 1, -1, -1):
                key = (depth << 48) + (context >> 8 * (DEPTH - depth) << 8) + bits
                at = np.minimum(np.searchsorted(self.node, key), max(0, len(self.node) - 1))
                if len(self.node):
                    one = np.where(self.node[at] == key, _blend(self.one[at], self.stop[at], one), one)
            one = np.where(np.isnan(one), 0.5, one)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return total


def _log_batches(batches: Iterator[pa.RecordBatch], top) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value, longer = batch.column(0).to_numpy(), batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, 8)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(top.value.log10(value, longer))], names=["value", "n", "log"])


def _repeated(mass, times, log: Callable):
    """Log of ``mass * (mass + 1) * ...`` with so many factors."""
    return _log_gamma(mass + times, log) - _log_gamma(mass, log)


def _score_batches(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Sums over what is frequent in each text, and a list of all the rest with the number of times.

    The j-th time that a text has a byte in the same context, after m times of
    the context, its probability is (TREE_WEIGHT * p + j) / (TREE_WEIGHT + m),
    where p is the tree's and both count from 0. The product over a text needs
    no order, only how often each byte in context and each context occurs.
    """
    keys, logs = frequent.value

    def look_up(distinct: np.ndarray, first: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        place = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
        found = keys[place] == distinct if len(keys) else np.zeros(len(distinct), bool)
        log = np.where(found, logs[place], 0) if len(keys) else np.zeros(len(distinct))
        rare = pa.StructArray.from_arrays([pa.array(distinct[~found]), pa.array(times[~found])], names=["value", "times"])
        before = np.concatenate([[0], np.cumsum(~found)])[first]
        return found, log, pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), rare)

    def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[first])

    task, row = TaskContext.get().partitionId() << 40, 0
    for batch in text.slices(batches):
        packed, bounds = _bytes_in_context(batch.column(1))
        value, times, first = text.counts_per_text(packed.view(np.int64), bounds)
        found, log, rare_bytes = look_up(value, first, times)
        log = np.where(found, log + math.log10(TREE_WEIGHT), 0)
        again = found & (times > 1)
        log[again] = _repeated(10 ** log[again], times[again], np.log) / math.log(10)
        # Values are in order, so all bytes after one context of a text lie together.
        new = np.ones(len(value), bool)
        new[1:] = value[1:] >> 8 != value[:-1] >> 8
        new[first[:-1]] = True
        seen = np.diff(np.append((np.cumsum(times) - times)[new], times.sum()))
        log[new] -= np.concatenate([[0], np.cumsum(np.log10(TREE_WEIGHT + np.arange(seen.max(initial=0))))])[seen]
        words, word_first = _word_keys(batch.column(1))
        word, word_times, first_word = text.counts_per_text(words, word_first)
        known, word_log, rare_words = look_up(word, first_word, word_times)
        columns = [
            task + row + np.arange(batch.num_rows), batch.column(0), np.diff(word_first), sums(known * word_times, first_word), sums(word_log * word_times, first_word),
            sums(log, first), np.diff(bounds), rare_bytes, rare_words,
        ]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["row", "doc_id", "words", "known", "logs", "score", "symbols", "rare_bytes", "rare_words"]
        )
        row += batch.num_rows


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte)`` for every row of ``docs(doc_id, text)``.

    The models learn from all rows for which ``learn`` is true. ``score`` is
    log10 of the probability that the context tree, together with what the text
    itself has repeated so far, gives the text's bytes and its end, and ``bits_per_byte`` is the code length that follows from it.

    The baseline counts words: runs of anything but ASCII white space, with
    A-Z in lower case, and an end after each text. A token that occurs c times
    among the N training tokens, of which V are distinct, has the probability
    (c + 1) / (N + V + 1); ``base_score`` is log10 of their product and
    ``n_known`` counts the tokens with c > 0.

    A null text counts as empty, which still has its end. Nothing is learned
    from a row for which ``learn`` is null. Without training rows every bit
    has probability 1/2. Null and repeated ids stay as they are; other columns
    are ignored.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "language_model")
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    # Tasks give each value about once, so there is nothing to add up before the shuffle.
    counts = texts.mapInArrow(_count_batches, "value long, n long").repartition("value")
    counts = work.keep(counts.groupBy("value").agg(F.sum("n").alias("n")), "counts")
    is_word = F.col("value") < 0
    is_end = ~is_word & (F.col("value").bitwiseAND(255) == _END)
    total = lambda which, n="n": F.coalesce(F.sum(F.when(which, F.col(n))), F.lit(0))
    symbols, ends, tokens, distinct = counts.agg(total(~is_word), total(is_end), total(is_word), F.count_if(is_word)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)

    branch = F.shiftright("value", 8 * (DEPTH - NEAR + 1))
    branches = counts.where(~is_word).repartition(branch).sortWithinPartitions("value").mapInArrow(_branch_batches, "value long, n long, one array<double>, evidence array<double>")
    branches = work.keep(branches, "branches")
    tree = grow_top(branches, work).toArrow()
    top = spark.sparkContext.broadcast(Top(*(tree[name].to_numpy() for name in ("node", "one", "stop"))))
    logs = branches.select("value", "n", "one").mapInArrow(lambda batches: _log_batches(batches, top), "value long, n long, log double")
    logs = work.keep(logs.union(counts.where(is_word).select("value", "n", F.log10(F.col("n") + 1))), "logs")

    is_frequent = F.col("n") > symbols / FREQUENT
    often = logs.where(is_frequent).select("value", "log").toArrow().sort_by("value")
    frequent = spark.sparkContext.broadcast((often["value"].to_numpy(), often["log"].to_numpy()))
    schema = f"row long, doc_id {dict(docs.dtypes)['doc_id']}, words long, known long, logs double, score double, symbols long, rare_bytes array<struct<value:long,times:long>>, rare_words array<struct<value:long,times:long>>"
    scored = work.keep(docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(lambda batches: _score_batches(batches, frequent), schema), "scored")
    rest = scored.select("row", F.inline(F.concat("rare_bytes", "rare_words"))).join(logs.where(~is_frequent).hint("shuffle_hash"), "value")
    part = lambda which, log: F.coalesce(F.sum(F.when(which, log)), F.lit(0.0))
    mass = F.pow(F.lit(10.0), "log") * TREE_WEIGHT
    repeated = F.when(F.col("times") == 1, F.col("log") + math.log10(TREE_WEIGHT)).otherwise(_repeated(mass, F.col("times"), F.log) / math.log(10))
    rest = rest.groupBy("row").agg(total(is_word, "times").alias("more_known"), part(is_word, F.col("log") * F.col("times")).alias("more_logs"), part(~is_word, repeated).alias("more_score"))
    n_tokens = F.col("words") + 1
    sum_of = lambda name, more: F.col(name) + F.coalesce(more, F.lit(0))
    score = sum_of("score", "more_score") if symbols else F.col("symbols") * 8 * math.log10(0.5)
    return scored.join(rest, "row", "left").withColumn("score", score).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (sum_of("known", "more_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (sum_of("logs", "more_logs") + math.log10(ends + 1) - n_tokens * math.log10(tokens + distinct + 1)).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("symbols")).alias("bits_per_byte"),
    )
