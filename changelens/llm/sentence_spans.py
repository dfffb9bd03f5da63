"""Removal of passages that repeat across a corpus, by runs of consecutive sentences.

Long sentences are cut into short pieces at places that depend only on the
words nearby, so that a passage is cut alike wherever it stands; a short
sentence is one piece. A window slides over the pieces of each text. From
every piece on, and up to every piece, the shortest run of several pieces with
enough words is hashed. Runs are joined over all texts, and a piece is removed
from a text if it lies in a run that stands in an earlier text or earlier in
the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm import text
from changelens.llm.work import Workspace

# A run has at least so many pieces and words.
PIECES, WORDS = 2, 25
# Sentences of more than SHORT words are cut so that any NEAR words in a row
# hold the end of a piece. Of a passage of 51 words, both copies then have a cut
# within the first NEAR words, and the next one at least WORDS words on comes
# before the last NEAR - 1, where words behind the passage could add other cuts:
# 3 * NEAR + WORDS <= 53. So every passage of over 50 words holds a full run.
SHORT, NEAR = 10, 9

_MARK = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
# ASCII letters and digits, and all bytes of other characters.
_LETTER = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each piece, first piece of each text, hash and start of each word, and the sentence of each piece.

    A sentence ends with a word that has no letter or digit after its last
    ``.``, ``!`` or ``?``, at a line end, or with its text. The first two
    arrays have one more entry at the end.
    """
    starts, ends, words = text.word_spans(data, bounds)
    hashes = text.span_hashes(text.LOWER[data], starts, ends)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = np.zeros(len(starts), bool)
    last[:-1] = lines[starts[1:]] > lines[ends[:-1]]
    place = np.arange(len(data))
    mark, letter = (np.maximum.accumulate(np.where(kind[data], place, -1))[ends - 1] for kind in (_MARK, _LETTER))
    last |= (mark >= starts) & (mark > letter)
    last[words[1:][np.diff(words) > 0] - 1] = True
    sentence = np.cumsum(last) - last
    if len(starts) >= NEAR:
        # The smallest hash among any NEAR words of a long sentence ends a piece.
        inside = np.flatnonzero((sentence[NEAR - 1 :] == sentence[: 1 - NEAR]) & (np.bincount(sentence)[sentence] > SHORT)[: 1 - NEAR])
        last[inside + np.lib.stride_tricks.sliding_window_view(hashes, NEAR)[inside].argmin(axis=1)] = True
    first = np.concatenate([[0], np.flatnonzero(last) + 1])
    return first, np.searchsorted(first, words), hashes, starts, sentence[first[:-1]]


def runs(data: np.ndarray, bounds: np.ndarray, least: int = PIECES, words: int = WORDS) -> tuple[np.ndarray, ...]:
    """Text, first and last piece (counted from 0 in the text), hash, and whether an equal run stands earlier in the text.

    Runs that stand earlier in their text are merged where they touch, and have no hash.
    """
    first, texts, hashes, _, _ = pieces(data, bounds)
    count = len(first) - 1
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(texts))
    every = np.arange(count)
    # The shortest run from each piece on, then the shortest up to each sentence.
    to = np.maximum(every + least - 1, np.searchsorted(first, first[:-1] + words) - 1)
    onward = to < texts[1:][owner]
    since = np.minimum(every - least + 1, np.searchsorted(first, first[1:] - words, side="right") - 1)
    back = since >= texts[:-1][owner]
    pairs = np.unique(np.concatenate([every[onward] * (count + 1) + to[onward], since[back] * (count + 1) + every[back]]))
    a, b = pairs // (count + 1), pairs % (count + 1)
    hashed = text.span_digests(hashes, first[a], first[b + 1])
    order = np.lexsort((a, hashed, owner[a]))
    again = np.zeros(len(a), bool)
    again[order[1:]] = (hashed[order[1:]] == hashed[order[:-1]]) & (owner[a[order[1:]]] == owner[a[order[:-1]]])
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, a[again], 1)
    np.add.at(change, b[again] + 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    new = np.diff(owner, prepend=-1) > 0
    begin = gone & (new | ~np.concatenate([[False], gone[:-1]])[:count])
    end = gone & np.concatenate([(new | ~gone)[1:], [True]])[:count]
    a, b = np.concatenate([a[~again], np.flatnonzero(begin)]), np.concatenate([b[~again], np.flatnonzero(end)])
    hashed = hashed[~again]
    return owner[a], a - texts[owner[a]], b - texts[owner[a]], np.concatenate([hashed, np.zeros(len(a) - len(hashed), np.uint64)]), np.arange(len(a)) >= len(hashed)


def _run_batches(batches: Iterator[pa.RecordBatch], least: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        owner, first, last, hashed, again = runs(*text.flat_bytes(batch.column(1)), least, words)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(owner)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(hashed.view(np.int64)), pa.array(again)],
            names=["doc_id", "first", "last", "hash", "again"],
        )


def _clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        data, bounds = text.flat_bytes(batch.column(1))
        first, texts, _, starts, sentence = pieces(data, bounds)
        begins = np.concatenate([starts, [len(data)]])[first]
        cleaned, removed = batch.column(1).to_pylist(), np.zeros(batch.num_rows, np.int64)
        count = np.diff(np.concatenate([sentence, sentence[-1:] + 1])[texts]) if len(sentence) else removed
        for i, spans in enumerate(batch.column(2).to_pylist()):
            if spans:
                a, b = texts[i], texts[i + 1]
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, [s["first"] for s in spans], 1)
                np.add.at(change, [s["last"] + 1 for s in spans], -1)
                drop = np.cumsum(change)[:-1] > 0
                edges = np.concatenate([begins[a:b], [bounds[i + 1]]])
                keep = [data[x:y].tobytes() for x, y, gone in zip(edges[:-1], edges[1:], drop) if not gone]
                cleaned[i], removed[i] = b"".join([data[bounds[i] : edges[0]].tobytes(), *keep]).decode(), len(np.unique(sentence[a:b][drop]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(removed), pa.array(cleaned, pa.string())], names=["doc_id", "n_sentences", "n_removed", "text"])


def remove_repeats(docs: DataFrame, least: int = PIECES, words: int = WORDS) -> DataFrame:
    """``(doc_id, n_sentences, n_removed, text)`` for every row of ``docs(doc_id, text)``, without repeated passages.

    ``n_removed`` counts the sentences that are gone or have lost a part.
    Runs are compared in lower case (A-Z) and without regard to white space.
    The first text is the one with the smallest id. Ids should be unique: of
    rows with equal ids none counts as the earlier one. Rows with a null id
    and null texts stay as they are, and so does a text without repeats, to
    the byte. A text may lose all its words. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "sentence_spans")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.where("doc_id is not null").mapInArrow(lambda batches: _run_batches(batches, least, words), "doc_id long, first int, last int, hash long, again boolean")
    found = work.keep(found, "runs")
    once = found.where("not again")
    repeated = work.keep(once.groupBy("hash").agg(F.min("doc_id").alias("origin"), F.count("*").alias("n")).where("n > 1").select("hash", "origin"), "repeated")
    copies = once.join(repeated, "hash").where("doc_id > origin").select("doc_id", "first", "last").union(found.where("again").select("doc_id", "first", "last"))
    spans = copies.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_clean_batches, "doc_id long, n_sentences long, n_removed long, text string")
