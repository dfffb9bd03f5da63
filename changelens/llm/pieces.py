"""SentencePiece models run by the multithreaded ``tokenizers`` library.

The model file is parsed, and its normaliser, space marker, vocabulary with
scores and byte fallback are rebuilt as a ``tokenizers`` pipeline. Parity
with the model's own library is verified on everything that is encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changelens.llm import text

MARKER = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


def build(model: bytes):
    """A ``tokenizers.Tokenizer`` that gives the ids of the SentencePiece ``model``.

    Unigram and BPE models are supported. Raises ``ValueError`` for models
    whose normalisation or whitespace rules it cannot reproduce.
    """
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, trained = proto.normalizer_spec, proto.trainer_spec
    if trained.treat_whitespace_as_suffix or not rules.escape_whitespaces:
        raise ValueError("only models that mark spaces in front of words are supported")
    if any(p.type == _USER for p in proto.pieces):
        raise ValueError("models with user-defined pieces are not supported")
    pieces = [(p.piece, p.score) for p in proto.pieces]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
    if trained.model_type == _UNIGRAM:
        # Text never stands for a control piece, so these get names with a character that no text has.
        named = [(f"\uFFFF{piece}" if p.type == _CONTROL else piece, score) for p, (piece, score) in zip(proto.pieces, pieces)]
        inner = models.Unigram(named, unknown, trained.byte_fallback)
    elif trained.model_type == _BPE:
        inner = models.BPE(
            vocab={piece: i for i, (piece, _) in enumerate(pieces)},
            merges=_merges(proto),
            unk_token=pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=trained.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    out = Tokenizer(inner)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Replace(Regex(r"\A(?=[\s\S])"), " "))
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    out.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    out.encode_special_tokens = True
    return out


def _merges(proto) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best result first, as BPE scores rank them."""
    score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
    order = {p.piece: i for i, p in enumerate(proto.pieces)}
    found = [
        (-score[whole], order[whole], order[whole[:cut]], order[whole[cut:]], whole[:cut], whole[cut:])
        for whole in score
        for cut in range(1, len(whole))
        if whole[:cut] in score and whole[cut:] in score
    ]
    return [f[-2:] for f in sorted(found)]


def _word_by_word(proto) -> bool:
    """Whether texts can be encoded word by word: no piece holds a marker behind another character."""
    plain = not proto.normalizer_spec.precompiled_charsmap and not proto.normalizer_spec.remove_extra_whitespaces
    return plain and proto.normalizer_spec.add_dummy_prefix and any(p.piece == MARKER for p in proto.pieces) and not any(re.search(f"[^{MARKER}]{MARKER}", p.piece) for p in proto.pieces)


class Codec:
    """Encodes texts in batches, and checks ids and texts against the model's own library.

    Where no piece reaches over the start of a word, only words not met before
    are encoded and checked, and texts are put together from their words.
    Otherwise whole texts are.
    """

    def __init__(self, model: bytes, threads: int = 1):
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.fast, self.own, self.threads = build(model), SentencePieceProcessor(model_proto=model), threads
        self.by_word = _word_by_word(proto)
        self.opens = np.array([p.piece.startswith(MARKER) for p in proto.pieces], bool)
        self.blank = np.array([p.piece.strip(MARKER) == "" for p in proto.pieces], bool)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.bounds, self.differs, self.changed = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool), np.zeros(0, bool)
        if self.by_word:
            # A lone space ends a text with spaces; on its own the model would take it for an empty text.
            self._remember([" "], np.array([self.own.piece_to_id(MARKER)], np.int32), np.ones(1, np.int64), [False], [False])

    def _remember(self, texts: list[str], ids: np.ndarray, ends: np.ndarray, differs: list[bool], changed: list[bool]) -> None:
        self.known.update(zip(texts, range(len(self.differs), len(self.differs) + len(texts))))
        self.pool, self.bounds = np.concatenate([self.pool, ids]), np.concatenate([self.bounds, ends + self.bounds[-1]])
        self.differs, self.changed = np.concatenate([self.differs, np.array(differs, bool)]), np.concatenate([self.changed, np.array(changed, bool)])

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool], list[bool]]:
        """The ids of each text, whether the libraries disagree on them, and whether decoding changes the text."""
        found = [e.ids for e in self.fast.encode_batch_fast(texts, add_special_tokens=False)]
        back = self.fast.decode_batch(found, skip_special_tokens=False)
        return found, list(map(ne, found, self.own.encode(texts, num_threads=self.threads))), list(map(ne, texts, back))

    def _encode_alone(self, texts: list[str], skip: int = 0) -> None:
        """Encode and remember each text without its first ``skip`` characters."""
        found, differs, changed = self._encode([t[skip:] for t in texts])
        self._remember(texts, _flat(found), np.cumsum(np.fromiter(map(len, found), np.int64, len(found))), differs, changed)

    def _encode_words(self, words: list[str]) -> None:
        """Encode and remember words, many in a row as one text; only where such a text shows a difference, each alone."""
        # Spaces without a word behind them would join those of the next word.
        alone, full = [w for w in words if not w.strip(" ")], [w for w in words if w.strip(" ")]
        rows = [full[i : i + ROW_WORDS] for i in range(0, len(full), ROW_WORDS)]
        found, differs, changed = self._encode(["".join(row)[1:] for row in rows])
        good = [not (d or c) for d, c in zip(differs, changed)]
        alone += chain.from_iterable(row for row, g in zip(rows, good) if not g)
        full, ids = list(chain.from_iterable(compress(rows, good))), _flat(list(compress(found, good)))
        # A word starts with the first piece that has a marker in front.
        first = self.opens[ids]
        first[1:] &= ~self.blank[ids[:-1]]
        ends = np.append(np.flatnonzero(first)[1:], len(ids)) if len(ids) else np.zeros(0, np.int64)
        self._remember(full, ids, ends, [False] * len(full), [False] * len(full))
        self._encode_alone(alone, skip=1)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids in one array, each text's bounds in it, and per text parity and round trip."""
        if len(self.known) > KNOWN_WORDS or not self.by_word:
            self._forget()
        if self.by_word:
            words, texts_at = _words(texts)
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._encode_words([w for w in distinct if w not in self.known])
            used = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        else:
            self._encode_alone(texts)
            used, texts_at = np.arange(len(texts)), np.arange(len(texts) + 1)
        size = np.diff(self.bounds)[used]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.arange(ends[-1]) + np.repeat(self.bounds[used] - ends[:-1], size)]
        none = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags[used])])[texts_at]) == 0
        # Decoding always gives a space for the marker, also where a word starts with it.
        return ids, ends[texts_at], none(self.differs), none(self.changed) & np.array([MARKER not in t for t in texts], bool)


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids)))


def _words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, each with the spaces in front of it, and the first word of each text.

    The first word stands behind the space that the model puts before every
    text. The marker counts as a space.
    """
    parts = [f" {t}".replace(MARKER, " ").encode() if t else b"" for t in texts]
    data, bounds = b"".join(parts), np.cumsum([0, *map(len, parts)])
    space = np.frombuffer(data, np.uint8) == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(first)
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode(), np.searchsorted(starts, bounds)


# Words remembered by one Python process, which keeps them between tasks.
KNOWN_WORDS = 300_000
# New words that are encoded and checked together.
ROW_WORDS = 100

_codec = lru_cache(maxsize=1)(Codec)


def _encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, threads: int) -> Iterator[pa.RecordBatch]:
    codec = _codec(model, threads)
    for batch in text.slices(batches):
        ids, bounds, parity, round_trip = codec.encode([t or "" for t in batch.column(1).to_pylist()])
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), lists, pa.array(np.diff(bounds)), pa.array(round_trip), pa.array(parity)],
            names=["doc_id", "ids", "n_tokens", "round_trip", "parity"],
        )


def _decode_batches(batches: Iterator[pa.RecordBatch], model: bytes, threads: int) -> Iterator[pa.RecordBatch]:
    codec = _codec(model, threads)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = codec.fast.decode_batch([i or [] for i in part.column(1).to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def _threads(docs: DataFrame) -> int:
    """The cores that Spark gives a task."""
    return int(docs.sparkSession.conf.get("spark.task.cpus", "1"))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, n_tokens, round_trip, parity)`` for every row of ``docs(doc_id, text)``.

    ``ids`` are those of the SentencePiece ``model`` (the bytes of its file),
    without begin and end marks. ``parity`` says that the model's own library
    gives the same, ``round_trip`` that they decode to exactly the text: a text with the
    marker character in it does not, as the model takes that for a space. Null
    and empty texts have no ids. Strings like ``</s>`` in a text are ordinary
    text. Null and repeated ids stay as they are, and other columns are
    ignored. Nothing is shuffled.
    """
    kind, threads = dict(docs.dtypes)["doc_id"], _threads(docs)
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(
        lambda batches: _encode_batches(batches, model, threads), f"doc_id {kind}, ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    )


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, text)`` for every row of ``encoded(doc_id, ids)``; null ids give an empty text."""
    kind, threads = dict(encoded.dtypes)["doc_id"], _threads(encoded)
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decode_batches(batches, model, threads), f"doc_id {kind}, text string")


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()
