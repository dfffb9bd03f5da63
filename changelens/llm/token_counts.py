"""Exact token counts of every prefix of a text.

Truncating a text changes how its last word is split, so the count of a
prefix can't be read off the tokens of the whole. Here the last token of each
prefix is found by dynamic programming: a token can end a prefix exactly if
the merge rules leave a boundary between it and the last token of what stands
before it. The count is then one more than that of the shorter prefix. With
the counts stored, questions about truncation and token budgets need no
tokenizer any more.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.llm import text

# A cut inside a piece of at most so many characters may split it anew, as in
# contractions. Longer pieces are runs of like characters.
SHORT_PIECE = 3
# Pieces of more bytes than this are counted one at a time, all others together.
LONG_PIECE = 256
# Words whose prefix counts one task remembers, and slots for its answers on pairs of tokens.
KNOWN_WORDS = 600_000
_SLOTS = 1 << 21

# The byte-level alphabet: printable bytes stand for themselves, the others for
# the characters from 256 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class PrefixCounter:
    """Counts the tokens of all prefixes of texts, for one byte-level BPE tokenizer file.

    The tokenizer must mark the end of words and drop white space, so that
    words don't depend on one another; others raise ``ValueError``.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        model, self.library = rules["model"], Tokenizer.from_str(definition.decode())
        self.end = model.get("end_of_word_suffix")
        match rules["pre_tokenizer"]:
            case {"pretokenizers": [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True}, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]} if self.end and not regex.search(pattern, " "):
                self.split = regex.compile(pattern)
            case _:
                raise ValueError("only byte-level BPE tokenizers that mark the end of words and drop white space are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {left + right: (left, right) for left, right in merges}
        if len(self.parts) < len(merges):
            raise ValueError("tokens that several merge rules make are not supported")
        special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.normalise = self.library.normalizer.normalize_str if self.library.normalizer else str
        self.tokens = [t for t in model["vocab"] if t not in self.parts or self._apart(*self.parts[t], self.rank[self.parts[t]])]
        self._grow_trie()
        self.apart = lru_cache(maxsize=1 << 19)(lambda pair: self._apart(self.tokens[pair // len(self.tokens)], self.tokens[pair % len(self.tokens)]))
        self.asked, self.answers = np.full(_SLOTS, -1, np.int64), np.zeros(_SLOTS, bool)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.pool, self.begin = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _grow_trie(self) -> None:
        """All tokens by their bytes: ``inner`` and ``closing`` are the tokens of a node inside and at the end of a word."""
        children, nodes = [{}], []
        for token in self.tokens:
            node = 0
            for c in token.removesuffix(self.end):
                if _BYTE_OF[c] not in children[node]:
                    children[node][_BYTE_OF[c]] = len(children)
                    children.append({})
                node = children[node][_BYTE_OF[c]]
            nodes.append(node)
        self.child = np.zeros((len(children), 256), np.int32)
        for node, found in enumerate(children):
            self.child[node, list(found)] = list(found.values())
        self.inner, self.closing = np.full(len(children), -1, np.int64), np.full(len(children), -1, np.int64)
        for i, (token, node) in enumerate(zip(self.tokens, nodes)):
            (self.closing if token.endswith(self.end) else self.inner)[node] = i

    def _apart(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether no rule ranked below ``before`` merges across the boundary of two tokens.

        A rule applies to the parts that touch the boundary at its turn: those
        that exist by then and aren't yet merged into larger ones. Of equal
        pairs, the left one merges first.
        """
        a, a_gone = left, before
        while True:
            b, b_gone = right, before
            while True:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_gone and (rank < b_gone or rank == b_gone < before):
                    return False
                if b not in self.parts:
                    break
                b_gone, b = self.rank[self.parts[b]], self.parts[b][0]
            if a not in self.parts:
                return True
            a_gone, a = self.rank[self.parts[a]], self.parts[a][1]

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_apart`` for many pairs; a left token of -1 is the start of a word."""
        pair = left * len(self.tokens) + right
        slot = text.mix(pair.view(np.uint64)) & np.uint64(_SLOTS - 1)
        new = (self.asked[slot] != pair) & (left >= 0)
        result = self.answers[slot]
        if new.any():
            pairs, at, used = np.unique(pair[new], return_index=True, return_inverse=True)
            found = np.fromiter(map(self.apart, pairs.tolist()), bool, len(pairs))
            self.asked[slot[new][at]], self.answers[slot[new][at]] = pairs, found
            result[new] = found[used]
        return result | (left < 0)

    def pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For every byte of the pieces, the tokens of the piece up to and with this byte, as a word of its own."""
        last, count, closed = np.full(len(data) + 1, -1, np.int64), np.zeros(len(data) + 1, np.int32), np.zeros(len(data), np.int32)
        size = ends - starts
        for a, b in zip(starts[size > LONG_PIECE].tolist(), ends[size > LONG_PIECE].tolist()):
            closed[a:b] = self._long_piece(data[a:b].tolist())
        short = size <= LONG_PIECE
        starts, ends = starts[short], ends[short]
        # last[i] and count[i] describe the bytes before i of the piece that i is in.
        while len(starts):
            at, stop, before, tokens = starts, ends, last[starts], count[starts] + 1
            node, done = np.zeros(len(at), np.int32), at
            while len(at):
                node = self.child[node, data[at]]
                left = node > 0
                at, stop, before, tokens, node = at[left] + 1, stop[left], before[left], tokens[left], node[left]
                for kind in (self.inner, self.closing):
                    token = kind[node]
                    some = np.flatnonzero(token >= 0)
                    fits = some[self._all_apart(before[some], token[some])]
                    if kind is self.closing:
                        closed[at[fits] - 1] = tokens[fits]
                    else:
                        fits = fits[at[fits] < stop[fits]]
                        last[at[fits]], count[at[fits]] = token[fits], tokens[fits]
                left = at < stop
                at, stop, before, tokens, node = at[left], stop[left], before[left], tokens[left], node[left]
            left = done + 1 < ends
            starts, ends = done[left] + 1, ends[left]
        return closed

    def _long_piece(self, data: list[int]) -> list[int]:
        """The same for one piece, byte by byte."""
        last, count, closed = [-1] * (len(data) + 1), [0] * (len(data) + 1), [0] * len(data)
        fits = lambda before, token: token >= 0 and (before < 0 or self.apart(before * len(self.tokens) + token))
        for start in range(len(data)):
            node = 0
            for at in range(start, len(data)):
                node = self.child.item(node, data[at])
                if not node:
                    break
                if fits(last[start], token := self.inner.item(node)):
                    last[at + 1], count[at + 1] = token, count[start] + 1
                if fits(last[start], self.closing.item(node)):
                    closed[at] = count[start] + 1
        return closed

    def _normal(self, words: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of a normalised text, where each word counts anew after a cut."""
        data = np.frombuffer(words.encode(), np.uint8)
        first_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        spans = [found.span() for found in self.split.finditer(words)]
        starts, ends = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2).T
        closed = self.pieces(data, first_byte[starts], first_byte[ends])[first_byte[1:] - 1]
        for start in starts[ends - starts == SHORT_PIECE].tolist():
            if not words[start].isalnum() and words[start + 1].isalnum():
                closed[start + 1] = self._contraction(words[start : start + 2])
        return _running(closed, starts, ends - starts, closed[ends - 1], len(words))

    @lru_cache(maxsize=1 << 12)
    def _contraction(self, cut: str) -> int:
        return len(self.library.encode(cut, add_special_tokens=False))

    def _word(self, word: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of a word whose characters change when normalised."""
        # Characters that are normalised together count together.
        groups: list[str] = []
        for c in word:
            if groups and self.normalise(groups[-1] + c) != self.normalise(groups[-1]) + self.normalise(c):
                groups[-1] += c
            else:
                groups.append(c)
        ends = np.cumsum([0, *(len(self.normalise(g)) for g in groups)])
        normal = self.normalise(word)
        group = np.repeat(np.arange(len(groups)), list(map(len, groups)))
        return self._normal(normal)[np.minimum(np.append(0, ends[group + 1]), len(normal))]

    def _with_special(self, word: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of a word; special tokens in it count as one once complete."""
        counts, start, before = np.zeros(len(word) + 1, np.int32), 0, 0
        for found in self.special.finditer(word) if self.special else ():
            counts[start : found.end()] = before + self._word(word[start : found.end()])[:-1]
            before += self._word(word[start : found.start()])[-1] + 1
            start = found.end()
        counts[start:] = before + self._word(word[start:])
        return counts

    def _remember(self, keys: list[bytes]) -> None:
        """Count the tokens of all prefixes of new words: those that normalising changes letter by letter at once, others one by one."""
        words = [key.decode() for key in keys]
        easy = [w.isascii() or (is_normalized("NFC", w) and not _SPACE.search(w)) for w in words]
        if self.special and self.special.search(" ".join(words)):
            easy = [e and not self.special.search(w) for e, w in zip(easy, words)]
        normal = self.normalise(" ".join(compress(words, easy)))
        size = np.fromiter(map(len, words), np.int64, len(words))
        if len(normal) != max(0, sum(size[easy] + 1) - 1):
            easy = [e and len(self.normalise(w)) == len(w) for e, w in zip(easy, words)]
            normal = self.normalise(" ".join(compress(words, easy)))
        easy = np.array(easy, bool)
        begin = np.zeros(len(words), np.int64)
        begin[easy] = np.cumsum(size[easy] + 1) - size[easy] - 1
        running = self._normal(normal)
        pool = running[1:] - np.repeat(running[begin[easy]], size[easy] + 1)[: len(normal)]
        hard = [self._with_special(words[i])[1:] for i in np.flatnonzero(~easy)]
        begin[~easy] = len(pool) + np.cumsum(size[~easy]) - size[~easy]
        self.begin = np.concatenate([self.begin, begin + len(self.pool)])
        self.pool = np.concatenate([self.pool, pool, *hard], dtype=np.int32, casting="same_kind")
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of all prefixes of all texts in one array, and where each text's counts begin."""
        data, bounds = text.flat_bytes(column)
        starts, ends, first = text.word_spans(data, bounds)
        _, at, used = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        whole = data.tobytes()
        words = [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        self._remember([w for w in words if w not in self.known])
        pool, begin = self.pool, self.begin[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        size, begin = characters[ends] - characters[starts], begin[used]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        closed = np.zeros(characters[-1], np.int32)
        closed[np.repeat(characters[starts], size) + inside] = pool[np.repeat(begin, size) + inside]
        running = _running(closed, characters[starts], size, pool[begin + size - 1] if len(size) else size, characters[-1])
        texts_at = characters[bounds]
        # Each text has one count more than characters, that of its empty prefix.
        lists = texts_at + np.arange(len(texts_at))
        place = np.arange(lists[-1]) - np.repeat(np.arange(len(texts_at) - 1), np.diff(lists))
        return (running[place] - np.repeat(running[texts_at[:-1]], np.diff(lists))).astype(np.int32), lists


def _running(inner: np.ndarray, starts: np.ndarray, size: np.ndarray, total: np.ndarray, length: int) -> np.ndarray:
    """Sums over spans of a sequence before position 0, 1, ...; inside a span its own ``inner`` values apply, after it its ``total``."""
    steps = np.zeros(length + 1, np.int64)
    steps[starts + 1] = total
    steps = np.cumsum(steps)
    places = np.repeat(starts, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    steps[places + 1] += inner[places] - np.repeat(total, size)
    return steps


# White space beyond ASCII, which the tokenizer drops inside what counts as a word here.
_SPACE = re.compile(r"\s")

_counter = lru_cache(maxsize=1)(PrefixCounter)


def _count_batches(batches: Iterator[pa.RecordBatch], definition: bytes) -> Iterator[pa.RecordBatch]:
    counter = _counter(definition)
    for batch in text.slices(batches):
        counts, begin = counter.texts(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(counts))], names=["doc_id", "prefix_tokens"])


def prefix_token_counts(docs: DataFrame, definition: bytes) -> DataFrame:
    """``(doc_id, prefix_tokens)`` for every row of ``docs(doc_id, text)``.

    Entry ``i`` of ``prefix_tokens``, from 0, is the number of tokens that the
    tokenizer with this ``definition`` (the bytes of its JSON file) makes of
    the text's first ``i`` code points; the last entry is that of the whole
    text. Strings like the tokenizer's special tokens count as one token, as
    the library handles them by default. Code points that the tokenizer
    combines, such as a letter and the accent behind it, are counted together,
    from the first on.

    A null text counts as empty, with the single entry 0. Null and repeated
    ids stay as they are, and other columns are ignored. Nothing is shuffled.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(lambda batches: _count_batches(batches, definition), f"doc_id {kind}, prefix_tokens array<int>")


def tokens_within(prefix_tokens: Column, characters: Column | int) -> Column:
    """Tokens of a text cut after so many code points (of the whole text, if it is shorter)."""
    size = F.size(prefix_tokens)
    return F.get(prefix_tokens, F.least(F.lit(characters), size - 1))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Code points of the longest prefix that has at most ``budget`` tokens."""
    fits = F.transform(F.reverse(prefix_tokens), lambda n: n <= budget)
    return F.size(prefix_tokens).cast("long") - F.array_position(fits, True)


def read_definition(path: str | None = None) -> bytes:
    """The bytes of a tokenizer file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()
