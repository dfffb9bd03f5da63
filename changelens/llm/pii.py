"""Personal data in texts, written plainly or in disguise, with spans in the original text.

Identifiers are searched twice: in the text as it stands, and in a rewritten
form that undoes common disguises (look-alike letters and full-width signs,
digits in words, ``at`` and ``dot`` spelled out). Every character of the
rewritten text knows the source characters it came from, so that a match
there is reported where it stands in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from changelens.llm import text

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always ends where its digits end, so none can start inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like a Latin letter, side by side.
LOOKALIKES = str.maketrans("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧοɑɡɩ", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXoagi")


class _Plain(dict):
    """ASCII for look-alikes, and for what Unicode calls a form of an ASCII character or a digit; filled on first use."""

    def __missing__(self, code: int) -> int:
        form = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.digit(chr(code), None)
        self[code] = ord(form) if len(form) == 1 and form < "\x7f" else code if digit is None else 48 + digit
        return self[code]


_PLAIN = _Plain(LOOKALIKES)
# Digits in words.
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

_ODD_LETTER = re.compile("[^\\x00-\\u024f]")
_WORD = f"(?:{'|'.join(SPELLED)})"
_WORD_DIGITS = re.compile(rf"\b{_WORD}(?:[ ,-]{{1,3}}{_WORD}\b)*\b", re.I | re.A)
_ONE_DIGIT = re.compile("|".join(SPELLED), re.I | re.A)
_AT = r"(?: ?[(\[{<] ?at ?[)\]}>] ?| at |@)"
_DOT = r"(?: ?[(\[{<] ?dot ?[)\]}>] ?| dot |\.)"
_DISGUISED = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{{1,64}}(?<!\.)(?:{_DOT}[A-Za-z0-9_%+-]{{1,64}}){{0,3}}?{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,5}}", re.I | re.A)
# Two plain words around " at " are an address only before an ending that people spell out.
_PROSE = re.compile(r"[A-Za-z-]+ at [^@]* dot (?!(?:com|org|net|edu|gov|info|io|co|uk|de|fr)\Z)[A-Za-z0-9-]+\Z", re.I | re.A)
_AT_OR_DOT = re.compile(rf"({_AT})|({_DOT})", re.I | re.A)
# What may stand between two digits of an identifier, on either side of digits in words.
_BETWEEN = rf"(?:[ ().,-]{{1,3}}|{_DOT})"
_DIGIT_BEFORE = re.compile(rf"(?:(?:[0-9]|\b{_WORD}){_BETWEEN}|\+[ (]?)\Z", re.I | re.A)
_DIGIT_AFTER = re.compile(rf"{_BETWEEN}(?:[0-9]|{_WORD}\b)", re.I | re.A)
_NUMBER_DOT = re.compile(r"(?<=[0-9])(?: ?[(\[{<] ?dot ?[)\]}>] ?| dot )(?=[0-9])", re.I | re.A)
# Before " at " and a plain domain, a word alone is rarely an address ("look at example.com"),
# but one with a dot, an underscore or a plus inside, or a digit behind a letter, is.
_PLAIN_AT = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?=[A-Za-z0-9%-]*(?:[A-Za-z0-9][._+][A-Za-z0-9]|[A-Za-z][0-9]))[A-Za-z0-9._%+-]{1,64}(?<!\.) at (?=(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,63}\b)", re.I | re.A
)
_HINT = re.compile(r"[(\[{<] ?(?:at|dot) ?[)\]}>]| dot ", re.I | re.A)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(value: str) -> Iterator[tuple[int, int]]:
    # Searching from each @ outwards takes time in proportion to the text also where a word is very long.
    done, at = 0, value.find("@")
    while at >= 0:
        start = at
        while start > done and value[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(value, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = value.find("@", max(at + 1, done))


def identifiers(value: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all identifiers written plainly, by kind and start."""
    found = [("email", *span) for span in _emails(value)]
    if not _DIGIT.search(value):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(value) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(value):
        if m.end() - m.start() >= 14:
            digits = _NO_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(value) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return found


class Rewritten:
    """A text under rewriting that keeps, piece by piece, where its characters came from."""

    def __init__(self, value: str):
        self.value = value
        # Start in this text, start in the source, and whether the piece was copied or replaced as a whole.
        self.pieces: list[tuple[int, int, bool]] = [(0, 0, True)]
        self.length = len(value)

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str | None]) -> Rewritten:
        """The text with each match replaced, but for those where ``new`` gives None."""
        out = Rewritten("")
        out.length, out.pieces, parts, size, at = self.length, [], [], 0, 0
        for m in pattern.finditer(self.value):
            piece = new(m)
            if piece is None:
                continue
            size = out._copy(self, parts, size, at, m.start())
            if piece:
                out.pieces.append((size, self.source(m.start(), m.start() + 1)[0], False))
                parts.append(piece)
                size += len(piece)
            at = m.end()
        out._copy(self, parts, size, at, len(self.value))
        out.value = "".join(parts)
        return out

    def _copy(self, old: Rewritten, parts: list[str], size: int, start: int, end: int) -> int:
        if start < end:
            parts.append(old.value[start:end])
            first = bisect_right(old.pieces, start, key=lambda p: p[0]) - 1
            last = bisect_left(old.pieces, end, key=lambda p: p[0])
            for at, source, same in old.pieces[first:last]:
                skip = max(0, start - at)
                self.pieces.append((size + max(0, at - start), source + skip if same else source, same))
        return size + max(0, end - start)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the source that ``value[start:end]`` came from."""
        first = bisect_right(self.pieces, start, key=lambda p: p[0]) - 1
        last = bisect_right(self.pieces, end - 1, key=lambda p: p[0]) - 1
        at, begin, same = self.pieces[first]
        begin += start - at if same else 0
        at, stop, same = self.pieces[last]
        if same:
            return begin, stop + end - at
        return begin, self.pieces[last + 1][1] if last + 1 < len(self.pieces) else self.length


def _digits(m: re.Match) -> str | None:
    """The digits that a run of words spells, if it is long or stands next to other digits."""
    digits = "".join(SPELLED[d.lower()] for d in _ONE_DIGIT.findall(m[0]))
    beside = _DIGIT_AFTER.match(m.string, m.end()) or _DIGIT_BEFORE.search(m.string[max(0, m.start() - 16) : m.start()])
    return digits if len(digits) >= 7 or beside else None


def undisguise(value: str) -> Rewritten | None:
    """The text with disguises undone, or None where there are none."""
    plain = value.translate(_PLAIN) if _ODD_LETTER.search(value) else value
    out = Rewritten(plain)
    if _WORD_DIGITS.search(plain):
        out = out.replace(_WORD_DIGITS, _digits)
    if _NUMBER_DOT.search(out.value):
        out = out.replace(_NUMBER_DOT, lambda m: ".")
    if " at " in out.value.lower() and _PLAIN_AT.search(out.value):
        out = out.replace(_PLAIN_AT, lambda m: m[0][:-4] + "@")
    if _HINT.search(out.value):
        out = out.replace(_DISGUISED, lambda m: _AT_OR_DOT.sub(lambda s: "@" if s[1] else ".", m[0]) if _HINT.search(m[0]) and not _PROSE.match(m[0]) else None)
    return out if out.value != value else None


def find_personal_data(value: str) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, disguised)`` by start, then kind; offsets in code points of ``value``.

    Plain identifiers are all there; a disguised one is added unless it lies
    inside a plain one of its kind. It may reach further than that, as where
    only the first letter of an address is a look-alike.
    """
    plain = identifiers(value)
    found = [(kind, start, end, False) for kind, start, end in plain]
    other = undisguise(value)
    if other:
        # Those of one kind follow each other without overlap.
        spans = {kind: [(s, e) for k, s, e in plain if k == kind] for kind in KINDS}
        for kind, first, last in identifiers(other.value):
            start, end = other.source(first, last)
            # Four single digits in words are a count, not an address.
            counted = kind == "ip" and last - first == 7 and not _DIGIT.search(value, start, end)
            at = bisect_right(spans[kind], start, key=lambda s: s[1])
            inside = at < len(spans[kind]) and spans[kind][at][0] <= start and end <= spans[kind][at][1]
            if not counted and not inside:
                found.append((kind, start, end, True))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def _find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches):
        found = [[dict(zip(("kind", "start", "end", "disguised"), f)) for f in find_personal_data(t or "")] for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], names=["doc_id", "findings"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, findings)`` with one row for every row of ``docs(doc_id, text)``.

    A null text counts as empty and has no findings. Null and repeated ids
    stay as they are; other columns are ignored. Nothing is shuffled.
    """
    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(_find_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, findings array<struct<kind:string,start:int,end:int,disguised:boolean>>")
