"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from changelens.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    return any((a[:i] + a[i + 1 :] if len(a) == len(b) else a) == b[:i] + b[i + 1 :] for i in range(len(b)))


def direct(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    draw = random.Random(6)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(6, 10))) for _ in range(500)} | {"x" * 300, "x" * 301}
    counts = {w: draw.choice([5, 6, 30, 200, 1000, 9000]) for w in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == direct(counts, spelling.RATIO)
    none = spelling.spelling_variants(spark.createDataFrame([("alone", 9)], "word string, n long"))
    assert [tuple(r) for r in none.collect()] == [("alone", None, "alone", 9, 0, None)]
    assert spelling.spelling_variants(none.select("word", "n").limit(0)).count() == 0


def test_words_are_counted_over_all_texts(spark, odd_docs):
    texts = ["Größe größe GRößE, größe-größe", "schön", None, "", "x1größe2größe", "ĀLettersĀletters letters_letters LETTERS"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    # Only A-Z is put in lower case, and letters beyond U+00FF end a word.
    assert {tuple(r) for r in spelling.count_words(docs, 5, 2).collect()} == {("größe", 7), ("letters", 5)}
    assert spelling.count_words(odd_docs).count() == 0
    assert spelling.count_words(odd_docs.limit(0)).count() == 0
