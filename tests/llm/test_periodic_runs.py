"""Periodic runs of words against a direct search."""

from __future__ import annotations

import random

import numpy as np

from changelens.llm import periodic_runs


def direct(words, least):
    """All runs, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period and at - start + period >= least:
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw, size, letters):
    words = []
    while len(words) < size:
        words += [draw.randrange(letters) for _ in range(draw.randrange(1, 25))] * draw.choice([1, 1, 2, 3])
    return words


def test_runs_do_not_depend_on_how_words_arrive():
    draw = random.Random(3)
    for _ in range(300):
        words, least = repetitive(draw, draw.randrange(150), draw.choice([1, 2, 3, 5])), draw.choice([2, 5, 12])
        catcher, at = periodic_runs.SquareCatcher(), 0
        while at < len(words):
            step = draw.choice([1, 2, 7, 50, 1000])
            catcher.append(np.array(words[at : at + step], np.uint64))
            at += step
        assert [tuple(r) for r in catcher.runs(least).tolist()] == sorted(direct(words, least), key=lambda r: (r[0], r[2]))


def test_long_texts_of_few_words():
    catcher = periodic_runs.SquareCatcher()
    catcher.append(np.repeat(np.array([1, 2, 1], np.uint64), [100_000, 1, 150_000]))
    assert catcher.runs().tolist() == [[0, 100_000, 1], [100_001, 150_000, 1]]
    # The Thue-Morse sequence has squares of many periods, but nothing three times in a row.
    words = [bin(i).count("1") % 2 for i in range(700)]
    catcher = periodic_runs.SquareCatcher()
    catcher.append(np.array(words, np.uint64))
    assert [tuple(r) for r in catcher.runs(2).tolist()] == sorted(direct(words, 2), key=lambda r: (r[0], r[2]))


def test_texts_keep_the_first_period(spark, odd_docs):
    # Texts made up for the test.
    draw = random.Random(4)
    texts = [" ".join(f"w{w}" for w in repetitive(draw, draw.randrange(90), 4)) for _ in range(200)]
    texts[7] = "\n to be  or not\t" + "to be or not " * 3
    for doc, runs, collapsed in periodic_runs.periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        words = texts[doc].split()
        assert sorted(tuple(r) for r in runs) == direct(words, 12)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
    odd = periodic_runs.periodic_runs(odd_docs).collect()
    assert sorted(r.collapsed for r in odd if not r.runs) == sorted(" ".join((r.text or "").split(" ")).strip() for r in odd_docs.collect() if r.doc_id not in (8, 9))
    # Words come back after 977 others in the long texts.
    assert {(r.doc_id, *r.runs[0]) for r in odd if r.runs} == {(8, 0, 29_999, 977), (9, 0, 29_999, 977)}
    assert periodic_runs.periodic_runs(odd_docs.limit(0)).count() == 0
