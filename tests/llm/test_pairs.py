"""Near duplicates, fingerprints, benchmark passages and repeated passages against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changelens.llm import minhash, sentence_spans, simhash, text, winnowing


def _words(value, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


@pytest.fixture(scope="module")
def edited(spark):
    """Random texts in groups of edited copies, made up for the test."""
    draw = random.Random(5)
    rows = []
    for _ in range(12):
        base = [f"v{draw.randrange(400)}" for _ in range(draw.choice([2, 6, 40, 90]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_near_duplicates_equal_brute_force(spark, edited):
    sets = {}
    for i, value in edited:
        words = _words(value)
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))}
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = minhash.near_duplicates(spark.createDataFrame(edited, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = minhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert found[2] == (1, False) and found[7] == (6, False) and found[9] == (8, False)
    assert all(found[i] == (i, True) for i in (1, 3, 4, 5, 6, 8, 10, 11))
    assert minhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_sketches_fill_and_estimate_similarity():
    x, y = np.arange(3000, dtype=np.uint64), np.arange(1000, 4000, dtype=np.uint64)
    rows = minhash.sketch(np.concatenate([x, y, x[:1]]), np.array([0, 3000, 6000, 6000, 6001]), 400)
    assert (rows[[0, 1, 3]] != minhash._EMPTY).all() and (rows[2] == minhash._EMPTY).all()
    assert abs((rows[0] == rows[1]).mean() - 0.5) < 0.1


def test_hamming_search_equals_brute_force(spark):
    draw = random.Random(3)
    values = {0, -1, 7, -(1 << 63)} | {draw.getrandbits(20) << 20 for _ in range(40)}
    values |= {v ^ (1 << draw.randrange(63)) for v in values}
    table = spark.createDataFrame([(v,) for v in [*values, 0, None]], "fingerprint long")
    apart = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    expected = {(a, b, apart(a, b)) for a in values for b in values if apart(a, b) <= 3}
    assert sorted(tuple(r) for r in simhash.within_radius(table, table).collect()) == sorted(expected)


def test_next_rows_and_edits(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(simhash, "ORDER_ROWS", 3)
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 5)) for i in range(40)], "doc_id long, text string")
    following = {r.doc_id: (r.next_id, r.next_text) for r in simhash.with_next(docs).collect()}
    assert following == {i: ((i - 1) % 40, f"text {(i - 1) % 40} " * ((i - 1) % 40 % 5)) for i in range(40)}
    rows = simhash.edit_likeness(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert simhash.edit_likeness(odd_docs.limit(0)).count() == 0


def test_benchmark_hits_equal_brute_force(spark):
    docs = [(1, "a b c d e f g h i j k"), (2, "x q zz Q? ZZ"), (3, None), (4, ""), (5, "one two three " * 5), (5, "one two three " * 5), (6, "é É 42"), (None, "a b c d e f g h i j")]
    items = [(1, "b c d e f g h i j k l"), (2, "Q ZZ"), (3, None), (4, "!!"), (5, "one two three " * 4), (6, "42"), (7, "q zz q"), (2, "Q ZZ")]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = [(str(i), w[k : k + 10]) for i, t in items for w in [_words(t, pattern)] if w for k in range(max(1, len(w) - 9))]
    expected = []
    for i, value in docs:
        words, hit, names = _words(value, pattern), set(), set()
        for name, window in windows if i is not None else []:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names.add(name)
        expected.append((i, len(words), len(hit), sorted(names)))
    found = winnowing.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_repeated_passages_go_from_all_but_the_first_text(spark, odd_docs):
    draw = random.Random(9)
    sentence = lambda: " ".join(f"s{draw.randrange(10**6)}" for _ in range(9)) + ". "
    passage = "".join(sentence() for _ in range(6))
    heads = [sentence() + sentence() for _ in range(4)]
    docs = [(1, heads[0] + passage), (2, heads[1] + passage.upper() + "The end."), (3, heads[2]), (4, passage + heads[3] + passage), (5, "All rights reserved."), (6, "All rights reserved.")]
    found = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: (docs[0][1], 0), 2: (heads[1] + "The end.", 6), 3: (docs[2][1], 0), 4: (heads[3], 12), 5: (docs[4][1], 0), 6: (docs[5][1], 0)}
    rows = sentence_spans.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.doc_id: r.text for r in rows}[3] is None
    assert sentence_spans.remove_repeats(odd_docs.where(F.lit(False))).count() == 0


def test_any_shared_passage_of_over_fifty_words_loses_a_part(spark):
    draw = random.Random(4)
    some = lambda n: [f"s{draw.randrange(10**6)}" for _ in range(n)]
    docs = []
    for k in range(400):
        # Made up for the test: 51 shared words, with or without sentence ends, cut out of two different texts.
        passage = [w + draw.choice([".***", '."', "!"]) if k % 4 and draw.random() < 0.03 * (k % 4) else w for w in some(51)]
        texts = [" ".join(some(draw.randrange(30)) + passage + some(draw.randrange(30))) for _ in range(2)]
        docs += [(2 * k, texts[0]), (2 * k + 1, texts[1])]
    one = " ".join(some(60))
    docs += [(1000, one), (1001, one), (1002, "w " * 5000), (1003, "w " * 60)]
    found = {r.doc_id: r for r in sentence_spans.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(found[2 * k].n_removed == 0 and found[2 * k + 1].n_removed > 0 for k in range(400))
    assert all(len(found[2 * k + 1].text.split()) <= len(docs[2 * k + 1][1].split()) - 25 for k in range(400))
    assert (found[1000].text, found[1001].text, found[1001].n_sentences, found[1001].n_removed) == (one, "", 1, 1)
    assert found[1003].text == "" and 0 < len(found[1002].text.split()) < 60
    data, bounds = text.flat_bytes(pa.array(["one two.*** three four.) five 3.5 six"]))
    assert len(sentence_spans.pieces(data, bounds)[0]) == 4
