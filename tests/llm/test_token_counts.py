"""Token counts of every prefix against the tokenizer's own library."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from changelens.llm import queries, token_counts


@pytest.fixture(scope="module")
def definition():
    return token_counts.read_definition()


@pytest.fixture(scope="module")
def count(definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition.decode())
    return lambda text: len(library.encode(text, add_special_tokens=False))


def test_every_prefix_counts_as_if_encoded(spark, definition, count):
    # Texts made up for the test from parts that are hard to cut.
    draw = random.Random(5)
    parts = ["a", "b", "'", "s", "re", "l", "é", "é", "12", "!", "<|endoftext|>", "<|", "ß", "İ", "漢", "😀", " ", "\n", " ", "각", "the", "ing", "x" * 300]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(400)]
    rows = token_counts.prefix_token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), definition).collect()
    assert len(rows) == len(texts)
    for doc, found in rows:
        text = texts[doc]
        assert len(found) == len(text) + 1
        for i, n in enumerate(found):
            combined = i < len(text) and (unicodedata.combining(text[i]) or "ᅠ" <= text[i] <= "ᇿ")
            assert combined or n == count(text[:i]), (text, i)


def test_budgets_are_answered_from_the_stored_counts(spark, definition, count):
    text = "Unbelievably long-winded explanations, don't you think?"
    row = token_counts.prefix_token_counts(spark.createDataFrame([(1, text)], "doc_id long, text string"), definition)
    for budget in (0, 1, 3, 5, 100):
        cut = row.select(token_counts.longest_prefix(F.col("prefix_tokens"), budget)).first()[0]
        assert cut == max(i for i in range(len(text) + 1) if count(text[:i]) <= budget)
    assert row.select(token_counts.tokens_within(F.col("prefix_tokens"), 7)).first()[0] == count(text[:7])
    assert row.select(token_counts.tokens_within(F.col("prefix_tokens"), 999)).first()[0] == count(text)


def test_odd_rows_and_whole_tables(spark, odd_docs, definition, count, odd):
    rows = token_counts.prefix_token_counts(odd_docs, definition).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    assert sorted((str(i), n[-1]) for i, n in rows) == sorted((str(i), count(t)) for i, t in texts)
    assert token_counts.prefix_token_counts(odd_docs.limit(0), definition).count() == 0
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, odd).collect()}
    for r in queries.token_budgets(spark, odd).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count(text), count(text) > 2048)
        assert count(text[: r.fitting_chars]) <= 2048


def test_tokenizers_that_keep_white_space_are_refused():
    import os

    with pytest.raises(ValueError):
        token_counts.PrefixCounter(token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
