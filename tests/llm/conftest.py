from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: null, empty, repeated and very long texts, null ids, and a column that clashes with names used inside."""
    long = " ".join(f"w{i % 977}" for i in range(30_000)) + "."
    texts = [
        (1, "The quick brown fox jumps over the lazy dog near the old river bank."), (2, "the quick brown fox jumps over the lazy dog near the old river bank."),
        (3, None), (4, ""), (5, " \n\t "), (6, "one"), (7, "One"), (8, long), (9, long + " end"), (10, "é😀 ▁ x"), (None, "one"), (11, "twice"), (11, "twice"),
    ]
    return spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, count string")
