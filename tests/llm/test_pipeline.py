"""The pipeline on small tables: each stage's decision takes effect, and clean documents stay."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from changelens.llm import quality


def test_stages_drop_what_they_should(spark, scratch):
    # All texts, and the password, are made up for the test.
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeinorst") for _ in range(draw.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    docs = [(i, prose(60) if i % 3 else " ".join([word()] * 60)) for i in range(300)]
    item = prose(30)
    docs += [(300, docs[1][1]), (301, prose(40) + " " + item), (302, prose(50) + " password=abcdefgh12345678")]
    rows = [(i, t, "en", "s", len(t)) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    good = {i for i in range(300) if i % 3}
    ids = lambda name, df: {r.doc_id for r in stages[name](spark, df, scratch).select("doc_id").collect()}
    assert ids("quality classifier", table) >= good and not ids("quality classifier", table) & {i for i in range(300) if not i % 3}
    assert ids("near duplicates", table.where("doc_id % 3 != 0 or doc_id = 300")) == good | {301, 302}
    assert ids("benchmark decontamination", table) == {i for i, _ in docs} - {301}
    masked = stages["secret scan"](spark, table, scratch)
    assert masked.columns == table.columns and masked.where("doc_id = 302").first().text.endswith(" [SECRET]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == good | {302}


def test_rows_without_ids_of_their_own(spark, scratch, odd_docs):
    # All texts are made up for the test.
    copied, other, item = (" ".join(f"{w}{i}" for i in range(40)) for w in ("copy", "other", "item"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, copied, 1), (None, copied, 2), (7, copied, 3), (5, copied, 4), (8, other, 5), (8, other, 5), (9, item, 6), (9, copied + item, 7), (None, item, 8), (9, None, 9), (None, "", 10), (None, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    stages = dict(corpus_pipeline.STAGES)
    left = stages["near duplicates"](spark, docs, scratch)
    assert left.columns == docs.columns and sorted(r.row for r in left.collect()) == [4, 5, 6, 7, 9, 10, 10]
    clean = stages["benchmark decontamination"](spark, docs, scratch)
    assert clean.columns == docs.columns and sorted(r.row for r in clean.collect()) == [1, 2, 3, 4, 5, 5, 9, 10, 10]
    for name in ("near duplicates", "benchmark decontamination", "secret scan", "token ids"):
        assert stages[name](spark, odd_docs.limit(0), scratch).count() == 0


def test_texts_reach_python_in_small_batches(spark, scratch, monkeypatch):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(setting)
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.range(0, 4000, 1, 1).selectExpr("id as doc_id", "repeat('word ', 1000) as text")

    @F.arrow_udf("double")
    def small(texts: pa.Array) -> pa.Array:
        return pa.array([float(texts.nbytes < 4_000_000)] * len(texts))

    # In place of its score, every text gets 1 if it came in a small batch, else 0.
    monkeypatch.setattr(quality, "text_scorer", lambda trees: small)
    assert dict(corpus_pipeline.STAGES)["quality classifier"](spark, docs, scratch).count() == 4000
    spark.conf.set(setting, "1m")
    corpus_pipeline.mask_secrets(spark, docs, scratch)
    assert spark.conf.get(setting) == "1m"
    spark.conf.unset(setting)
