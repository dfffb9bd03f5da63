"""Clean a corpus and turn it into token ids, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.

Stages lower ``spark.sql.execution.arrow.maxBytesPerBatch`` for the session,
unless it is set already.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import minhash, pieces, quality, queries, secret_scan, winnowing
from changelens.llm.work import Workspace, if_small
from changelens.sources.tables import table_path

# Bytes that a task hands to Python at once. Spark's own limit is 64 MB, which
# each task would hold several times over, in the executor and in Python.
BATCH_BYTES = 2_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """``stage``, with texts going to Python in batches of about ``BATCH_BYTES``.

    The setting stays, as most of a stage runs only once its result is written.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        setting = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, str(BATCH_BYTES))
        return stage(spark, docs, tables_dir)

    return run


@_in_small_batches
def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    # Labels are joined with the statistics, so that no text is shuffled.
    score = quality.text_scorer(queries.quality_model(spark, tables_dir, quality.document_statistics(docs)))
    return docs.where(score(F.coalesce("text", F.lit(""))) >= queries.GOOD)


def _numbered(docs: DataFrame, work: Workspace) -> DataFrame:
    """``(row, doc)``: every row packed whole under a number of its own, so that null and repeated ids can't mix rows up.

    The table is written, as a task that runs again could number its rows anew.
    """
    return work.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")


def _texts(numbered: DataFrame) -> DataFrame:
    return numbered.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Rows with a null id come last, and rows repeated whole count as copies.
    Null and empty texts have no copies and all stay.
    """
    work = Workspace(spark, "pipeline")
    numbered = _numbered(docs, work)
    found = work.keep(minhash.near_duplicates(_texts(numbered)).select(F.col("doc_id").alias("row"), "component_id", "kept"), "groups")
    grouped = found.join(found.where("not kept").select("component_id").distinct(), "component_id", "left_semi")
    grouped = grouped.join(numbered.select("row", "doc.doc_id"), "row")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    dropped = work.keep(grouped.select("row").join(first, "row", "left_anti"), "duplicates")
    return numbered.join(if_small(dropped), "row", "left_anti").select("doc.*")


@_in_small_batches
def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Every row is judged by its own text, whatever its id; null and empty texts stay.
    """
    work = Workspace(spark, "pipeline")
    numbered = _numbered(docs, work)
    found = winnowing.benchmark_hits(_texts(numbered), spark.read.parquet(table_path(tables_dir, "benchmark")))
    hit = work.keep(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "contaminated")
    return numbered.join(if_small(hit), "row", "left_anti").select("doc.*")


@_in_small_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secret_scan.redact(docs)


@_in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("secret scan", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
