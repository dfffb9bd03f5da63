"""The corpus operators applied to the tables of a dataset folder.

Each function takes ``(spark, tables_dir)`` and works on all rows of
``documents.parquet`` (and ``labels.parquet`` or ``benchmark.parquet``), whose
texts it reads whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm import context_tree, minhash, periodic_runs, pieces, pii, quality, secret_scan, sentence_spans, sharding, simhash, spelling, token_counts, winnowing
from changelens.llm.work import Workspace
from changelens.sources.tables import table_path

# A document counts as good from this score on.
GOOD = 0.3
# Tokens that fit into one training sequence.
SEQUENCE = 2048


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def _remainder(parts: int) -> Column:
    """A split of the documents into ``parts`` by a checksum of their id."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % parts


def quality_model(spark: SparkSession, tables_dir: str, found: DataFrame) -> quality.Trees:
    """Trees trained on the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(_remainder(5) != 0)
    return quality.fit(found, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: 0 to 1, higher where a reader would likelier call it good."""
    found = Workspace(spark, "quality").keep(quality.document_statistics(documents(spark, tables_dir)), "statistics")
    scored = quality.score(found, quality_model(spark, tables_dir, found))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards, and its shard once there are nine."""
    return sharding.assign_shards(documents(spark, tables_dir), sharding.site(8), sharding.site(9))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return minhash.near_duplicates(documents(spark, tables_dir), width=3, percent=85)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, with a check of both directions."""
    return pieces.encode_texts(documents(spark, tables_dir), pieces.read_model())


def _span_texts(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def _span_digest(findings: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Count of each kind, a digest of the spans of these kinds, and all spans as text."""
    base = F.filter(findings, lambda s: s["kind"].isin(*kinds))
    of = lambda kind: F.filter(findings, lambda s: s["kind"] == kind)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(F.encode(F.array_join(_span_texts(base), ","), "UTF-8"), 256).alias("base_sha256"), F.array_join(_span_texts(findings), ",").alias("spans")]


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, each distinct text being scanned once."""
    found, _ = secret_scan.scan_versions(documents(spark, tables_dir))
    return found.select("doc_id", *_span_digest(F.col("findings"), secret_scan.COUNTED))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    For documents whose id is divisible by 50, ``n_within_3`` counts the
    documents, itself included, whose fingerprint differs in at most 3 bits.
    """
    found = Workspace(spark, "edit_fingerprints").keep(simhash.edit_likeness(documents(spark, tables_dir)), "likeness")
    copies = found.groupBy(F.col("fingerprint").alias("match")).count()
    asked = F.col("doc_id") % 50 == 0
    near = simhash.within_radius(found.where(asked), found).join(copies, "match").groupBy("fingerprint").agg(F.sum("count").alias("near"))
    print_ = lambda name: simhash.hexadecimal(name).alias(name)
    return found.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", print_("fingerprint"), print_("edited_fingerprint"), "near_edited", "near_next", F.when(asked, F.col("near")).alias("n_within_3")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a context-tree model and a word-count model of six sevenths of them."""
    docs, held_out = documents(spark, tables_dir), _remainder(7) == 2
    scored = context_tree.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    found = winnowing.benchmark_hits(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document, disguised ones included.

    The counts and the digest cover those written plainly; ``spans`` has all.
    """
    found = pii.personal_data(documents(spark, tables_dir))
    plain = _span_digest(F.filter("findings", lambda s: ~s["disguised"]), pii.KINDS)[:-1]
    return found.select("doc_id", *plain, _span_digest(F.col("findings"), pii.KINDS)[-1])


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier part of it, already has."""
    return sentence_spans.remove_repeats(documents(spark, tables_dir))


def token_budgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, whether they exceed one training sequence, and how many characters of it fit."""
    docs = documents(spark, tables_dir)
    sizes = docs.select(F.struct("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")).alias("doc_id"), "text")
    counts = F.col("prefix_tokens")
    found = token_counts.prefix_token_counts(sizes, token_counts.read_definition()).select("doc_id.*", F.element_at(counts, -1).cast("long").alias("n_tokens"), counts)
    over = F.col("n_tokens") > SEQUENCE
    fitting = F.when(over, token_counts.longest_prefix(counts, SEQUENCE)).otherwise(F.size(counts) - 1)
    return found.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"), fitting.cast("long").alias("fitting_chars"))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in every text: how many, the longest, and digests of all of them and of the text without their repeats."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"), digest(lines).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def spelling_groups(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with the more frequent word it is a likely misspelling of."""
    return spelling.spelling_variants(spelling.count_words(docs))
