"""SimHash fingerprints of texts, and search for close ones, in Spark SQL functions.

Every term of a text votes on 64 bits: its hash says which way, its weight how
strongly. The fingerprint holds the winners, so that similar texts differ in
few bits.

Fingerprints within a given Hamming radius are found through permuted block
tables. The 64 bits are cut into blocks, and there is one table for each
choice of all but ``radius`` blocks, keyed by these. Two fingerprints within
the radius differ in at most ``radius`` blocks and so share a key in some
table.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.llm.work import Workspace

# Rows put in order by one task, and the most tasks for that.
ORDER_ROWS, ORDER_PARTS = 4_000, 1_000
# Bits 0 and 32 of a long: one sum over them counts votes for two bits of the
# fingerprint, with room for 2^31 each.
_LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` for the rows of ``texts``, whose ``keys`` must be unique.

    Terms are runs of anything but ASCII white space, weighted by the square
    of their length in characters, up to 12: long words tell more about a text
    than ``of`` and ``the``. Null texts and texts without terms have the
    fingerprint 0.
    """
    term = F.explode(F.split(F.coalesce("text", F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"))
    votes = texts.select(*keys, term.alias("term")).select(*keys, F.xxhash64("term").alias("hash"), F.least(F.length("term"), F.lit(12)).cast("long").alias("size"))
    votes = votes.withColumn("weight", F.col("size") * F.col("size"))
    sums = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(_LANES) * F.col("weight")).alias(f"votes{bit}") for bit in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *sums)
    won = lambda count, bit: F.when(count * 2 > F.col("all"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0))
    bits = [w for bit in range(32) for w in (won(F.col(f"votes{bit}").bitwiseAND(0xFFFFFFFF), bit), won(F.shiftrightunsigned(f"votes{bit}", 32), bit + 32))]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).cast("long").alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """``(fingerprint, match, distance)`` for all pairs of both tables' distinct fingerprints at most ``radius`` bits apart.

    Both take a column ``fingerprint``; nulls match nothing. Each pair appears
    once. Copies are merged first, so a large group of equal texts is one row.
    """
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    mask = lambda chosen: sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
    masks = [m - (1 << 64) if m >> 63 else m for m in map(mask, combinations(range(blocks), blocks - radius))]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        one = df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return one.select(name, F.posexplode(F.array(*[F.col(name).bitwiseAND(m) for m in masks])).alias("table", "key"))

    differ = F.col("fingerprint").bitwiseXOR(F.col("match"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(m) == 0, i) for i, m in enumerate(masks)])
    near = (F.bit_count(differ) <= radius) & (F.col("table") == first)
    pairs = keyed(queries, "fingerprint").join(keyed(table, "match"), ["table", "key"]).where(near)
    return pairs.select("fingerprint", "match", F.bit_count(differ).alias("distance"))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the id and text of the next row by descending id, and the first after the last.

    Rows also get ``part`` and ``place``, which together are unique. Ids
    should be unique: the order of rows with equal ids is that of their texts.
    Null ids come last. A single row is its own next one.

    Ids are cut at their quantiles. The first row of each part is repeated at
    the end of the part before it, so that parts can be put in order on their own.
    """
    parts = min(ORDER_PARTS, docs.count() // ORDER_ROWS + 1)
    cuts = []
    if parts > 1:
        cuts = sorted(set(docs.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("doc_id"))) if cuts else F.lit(0)
    placed = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.greatest(part, F.lit(0)).alias("part"))
    # At most ORDER_PARTS rows: the greatest id of each part, and the part above it.
    heads = sorted(((row.part, row.head) for row in placed.groupBy("part").agg(F.max("doc_id").alias("head")).collect()), reverse=True)
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads) if head is not None}
    if before:
        spark = docs.sparkSession
        top = F.broadcast(spark.createDataFrame(list(before.items()), f"doc_id {dict(docs.dtypes)['doc_id']}, above int"))
        placed = placed.join(top, "doc_id", "left")
        own, copy = F.struct("part", F.lit(False).alias("copy")), F.struct(F.col("above").alias("part"), F.lit(True).alias("copy"))
        both = F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(F.array(own, copy)))
        placed = placed.select("doc_id", "text", both.alias("at")).select("doc_id", "text", "at.part", "at.copy")
    else:
        placed = placed.withColumn("copy", F.lit(False))
    order = Window.partitionBy("part").orderBy("copy", F.desc_nulls_last("doc_id"), "text")
    found = placed.select("*", F.lead("doc_id").over(order).alias("next_id"), F.lead("text").over(order).alias("next_text"), F.row_number().over(order).alias("place"))
    return found.where("not copy").drop("copy")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit, for every row of ``docs(doc_id, text)``.

    The edited text has its last third (rounded down, in characters) replaced
    by the first as many characters, or all, of the next row by descending id.
    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)``; likeness is the share of equal bits. Null texts count as empty.
    """
    work = Workspace(docs.sparkSession, "edit_likeness")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"), F.coalesce(F.substring(F.col("next_text"), F.lit(1), third), F.lit("")))
    both = with_next(docs).select("part", "place", "doc_id", "next_id", F.length("text").alias("n_chars"), "text", edited.alias("edited"))
    versions = both.select(
        "part", "place", "doc_id", "next_id", "n_chars",
        F.explode(F.array(F.struct(F.lit("").alias("sha"), "text"), F.struct(F.sha2(F.encode("edited", "UTF-8"), 256).alias("sha"), F.col("edited").alias("text")))).alias("v"),
    ).select("part", "place", "doc_id", "next_id", "n_chars", "v.sha", "v.text")
    found = work.keep(fingerprints(versions, ["part", "place", "doc_id", "next_id", "n_chars", "sha"]), "fingerprints")
    own = found.where("sha = ''").drop("sha")
    edits = found.where("sha != ''").select("part", "place", F.col("sha").alias("edited_sha256"), F.col("fingerprint").alias("edited_print"))
    following = own.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_print"))
    like = lambda other: 1 - distance(F.col("fingerprint"), F.coalesce(F.col(other), F.lit(0))) / 64
    return (
        own.join(edits, ["part", "place"])
        .join(following, "next_id", "left")
        .select(
            "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint",
            F.col("edited_print").alias("edited_fingerprint"), like("edited_print").alias("near_edited"), like("next_print").alias("near_next"),
        )
    )


def hexadecimal(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
