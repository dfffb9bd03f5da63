"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.llm.work import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is its smallest id.

    Each step hangs every id's larger neighbours on its smallest neighbour and
    then every id's smaller neighbours on the smallest of them. The number of
    steps grows with the logarithm of the longest chain. All grouping is by
    minimum, so that Spark combines before it shuffles; nothing is gathered
    per id, and links stay on the executors. Loops and repeated links are
    allowed; an empty table gives an empty result.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = work.keep(ordered(links), f"{name}-0")
    state = _state(edges)
    step = 0
    while state[0]:
        step += 1
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = work.keep(large, f"{name}-{step}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        edges = work.keep(ordered(small), f"{name}-{step}")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links: equal for equal tables."""
    digest = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.shiftright(digest, 24))).first())
