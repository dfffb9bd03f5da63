"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

At every level each child of a node draws a number from the hash of its own
name and the row's key, divided by the child's weight, and the smallest draw
wins. A child's draw depends on nothing but itself, so a change of weight
moves rows only into or out of that child, and below an unchanged node
nothing moves at all.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one sort; more rows are numbered in more blocks.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Node:
    """A region, a rack or, without children, a shard. Its weight is that of the shards below."""

    name: str
    children: tuple[Node, ...] = field(default=())
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight

    def pick(self, key: Column) -> Column:
        """The shard that ``key`` falls into below this node."""
        if not self.children:
            return F.lit(self.shard)
        if len(self.children) == 1:
            return self.children[0].pick(key)
        draws = [F.struct(child._draw(key).alias("draw"), F.lit(i).alias("child")) for i, child in enumerate(self.children)]
        won = F.least(*draws)["child"]
        chosen = self.children[-1].pick(key)
        for i, child in reversed(list(enumerate(self.children[:-1]))):
            chosen = F.when(won == i, child.pick(key)).otherwise(chosen)
        return chosen

    def _draw(self, key: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(self.name), key), 11) + 0.5) / float(2**53)
        return -F.log(uniform) / self.weight


def site(shards: int, regions: int = 2, racks: int = 2, first: int = 8) -> Node:
    """A tree of ``shards`` equal shards, numbered from 0.

    The first ``first`` shards are spread over the given regions and their
    racks. Every later one opens a region of its own, so that no weight inside
    an older region changes: going from n to n+1 shards, for n of ``first`` or
    more, moves rows only into the new shard.
    """
    if shards < 1:
        raise ValueError("a site needs at least one shard")
    tree = []
    old = range(min(shards, first))
    for region in range(regions):
        found = []
        for rack in range(racks):
            own = [s for s in old if s % regions == region and s // regions % racks == rack]
            if own:
                found.append(Node(f"region-{region}/rack-{rack}", tuple(Node(f"shard-{s}", shard=s) for s in own)))
        if found:
            tree.append(Node(f"region-{region}", tuple(found)))
    tree += [Node(f"region-of-{s}", (Node(f"shard-{s}", shard=s),)) for s in range(first, shards)]
    return Node("site", tuple(tree))


def assign_shards(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs(doc_id, text)``.

    Only the id and the tree decide on the shard (the law ``key``), and only
    the id and ``grown`` on ``grown_shard``, which is null without ``grown``.
    ``size`` is the text's length in UTF-8 bytes plus one, and a null text
    counts as empty. ``slot`` numbers the rows of a shard from 0 without gaps
    in the order of a hash of the id. A null id is a key like any other, and
    rows with equal ids share a shard but have slots of their own. Other
    columns of ``docs`` are ignored.

    Texts are measured where they are read and never shuffled. Slots come from
    sorting blocks of some thousand rows and adding the sizes of earlier
    blocks, so that no task numbers a whole shard.
    """
    blocks = max(1, docs.count() // BLOCK_ROWS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id").cast("string")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        tree.pick(key).alias("shard"),
        (grown.pick(key) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.xxhash64(key).alias("order"),
    ).withColumn("block", F.pmod("order", F.lit(blocks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "doc_id", "text_crc32"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"), "grown_shard")
    )
