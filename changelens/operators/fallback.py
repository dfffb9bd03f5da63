"""Event-time repair: fill a missing event time from the log partition's stream time.

The stream time of a record is the greatest event time seen earlier in its
log partition. A log has only a handful of partitions, so a window over a
whole partition would put a quarter of the data in one task. Instead the
offsets are cut into blocks of at most ``block_size`` positions, and blocks
into super-blocks of at most ``block_size`` blocks:

1. inside a block, a window gives the greatest earlier time of the block
   (bounded by ``block_size`` rows, since offsets are unique in a partition);
2. over block maxima, a window per super-block gives the greatest time of
   the earlier blocks of the same super-block (again at most ``block_size``
   rows);
3. over super-block maxima, one window per log partition gives the greatest
   time of all earlier super-blocks (one row per ``block_size`` squared
   offsets, a few rows even for a huge log).

The stream time is the greatest of the three. The small block and
super-block tables rejoin on the keys the big window is partitioned by, so
the events are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def greatest_before(
    rows: DataFrame, value_col: str, partition_col: str, offset_col: str, name: str, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Add ``name``: the greatest non-null ``value_col`` at smaller offsets of the row's partition, null if there is none.

    Rows with equal offsets may or may not see each other.
    """
    def earlier(*keys: str, order: str) -> Window:
        return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    size = F.lit(block_size)
    blocked = rows.withColumn("_block", F.floor(F.col(offset_col) / size).cast("long"))

    block_max = (
        blocked.groupBy(partition_col, "_block")
        .agg(F.max(value_col).alias("_block_max"))
        .withColumn("_super", F.floor(F.col("_block") / size).cast("long"))
    )
    super_max = block_max.groupBy(partition_col, "_super").agg(F.max("_block_max").alias("_super_max"))
    before_super = super_max.select(
        partition_col, "_super", F.max("_super_max").over(earlier(partition_col, order="_super")).alias("_before_super")
    )
    before_block = (
        block_max.select(
            partition_col,
            "_block",
            "_super",
            F.max("_block_max").over(earlier(partition_col, "_super", order="_block")).alias("_in_super"),
        )
        .join(before_super, [partition_col, "_super"], "left")
        .select(partition_col, "_block", F.greatest("_in_super", "_before_super").alias("_before_block"))
    )

    within = blocked.withColumn("_before_row", F.max(value_col).over(earlier(partition_col, "_block", order=offset_col)))
    return (
        within.join(before_block, [partition_col, "_block"], "left")
        .withColumn(name, F.greatest("_before_row", "_before_block"))
        .drop("_block", "_before_row", "_before_block")
    )


def event_time_fallback(
    events: DataFrame,
    ts_col: str = "ts",
    partition_col: str = "log_partition",
    offset_col: str = "log_offset",
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``event_time`` (own time, else stream time, else null) and ``used_fallback``."""
    return (
        greatest_before(events, ts_col, partition_col, offset_col, "_stream_time", block_size)
        .withColumn("event_time", F.coalesce(F.col(ts_col), F.col("_stream_time")))
        .withColumn("used_fallback", F.col(ts_col).isNull())
        .drop("_stream_time")
    )
