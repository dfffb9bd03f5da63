"""Event times repaired while the log streams in.

A record without a usable time of its own takes the greatest one seen earlier
in its log partition. Inside a micro-batch that is the batch operator's work;
from one micro-batch to the next only the greatest time of each partition is
carried on, one row per log partition.

Everything a micro-batch writes is named for its id and written once, so a
batch that is replayed after a failure finds what it had finished and leaves
it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelens.operators.fallback import event_time_fallback
from changelens.sinks import snapshots
from changelens.sources.keyed_log import decode_values

OWN = "log_partition int, log_offset long, ts timestamp"
CARRIED = "log_partition int, highest timestamp"
REPAIRED = "log_partition int, log_offset long, event_time timestamp, used_fallback boolean"


class TimeRepairer:
    """``foreachBatch`` function that writes every record's event time below ``root``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, times: DataFrame, batch_id: int) -> None:
        spark = times.sparkSession
        # Written first, so that the values are decoded once.
        own = spark.read.schema(OWN).parquet(snapshots.write_once(times, f"{self.root}/own", batch_id))
        before = snapshots.latest_snapshot(spark, f"{self.root}/carried", before=batch_id)
        carried = spark.read.schema(CARRIED).parquet(before) if before else spark.createDataFrame([], CARRIED)
        # Fallbacks take the later of what this batch and the ones before it saw.
        event_time = F.when(F.col("used_fallback"), F.greatest("event_time", "highest")).otherwise(F.col("event_time"))
        repaired = event_time_fallback(own).join(F.broadcast(carried), "log_partition", "left")
        snapshots.write_once(repaired.select("log_partition", "log_offset", event_time.alias("event_time"), "used_fallback"), f"{self.root}/times", batch_id)
        highest = own.select("log_partition", F.col("ts").alias("highest")).unionByName(carried)
        snapshots.write_once(highest.groupBy("log_partition").agg(F.max("highest").alias("highest")), f"{self.root}/carried", batch_id)


def start_time_repair(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start repairing a stream of keyed log records, which must bring each log partition in offset order."""
    times = decode_values(records.select("log_partition", "log_offset", "record_key", "value")).select("log_partition", "log_offset", "ts")
    writer = times.writeStream.foreachBatch(TimeRepairer(root)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def repaired_times(spark: SparkSession, root: str) -> DataFrame:
    """``(log_partition, log_offset, event_time, used_fallback)`` for every record streamed so far."""
    paths = snapshots.complete_snapshots(spark, f"{root}/times")
    return spark.read.schema(REPAIRED).parquet(*paths) if paths else spark.createDataFrame([], REPAIRED)
