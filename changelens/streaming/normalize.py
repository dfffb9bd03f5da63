"""Continuous ingest: frames arriving on the two feed streams to canonical events.

Each micro-batch is parsed, validated, routed and normalized exactly as in
batch ingest, then appended to one file table partitioned by status:
``status=valid`` rows are the canonical events with their keyed-record
bytes, ``status=rejected`` rows keep the payload text and reason. The file
sink's commit log makes each batch appear exactly once, also after a
restart from the checkpoint, and readers that open the table root only see
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changelens.operators import normalize as N
from changelens.schema import WIRE_EVENT
from changelens.sinks.keyed_log import encode_record
from changelens.sources.sse import FEED_TABLES, sse_payloads
from changelens.streaming.sources import table_stream

STORED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("record_key", T.StringType()),
        *WIRE_EVENT.fields,
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("payload", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
EVENT_COLUMNS = ("feed", "frame_id") + N.CANONICAL_OUTPUT


def feed_payload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message payloads of both feeds as one stream."""
    streams = [
        sse_payloads(table_stream(spark, folder, table, max_files_per_trigger), feed)
        for feed, table in FEED_TABLES.items()
    ]
    return streams[0].unionByName(streams[1])


def classified_events(payloads: DataFrame, languages: DataFrame) -> DataFrame:
    """Every payload with status, reason and, for valid ones, the event and its keyed record."""
    normalized = N.normalize_fields(N.payload_fields(N.parse_payloads(payloads)), languages)
    key, value = encode_record()
    valid = F.col("valid")
    return normalized.select(
        "feed",
        "frame_id",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        *[F.when(valid, F.col(c)).alias(c) for c in N.CANONICAL_OUTPUT],
        F.when(valid, key).alias("key"),
        F.when(valid, value).alias("value"),
        F.when(~valid, F.col("payload")).alias("payload"),
    )


def start_normalize_stream(payloads: DataFrame, languages: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    return (
        classified_events(payloads, languages)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def normalized_events(spark: SparkSession, table: str) -> DataFrame:
    """Valid events committed so far by the normalize stream."""
    stored = spark.read.schema(STORED).parquet(table)
    return stored.where(F.col("status") == "valid").select(*EVENT_COLUMNS)


def rejected_payloads(spark: SparkSession, table: str) -> DataFrame:
    stored = spark.read.schema(STORED).parquet(table)
    return stored.where(F.col("status") == "rejected").select("feed", "frame_id", "reason", "payload")


