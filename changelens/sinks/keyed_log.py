"""Canonical events to keyed log records and back to files or a broker.

A record's key is the event type as UTF-8 bytes and its value a UTF-8 JSON
object with the eight snake_case canonical fields, nulls written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.functions.time import utc_iso_text

WIRE_ORDER = ("event_type", "event_id", "timestamp", "username", "user_type", "language", "title", "is_revert")


def encode_record(timestamp_text: Column | None = None) -> tuple[Column, Column]:
    """(key, value) byte columns for rows with the canonical columns.

    ``timestamp_text`` defaults to a ``timestamp`` text column; pass
    ``utc_iso_text(ts)`` for rows that carry a parsed instant instead.
    """
    stamp = F.col("timestamp") if timestamp_text is None else timestamp_text
    fields = [stamp.alias("timestamp") if name == "timestamp" else F.col(name) for name in WIRE_ORDER]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.encode(F.col("event_type"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")


def encode_events(events: DataFrame, keep: tuple[str, ...] = (), from_instant: str | None = None) -> DataFrame:
    """Keyed records (``keep`` columns, key, value) for canonical events."""
    stamp = utc_iso_text(F.col(from_instant)) if from_instant else None
    key, value = encode_record(stamp)
    return events.select(*keep, key, value)


def write_keyed_records(records: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                        order_by: tuple[str, ...] = ()) -> None:
    """Append keyed records to a file table, or to a broker topic with ``fmt='kafka'``.

    ``order_by`` sorts records within the output by those columns, so a
    consumer reading the files in name order sees the intended sequence.
    For Kafka pass ``options={"kafka.bootstrap.servers": ..., "topic": ...}``.
    """
    out = records.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else records
    writer = out.write.mode("append").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(path)


def write_keyed_lines(records: DataFrame, path: str, order_by: tuple[str, ...] = ()) -> None:
    """Append keyed records as text lines ``key|value``, the console loader's format.

    A null key is written as empty text, so the line still splits at its
    first pipe; ``order_by`` keeps the given order across and within files.
    """
    line = F.concat(F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit("|"), F.col("value").cast("string"))
    out = records.repartitionByRange(*order_by).sortWithinPartitions(*order_by) if order_by else records
    out.select(line.alias("value")).write.mode("append").text(path)
