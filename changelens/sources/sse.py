"""Captured server-sent-event frames to message payload text.

A frame is a block of ``field: value`` lines. Lines starting with ':' are
comments; a line with no ':' is a field with an empty value; one space after
the ':' is dropped. The event type is the value of the last ``event`` line,
or ``message`` when there is none, and the payload is the values of the
``data`` lines joined by newline. Only ``message`` frames with a non-empty
payload are kept. Everything is a column expression over the frame text, so
parsing runs inside the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.once import with_computed
from changelens.sources.tables import read_table

FEED_TABLES = {"create": "create_frames", "change": "change_frames"}


def _line_value(line: Column) -> Column:
    position = F.instr(line, ":")
    rest = F.when(position > 0, F.substr(line, position + F.lit(1))).otherwise(F.lit(""))
    return F.regexp_replace(rest, "^ ", "")


def _line_field(line: Column) -> Column:
    return F.when(F.instr(line, ":") > 0, F.substring_index(line, ":", 1)).otherwise(line)


def _with_fields(frames: DataFrame) -> DataFrame:
    """Frames with ``_fields``, their lines as pairs of field and value."""
    lines = F.split(F.col("frame"), "\n")
    fields = F.transform(lines, lambda line: F.struct(_line_field(line).alias("f"), _line_value(line).alias("v")))
    return with_computed(frames.select("frame_id", "received_at", "frame"), {"_fields": fields})


def _values_of(field: str) -> Column:
    return F.transform(F.filter("_fields", lambda x: x["f"] == field), lambda x: x["v"])


def received_positions(frames: DataFrame, feed: str) -> DataFrame:
    """(feed, topic, partition, offset, received_at) for every position that a frame's id names.

    The id is the frame's last ``id`` line, a JSON array with one object per
    position. Whatever is not such a position gives no row.
    """
    ids = _with_fields(frames).select("received_at", F.try_element_at(_values_of("id"), F.lit(-1)).alias("id"))
    # The parser ignores what follows the first value; only a single whole value parses inside both brackets.
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), "id", F.lit("}")))
    whole = F.try_parse_json(F.concat(F.lit("["), "id", F.lit("]"))).isNotNull()
    positions = ids.select("received_at", F.explode(F.when(whole, F.try_variant_get(inside, "$.v", "array<variant>"))).alias("position"))

    def typed(name: str, json_type: str, cast: str) -> Column:
        return F.when(F.schema_of_variant(F.try_variant_get("position", f"$.{name}", "variant")) == json_type, F.try_variant_get("position", f"$.{name}", cast)).alias(name)

    found = positions.select(F.lit(feed).alias("feed"), typed("topic", "STRING", "string"), typed("partition", "BIGINT", "long"), typed("offset", "BIGINT", "long"), "received_at")
    return found.where("topic is not null and partition is not null and offset >= 0")


def sse_payloads(frames: DataFrame, feed: str) -> DataFrame:
    """(feed, frame_id, received_at, payload) for kept message frames of one feed."""
    split = _with_fields(frames)
    event_values, data_values = _values_of("event"), _values_of("data")
    event_type = F.when(F.size(event_values) > 0, F.element_at(event_values, -1)).otherwise(F.lit("message"))
    payload = F.when(F.size(data_values) > 0, F.array_join(data_values, "\n"))
    parsed = with_computed(split, {"_event": event_type, "payload": payload})
    return parsed.where((F.col("_event") == "message") & (F.length("payload") > 0)).select(
        F.lit(feed).alias("feed"), "frame_id", "received_at", "payload"
    )


def read_capture_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Frames of plain text files that a client saved from the live connection, batch or streaming.

    A line ends at LF, to which one CR directly before it belongs, and an empty
    line ends a frame. Files are split between frames, so one file may be read
    by many tasks. The files hold neither ids nor times, so ``frame_id`` and
    ``received_at`` are null.
    """
    # Text files are cut at one separator only; the other kind of empty line is looked for in what that leaves.
    first = spark.read.text(path, lineSep="\n").first()
    windows = first is not None and first.value.endswith("\r")
    reader = spark.readStream if stream else spark.read
    records = reader.text(path, lineSep="\n\r\n" if windows else "\n\n")
    frames = records.select(F.explode(F.split("value", "(?:^|\n)\r?\n")).alias("frame")).where("frame != ''")
    lines = F.regexp_replace(F.regexp_replace("frame", "\r\n", "\n"), "\r\\z", "")
    return frames.select(F.lit(None).cast("long").alias("frame_id"), F.lit(None).cast("timestamp").alias("received_at"), lines.alias("frame"))


def read_feed_payloads(spark: SparkSession, tables_dir: str, feeds=("create", "change")) -> DataFrame:
    """Message payloads of the captured feeds, tagged with their feed."""
    result = None
    for feed in feeds:
        payloads = sse_payloads(read_table(spark, tables_dir, FEED_TABLES[feed]), feed)
        result = payloads if result is None else result.unionByName(payloads)
    return result
