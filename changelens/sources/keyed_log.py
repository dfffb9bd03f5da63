"""The keyed event log: batch and streaming reads, and decoding of its values.

A record is (key bytes, JSON value bytes) at a (partition, offset) position.
Decoding keeps records whose value is a JSON object and reads the canonical
fields by name with a fixed schema; anything else is set aside as a reject
with its position and a reason. Decoding is a per-row projection, so it runs
in the scan stage of batch and streaming jobs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens import schema
from changelens.functions.once import with_computed
from changelens.functions.time import parse_event_time
from changelens.sources.tables import table_path

REASON_TOMBSTONE = "tombstone"
REASON_NOT_JSON_OBJECT = "not_json_object"
REASON_NO_PIPE = "no_pipe"

DECODED_FIELDS = ("record_key",) + schema.CANONICAL_FIELDS + ("ts",)


def with_json_object(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the parsed VARIANT of a text holding one JSON object (white space around it allowed), else null.

    Spark's parser stops at the end of the first value and ignores what
    follows. Inside another object, only text that starts with a closing brace
    could follow unnoticed; texts with two closing braces in a row are
    therefore parsed a second time inside an array. Of a repeated key the last
    value counts, which Spark allows by a session setting only.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_col)
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    whole = ~text.rlike(r"\}\s*\}") | F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return with_computed(df, {name: F.when(text.rlike(r"^\s*\{") & whole, inside)})


def decode_values(records: DataFrame, value_col: str = "value", key_col: str | None = "record_key") -> DataFrame:
    """Add ``_reason`` and, for decodable values, the canonical fields and ``ts``.

    ``value_col`` may be bytes or text; each value is parsed once and the
    fields of the fixed wire schema are read from it by name, so a missing
    field and JSON null both give null. The record key is read as UTF-8 text.
    """
    types = dict(records.dtypes)
    value = F.col(value_col)
    text = value.cast("string") if types[value_col] == "binary" else value
    keep = [c for c in records.columns if c not in (value_col, key_col)]
    key = []
    if key_col is not None:
        raw_key = F.col(key_col)
        key = [(raw_key.cast("string") if types[key_col] == "binary" else raw_key).alias("record_key")]
    staged = with_json_object(
        records.select(*keep, *key, value.isNull().alias("_null_value"), text.alias("_text")), "_text", "_v"
    )
    reason = F.when(F.col("_null_value"), F.lit(REASON_TOMBSTONE)).when(
        F.col("_v").isNull(), F.lit(REASON_NOT_JSON_OBJECT)
    )
    fields = [
        F.try_variant_get(F.col("_v"), f"$.{field.name}", field.dataType.simpleString()).alias(field.name)
        for field in schema.WIRE_EVENT.fields
    ]
    decoded = staged.select(*keep, *(["record_key"] if key else []), reason.alias("_reason"), *fields)
    return decoded.select(
        *keep,
        *(["record_key"] if key else []),
        "_reason",
        *schema.CANONICAL_FIELDS,
        parse_event_time(F.col("timestamp")).alias("ts"),
    )


def decode_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) of keyed log records.

    Events carry the log position and time, the decoded key and canonical
    fields, and ``ts``; rejects carry the position and a reason.
    """
    decoded = decode_values(records)
    events = decoded.where(F.col("_reason").isNull()).drop("_reason")
    rejects = decoded.where(F.col("_reason").isNotNull()).select(
        "log_partition", "log_offset", F.col("_reason").alias("reason")
    )
    return events, rejects


def split_keyed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split "key|value" lines at the first pipe; adds record_key, value and ``_has_pipe``."""
    line = F.col(line_col)
    position = F.instr(line, "|")
    return lines.select(
        "*",
        (position > 0).alias("_has_pipe"),
        F.when(position > 0, F.substring_index(line, "|", 1)).alias("record_key"),
        F.when(position > 0, F.substr(line, position + F.lit(1))).alias("value"),
    )


def read_keyed_lines_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Loader text files as (line_no, line), batch or streaming.

    Text files carry no line numbers, so ``line_no`` is a unique id that
    increases with the position in each file (not dense across files).
    """
    reader = spark.readStream if stream else spark.read
    return reader.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schema.EVENT_LOG).parquet(table_path(tables_dir, "event_log"))


def read_event_log_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The keyed log as a stream of (log_partition, log_offset, log_time, record_key, value).

    ``fmt='kafka'`` subscribes to a topic instead (pass ``subscribe`` and the
    bootstrap servers in ``options``; ``startingOffsets`` picks latest or
    earliest) and maps Kafka's partition, offset, timestamp, key and value
    onto the same columns.
    """
    reader = spark.readStream.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if fmt == "kafka":
        return reader.load().select(
            F.col("partition").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("log_time"),
            F.col("key").alias("record_key"),
            F.col("value"),
        )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(schema.EVENT_LOG).load(path)
