"""Streaming reads of the tables: file streams over a folder, or a broker topic.

A table is read as a stream of the Parquet files matching its name in a
folder; files added later arrive in later micro-batches. For the keyed log a
Kafka topic can be read instead (the connector is not bundled here).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changelens import schema
from changelens.sinks import snapshots
from changelens.sources.keyed_log import read_event_log_stream
from changelens.sources.tables import table_path

START_EARLIEST = "earliest"
START_LATEST = "latest"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``: those matching ``pattern``, else ``<name>.parquet``.

    The latter may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(schema.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if pattern is None and snapshots.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet").parquet(folder)


def skip_present_files(start: Callable[[DataFrame, dict], StreamingQuery], records: DataFrame, checkpoint: str) -> None:
    """Let a query begin at the log's end, like a new consumer of a broker.

    ``start(records, trigger)`` starts the query. On its first start, the query
    runs once with a filter that no record passes and that Parquet statistics
    decide, so it reads no records but notes all files present as processed.
    Whatever is appended later then counts, whatever its position in the log.
    Later starts do nothing here: a restart neither skips nor repeats records.
    """
    spark, begun = records.sparkSession, f"{checkpoint.rstrip('/')}_begun"
    if not snapshots.path_exists(spark, f"{begun}/{snapshots.COMMIT_MARKER}"):
        query = start(records.where("log_partition < 0"), {"availableNow": True})
        query.awaitTermination()
        snapshots.mark_committed(spark, begun)


def event_log_stream(spark: SparkSession, folder: str, start: str = START_EARLIEST, max_files_per_trigger: int | None = None,
                     kafka_options: dict | None = None, pattern: str | None = None) -> DataFrame:
    """The keyed log as a stream of raw records with their positions.

    With ``kafka_options`` the records come from a topic and ``start`` is
    passed on as ``startingOffsets``. A stream of files always brings all of
    them; ``skip_present_files`` makes a query begin at the end.
    """
    if start not in (START_EARLIEST, START_LATEST):
        raise ValueError(f"start must be {START_EARLIEST!r} or {START_LATEST!r}")
    if kafka_options is not None:
        return read_event_log_stream(spark, folder, "kafka", {**kafka_options, "startingOffsets": start})
    return table_stream(spark, folder, "event_log", max_files_per_trigger, pattern)
