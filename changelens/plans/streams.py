"""Streaming jobs over the tables, each run until the available input is processed.

Every job keeps its state and read position in a checkpoint below the
session's ``spark.checkpoint.dir`` (or a folder passed in), publishes what
it maintains after each micro-batch, and returns the published result as a
batch DataFrame once the stream has caught up. Started again with the same
folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changelens import schema
from changelens.functions.time import utc_date
from changelens.operators import views
from changelens.plans.common import SQL_HORIZONS
from changelens.plans.ingest import INGEST_FEEDS_SQL
from changelens.plans.log import DECODE_EVENTS_SQL, LANDED_EVENTS, arrival_order
from changelens.plans.statistics import ALL_COUNT_VIEWS_SQL, views_sql
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sources.keyed_log import decode_values, read_event_log
from changelens.sources.tables import read_table
from changelens.streaming import normalize as SN
from changelens.streaming import sources as SS
from changelens.streaming import views as SV
from changelens.streaming.event_time import repaired_times, start_time_repair

DIMENSIONS = ["lang", "user-type"]
FAMILIES = [*DIMENSIONS, "time"]


def source_event_stream(spark: SparkSession, tables_dir: str, start: str = SS.START_EARLIEST,
                        out_dir: str | None = None) -> DataFrame:
    """The keyed log read as a stream and copied unchanged to a file table.

    With ``start='latest'``, only records appended after the first run into
    ``out_dir`` are copied.
    """
    out = out_dir or run_dir(spark, "source_event_stream")

    def copy(records: DataFrame, trigger: dict) -> StreamingQuery:
        writer = records.writeStream.format("parquet").option("path", f"{out}/records")
        return writer.option("checkpointLocation", f"{out}/checkpoint").trigger(**trigger).start()

    stream = SS.event_log_stream(spark, tables_dir, start)
    if start == SS.START_LATEST:
        SS.skip_present_files(copy, stream, f"{out}/checkpoint")
    SV.run_to_end(copy(stream, {"availableNow": True}))
    return spark.read.schema(schema.EVENT_LOG).parquet(f"{out}/records")


def stream_normalize(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both frame feeds normalized continuously into the keyed log, rejects set aside."""
    out = out_dir or run_dir(spark, "stream_normalize")
    payloads = SN.feed_payload_stream(spark, tables_dir)
    query = SN.start_normalize_stream(payloads, read_table(spark, tables_dir, "languages"), f"{out}/log", f"{out}/checkpoint")
    SV.run_to_end(query)
    return SN.normalized_events(spark, f"{out}/log")


def _event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.table_stream(spark, tables_dir, "wiki_events")


def _run_views(spark: SparkSession, events: DataFrame, families, metrics, job: str, out_dir: str | None,
               clock=None, order_col="arrival_seq") -> DataFrame:
    out = out_dir or run_dir(spark, job)
    query = SV.start_view_stream(
        events, families, f"{out}/views", f"{out}/checkpoint", metrics, clock, order_col=order_col
    )
    SV.run_to_end(query)
    return SV.latest_views(spark, f"{out}/views")


def stream_running_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edit, new-page and revert counts per language and author kind, kept as events stream in."""
    rows = _run_views(spark, _event_stream(spark, tables_dir), DIMENSIONS, schema.COUNT_METRICS,
                      "stream_running_counts", out_dir)
    return SV.count_rows(rows)


def stream_late_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The running language and author-kind counts, which take events of any lateness.

    The stream has no watermark, so no event is dropped for arriving late or
    out of order, and the result depends neither on arrival order nor on
    micro-batch boundaries.
    """
    rows = _run_views(spark, _event_stream(spark, tables_dir), DIMENSIONS, schema.COUNT_METRICS,
                      "stream_late_events", out_dir)
    return SV.count_rows(rows)


def stream_running_top_k(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Most active users and pages per language and author kind, kept as events stream in."""
    return _run_views(spark, _event_stream(spark, tables_dir), DIMENSIONS, schema.TOP_METRICS,
                      "stream_running_top_k", out_dir)


def stream_admission_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Horizon counts where an event counts for good if it was recent when it arrived.

    Each row's clock is its ingest time, and admitted events never expire.
    """
    rows = _run_views(spark, _event_stream(spark, tables_dir), ["time"], schema.COUNT_METRICS,
                      "stream_admission_counts", out_dir, clock=F.col("ingest_ts"))
    return SV.count_rows(rows).select(F.col("scope").alias("horizon"), "metric", "group_key", "event_count")


def decoded_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """The keyed log stream decoded into canonical events; undecodable records dropped."""
    return _decoded(SS.event_log_stream(spark, folder, max_files_per_trigger=max_files_per_trigger, pattern=pattern))


def _decoded(records: DataFrame) -> DataFrame:
    return decode_values(records).where(F.col("_reason").isNull()).drop("_reason")


def all_views_stream(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None,
                     pattern: str | None = None) -> DataFrame:
    """Run the thirty-view stream over the log files in ``folder`` until caught up.

    Horizons admit a record when its event time is within the period of its
    log time; bot flags follow arrival order. Run it again with the same
    ``out_dir`` to resume from its checkpoint, for instance after a stop or
    once more log files have landed in ``folder``.
    """
    events = decoded_log_stream(spark, folder, max_files_per_trigger, pattern)
    return _run_views(spark, events, FAMILIES, schema.METRICS, "stream_all_views", out_dir,
                      clock=F.col("log_time"), order_col=arrival_order())


def keep_views(records: DataFrame, out_dir: str, trigger: dict) -> StreamingQuery:
    """Start the thirty-view stream over log records; it publishes a snapshot after every micro-batch until it is stopped."""
    return SV.start_view_stream(_decoded(records), FAMILIES, f"{out_dir}/views", f"{out_dir}/checkpoint", schema.METRICS,
                                F.col("log_time"), order_col=arrival_order(), trigger=trigger)


def follow_log(spark: SparkSession, folder: str, out_dir: str, interval: str = "10 seconds", pattern: str | None = None) -> StreamingQuery:
    """Subscribe to the log files in ``folder`` from their end and keep all thirty views of what is appended.

    Looks for new files every ``interval`` and runs until the returned query is
    stopped. ``latest_views(spark, f"{out_dir}/views")`` reads the newest
    snapshot at any time. Started again with the same ``out_dir``, it goes on
    where it stopped, including what was appended in between.
    """
    records = SS.event_log_stream(spark, folder, pattern=pattern)
    SS.skip_present_files(lambda new, trigger: keep_views(new, out_dir, trigger), records, f"{out_dir}/checkpoint")
    return keep_views(records, out_dir, {"processingTime": interval})


def ask_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The views of a stream started by ``keep_views`` or ``follow_log``, with every name in the leaderboards.

    Answers from the state that the stream has committed last, whether it is
    running or stopped; neither the log nor the published snapshots are read.
    The answer is written below ``out_dir``, so later micro-batches don't change it.
    """
    rows = views.unpivot_tallies(SV.stored_tallies(spark, f"{out_dir}/checkpoint", schema.TIME_SCOPES), schema.TIME_SCOPES)
    stored = snapshots.write_and_read(views.in_rank_order(rows), f"{out_dir}/answers/{uuid.uuid4().hex}")
    return views.rank_all_names(stored)


def event_times_stream(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """An event time for every record of the log files in ``folder``, streamed until caught up.

    A record without a time of its own gets the greatest one seen earlier in
    its log partition. The files must bring each partition in offset order. Run
    it again with the same ``out_dir`` once more files have landed; what was
    emitted never changes.
    """
    records = SS.event_log_stream(spark, folder, max_files_per_trigger=max_files_per_trigger, pattern=pattern)
    SV.run_to_end(start_time_repair(records, out_dir, f"{out_dir}/checkpoint"))
    return repaired_times(spark, out_dir)


def stream_landed_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The keyed log landed continuously into a table partitioned by UTC event date.

    Two appends share the subscription's input: decoded events go to the
    date-partitioned table, undecodable records to a rejects table. Each is
    a file sink with its own checkpoint, so every record lands exactly once
    across restarts, and readers of the table root see committed files only.
    """
    out = out_dir or run_dir(spark, "stream_landed_events")
    decoded = decode_values(SS.event_log_stream(spark, tables_dir, SS.START_EARLIEST))
    events = decoded.where(F.col("_reason").isNull()).drop("_reason").withColumn("event_date", utc_date(F.col("ts")))
    rejects = decoded.where(F.col("_reason").isNotNull()).select(
        "log_partition", "log_offset", F.col("_reason").alias("reason")
    )
    queries = [
        events.writeStream.format("parquet").partitionBy("event_date").option("path", f"{out}/events")
        .option("checkpointLocation", f"{out}/checkpoint-events").trigger(availableNow=True).start(),
        rejects.writeStream.format("parquet").option("path", f"{out}/rejects")
        .option("checkpointLocation", f"{out}/checkpoint-rejects").trigger(availableNow=True).start(),
    ]
    for query in queries:
        SV.run_to_end(query)
    return spark.read.schema(LANDED_EVENTS).parquet(f"{out}/events")


def stream_all_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One subscription to the keyed log keeping all thirty views as a queryable snapshot."""
    return all_views_stream(spark, tables_dir, out_dir or run_dir(spark, "stream_all_views"))


# --- the same answers in DuckDB SQL: the streams' final results, stated as batch queries ---


SOURCE_EVENT_STREAM_SQL = "SELECT * FROM event_log"

STREAM_NORMALIZE_SQL = INGEST_FEEDS_SQL

STREAM_RUNNING_COUNTS_SQL = f"SELECT * FROM ({ALL_COUNT_VIEWS_SQL}) WHERE scope IN ('lang', 'user-type')"

# Arrival order does not change the counts, so late events give the same answer.
STREAM_LATE_EVENTS_SQL = STREAM_RUNNING_COUNTS_SQL

STREAM_RUNNING_TOP_K_SQL = (
    f"SELECT * FROM ({views_sql('wiki_events')}) WHERE scope IN ('lang', 'user-type') AND metric LIKE 'top_%'"
)

STREAM_ADMISSION_COUNTS_SQL = f"""
SELECT h.horizon, m.metric, e.record_key AS group_key, count(*) AS event_count
FROM wiki_events e JOIN {SQL_HORIZONS} ON e.ts >= e.ingest_ts - to_seconds(h.seconds)
JOIN (VALUES ('edits'), ('news'), ('reverts')) AS m(metric)
  ON (m.metric = 'edits' AND e.event_type = 'edit') OR (m.metric = 'news' AND e.event_type = 'new')
  OR (m.metric = 'reverts' AND coalesce(e.is_revert, false))
WHERE e.record_key IS NOT NULL
GROUP BY h.horizon, m.metric, e.record_key
"""

_LOG_EVENTS_SQL = f"""
(SELECT *, row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS arrival_seq
 FROM ({DECODE_EVENTS_SQL}))
"""

STREAM_ALL_VIEWS_SQL = views_sql(_LOG_EVENTS_SQL, clock="e.log_time")

STREAM_LANDED_EVENTS_SQL = f"SELECT *, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM ({DECODE_EVENTS_SQL})"


def stream_restart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All thirty views of a stream that was stopped halfway through the log and then started again.

    The log lands in two installments, split near the median of its times. The
    stream takes the first and stops, and a second start takes the rest. The
    result equals that of one uninterrupted run.
    """
    out = out_dir or run_dir(spark, "stream_restart")
    log_dir = f"{out}/log"
    records = read_event_log(spark, tables_dir)
    cuts = records.select(F.unix_micros("log_time").alias("t")).approxQuantile("t", [0.5], 0.01)
    early = F.unix_micros("log_time") < F.lit(int(cuts[0]) if cuts else 0)
    records.where(early).write.parquet(log_dir)
    all_views_stream(spark, log_dir, f"{out}/stream", pattern="part-*.parquet")
    records.where(~early).write.mode("append").parquet(log_dir)
    return all_views_stream(spark, log_dir, f"{out}/stream", pattern="part-*.parquet")


STREAM_RESTART_SQL = STREAM_ALL_VIEWS_SQL
