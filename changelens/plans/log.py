"""Jobs over the keyed event log: decoding, loading, landing and view snapshots.

Jobs that write take an output folder; when none is given they use a fresh
folder below the session's ``spark.checkpoint.dir``, which is shared by every
executor, so a lost executor never loses a committed result. Each job writes
its classified input once and reads it back, which cuts the lineage and
means nothing downstream re-parses the raw values.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens import schema
from changelens.functions.time import Clock, clock_column, epoch_millis, utc_date
from changelens.operators import filters, views
from changelens.plans.common import REPORT_CLOCK
from changelens.plans.statistics import views_sql
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sinks.keyed_log import encode_events, write_keyed_records
from changelens.sources import keyed_log as K
from changelens.sources.tables import read_events, read_table

DECODED_COLUMNS = ("log_partition", "log_offset", "log_time") + K.DECODED_FIELDS
LINE_COLUMNS = ("line_no",) + K.DECODED_FIELDS

DECODED_EVENTS = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        *schema.WIRE_EVENT.fields,
        T.StructField("ts", T.TimestampType()),
    ]
)
LANDED_EVENTS = T.StructType([*DECODED_EVENTS.fields, T.StructField("event_date", T.DateType())])


ARRIVAL = ("log_time", "log_partition", "log_offset")


def arrival_order():
    """Arrival order of log records: log time, then partition, then offset."""
    return F.struct(*ARRIVAL)


def _status(reason_col: str = "_reason"):
    return F.when(F.col(reason_col).isNull(), F.lit("decoded")).otherwise(F.lit("rejected"))


def decode_log(records: DataFrame, out_dir: str) -> DataFrame:
    """Decode log records once into ``<out>/decoded``, rejects included; returns decoded events.

    The rejects are the ``status=rejected`` part, with position and reason.
    """
    decoded = K.decode_values(records)
    staged = decoded.select(
        *[c for c in DECODED_COLUMNS], F.col("_reason").alias("reason"), _status().alias("status")
    )
    stored = snapshots.write_and_read(staged, f"{out_dir}/decoded", ("status",))
    return stored.where(F.col("status") == "decoded").select(*DECODED_COLUMNS)


def decode_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed log records decoded into canonical events; undecodable ones set aside."""
    out = out_dir or run_dir(spark, "decode_events")
    return decode_log(K.read_event_log(spark, tables_dir), out)


def with_faults(records: DataFrame) -> DataFrame:
    """Each record whole as ``record``, with its decoded fields and ``faults``: those that would stop a consumer, or ``none``."""
    decoded = K.decode_values(records.select(F.struct(*records.columns).alias("record"), "record_key", "value"))
    required = {"timestamp": "ts", "event_type": "event_type", "user_type": "user_type", "is_revert": "is_revert"}
    lacking = F.concat_ws(",", *[F.when(F.col(column).isNull(), fault) for fault, column in required.items()])
    return decoded.withColumn("faults", F.when(F.col("_reason").isNotNull(), "value").when(lacking == "", "none").otherwise(lacking))


def screen_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log records that would stop a consumer, with one row per fault.

    Such a record has no value that decodes (fault ``value``), or lacks a
    usable ``timestamp``, ``event_type``, ``user_type`` or ``is_revert``.

    All records are written, unchanged, to ``screened`` below ``out_dir`` in
    one folder per set of faults: ``faults=none`` is a log that can be
    consumed, the others hold what is to be repaired.
    """
    out = out_dir or run_dir(spark, "screen_event_log")
    found = with_faults(K.read_event_log(spark, tables_dir))
    screened = snapshots.write_and_read(found.select("record.*", "faults"), f"{out}/screened", ("faults",))
    return screened.where("faults != 'none'").select("log_partition", "log_offset", F.explode(F.split("faults", ",")).alias("fault"))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded record's event time as an instant and as epoch milliseconds."""
    events, _ = K.decode_events(K.read_event_log(spark, tables_dir))
    return events.select("log_partition", "log_offset", "ts", epoch_millis(F.col("ts")).alias("epoch_ms"))


def source_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader lines split at the first pipe into record key and value text."""
    lines = K.split_keyed_lines(read_table(spark, tables_dir, "keyed_lines"))
    return lines.where(F.col("_has_pipe")).select("line_no", "record_key", "value")


def load_keyed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load key|JSON lines: publish accepted ones as keyed records, decode them, reject the rest.

    Lines are classified once into ``<out>/lines`` (accepted lines with their
    decoded event, rejected ones with line number and reason); accepted lines
    are then published to ``<out>/log`` with the value text unchanged.
    """
    out = out_dir or run_dir(spark, "load_keyed_lines")
    lines = K.split_keyed_lines(read_table(spark, tables_dir, "keyed_lines")).drop("line")
    decoded = K.decode_values(lines.withColumn("_text", F.col("value")), value_col="_text", key_col=None)
    reason = F.when(~F.col("_has_pipe"), F.lit(K.REASON_NO_PIPE)).otherwise(F.col("_reason"))
    staged = decoded.select(
        "line_no", "record_key", "value", *schema.CANONICAL_FIELDS, "ts", reason.alias("reason")
    ).withColumn("status", _status("reason"))
    stored = snapshots.write_and_read(staged, f"{out}/lines", ("status",))
    accepted = stored.where(F.col("status") == "decoded")
    records = accepted.select(
        "line_no",
        F.encode(F.col("record_key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )
    write_keyed_records(records, snapshots.unused_path(spark, f"{out}/log"), order_by=("line_no",))
    return accepted.select(*LINE_COLUMNS)


def sink_keyed_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Canonical events encoded as keyed records, written to the log in arrival order."""
    out = out_dir or run_dir(spark, "sink_keyed_json")
    records = encode_events(read_events(spark, tables_dir), keep=("arrival_seq",), from_instant="ts")
    path = snapshots.unused_path(spark, f"{out}/log")
    write_keyed_records(records, path, order_by=("arrival_seq",))
    return spark.read.schema(records.schema).parquet(path).select("arrival_seq", "key", "value")


def _landing_runs(spark: SparkSession, runs_dir: str) -> tuple[list[str], list[str]]:
    """(committed, unfinished) landing run folders; unfinished ones have complete staging only."""
    committed = snapshots.committed_folders(spark, runs_dir)
    fs_paths = snapshots.child_folders(spark, runs_dir)
    unfinished = [
        path for path in fs_paths
        if path not in committed and snapshots.path_exists(spark, f"{path}/staged/_SUCCESS")
    ]
    return committed, unfinished


def positions_near(ledger: DataFrame, within: DataFrame) -> DataFrame:
    """The rows of ``ledger`` inside the offset range that ``within`` has in each log partition.

    The ranges, one row per log partition, become a predicate, which lets
    Parquet skip row groups outside them where the ledger is stored in order.
    """
    ranges = within.groupBy("log_partition").agg(F.min("log_offset").alias("lo"), F.max("log_offset").alias("hi")).collect()
    inside = F.lit(False)
    for row in ranges:
        inside = inside | ((F.col("log_partition") == row["log_partition"]) & F.col("log_offset").between(row["lo"], row["hi"]))
    return ledger.where(inside).select("log_partition", "log_offset")


# Landed positions as ranges of offsets, cut where a block of this many ends.
RANGES = "log_partition int, block long, first long, last long"
BLOCK_OFFSETS = 1 << 16


def offset_ranges(spans: DataFrame) -> DataFrame:
    """Overlapping and adjoining spans of offsets joined to as few ranges as possible, block by block.

    ``spans`` has the columns of ``RANGES``. A log without gaps gives one row
    per block, however it was cut, and no task sees more than a block at once.
    """
    order = Window.partitionBy("log_partition", "block").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = spans.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("log_partition", "block", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def _block_of(offset: str):
    return F.floor(F.col(offset) / BLOCK_OFFSETS)


def land_events(records: DataFrame, table_dir: str, rejects_dir: str) -> DataFrame:
    """Append newly decoded events to a table partitioned by event date; returns the table.

    Each run stages the records it takes, appends the decoded ones to the
    table and the rest to the rejects (both tagged with the run's id), then
    records the log positions it took and commits. A new run takes exactly
    the positions that no committed run has, so slices of the log may be
    landed in any order and may overlap. All positions landed so far are kept
    as ranges of offsets with the newest run, so they stay few and only that
    run's are read. One run at a time may land into a table. A run that died after staging
    may have appended some of its rows; those are found by its run id, which
    Parquet statistics locate without reading other files, and are not
    landed again. Nothing ever scans the whole table.

    Rows are rebalanced by date before the write, so each date is written by
    a few tasks (AQE splits a hot date into several) instead of every task
    writing a file per date.
    """
    spark = records.sparkSession
    runs_dir = f"{table_dir}_runs"
    run_id = uuid.uuid4().hex
    run = f"{runs_dir}/{int(time.time() * 1000):015d}-{run_id}"
    decoded = K.decode_values(records)

    committed, unfinished = _landing_runs(spark, runs_dir)
    ledger = spark.createDataFrame([], RANGES)
    if committed:
        ledger = spark.read.schema(RANGES).parquet(f"{committed[-1]}/ranges")
        landed = ledger.toDF("_partition", "_block", "_first", "_last")
        same_block = (F.col("log_partition") == F.col("_partition")) & (_block_of("log_offset") == F.col("_block"))
        decoded = decoded.join(landed, same_block & F.col("log_offset").between(F.col("_first"), F.col("_last")), "left_anti")
    if unfinished:
        ids = [path.rsplit("-", 1)[-1] for path in unfinished]
        maybe = []
        if snapshots.path_exists(spark, table_dir):
            maybe.append(spark.read.parquet(table_dir).where(F.col("landing_run").isin(*ids)))
        if snapshots.path_exists(spark, rejects_dir):
            maybe.append(spark.read.parquet(rejects_dir).where(F.col("landing_run").isin(*ids)))
        for landed in maybe:
            decoded = decoded.join(landed.select("log_partition", "log_offset"), ["log_partition", "log_offset"], "left_anti")

    decoded = decoded.select(*DECODED_COLUMNS, "_reason")
    decoded.write.parquet(f"{run}/staged")
    staged = spark.read.schema(decoded.schema).parquet(f"{run}/staged").withColumn("landing_run", F.lit(run_id))
    (
        staged.where(F.col("_reason").isNull())
        .select(*DECODED_COLUMNS, "landing_run", utc_date(F.col("ts")).alias("event_date"))
        .hint("rebalance", "event_date")
        .write.mode("append")
        .partitionBy("event_date")
        .parquet(table_dir)
    )
    staged.where(F.col("_reason").isNotNull()).select(
        "log_partition", "log_offset", F.col("_reason").alias("reason"), "landing_run"
    ).write.mode("append").parquet(rejects_dir)
    taken = staged.select("log_partition", _block_of("log_offset").alias("block"), F.col("log_offset").alias("first"), F.col("log_offset").alias("last"))
    offset_ranges(taken.unionByName(ledger)).write.parquet(f"{run}/ranges")
    snapshots.mark_committed(spark, run)
    return spark.read.schema(LANDED_EVENTS).parquet(table_dir)


def land_events_by_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded log events in a table partitioned by UTC event date."""
    out = out_dir or run_dir(spark, "land_events_by_date")
    return land_events(K.read_event_log(spark, tables_dir), f"{out}/events", f"{out}/rejects")


def log_views(events: DataFrame, as_of: Clock = REPORT_CLOCK, scopes=schema.VIEW_SCOPES) -> DataFrame:
    """All views over decoded log events, bot flags following arrival order."""
    return views.compute_views(views.number_in_order(events, *ARRIVAL), list(scopes), as_of=as_of)


def publish_views(rows: DataFrame, root: str, snapshot_id: int | None = None) -> str:
    """Write view rows as a new complete snapshot below ``root``; returns its path."""
    return snapshots.write_snapshot(rows, root, snapshot_id if snapshot_id is not None else int(time.time() * 1000))


def maintain_views(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Decode the log, compute all thirty views and publish them as one snapshot."""
    out = out_dir or run_dir(spark, "maintain_views")
    events = decode_log(K.read_event_log(spark, tables_dir), f"{out}/work")
    path = publish_views(log_views(events, as_of), f"{out}/views")
    return snapshots.read_snapshot(spark, path)


def scan_materialized_view(spark: SparkSession, tables_dir: str, metric: str = "top_users", scope: str = "lang",
                           out_dir: str | None = None) -> DataFrame:
    """One view of the newest complete snapshot, found by metric and scope.

    The views are computed first only where ``out_dir`` has no snapshot yet.
    """
    snapshots.check_view_name(metric, scope)
    out = out_dir or run_dir(spark, "scan_materialized_view")
    if snapshots.latest_snapshot(spark, f"{out}/views") is None:
        maintain_views(spark, tables_dir, out_dir=out)
    return snapshots.scan_view(spark, f"{out}/views", metric, scope)


def drop_replayed_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events that the log delivered several times, once each, with their number of deliveries.

    The clean events are also written as a table ``wiki_events`` below
    ``out_dir``, which any job over events can then read in place of the first.
    """
    out = out_dir or run_dir(spark, "drop_replayed_events")
    kept = snapshots.write_and_read(filters.drop_replays(read_events(spark, tables_dir)), f"{out}/deliveries")
    snapshots.write_and_read(kept.drop("deliveries"), f"{out}/wiki_events.parquet")
    return kept


DROP_REPLAYED_EVENTS_SQL = """
SELECT *, count(*) OVER (PARTITION BY record_key, event_id, event_type, title, username, user_type, language, is_revert, ts) AS deliveries
FROM wiki_events
QUALIFY row_number() OVER (
  PARTITION BY record_key, event_id, event_type, title, username, user_type, language, is_revert, ts ORDER BY arrival_seq) = 1
"""


# --- incremental views ----------------------------------------------------------

DIMENSION_FAMILIES = ("lang", "user-type")


def dimension_tallies(events: DataFrame) -> DataFrame:
    """Full per-name tallies of the lang and user-type views (never trimmed)."""
    return views.tally_views(events, DIMENSION_FAMILIES, order_col=arrival_order())


class ViewStore:
    """Stored tallies of the lang and user-type views plus the log positions merged into them.

    Each merge writes one generation folder holding the increment it merged
    (its rows carry their log positions, stored sorted) and the merged
    tallies, then a commit marker. Readers and the positions ledger only see
    committed generations, so a merge that fails half-way is simply redone:
    nothing is counted twice and nothing is lost.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _generations(self) -> list[str]:
        return snapshots.committed_folders(self.spark, f"{self.root}/generations")

    def latest(self) -> DataFrame | None:
        generations = self._generations()
        return None if not generations else self.spark.read.parquet(f"{generations[-1]}/tallies")

    def merged_positions(self, within: DataFrame | None = None) -> DataFrame | None:
        """Positions merged so far; with ``within``, only those inside its offset range per log partition."""
        generations = self._generations()
        if not generations:
            return None
        ledger = self.spark.read.parquet(*[f"{g}/increment" for g in generations]).select("log_partition", "log_offset")
        return ledger if within is None else positions_near(ledger, within)

    def merge(self, events: DataFrame) -> DataFrame:
        """Upsert decoded events not merged before; returns the new tallies.

        ``events`` is read twice (its offset ranges, then the rows), so pass
        a stored table such as the output of ``decode_log``.
        """
        generation = f"{self.root}/generations/{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        fresh = events
        seen = self.merged_positions(within=events)
        if seen is not None:
            fresh = fresh.join(seen, ["log_partition", "log_offset"], "left_anti")
        fresh.sortWithinPartitions("log_partition", "log_offset").write.parquet(f"{generation}/increment")
        increment = dimension_tallies(self.spark.read.schema(fresh.schema).parquet(f"{generation}/increment"))
        stored = self.latest()
        tallies = increment if stored is None else views.merge_tallies(stored, increment)
        tallies.write.parquet(f"{generation}/tallies")
        snapshots.mark_committed(self.spark, generation)
        return self.spark.read.schema(tallies.schema).parquet(f"{generation}/tallies")

    def view_rows(self, k: int = schema.TOP_K) -> DataFrame:
        """The stored views, leaderboards ranked from the full tallies."""
        stored = self.latest()
        if stored is None:
            raise FileNotFoundError(f"no stored tallies below {self.root}")
        return views.rank_tallies(stored, (), k)


MERGE_CUT = "2026-03-25T00:00:00Z"


def merge_view_increment(spark: SparkSession, tables_dir: str, cut: Clock = MERGE_CUT, out_dir: str | None = None) -> DataFrame:
    """Build the lang and user-type views from the log before ``cut``, then upsert the rest."""
    out = out_dir or run_dir(spark, "merge_view_increment")
    events = decode_log(K.read_event_log(spark, tables_dir), f"{out}/work")
    store = ViewStore(spark, f"{out}/store")
    boundary = clock_column(cut)
    store.merge(events.where(F.col("log_time") < boundary))
    store.merge(events.where(F.col("log_time") >= boundary))
    return store.view_rows()


# --- the same answers in DuckDB SQL ---------------------------------------------

# ISO-8601 event time text to an instant; hour 24 and other impossible values give null.
_TS_SQL = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[Tt][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?([Zz]|[+-][0-9]{{2}}:[0-9]{{2}})')"
    " AND CAST(substr({t}, 12, 2) AS INTEGER) <= 23 THEN TRY_CAST(upper({t}) AS TIMESTAMPTZ) END"
)


def _decoded_sql(source: str, text: str, keep: str) -> str:
    """Decoded canonical fields of JSON-object values ``text`` from ``source``."""
    return f"""
SELECT {keep},
  CAST(json_extract(doc, '$.event_id') AS BIGINT) AS event_id,
  json_extract_string(doc, '$.event_type') AS event_type,
  json_extract_string(doc, '$.title') AS title,
  json_extract_string(doc, '$.username') AS username,
  json_extract_string(doc, '$.user_type') AS user_type,
  json_extract_string(doc, '$.language') AS language,
  CAST(json_extract(doc, '$.is_revert') AS BOOLEAN) AS is_revert,
  json_extract_string(doc, '$.timestamp') AS timestamp,
  {_TS_SQL.format(t="json_extract_string(doc, '$.timestamp')")} AS ts
FROM (SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS doc FROM {source})
WHERE json_type(doc) = 'OBJECT'
"""


DECODE_EVENTS_SQL = _decoded_sql(
    "(SELECT *, decode(value) AS text FROM event_log)",
    "text",
    "log_partition, log_offset, log_time, decode(record_key) AS record_key",
)

SCREEN_EVENT_LOG_SQL = f"""
SELECT log_partition, log_offset, 'value' AS fault FROM (SELECT *, decode(value) AS text FROM event_log)
WHERE json_type(CASE WHEN json_valid(text) THEN text END) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT log_partition, log_offset, fault FROM (
  SELECT log_partition, log_offset, unnest([
    CASE WHEN ts IS NULL THEN 'timestamp' END, CASE WHEN event_type IS NULL THEN 'event_type' END,
    CASE WHEN user_type IS NULL THEN 'user_type' END, CASE WHEN is_revert IS NULL THEN 'is_revert' END]) AS fault
  FROM ({DECODE_EVENTS_SQL}))
WHERE fault IS NOT NULL
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT log_partition, log_offset, ts, CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS epoch_ms
FROM ({DECODE_EVENTS_SQL})
"""

SOURCE_KEYED_LINES_SQL = """
SELECT line_no, split_part(line, '|', 1) AS record_key, substr(line, strpos(line, '|') + 1) AS value
FROM keyed_lines WHERE strpos(line, '|') > 0
"""

LOAD_KEYED_LINES_SQL = _decoded_sql(f"({SOURCE_KEYED_LINES_SQL})", "value", "line_no, record_key")

LAND_EVENTS_BY_DATE_SQL = f"SELECT *, CAST(timezone('UTC', ts) AS DATE) AS event_date FROM ({DECODE_EVENTS_SQL})"

_LOG_EVENTS_SQL = f"""
(SELECT *, row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS arrival_seq
 FROM ({DECODE_EVENTS_SQL}))
"""


MAINTAIN_VIEWS_SQL = views_sql(_LOG_EVENTS_SQL)

SCAN_MATERIALIZED_VIEW_SQL = f"SELECT * FROM ({MAINTAIN_VIEWS_SQL}) WHERE metric = 'top_users' AND scope = 'lang'"

MERGE_VIEW_INCREMENT_SQL = f"SELECT * FROM ({MAINTAIN_VIEWS_SQL}) WHERE scope IN ('lang', 'user-type')"


def landed_horizon_counts(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK,
                          out_dir: str | None = None) -> DataFrame:
    """Recent edit, new-page and revert counts per horizon, read from the date-partitioned landed table.

    The log is landed by event date first; the trailing-period query then
    only opens the date folders inside the widest period.
    """
    landed = land_events_by_date(spark, tables_dir, out_dir)
    counts = views.count_views(landed, schema.TIME_SCOPES, schema.COUNT_METRICS, as_of)
    return counts.select(F.col("scope").alias("horizon"), "metric", "group_key", "event_count")


LANDED_HORIZON_COUNTS_SQL = f"""
SELECT h.horizon, m.metric, e.record_key AS group_key, count(*) AS event_count
FROM ({DECODE_EVENTS_SQL}) e
JOIN (VALUES ('hour', 3600), ('week', 604800), ('month', 2592000), ('year', 31536000)) AS h(horizon, seconds)
  ON e.ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - to_seconds(h.seconds)
JOIN (VALUES ('edits'), ('news'), ('reverts')) AS m(metric)
  ON (m.metric = 'edits' AND e.event_type = 'edit') OR (m.metric = 'news' AND e.event_type = 'new')
  OR (m.metric = 'reverts' AND coalesce(e.is_revert, false))
WHERE e.record_key IS NOT NULL
GROUP BY h.horizon, m.metric, e.record_key
"""
