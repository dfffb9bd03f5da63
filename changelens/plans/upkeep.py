"""Upkeep of captured and stored data: missed feed messages, log records that stop a consumer, and users to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens import schema
from changelens.functions.time import utc_iso_text
from changelens.operators import views
from changelens.operators.fallback import event_time_fallback, greatest_before
from changelens.plans import log
from changelens.plans.common import REPORT_CLOCK
from changelens.plans.log import DECODE_EVENTS_SQL, SCREEN_EVENT_LOG_SQL, with_faults
from changelens.plans.statistics import views_sql
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sources.keyed_log import read_event_log, with_json_object
from changelens.sources.sse import FEED_TABLES, received_positions
from changelens.sources.tables import read_table


def feed_gaps(positions: DataFrame) -> DataFrame:
    """Runs of offsets missing between received ones, per feed, topic and partition.

    A feed has few partitions, so the offset before each received one is looked
    up block by block; no task holds a partition whole.
    """
    received = positions.groupBy(F.struct("feed", "topic", "partition").alias("log"), "offset").agg(F.min("received_at").alias("received_at"))
    located = received.withColumn("position", F.struct("offset", "received_at"))
    before = greatest_before(located, "position", "log", "offset", "before")
    return before.where(F.col("offset") - F.col("before.offset") > 1).select(
        "log.*",
        (F.col("before.offset") + 1).alias("first_offset"),
        (F.col("offset") - 1).alias("last_offset"),
        (F.col("offset") - F.col("before.offset") - 1).alias("missing"),
        F.col("before.received_at").alias("before_gap"),
        F.col("received_at").alias("after_gap"),
    )


def find_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that the captures missed, as ranges of offsets to request again, with the times around each."""
    create, change = (received_positions(read_table(spark, tables_dir, table), feed) for feed, table in FEED_TABLES.items())
    return feed_gaps(create.unionByName(change))


def _with_fields_set(value: Column, fields: dict[str, Column]) -> Column:
    """JSON text of the parsed object ``value`` with every non-null one of ``fields`` set, all others kept."""
    given = F.filter(F.array(*[F.struct(F.lit(name).alias("key"), new.cast("variant").alias("value")) for name, new in fields.items()]), lambda f: f["value"].isNotNull())
    kept = F.map_filter(F.try_variant_get(value, "$", "map<string,variant>"), lambda name, _: ~F.array_contains(F.transform(given, lambda f: f["key"]), name))
    return F.to_json(F.map_concat(kept, F.map_from_entries(given)))


def repair_log(records: DataFrame, out_dir: str) -> DataFrame:
    """Repair the records that would stop a consumer; returns every record's outcome and its fields afterwards.

    A missing event type becomes the record key, a missing user type ``user``,
    a missing revert flag false, and an unusable time the greatest one seen
    earlier in the log partition. A record is lost if its value doesn't decode
    or if there is nothing to put in.

    ``event_log.parquet`` below ``out_dir`` is then a log that any job here
    can read: clean records with their bytes, repaired ones with all their
    sound fields. ``lost`` holds the other records unchanged, with their faults.
    """
    columns = records.columns
    fields = F.struct("event_type", "user_type", "is_revert", "ts").alias("event")
    screened = snapshots.write_and_read(with_faults(records).select("record.*", fields, "faults"), f"{out_dir}/screened", ("faults",))
    clean, faulty = screened.where("faults = 'none'"), screened.where("faults != 'none'")

    # Only positions and times go through the windows; repeated records share one time.
    times = event_time_fallback(screened.select("log_partition", "log_offset", "event.ts")).where("used_fallback")
    times = times.groupBy("log_partition", "log_offset").agg(F.min("event_time").alias("stream_time"))
    timed = faulty.join(times, ["log_partition", "log_offset"], "left")

    mended = {
        "event_type": F.col("record_key").cast("string"),
        "user_type": F.lit("user"),
        "is_revert": F.lit(False),
        "ts": F.col("stream_time"),
    }
    after = timed.withColumn("event", F.struct(*[F.coalesce(f"event.{name}", new).alias(name) for name, new in mended.items()]))
    lost = (F.col("faults") == "value") | F.col("event.event_type").isNull() | F.col("event.ts").isNull()
    outcomes = after.withColumn("outcome", F.when(lost, "lost").otherwise("repaired"))
    outcomes = snapshots.write_and_read(outcomes.select(*columns, "event", "faults", "outcome"), f"{out_dir}/outcomes", ("outcome",))

    repaired = with_json_object(outcomes.where("outcome = 'repaired'").withColumn("_text", F.col("value").cast("string")), "_text", "_object")
    lacks = lambda fault: F.array_contains(F.split("faults", ","), fault)
    new = {name: F.when(lacks(name), F.col(f"event.{name}")) for name in ("event_type", "user_type", "is_revert")}
    new["timestamp"] = F.when(lacks("timestamp"), utc_iso_text(F.col("event.ts")))
    repaired = repaired.withColumn("value", F.encode(_with_fields_set(F.col("_object"), new), "UTF-8"))
    snapshots.write_and_read(clean.select(*columns).unionByName(repaired.select(*columns)), f"{out_dir}/event_log.parquet")
    snapshots.write_and_read(outcomes.where("outcome = 'lost'").select(*columns, "faults"), f"{out_dir}/lost")

    every = clean.select(*columns, "event", F.lit("clean").alias("outcome")).unionByName(outcomes.drop("faults"))
    shown = [F.when(F.col("outcome") != "lost", F.col(f"event.{name}")).alias(name) for name in mended]
    return every.select("log_partition", "log_offset", "outcome", *shown)


def repair_event_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the event log, so that a consumer can run over all of it and as few events as possible are lost."""
    return repair_log(read_event_log(spark, tables_dir), out_dir or run_dir(spark, "repair_event_log"))


def forget_user(spark: SparkSession, tables_dir: str, username: str = "NightlyLinkBot") -> DataFrame:
    """Store the log's events and statistics, then remove one user's name from both; returns the statistics afterwards.

    The user's events stay and keep counting. Only the dates on which the user
    was active are written again, and only the lists of users are computed
    again. Everything lies in a folder of this run, from which each file that
    still names the user is removed.
    """
    out = run_dir(spark, "forget_user")
    table = f"{out}/events"
    counted = log.publish_views(log.log_views(log.land_events(read_event_log(spark, tables_dir), table, f"{out}/rejects")), f"{out}/views")

    *fields, date = log.LANDED_EVENTS.fields
    stored = spark.read.schema(T.StructType([*fields, T.StructField("landing_run", T.StringType()), date])).parquet(table)
    # One row per calendar date at most.
    dates = F.broadcast(stored.where(F.col("username") == username).select(F.col("event_date").alias("active")).distinct())
    touched = stored.join(dates, F.col("event_date").eqNullSafe(F.col("active")), "left_semi")
    # Written aside first, as a table can't be read while its dates are replaced.
    cleared = snapshots.write_and_read(touched.withColumn("username", F.when(F.col("username") != username, F.col("username"))), f"{out}/cleared")
    replacing = cleared.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replacing.partitionBy("event_date").parquet(table)

    events = spark.read.schema(log.LANDED_EVENTS).parquet(table)
    leaders = views.compute_views(views.number_in_order(events, *log.ARRIVAL), schema.VIEW_SCOPES, ["top_users"], as_of=REPORT_CLOCK)
    kept = snapshots.read_snapshot(spark, counted).where("metric != 'top_users'")
    path = log.publish_views(kept.unionByName(leaders), f"{out}/views")
    for folder in [counted, f"{out}/cleared", *(f"{run}/staged" for run in snapshots.child_folders(spark, f"{table}_runs"))]:
        snapshots.remove_own_snapshot(spark, folder)
    return snapshots.read_snapshot(spark, path)


# --- the same answers in DuckDB SQL ---------------------------------------------

FORGET_USER_SQL = views_sql(f"""
(SELECT * REPLACE (nullif(username, 'NightlyLinkBot') AS username), row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS arrival_seq
 FROM ({DECODE_EVENTS_SQL}))
""")

FIND_FEED_GAPS_SQL = r"""
WITH frames AS (SELECT 'create' AS feed, * FROM create_frames UNION ALL SELECT 'change', * FROM change_frames),
ids AS (
  SELECT feed, received_at, list_extract(list_filter(string_split(frame, chr(10)), lambda l: split_part(l, ':', 1) = 'id'), -1) AS line FROM frames),
positions AS (
  SELECT feed, received_at, unnest(CAST(CASE WHEN json_valid(id) AND json_type(id) = 'ARRAY' THEN id END AS JSON[])) AS p
  FROM (SELECT *, regexp_replace(substr(line, 4), '^ ', '') AS id FROM ids)),
received AS (
  SELECT feed, p->>'$.topic' AS topic, CAST(p->'$.partition' AS BIGINT) AS partition, CAST(p->'$.offset' AS BIGINT) AS "offset", min(received_at) AS received_at
  FROM positions
  WHERE json_type(p, '$.topic') = 'VARCHAR' AND json_type(p, '$.partition') IN ('BIGINT', 'UBIGINT') AND json_type(p, '$.offset') = 'UBIGINT'
  GROUP BY ALL)
SELECT feed, topic, partition, before + 1 AS first_offset, "offset" - 1 AS last_offset, "offset" - before - 1 AS missing, before_gap, received_at AS after_gap
FROM (SELECT *, lag("offset") OVER w AS before, lag(received_at) OVER w AS before_gap FROM received
      WINDOW w AS (PARTITION BY feed, topic, partition ORDER BY "offset"))
WHERE "offset" - before > 1
"""

REPAIR_EVENT_LOG_SQL = f"""
WITH events AS (SELECT DISTINCT * FROM ({DECODE_EVENTS_SQL})),
timed AS (
  SELECT l.log_partition, l.log_offset, e.log_offset IS NOT NULL AS decodes, coalesce(e.event_type, decode(l.record_key)) AS event_type,
    coalesce(e.user_type, 'user') AS user_type, coalesce(e.is_revert, false) AS is_revert,
    coalesce(e.ts, max(e.ts) OVER (PARTITION BY l.log_partition ORDER BY l.log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS ts
  FROM event_log l LEFT JOIN events e USING (log_partition, log_offset)),
faulty AS (SELECT DISTINCT log_partition, log_offset, true AS faulty FROM ({SCREEN_EVENT_LOG_SQL})),
judged AS (
  SELECT *, CASE WHEN faulty IS NULL THEN 'clean' WHEN decodes AND event_type IS NOT NULL AND ts IS NOT NULL THEN 'repaired' ELSE 'lost' END AS outcome
  FROM timed LEFT JOIN faulty USING (log_partition, log_offset))
SELECT log_partition, log_offset, outcome, CASE WHEN outcome <> 'lost' THEN event_type END AS event_type,
  CASE WHEN outcome <> 'lost' THEN user_type END AS user_type, CASE WHEN outcome <> 'lost' THEN is_revert END AS is_revert,
  CASE WHEN outcome <> 'lost' THEN ts END AS ts
FROM judged
"""
