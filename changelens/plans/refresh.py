"""Jobs that refresh or rebuild stored statistics: the nightly refresh and the language backfill."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelens import schema
from changelens.functions.language import with_subdomain_language
from changelens.functions.time import Clock, to_utc_datetime
from changelens.operators import views
from changelens.operators.normalize import normalize_payloads
from changelens.plans.ingest import LANGUAGE_BY_SUBDOMAIN_SQL, NORMALIZED_SQL, PAYLOADS_SQL, URL_HOST_SQL
from changelens.plans.log import ARRIVAL, DECODE_EVENTS_SQL
from changelens.plans.statistics import _views_sql, views_sql
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sources.keyed_log import decode_values, read_event_log
from changelens.sources.sse import read_feed_payloads
from changelens.sources.tables import read_table

NIGHTS = ("2026-03-02T00:00:00Z", "2026-04-01T00:00:00Z")
SNAPSHOT_ROWS = T.StructType([T.StructField("snapshot_time", T.TimestampType()), *schema.VIEW_ROWS.fields])
# Tallies in the store; those of the record key have the hour of the event time as their period.
PART_ROWS = T.StructType([
    *(T.StructField(name, T.StringType()) for name in ("family", "group_key", "metric", "name")),
    *(T.StructField(name, T.LongType()) for name in ("period", "n", "last_order")),
    *(T.StructField(name, T.BooleanType()) for name in ("is_count", "is_bot")),
])

_HOUR = 3600


def _order_in_store(run: Column) -> Column:
    """One number for the place of a numbered event among all runs: the run's hour, then the event's part and row.

    That leaves 20 bits for the hour (until 2089), 14 for the part and 29 for the row.
    """
    part, row = F.shiftright("arrival_seq", 33), F.col("arrival_seq").bitwiseAND((1 << 33) - 1)
    return F.shiftleft(F.floor(run / _HOUR), 43) + F.shiftleft(part, 29) + row


class NightlyViews:
    """All thirty views, refreshed from tallies that are kept per hour of the event time.

    A run tallies only the records logged since the last one and adds them to
    the store as one more part. Trailing periods are sums over hours, so old
    events leave them without the log being read again; hours that no later
    clock can reach are dropped whenever the parts are merged. Where several
    runs are due, ``take_in`` reads the log once for the parts of all of them.

    A part counts once it carries the commit marker, and a snapshot once its
    write has completed, so a run that failed is simply run again, and one that
    succeeded changes nothing when repeated.
    """

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 14):
        self.spark, self.root, self.merge_after = spark, root.rstrip("/"), merge_after

    def _parts(self, clock: int) -> list[str]:
        """The committed parts of the runs up to ``clock`` (epoch seconds) that are still needed, oldest first."""
        written = snapshots.child_folders(self.spark, f"{self.root}/tallies")
        parts = sorted((p for folder in written for p in snapshots.committed_folders(self.spark, folder) if self._clock(p) <= clock), key=self._clock)
        merged = [part for part in parts if part.rsplit("/", 2)[1].startswith("merged-")][-1:]
        return merged + [part for part in parts if not merged or self._clock(part) > self._clock(merged[0])]

    @staticmethod
    def _clock(part: str) -> int:
        return int(part.rsplit("=", 1)[-1])

    def refresh(self, records: DataFrame, clock: Clock) -> str:
        """Bring the store up to ``clock``, a full hour, and publish its snapshot; returns the snapshot's path.

        ``records`` is the whole keyed log; only those logged since the last
        run are read. Runs go forward in time: a clock before the last one is
        an error, unless it has been run before.
        """
        self.take_in(records, [clock])
        at = int(to_utc_datetime(clock).timestamp())
        parts = self._parts(at)
        if not parts or self._clock(parts[-1]) != at:
            raise ValueError(f"the store is already past {clock}")
        if len(parts) > self.merge_after:
            self._merge(parts, at)
        return snapshots.write_snapshot(self.view_rows(at), f"{self.root}/views", at)

    def take_in(self, records: DataFrame, clocks: Sequence[Clock]) -> None:
        """Tally the records logged since the last run in one pass, as one part for each of ``clocks`` that is new."""
        runs = sorted(int(to_utc_datetime(clock).timestamp()) for clock in clocks)
        if any(at % _HOUR for at in runs):
            raise ValueError("views are refreshed at full hours")
        newest = self._parts(1 << 62)[-1:]
        since = self._clock(newest[0]) if newest else None
        runs = [at for at in runs if since is None or at > since]
        if not runs:
            return
        new = records.where(F.col("log_time") < F.timestamp_seconds(F.lit(runs[-1])))
        if since is not None:
            new = new.where(F.col("log_time") >= F.timestamp_seconds(F.lit(since)))
        events = decode_values(views.number_in_order(new, *ARRIVAL)).where(F.col("_reason").isNull())
        # A record belongs to the first run after its log time.
        run = F.array_min(F.array(*[F.when(F.col("log_time") < F.timestamp_seconds(F.lit(at)), F.lit(at)) for at in runs]))
        hour = F.floor(F.unix_micros("ts") / (_HOUR * 1_000_000))
        tallies = views.tally_views(events.withColumn("run", run), ["lang", "user-type", "record"], order_col=_order_in_store(F.col("run")), period=hour, more_keys=["run"])
        self._write(tallies.where("family != 'record' or period is not null"), "new", runs)

    def _merge(self, parts: list[str], at: int) -> None:
        oldest = (at - schema.HORIZON_SECONDS["year"]) // _HOUR
        tallies = self._read(parts).where(F.col("period").isNull() | (F.col("period") >= oldest))
        self._write(views.merge_tallies(tallies, tallies.limit(0), ("period",)).withColumn("run", F.lit(at)), "merged", [at])

    def _write(self, tallies: DataFrame, kind: str, runs: list[int]) -> None:
        folder = f"{self.root}/tallies/{kind}-{uuid.uuid4().hex}"
        if len(runs) > 1:  # else every task would write a small file for each run
            tallies = tallies.hint("rebalance", "run")
        tallies.select("run", *PART_ROWS.fieldNames()).write.partitionBy("run").parquet(folder)
        for at in runs:
            snapshots.mark_committed(self.spark, f"{folder}/run={at}")

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(PART_ROWS).parquet(*parts)

    def view_rows(self, at: int) -> DataFrame:
        """The views as of ``at`` (epoch seconds), from the stored tallies."""
        tallies = self._read(self._parts(at))
        # One row per name holds its sums of all trailing periods, as in tallies made for a single clock.
        family = F.when(F.col("family") == "record", "time").otherwise(F.col("family"))
        sums = [F.sum("n").alias("n"), F.max("is_count").alias("is_count"), F.max_by("is_bot", "last_order").alias("is_bot")]
        for name, seconds in schema.HORIZONS:
            reached = F.col("period") >= (at - seconds) // _HOUR
            sums += [F.sum(F.when(reached, F.col("n"))).alias(f"n_{name}"), F.max_by("is_bot", F.when(reached, F.col("last_order"))).alias(f"is_bot_{name}")]
        summed = tallies.groupBy(family.alias("family"), "metric", "group_key", "name").agg(*sums)
        return views.rank_tallies(summed, [name for name, _ in schema.HORIZONS])

    def snapshots(self) -> DataFrame:
        """All snapshots together, each row with the clock of its snapshot."""
        paths = snapshots.complete_snapshots(self.spark, f"{self.root}/views")
        if not paths:
            return self.spark.createDataFrame([], SNAPSHOT_ROWS)
        # One scan for all nights: what the folders are named for comes from each file's path.
        columns = [f for f in schema.VIEW_ROWS.fields if f.name not in ("scope", "metric")]
        rows = self.spark.read.schema(T.StructType(columns)).option("recursiveFileLookup", "true").parquet(*paths)
        named = lambda name: F.regexp_extract("_metadata.file_path", f"/{name}=([^/]+)/", 1)
        located = rows.select("*", F.timestamp_seconds(named("snapshot").cast("long")).alias("snapshot_time"), named("scope").alias("scope"), named("metric").alias("metric"))
        return located.select(*SNAPSHOT_ROWS.fieldNames())


def refresh_views_nightly(spark: SparkSession, tables_dir: str, first: Clock = NIGHTS[0], last: Clock = NIGHTS[1], out_dir: str | None = None) -> DataFrame:
    """Refresh the stored views at every midnight from ``first`` to ``last``; returns all nights' snapshots.

    Given the ``out_dir`` of an earlier call, the store goes on from there.
    """
    store = NightlyViews(spark, out_dir or run_dir(spark, "refresh_views_nightly"))
    records = read_event_log(spark, tables_dir)
    start, day = to_utc_datetime(first), dt.timedelta(days=1)
    nights = [start + i * day for i in range((to_utc_datetime(last) - start) // day + 1)]
    store.take_in(records, nights)
    for night in nights:
        store.refresh(records, night)
    return store.snapshots()


def backfill_language_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language views of the captured raw feeds, with each wiki filed under the language of its subdomain.

    The label that events carry comes from the first dictionary code found
    anywhere in the host, which puts many wikis under a wrong language.
    """
    languages = read_table(spark, tables_dir, "languages")
    events = normalize_payloads(read_feed_payloads(spark, tables_dir), languages).drop("language")
    order = F.struct("received_at", F.col("feed") == "change", "frame_id")
    return views.compute_views(with_subdomain_language(events, languages), ["lang"], order_col=order).drop("scope")


# --- the same answers in DuckDB SQL ---------------------------------------------


def _night_sql(day: dt.datetime) -> str:
    clock = f"TIMESTAMPTZ '{day:%Y-%m-%d} 00:00:00+00'"
    events = f"(SELECT *, row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS arrival_seq FROM ({DECODE_EVENTS_SQL}) WHERE log_time < {clock})"
    return f"SELECT {clock} AS snapshot_time, * FROM ({views_sql(events, clock)})"


REFRESH_VIEWS_NIGHTLY_SQL = "\nUNION ALL\n".join(_night_sql(to_utc_datetime(NIGHTS[0]) + dt.timedelta(days=i)) for i in range(31))

BACKFILL_LANGUAGE_VIEWS_SQL = f"""
WITH events AS (
  SELECT n.* EXCLUDE (language), s.language, row_number() OVER (ORDER BY p.received_at, n.feed = 'change', n.frame_id) AS arrival_seq
  FROM ({NORMALIZED_SQL}) n JOIN ({URL_HOST_SQL}) u USING (feed, frame_id) JOIN ({LANGUAGE_BY_SUBDOMAIN_SQL}) s USING (host)
  JOIN ({PAYLOADS_SQL}) p USING (feed, frame_id))
SELECT * EXCLUDE (scope) FROM ({_views_sql('events', {'lang': 'language'}, horizon=False)})
"""
