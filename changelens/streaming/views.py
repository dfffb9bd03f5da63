"""Statistics views kept current by Structured Streaming.

The stream keeps the full tallies of ``tally_views`` in checkpointed state
(a streaming aggregation in update mode, so each micro-batch emits only the
tallies it changed). After each micro-batch a publisher turns them into view
rows and writes a snapshot named by the batch id:

* counts replace the previous snapshot's row for the same group;
* leaderboards re-rank the previous top k together with the changed
  tallies. Counters only grow, so a name that was not in the top k and did
  not change cannot enter it, and a name that overtakes arrives with its
  full count from the state.

Snapshots are replay-safe: a batch id that already has a complete snapshot
is not written again, and readers only see complete ones. No watermark is
set, so events of any lateness update the views; horizons are admission
filters against a per-row clock and never expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changelens.functions.time import Clock
from changelens.operators import views
from changelens.schema import METRICS, TIME_SCOPES, TOP_K, VIEW_ROWS
from changelens.sinks import snapshots

KEYS = ["scope", "metric", "group_key", "name"]


class SnapshotPublisher:
    """``foreachBatch`` function merging changed tallies into the previous snapshot.

    All snapshots are kept unless ``retain`` is given, as a reader may still
    hold any of them. It bounds storage on a long-running stream: once more than that
    many snapshots written by this publisher exist, the oldest of *its own*
    snapshots is removed (snapshots from earlier runs are never touched).
    Readers always have the newest ``retain`` snapshots to read.
    """

    def __init__(self, root: str, horizons: Sequence[str] = (), k: int = TOP_K, retain: int | None = None):
        self.root = root
        self.horizons = tuple(horizons)
        self.k = k
        self.retain = retain
        self._written: list[str] = []

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if snapshots.complete_attempt(spark, self.root, batch_id) is not None:
            return
        updated = views.unpivot_tallies(changed, self.horizons)
        previous = snapshots.latest_snapshot(spark, self.root, before=batch_id)
        if previous is None:
            candidates = updated
        else:
            kept = views.rows_from_views(snapshots.read_snapshot(spark, previous))
            # One grouping keeps the newer of both rows, so that the batch, and the stateful work behind it, is used once.
            both = kept.withColumn("_new", F.lit(0)).unionByName(updated.withColumn("_new", F.lit(1)))
            others = [c for c in updated.columns if c not in KEYS]
            newest = both.groupBy(*KEYS).agg(F.max_by(F.struct(*others), "_new").alias("_row"))
            candidates = newest.select(*[F.col("_row")[c].alias(c) if c in others else F.col(c) for c in updated.columns])
        self._written.append(snapshots.write_snapshot(views.rank_rows(candidates, self.k), self.root, batch_id))
        while self.retain is not None and len(self._written) > self.retain:
            snapshots.remove_own_snapshot(spark, self._written.pop(0))


def start_view_stream(
    events: DataFrame,
    families: Sequence[str],
    snapshot_root: str,
    checkpoint: str,
    metrics: Sequence[str] = METRICS,
    clock: Clock | Column | None = None,
    horizons: Sequence[str] = TIME_SCOPES,
    order_col: str | Column = "arrival_seq",
    k: int = TOP_K,
    trigger: dict | None = None,
    retain: int | None = None,
) -> StreamingQuery:
    """Start a stream keeping the requested views; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    used_horizons = list(horizons) if "time" in families else []
    tallies = views.tally_views(events, families, metrics, clock, used_horizons, order_col)
    writer = (
        tallies.writeStream.outputMode("update")
        .foreachBatch(SnapshotPublisher(snapshot_root, used_horizons, k, retain))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stored_tallies(spark: SparkSession, checkpoint: str, horizons: Sequence[str] = ()) -> DataFrame:
    """The full tallies that a view stream with all metrics keeps in its state, as of its last committed micro-batch.

    Spark's state reader names the values for the aggregates' buffers, some
    alike, so they are taken by their order in ``tally_views``.
    """
    state = spark.read.format("statestore").load(checkpoint)
    bots = [name for h in ("", *(f"_{h}" for h in horizons)) for name in (f"is_bot{h}", f"bot_order{h}")]
    names = ["n", "is_count", *(f"n_{h}" for h in horizons), *bots, "last_order"]
    buffers = state.schema["value"].dataType.fields
    if len(buffers) != len(names):
        raise ValueError(f"the state below {checkpoint} holds {len(buffers)} values per name, not the {len(names)} of a view stream with these horizons")
    named = T.StructType([T.StructField(name, buffer.dataType) for name, buffer in zip(names, buffers)])
    return state.select("key.*", F.col("value").cast(named).alias("value")).select("family", "group_key", "metric", "name", "value.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a stream started with an available-now trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_views(spark, snapshot_root: str) -> DataFrame:
    """The newest complete snapshot's view rows (no rows if none exists yet)."""
    path = snapshots.latest_snapshot(spark, snapshot_root)
    if path is None:
        return spark.createDataFrame([], VIEW_ROWS)
    return snapshots.read_snapshot(spark, path)


def count_rows(view_rows: DataFrame) -> DataFrame:
    """Count views as (scope, metric, group_key, event_count)."""
    return view_rows.where(F.col("rank").isNull()).select(
        "scope", "metric", "group_key", F.col("counter").alias("event_count")
    )
