"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: UTC so calendar dates and rendered
# instants do not depend on the machine, AQE for runtime re-planning and skew
# splitting, RocksDB for streaming state that outgrows memory (leaderboard
# tallies keep every name), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "changelens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write snapshots, landed tables or streaming checkpoints keep
    them below this folder so that they survive the loss of any executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/changelens/{job}/{uuid.uuid4().hex}"
