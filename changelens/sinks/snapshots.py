"""Queryable snapshots of the statistics views.

A snapshot is one Parquet folder, ``<root>/snapshot=<id>/<attempt>``, holding
every view row partitioned by metric and scope. Spark's output committer
only writes the ``_SUCCESS`` marker once every task has committed, so
readers take the newest id with a complete attempt: a failed or half-written
run is never seen. Each attempt writes a fresh folder; an id that already
has a complete attempt (a replayed micro-batch) is not written again, so a
replay cannot add to its snapshot. The only deletion is a streaming
publisher retiring old snapshots it wrote itself in the same run. Listing goes
through the Hadoop file system of the path, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.schema import METRICS, VIEW_ROWS, VIEW_SCOPES

SNAPSHOT_PREFIX = "snapshot="
METRIC_ALIASES = {"create": "news"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def unused_path(spark: SparkSession, path: str) -> str:
    """``path``, or a new folder beside it where an earlier run has used it already."""
    return f"{path}-{uuid.uuid4().hex}" if path_exists(spark, path) else path


def write_and_read(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path``, or beside it if that is in use, and read it back with its schema.

    So a job may run again into the same folder, and an empty table stays readable.
    """
    path = unused_path(df.sparkSession, path)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_path(root: str, snapshot_id: int) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{snapshot_id:012d}"


def complete_attempt(spark: SparkSession, root: str, snapshot_id: int) -> str | None:
    """A complete attempt of snapshot ``snapshot_id``, if there is one."""
    fs, hpath = _fs(spark, snapshot_path(root, snapshot_id))
    if not fs.exists(hpath):
        return None
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        if status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            return status.getPath().toString()
    return None


def snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest complete snapshot (with id below ``before`` if given)."""
    for snapshot_id in reversed(snapshot_ids(spark, root)):
        if before is not None and snapshot_id >= before:
            continue
        attempt = complete_attempt(spark, root, snapshot_id)
        if attempt is not None:
            return attempt
    return None


def write_once(rows: DataFrame, root: str, snapshot_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write rows as snapshot ``snapshot_id`` unless it is already complete; returns its path."""
    existing = complete_attempt(rows.sparkSession, root, snapshot_id)
    if existing is not None:
        return existing
    path = f"{snapshot_path(root, snapshot_id)}/attempt-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def write_snapshot(rows: DataFrame, root: str, snapshot_id: int) -> str:
    """Write view rows as snapshot ``snapshot_id`` unless it is already complete."""
    return write_once(rows.hint("rebalance", "metric", "scope"), root, snapshot_id, ("metric", "scope"))


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of all complete snapshots, oldest first."""
    found = (complete_attempt(spark, root, snapshot_id) for snapshot_id in snapshot_ids(spark, root))
    return [path for path in found if path is not None]


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VIEW_ROWS).parquet(path).select(*VIEW_ROWS.fieldNames())


def check_view_name(metric: str, scope: str) -> tuple[str, str]:
    """The stored (metric, scope) names for a request; unknown names raise ValueError."""
    metric = METRIC_ALIASES.get(metric, metric)
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {list(METRICS)}")
    if scope not in VIEW_SCOPES:
        raise ValueError(f"unknown scope {scope!r}; expected one of {list(VIEW_SCOPES)}")
    return metric, scope


def scan_view(spark: SparkSession, root: str, metric: str = "top_users", scope: str = "lang") -> DataFrame:
    """Every row of one view of the newest complete snapshot.

    The metric and scope are partition columns, so the predicate prunes the
    scan to that view's folder.
    """
    metric, scope = check_view_name(metric, scope)
    path = latest_snapshot(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot below {root}")
    return read_snapshot(spark, path).where((F.col("metric") == metric) & (F.col("scope") == scope))


def remove_own_snapshot(spark: SparkSession, attempt_path: str) -> None:
    """Delete one snapshot attempt folder. Only call it for folders the caller wrote itself."""
    fs, hpath = _fs(spark, attempt_path)
    fs.delete(hpath, True)
    parent = hpath.getParent()
    if fs.exists(parent) and len(fs.listStatus(parent)) == 0:
        fs.delete(parent, False)


COMMIT_MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write the marker that makes a multi-part folder visible to readers; call it last."""
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/{COMMIT_MARKER}")
    fs.create(hpath, False).close()


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Subfolders of ``root`` carrying the commit marker, in name order."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    folders = sorted(
        (status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()),
        key=lambda path: path.getName(),
    )
    return [path.toString() for path in folders if fs.exists(path.suffix(f"/{COMMIT_MARKER}"))]


def child_folders(spark: SparkSession, root: str) -> list[str]:
    """Subfolders of ``root`` in name order (none if it does not exist)."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    folders = sorted((status.getPath() for status in fs.listStatus(hpath) if status.isDirectory()),
                     key=lambda path: path.getName())
    return [path.toString() for path in folders]
