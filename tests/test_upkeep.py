"""Feed gaps and the repaired log against SQL, and what the repaired log must still hold."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changelens import schema
from changelens.plans import log, upkeep
from changelens.sources.keyed_log import read_event_log
from changelens.sources.sse import received_positions
from support import assert_matches_sql, spark_rows


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
def test_gaps_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(upkeep.find_feed_gaps(spark, tables_dir), upkeep.FIND_FEED_GAPS_SQL, tables_dir, "gaps")


def test_only_whole_positions_count_as_received(spark):
    at = "2026-03-01 00:00:00"
    good = '{"topic":"t","partition":0,"offset":%d}'
    ids = [
        f"id: [{good % 3}]", f"id:[{good % 5},{good % 9}]\nevent: error", f"id: [{good % 1}]\nid: [{good % 10}]", f"id: [{good % 3}]",
        f"id: [{good % 6}] x", f"id: [{good % 6}]]", f"id: {good % 6}", "id", "data: x", 'id: [{"topic":"t","partition":0,"offset":"7"}]',
        'id: [{"topic":"t","partition":0,"offset":-1}]', 'id: [{"topic":4,"partition":0,"offset":7}]', 'id: [{"topic":"t","offset":7}]', "id: [7, null]", None,
    ]
    frames = spark.createDataFrame([(i, frame) for i, frame in enumerate(ids)], "frame_id long, frame string").selectExpr("frame_id", f"timestamp'{at}' + make_dt_interval(0, 0, 0, frame_id) received_at", "frame")
    found = upkeep.feed_gaps(received_positions(frames, "create")).orderBy("first_offset").collect()
    assert [(g.first_offset, g.last_offset, g.missing, g.before_gap.second, g.after_gap.second) for g in found] == [(4, 4, 1, 0, 1), (6, 8, 3, 1, 1)]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
def test_repaired_log(spark, request, tables, scratch):
    tables_dir = request.getfixturevalue(tables)
    outcomes = upkeep.repair_event_log(spark, tables_dir, scratch)
    assert_matches_sql(outcomes, upkeep.REPAIR_EVENT_LOG_SQL, tables_dir, "repair")
    repaired = read_event_log(spark, scratch)
    assert log.screen_event_log(spark, scratch, f"{scratch}/screen").isEmpty()
    again = upkeep.repair_event_log(spark, scratch, f"{scratch}/again")
    assert again.where("outcome != 'clean'").isEmpty()
    assert repaired.exceptAll(read_event_log(spark, f"{scratch}/again")).isEmpty()
    fields = ("log_partition", "log_offset", "event_type", "user_type", "is_revert", "ts")
    assert sorted(spark_rows(again.select(*fields)), key=str) == sorted(spark_rows(outcomes.where("outcome != 'lost'").select(*fields)), key=str)
    lost = spark.read.parquet(f"{scratch}/lost").drop("faults")
    assert repaired.count() + lost.count() == outcomes.count()
    assert lost.exceptAll(read_event_log(spark, tables_dir)).isEmpty()


def test_repair_keeps_sound_and_unknown_fields(spark, scratch):
    import datetime as dt

    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    sound = {"event_id": 7, "title": 'a "b" ☃', "username": None, "language": "English", "extra": {"deep": [1, None, 2.5]}}
    values = [
        {**sound, "event_type": "new", "user_type": "bot", "is_revert": True, "timestamp": "2026-02-01T00:00:00Z"},
        {**sound, "event_type": None, "is_revert": True, "timestamp": "soon"},
    ]
    rows = [(0, i, at, b"edit", json.dumps(v).encode()) for i, v in enumerate(values)]
    rows += [(1, 0, at, b"edit", json.dumps(values[1]).encode()), (1, 1, at, None, b"{}"), (1, 2, at, b"edit", None)]
    outcomes = upkeep.repair_log(spark.createDataFrame(rows, schema.EVENT_LOG), scratch)
    assert [r.outcome for r in outcomes.orderBy("log_partition", "log_offset").collect()] == ["clean", "repaired", "lost", "lost", "lost"]
    stored = {r.log_offset: bytes(r.value) for r in read_event_log(spark, scratch).collect()}
    assert stored[0] == rows[0][4]
    assert json.loads(stored[1]) == {**sound, "event_type": "edit", "user_type": "user", "is_revert": True, "timestamp": "2026-02-01T00:00:00.000000Z"}


def _files_of_run(rows):
    """The folder of the run that stored ``rows``, and every Parquet file in it."""
    views = next(p for p in Path(urlparse(rows.inputFiles()[0]).path).parents if p.name == "views")
    return views.parent, [path for path in views.parent.rglob("*.parquet") if path.is_file()]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
def test_forgotten_user_is_named_nowhere(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = upkeep.forget_user(spark, tables_dir)
    assert_matches_sql(rows, upkeep.FORGET_USER_SQL, tables_dir, "forget_user")
    root, files = _files_of_run(rows)
    assert not [path for path in files if b"NightlyLinkBot" in str(pq.ParquetFile(path).read().to_pydict()).encode()]
    stored = spark.read.schema(log.LANDED_EVENTS).parquet(f"{root}/events")
    cleared = log.decode_events(spark, tables_dir).withColumn("username", F.when(F.col("username") != "NightlyLinkBot", F.col("username")))
    assert cleared.exceptAll(stored.select(*cleared.columns)).isEmpty() and stored.count() == cleared.count()


def test_forgetting_an_unknown_name_changes_nothing(spark, odd):
    rows = upkeep.forget_user(spark, odd, "nightlylinkbot")
    assert_matches_sql(rows, log.MAINTAIN_VIEWS_SQL, odd, "unknown name")
