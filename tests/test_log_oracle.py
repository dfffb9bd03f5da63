"""Keyed-log jobs against DuckDB statements, plus the properties SQL cannot state."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changelens.plans import log as L
from changelens.sources.tables import read_events
from support import assert_matches_sql, normalize

CASES = [
    (L.decode_events, L.DECODE_EVENTS_SQL),
    (L.parse_event_time, L.PARSE_EVENT_TIME_SQL),
    (L.source_keyed_lines, L.SOURCE_KEYED_LINES_SQL),
    (L.load_keyed_lines, L.LOAD_KEYED_LINES_SQL),
    (L.land_events_by_date, L.LAND_EVENTS_BY_DATE_SQL),
    (L.maintain_views, L.MAINTAIN_VIEWS_SQL),
    (L.scan_materialized_view, L.SCAN_MATERIALIZED_VIEW_SQL),
    (L.merge_view_increment, L.MERGE_VIEW_INCREMENT_SQL),
    (L.landed_horizon_counts, L.LANDED_HORIZON_COUNTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, request, tables, plan, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, tables_dir), sql, tables_dir, plan.__name__)


@pytest.mark.parametrize("tables", ["sf_0_001", "odd"])
def test_screening_splits_the_whole_log(spark, request, tables, scratch):
    from changelens.sources.keyed_log import read_event_log

    tables_dir = request.getfixturevalue(tables)
    faults = L.screen_event_log(spark, tables_dir, scratch)
    assert_matches_sql(faults, L.SCREEN_EVENT_LOG_SQL, tables_dir, "screen_event_log")
    log = read_event_log(spark, tables_dir)
    parts = spark.read.parquet(f"{scratch}/screened").select(*log.columns)
    assert log.exceptAll(parts).isEmpty() and parts.count() == log.count()
    usable = spark.read.parquet(f"{scratch}/screened/faults=none")
    assert usable.columns == log.columns


def test_sink_round_trips_every_event(spark, odd):
    events = read_events(spark, odd)
    records = L.sink_keyed_json(spark, odd)
    assert records.count() == events.count()
    rows = {r["arrival_seq"]: r for r in events.collect()}
    fields = ("event_type", "event_id", "username", "user_type", "language", "title", "is_revert")
    from changelens.functions.time import parse_event_time

    decoded = records.select(
        "arrival_seq",
        F.col("key").cast("string").alias("k"),
        F.col("value").cast("string").alias("v"),
    ).withColumn("back", parse_event_time(F.get_json_object("v", "$.timestamp")))
    for r in decoded.collect():
        value = json.loads(r["v"])
        original = rows[r["arrival_seq"]]
        assert set(value) == set(fields) | {"timestamp"}
        for f in fields:
            assert value[f] == original[f]
        assert r["k"] == original["event_type"]
        assert normalize(r["back"]) == normalize(original["ts"])


def test_landing_twice_changes_nothing(spark, odd, scratch):
    from changelens.sources.keyed_log import read_event_log

    log = read_event_log(spark, odd)
    first = L.land_events(log, f"{scratch}/events", f"{scratch}/rejects").count()
    again = L.land_events(log, f"{scratch}/events", f"{scratch}/rejects")
    assert again.count() == first
    assert again.select("log_partition", "log_offset").distinct().count() == first


def test_increment_applied_twice_counts_once(spark, odd, scratch):
    from changelens.sources.keyed_log import read_event_log

    events = L.decode_log(read_event_log(spark, odd), f"{scratch}/work")
    store = L.ViewStore(spark, f"{scratch}/store")
    store.merge(events.where("log_time < TIMESTAMP '2026-03-25 00:00:00'"))
    tail = events.where("log_time >= TIMESTAMP '2026-03-25 00:00:00'")
    store.merge(tail)
    once = sorted(map(tuple, store.view_rows().collect()), key=str)
    store.merge(tail)
    assert sorted(map(tuple, store.view_rows().collect()), key=str) == once


def test_snapshot_scan_rejects_unknown_names(spark, sf_0_001):
    with pytest.raises(ValueError):
        L.scan_materialized_view(spark, sf_0_001, metric="top_editors")
    with pytest.raises(ValueError):
        L.scan_materialized_view(spark, sf_0_001, scope="day")


def test_uncommitted_generation_is_ignored(spark, odd, scratch):
    from changelens.sources.keyed_log import read_event_log

    events = L.decode_log(read_event_log(spark, odd), f"{scratch}/work")
    store = L.ViewStore(spark, f"{scratch}/store")
    store.merge(events.where("log_time < TIMESTAMP '2026-03-25 00:00:00'"))
    before = sorted(map(tuple, store.view_rows().collect()), key=str)
    # A merge that died after writing its increment but before committing.
    events.where("log_time >= TIMESTAMP '2026-03-25 00:00:00'").write.parquet(
        f"{scratch}/store/generations/999999999999999-crashed/increment"
    )
    assert sorted(map(tuple, store.view_rows().collect()), key=str) == before
    store.merge(events.where("log_time >= TIMESTAMP '2026-03-25 00:00:00'"))
    full = L.ViewStore(spark, f"{scratch}/full")
    full.merge(events)
    assert sorted(map(tuple, store.view_rows().collect()), key=str) == sorted(map(tuple, full.view_rows().collect()), key=str)


def test_landing_after_an_unfinished_run_lands_each_record_once(spark, odd, scratch):
    from changelens.sources.keyed_log import read_event_log

    log = read_event_log(spark, odd)
    table, rejects = f"{scratch}/events", f"{scratch}/rejects"
    early = log.where("log_time < TIMESTAMP '2026-03-20 00:00:00'")
    L.land_events(early, table, rejects)
    # A run that staged and appended part of its records, then died before committing.
    crashed = "999999999999999-deadbeefdeadbeefdeadbeefdeadbeef"
    part = log.where("log_time >= TIMESTAMP '2026-03-20 00:00:00' AND log_partition = 1")
    from changelens.sources.keyed_log import decode_values

    staged = decode_values(part).select(*L.DECODED_COLUMNS, "_reason")
    staged.write.parquet(f"{table}_runs/{crashed}/staged")
    from changelens.functions.time import utc_date
    from pyspark.sql import functions as F

    (staged.where("_reason IS NULL").select(*L.DECODED_COLUMNS, F.lit(crashed.rsplit("-", 1)[-1]).alias("landing_run"),
                                            utc_date(F.col("ts")).alias("event_date"))
     .write.mode("append").partitionBy("event_date").parquet(table))
    landed = L.land_events(log, table, rejects)
    assert landed.count() == landed.select("log_partition", "log_offset").distinct().count()
    assert_matches_sql(landed, L.LAND_EVENTS_BY_DATE_SQL, odd, "landing after a crash")
    again = L.land_events(log, table, rejects)
    assert again.count() == landed.count()


def test_keyed_lines_text_round_trip(spark, odd, scratch):
    from changelens.sinks.keyed_log import encode_events, write_keyed_lines
    from changelens.sources.keyed_log import decode_values, read_keyed_lines_text, split_keyed_lines

    events = read_events(spark, odd).where("event_type IS NOT NULL")
    records = encode_events(events, keep=("arrival_seq",), from_instant="ts")
    write_keyed_lines(records, f"{scratch}/lines", order_by=("arrival_seq",))
    lines = split_keyed_lines(read_keyed_lines_text(spark, f"{scratch}/lines")).drop("line")
    back = decode_values(lines.withColumn("_text", F.col("value")), value_col="_text", key_col=None)
    fields = ["record_key", "event_id", "event_type", "title", "username", "user_type", "language", "is_revert", "ts"]
    got = sorted(map(tuple, back.select(*fields).collect()), key=str)
    want = sorted(map(tuple, events.select(F.col("event_type").alias("record_key"), *fields[1:]).collect()), key=str)
    assert got == want


def test_quarantines_hold_every_reject_with_its_reason(spark, odd, scratch):
    from changelens.plans import ingest

    ingest.ingest_feeds(spark, odd, out_dir=f"{scratch}/ingest")
    rejects = spark.read.parquet(f"{scratch}/ingest/rejects")
    assert rejects.where("payload IS NULL").count() == 0
    assert_matches_sql(rejects.select("feed", "frame_id", "reason"),
                       f"SELECT feed, frame_id, reason FROM ({ingest.CHECKED_SQL}) WHERE reason IS NOT NULL",
                       odd, "ingest quarantine")

    L.decode_events(spark, odd, out_dir=f"{scratch}/decode")
    undecodable = spark.read.parquet(f"{scratch}/decode/decoded").where("status = 'rejected'")
    assert_matches_sql(undecodable.select("log_partition", "log_offset", "reason"), """
        SELECT log_partition, log_offset,
               CASE WHEN value IS NULL THEN 'tombstone' ELSE 'not_json_object' END AS reason
        FROM event_log
        WHERE value IS NULL
           OR NOT coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false)
    """, odd, "log quarantine")

    L.load_keyed_lines(spark, odd, out_dir=f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines/lines").where("status = 'rejected'")
    assert_matches_sql(lines.select("line_no", "reason"), """
        SELECT line_no, CASE WHEN strpos(line, '|') = 0 THEN 'no_pipe' ELSE 'not_json_object' END AS reason
        FROM keyed_lines
        WHERE strpos(line, '|') = 0
           OR NOT coalesce(json_type(CASE WHEN json_valid(substr(line, strpos(line, '|') + 1))
                                          THEN substr(line, strpos(line, '|') + 1) END) = 'OBJECT', false)
    """, odd, "loader quarantine")


def _in_file_order(spark, path, columns):
    rows = spark.read.parquet(path).select(F.input_file_name().alias("_file"), *columns).collect()
    ordered = []
    for file in sorted({r["_file"] for r in rows}):
        ordered += [tuple(r[c] for c in columns) for r in rows if r["_file"] == file]
    return ordered


def test_published_logs_keep_their_order(spark, odd, scratch):
    from changelens.plans import ingest

    L.sink_keyed_json(spark, odd, out_dir=f"{scratch}/sink")
    seq = [r[0] for r in _in_file_order(spark, f"{scratch}/sink/log", ["arrival_seq"])]
    assert seq == sorted(seq) and len(seq) == read_events(spark, odd).count()

    ingest.produce_event_quota(spark, odd, out_dir=f"{scratch}/quota")
    published = _in_file_order(spark, f"{scratch}/quota/log", ["publish_rank", "frame_id", "feed"])
    assert [(rank, frame) for rank, frame, _ in published] == sorted((rank, frame) for rank, frame, _ in published)
    feeds = [feed for _, _, feed in published]
    assert feeds == sorted(feeds, key=lambda f: f != "create")


def test_loader_publishes_value_text_unchanged(spark, odd, scratch):
    accepted = L.load_keyed_lines(spark, odd, out_dir=f"{scratch}/lines")
    log = spark.read.parquet(f"{scratch}/lines/log").select(
        "line_no", F.col("key").cast("string").alias("k"), F.col("value").cast("string").alias("v")
    )
    assert log.count() == accepted.count()
    assert_matches_sql(log, """
        SELECT line_no, split_part(line, '|', 1) AS k, substr(line, strpos(line, '|') + 1) AS v
        FROM keyed_lines
        WHERE strpos(line, '|') > 0
          AND coalesce(json_type(CASE WHEN json_valid(substr(line, strpos(line, '|') + 1))
                                      THEN substr(line, strpos(line, '|') + 1) END) = 'OBJECT', false)
    """, odd, "published loader lines")


def test_an_incomplete_snapshot_is_never_read(spark, sf_0_001, scratch):
    from changelens.sinks import snapshots

    rows = L.maintain_views(spark, sf_0_001, out_dir=scratch)
    expected = sorted(map(tuple, rows.where("metric = 'edits' AND scope = 'lang'").collect()), key=str)
    # A newer attempt that died before its commit: data files but no _SUCCESS marker.
    broken = f"{snapshots.snapshot_path(scratch + '/views', 10 ** 13)}/attempt-broken/metric=edits/scope=lang"
    rows.limit(1).drop("metric", "scope").write.parquet(broken)
    got = sorted(map(tuple, snapshots.scan_view(spark, f"{scratch}/views", "edits", "lang").collect()), key=str)
    assert got == expected


def test_landed_positions_stay_few(spark, scratch, monkeypatch):
    # A log of tombstones made up for the test: offsets 0 to 999 of two partitions, where partition 1 lacks every tenth.
    monkeypatch.setattr(L, "BLOCK_OFFSETS", 400)
    log = spark.range(2000).selectExpr(
        "cast(id % 2 as int) as log_partition", "id div 2 as log_offset", "timestamp_seconds(id) as log_time", "cast(null as binary) as record_key", "cast(null as binary) as value"
    ).where("log_partition = 0 or log_offset % 10 != 0")
    # Slices in any order that overlap, and one that is repeated.
    for slice_ in ("log_offset >= 700", "log_offset < 300", "log_offset between 200 and 800", "log_offset < 300"):
        L.land_events(log.where(slice_), f"{scratch}/events", f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/rejects").count() == log.count() == 1900
    newest = L.snapshots.committed_folders(spark, f"{scratch}/events_runs")[-1]
    ranges = spark.read.schema(L.RANGES).parquet(f"{newest}/ranges")
    assert sorted(tuple(r)[1:] for r in ranges.where("log_partition = 0").collect()) == [(0, 0, 399), (1, 400, 799), (2, 800, 999)]
    assert ranges.where("log_partition = 1").count() == 100
