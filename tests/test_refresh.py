"""The nightly refresh and the language backfill against SQL, and repeated and failed nights."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changelens import schema
from changelens.plans import log, refresh
from changelens.sources.keyed_log import read_event_log
from support import assert_matches_sql, spark_rows


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
def test_language_backfill_matches_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(refresh.backfill_language_views(spark, tables_dir), refresh.BACKFILL_LANGUAGE_VIEWS_SQL, tables_dir, "backfill")


def test_every_night_equals_a_full_computation(spark, odd):
    assert_matches_sql(refresh.refresh_views_nightly(spark, odd), refresh.REFRESH_VIEWS_NIGHTLY_SQL, odd, "nightly")


def test_a_repeated_night_changes_nothing_and_a_failed_one_is_redone(spark, odd, scratch, monkeypatch):
    records = read_event_log(spark, odd)
    store = refresh.NightlyViews(spark, scratch, merge_after=2)
    nights = ["2026-03-10T00:00:00Z", "2026-03-20T00:00:00Z", "2026-03-28T00:00:00Z", "2026-04-01T00:00:00Z"]
    for night in nights[:3]:
        store.refresh(records, night)
    before = sorted(spark_rows(store.snapshots()), key=str)
    store.refresh(records, nights[1])
    store.refresh(records, nights[2])
    assert sorted(spark_rows(store.snapshots()), key=str) == before
    with pytest.raises(ValueError):
        store.refresh(records, "2026-03-15T00:00:00Z")
    with pytest.raises(ValueError):
        store.refresh(records, "2026-04-01T00:30:00Z")

    def fail(*_):
        raise OSError("made up for the test")

    # The night's part is written, but neither committed nor published.
    with monkeypatch.context() as patch:
        patch.setattr(refresh.snapshots, "mark_committed", fail)
        with pytest.raises(OSError):
            store.refresh(records, nights[3])
    assert sorted(spark_rows(store.snapshots()), key=str) == before
    store.refresh(records, nights[3])
    last = store.snapshots().where(F.col("snapshot_time") == F.lit("2026-04-01T00:00:00Z").cast("timestamp")).drop("snapshot_time")
    whole = log.log_views(log.decode_log(records.where("log_time < '2026-04-01'"), f"{scratch}/whole"), nights[3])
    assert sorted(spark_rows(last), key=str) == sorted(spark_rows(whole), key=str)


def test_due_nights_are_taken_in_with_one_read_of_the_log(spark, odd, scratch):
    records = read_event_log(spark, odd)
    # The second night follows an hour after the first, so it may bring nothing new.
    nights = ["2026-03-10T00:00:00Z", "2026-03-10T01:00:00Z", "2026-03-28T00:00:00Z", "2026-04-01T00:00:00Z"]
    single, together = (refresh.NightlyViews(spark, f"{scratch}/{name}", merge_after=2) for name in ("single", "together"))
    together.take_in(records, nights)
    for night in nights:
        single.refresh(records, night)
        together.refresh(records.limit(0), night)
    found = spark_rows(together.snapshots())
    assert found and sorted(found, key=str) == sorted(spark_rows(single.snapshots()), key=str)
    assert refresh.refresh_views_nightly(spark, odd, nights[3], nights[0], f"{scratch}/none").isEmpty()


def test_a_night_reads_only_the_new_part_of_the_log(spark, odd, scratch, capsys):
    records = read_event_log(spark, odd)
    new = records.where(F.col("log_time") >= F.timestamp_seconds(F.lit(1774396800)))
    new.explain()
    assert "PushedFilters: [IsNotNull(log_time), GreaterThanOrEqual(log_time" in capsys.readouterr().out


def test_nights_are_tallied_without_sorting_and_keep_the_latest_flag(spark, scratch):
    # Events made up for the test: the same user turns from a bot to a person and back.
    def record(offset, day, hour, kind):
        time = dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
        event = {"event_type": "edit", "title": "A", "user_type": kind, "username": "u", "is_revert": False, "language": "Greek", "timestamp": f"{time:%Y-%m-%dT%H:%M:%SZ}"}
        return (0, offset, time, b"edit", json.dumps(event).encode())

    rows = [record(0, 1, 1, "user"), record(1, 1, 2, "bot"), record(2, 2, 1, "bot"), record(3, 2, 2, "user"), record(4, 3, 1, "bot")]
    records = spark.createDataFrame(rows, schema.EVENT_LOG)
    store = refresh.NightlyViews(spark, scratch, merge_after=1)
    flags = []
    for day in (2, 3, 4):
        clock = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
        store.refresh(records, clock)
        found = store.view_rows(int(clock.timestamp()))
        assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
        flags.append({r.scope: (r.counter, r.is_bot) for r in found.where("metric = 'top_users' and scope in ('lang', 'week')").collect()})
    assert flags == [{"lang": (n, bot), "week": (n, bot)} for n, bot in ((2, True), (4, False), (5, True))]
