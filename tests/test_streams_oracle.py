"""Streaming jobs: final results against batch SQL, and micro-batching, order and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changelens import schema
from changelens.plans import streams as ST
from support import assert_matches_sql, spark_rows

CASES = [
    (ST.source_event_stream, ST.SOURCE_EVENT_STREAM_SQL),
    (ST.stream_normalize, ST.STREAM_NORMALIZE_SQL),
    (ST.stream_running_counts, ST.STREAM_RUNNING_COUNTS_SQL),
    (ST.stream_late_events, ST.STREAM_LATE_EVENTS_SQL),
    (ST.stream_running_top_k, ST.STREAM_RUNNING_TOP_K_SQL),
    (ST.stream_admission_counts, ST.STREAM_ADMISSION_COUNTS_SQL),
    (ST.stream_all_views, ST.STREAM_ALL_VIEWS_SQL),
    (ST.stream_landed_events, ST.STREAM_LANDED_EVENTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, request, tables, plan, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, tables_dir), sql, tables_dir, plan.__name__)


def _split_events(spark, source_dir, folder, parts, order):
    """Copy wiki_events into ``parts`` files, one per micro-batch, in the given row order."""
    events = spark.read.schema(schema.WIKI_EVENTS).parquet(os.path.join(source_dir, "wiki_events.parquet"))
    if order == "arrival_seq":
        bucket = F.ntile(parts).over(Window.orderBy("arrival_seq"))
    else:
        bucket = F.pmod(F.coalesce(F.col(order), F.lit(0)), F.lit(parts))
    staged = events.withColumn("_part", bucket)
    for i, part in enumerate(sorted(r["_part"] for r in staged.select("_part").distinct().collect())):
        staged.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        (name,) = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")]
        os.link(f"{folder}/tmp{i}/{name}", f"{folder}/wiki_events-{i:04d}.parquet")


def _many_batch_views(spark, folder, out, families, metrics, clock=None, retain=8):
    from changelens.streaming import sources as SS, views as SV

    stream = SS.table_stream(spark, folder, "wiki_events", max_files_per_trigger=1, pattern="wiki_events-*.parquet")
    query = SV.start_view_stream(stream, families, f"{out}/views", f"{out}/ck", metrics, clock, retain=retain)
    SV.run_to_end(query)
    return SV.latest_views(spark, f"{out}/views")


@pytest.mark.parametrize("order", ["arrival_seq", "event_id"])
def test_many_micro_batches_equal_batch(spark, odd, scratch, order):
    from changelens.plans import statistics as S

    folder = f"{scratch}/in"
    os.makedirs(folder)
    _split_events(spark, odd, folder, 6, order)
    rows = _many_batch_views(spark, folder, f"{scratch}/out", ["lang", "user-type"], schema.METRICS)
    batch = S.all_views(spark, odd).where("scope IN ('lang', 'user-type')")
    assert sorted(spark_rows(rows), key=str) == sorted(spark_rows(batch), key=str)
    snapshots_written = [d for d in os.listdir(f"{scratch}/out/views") if d.startswith("snapshot=")]
    assert len(snapshots_written) == 6


def test_retention_keeps_only_the_newest_own_snapshots(spark, odd, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    _split_events(spark, odd, folder, 5, "arrival_seq")
    _many_batch_views(spark, folder, f"{scratch}/out", ["lang"], ["edits"], retain=2)
    kept = sorted(d for d in os.listdir(f"{scratch}/out/views") if d.startswith("snapshot="))
    assert kept == ["snapshot=000000000003", "snapshot=000000000004"]


def test_restart_resumes_without_loss_or_repeats(spark, odd, scratch):
    from changelens.plans import statistics as S

    staged = f"{scratch}/all"
    os.makedirs(staged)
    _split_events(spark, odd, staged, 4, "arrival_seq")
    folder = f"{scratch}/in"
    os.makedirs(folder)
    names = sorted(f for f in os.listdir(staged) if f.startswith("wiki_events-"))
    for name in names[:2]:
        os.link(f"{staged}/{name}", f"{folder}/{name}")
    _many_batch_views(spark, folder, f"{scratch}/out", ["lang"], schema.METRICS)
    for name in names[2:]:
        os.link(f"{staged}/{name}", f"{folder}/{name}")
    rows = _many_batch_views(spark, folder, f"{scratch}/out", ["lang"], schema.METRICS)
    again = _many_batch_views(spark, folder, f"{scratch}/out", ["lang"], schema.METRICS)
    batch = S.all_views(spark, odd).where("scope = 'lang'")
    assert sorted(spark_rows(rows), key=str) == sorted(spark_rows(batch), key=str)
    assert sorted(spark_rows(again), key=str) == sorted(spark_rows(rows), key=str)


def test_latest_start_skips_existing_records(spark, odd, scratch):
    rows = ST.source_event_stream(spark, odd, start="latest", out_dir=scratch)
    assert rows.count() == 0


def _split_table(spark, source_dir, name, folder, parts, first, prefix=None):
    """Copy ``name`` into ``parts`` files by row number of ``first``; returns their names in order."""
    table = spark.read.schema(schema.TABLES[name]).parquet(os.path.join(source_dir, f"{name}.parquet"))
    staged = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(*first)))
    names = []
    for part in range(1, parts + 1):
        out = f"{folder}/_tmp_{name}_{part}"
        staged.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(out)
        (file,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        target = f"{prefix or name}-{part:04d}.parquet"
        os.link(f"{out}/{file}", f"{folder}/{target}")
        names.append(target)
    return names


def test_normalize_stream_resumes_without_loss_or_repeats(spark, odd, scratch):
    from changelens.plans import ingest
    from changelens.sources.sse import sse_payloads
    from changelens.sources.tables import read_table
    from changelens.streaming import normalize as SN
    from changelens.streaming import sources as SS

    staged, folder = f"{scratch}/staged", f"{scratch}/in"
    os.makedirs(staged)
    os.makedirs(folder)
    creates = _split_table(spark, odd, "create_frames", staged, 2, ["frame_id"])
    changes = _split_table(spark, odd, "change_frames", staged, 2, ["frame_id"])
    languages = read_table(spark, odd, "languages")

    def run():
        streams = [
            sse_payloads(SS.table_stream(spark, folder, "create_frames", 1, "create_frames-*.parquet"), "create"),
            sse_payloads(SS.table_stream(spark, folder, "change_frames", 1, "change_frames-*.parquet"), "change"),
        ]
        query = SN.start_normalize_stream(streams[0].unionByName(streams[1]), languages, f"{scratch}/log", f"{scratch}/ck")
        query.awaitTermination()

    for name in (creates[0], changes[0]):
        os.link(f"{staged}/{name}", f"{folder}/{name}")
    run()
    for name in (creates[1], changes[1]):
        os.link(f"{staged}/{name}", f"{folder}/{name}")
    run()
    run()
    got = SN.normalized_events(spark, f"{scratch}/log")
    assert got.count() == got.select("feed", "frame_id").distinct().count()
    assert_matches_sql(got, ingest.INGEST_FEEDS_SQL, odd, "stream_normalize restart")
    rejects = SN.rejected_payloads(spark, f"{scratch}/log").select("feed", "frame_id", "reason")
    assert_matches_sql(rejects, f"SELECT feed, frame_id, reason FROM ({ingest.CHECKED_SQL}) WHERE reason IS NOT NULL",
                       odd, "stream_normalize rejects")


def test_log_subscription_resumes_without_loss_or_repeats(spark, odd, scratch):
    from changelens.streaming import sources as SS
    from changelens.streaming import views as SV

    staged, folder = f"{scratch}/staged", f"{scratch}/in"
    os.makedirs(staged)
    os.makedirs(folder)
    names = _split_table(spark, odd, "event_log", staged, 3, ["log_time", "log_partition", "log_offset"])

    def run():
        stream = SS.event_log_stream(spark, folder, pattern="event_log-*.parquet", max_files_per_trigger=1)
        query = (
            stream.writeStream.format("parquet").option("path", f"{scratch}/records")
            .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
        )
        SV.run_to_end(query)

    for i, name in enumerate(names):
        os.link(f"{staged}/{name}", f"{folder}/{name}")
        run()
    run()
    got = spark.read.schema(schema.EVENT_LOG).parquet(f"{scratch}/records")
    assert_matches_sql(got, "SELECT * FROM event_log", odd, "log subscription restart")


def test_latest_start_reads_all_records_that_arrive_later(spark, odd, scratch):
    staged, folder = f"{scratch}/staged", f"{scratch}/event_log.parquet"
    os.makedirs(staged)
    os.makedirs(folder)
    # The later files repeat positions of the first one and come before it in the log.
    names = _split_table(spark, odd, "event_log", staged, 3, [F.desc("log_offset"), "log_partition"])

    def run():
        return ST.source_event_stream(spark, scratch, start="latest", out_dir=f"{scratch}/out")

    os.link(f"{staged}/{names[0]}", f"{folder}/{names[0]}")
    assert run().count() == 0
    for name in names[1:]:
        os.link(f"{staged}/{name}", f"{folder}/{name}")
    os.link(f"{staged}/{names[0]}", f"{folder}/again-{names[0]}")
    expected = sorted(spark_rows(spark.read.schema(schema.EVENT_LOG).parquet(*[f"{staged}/{name}" for name in names])), key=str)
    assert sorted(spark_rows(run()), key=str) == expected
    assert sorted(spark_rows(run()), key=str) == expected


def test_following_the_log_goes_on_after_a_stop(spark, odd, scratch):
    from changelens.streaming import views as SV

    staged, folder = f"{scratch}/staged", f"{scratch}/in"
    os.makedirs(staged)
    os.makedirs(folder)
    names = _split_table(spark, odd, "event_log", staged, 4, ["log_time", "log_partition", "log_offset"])
    os.link(f"{staged}/{names[0]}", f"{folder}/{names[0]}")

    def follow(new):
        query = ST.follow_log(spark, folder, f"{scratch}/out", "0 seconds", "event_log-*.parquet")
        for name in new:
            os.link(f"{staged}/{name}", f"{folder}/{name}")
            query.processAllAvailable()
            assert query.isActive
        query.stop()

    follow(names[1:3])
    os.link(f"{staged}/{names[3]}", f"{folder}/{names[3]}")
    follow([])
    query = ST.follow_log(spark, folder, f"{scratch}/out", "0 seconds", "event_log-*.parquet")
    query.processAllAvailable()
    query.stop()
    for name in names[1:]:
        os.makedirs(f"{scratch}/later/event_log.parquet", exist_ok=True)
        os.link(f"{staged}/{name}", f"{scratch}/later/event_log.parquet/{name}")
    whole = ST.stream_all_views(spark, f"{scratch}/later")
    assert sorted(spark_rows(SV.latest_views(spark, f"{scratch}/out/views")), key=str) == sorted(spark_rows(whole), key=str)


def test_a_stopped_stream_answers_with_every_name(spark, odd, scratch):
    published = ST.all_views_stream(spark, odd, scratch)
    answer = ST.ask_stream(spark, scratch)
    top = answer.where("rank is null or rank <= 5")
    assert sorted(spark_rows(top), key=str) == sorted(spark_rows(published), key=str)
    lists = answer.where("rank is not null").groupBy("scope", "metric", "group_key").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.countDistinct("rank").alias("ranks"))
    assert lists.where("n != last or n != ranks").count() == 0 and lists.where("n > 5").count() > 0
    with pytest.raises(ValueError):
        from changelens.streaming import views as SV

        SV.stored_tallies(spark, f"{scratch}/checkpoint", ["hour"])


def test_event_times_do_not_depend_on_batches_or_restarts(spark, odd, scratch, monkeypatch):
    from changelens.operators.fallback import event_time_fallback
    from changelens.sources.keyed_log import decode_values, read_event_log
    from changelens.streaming import event_time

    staged, folder = f"{scratch}/staged", f"{scratch}/in"
    os.makedirs(staged)
    os.makedirs(folder)
    names = _split_table(spark, odd, "event_log", staged, 5, ["log_offset", "log_partition"])
    run = lambda: ST.event_times_stream(spark, folder, f"{scratch}/out", 1, "event_log-*.parquet")
    for name in names[:3]:
        os.link(f"{staged}/{name}", f"{folder}/{name}")
    first = sorted(spark_rows(run()), key=str)
    for name in names[3:]:
        os.link(f"{staged}/{name}", f"{folder}/{name}")

    # A batch that fails after it has written its times is replayed.
    write_once = event_time.snapshots.write_once

    def fail(rows, root, batch):
        if root.endswith("carried"):
            raise OSError("made up for the test")
        return write_once(rows, root, batch)

    with monkeypatch.context() as patch:
        patch.setattr(event_time.snapshots, "write_once", fail)
        with pytest.raises(Exception):
            run()
    found = sorted(spark_rows(run()), key=str)
    assert not set(first) - set(found)
    whole = event_time_fallback(decode_values(read_event_log(spark, odd)).select("log_partition", "log_offset", "ts"))
    assert found == sorted(spark_rows(whole.select("log_partition", "log_offset", "event_time", "used_fallback")), key=str)


def test_admission_horizons_over_many_micro_batches(spark, odd, scratch):
    folder = f"{scratch}/in"
    os.makedirs(folder)
    _split_events(spark, odd, folder, 5, "event_id")
    rows = _many_batch_views(spark, folder, f"{scratch}/out", ["time"], schema.COUNT_METRICS, clock=F.col("ingest_ts"))
    counts = rows.select(F.col("scope").alias("horizon"), "metric", "group_key", F.col("counter").alias("event_count"))
    assert_matches_sql(counts, ST.STREAM_ADMISSION_COUNTS_SQL, odd, "admission over micro-batches")
