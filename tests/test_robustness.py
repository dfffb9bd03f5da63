"""Odd JSON, folder tables, empty tables, repeated runs and landing in any order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from changelens import schema
from changelens.operators import normalize as N
from changelens.plans import ingest, log, streams
from changelens.sources.keyed_log import decode_values, read_event_log
from support import spark_rows


def test_exactly_the_json_objects_are_decoded(spark):
    # Values made up for the test, most of them deliberately broken.
    values = {
        '{"event_id":1}': 1, ' {"event_id":2} \n': 2, '{"event_id":3,"event_id":4}': 4, '{"event_id":5,"more":{"a":{}}}': 5,
        '{"event_id":1} garbage': None, '{"event_id":1}{"event_id":2}': None, '{"event_id":1}]': None, '{"event_id":1}}': None,
        '{"event_id":1}}]': None, '{"event_id":1}]}': None, '[{"event_id":1}]': None, '{"event_id":1': None, "": None,
    }
    rows = decode_values(spark.createDataFrame([(v, v) for v in values], "id string, value string"), key_col=None).collect()
    assert {r["id"]: r["event_id"] for r in rows} == values
    assert {r["id"] for r in rows if r["_reason"]} == {v for v, found in values.items() if found is None}


def test_only_json_true_marks_a_bot(spark):
    flags = {"true": "bot", "false": "user", '"true"': "user", "1": "user", "null": "user"}
    payload = '{"$schema":"/change","meta":{"uri":"https://qa.site.example/x","dt":"2031-01-01T00:00:00Z"},"id":1,"title":"t","user":"%s","bot":%s}'
    rows = spark.createDataFrame([(payload % (flag.replace('"', "'"), flag),) for flag in flags], "payload string")
    parsed = N.normalize_fields(N.payload_fields(N.parse_payloads(rows)), spark.createDataFrame([], schema.LANGUAGES))
    assert {r["username"].replace("'", '"'): r["user_type"] for r in parsed.collect()} == flags


def test_event_time_ends_with_its_zone(spark):
    from changelens.functions.time import parse_event_time

    rows = spark.createDataFrame([("2031-01-01T00:00:06Z",), ("2031-01-01T00:00:06Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time(F.col("t"))).collect()] == [False, True]


@pytest.fixture(scope="module")
def as_folders(spark, odd, tmp_path_factory):
    """The tables, each as a folder of several part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in schema.TABLES:
        spark.read.schema(schema.TABLES[name]).parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [streams.source_event_stream, streams.stream_running_counts, streams.stream_normalize])
def test_streams_read_folder_tables(spark, odd, as_folders, job):
    whole = sorted(spark_rows(job(spark, odd)), key=str)
    assert whole and sorted(spark_rows(job(spark, as_folders)), key=str) == whole


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, columns in schema.TABLES.items():
        spark.createDataFrame([], columns).write.parquet(f"{root}/{name}.parquet")
    return root


WRITING_JOBS = [
    log.decode_events, log.load_keyed_lines, log.sink_keyed_json, log.land_events_by_date, log.maintain_views, log.scan_materialized_view,
    log.merge_view_increment, ingest.reject_invalid_records, ingest.ingest_feeds, ingest.produce_event_quota,
]


@pytest.mark.parametrize("job", WRITING_JOBS, ids=lambda job: job.__name__)
def test_writing_jobs_run_again_and_on_empty_tables(spark, sf_0_001, empty_tables, scratch, job):
    first = sorted(spark_rows(job(spark, sf_0_001, out_dir=scratch)), key=str)
    assert sorted(spark_rows(job(spark, sf_0_001, out_dir=scratch)), key=str) == first
    assert job(spark, empty_tables, out_dir=os.path.join(scratch, "empty")).count() == 0


def test_slices_land_in_any_order(spark, odd, scratch):
    records = read_event_log(spark, odd)
    at_once = log.land_events(records, f"{scratch}/a", f"{scratch}/a_rejects")
    middle = records.agg(F.percentile_approx("log_offset", 0.5)).first()[0]
    log.land_events(records.where(F.col("log_offset") >= middle), f"{scratch}/b", f"{scratch}/b_rejects")
    in_parts = log.land_events(records, f"{scratch}/b", f"{scratch}/b_rejects")
    assert sorted(spark_rows(in_parts), key=str) == sorted(spark_rows(at_once), key=str)


def test_restarted_stream_equals_an_uninterrupted_one(spark, odd):
    from support import assert_matches_sql

    assert_matches_sql(streams.stream_restart(spark, odd), streams.STREAM_RESTART_SQL, odd, "stream_restart")
