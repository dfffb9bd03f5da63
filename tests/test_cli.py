"""The command-line runner."""

from __future__ import annotations

import pytest

from changelens.__main__ import jobs, main


def test_every_plan_is_a_job():
    names = set(jobs())
    assert {"all_views", "report_count", "ingest_feeds", "maintain_views", "stream_all_views"} <= names
    assert len(names) >= 69


def test_a_job_writes_its_result(spark, sf_0_001, scratch):
    main(["report_count", sf_0_001, "--scope", "user-type", "--output", f"{scratch}/out"])
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert {r["group_key"] for r in rows} <= {"bot", "user"} and rows


def test_options_a_job_does_not_take_are_refused(sf_0_001):
    with pytest.raises(SystemExit):
        main(["count_by_key", sf_0_001, "--scope", "lang"])


def test_parameters_reach_the_job(spark, sf_0_001, scratch):
    main(["report_top_users", sf_0_001, "--scope", "user-type", "--k", "2", "--output", f"{scratch}/top"])
    ranks = {r["rank"] for r in spark.read.parquet(f"{scratch}/top").collect()}
    assert ranks == {1, 2}
    main(["report_count", sf_0_001, "--event-type", "new", "--scope", "all", "--output", f"{scratch}/new"])
    (row,) = spark.read.parquet(f"{scratch}/new").collect()
    assert row["group_key"] == "all" and row["pct"] == 100.0
