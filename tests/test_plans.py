"""Physical-plan properties: pushdown, pruning, one scan, bounded top-k, no Python."""

from __future__ import annotations

import pytest

from changelens.plans import ingest, reports, statistics as S


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_PLANS = [
    S.count_by_key, S.count_edit_by_lang, S.count_revert_by_horizon, S.share_of_total, S.horizon_summary,
    S.repaired_horizon_counts, S.top_users_by_lang, S.top_pages_by_horizon, S.all_views, S.scope_all,
    reports.report_count, reports.report_top_users, ingest.route_by_schema, ingest.normalize_page_create,
    ingest.language_first_match, ingest.language_mislabel_audit, ingest.namespace_labels,
]


@pytest.mark.parametrize("plan", LAZY_PLANS, ids=[p.__name__ for p in LAZY_PLANS])
def test_no_python_evaluation(spark, sf_0_001, plan):
    text = plan_text(plan(spark, sf_0_001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_all_views_scans_once_and_limits_before_the_shuffle(spark, sf_0_001):
    text = plan_text(S.all_views(spark, sf_0_001))
    assert text.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.count("Exchange hashpartitioning") == 2


def test_views_over_the_log_are_tallied_without_sorting(spark, sf_0_001, scratch):
    from changelens.plans import log as L

    landed = L.land_events_by_date(spark, sf_0_001, out_dir=scratch)
    text = plan_text(L.log_views(landed))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_all_views_deals_events_in_parts_of_even_size(spark, sf_0_001):
    # A task's tallies would otherwise grow with the size of the files.
    assert "REBALANCE_PARTITIONS" in plan_text(S.all_views(spark, sf_0_001))


@pytest.mark.parametrize("plan", [S.count_edit_by_lang, S.count_revert_by_user_type, S.count_new_by_horizon], ids=lambda p: p.__name__)
def test_counts_shuffle_once(spark, sf_0_001, plan):
    text = plan_text(plan(spark, sf_0_001))
    assert text.count("Exchange") == 1 and "Window" not in text and "SortAggregate" not in text


def test_filters_reach_the_scan(spark, sf_0_001):
    recency = plan_text(S.filter_recency(spark, sf_0_001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in recency
    edits = plan_text(S.filter_event_type(spark, sf_0_001))
    assert "EqualTo(event_type,edit)" in edits
    horizon = plan_text(S.count_edit_by_horizon(spark, sf_0_001))
    assert "GreaterThanOrEqual(ts," in horizon and "EqualTo(event_type,edit)" in horizon


def test_only_needed_columns_are_read(spark, sf_0_001):
    text = plan_text(S.count_edit_by_lang(spark, sf_0_001))
    assert "ReadSchema: struct<event_type:string,language:string>" in text


def test_landed_table_prunes_dates(spark, sf_0_001, scratch):
    from changelens.plans import log as L
    from changelens.operators import views

    landed = L.land_events_by_date(spark, sf_0_001, out_dir=scratch)
    text = plan_text(views.count_views(landed, ["week"], ["edits"], "2026-04-01T00:00:00Z"))
    assert "PartitionFilters: [isnotnull(event_date" in text and "(event_date" in text


def test_shares_reuse_the_counts_instead_of_reading_twice(spark, sf_0_001):
    df = reports.report_count(spark, sf_0_001)
    df.collect()
    final = plan_text(df)
    assert "isFinalPlan=true" in final and "ReusedExchange" in final


def test_each_payload_is_parsed_once(spark, sf_0_001):
    from changelens.plans import log

    # One parse site above the union of both feeds, not one per filter or column.
    # Once for the value, and once behind a condition: only texts with two closing braces in a row are checked again.
    assert plan_text(ingest.normalize_page_create(spark, sf_0_001)).count("parseJson") == 2
    # Once for the value, and once behind a condition: only texts with two closing braces in a row are checked again.
    assert plan_text(log.parse_event_time(spark, sf_0_001)).count("parseJson") == 2
