"""Every statistics plan against its DuckDB statement on the same tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from changelens.plans import log, reports, statistics as S
from support import assert_matches_sql, spark_rows

CASES = [
    (S.count_by_key, S.COUNT_BY_KEY_SQL),
    (S.count_edit_by_lang, S.EDITS_BY_LANGUAGE_SQL),
    (S.count_new_by_lang, S.NEW_PAGES_BY_LANGUAGE_SQL),
    (S.count_revert_by_lang, S.REVERTS_BY_LANGUAGE_SQL),
    (S.count_edit_by_user_type, S.EDITS_BY_USER_TYPE_SQL),
    (S.count_new_by_user_type, S.NEW_PAGES_BY_USER_TYPE_SQL),
    (S.count_revert_by_user_type, S.REVERTS_BY_USER_TYPE_SQL),
    (S.count_edit_by_horizon, S.RECENT_EDITS_SQL),
    (S.count_new_by_horizon, S.RECENT_NEW_PAGES_SQL),
    (S.count_revert_by_horizon, S.RECENT_REVERTS_SQL),
    (S.share_of_total, S.SHARE_OF_TOTAL_SQL),
    (S.horizon_summary, S.HORIZON_SUMMARY_SQL),
    (S.repaired_horizon_counts, S.REPAIRED_HORIZON_COUNTS_SQL),
    (S.event_time_fallback, S.EVENT_TIME_FALLBACK_SQL),
    (S.filter_event_type, S.FILTER_EVENT_TYPE_SQL),
    (S.filter_reverts, S.FILTER_REVERTS_SQL),
    (S.filter_recency, S.FILTER_RECENCY_SQL),
    (S.rekey_by_scope, S.REKEY_BY_SCOPE_SQL),
    (S.project_user_activity, S.PROJECT_USER_ACTIVITY_SQL),
    (S.project_page_activity, S.PROJECT_PAGE_ACTIVITY_SQL),
    (S.classify_user_type, S.CLASSIFY_USER_TYPE_SQL),
    (S.event_age, S.EVENT_AGE_SQL),
    (S.tally_pages, S.TALLY_PAGES_SQL),
    (S.tally_users, S.TALLY_USERS_SQL),
    (S.top_k_per_group, S.TOP_K_PER_GROUP_SQL),
    (S.top_users_by_lang, S.TOP_USERS_BY_LANGUAGE_SQL),
    (S.top_users_by_user_type, S.TOP_USERS_BY_USER_TYPE_SQL),
    (S.top_users_by_horizon, S.TOP_USERS_BY_HORIZON_SQL),
    (S.top_pages_by_lang, S.TOP_PAGES_BY_LANGUAGE_SQL),
    (S.top_pages_by_user_type, S.TOP_PAGES_BY_USER_TYPE_SQL),
    (S.top_pages_by_horizon, S.TOP_PAGES_BY_HORIZON_SQL),
    (S.all_views, S.ALL_VIEWS_SQL),
    (S.scope_all, S.SCOPE_ALL_SQL),
    (reports.report_count, reports.REPORT_COUNT_SQL),
    (reports.report_revert, reports.REPORT_REVERT_SQL),
    (reports.report_top_users, reports.REPORT_TOP_USERS_SQL),
    (reports.report_top_pages, reports.REPORT_TOP_PAGES_SQL),
]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, request, tables, plan, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, tables_dir), sql, tables_dir, plan.__name__)


def test_shares_sum_to_100(spark, sf_0_01):
    sums = S.share_of_total(spark, sf_0_01).groupBy("scope", "metric").agg(F.sum("pct").alias("s")).collect()
    assert sums and all(abs(r["s"] - 100.0) < 1e-9 for r in sums)


def test_horizons_nest(spark, sf_0_01):
    rows = {r["horizon"]: r for r in S.horizon_summary(spark, sf_0_01).collect()}
    order = ["hour", "week", "month", "year"]
    for a, b in zip(order, order[1:]):
        for col in ("events", "edits", "new_pages", "reverts"):
            assert rows[a][col] <= rows[b][col]
    for r in rows.values():
        assert r["edits"] + r["new_pages"] <= r["events"]


def test_all_views_counts_match_single_views(spark, sf_0_01):
    combined = S.all_views(spark, sf_0_01).where("rank IS NULL")
    single = S.count_edit_by_lang(spark, sf_0_01)
    a = sorted(spark_rows(combined.where("scope = 'lang' AND metric = 'edits'").select("group_key", "counter")))
    assert a == sorted(spark_rows(single))


def test_results_ignore_partitioning(spark, sf_0_01):
    from changelens.operators import views
    from changelens.sources.tables import read_events

    events = read_events(spark, sf_0_01)
    one = views.compute_views(events.repartition(1), ["lang", "hour", "year"], as_of="2026-04-01T00:00:00Z")
    many = views.compute_views(events.repartition(13, "username"), ["lang", "hour", "year"], as_of="2026-04-01T00:00:00Z")
    assert sorted(spark_rows(one), key=str) == sorted(spark_rows(many), key=str)


def test_report_arguments_are_checked(spark, sf_0_001):
    with pytest.raises(ValueError):
        reports.report_count(spark, sf_0_001, "Edit", "lang")
    with pytest.raises(ValueError):
        reports.report_count(spark, sf_0_001, "edit", "day")
    with pytest.raises(ValueError):
        reports.report_top_users(spark, sf_0_001, "language")
    alias = spark_rows(reports.report_count(spark, sf_0_001, "create", "lang"))
    assert sorted(alias) == sorted(spark_rows(reports.report_count(spark, sf_0_001, "new", "lang")))


@pytest.mark.parametrize("tables", ["sf_0_001", "odd"])
def test_stored_answers_and_replays_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    for plan, sql in ((reports.answer_routes_from_store, reports.ANSWER_ROUTES_FROM_STORE_SQL), (log.drop_replayed_events, log.DROP_REPLAYED_EVENTS_SQL)):
        assert_matches_sql(plan(spark, tables_dir), sql, tables_dir, plan.__name__)


def test_dropping_replays_twice_drops_nothing_more(spark, odd, scratch):
    once = log.drop_replayed_events(spark, odd, scratch)
    assert once.agg(F.sum("deliveries")).first()[0] == reports.read_events(spark, odd).count() > once.count()
    twice = log.drop_replayed_events(spark, scratch)
    assert sorted(map(str, twice.drop("deliveries").collect())) == sorted(map(str, once.drop("deliveries").collect()))


def _documents(bodies) -> dict:
    parts = {}
    for r in bodies.orderBy("route", "part").collect():
        parts[r["route"]] = parts.get(r["route"], "") + r["body"]
    return {route: json.loads(body) for route, body in parts.items()}


def _users(rows) -> dict:
    top = {}
    for r in rows.orderBy("rank").collect():
        top.setdefault(r["group_key"], []).append({"name": r["name"], "counter": r["counter"], "isBot": r["is_bot"]})
    return top


@pytest.mark.parametrize("part_groups", [10_000, 3])
def test_report_bodies_agree_with_the_reports(spark, sf_0_001, monkeypatch, part_groups):
    monkeypatch.setattr(reports, "PART_GROUPS", part_groups)
    bodies = _documents(reports.publish_report_snapshot(spark, sf_0_001))
    assert len(bodies) == 35
    for scope in ("lang", "year", "all"):
        expected = {r["group_key"]: [r["event_count"], pytest.approx(r["pct"])] for r in reports.report_count(spark, sf_0_001, scope=scope).collect()}
        assert bodies[f"count/edit/{scope}"] == expected
        assert bodies[f"mostActiveUsers/{scope}"] == _users(reports.report_top_users(spark, sf_0_001, scope))


def test_bodies_of_empty_views(spark, sf_0_001):
    rows = reports.views.compute_views(reports.read_events(spark, sf_0_001).limit(0), ["lang"])
    bodies = _documents(reports.route_bodies(rows, ["lang"]))
    assert bodies.pop("count-revert/lang") == "No Revert actions recorded"
    assert list(bodies.values()) == [{}] * 4


def test_leaderboard_as_one_json_text(spark, sf_0_001, odd, tmp_path):
    for tables in (sf_0_001, odd):
        (row,) = reports.report_top_users_json(spark, tables).collect()
        expected = _users(reports.report_top_users(spark, tables))
        assert row["body"] == json.dumps(dict(sorted(expected.items())), ensure_ascii=False, separators=(",", ":"))
    # Made up for the test: a name with every kind of character that JSON escapes.
    events = reports.read_events(spark, sf_0_001).limit(1).withColumns({"username": F.lit('a"\\/\n\x1fé😀'), "language": F.lit("[x]")})
    events.write.parquet(f"{tmp_path}/wiki_events.parquet")
    (row,) = reports.report_top_users_json(spark, str(tmp_path)).collect()
    assert row["body"].startswith('{"[x]":[{"name":"a\\"\\\\/\\n\\u001Fé😀","counter":1,"isBot":')
    events.limit(0).write.parquet(f"{tmp_path}/none/wiki_events.parquet")
    assert reports.report_top_users_json(spark, f"{tmp_path}/none").first()["body"] == "{}"


def test_routes_are_answered_from_stored_views(spark, sf_0_001, scratch):
    first = reports.answer_routes_from_store(spark, sf_0_001, scratch)
    # Without tables to read, the answers can only come from the store.
    again = reports.answer_routes_from_store(spark, f"{scratch}/no-tables", scratch)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    stored = spark_rows(log.maintain_views(spark, sf_0_001))
    assert first.count() == len(stored)
    sums = first.where("path like 'count%'").groupBy("path").agg(F.sum("pct").alias("pct")).collect()
    assert sums and all(r["pct"] == pytest.approx(100) for r in sums)


_HORIZON_SECONDS = {"hour": 3600, "week": 604800, "month": 2592000, "year": 31536000}
_PREDICATES = {"edit": "event_type = 'edit'", "new": "event_type = 'new'", "create": "event_type = 'new'",
               "revert": "coalesce(is_revert, false)"}


def _report_sql(kind: str, scope: str) -> str:
    where = _PREDICATES[kind]
    if scope in _HORIZON_SECONDS:
        key, where = "record_key", where + (
            f" AND ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL {_HORIZON_SECONDS[scope]} SECOND")
    else:
        key = {"lang": "language", "user-type": "user_type", "all": "'all'"}[scope]
    return (f"SELECT {key} AS group_key, count(*) AS event_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct "
            f"FROM wiki_events WHERE {key} IS NOT NULL AND {where} GROUP BY {key}")


def _top_sql(metric: str, scope: str, k: int) -> str:
    name = "username" if metric == "top_users" else "title"
    bot = ", arg_max(coalesce(user_type = 'bot', false), arrival_seq) AS is_bot" if metric == "top_users" else ""
    where = f"{name} IS NOT NULL"
    if scope in _HORIZON_SECONDS:
        key = "record_key"
        where += f" AND ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL {_HORIZON_SECONDS[scope]} SECOND"
    else:
        key = {"lang": "language", "user-type": "user_type", "all": "'all'"}[scope]
    return (f"SELECT group_key, rank, name, counter{', is_bot' if bot else ''} FROM ("
            f" SELECT *, row_number() OVER (PARTITION BY group_key ORDER BY counter DESC, name ASC) AS rank FROM ("
            f"  SELECT {key} AS group_key, {name} AS name, count(*) AS counter{bot} FROM wiki_events"
            f"  WHERE {key} IS NOT NULL AND {where} GROUP BY ALL)) WHERE rank <= {k}")


@pytest.mark.parametrize("scope", ["lang", "user-type", "hour", "week", "month", "year", "all"])
def test_report_routes_for_every_scope(spark, sf_0_01, scope):
    for kind in ("edit", "new", "create"):
        assert_matches_sql(reports.report_count(spark, sf_0_01, kind, scope), _report_sql(kind, scope), sf_0_01, f"{kind}/{scope}")
    assert_matches_sql(reports.report_revert(spark, sf_0_01, scope), _report_sql("revert", scope), sf_0_01, f"revert/{scope}")
    assert_matches_sql(reports.report_top_users(spark, sf_0_01, scope, k=3), _top_sql("top_users", scope, 3), sf_0_01, scope)
    assert_matches_sql(reports.report_top_pages(spark, sf_0_01, scope), _top_sql("top_pages", scope, 5), sf_0_01, scope)


@pytest.mark.parametrize("event_type,stored", [("new", "new"), ("create", "new")])
def test_filter_event_type_arguments(spark, sf_0_01, event_type, stored):
    assert_matches_sql(S.filter_event_type(spark, sf_0_01, event_type),
                       f"SELECT * FROM wiki_events WHERE event_type = '{stored}'", sf_0_01, event_type)
    with pytest.raises(ValueError):
        S.filter_event_type(spark, sf_0_01, "log")


@pytest.mark.parametrize("horizon,seconds", list(_HORIZON_SECONDS.items()))
def test_filter_recency_horizons(spark, sf_0_01, horizon, seconds):
    sql = f"SELECT * FROM wiki_events WHERE ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL {seconds} SECOND"
    assert_matches_sql(S.filter_recency(spark, sf_0_01, horizon=horizon), sql, sf_0_01, horizon)
