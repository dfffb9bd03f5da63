"""Revert wars and editor growth against SQL, and the properties that any result must have."""

from __future__ import annotations

import datetime as dt

import pytest

from changelens import schema
from changelens.plans import community
from support import assert_matches_sql

CASES = [
    (community.find_revert_wars, community.FIND_REVERT_WARS_SQL),
    (community.editor_growth, community.EDITOR_GROWTH_SQL),
]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, request, tables, plan, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, tables_dir), sql, tables_dir, plan.__name__)


def _revert(seq, hours, username, title="Page", seconds=0):
    ts = dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours, seconds=seconds)
    return (seq, 0, seq, ts, "edit", seq, "edit", title, username, "user", "English", True, ts)


def test_a_series_ends_after_more_than_a_day(spark, scratch):
    rows = [_revert(1, 0, "a"), _revert(2, 24, "b"), _revert(3, 48, "a", seconds=1), _revert(4, 49, "a"), _revert(5, 49, "b", title="page")]
    wars = community.revert_wars(spark.createDataFrame(rows, schema.WIKI_EVENTS), scratch).collect()
    assert [(w.title, w.reverts, w.users, w.ended_at - w.started_at) for w in wars] == [("Page", 2, 2, dt.timedelta(days=1))]


def test_newcomers_add_up_to_all_users(spark, odd):
    from pyspark.sql import functions as F

    from changelens.sources.tables import read_events

    rows = community.editor_growth(spark, odd).where("scope = 'all'").agg(F.sum("newcomers")).first()[0]
    assert rows == read_events(spark, odd).where("username is not null and ts is not null").select("username").distinct().count()
