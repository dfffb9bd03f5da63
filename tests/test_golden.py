"""A small scenario whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from changelens import schema
from changelens.operators import views
from changelens.plans import reports

UTC = dt.timezone.utc
NEWEST = dt.datetime(2031, 3, 10, 12, 0, tzinfo=UTC)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)

# Made up for the test: who, author kind, page, language, age, event type, revert.
SCENARIO = [
    ("Mora", "user", "Lake", "Norse", 10 * MINUTE, "edit", False),
    ("Mora", "user", "Lake", "Norse", 2 * DAY, "edit", True),
    ("Mora", "user", "River", "Tamil", 40 * DAY, "new", False),
    ("Pell", "bot", "River", "Norse", 3 * HOUR, "edit", False),
    ("Pell", "bot", "Lake", "Tamil", 30 * MINUTE, "new", False),
    ("Quill", "user", "River", "Tamil", 8 * DAY, "edit", True),
    ("Quill", "user", "River", "Tamil", 400 * DAY, "edit", False),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        dict(
            arrival_seq=i, log_partition=0, log_offset=i, ingest_ts=NEWEST, record_key=kind, event_id=i, event_type=kind,
            title=page, username=name, user_type=author, language=language, is_revert=revert, ts=NEWEST - age,
        )
        for i, (name, author, page, language, age, kind, revert) in enumerate(SCENARIO, start=1)
    ]
    return spark.createDataFrame(rows, schema.WIKI_EVENTS)


def shares(df):
    return {r["group_key"]: (r["event_count"], round(r["pct"], 4)) for r in df.collect()}


def leaders(df):
    board = {}
    for r in df.orderBy("group_key", "rank").collect():
        board.setdefault(r["group_key"], []).append((r["name"], r["counter"]))
    return board


def test_counts_and_shares(events):
    assert shares(reports.count_report(events, "edit", "lang", NEWEST)) == {"Norse": (3, 60.0), "Tamil": (2, 40.0)}
    assert shares(reports.count_report(events, "new", "lang", NEWEST)) == {"Tamil": (2, 100.0)}
    assert shares(reports.revert_report(events, "lang", NEWEST)) == {"Norse": (1, 50.0), "Tamil": (1, 50.0)}
    assert shares(reports.count_report(events, "edit", "user-type", NEWEST)) == {"user": (4, 80.0), "bot": (1, 20.0)}


def test_leaderboards(events):
    users = lambda scope: leaders(reports.leaderboard_report(events, "top_users", scope, NEWEST))
    assert users("lang") == {"Norse": [("Mora", 2), ("Pell", 1)], "Tamil": [("Quill", 2), ("Mora", 1), ("Pell", 1)]}
    assert users("user-type") == {"user": [("Mora", 3), ("Quill", 2)], "bot": [("Pell", 2)]}
    pages = leaders(reports.leaderboard_report(events, "top_pages", "lang", NEWEST))
    assert pages == {"Norse": [("Lake", 2), ("River", 1)], "Tamil": [("River", 3), ("Lake", 1)]}


def test_horizon_totals(events):
    rows = {r["horizon"]: (r["events"], r["edits"], r["reverts"]) for r in views.horizon_summary(events, NEWEST).collect()}
    assert rows == {"hour": (2, 1, 0), "week": (4, 3, 1), "month": (5, 4, 2), "year": (6, 4, 2)}
