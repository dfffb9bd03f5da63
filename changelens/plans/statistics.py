"""Activity statistics over the canonical event table.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected. The ``*_SQL`` constants state the same
answers in DuckDB SQL over views named after the tables, and the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.time import Clock, age_micros, horizon_flags
from changelens.operators import activity, fallback, filters, views
from changelens.plans.common import REPORT_CLOCK, SQL_CLOCK, SQL_HORIZONS, SQL_IS_BOT
from changelens.schema import COUNT_METRICS, DIMENSION_SCOPES, TIME_SCOPES, TOP_K
from changelens.sources.tables import read_events

_METRIC_SQL = {
    "edits": "event_type = 'edit'",
    "news": "event_type = 'new'",
    "reverts": "coalesce(is_revert, false)",
}
_KEY_SQL = {"lang": "language", "user-type": "user_type"}


# --- counts ---------------------------------------------------------------


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of any type per record key."""
    return (
        read_events(spark, tables_dir)
        .where(F.col("record_key").isNotNull())
        .groupBy(F.col("record_key").alias("group_key"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


COUNT_BY_KEY_SQL = """
SELECT record_key AS group_key, count(*) AS event_count
FROM wiki_events WHERE record_key IS NOT NULL GROUP BY record_key
"""


def _dimension_count(spark: SparkSession, tables_dir: str, scope: str, metric: str) -> DataFrame:
    return views.count_view(read_events(spark, tables_dir), scope, metric).select("group_key", "event_count")


def _horizon_count(spark: SparkSession, tables_dir: str, metric: str, as_of: Clock) -> DataFrame:
    counts = views.count_views(read_events(spark, tables_dir), TIME_SCOPES, [metric], as_of)
    return counts.select(F.col("scope").alias("horizon"), "group_key", "event_count")


def count_edit_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per language."""
    return _dimension_count(spark, tables_dir, "lang", "edits")


def count_new_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New pages per language."""
    return _dimension_count(spark, tables_dir, "lang", "news")


def count_revert_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverts per language."""
    return _dimension_count(spark, tables_dir, "lang", "reverts")


def count_edit_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits by bots and by people."""
    return _dimension_count(spark, tables_dir, "user-type", "edits")


def count_new_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New pages by bots and by people."""
    return _dimension_count(spark, tables_dir, "user-type", "news")


def count_revert_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverts by bots and by people."""
    return _dimension_count(spark, tables_dir, "user-type", "reverts")


def count_edit_by_horizon(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Recent edits per record key for each trailing period."""
    return _horizon_count(spark, tables_dir, "edits", as_of)


def count_new_by_horizon(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Recent new pages per record key for each trailing period."""
    return _horizon_count(spark, tables_dir, "news", as_of)


def count_revert_by_horizon(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Recent reverts per record key for each trailing period."""
    return _horizon_count(spark, tables_dir, "reverts", as_of)


def _dimension_count_sql(scope: str, metric: str) -> str:
    key = _KEY_SQL[scope]
    return (
        f"SELECT {key} AS group_key, count(*) AS event_count FROM wiki_events "
        f"WHERE {key} IS NOT NULL AND {_METRIC_SQL[metric]} GROUP BY {key}"
    )


def _horizon_count_sql(metric: str) -> str:
    return (
        f"SELECT h.horizon, e.record_key AS group_key, count(*) AS event_count "
        f"FROM wiki_events e JOIN {SQL_HORIZONS} ON e.ts >= {SQL_CLOCK} - to_seconds(h.seconds) "
        f"WHERE e.record_key IS NOT NULL AND {_METRIC_SQL[metric].replace('event_type', 'e.event_type').replace('is_revert', 'e.is_revert')} "
        f"GROUP BY h.horizon, e.record_key"
    )


EDITS_BY_LANGUAGE_SQL = _dimension_count_sql("lang", "edits")
NEW_PAGES_BY_LANGUAGE_SQL = _dimension_count_sql("lang", "news")
REVERTS_BY_LANGUAGE_SQL = _dimension_count_sql("lang", "reverts")
EDITS_BY_USER_TYPE_SQL = _dimension_count_sql("user-type", "edits")
NEW_PAGES_BY_USER_TYPE_SQL = _dimension_count_sql("user-type", "news")
REVERTS_BY_USER_TYPE_SQL = _dimension_count_sql("user-type", "reverts")
RECENT_EDITS_SQL = _horizon_count_sql("edits")
RECENT_NEW_PAGES_SQL = _horizon_count_sql("news")
RECENT_REVERTS_SQL = _horizon_count_sql("reverts")


def share_of_total(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Every count view with each group's percentage of its own view's total."""
    counts = views.count_views(read_events(spark, tables_dir), DIMENSION_SCOPES + TIME_SCOPES, COUNT_METRICS, as_of)
    return views.share_of_total(counts).select("scope", "metric", "group_key", "event_count", "pct")


def _all_count_views_sql() -> str:
    parts = []
    for scope, key in _KEY_SQL.items():
        for metric, predicate in _METRIC_SQL.items():
            parts.append(
                f"SELECT '{scope}' AS scope, '{metric}' AS metric, {key} AS group_key, count(*) AS event_count "
                f"FROM wiki_events WHERE {key} IS NOT NULL AND {predicate} GROUP BY {key}"
            )
    for metric, predicate in _METRIC_SQL.items():
        parts.append(
            f"SELECT h.horizon AS scope, '{metric}' AS metric, e.record_key AS group_key, count(*) AS event_count "
            f"FROM wiki_events e JOIN {SQL_HORIZONS} ON e.ts >= {SQL_CLOCK} - to_seconds(h.seconds) "
            f"WHERE e.record_key IS NOT NULL AND {predicate} GROUP BY h.horizon, e.record_key"
        )
    return "\nUNION ALL\n".join(parts)


ALL_COUNT_VIEWS_SQL = _all_count_views_sql()

SHARE_OF_TOTAL_SQL = f"""
WITH c AS ({ALL_COUNT_VIEWS_SQL})
SELECT scope, metric, group_key, event_count,
       100.0 * event_count / sum(event_count) OVER (PARTITION BY scope, metric) AS pct
FROM c
"""


def horizon_summary(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Recent events, edits, new pages and reverts per horizon; the nesting check."""
    return views.horizon_summary(read_events(spark, tables_dir), as_of)


HORIZON_SUMMARY_SQL = f"""
SELECT h.horizon,
       count(e.ts) AS events,
       count_if(e.event_type = 'edit') AS edits,
       count_if(e.event_type = 'new') AS new_pages,
       count_if(coalesce(e.is_revert, false)) AS reverts
FROM {SQL_HORIZONS}
LEFT JOIN wiki_events e
  ON e.record_key IS NOT NULL AND e.ts >= {SQL_CLOCK} - to_seconds(h.seconds)
GROUP BY h.horizon
"""


def repaired_horizon_counts(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Horizon counts after filling missing event times from the partition's stream time."""
    repaired = fallback.event_time_fallback(read_events(spark, tables_dir))
    counts = views.count_views(repaired, TIME_SCOPES, COUNT_METRICS, as_of, ts_col="event_time")
    return counts.select(F.col("scope").alias("horizon"), "metric", "group_key", "event_count")


EVENT_TIME_FALLBACK_SQL = """
SELECT arrival_seq,
       coalesce(ts, max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_time,
       ts IS NULL AS used_fallback
FROM wiki_events
"""

REPAIRED_HORIZON_COUNTS_SQL = f"""
WITH r AS (
  SELECT record_key, event_type, is_revert,
         coalesce(ts, max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS event_time
  FROM wiki_events),
m(metric) AS (VALUES ('edits'), ('news'), ('reverts'))
SELECT h.horizon, m.metric, r.record_key AS group_key, count(*) AS event_count
FROM r JOIN {SQL_HORIZONS} ON r.event_time >= {SQL_CLOCK} - to_seconds(h.seconds)
JOIN m ON (m.metric = 'edits' AND r.event_type = 'edit')
       OR (m.metric = 'news' AND r.event_type = 'new')
       OR (m.metric = 'reverts' AND coalesce(r.is_revert, false))
WHERE r.record_key IS NOT NULL
GROUP BY h.horizon, m.metric, r.record_key
"""


def event_time_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's time: its own, else the greatest earlier time in its log partition."""
    events = read_events(spark, tables_dir)
    return fallback.event_time_fallback(events).select("arrival_seq", "event_time", "used_fallback")


# --- row filters and projections -----------------------------------------


def filter_event_type(spark: SparkSession, tables_dir: str, event_type: str = "edit") -> DataFrame:
    """Events of one type, matched exactly ('create' selects 'new')."""
    return filters.filter_event_type(read_events(spark, tables_dir), event_type)


FILTER_EVENT_TYPE_SQL = "SELECT * FROM wiki_events WHERE event_type = 'edit'"


def filter_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverts of any event type."""
    return filters.filter_reverts(read_events(spark, tables_dir))


FILTER_REVERTS_SQL = "SELECT * FROM wiki_events WHERE is_revert"


def filter_recency(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK, horizon: str = "week") -> DataFrame:
    """Events within a trailing period of the clock."""
    return filters.filter_recency(read_events(spark, tables_dir), as_of, horizon)


FILTER_RECENCY_SQL = f"SELECT * FROM wiki_events WHERE ts >= {SQL_CLOCK} - INTERVAL 604800 SECOND"


def rekey_by_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grouping key of each scope for every event."""
    events = read_events(spark, tables_dir).select("arrival_seq", "language", "user_type", "record_key")
    return views.rekey_by_scope(events).select("arrival_seq", "scope", "group_key")


REKEY_BY_SCOPE_SQL = """
SELECT arrival_seq, scope, group_key FROM (
  SELECT arrival_seq, 'lang' AS scope, language AS group_key FROM wiki_events
  UNION ALL SELECT arrival_seq, 'user-type', user_type FROM wiki_events
  UNION ALL SELECT arrival_seq, 'time', record_key FROM wiki_events
  UNION ALL SELECT arrival_seq, 'all', 'all' FROM wiki_events)
WHERE group_key IS NOT NULL
"""


def project_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event as a user activity of one with a bot flag."""
    return activity.project_user_activity(read_events(spark, tables_dir))


PROJECT_USER_ACTIVITY_SQL = f"""
SELECT arrival_seq, username AS name, CAST(1 AS BIGINT) AS counter, {SQL_IS_BOT} AS is_bot
FROM wiki_events WHERE username IS NOT NULL
"""


def project_page_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event as a page activity of one."""
    return activity.project_page_activity(read_events(spark, tables_dir))


PROJECT_PAGE_ACTIVITY_SQL = """
SELECT arrival_seq, title AS name, CAST(1 AS BIGINT) AS counter FROM wiki_events WHERE title IS NOT NULL
"""


def classify_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author kind text to a bot flag and the flag back to text."""
    events = read_events(spark, tables_dir)
    is_bot = views.is_bot_flag()
    return events.select(
        "arrival_seq",
        is_bot.alias("is_bot"),
        F.when(is_bot, F.lit("bot")).otherwise(F.lit("user")).alias("user_type_back"),
    )


CLASSIFY_USER_TYPE_SQL = f"""
SELECT arrival_seq, {SQL_IS_BOT} AS is_bot,
       CASE WHEN {SQL_IS_BOT} THEN 'bot' ELSE 'user' END AS user_type_back
FROM wiki_events
"""


def event_age(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Signed age at the clock in microseconds, with one recency flag per horizon."""
    events = read_events(spark, tables_dir)
    flags = horizon_flags(F.col("ts"), as_of)
    return events.select(
        "arrival_seq",
        age_micros(F.col("ts"), as_of).alias("age_us"),
        *[flag.alias(f"in_{name}") for name, flag in flags.items()],
    )


EVENT_AGE_SQL = f"""
SELECT arrival_seq,
       epoch_us({SQL_CLOCK}) - epoch_us(ts) AS age_us,
       coalesce(epoch_us({SQL_CLOCK}) - epoch_us(ts) <= 3600000000, false) AS in_hour,
       coalesce(epoch_us({SQL_CLOCK}) - epoch_us(ts) <= 604800000000, false) AS in_week,
       coalesce(epoch_us({SQL_CLOCK}) - epoch_us(ts) <= 2592000000000, false) AS in_month,
       coalesce(epoch_us({SQL_CLOCK}) - epoch_us(ts) <= 31536000000000, false) AS in_year
FROM wiki_events
"""


# --- leaderboards ---------------------------------------------------------


def tally_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per record key and page title, every title kept."""
    tallies = views.tally_views(read_events(spark, tables_dir), ["record"], ["top_pages"])
    return tallies.select("group_key", "name", F.col("n").alias("counter"))


TALLY_PAGES_SQL = """
SELECT record_key AS group_key, title AS name, count(*) AS counter
FROM wiki_events WHERE record_key IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2
"""


def tally_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per record key and user, with the bot flag of the user's latest arrival."""
    tallies = views.tally_views(read_events(spark, tables_dir), ["record"], ["top_users"])
    return tallies.select("group_key", "name", F.col("n").alias("counter"), "is_bot")


TALLY_USERS_SQL = f"""
SELECT record_key AS group_key, username AS name, count(*) AS counter,
       arg_max({SQL_IS_BOT}, arrival_seq) AS is_bot
FROM wiki_events WHERE record_key IS NOT NULL AND username IS NOT NULL GROUP BY 1, 2
"""


def top_k_per_group(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most active users per record key, ties broken by name."""
    tallies = tally_users(spark, tables_dir)
    return views.top_k_per_group(tallies, k).select("group_key", "rank", "name", "counter", "is_bot")


TOP_K_PER_GROUP_SQL = f"""
SELECT group_key, rank, name, counter, is_bot FROM (
  SELECT *, row_number() OVER (PARTITION BY group_key ORDER BY counter DESC, name ASC) AS rank
  FROM ({TALLY_USERS_SQL})) WHERE rank <= 5
"""


def _leaderboard(spark: SparkSession, tables_dir: str, scopes: list[str], metric: str,
                 as_of: Clock | None, k: int = TOP_K) -> DataFrame:
    rows = views.compute_views(read_events(spark, tables_dir), scopes, [metric], as_of, k)
    columns = ["group_key", "rank", "name", "counter"] + (["is_bot"] if metric == "top_users" else [])
    if set(scopes) <= set(TIME_SCOPES):
        return rows.select(F.col("scope").alias("horizon"), *columns)
    return rows.select(*columns)


def top_users_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active users per language."""
    return _leaderboard(spark, tables_dir, ["lang"], "top_users", None)


def top_users_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active bots and most active people."""
    return _leaderboard(spark, tables_dir, ["user-type"], "top_users", None)


def top_users_by_horizon(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Most active users per record key for each trailing period."""
    return _leaderboard(spark, tables_dir, list(TIME_SCOPES), "top_users", as_of)


def top_pages_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most active pages per language."""
    return _leaderboard(spark, tables_dir, ["lang"], "top_pages", None)


def top_pages_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages most touched by bots and by people."""
    return _leaderboard(spark, tables_dir, ["user-type"], "top_pages", None)


def top_pages_by_horizon(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """Most active pages per record key for each trailing period."""
    return _leaderboard(spark, tables_dir, list(TIME_SCOPES), "top_pages", as_of)


def _top_sql(key: str, metric: str, horizon: bool = False) -> str:
    """Top five per group of one leaderboard, by ``key`` (and by horizon if asked)."""
    name = "username" if metric == "top_users" else "title"
    bot_column = f", arg_max({SQL_IS_BOT}, arrival_seq) AS is_bot" if metric == "top_users" else ""
    bot_out = ", is_bot" if metric == "top_users" else ""
    if horizon:
        source = f"wiki_events e JOIN {SQL_HORIZONS} ON e.ts >= {SQL_CLOCK} - to_seconds(h.seconds)"
        groups, partition, lead = f"h.horizon, {key} AS group_key", "horizon, group_key", "horizon, "
    else:
        source, groups, partition, lead = "wiki_events", f"{key} AS group_key", "group_key", ""
    return (
        f"SELECT {lead}group_key, rank, name, counter{bot_out} FROM ("
        f" SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY counter DESC, name ASC) AS rank FROM ("
        f"  SELECT {groups}, {name} AS name, count(*) AS counter{bot_column}"
        f"  FROM {source} WHERE {key} IS NOT NULL AND {name} IS NOT NULL"
        f"  GROUP BY ALL)) WHERE rank <= 5"
    )


TOP_USERS_BY_LANGUAGE_SQL = _top_sql("language", "top_users")
TOP_USERS_BY_USER_TYPE_SQL = _top_sql("user_type", "top_users")
TOP_USERS_BY_HORIZON_SQL = _top_sql("record_key", "top_users", horizon=True)
TOP_PAGES_BY_LANGUAGE_SQL = _top_sql("language", "top_pages")
TOP_PAGES_BY_USER_TYPE_SQL = _top_sql("user_type", "top_pages")
TOP_PAGES_BY_HORIZON_SQL = _top_sql("record_key", "top_pages", horizon=True)


# --- combined views ---------------------------------------------------------


def all_views(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK, k: int = TOP_K) -> DataFrame:
    """All five metrics for the six scopes in one pass over the events.

    A task keeps up to eleven tallies for each of its events, so the events are
    dealt anew in parts of even size, however large the files are.
    """
    return views.compute_views(read_events(spark, tables_dir).hint("rebalance"), DIMENSION_SCOPES + TIME_SCOPES, as_of=as_of, k=k)


def scope_all(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Every metric with the whole table as one group named 'all'."""
    return views.compute_views(read_events(spark, tables_dir), ["all"], k=k)


def _views_sql(source: str, scopes: dict[str, str], horizon: bool, clock: str = SQL_CLOCK) -> str:
    """Count rows and top-5 rows of every metric, as one SQL text.

    ``clock`` is the instant horizons count back from: a literal, or a
    column of ``e`` for a per-row clock.
    """
    parts = []
    for scope, key in scopes.items():
        for metric, predicate in _METRIC_SQL.items():
            if horizon:
                parts.append(
                    f"SELECT h.horizon AS scope, '{metric}' AS metric, {key} AS group_key, NULL::BIGINT AS rank, "
                    f"NULL::VARCHAR AS name, count(*) AS counter, NULL::BOOLEAN AS is_bot "
                    f"FROM {source} e JOIN {SQL_HORIZONS} ON e.ts >= {clock} - to_seconds(h.seconds) "
                    f"WHERE {key} IS NOT NULL AND {predicate} GROUP BY h.horizon, {key}"
                )
            else:
                parts.append(
                    f"SELECT '{scope}' AS scope, '{metric}' AS metric, {key} AS group_key, NULL::BIGINT AS rank, "
                    f"NULL::VARCHAR AS name, count(*) AS counter, NULL::BOOLEAN AS is_bot "
                    f"FROM {source} e WHERE {key} IS NOT NULL AND {predicate} GROUP BY {key}"
                )
        for metric, name in (("top_users", "username"), ("top_pages", "title")):
            bot = f"arg_max({SQL_IS_BOT}, arrival_seq)" if metric == "top_users" else "NULL::BOOLEAN"
            if horizon:
                src = f"{source} e JOIN {SQL_HORIZONS} ON e.ts >= {clock} - to_seconds(h.seconds)"
                sc = "h.horizon"
            else:
                src, sc = f"{source} e", f"'{scope}'"
            parts.append(
                f"SELECT scope, '{metric}' AS metric, group_key, rank, name, counter, is_bot FROM ("
                f" SELECT *, row_number() OVER (PARTITION BY scope, group_key ORDER BY counter DESC, name ASC) AS rank FROM ("
                f"  SELECT {sc} AS scope, {key} AS group_key, {name} AS name, count(*) AS counter, {bot} AS is_bot"
                f"  FROM {src} WHERE {key} IS NOT NULL AND {name} IS NOT NULL GROUP BY ALL)) WHERE rank <= 5"
            )
    return "\nUNION ALL\n".join(parts)


def views_sql(source: str, clock: str = SQL_CLOCK) -> str:
    """All thirty views over ``source``, a relation with the canonical event columns and arrival_seq."""
    return (
        _views_sql(source, {"lang": "language", "user-type": "user_type"}, horizon=False)
        + "\nUNION ALL\n"
        + _views_sql(source, {"time": "record_key"}, horizon=True, clock=clock)
    )


ALL_VIEWS_SQL = views_sql("wiki_events")
SCOPE_ALL_SQL = _views_sql("wiki_events", {"all": "'all'"}, horizon=False)
