"""The four report routes as DataFrame functions, plus their JSON rendering.

Routes and their arguments:

* ``count/<type>/<scope>``: per group, the number of edits or new pages and
  its share of the view's total (``report_count``);
* ``count-revert/<scope>``: the same for reverts (``report_revert``);
* ``mostActiveUsers/<scope>`` and ``mostActivePages/<scope>``: up to k users
  or pages per group (``report_top_users``, ``report_top_pages``).

Types are ``edit`` and ``new`` (``create`` is an alias of ``new``); scopes
are ``lang``, ``user-type``, ``hour``, ``week``, ``month``, ``year`` and
``all``. Anything else raises ``ValueError``.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.functions.time import Clock
from changelens.operators import views
from changelens.operators.filters import resolve_event_type
from changelens.plans import log
from changelens.plans.common import REPORT_CLOCK
from changelens.schema import COUNT_METRICS, REPORT_SCOPES, TOP_K, VIEW_SCOPES
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sources.tables import read_events

NO_REVERTS_BODY = "No Revert actions recorded"
_METRIC_OF_TYPE = {"edit": "edits", "new": "news"}


def check_scope(scope: str) -> str:
    if scope not in REPORT_SCOPES:
        raise ValueError(f"unknown scope {scope!r}; expected one of {list(REPORT_SCOPES)}")
    return scope


def count_report(events: DataFrame, event_type: str = "edit", scope: str = "lang",
                 as_of: Clock = REPORT_CLOCK) -> DataFrame:
    metric = _METRIC_OF_TYPE[resolve_event_type(event_type)]
    counts = views.count_view(events, check_scope(scope), metric, as_of)
    return views.share_of_total(counts).select("group_key", "event_count", "pct")


def revert_report(events: DataFrame, scope: str = "lang", as_of: Clock = REPORT_CLOCK) -> DataFrame:
    counts = views.count_view(events, check_scope(scope), "reverts", as_of)
    return views.share_of_total(counts).select("group_key", "event_count", "pct")


def leaderboard_report(events: DataFrame, metric: str, scope: str = "lang", as_of: Clock = REPORT_CLOCK,
                       k: int = TOP_K) -> DataFrame:
    rows = views.compute_views(events, [check_scope(scope)], [metric], as_of, k)
    columns = ["group_key", "rank", "name", "counter"] + (["is_bot"] if metric == "top_users" else [])
    return rows.select(*columns)


def report_count(spark: SparkSession, tables_dir: str, event_type: str = "edit", scope: str = "lang",
                 as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """The count route: edits or new pages per group of one scope, with shares."""
    return count_report(read_events(spark, tables_dir), event_type, scope, as_of)


def report_revert(spark: SparkSession, tables_dir: str, scope: str = "lang", as_of: Clock = REPORT_CLOCK) -> DataFrame:
    """The revert route: reverts per group of one scope, with shares of all reverts."""
    return revert_report(read_events(spark, tables_dir), scope, as_of)


def report_top_users(spark: SparkSession, tables_dir: str, scope: str = "lang", as_of: Clock = REPORT_CLOCK,
                     k: int = TOP_K) -> DataFrame:
    """The most-active-users route for one scope."""
    return leaderboard_report(read_events(spark, tables_dir), "top_users", scope, as_of, k)


def report_top_pages(spark: SparkSession, tables_dir: str, scope: str = "lang", as_of: Clock = REPORT_CLOCK,
                     k: int = TOP_K) -> DataFrame:
    """The most-active-pages route for one scope."""
    return leaderboard_report(read_events(spark, tables_dir), "top_pages", scope, as_of, k)


REPORT_COUNT_SQL = """
SELECT language AS group_key, count(*) AS event_count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM wiki_events WHERE language IS NOT NULL AND event_type = 'edit' GROUP BY language
"""

REPORT_REVERT_SQL = """
SELECT language AS group_key, count(*) AS event_count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM wiki_events WHERE language IS NOT NULL AND is_revert GROUP BY language
"""

REPORT_TOP_USERS_SQL = """
SELECT group_key, rank, name, counter, is_bot FROM (
  SELECT *, row_number() OVER (PARTITION BY group_key ORDER BY counter DESC, name ASC) AS rank FROM (
    SELECT language AS group_key, username AS name, count(*) AS counter,
           arg_max(coalesce(user_type = 'bot', false), arrival_seq) AS is_bot
    FROM wiki_events WHERE language IS NOT NULL AND username IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

REPORT_TOP_PAGES_SQL = """
SELECT group_key, rank, name, counter FROM (
  SELECT *, row_number() OVER (PARTITION BY group_key ORDER BY counter DESC, name ASC) AS rank FROM (
    SELECT language AS group_key, title AS name, count(*) AS counter
    FROM wiki_events WHERE language IS NOT NULL AND title IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""


ANSWER_ROUTES_FROM_STORE_SQL = f"""
WITH stored AS ({log.MAINTAIN_VIEWS_SQL}),
routes(metric, route) AS (VALUES ('edits', 'count/edit/'), ('news', 'count/new/'), ('reverts', 'count-revert/'),
                                 ('top_users', 'mostActiveUsers/'), ('top_pages', 'mostActivePages/'))
SELECT route || scope AS path, group_key, rank, name, counter, is_bot,
       CASE WHEN rank IS NULL THEN 100.0 * counter / sum(counter) OVER (PARTITION BY metric, scope) END AS pct
FROM stored JOIN routes USING (metric)
"""


# --- rendering -----------------------------------------------------------------

# Path of each kind of route below which the scopes stand, and the metric behind it.
ROUTES = {"count/edit": "edits", "count/new": "news", "count-revert": "reverts", "mostActiveUsers": "top_users", "mostActivePages": "top_pages"}
# Groups in one part of a body.
PART_GROUPS = 10_000


def route_catalog(spark: SparkSession, scopes: Sequence[str] = REPORT_SCOPES) -> DataFrame:
    """Every valid route with the scope and metric behind it (a fixed, small table)."""
    rows = [(f"{route}/{scope}", scope, metric) for route, metric in ROUTES.items() for scope in scopes]
    return spark.createDataFrame(rows, "route string, scope string, metric string")


def _json_text(value: str) -> Column:
    """A string column as a JSON string."""
    return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")


def _users_or_pages(with_bots: bool) -> Column:
    """The JSON list of one group's ranked rows, as an aggregate."""
    item = F.struct("name", "counter", *([F.col("is_bot").alias("isBot")] if with_bots else []))
    ranked = F.sort_array(F.collect_list(F.struct("rank", F.to_json(item).alias("item"))))
    return F.concat(F.lit("["), F.array_join(ranked["item"], ","), F.lit("]"))


def _members(view_rows: DataFrame) -> DataFrame:
    """``(scope, metric, group_key, member)``: each group as a member of its view's JSON object."""
    counts = view_rows.where(F.col("metric").isin(*COUNT_METRICS)).withColumnRenamed("counter", "event_count")
    pair = F.to_json(F.array(F.col("event_count").cast("double"), "pct"))
    entries = views.share_of_total(counts).select("scope", "metric", "group_key", pair.alias("entry"))
    for metric in ("top_users", "top_pages"):
        top = view_rows.where(F.col("metric") == metric).groupBy("scope", "metric", "group_key")
        entries = entries.unionByName(top.agg(_users_or_pages(metric == "top_users").alias("entry")))
    return entries.select("scope", "metric", "group_key", F.concat(_json_text("group_key"), F.lit(":"), "entry").alias("member"))


def route_bodies(view_rows: DataFrame, scopes: Sequence[str] = REPORT_SCOPES) -> DataFrame:
    """``(route, part, body)``: the whole JSON response of every route.

    A body maps each group to ``[count, percent]`` for count routes and to the
    ordered list of ``{name, counter[, isBot]}`` for leaderboards. Without
    groups it is ``{}``, or for reverts the text the service answers with.

    Views by record key can have any number of groups, so a large body comes
    in parts of about ``PART_GROUPS`` groups. Joined by ascending ``part``
    they form one document.
    """
    view, members = ["scope", "metric"], _members(view_rows)
    # One row per view. Its first group opens the body and its last one closes it.
    sizes = members.groupBy(*view).agg(
        F.ceil(F.count("*") / PART_GROUPS).cast("int").alias("parts"), F.min("group_key").alias("first"), F.max("group_key").alias("last")
    )
    part = (
        F.when(F.col("group_key") == F.col("first"), 0)
        .when(F.col("group_key") == F.col("last"), F.col("parts") - 1)
        .otherwise(F.pmod(F.xxhash64("group_key"), "parts").cast("int"))
    )
    ordered = F.sort_array(F.collect_list(F.struct("group_key", "member")))
    parts = members.join(F.broadcast(sizes), view).groupBy(*view, "parts", part.alias("part")).agg(F.array_join(ordered["member"], ",").alias("text"))
    opening = F.when(F.col("part") == 0, "{").otherwise(",")
    closing = F.when(F.col("part") == F.col("parts") - 1, "}").otherwise("")
    empty = F.when(F.col("metric") == "reverts", f'"{NO_REVERTS_BODY}"').otherwise("{}")
    routes = F.broadcast(route_catalog(view_rows.sparkSession, scopes))
    found = parts.select(*view, "part", F.concat(opening, "text", closing).alias("body"))
    return found.join(routes, view, "right").select("route", F.coalesce("part", F.lit(0)).alias("part"), F.coalesce("body", empty).alias("body"))


def report_top_users_json(spark: SparkSession, tables_dir: str, scope: str = "lang", as_of: Clock = REPORT_CLOCK,
                          k: int = TOP_K) -> DataFrame:
    """The most-active-users route as one JSON text, groups in code point order.

    The text is a single value and so must fit into one task; ``route_bodies``
    has no such bound.
    """
    groups = report_top_users(spark, tables_dir, scope, as_of, k).groupBy("group_key").agg(_users_or_pages(True).alias("entry"))
    members = F.sort_array(F.collect_list(F.struct("group_key", F.concat(_json_text("group_key"), F.lit(":"), "entry").alias("member"))))
    return groups.agg(F.concat(F.lit("{"), F.array_join(members["member"], ","), F.lit("}")).alias("body"))


def publish_report_snapshot(spark: SparkSession, tables_dir: str, as_of: Clock = REPORT_CLOCK,
                            out_dir: str | None = None) -> DataFrame:
    """The JSON response of every route for every valid scope and type.

    The views are computed in one pass and stored as a snapshot; the bodies
    are rendered from the stored rows and written beside them.
    """
    out = out_dir or run_dir(spark, "publish_report_snapshot")
    rows = views.compute_views(read_events(spark, tables_dir), list(REPORT_SCOPES), as_of=as_of)
    stored = snapshots.read_snapshot(spark, snapshots.write_snapshot(rows, f"{out}/views", int(time.time() * 1000)))
    return snapshots.write_and_read(route_bodies(stored), f"{out}/bodies")


def answer_routes_from_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows behind every route, read from the newest stored views instead of counting events again.

    ``out_dir`` is the folder that ``maintain_views`` publishes to; the views
    are computed first only where it has no snapshot yet. The JSON responses
    are written to ``bodies`` below it.
    """
    out = out_dir or run_dir(spark, "answer_routes_from_store")
    if snapshots.latest_snapshot(spark, f"{out}/views") is None:
        log.maintain_views(spark, tables_dir, out_dir=out)
    stored = snapshots.read_snapshot(spark, snapshots.latest_snapshot(spark, f"{out}/views"))
    snapshots.write_and_read(route_bodies(stored, VIEW_SCOPES), f"{out}/bodies")
    totals = stored.where(F.col("metric").isin(*COUNT_METRICS)).groupBy("scope", "metric").agg(F.sum("counter").alias("total"))
    routes = route_catalog(spark, VIEW_SCOPES).withColumnRenamed("route", "path")
    answers = stored.join(F.broadcast(routes), ["scope", "metric"]).join(F.broadcast(totals), ["scope", "metric"], "left")
    return answers.select("path", "group_key", "rank", "name", "counter", "is_bot", (F.lit(100.0) * F.col("counter") / F.col("total")).alias("pct"))
