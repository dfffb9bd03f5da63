"""What the people behind the events do: revert wars, and how many editors each wiki has, gains and keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelens.functions.time import utc_date
from changelens.operators.filters import EVENT_CONTENT, filter_reverts
from changelens.plans.log import DROP_REPLAYED_EVENTS_SQL
from changelens.session import run_dir
from changelens.sinks import snapshots
from changelens.sources.tables import read_events

QUIET_SECONDS = 86_400


def revert_wars(events: DataFrame, out_dir: str, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """Series of reverts of one page, each at most ``quiet_seconds`` after the one before, by two users or more.

    Time is cut into periods of that length. Reverts of a page in one period
    always belong together, so only periods are put in order, never a page's
    single reverts, however many there are. ``out_dir`` takes the reverts per
    page, period and user.
    """
    quiet = quiet_seconds * 1_000_000
    page = ["language", "title"]
    reverts = filter_reverts(events).dropna(subset=[*page, "username", "ts"]).select(*EVENT_CONTENT).distinct()
    period = F.floor(F.unix_micros("ts") / quiet).alias("period")
    by_user = reverts.groupBy(*page, period, "username").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"))
    by_user = snapshots.write_and_read(by_user, f"{out_dir}/reverts")

    order = Window.partitionBy(*page).orderBy("period")
    periods = by_user.groupBy(*page, "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    follows = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) <= quiet
    begun = periods.withColumn("begins", F.when(follows, 0).otherwise(1))
    series = begun.select(*page, "period", F.sum("begins").over(order).alias("series"))
    wars = by_user.join(series, [*page, "period"]).groupBy(*page, "series").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("reverts"), F.count_distinct("username").alias("users")
    )
    return wars.where("users > 1").drop("series")


def find_revert_wars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pages where several users keep reverting, and when, so that a moderator can step in."""
    return revert_wars(read_events(spark, tables_dir), out_dir or run_dir(spark, "find_revert_wars"))


def editor_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per week in all wikis, each language and each user type: how many, how many new, how many back from the week before.

    Each user's weeks in a group are gathered before the shuffle, so a user
    with very many events costs one short list per task.
    """
    events = read_events(spark, tables_dir).where("username is not null and ts is not null")
    groups = {"all": F.lit("all"), "lang": F.col("language"), "user-type": F.col("user_type")}
    scopes = F.array(*[F.struct(F.lit(scope).alias("scope"), key.alias("group_key")) for scope, key in groups.items()])
    active = events.select("username", F.trunc(utc_date(F.col("ts")), "week").alias("week"), F.inline(scopes)).where("group_key is not null")
    weeks = active.groupBy("scope", "group_key", "username").agg(F.array_sort(F.collect_set("week")).alias("weeks"))
    each = weeks.select("scope", "group_key", "weeks", F.posexplode("weeks").alias("earlier", "week_start"))
    return each.groupBy("scope", "group_key", "week_start").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("earlier") == 0).alias("newcomers"),
        F.count_if(F.array_contains("weeks", F.date_sub("week_start", 7))).alias("returning"),
    )


# --- the same answers in DuckDB SQL ---------------------------------------------

FIND_REVERT_WARS_SQL = f"""
WITH reverts AS (
  SELECT language, title, username, ts FROM ({DROP_REPLAYED_EVENTS_SQL})
  WHERE is_revert AND language IS NOT NULL AND title IS NOT NULL AND username IS NOT NULL AND ts IS NOT NULL),
begun AS (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY language, title ORDER BY ts)) > 86400000000, true) AS begins FROM reverts),
series AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY language, title ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS series FROM begun)
SELECT language, title, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS reverts, count(DISTINCT username) AS users
FROM series GROUP BY language, title, series HAVING count(DISTINCT username) > 1
"""

EDITOR_GROWTH_SQL = """
WITH active AS (
  SELECT DISTINCT g.scope, g.group_key, username, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week_start
  FROM wiki_events, LATERAL (VALUES ('all', 'all'), ('lang', language), ('user-type', user_type)) AS g(scope, group_key)
  WHERE username IS NOT NULL AND ts IS NOT NULL AND g.group_key IS NOT NULL),
before AS (SELECT *, lag(week_start) OVER (PARTITION BY scope, group_key, username ORDER BY week_start) AS last_week FROM active)
SELECT scope, group_key, week_start, count(*) AS users, count(*) FILTER (last_week IS NULL) AS newcomers,
  count(*) FILTER (last_week = week_start - 7) AS returning
FROM before GROUP BY scope, group_key, week_start
"""
