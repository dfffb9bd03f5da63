"""Scopes, metrics and the statistics views built from them.

A *view* is one metric over one scope: edits, new pages or reverts counted
per group, or the most active users or pages per group. Scopes and metrics
are data, so the thirty views are one computation rather than thirty:

1. **fan out** each event to one entry per (scope family, metric) it feeds,
   carrying the group key and, for leaderboards, the user or page name;
2. **tally** entries by (family, group_key, metric, name) in one hash
   aggregate, which combines map-side before its single shuffle, so hot
   groups and hot names arrive pre-counted;
3. **unpivot** the time family into its trailing periods and **rank**
   leaderboard tallies with ``row_number``; Spark plans the rank with a
   partial ``WindowGroupLimit`` before the shuffle, so each group sends at
   most k rows per partition no matter how many names it has.

Counts use the empty name, so they share the aggregate with leaderboards;
a ``null`` group key or name leaves the event out of that view only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelens.functions.time import Clock, horizon_start, is_recent, utc_date
from changelens.operators.filters import is_event_type, is_revert
from changelens.schema import (
    COUNT_METRICS,
    HORIZON_SECONDS,
    HORIZONS,
    METRICS,
    TIME_SCOPES,
    TOP_K,
    TOP_METRICS,
)

# Scope families and the column each groups by. The four trailing-period
# scopes share the "time" family, which groups by the record key; "record"
# is the same key with no period.
FAMILY_KEYS = {
    "lang": "language",
    "user-type": "user_type",
    "time": "record_key",
    "record": "record_key",
    "all": None,
}

# The name each leaderboard ranks.
TOP_NAME_COLUMNS = {"top_users": "username", "top_pages": "title"}

# Name carried by count entries so that they share the tally's grouping.
COUNT_NAME = ""

# What tells one ranked list from another.
VIEW_KEYS = ("scope", "metric", "group_key")


def family_of(scope: str) -> str:
    if scope in TIME_SCOPES:
        return "time"
    if scope in FAMILY_KEYS:
        return scope
    raise ValueError(f"unknown scope {scope!r}")


def group_key_column(family: str) -> Column:
    key = FAMILY_KEYS[family]
    return F.lit("all") if key is None else F.col(key)


def metric_predicate(metric: str) -> Column:
    if metric == "edits":
        return is_event_type("edit")
    if metric == "news":
        return is_event_type("new")
    if metric == "reverts":
        return is_revert()
    raise ValueError(f"unknown count metric {metric!r}")


def is_bot_flag() -> Column:
    """True exactly when the author kind is the text 'bot'."""
    return F.coalesce(F.col("user_type") == F.lit("bot"), F.lit(False))


def rekey_by_scope(events: DataFrame, families: Sequence[str] = ("lang", "user-type", "time", "all")) -> DataFrame:
    """Attach (scope, group_key) for each scope family; null keys give no row."""
    entries = F.array(
        *[F.struct(F.lit(f).alias("scope"), group_key_column(f).alias("group_key")) for f in families]
    )
    return (
        events.select("*", F.explode(entries).alias("_scope"))
        .select(*events.columns, "_scope.scope", "_scope.group_key")
        .where(F.col("group_key").isNotNull())
    )


def _pushable_prefilter(families: Sequence[str], metrics: Sequence[str], as_of: Clock | None,
                        horizons: Sequence[str], ts_col: str, columns: Sequence[str] = ()) -> Column | None:
    """A plain predicate implied by every entry, written so Parquet can take it.

    Over a table partitioned by ``event_date`` a trailing period also bounds
    the date, so whole date folders are pruned before any file is opened.
    """
    conditions = []
    if set(metrics) <= set(COUNT_METRICS):
        parts = []
        for metric in metrics:
            if metric == "edits":
                parts.append(F.col("event_type") == "edit")
            elif metric == "news":
                parts.append(F.col("event_type") == "new")
            else:
                parts.append(F.col("is_revert"))
        condition = parts[0]
        for part in parts[1:]:
            condition = condition | part
        conditions.append(condition)
    if set(families) == {"time"} and as_of is not None and horizons:
        widest = max(HORIZON_SECONDS[h] for h in horizons)
        conditions.append(F.col(ts_col) >= horizon_start(as_of, widest))
        if ts_col == "ts" and "event_date" in columns and not isinstance(as_of, Column):
            conditions.append(F.col("event_date") >= utc_date(horizon_start(as_of, widest)))
    if len(families) == 1 and FAMILY_KEYS[families[0]] is not None:
        conditions.append(group_key_column(families[0]).isNotNull())
    if not conditions:
        return None
    result = conditions[0]
    for c in conditions[1:]:
        result = result & c
    return result


def number_in_order(events: DataFrame, *order: str) -> DataFrame:
    """Number the events by several columns, in ``arrival_seq``; the numbers ascend but have gaps.

    Spark can keep tallies with one number in a hash table, but sorts all
    entries of a task to keep them with a struct of columns.
    """
    return events.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("arrival_seq", F.monotonically_increasing_id())


def tally_views(
    events: DataFrame,
    families: Sequence[str],
    metrics: Sequence[str] = METRICS,
    as_of: Clock | None = None,
    horizons: Sequence[str] = TIME_SCOPES,
    order_col: str | Column = "arrival_seq",
    ts_col: str = "ts",
    period: Column | None = None,
    more_keys: Sequence[str] = (),
) -> DataFrame:
    """Full, untrimmed tallies per (family, group_key, metric, name) and ``more_keys``, columns of the events.

    Columns: family, group_key, metric, name, n (all events), one ``n_<h>``
    per horizon when the time family is asked for (else 0), and for users the
    bot flag of the latest entry by ``order_col`` (overall and per horizon)
    with ``last_order``, the greatest order seen, so tallies can be merged.
    Pages and counts have neither flag nor order.

    With ``period``, such as the hour of the event time, the "record" family is
    tallied per period too, in a column of that name (null for the others).
    """
    families = list(dict.fromkeys(families))
    metrics = list(dict.fromkeys(metrics))
    for family in families:
        if family not in FAMILY_KEYS:
            raise ValueError(f"unknown scope family {family!r}")
    for metric in metrics:
        if metric not in METRICS:
            raise ValueError(f"unknown metric {metric!r}")
    with_time = "time" in families
    horizons = list(horizons) if with_time else []
    if with_time and as_of is None:
        raise ValueError("trailing-period scopes need a clock (as_of)")

    order = F.col(order_col) if isinstance(order_col, str) else order_col
    prefilter = _pushable_prefilter(families, metrics, as_of, horizons, ts_col, events.columns)
    source = events if prefilter is None else events.where(prefilter)

    flags = {f"_in_{h}": is_recent(F.col(ts_col), as_of, HORIZON_SECONDS[h]) for h in horizons}
    with_bots = "top_users" in metrics
    if not with_bots:
        order = F.lit(None).cast("long")
    prepared = source.select(
        *[F.col(c) for c in dict.fromkeys(FAMILY_KEYS[f] for f in families if FAMILY_KEYS[f])],
        *[metric_predicate(m).alias(f"_is_{m}") for m in metrics if m in COUNT_METRICS],
        *[F.col(TOP_NAME_COLUMNS[m]).alias(f"_name_{m}") for m in metrics if m in TOP_METRICS],
        is_bot_flag().alias("_bot"),
        order.alias("_order"),
        *[flag.alias(name) for name, flag in flags.items()],
        *([] if period is None else [period.alias("_period")]),
        *more_keys,
    )

    def entry(family: str, metric: str) -> tuple[Column, Column]:
        key = group_key_column(family)
        if metric in COUNT_METRICS:
            name = F.lit(COUNT_NAME)
            keep = F.col(f"_is_{metric}")
        else:
            name = F.col(f"_name_{metric}")
            keep = name.isNotNull()
        if FAMILY_KEYS[family] is not None:
            keep = keep & key.isNotNull()
        if family == "time" and horizons:
            # An event outside the widest period counts in no trailing view.
            keep = keep & F.col(f"_in_{max(horizons, key=HORIZON_SECONDS.get)}")
        value = F.struct(
            F.lit(family).alias("family"),
            key.alias("group_key"),
            F.lit(metric).alias("metric"),
            name.alias("name"),
        )
        return keep, value

    pairs = [entry(f, m) for f in families for m in metrics]
    passthrough = ["_bot", "_order", *flags, *([] if period is None else ["_period"]), *more_keys]
    if len(pairs) == 1:
        keep, value = pairs[0]
        fanned = prepared.where(keep).select(value.alias("_e"), *passthrough)
    else:
        entries = F.array(*[F.when(k, v) for k, v in pairs])
        fanned = prepared.select(F.explode(entries).alias("_e"), *passthrough).where(F.col("_e").isNotNull())
    fanned = fanned.select("_e.family", "_e.group_key", "_e.metric", "_e.name", *passthrough)

    # Tallies are shuffled with what their views use only: trailing periods for the time family, the latest arrival for users.
    fanned = fanned.withColumns({flag: (F.col("family") == "time") & F.col(flag) for flag in flags})
    if with_bots:
        fanned = fanned.withColumn("_order", F.when(F.col("metric") == "top_users", F.col("_order")))

    aggregates = [
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("metric").isin(*COUNT_METRICS)).alias("is_count"),
    ]
    aggregates += [F.count_if(F.col(f"_in_{h}")).alias(f"n_{h}") for h in horizons]
    if with_bots:
        aggregates.append(F.max_by("_bot", "_order").alias("is_bot"))
        aggregates += [
            F.max_by("_bot", F.when(F.col(f"_in_{h}"), F.col("_order"))).alias(f"is_bot_{h}")
            for h in horizons
        ]
        aggregates.append(F.max("_order").alias("last_order"))
    keys = ["family", "group_key", "metric", "name", *more_keys]
    if period is not None:
        fanned = fanned.withColumn("period", F.when(F.col("family") == "record", F.col("_period")))
        keys.append("period")
    tallies = fanned.groupBy(*keys).agg(*aggregates)
    if not with_bots:
        tallies = tallies.withColumn("is_bot", F.lit(None).cast("boolean"))
        for h in horizons:
            tallies = tallies.withColumn(f"is_bot_{h}", F.lit(None).cast("boolean"))
    return tallies


def unpivot_tallies(tallies: DataFrame, horizons: Sequence[str] = ()) -> DataFrame:
    """One row per output scope: the time family becomes one row per horizon.

    Columns: scope, metric, group_key, name, counter, is_bot (null for
    pages and counts), is_count. Zero counters, which a horizon can have, are dropped.
    """
    plain = F.array(F.struct(F.col("family").alias("scope"), F.col("n").alias("counter"), F.col("is_bot").alias("is_bot")))
    if horizons:
        timed = F.array(
            *[
                F.struct(F.lit(h).alias("scope"), F.col(f"n_{h}").alias("counter"), F.col(f"is_bot_{h}").alias("is_bot"))
                for h in horizons
            ]
        )
        scopes = F.when(F.col("family") == "time", timed).otherwise(plain)
    else:
        scopes = plain
    return (
        tallies.select("metric", "group_key", "name", "is_count", F.explode(scopes).alias("_s"))
        .select("_s.scope", "metric", "group_key", "name", "_s.counter", "_s.is_bot", "is_count")
        .where(F.col("counter") > 0)
    )


def top_k_per_group(tallies: DataFrame, k: int = TOP_K, partition_cols: Iterable[str] = ("group_key",)) -> DataFrame:
    """Rank names by counter descending, then name ascending by code point.

    Ranks run 1..k without gaps and ties never extend the list, so each
    group yields at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    window = Window.partitionBy(*partition_cols).orderBy(F.col("counter").desc(), F.col("name").asc())
    return tallies.withColumn("rank", F.row_number().over(window).cast("long")).where(F.col("rank") <= k)


def rank_rows(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """View rows from unpivoted tallies (scope, metric, group_key, name, counter, is_bot, is_count).

    A count has one entry per group (the empty name), so it always ranks
    first; counts and leaderboards therefore go through the same ranking and
    come out of one aggregate, with rank, name and is_bot cleared for counts.
    """
    return _cleared(top_k_per_group(rows, k, VIEW_KEYS))


def _cleared(ranked: DataFrame) -> DataFrame:
    is_count = F.col("is_count")
    return ranked.select(
        "scope",
        "metric",
        "group_key",
        F.when(~is_count, F.col("rank")).alias("rank"),
        F.when(~is_count, F.col("name")).alias("name"),
        "counter",
        F.when(F.col("metric") == "top_users", F.col("is_bot")).alias("is_bot"),
    )


def in_rank_order(rows: DataFrame) -> DataFrame:
    """Unpivoted tallies in the order of their ranks, each with the number of its ``part``.

    Parts are cut by sampled ranges of the whole order, so a group of any size
    spreads over many. Write the result before using it: a part's number holds
    only for this one computation.
    """
    order = [*(F.col(c).asc() for c in VIEW_KEYS), F.col("counter").desc(), F.col("name").asc()]
    return rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id())


def rank_all_names(stored: DataFrame) -> DataFrame:
    """View rows with every name ranked, from the stored output of ``in_rank_order``.

    A name's rank is its place in its part plus the sizes of the group's
    earlier parts, so no task ever holds a whole group.
    """
    place = F.row_number().over(Window.partitionBy(*VIEW_KEYS, "part").orderBy(F.col("counter").desc(), F.col("name").asc()))
    sizes = stored.groupBy(*VIEW_KEYS, "part").agg(F.count("*").alias("_size"))
    earlier = F.sum("_size").over(Window.partitionBy(*VIEW_KEYS).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select(*VIEW_KEYS, "part", F.coalesce(earlier, F.lit(0)).alias("_before"))
    ranked = stored.withColumn("rank", place.cast("long")).join(before, [*VIEW_KEYS, "part"]).withColumn("rank", F.col("rank") + F.col("_before"))
    return _cleared(ranked)


def rank_tallies(tallies: DataFrame, horizons: Sequence[str] = (), k: int = TOP_K) -> DataFrame:
    """Turn tallies into view rows: counts as they are, leaderboards ranked to k."""
    return rank_rows(unpivot_tallies(tallies, horizons), k)


def rows_from_views(view_rows: DataFrame) -> DataFrame:
    """Published view rows back to rankable rows (counts get the empty name again)."""
    return view_rows.select(
        "scope",
        "metric",
        "group_key",
        F.coalesce(F.col("name"), F.lit(COUNT_NAME)).alias("name"),
        "counter",
        "is_bot",
        F.col("rank").isNull().alias("is_count"),
    )


def _view_entries(events: DataFrame, scopes: Sequence[str], metrics: Sequence[str], as_of: Clock | None,
                  order_col: str | Column, ts_col: str) -> DataFrame:
    """Unranked entries of the requested views, as ``unpivot_tallies`` gives them."""
    scopes = list(dict.fromkeys(scopes))
    families = list(dict.fromkeys(family_of(s) for s in scopes))
    horizons = [h for h, _ in HORIZONS if h in scopes]
    return unpivot_tallies(tally_views(events, families, metrics, as_of, horizons, order_col, ts_col), horizons)


def compute_views(
    events: DataFrame,
    scopes: Sequence[str],
    metrics: Sequence[str] = METRICS,
    as_of: Clock | None = None,
    k: int = TOP_K,
    order_col: str | Column = "arrival_seq",
    ts_col: str = "ts",
) -> DataFrame:
    """Rows of the requested views: scope, metric, group_key, rank, name, counter, is_bot.

    Counts carry their count in ``counter`` and null rank, name and is_bot.
    """
    return rank_rows(_view_entries(events, scopes, metrics, as_of, order_col, ts_col), k)


def count_view(events: DataFrame, scope: str, metric: str, as_of: Clock | None = None, ts_col: str = "ts") -> DataFrame:
    """One count view as (scope, metric, group_key, event_count)."""
    return count_views(events, [scope], [metric], as_of, ts_col)


def count_views(events: DataFrame, scopes: Sequence[str], metrics: Sequence[str] = COUNT_METRICS,
                as_of: Clock | None = None, ts_col: str = "ts") -> DataFrame:
    """Several count views in one pass as (scope, metric, group_key, event_count).

    Counts need no ranking, so the events are shuffled once, already counted.
    """
    if not set(metrics) <= set(COUNT_METRICS):
        raise ValueError("count_views takes count metrics only")
    entries = _view_entries(events, scopes, metrics, as_of, "arrival_seq", ts_col)
    return entries.select("scope", "metric", "group_key", F.col("counter").alias("event_count"))


def share_of_total(counts: DataFrame, view_cols: Sequence[str] = ("scope", "metric")) -> DataFrame:
    """Add ``pct``, each group's count as a percentage of its own view's total.

    The totals hold one row per view, a number fixed by the scopes and
    metrics asked for, so they are broadcast instead of shuffling the counts
    into one partition per view.
    """
    totals = counts.groupBy(*view_cols).agg(F.sum("event_count").alias("_total"))
    return (
        counts.join(F.broadcast(totals), list(view_cols))
        .withColumn("pct", F.col("event_count").cast("double") * F.lit(100.0) / F.col("_total").cast("double"))
        .drop("_total")
    )


def horizon_summary(events: DataFrame, as_of: Clock, ts_col: str = "ts") -> DataFrame:
    """Per horizon, recent events, edits, new pages and reverts; always four rows.

    A global aggregate: each partition contributes one partial row, so the
    final step handles as many rows as there are partitions.
    """
    keyed = events.where(F.col("record_key").isNotNull())
    ts = F.col(ts_col)
    measures = {
        "events": F.lit(True),
        "edits": is_event_type("edit"),
        "new_pages": is_event_type("new"),
        "reverts": is_revert(),
    }
    aggregates = [
        F.count_if(is_recent(ts, as_of, seconds) & predicate).alias(f"{h}__{m}")
        for h, seconds in HORIZONS
        for m, predicate in measures.items()
    ]
    totals = keyed.agg(*aggregates)
    rows = F.array(
        *[
            F.struct(F.lit(h).alias("horizon"), *[F.col(f"{h}__{m}").alias(m) for m in measures])
            for h, _ in HORIZONS
        ]
    )
    return totals.select(F.inline(rows))


def merge_tallies(stored: DataFrame, increment: DataFrame, more_keys: Sequence[str] = ()) -> DataFrame:
    """Add an increment's tallies to stored ones, keyed by (family, group_key, metric, name) and ``more_keys``.

    Counters add; the bot flag is taken from whichever side saw the later
    entry (``last_order``), which is exact for tallies without horizons. Both inputs need the same columns, as produced by
    ``tally_views`` with the same families, metrics and horizons.
    """
    columns = stored.columns
    counters = [c for c in columns if c == "n" or c.startswith("n_")]
    keys = ["family", "group_key", "metric", "name", *more_keys]
    aggregates = [F.sum(c).alias(c) for c in counters]
    aggregates.append(F.max("is_count").alias("is_count"))
    if "last_order" in columns:
        bots = [c for c in columns if c == "is_bot" or c.startswith("is_bot_")]
        aggregates += [F.max_by(c, "last_order").alias(c) for c in bots]
        aggregates.append(F.max("last_order").alias("last_order"))
    else:
        aggregates += [F.first(c).alias(c) for c in columns if c == "is_bot" or c.startswith("is_bot_")]
    merged = stored.unionByName(increment.select(*columns)).groupBy(*keys).agg(*aggregates)
    return merged.select(*columns)
