"""Row filters over canonical events.

Each is a plain predicate, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelens.functions.time import Clock, horizon_seconds, horizon_start, utc_date

# Accepted event-type arguments and the stored value each selects. The
# documented type "create" is an argument alias for "new"; stored values are
# never rewritten, so rows typed "create" match neither.
EVENT_TYPE_ARGUMENTS = {"edit": "edit", "new": "new", "create": "new"}


def resolve_event_type(event_type: str) -> str:
    try:
        return EVENT_TYPE_ARGUMENTS[event_type]
    except KeyError:
        raise ValueError(
            f"unknown event type {event_type!r}; expected one of {sorted(EVENT_TYPE_ARGUMENTS)}"
        ) from None


def is_event_type(event_type: str) -> Column:
    """Exact, case-sensitive, untrimmed match; null never matches."""
    return F.coalesce(F.col("event_type") == F.lit(resolve_event_type(event_type)), F.lit(False))


def is_revert() -> Column:
    """Revert flag with null read as false."""
    return F.coalesce(F.col("is_revert"), F.lit(False))


def filter_event_type(events: DataFrame, event_type: str = "edit") -> DataFrame:
    return events.where(F.col("event_type") == F.lit(resolve_event_type(event_type)))


def filter_reverts(events: DataFrame) -> DataFrame:
    return events.where(F.col("is_revert"))


def filter_recency(events: DataFrame, as_of: Clock, horizon: str = "week", ts_col: str = "ts") -> DataFrame:
    """Events whose time is within ``horizon`` of the clock (inclusive, no upper bound).

    Written as ``ts >= bound`` so a literal clock reaches the Parquet scan as a
    pushed filter; a null time fails the comparison and is dropped.
    """
    bound = horizon_start(as_of, horizon_seconds(horizon))
    condition = F.col(ts_col) >= bound
    if ts_col == "ts" and "event_date" in events.columns and not isinstance(as_of, Column):
        # On a table partitioned by UTC event date this prunes whole folders.
        condition = condition & (F.col("event_date") >= utc_date(bound))
    return events.where(condition)


# What makes two rows deliveries of the same event; null equals null.
EVENT_CONTENT = ("record_key", "event_id", "event_type", "title", "username", "user_type", "language", "is_revert", "ts")


def drop_replays(events: DataFrame) -> DataFrame:
    """The first delivery of each event by ``arrival_seq``, with ``deliveries``, the number of its rows.

    Every value is kept by its own ``min_by`` over fixed-width columns, so the
    rows are combined before the shuffle in a hash aggregate, however often
    one event was delivered.
    """
    order = F.coalesce("arrival_seq", F.lit(2**63 - 1))
    delivery = [F.min_by(c, order).alias(c) for c in events.columns if c not in EVENT_CONTENT]
    return events.groupBy(*EVENT_CONTENT).agg(*delivery, F.count("*").alias("deliveries")).select(*events.columns, "deliveries")
