"""Clock, recency and event-time expressions.

All of them are built-in column expressions, so they stay inside whole-stage
code generation, and a recency bound against a literal clock folds to a
constant that Parquet can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelens.schema import HORIZON_SECONDS, HORIZONS

UTC = dt.timezone.utc

Clock = dt.datetime | str | Column

# ISO-8601 instants accepted as event times: date, 'T', hours and minutes,
# optional seconds with a 1-9 digit fraction, then 'Z' or a +HH:MM / -HH:MM
# offset. 'T' and 'Z' may be in either case.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"


def to_utc_datetime(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values and text without a zone are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def clock_column(as_of: Clock) -> Column:
    """The clock as a TIMESTAMP column: a literal instant or a per-row column."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(to_utc_datetime(as_of))


def horizon_seconds(horizon: str) -> int:
    try:
        return HORIZON_SECONDS[horizon]
    except KeyError:
        raise ValueError(f"unknown horizon {horizon!r}; expected one of {list(HORIZON_SECONDS)}") from None


def horizon_start(as_of: Clock, seconds: int) -> Column:
    """The earliest instant still inside a trailing period of ``seconds``."""
    if isinstance(as_of, Column):
        return as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return F.lit(to_utc_datetime(as_of) - dt.timedelta(seconds=seconds))


def is_recent(ts: Column, as_of: Clock, seconds: int) -> Column:
    """True when ``ts`` is at most ``seconds`` before the clock.

    The bound is inclusive and there is no upper bound, so events stamped
    after the clock are recent. A null time is never recent.
    """
    return F.coalesce(ts >= horizon_start(as_of, seconds), F.lit(False))


def horizon_flags(ts: Column, as_of: Clock) -> dict[str, Column]:
    return {name: is_recent(ts, as_of, seconds) for name, seconds in HORIZONS}


def parse_event_time(text: Column) -> Column:
    """ISO-8601 instant text to TIMESTAMP; anything else, bare dates included, gives null."""
    upper = F.upper(text)
    # Spark's cast needs seconds whenever a zone follows the minutes.
    with_seconds = F.regexp_replace(upper, r"^(.{10}T[0-9]{2}:[0-9]{2})([Z+-])", "$1:00$2")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch, rounded down."""
    return F.unix_millis(ts)


def age_micros(ts: Column, as_of: Clock) -> Column:
    """Signed age at the clock in microseconds; negative for events after it."""
    return F.unix_micros(clock_column(as_of)) - F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_iso_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with 'T', microseconds and 'Z'."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
