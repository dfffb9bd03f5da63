"""Table schemas and fixed constants of the change-activity model.

Every reader passes one of these schemas explicitly, so a job never infers
types from the data and a malformed file fails at the scan, not downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical events as landed from the keyed log.
WIKI_EVENTS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_revert", T.BooleanType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Raw keyed log records: UTF-8 key and JSON value bytes at a log position.
EVENT_LOG = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Captured server-sent-event frames of one raw feed.
FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

# Console loader file: one "key|json" line per row.
KEYED_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LANGUAGES = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

NAMESPACES = T.StructType(
    [
        T.StructField("namespace", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

TABLES = {
    "wiki_events": WIKI_EVENTS,
    "event_log": EVENT_LOG,
    "create_frames": FRAMES,
    "change_frames": FRAMES,
    "keyed_lines": KEYED_LINES,
    "languages": LANGUAGES,
    "namespaces": NAMESPACES,
}

# The JSON object carried in a keyed log value (snake_case field names).
WIRE_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("is_revert", T.BooleanType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Order of the canonical event fields after decoding.
CANONICAL_FIELDS = (
    "event_id",
    "event_type",
    "title",
    "username",
    "user_type",
    "language",
    "is_revert",
    "timestamp",
)

# Trailing periods and their length in seconds. There is deliberately no day.
HORIZONS = (
    ("hour", 3600),
    ("week", 604800),
    ("month", 2592000),
    ("year", 31536000),
)
HORIZON_SECONDS = dict(HORIZONS)

# Length of every leaderboard.
TOP_K = 5

# Scopes a report or view can be asked for; the four horizons share the
# record-key grouping, and "all" puts every event in one group.
TIME_SCOPES = tuple(name for name, _ in HORIZONS)
DIMENSION_SCOPES = ("lang", "user-type")
VIEW_SCOPES = DIMENSION_SCOPES + TIME_SCOPES
REPORT_SCOPES = VIEW_SCOPES + ("all",)

# Metrics: three event counts and two leaderboards.
COUNT_METRICS = ("edits", "news", "reverts")
TOP_METRICS = ("top_users", "top_pages")
METRICS = COUNT_METRICS + TOP_METRICS

# Rows of the combined statistics views.
VIEW_ROWS = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("counter", T.LongType()),
        T.StructField("is_bot", T.BooleanType()),
    ]
)
