"""Per-event activity records: one user or page touch with a counter of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelens.operators.views import is_bot_flag


def project_user_activity(events: DataFrame, keep: tuple[str, ...] = ("arrival_seq",)) -> DataFrame:
    """name = username, counter = 1, is_bot from the author kind; null names dropped."""
    return events.where(F.col("username").isNotNull()).select(
        *keep,
        F.col("username").alias("name"),
        F.lit(1).cast("long").alias("counter"),
        is_bot_flag().alias("is_bot"),
    )


def project_page_activity(events: DataFrame, keep: tuple[str, ...] = ("arrival_seq",)) -> DataFrame:
    """name = title exactly as stored, counter = 1; null titles dropped."""
    return events.where(F.col("title").isNotNull()).select(
        *keep,
        F.col("title").alias("name"),
        F.lit(1).cast("long").alias("counter"),
    )
