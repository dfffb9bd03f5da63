"""Text expressions over raw payload fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Network location of a URI: after "//" up to the next '/', '?' or '#', when
# the URI starts with "//" or with a scheme (a letter, then letters, digits,
# '+', '-' or '.') followed by "://". Port, user info and case are kept.
URL_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def url_host(uri: Column) -> Column:
    """The host of a URI, port included; empty text when there is none."""
    return F.regexp_extract(uri, URL_HOST_PATTERN, 1)


def user_type_of(is_bot: Column) -> Column:
    """Bot flag to author kind: 'bot' when true, 'user' when false or null."""
    return F.when(F.coalesce(is_bot, F.lit(False)), F.lit("bot")).otherwise(F.lit("user"))
