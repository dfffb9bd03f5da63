"""Shared pieces of the query plans: the reporting clock and SQL helpers."""

from __future__ import annotations

# Reporting clock used when a plan is not given one: the end of the capture
# month of the bundled change tables. Pass ``as_of`` to report at any instant.
REPORT_CLOCK = "2026-04-01T00:00:00Z"

# The same clock and the horizons as DuckDB SQL fragments, used by the SQL
# statements kept beside each plan.
SQL_CLOCK = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
SQL_HORIZONS = "(VALUES ('hour', 3600), ('week', 604800), ('month', 2592000), ('year', 31536000)) AS h(horizon, seconds)"
SQL_IS_BOT = "coalesce(user_type = 'bot', false)"
