"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = (
    "wiki_events",
    "event_log",
    "create_frames",
    "change_frames",
    "keyed_lines",
    "languages",
    "namespaces",
)


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    return value


def spark_rows(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual, expected, label=""):
    a = sorted(actual, key=_key)
    b = sorted(expected, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{label}: row width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), f"{label}: {x} != {y}"
            else:
                assert u == v, f"{label}: {x} != {y}"


def assert_matches_sql(df, sql: str, tables_dir: str, label: str = ""):
    assert_same_rows(spark_rows(df), duckdb_rows(sql, tables_dir), label)
