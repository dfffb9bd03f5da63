"""Ingest plans against DuckDB statements that parse the frames independently."""

from __future__ import annotations

import pytest

from changelens.plans import ingest as I
from support import assert_matches_sql

CASES = [
    (I.source_sse_capture, I.SOURCE_SSE_CAPTURE_SQL),
    (I.route_by_schema, I.ROUTE_BY_SCHEMA_SQL),
    (I.reject_invalid_records, I.REJECT_INVALID_RECORDS_SQL),
    (I.url_host, I.URL_HOST_SQL),
    (I.language_first_match, I.LANGUAGE_FIRST_MATCH_SQL),
    (I.language_by_subdomain, I.LANGUAGE_BY_SUBDOMAIN_SQL),
    (I.normalize_page_create, I.NORMALIZE_PAGE_CREATE_SQL),
    (I.normalize_recent_change, I.NORMALIZE_RECENT_CHANGE_SQL),
    (I.ingest_feeds, I.INGEST_FEEDS_SQL),
    (I.produce_event_quota, I.PRODUCE_EVENT_QUOTA_SQL),
    (I.language_mislabel_audit, I.LANGUAGE_MISLABEL_AUDIT_SQL),
    (I.namespace_labels, I.NAMESPACE_LABELS_SQL),
    (I.filter_change_kinds, I.FILTER_CHANGE_KINDS_SQL),
]


@pytest.mark.parametrize("tables", ["sf_0_01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, request, tables, plan, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(plan(spark, tables_dir), sql, tables_dir, plan.__name__)
