"""The composite jobs against their SQL on the largest sample tables."""

from __future__ import annotations

import pytest

from changelens.plans import ingest, log, statistics, streams
from support import assert_matches_sql

CASES = [
    (statistics.all_views, statistics.ALL_VIEWS_SQL),
    (statistics.share_of_total, statistics.SHARE_OF_TOTAL_SQL),
    (statistics.repaired_horizon_counts, statistics.REPAIRED_HORIZON_COUNTS_SQL),
    (ingest.ingest_feeds, ingest.INGEST_FEEDS_SQL),
    (ingest.language_mislabel_audit, ingest.LANGUAGE_MISLABEL_AUDIT_SQL),
    (log.maintain_views, log.MAINTAIN_VIEWS_SQL),
    (log.merge_view_increment, log.MERGE_VIEW_INCREMENT_SQL),
    (streams.stream_all_views, streams.STREAM_ALL_VIEWS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_composite_job_on_the_largest_tables(spark, sf_0_1, plan, sql):
    assert_matches_sql(plan(spark, sf_0_1), sql, sf_0_1, plan.__name__)
