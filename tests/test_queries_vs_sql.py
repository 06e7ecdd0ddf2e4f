"""Every exact query against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir, duckdb_rows

from accesslens import queries as q
from accesslens.plans import landing_sql as ls
from accesslens.plans import reports_sql as rs

SLOW = {
    "configured_reports": (q.configured_reports, ls.CONFIGURED_REPORTS_SQL),
    "upsert_daily_host_counts": (q.upsert_daily_host_counts, rs.DAILY_HOST_COUNTS_SQL),
    "upsert_daily_url_counts": (q.upsert_daily_url_counts, rs.DAILY_URL_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_query_matches_sql(spark, name):
    query, sql = SLOW[name]
    path = data_dir("sf0.001")
    assert_same_rows(query(spark, path), duckdb_rows(path, sql))
