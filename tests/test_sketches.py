"""Approximate statistics against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir

from accesslens import queries as q
from accesslens.operators import sketches
from accesslens.plans import reports
from accesslens.sources import tables


def _exact_day_counts(spark, folder, key):
    reqs = reports.request_table(tables.access_lines(spark, folder), key, "date")
    counts = reqs.groupBy(key, "date").agg(F.count(F.lit(1)).alias("c"))
    totals = reqs.groupBy("date").agg(F.count(F.lit(1)).alias("t"))
    return counts.join(totals, "date")


def _check_heavy_hitters(spark, folder, key, result):
    exact = _exact_day_counts(spark, folder, key)
    joined = exact.join(result, [key, "date"], "full").collect()
    for r in joined:
        if r["est_count"] is None:
            assert r["c"] < 0.01 * r["t"], r
        else:
            assert r["c"] is not None and r["c"] >= 0.005 * r["t"], r
            assert abs(r["est_count"] - r["c"]) <= 0.005 * r["t"], r


def test_heavy_hitter_urls_within_error(spark):
    folder = data_dir("sf0.01")
    _check_heavy_hitters(spark, folder, "endpoint", q.approx_heavy_hitter_urls(spark, folder))


def test_heavy_hitter_hosts_within_error(spark):
    folder = data_dir("odd")
    _check_heavy_hitters(spark, folder, "host", q.approx_heavy_hitter_hosts(spark, folder))


def test_heavy_hitters_on_a_skewed_day(spark):
    # One key takes a third of the rows, a few take about 1%, many are rare.
    rows = [("hot", "d")] * 3000
    rows += [(f"mid{i}", "d") for i in range(5) for _ in range(95)]
    rows += [(f"rare{i}", "d") for i in range(5525)]
    df = spark.createDataFrame(rows, "host STRING, date STRING").repartition(8)
    got = {r["host"]: r["est_count"] for r in sketches.heavy_hitters(df, "host").collect()}
    assert abs(got["hot"] - 3000) <= 45
    assert all(f"mid{i}" in got for i in range(5))
    assert not any(k.startswith("rare") for k in got)


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = q.approx_distinct_per_day(spark, folder)
    exact = q.daily_request_summary(spark, folder)
    rows = approx.join(exact, "date", "full").collect()
    assert rows
    for r in rows:
        assert r["approx_hosts"] is not None and r["distinct_hosts"] is not None
        assert abs(r["approx_hosts"] - r["distinct_hosts"]) <= 0.05 * r["distinct_hosts"]
        assert abs(r["approx_endpoints"] - r["distinct_endpoints"]) <= 0.05 * r["distinct_endpoints"]


def test_the_share_decides_how_many_keys_are_reported(spark):
    requests = spark.range(2000).selectExpr("concat('h', id) AS host", "'d' AS date")
    assert sketches.heavy_hitters(requests, "host", share=0.0005).count() == 2000
    with pytest.raises(ValueError):
        sketches.heavy_hitters(requests, "host", share=0.0005, tracked_items=10_000)
