"""Reconciliation recounts against brute force on hand-made lines."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from accesslens.operators import reconcile

LINES = [
    'h1 - - [01/Mar/2026:00:00:01 +0000] "GET /a HTTP/1.1" 200 5',
    'h1 - - [01/Mar/2026:00:00:02 +0000] "GET /a" 200 5',
    'h2 - - [01/Mar/2026:00:00:03 +0000] "GET /a/b HTTP/1.1" 304 5',
    'h2 - - [01/Mar/2026:00:00:04 +0000] "GET /q"uo"te HTTP/1.1" 200 5',
    'h3 - - [01/Mar/2026:00:00:05 +0000] "GET  HTTP/1.1" 200 5',
    'h3 - - [02/Mar/2026:00:00:06 +0000] "GET /a HTTP/1.1" 200 5 "http://x/a" "agent /a"',
    "/a /a /a",
    " /a",
    "",
    None,
    'x [01/Mar/2026:junk "/a"',
    'h4 - - [01/Mar/2026:00:00:07 +0000] "GET /A HTTP/1.1" 200 5  ',
]
ENDPOINTS = ["/a", "/a/b", "/q", '/q"uo', '/q"uo"te', "", "/A", "/a/", "agent", "/x"]


def _raw_date(v):
    m = re.search(r"\[([^:\]]*):", v)
    return m.group(1) if m else ""


def test_url_recount_matches_brute_force(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id BIGINT, value STRING")
    dates = sorted({_raw_date(v or "") for v in LINES})
    report_rows = [(e, d, 1, 1) for e in ENDPOINTS for d in dates]
    report = spark.createDataFrame(report_rows, "endpoint STRING, date STRING, count BIGINT, dense_rank INT")
    got = {
        (r["endpoint"], r["date"]): r["raw_count"]
        for r in reconcile.reconcile_url_report(report, lines).collect()
    }
    for e in ENDPOINTS:
        for d in dates:
            want = sum(
                1
                for v in (x or "" for x in LINES)
                if _raw_date(v) == d and (f" {e} " in v or f' {e}"' in v)
            )
            assert got[(e, d)] == want, (e, d)


def test_visitor_recount_counts_rejected_lines_too(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id BIGINT, value STRING")
    report = spark.createDataFrame(
        [("h1", "01/Mar/2026", 2, 1), ("h3", "01/Mar/2026", 0, 1), ("x", "01/Mar/2026", 0, 1), ("zz", "x", 5, 1)],
        "host STRING, date STRING, count BIGINT, dense_rank INT",
    )
    got = {r["host"]: (r["raw_count"], r["matched"]) for r in reconcile.reconcile_visitor_report(report, lines).collect()}
    assert got == {"h1": (2, True), "h3": (1, False), "x": (1, False), "zz": (0, False)}


def test_copies_count_once(spark):
    rows = [(1, LINES[0]), (1, LINES[0]), (2, LINES[1])]
    lines = spark.createDataFrame(rows, "line_id BIGINT, value STRING")
    report = spark.createDataFrame([("/a", "01/Mar/2026", 2, 1)], "endpoint STRING, date STRING, count BIGINT, dense_rank INT")
    row = reconcile.reconcile_url_report(report, lines).collect()[0]
    assert (row["raw_count"], row["matched"]) == (2, True)
    assert reconcile.reconcile_url_report(report, lines.where(F.col("line_id") == 1)).collect()[0]["raw_count"] == 1
