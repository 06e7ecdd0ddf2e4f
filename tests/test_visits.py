"""Visits, late corrections, byte totals and recovered lines on small, made-up rows."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from accesslens.operators import related_pages, visits
from accesslens.plans import reports
from accesslens.sources.tables import ACCESS_LINES_SCHEMA

UTC = datetime.timezone.utc
NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=UTC)


def _table(spark, lines, arrivals=None):
    """Landing rows of the given texts, each delivered twice."""
    arrivals = arrivals or [NOON] * len(lines)
    rows = [(i, "web1", "web1/a.log", i, text, at) for i, (text, at) in enumerate(zip(lines, arrivals))]
    return spark.createDataFrame(rows * 2, ACCESS_LINES_SCHEMA)


def _request(host, seconds, endpoint, size="10", code="200"):
    stamp = (NOON + datetime.timedelta(seconds=seconds)).strftime("%d/%b/%Y:%H:%M:%S")
    return f'{host} - - [{stamp} +0000] "GET {endpoint} HTTP/1.1" {code} {size}'


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_session_ends_after_more_than_half_an_hour_of_silence(spark):
    # Out of order, with equal times, gaps of exactly 1800 and of 1801 seconds, and one host in two spellings.
    lines = _table(spark, [
        _request("a", 1800, "/c"), _request("a", 0, "/a"), _request("a", 0, "/b"),
        _request("a", 3601, "/d"), _request("A", 5, "/x"), 'a - - [bad:time +0000] "GET /no HTTP/1.1" 200 1',
    ])
    got = [(r.host, r.requests, r.entry_endpoint, r.exit_endpoint) for r in visits.visitor_sessions(lines).collect()]
    assert sorted(got) == [("A", 1, "/x", "/x"), ("a", 1, "/d", "/d"), ("a", 3, "/a", "/c")]
    assert _rows(visits.page_transitions(lines)) == [("/a", "/b", 1, 1.0), ("/b", "/c", 1, 1.0)]


def test_summaries_of_a_session_may_overlap(spark):
    times = [(0, 5000), (100, 200), (6000, 6000), (9000, 9001)]
    summaries = spark.createDataFrame([("a", (i,), (j,)) for i, j in times], "host string, first struct<at: bigint>, last struct<at: bigint>")
    assert _rows(visits.number_sessions(summaries, "host").select("first.at", "session")) == [(0, 1), (100, 1), (6000, 1), (9000, 2)]


def test_lines_are_summarised_after_one_shuffle_and_one_sort(spark):
    lines = _table(spark, [_request("a", 0, "/a"), _request("a", 1, "/b"), _request("a", 1800, "/c")])
    summaries = visits.line_summaries(visits.parse.timed_requests(lines).withColumn("at", F.unix_seconds("requested_at")), "host")
    plan = summaries._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 == plan.count(" Sort [")
    assert _rows(summaries.select("first.endpoint", "last.endpoint", "requests")) == [("/a", "/b", 2), ("/c", "/c", 1)]


def test_openings_are_counted_across_hours_for_known_keys(spark):
    times = [("s", 3500, 3700), ("s", 3590, 3590), ("s", 3605, 3605), ("s", 3605, 3606), ("s", 7300, 7300), (None, 0, 9)]
    merged = spark.createDataFrame([(k, (i,), (j,)) for k, i, j in times], "server string, first struct<at: bigint>, last struct<at: bigint>")
    got = visits.most_open(merged, "server", 10).select("server", "most", F.unix_seconds("at"))
    assert _rows(got) == [("s", 3, 3605)]
    assert visits.most_open(merged.where("server = 'none'"), "server", 10).count() == 0


def test_open_visits_are_counted_in_one_pass(spark):
    peak = visits.peak_concurrent_visits(_table(spark, [_request("a", 0, "/a"), _request("b", 1800, "/b"), _request("a", 1801, "/c")]))
    plan = peak._jdf.queryExecution().executedPlan().toString()
    # To the server's host and half hour, to its host, to its hour, and one row an hour to the server.
    assert plan.count("Scan ") == 1 and plan.count("Exchange ") == 4
    assert "endpoint" not in plan
    assert _rows(peak) == [("web1", 2, (NOON + datetime.timedelta(seconds=1800)).replace(tzinfo=None))]


def test_steps_within_and_between_minutes(spark):
    lines = _table(spark, [_request("a", s, e) for s, e in [(1, "/a"), (2, "/a"), (59, "/b"), (60, "/a"), (400, "/c")]])
    third = 1 / 3
    assert _rows(visits.page_transitions(lines)) == [
        ("/a", "/a", 1, third), ("/a", "/b", 1, third), ("/a", "/c", 1, third), ("/b", "/a", 1, 1.0),
    ]


def test_requests_move_once_to_find_steps(spark):
    steps = visits.page_steps(_table(spark, [_request("a", 0, "/a"), _request("a", 1, "/b")]))
    plan = steps._jdf.queryExecution().executedPlan().toString()
    # To their host's minute, planned for steps within and between minutes but run once; then the ends of minutes to their host.
    assert plan.count("Exchange hashpartitioning(host") == 3 == plan.count("Exchange hashpartitioning")
    assert _rows(steps) == [("/a", "/b")]


def test_pages_of_visits_are_found_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    # A visit over two half hours, one with an empty endpoint, two of a single page, and a line without a text.
    lines = _table(spark, [
        _request("a", 0, "/x"), _request("a", 1790, "/y"), _request("a", 1801, "/x"), _request("b", 0, "/x"), _request("b", 9, ""),
        _request("c", 0, "/x"), _request("c", 5, "/x"), _request("c", 4000, "/y"), None,
    ])
    pages = related_pages.visit_pages(lines.withColumn("value", counted("value")))
    assert _rows(pages) == [("a", 1, "/x"), ("a", 1, "/y"), ("b", 1, ""), ("b", 1, "/x")]
    assert read.value == lines.count()
    assert _rows(related_pages.pages_visited_together(lines)) == [
        ("", "/x", 1, 1.0, 1.0), ("/x", "", 1, 0.5, 1.0), ("/x", "/y", 1, 0.5, 1.0), ("/y", "/x", 1, 1.0, 1.0),
    ]


def test_hosts_that_come_back(spark):
    day = 86400
    lines = _table(spark, [_request(h, s, "/") for h, s in [("a", 0), ("a", 1), ("a", 2 * day), ("b", 0), ("c", day)]])
    first, second = datetime.date(2026, 3, 2), datetime.date(2026, 3, 3)
    assert _rows(visits.returning_visitors(lines)) == [(first, 0, 2, 1.0), (first, 2, 1, 0.5), (second, 0, 1, 1.0)]


def test_bytes_count_digits_only_and_ranks_leave_no_gaps(spark):
    lines = _table(spark, [
        _request("a", 0, "/", "700"), _request("a", 1, "/", "-"), _request("b", 0, "/", "700"),
        _request("c", 0, "/", "1" * 16), _request("d", 0, "/", "5"),
        'e - - [02/Mar/2026:12:00:00 +0000] "GET / HTTP/1.1" 404',  # the byte count is lost
    ])
    got = [(r.host, r.bytes, r.dense_rank) for r in reports.bytes_served_per_day(lines).collect()]
    assert sorted(got) == [("a", 700, 1), ("b", 700, 1), ("c", 0, 3), ("d", 5, 2), ("e", 0, 3)]


def test_only_rows_that_late_lines_changed_are_corrections(spark):
    published = datetime.datetime(2026, 3, 4, tzinfo=UTC)
    early = published - datetime.timedelta(microseconds=1)
    lines = _table(
        spark,
        [_request("a", 0, "/x"), _request("b", 0, "/x"), _request("b", 1, "/y", code="304"), _request("a", 90_000, "/x")],
        [early, early, published, published],
    )
    assert _rows(reports.report_corrections(lines)) == [
        ("visitors", "a", "02/Mar/2026", 1, 1, 1, 2), ("visitors", "b", "02/Mar/2026", 1, 1, 2, 1),
    ]
