"""Network groups, page importance, rolling visitors and streamed sessions against plain recounts."""

from __future__ import annotations

import datetime
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir

from accesslens import queries
from accesslens.operators import load_forecast, missing_pages, network_groups, page_importance, traffic_hours, visits
from accesslens.plans import unique_visitors
from accesslens.sources.tables import ACCESS_LINES_SCHEMA, access_lines
from accesslens.streaming import jobs, sessions

DAY = datetime.date(2026, 3, 2)


def _lines(spark, requests):
    """Landing rows of (host, day), each delivered twice."""
    rows = []
    for i, (host, day) in enumerate(requests):
        text = f'{host} - - [{day:%d/%b/%Y}:09:00:00 +0000] "GET / HTTP/1.1" 200 7'
        rows.append((i, "web1", "web1/a.log", i, text, datetime.datetime(2026, 3, 9)))
    return spark.createDataFrame(rows * 2, ACCESS_LINES_SCHEMA)


# Network groups -----------------------------------------------------------


def groups_of(host):
    """The groups of a host, worked out letter by letter."""
    separator = ":" if ":" in host else "."
    address = ":" in host or (host[:1].isdigit() and host.isascii() and set(host) <= set("0123456789."))
    places = [i for i, c in enumerate(host) if c == separator]
    return {host} | {host[: i + 1] if address else host[i:] for i in places}


def recounted_groups(counts, percent):
    """Every group of every host, judged from the longest text to the shortest."""
    total, members = sum(counts.values()), defaultdict(set)
    for host in counts:
        for group in groups_of(host):
            members[group].add(host)
    reported, taken = set(), defaultdict(set)
    for group in sorted(members, key=len, reverse=True):
        inside = set().union(*(members[g] for g in taken[group])) if taken[group] else set()
        own = sum(counts[h] for h in members[group] - inside)
        if 100 * own >= percent * total:
            reported.add((group, sum(counts[h] for h in members[group]), own))
            for wider in groups_of(group) - {group}:
                taken[wider].add(group)
    return reported


def test_busy_groups_leave_out_their_busy_members(spark):
    rng = np.random.default_rng(12)
    names = ["a.net", ".a.net", "b.a.net", "c.b.a.net", "net", "", "x..y", "10.1.2.3", "10.1.2.9", "10.2.0.1", "10.", "1a.net", "fe80::1", "fe80::2:7", "9", "٣.٤"]
    weights = rng.random(len(names)) ** 2
    hosts = [str(h) for h in rng.choice(names, 400, p=weights / weights.sum())]
    hosts += [f"h{i}.wide.org" for i in range(60)]
    hosts = [h or "." for h in hosts]
    counts = Counter(hosts)
    for percent in (1, 10):
        got = network_groups.heavy_network_groups(_lines(spark, [(h, DAY) for h in hosts]), percent).collect()
        assert {(r.network_group, r.requests, r.own_requests) for r in got} == recounted_groups(counts, percent)
        assert {r.date for r in got} == {"02/Mar/2026"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_busy_groups_of_stored_lines(spark, folder):
    days = defaultdict(Counter)
    for r in queries.daily_host_counts(spark, data_dir(folder)).collect():
        days[r["date"]][r["host"]] += r["count"]
    want = {(d, *row) for d, counts in days.items() for row in recounted_groups(counts, 1)}
    got = queries.heavy_network_groups(spark, data_dir(folder)).collect()
    assert {(r.date, r.network_group, r.requests, r.own_requests) for r in got} == want and len(got) == len(want)


# Page importance ----------------------------------------------------------


def solved(steps):
    """The importance of every page, from the linear equations."""
    pages = sorted({p for f, t, _ in steps for p in (f, t)})
    n, at = len(pages), {p: i for i, p in enumerate(pages)}
    passes = np.zeros((n, n))
    for f, t, share in steps:
        passes[at[t], at[f]] += share
    passes[:, passes.sum(0) == 0] = 1 / n
    x = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    return dict(zip(pages, x))


@pytest.mark.parametrize("steps", [
    [("/", "/", 1.0), ("/a", "/", 0.5), ("/a", "/end", 0.5)],
    [("/a", "/b", 1.0), ("/b", "/c", 1.0), ("/c", "/a", 0.9), ("/c", "/d", 0.1)],
    None,
])
def test_importance_solves_its_equations(spark, steps):
    if steps is None:
        transitions = queries.page_transitions(spark, data_dir("sf0.001"))
        steps = [(r.from_endpoint, r.to_endpoint, r.share) for r in transitions.collect()]
    else:
        transitions = spark.createDataFrame(steps, "from_endpoint string, to_endpoint string, share double")
    want = solved(steps)
    got = dict(map(tuple, page_importance.page_importance(transitions).collect()))
    assert got.keys() == want.keys() and all(abs(got[p] / want[p] - 1) < 1e-3 for p in want)


def test_no_steps_make_no_pages(spark):
    none = spark.createDataFrame([], "from_endpoint string, to_endpoint string, share double")
    assert page_importance.page_importance(none).count() == 0


# Rolling visitors ---------------------------------------------------------


def test_rolling_visitors_lie_near_the_exact_numbers(spark):
    folder = data_dir("sf0.001")
    days = defaultdict(set)
    for r in queries.daily_host_counts(spark, folder).collect():
        days[datetime.datetime.strptime(r["date"], "%d/%b/%Y").date()].add(r["host"])
    got = {(r.day, r.span_days): r.approx_visitors for r in queries.rolling_unique_visitors(spark, folder).collect()}
    assert set(got) == {(d, s) for d in days for s in (7, 30)}
    for (day, span), estimate in got.items():
        exact = len(set().union(*(days[d] for d in days if 0 <= (day - d).days < span)))
        assert abs(estimate - exact) <= 0.05 * exact


def test_late_lines_change_the_summary_of_their_day_alone(spark, scratch):
    path, later = os.path.join(scratch, "days"), DAY + datetime.timedelta(days=8)
    files = lambda: {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.startswith("part")}
    estimates = lambda: {(r.day, r.span_days): r.approx_visitors for r in unique_visitors.rolling_unique_visitors(unique_visitors.read_summaries(spark, path), (1, 9)).collect()}
    first = _lines(spark, [("a", DAY), ("b", DAY), ("b", later), ("c", later)])
    unique_visitors.add_visitors(spark, first, path)
    before = files()
    assert estimates() == {(DAY, 1): 2, (DAY, 9): 2, (later, 1): 2, (later, 9): 3}
    for _ in range(2):  # the same lines again change nothing
        unique_visitors.add_visitors(spark, _lines(spark, [("a", DAY), ("d", DAY), ("d", DAY)]), path)
        assert estimates() == {(DAY, 1): 3, (DAY, 9): 3, (later, 1): 2, (later, 9): 4}
    kept = {f for f in before if f"day={later}" in f}
    assert kept and kept <= set(files()) and not (set(before) - kept) & set(files())


# Streamed sessions --------------------------------------------------------


@pytest.mark.parametrize("slices", [1, 4])
def test_sessions_don_t_depend_on_how_the_stream_is_cut(spark, scratch, slices):
    lines = access_lines(spark, data_dir("odd")).orderBy("ingested_at", "line_id")
    rows = lines.collect()
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    size, open_between = -(-len(rows) // slices), []
    for i in range(slices):  # cuts may part the copies of a line
        part = spark.createDataFrame(rows[i * size : (i + 1) * size], ACCESS_LINES_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(landing)
        # Every run takes up where the stopped one before it ended.
        stream = jobs.read_line_stream(spark, landing, max_files_per_trigger=1)
        jobs.await_query(sessions.start_visitor_sessions(stream, out))
        open_between.append(sessions.read_open_sessions(spark, out).count())
    closed, still_open = sessions.read_closed_sessions(spark, out), sessions.read_open_sessions(spark, out)
    delay = F.unix_micros("ingested_at") - F.unix_micros("requested_at")
    late = visits.parse.timed_requests(lines).where(delay > 3_600_000_000).select("line_id").distinct()
    want = visits.visitor_sessions(lines.join(late, "line_id", "left_anti"))
    assert_same_rows(closed.unionByName(still_open), want.collect())
    assert closed.count() > 0 and (slices == 1 or max(open_between) > 0)
    assert {r.line_id for r in sessions.read_late_requests(spark, out).collect()} == {r.line_id for r in late.collect()}


def test_a_stream_that_is_consumed_needs_no_further_batch(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _lines(spark, [("a", DAY), ("b", DAY)]).coalesce(1).write.parquet(landing)
    jobs.await_query(sessions.start_visitor_sessions(jobs.read_line_stream(spark, landing), out))
    assert [d for d in os.listdir(os.path.join(out, "sessions")) if d.startswith("batch")] == ["batch=0"]
    assert sessions.read_late_requests(spark, out).count() == 2


def test_streamed_lines_are_parsed_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _lines(spark, [("a", DAY), ("b", DAY), ("c", datetime.date(2026, 3, 9))]).coalesce(1).write.parquet(landing)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    jobs.await_query(sessions.start_visitor_sessions(jobs.read_line_stream(spark, landing).withColumn("value", counted("value")), out))
    # Six delivered lines, read for the latest arrival, for the ids of the last hour and for all requests.
    assert read.value == 3 * 6
    assert sorted(r.host for r in sessions.read_late_requests(spark, out).collect()) == ["a", "b"]


def test_streamed_lines_may_lack_a_text_or_an_arrival(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    at = datetime.datetime(2026, 3, 2, 9, 30, tzinfo=datetime.timezone.utc)
    text = '{} - - [02/Mar/2026:{}:00 +0000] "GET {} HTTP/1.1" 200 7'  # made up for this test
    rows = [
        (1, text.format("a", "09:00", "/in"), at), (2, text.format("a", "09:20", "/out"), at), (3, None, at),
        (4, text.format("a", "09:25", "/never"), None), (5, text.format("a", "08:00", "/late"), at),
    ]
    rows = [(i, "web1", "web1/a.log", i, value, arrival) for i, value, arrival in rows]
    spark.createDataFrame(rows + rows[:2] + rows[4:], ACCESS_LINES_SCHEMA).coalesce(1).write.parquet(landing)
    jobs.await_query(sessions.start_visitor_sessions(jobs.read_line_stream(spark, landing), out))
    assert sessions.read_closed_sessions(spark, out).count() == 0
    (visit,) = sessions.read_open_sessions(spark, out).collect()
    assert (visit.host, visit.requests, visit.entry_endpoint, visit.exit_endpoint) == ("a", 2, "/in", "/out")
    (late,) = sessions.read_late_requests(spark, out).select("line_id", "host", "endpoint", F.unix_seconds("ingested_at") - F.unix_seconds("requested_at")).collect()
    assert tuple(late) == (5, "a", "/late", 5400)


def test_a_filter_on_the_time_of_requests_reads_it_once(spark):
    timed = visits.parse.timed_requests(_lines(spark, [("a", DAY)])).where("requested_at < ingested_at").select("requested_at")
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dd/MMM/yyyy:HH:mm:ss Z") == 1 and timed.count() == 2


# Unusual hours ------------------------------------------------------------


def test_an_outage_is_an_unusual_hour(spark):
    start = datetime.datetime(2026, 3, 2)
    rows = []
    for hour in range(168 * 4):
        for k in range(0 if hour == 400 else 12):
            at = start + datetime.timedelta(hours=hour, minutes=k)
            rows.append((len(rows), "web1", "f", k, f'h - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 7', at))
    found = traffic_hours.unusual_traffic_hours(spark.createDataFrame(rows, ACCESS_LINES_SCHEMA)).collect()
    assert [(r.requests, r.normal) for r in found] == [(0, 12.0)] and found[0].deviation == pytest.approx(-(12**0.5))


# Forecasts ----------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_repeating_the_last_week(spark, folder):
    rows = queries.forecast_server_load(spark, data_dir(folder)).collect()
    counts = {(r.server, r.hour): r.requests for r in traffic_hours.hourly_counts(access_lines(spark, data_dir(folder))).collect()}
    end = max(hour for _, hour in counts)
    servers = {server for server, hour in counts if hour <= end - 168}
    hour_of = lambda r: int(r.hour_start.replace(tzinfo=datetime.timezone.utc).timestamp()) // 3600
    got = {(r.server, hour_of(r)): r for r in rows}
    assert len(rows) == len(got) and set(got) == {(s, h) for s in servers for h in range(end - 167, end + 1)}
    assert all(r.requests == counts.get(key, 0) and r.forecast >= 0 for key, r in got.items())
    repeated = sum(abs(counts.get((s, h - 168), 0) - r.requests) for (s, h), r in got.items())
    assert sum(abs(r.forecast - r.requests) for r in rows) <= repeated


def test_a_forecast_knows_nothing_of_its_own_week(spark):
    """Made-up servers: one busier at weekends, one that fell silent, one a day old and one that starts in the week forecast."""
    week, schema = 168, "server string, hour long, requests long"
    past = [("weekend", h, 50 if h % week < 48 else 5) for h in range(4 * week)]
    past += [("silent", 0, 9)] + [("young", h, 3) for h in range(4 * week - 24, 4 * week)]
    later = [("silent", 4 * week + 5, 99), ("weekend", 4 * week, 1), ("new", 4 * week + 1, 7)]
    forecasts = lambda rows: {(r.server, r.hour): r.forecast for r in load_forecast.forecast_week(spark.createDataFrame(rows, schema), 4 * week).collect()}
    got = forecasts(past)
    assert got == forecasts(past + later)
    assert {h: got["weekend", 4 * week + h] for h in range(week)} == {h: 50 if h < 48 else 5 for h in range(week)}
    assert {got["young", 4 * week + h] for h in range(week)} == {3} and got["silent", 4 * week + 5] == 0
    assert len(got) == 3 * week


def test_an_empty_log_has_no_forecast(spark, scratch):
    none = spark.createDataFrame([], ACCESS_LINES_SCHEMA)
    assert load_forecast.forecast_server_load(none, os.path.join(scratch, "next")).count() == 0


# Missing pages ------------------------------------------------------------


def test_a_scan_may_cross_midnight_and_counts_a_page_once(spark):
    """Made-up requests: the last second of a span still counts, the one after it does not."""
    start = datetime.datetime(2026, 3, 2, 23, 55)
    tries = [("a", 0), ("b", 300), ("a", 400), ("c", 600), ("d", 1001), ("c", 1001)]
    rows = []
    for i, (page, seconds) in enumerate(tries):
        at = start + datetime.timedelta(seconds=seconds)
        rows.append((i, "web1", "f", i, f'h - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET /{page} HTTP/1.1" 404 7', at))
    found = missing_pages.missing_page_scans(spark.createDataFrame(rows * 2, ACCESS_LINES_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("h", 3, start + datetime.timedelta(seconds=600), 4)]
