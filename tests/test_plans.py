"""Physical plans: the shapes that make the jobs scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from support import data_dir

from accesslens import queries as q
from accesslens.operators import audit, dedupe
from accesslens.operators.ranking import count_levels


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


LIBRARY_QUERIES = [
    "tokenize_lines", "classify_lines", "parse_requests", "line_class_counts", "server_line_quality",
    "daily_host_counts", "daily_url_counts", "daily_url_counts_excluding_codes", "daily_request_summary",
    "daily_code_counts", "top_visitors", "top_urls", "top_urls_unfiltered", "top_error_urls",
    "top_urls_per_server", "top_visitors_whole_period", "visitor_rank_changes", "endpoint_rank_changes",
    "daily_status_classes", "redelivered_lines",
    "approx_distinct_per_day", "approx_heavy_hitter_urls", "approx_heavy_hitter_hosts",
    "log_file_audit", "late_arrivals", "validate_report_settings",
]


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_no_python_runs_per_row(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, name


def test_days_are_ranked_by_their_distinct_counts(spark):
    # The window sorts (date, count) levels, never the rows of a whole day, and each task drops what cannot rank.
    counts = q.daily_host_counts(spark, data_dir("sf0.001"))
    text = plan_text(count_levels(counts).where("dense_rank <= 10"), mode="simple")
    window_lines = [line for line in text.splitlines() if "+- Window [" in line]
    assert window_lines and all("host" not in line for line in window_lines), text
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["top_visitors", "top_urls", "top_error_urls", "top_urls_per_server", "daily_dense_rank"])
def test_counts_are_not_shuffled_to_meet_their_ranks(spark, name):
    text = final_plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text, text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(q.daily_host_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text


def final_plan_text(df) -> str:
    """The adaptive plan as run (the query is executed first), without the initial plan."""
    df.collect()
    return plan_text(df, mode="simple").split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["daily_url_counts", "classify_lines", "late_arrivals"])
def test_each_line_is_split_once(spark, name):
    # A branch that reads the same counts twice reuses the exchange as run.
    text = final_plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    assert text.count("split(rtrim(") == 1, text


def test_counts_aggregate_partially_before_shuffling(spark):
    text = plan_text(q.daily_host_counts(spark, data_dir("sf0.001")))
    assert "partial_count" in text
    # De-duplication is a hash aggregate (no sort-based first()).
    assert "SortAggregate" not in text


def test_lines_stay_spread_however_well_they_compress(spark):
    lines = spark.range(1000).selectExpr("id AS line_id", "'a.log' AS file_name", "id AS line_no")
    lines = lines.union(lines.where("line_id < 10"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for once in (dedupe.one_per_line(lines, "file_name"), dedupe.compact_lines(lines)):
        assert once.rdd.getNumPartitions() == parts and once.count() == 1000


def test_file_audit_deals_lines_out_once(spark):
    lines = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "a", 1), (3, "a", 4), (None, None, None)], "line_id long, file_name string, line_no long")
    manifest = spark.createDataFrame([("b", None)], "file_name string, closed_at timestamp")
    found = audit.log_file_audit(lines, manifest)
    # One exchange for the lines, one for the files' sums and one for the manifest.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(file_name") + plan.count("Exchange hashpartitioning(line_id") <= 3
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [
        ("a", False, None, 3, 4, 2), ("b", True, True, 0, None, 0), (None, False, None, 1, None, 0),
    ]
