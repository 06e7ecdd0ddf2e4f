"""Named jobs over a folder of landing tables.

Every function takes a SparkSession and the folder holding ``access_lines``,
``log_files`` and ``report_settings`` as Parquet, and returns a DataFrame.
Jobs that write tables, and those that store intermediate results (such as the
counts behind a ranking), run that part first; the rest runs when the result is
read. These are the entry points a scheduler calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import (
    audit, dedupe, error_bursts, load_forecast, missing_pages, network_groups, page_importance as importance, parse, ranking, reconcile,
    related_pages, settings, sketches, templates, traffic_hours, visits,
)
from accesslens.plans import  report_job, reports, unique_visitors, upsert
from accesslens.session import materialize, stored, work_folder
from accesslens.sinks import csv_reports
from accesslens.sources import tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.access_lines(spark, folder)


# Parsing ------------------------------------------------------------------


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and tokens of every distinct log line."""
    distinct = dedupe.one_per_line(_lines(spark, folder), "value")
    return parse.tokenize(distinct).select("line_id", "n_tokens", "tokens")


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Class and (for requests) the five request fields of every distinct line."""
    return reports.classified_table(
        _lines(spark, folder), "line_class", *parse.REQUEST_FIELDS
    ).select("line_id", "line_class", *parse.REQUEST_FIELDS)


def lines_with_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of exactly 10 tokens, with their tokens."""
    distinct = dedupe.one_per_line(_lines(spark, folder), "value")
    return parse.lines_with_protocol(parse.tokenize(distinct)).select("line_id", "n_tokens", "tokens")


def lines_without_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of exactly 9 tokens, with their tokens."""
    distinct = dedupe.one_per_line(_lines(spark, folder), "value")
    return parse.lines_without_protocol(parse.tokenize(distinct)).select("line_id", "n_tokens", "tokens")


def corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines of fewer than 9 tokens, with their tokens."""
    distinct = dedupe.one_per_line(_lines(spark, folder), "value")
    return parse.short_lines(parse.tokenize(distinct)).select("line_id", "n_tokens", "tokens")


def parse_with_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Requests read in the 10-token layout, one row per distinct line."""
    reqs = parse.parse_with_protocol(_lines(spark, folder))
    return dedupe.one_per_line(reqs, *parse.REQUEST_FIELDS)


def parse_without_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Requests read in the 9-token layout, one row per distinct line."""
    reqs = parse.parse_without_protocol(_lines(spark, folder))
    return dedupe.one_per_line(reqs, *parse.REQUEST_FIELDS)


def exclude_response_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The request table without requests answered 304 or 400."""
    reqs = reports.request_table(_lines(spark, folder), *parse.REQUEST_FIELDS)
    return ranking.exclude_response_codes(reqs, reports.DEFAULT_EXCLUDED_CODES)


def daily_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every host's requests per day with its dense rank in the day, nothing cut."""
    return ranking.dense_rank_per_day(reports.daily_host_counts(_lines(spark, folder)))


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request table: one row per parseable distinct line."""
    return reports.request_table(_lines(spark, folder), *parse.REQUEST_FIELDS)


def line_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct lines per class, all five classes listed."""
    return reports.line_class_counts(_lines(spark, folder))


def server_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per server and class, with each class's share of the server."""
    return reports.server_line_quality(_lines(spark, folder))


# Counts -------------------------------------------------------------------


def daily_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per host and day."""
    return reports.daily_host_counts(_lines(spark, folder))


def daily_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per endpoint and day, every response code."""
    return reports.daily_url_counts(_lines(spark, folder))


def daily_url_counts_excluding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per endpoint and day without codes 304 and 400."""
    return reports.daily_url_counts(_lines(spark, folder), reports.DEFAULT_EXCLUDED_CODES)


def daily_request_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct hosts and distinct endpoints per day."""
    return reports.daily_request_summary(_lines(spark, folder))


def daily_status_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day and response class (1xx to 5xx, other)."""
    return reports.daily_status_classes(_lines(spark, folder))


def daily_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day and response code."""
    return reports.daily_code_counts(_lines(spark, folder))


# Top-N reports ------------------------------------------------------------


def top_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 hosts per day, ties kept."""
    return reports.top_visitors(_lines(spark, folder))


def top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 endpoints per day without codes 304 and 400, ties kept."""
    return reports.top_urls(_lines(spark, folder))


def top_urls_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 endpoints per day over every code, ties kept."""
    return reports.top_urls_unfiltered(_lines(spark, folder))


def top_error_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 endpoints per day among 4xx and 5xx responses."""
    return reports.top_error_urls(_lines(spark, folder))


def top_urls_per_server(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 endpoints per server and day without codes 304 and 400."""
    return reports.top_urls_per_server(_lines(spark, folder))


def top_visitors_whole_period(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 hosts over the whole log."""
    return reports.top_visitors_whole_period(_lines(spark, folder))


def visitor_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Top visitors of each day with their rank on the day before."""
    lines = _lines(spark, folder)
    return reports.visitor_rank_changes(lines, report=materialize(reports.top_visitors(lines)))


def endpoint_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Top URLs of each day (304 and 400 left out) with their rank on the day before."""
    lines = _lines(spark, folder)
    return reports.endpoint_rank_changes(lines, report=materialize(reports.top_urls(lines)))


def report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the daily reports that changed after the day was first published."""
    return reports.report_corrections(_lines(spark, folder))


def bytes_served_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes served per host and day, with the host's rank in the day."""
    return reports.bytes_served_per_day(_lines(spark, folder))


# Visits -------------------------------------------------------------------


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each host, separated by more than 30 minutes of silence."""
    return visits.visitor_sessions(_lines(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one endpoint follows another within a visit."""
    return visits.page_transitions(_lines(spark, folder))


def returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the hosts first seen on a day come back on each later day."""
    return visits.returning_visitors(_lines(spark, folder))


#: Paths through the site whose steps are counted, as beginnings of endpoints.
FUNNELS = {"download": ("/search/", "/shop/", "/downloads/"), "read": ("/news/", "/blog/", "/events/")}


def visit_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """How many visits reach each step on the way to a download or through the articles."""
    return visits.visit_funnels(_lines(spark, folder), FUNNELS)


def peak_concurrent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The most visits open at once on each server, and when."""
    return visits.peak_concurrent_visits(_lines(spark, folder))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly visits lead to each page."""
    return importance.page_importance(visits.page_transitions(_lines(spark, folder)))


def pages_visited_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of pages that at least 0.1% of visits contain together, with the strength of their link."""
    return related_pages.pages_visited_together(_lines(spark, folder))


def rolling_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts of the 7 and 30 days up to each day, from stored daily summaries."""
    path = work_folder(spark, "daily-visitors")
    unique_visitors.add_visitors(spark, _lines(spark, folder), path)
    return unique_visitors.rolling_unique_visitors(unique_visitors.read_summaries(spark, path))


# Unusual traffic ----------------------------------------------------------


def heavy_network_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts, domains and address ranges with at least 1% of a day's requests of their own."""
    return network_groups.heavy_network_groups(_lines(spark, folder))


def unusual_traffic_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours far from what is normal for a server at that hour of the week."""
    return traffic_hours.unusual_traffic_hours(_lines(spark, folder))


def forecast_server_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each server's requests per hour in the log's last week beside their forecast; next week's forecast is stored."""
    return load_forecast.forecast_server_load(_lines(spark, folder), work_folder(spark, "load-forecast"))


def missing_page_scans(spark: SparkSession, folder: str) -> DataFrame:
    """How many different missing pages each host tried within ten minutes."""
    return missing_pages.missing_page_scans(_lines(spark, folder))


def errors_after_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of server errors with the log file opened last before them."""
    return error_bursts.errors_after_rotation(_lines(spark, folder), tables.log_files(spark, folder))


def rejected_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The shapes of rejected lines and how many lines each covers."""
    return templates.rejected_line_templates(_lines(spark, folder))


# Delivery -----------------------------------------------------------------


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return dedupe.redelivered_lines(_lines(spark, folder).select("line_id"))


# Reconciliation -----------------------------------------------------------


def reconcile_visitor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-visitor row against a recount of raw lines by host and day text."""
    lines = _lines(spark, folder)
    return reconcile.reconcile_visitor_report(materialize(reports.top_visitors(lines)), lines)


def reconcile_url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every top-URL row against a recount of raw lines mentioning the endpoint."""
    lines = _lines(spark, folder)
    return reconcile.reconcile_url_report(stored(reports.top_urls(lines), "url-report"), lines)


# Approximate statistics ---------------------------------------------------


def approx_distinct_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts and endpoints per day (HyperLogLog++, 0.4% rsd)."""
    reqs = parse.requests(_lines(spark, folder)).select("date", "host", "endpoint")
    return sketches.approx_distinct_per_day(reqs)


def approx_heavy_hitter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints taking at least 1% of a day's requests, with estimated counts."""
    reqs = reports.request_table(_lines(spark, folder), "endpoint", "date")
    return sketches.heavy_hitters(reqs, "endpoint")


def approx_heavy_hitter_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts sending at least 1% of a day's requests, with estimated counts."""
    reqs = reports.request_table(_lines(spark, folder), "host", "date")
    return sketches.heavy_hitters(reqs, "host")


# Delivery audits ----------------------------------------------------------


def log_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files against the manifest: unannounced files, empty files, line gaps."""
    return audit.log_file_audit(_lines(spark, folder), tables.log_files(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per server and day, parsed lines arriving more than an hour late."""
    return audit.late_arrivals(_lines(spark, folder))


# Report runs --------------------------------------------------------------


def validate_report_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Which configured report runs may start."""
    return settings.validate_report_settings(tables.report_settings(spark, folder))


def configured_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor and URL reports for every valid configured run, written as CSV."""
    return report_job.run_configured_reports(
        spark,
        _lines(spark, folder),
        tables.report_settings(spark, folder),
        work_folder(spark, "configured-reports"),
    )


def corrupt_line_export(spark: SparkSession, folder: str) -> DataFrame:
    """Corrupt lines rendered as '<tokens> - <text>', written as a CSV folder."""
    corrupt = report_job.corrupt_line_table(_lines(spark, folder))
    out = work_folder(spark, "corrupt-lines")
    corrupt_csv = corrupt.select("value")
    csv_reports.write_corrupt(corrupt_csv, out)
    return corrupt


# Stored tables ------------------------------------------------------------


# Batch merges -------------------------------------------------------------


def _merged_counts(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    path = work_folder(spark, f"{keys[0]}-counts")
    upsert.merge_batches(upsert.hourly_batches(_lines(spark, folder)), path, keys)
    return upsert.read_counts(spark, path, keys)


def upsert_daily_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Host-by-day counts kept current by merging hourly batches of lines."""
    return _merged_counts(spark, folder, "host", "date")


def upsert_daily_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint-by-day counts kept current by merging hourly batches of lines."""
    return _merged_counts(spark, folder, "endpoint", "date")
