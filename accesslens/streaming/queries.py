"""Streaming jobs run over the landing table until it is consumed.

Each function streams ``access_lines`` of a folder of tables (read as a file
stream, so newly landed files would be picked up by a continuous run), runs
the job with an available-now trigger, and returns its sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.plans.reports import DEFAULT_EXCLUDED_CODES, DEFAULT_TOP_N
from accesslens.session import work_folder
from accesslens.sources.tables import table_path
from accesslens.streaming import error_rates, jobs, sessions


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    # Written as a glob, the path may lead to a single file or a folder, in any store.
    path = table_path(folder, "access_lines")
    return jobs.read_line_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_top_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 visitors per day, kept current while lines stream in."""
    query, sink = jobs.start_keyed_counts(
        _stream(spark, folder), ("host", "date"), work_folder(spark, "stream-visitors"),
        ranked_top_n=DEFAULT_TOP_N,
    )
    jobs.await_query(query)
    return sink.ranked()


def stream_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 endpoints per day without codes 304 and 400, kept current."""
    query, sink = jobs.start_keyed_counts(
        _stream(spark, folder), ("endpoint", "date"), work_folder(spark, "stream-urls"),
        exclude_codes=DEFAULT_EXCLUDED_CODES, ranked_top_n=DEFAULT_TOP_N,
    )
    jobs.await_query(query)
    return sink.ranked()


def stream_daily_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running requests per host and day in a keyed sink."""
    query, sink = jobs.start_keyed_counts(
        _stream(spark, folder), ("host", "date"), work_folder(spark, "stream-host-counts")
    )
    jobs.await_query(query)
    return sink.counts()


def stream_corrupt_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Corrupt lines diverted, rendered, into a file sink."""
    out = work_folder(spark, "stream-corrupt")
    jobs.await_query(jobs.start_corrupt_quarantine(_stream(spark, folder), out))
    return jobs.read_corrupt_quarantine(spark, out)


def stream_ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests appended to a table partitioned by day, rejected lines quarantined."""
    out = work_folder(spark, "stream-ingest")
    for query in jobs.start_request_ingest(_stream(spark, folder), out):
        jobs.await_query(query)
    return jobs.read_ingested_requests(spark, out)


def stream_line_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running lines per class."""
    out = work_folder(spark, "stream-classes")
    jobs.await_query(jobs.start_line_class_counts(_stream(spark, folder), out))
    return jobs.read_line_class_counts(spark, out)


def stream_server_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and server errors per server and five-minute window."""
    out = work_folder(spark, "stream-server-errors")
    jobs.await_query(error_rates.start_server_errors(_stream(spark, folder), out))
    return error_rates.read_server_errors(spark, out)


def stream_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits closed while lines stream in, with those still open at the end of the stream."""
    out = work_folder(spark, "stream-sessions")
    jobs.await_query(sessions.start_visitor_sessions(_stream(spark, folder), out))
    return sessions.read_closed_sessions(spark, out).unionByName(sessions.read_open_sessions(spark, out))
