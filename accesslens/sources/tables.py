"""Readers for the landing tables of the log shipper.

``access_lines``: one row per delivered log line (line_id, server, file_name,
line_no, value, ingested_at); a re-delivered line appears again with the same
line_id. ``log_files``: the manifest of log files announced by the servers.
``report_settings``: configured report runs.

The schemas are given explicitly, so a scan never infers and only the columns
a query uses are read from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES_SCHEMA = (
    "line_id BIGINT, server STRING, file_name STRING, line_no BIGINT, "
    "value STRING, ingested_at TIMESTAMP"
)
LOG_FILES_SCHEMA = (
    "file_name STRING, server STRING, log_day DATE, codec STRING, "
    "opened_at TIMESTAMP, closed_at TIMESTAMP"
)
REPORT_SETTINGS_SCHEMA = (
    "run_name STRING, top_n STRING, write_corrupt BOOLEAN, exclude_codes ARRAY<STRING>, "
    "input_path STRING, output_dir STRING"
)


def table_path(folder: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_access_lines(spark: SparkSession, path: str) -> DataFrame:
    """The delivered log lines, as landed (copies of re-delivered lines included)."""
    return spark.read.schema(ACCESS_LINES_SCHEMA).parquet(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of announced log files."""
    return spark.read.schema(LOG_FILES_SCHEMA).parquet(path)


def read_report_settings(spark: SparkSession, path: str) -> DataFrame:
    """The configured report runs (a small table that does not grow with traffic)."""
    return spark.read.schema(REPORT_SETTINGS_SCHEMA).parquet(path)


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``access_lines`` of a folder of tables."""
    return read_access_lines(spark, table_path(folder, "access_lines"))


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """``log_files`` of a folder of tables."""
    return read_log_files(spark, table_path(folder, "log_files"))


def report_settings(spark: SparkSession, folder: str) -> DataFrame:
    """``report_settings`` of a folder of tables."""
    return read_report_settings(spark, table_path(folder, "report_settings"))
