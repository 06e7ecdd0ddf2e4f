"""CSV outputs of the report job.

Each output is a folder holding CSV part files with a header, overwritten on
every run. Values are written exactly: leading and trailing white space is
kept, and quotes inside values are doubled (RFC 4180), so reading a folder back
with ``read_csv_output`` gives the same strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators.ranking import report_order

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(
    report: DataFrame,
    path: str,
    key: str,
    single_file: bool = True,
    chronological: bool = False,
) -> None:
    """Write a top-N report ordered by day text, count descending, then key.

    Reports are small (top N per day, ties kept), so the single-file form moves
    the rows into one task and sorts them there, without the sampling pass a
    global sort needs. Otherwise a global sort writes ordered part files.
    """
    order = report_order(key, chronological)
    if single_file:
        ordered = report.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = report.orderBy(*order)
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_corrupt(corrupt: DataFrame, path: str, single_file: bool = True) -> None:
    """Write rendered corrupt lines as a one-column CSV headed ``value``.

    ``repartition(1)`` (not ``coalesce(1)``) keeps the scan and rendering
    parallel and moves only the rendered lines into the single writing task.
    Turn ``single_file`` off when the corrupt lines are too many for one file.
    """
    out = corrupt.select("value")
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by this module back, with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
