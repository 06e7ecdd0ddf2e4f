"""Delivery audits: files against the manifest, and how late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.operators.dedupe import dealt_out, one_per_line

LATE_AFTER_SECONDS = 3600


def log_file_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file named by the manifest or by a line.

    in_manifest, is_open (null when not in the manifest), lines (distinct
    line_ids), max_line_no and missing_lines (line numbers below the maximum
    that never arrived). Counting goes through (file_name, line_no) groups, so
    a single huge file is split across tasks until the last, small step. Copies
    of a line are in the same group, so lines are dealt out once for both.
    """
    distinct = dealt_out(lines.select("line_id", "file_name", "line_no"), "file_name", "line_no").distinct()
    per_number = distinct.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("ids"))
    per_file = per_number.groupBy("file_name").agg(
        F.sum("ids").cast("bigint").alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.count(F.lit(1)).alias("distinct_numbers"),
    )
    files = manifest.select(
        "file_name", F.lit(True).alias("in_manifest"), F.col("closed_at").isNull().alias("is_open")
    )
    joined = files.join(per_file, "file_name", "full")
    return joined.select(
        "file_name",
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        "is_open",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "max_line_no",
        F.coalesce(F.col("max_line_no") - F.col("distinct_numbers"), F.lit(0))
        .cast("bigint")
        .alias("missing_lines"),
    )


def late_arrivals(lines: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per (server, date): parsed lines, lines arriving late, and the largest lag.

    The lag is the arrival time (ingested_at) minus the request time written
    in the line, in whole seconds rounded down; lines whose time does not read
    as day/month/year:hour:minute:second with a UTC offset are left out.
    """
    classed = parse.classify(lines, keep_tokens=True).where(
        F.col("line_class").isin(*L.REQUEST_CLASSES)
    )
    requested = L.request_time(F.col("tokens"))
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros(requested)
    lagged = (
        classed.select(
            *(["line_id"] if "line_id" in lines.columns else []),
            "server",
            "date",
            lag_micros.alias("lag_micros"),
        )
        .where(F.col("lag_micros").isNotNull())
        .select(
            *(["line_id"] if "line_id" in lines.columns else []),
            "server",
            "date",
            F.expr("(lag_micros - pmod(lag_micros, 1000000)) div 1000000").alias("lag"),
        )
    )
    if "line_id" in lagged.columns:
        lagged = one_per_line(lagged, "server", "date", "lag")
    return lagged.groupBy("server", "date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("lag") > late_after_seconds, True)).alias("late_lines"),
        F.max("lag").alias("max_lag_seconds"),
    )
