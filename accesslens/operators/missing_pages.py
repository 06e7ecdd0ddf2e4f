"""Hosts that try many missing pages in a short time, as scanners do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators import parse
from accesslens.operators.visits import merge_sessions, most_open, number_sessions, slot_summaries
from accesslens.session import stored

SPAN_SECONDS = 600


def missing_page_scans(lines: DataFrame, span: int = SPAN_SECONDS) -> DataFrame:
    """Most different endpoints answered 404 that each host requested within ``span`` seconds, both ends included.

    Columns: host, peak_endpoints, peak_at (the earliest end of such a span)
    and all_endpoints (over the whole log). An endpoint counts in every span
    that ends up to ``span`` seconds after one of its requests. Requests no
    further apart than that keep it counted without a break, so the answer is
    the most of these stretches that overlap, and a host's requests are never
    sorted in one task. Copies of a line change nothing and are left in.
    """
    missing = parse.timed_requests(lines).where("responseCode = '404'").withColumn("at", F.unix_seconds("requested_at"))
    keys = ["host", "endpoint"]
    numbered = number_sessions(slot_summaries(missing, *keys, gap=span), *keys, gap=span)
    stretches = stored(merge_sessions(numbered, *keys), "missing-pages")
    # Every endpoint of a host has one first stretch.
    every = stretches.where("session = 1").groupBy("host").agg(F.count(F.lit(1)).alias("all_endpoints"))
    return most_open(stretches, "host", span).toDF("host", "peak_endpoints", "peak_at").join(every, "host")
