"""Hours in which a server's traffic is far from what is normal for that hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators import parse
from accesslens.operators.dedupe import one_per_line

HOURS_OF_WEEK = 168


def hourly_counts(lines: DataFrame) -> DataFrame:
    """server, hour (number of whole hours since 1970, UTC) and requests of every hour with requests."""
    hour = F.floor(F.unix_seconds("requested_at") / 3600)
    reqs = one_per_line(parse.timed_requests(lines).withColumn("hour", hour), "server", "hour")
    return reqs.groupBy("server", "hour").agg(F.count(F.lit(1)).alias("requests"))


def hourly_requests(lines: DataFrame) -> DataFrame:
    """As ``hourly_counts``, hours without requests included.

    A server's hours run from that of its first request to that of its last.
    """
    counts = hourly_counts(lines)
    # Each hour with requests is followed by the empty ones up to the next.
    following = F.lead("hour").over(Window.partitionBy("server").orderBy("hour"))
    filled = counts.withColumn("next", F.coalesce(following, F.col("hour") + 1)).select(
        "server", F.col("hour").alias("counted"), "requests", F.explode(F.expr("sequence(hour, next - 1)")).alias("hour")
    )
    return filled.select("server", "hour", F.when(F.col("hour") == F.col("counted"), F.col("requests")).otherwise(0).alias("requests"))


def unusual_traffic_hours(lines: DataFrame, spreads: float = 3) -> DataFrame:
    """Hours that differ from normal by more than ``spreads`` times the usual spread.

    Columns: server, hour_start, requests, normal, deviation (in spreads,
    negative for quiet hours). Normal is the median of a server's counts at the
    same UTC weekday and hour. The spread is their median distance from it, but
    at least its square root and at least 1. Medians are not moved by the few
    unusual hours they are to reveal.
    """
    alike = Window.partitionBy("server", F.pmod("hour", F.lit(HOURS_OF_WEEK)))
    judged = hourly_requests(lines).withColumn("normal", F.median("requests").over(alike))
    usual = F.median(F.abs(F.col("requests") - F.col("normal"))).over(alike)
    judged = judged.withColumn("spread", F.greatest(F.lit(1.0), F.sqrt("normal"), usual))
    far = F.abs(F.col("requests") - F.col("normal")) > spreads * F.col("spread")
    return judged.where(far).select(
        "server", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "requests", "normal",
        ((F.col("requests") - F.col("normal")) / F.col("spread")).alias("deviation"),
    )
