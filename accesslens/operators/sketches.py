"""Approximate per-day statistics with mergeable sketches.

Both run as one aggregation per day whose partial step builds a small sketch
in every input partition; only sketches cross the shuffle, so the cost does
not depend on how many distinct hosts or endpoints there are, nor on how hot
the hottest one is.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 0.4%
  relative standard deviation; a duplicate line does not change a distinct
  count, so no de-duplication shuffle is needed.
- Heavy hitters use the frequent-items sketch behind ``approx_top_k``. Its
  estimates are off by at most 3.5/M of the day's requests, where M is the
  sketch's map size (the tracked-item capacity rounded to a power of two);
  with 10000 tracked items that is below 0.05%. Smaller shares track more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.004
# Items that the frequent-items sketch tracks at least, and at most (Spark's limit).
TRACKED_ITEMS, MOST_TRACKED = 10_000, 1_000_000


def approx_distinct_per_day(requests: DataFrame) -> DataFrame:
    """date, approx_hosts, approx_endpoints from requests (duplicates allowed)."""
    return requests.groupBy("date").agg(
        F.approx_count_distinct("host", DISTINCT_RSD).cast("bigint").alias("approx_hosts"),
        F.approx_count_distinct("endpoint", DISTINCT_RSD).cast("bigint").alias("approx_endpoints"),
    )


def heavy_hitters(
    requests: DataFrame,
    key: str,
    share: float = 0.01,
    tracked_items: int | None = None,
) -> DataFrame:
    """Per date, keys taking at least ``share`` of the day's requests.

    ``requests`` must hold one row per request (already de-duplicated). The
    result (key, date, est_count) holds every key with at least ``share`` of the
    day's requests and none with less than half of it: a key is reported when
    its estimate reaches three quarters of the share, which the sketch error
    (well under a quarter of the share) cannot cross from either side.
    At most 2 / share keys can reach that, and as many are asked for. A sketch
    too small for its error to stay below a quarter of the share is an error.
    """
    # Rounding to a power of two can halve the map.
    needed = math.ceil(2 * 3.5 / (share / 4))
    tracked_items = tracked_items or max(TRACKED_ITEMS, needed)
    if not needed <= tracked_items <= MOST_TRACKED:
        raise ValueError(f"a share of {share} needs {needed} to {MOST_TRACKED} tracked items, got {tracked_items}")
    reported = math.ceil(2 / share)
    per_day = requests.groupBy("date").agg(
        F.count(F.lit(1)).alias("day_requests"),
        F.expr(f"approx_top_k({key}, {reported}, {tracked_items})").alias("top"),
    )
    items = per_day.select("date", "day_requests", F.explode("top").alias("item"))
    return items.where(
        F.col("item.count") >= F.lit(0.75 * share) * F.col("day_requests")
    ).select(
        F.col("item.item").alias(key),
        "date",
        F.col("item.count").cast("bigint").alias("est_count"),
    )
