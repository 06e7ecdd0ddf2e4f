"""Counting and dense top-N ranking of request keys.

A dense rank depends only on a row's count among the distinct counts of its
day, so ranking never needs a day's rows in one place. ``count_levels`` takes
the distinct (day, count) pairs (a partial aggregate before the shuffle) and
ranks those. Distinct positive counts of a day sum to at most its requests, so
a day with R requests has fewer than sqrt(2R) levels: about 1.4 million for
10^12 requests. The ranks are then joined back to the counts on (day, count).
Counts and ranked levels are stored first, so the planner knows how small the
levels are: it broadcasts them and leaves the counts where they are, unless the
levels of all days outgrow the broadcast limit.
Ties are kept: a day can return many more than N rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from accesslens.session import stored


def exclude_response_codes(requests: DataFrame, codes: Sequence[str] = ()) -> DataFrame:
    """Drop requests whose response code equals a listed code, as exact text.

    An empty list keeps every request.
    """
    codes = [str(c) for c in codes]
    if not codes:
        return requests
    return requests.where(~F.col("responseCode").isin(*codes))


def request_counts(requests: DataFrame, *keys: str) -> DataFrame:
    """Number of requests per key combination, as ``count`` (BIGINT)."""
    return requests.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def daily_window(*partition_by: str, order_col: str = "count") -> WindowSpec:
    """Window of one day (or any other grouping), highest count first."""
    return Window.partitionBy(*partition_by).orderBy(F.col(order_col).desc())


def count_levels(
    counts: DataFrame, partition_by: Sequence[str] = ("date",), order_col: str = "count"
) -> DataFrame:
    """Distinct (group, count) pairs with ``dense_rank`` (INT), highest count first."""
    keys = list(partition_by)
    levels = counts.select(*keys, order_col).distinct()
    order = F.col(order_col).desc()
    window = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    return levels.withColumn("dense_rank", F.row_number().over(window).cast("int"))


def _attach_ranks(counts: DataFrame, levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ranked levels back to the counts on (group, count), null-safe."""
    renamed = stored(levels, "count-levels").select(
        *[F.col(k).alias(f"_level_{k}") for k in keys], F.col("dense_rank")
    )
    cond = [counts[k].eqNullSafe(renamed[f"_level_{k}"]) for k in keys]
    return counts.join(renamed, cond, "inner").select(*counts.columns, "dense_rank")


def top_n(
    counts: DataFrame,
    n: int,
    partition_by: Sequence[str] = ("date",),
    window: WindowSpec | None = None,
    order_col: str = "count",
    counts_are_stored: bool = False,
) -> DataFrame:
    """Keep rows whose dense rank within their group is at most ``n``.

    ``dense_rank`` (INT) is 1 plus the number of distinct higher counts in the
    group, so ties share a rank and ranks leave no gap. With no partition
    columns the whole table is one group. Pass ``window`` to rank over a
    different grouping or order with a plain window function instead (each
    group is then ranked in one task). ``counts_are_stored`` says that
    ``counts`` reads a stored table, which need not be written again.
    """
    n = validate_top_n(n)
    if window is not None:
        ranked = counts.withColumn("dense_rank", F.dense_rank().over(window).cast("int"))
        return ranked.where(F.col("dense_rank") <= F.lit(n))
    keys = list(partition_by)
    counts = counts if counts_are_stored else stored(counts, "counts")
    top_levels = count_levels(counts, keys, order_col).where(F.col("dense_rank") <= F.lit(n))
    return _attach_ranks(counts, top_levels, [*keys, order_col])


def dense_rank_per_day(counts: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add ``dense_rank`` (INT) within each day, highest count first, keeping every row.

    Ranks come from the day's distinct counts (see ``count_levels``), so a day's
    rows are never sorted in one task. With ``window`` a plain window function
    ranks instead.
    """
    if window is not None:
        return counts.withColumn("dense_rank", F.dense_rank().over(window).cast("int"))
    counts = stored(counts, "counts")
    return _attach_ranks(counts, count_levels(counts), ["date", "count"])


def rank_totals(totals: DataFrame, order_col: str) -> DataFrame:
    """Add ``dense_rank`` (INT) within each day by a total that may differ on every row.

    Unlike counts, such totals have no few levels. So the distinct ones are
    sorted over all tasks by (day, total); a rank is the place within the range
    of one task, plus the day's levels in the ranges before.
    """
    totals = stored(totals, "totals")
    levels = totals.select("date", order_col).distinct()
    ranges = stored(
        levels.repartitionByRange(F.col("date"), F.col(order_col).desc()).withColumn("range", F.spark_partition_id()),
        "total-ranges",
    )
    sizes = ranges.groupBy("date", "range").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("date").orderBy("range")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("date", "range").orderBy(F.col(order_col).desc()))
    ranked = ranges.withColumn("place", place).join(sizes.withColumn("before", before), ["date", "range"])
    ranked = ranked.select("date", order_col, (F.col("before") + F.col("place")).cast("int").alias("dense_rank"))
    return _attach_ranks(totals, ranked, ["date", order_col])


def sort_report(report: DataFrame, key: str, chronological: bool = False) -> DataFrame:
    """A report in report order (see ``report_order``), as a global sort."""
    return report.orderBy(*report_order(key, chronological))


def validate_top_n(n: int) -> int:
    """N must be a positive integer; anything else is an error, not an empty report."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1 or n > 2147483647:
        raise ValueError(f"top N must be an integer from 1 to 2147483647, got {n!r}")
    return n


def report_order(key: str, chronological: bool = False) -> list[Column]:
    """Report row order: day text ascending, count descending, then key ascending.

    The key breaks ties so the order is total. With ``chronological`` the day
    is read as a date first (unreadable days last), so 01/Aug sorts after 31/Jul.
    """
    order = [F.col("date").asc(), F.col("count").desc(), F.col(key).asc()]
    if chronological:
        order.insert(0, F.try_to_date(F.col("date"), "dd/MMM/yyyy").asc_nulls_last())
    return order
