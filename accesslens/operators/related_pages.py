"""Pages that visitors often request in the same visit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators import parse
from accesslens.operators.dedupe import dealt_out
from accesslens.operators.visits import GAP_SECONDS, number_sessions, slot_summaries
from accesslens.session import stored


def visit_pages(lines: DataFrame) -> DataFrame:
    """host, session and endpoint: every endpoint once of each visit that has two or more. Copies of a line change nothing.

    Lines are parsed once and requests moved once, to the task of their host's
    slot. There they wait on disk, as they are needed twice: to find the
    sessions, and for the pages of those with several.
    """
    reqs = parse.timed_requests(lines).withColumn("at", F.unix_seconds("requested_at"))
    reqs = reqs.select(F.floor(F.col("at") / GAP_SECONDS).alias("slot"), "host", "at", "endpoint")
    placed = dealt_out(reqs, "slot", "host").persist(StorageLevel.DISK_ONLY)
    try:
        ends = F.min("endpoint").alias("least"), F.max("endpoint").alias("greatest")
        numbered = number_sessions(slot_summaries(placed, "host", details=(), more=ends), "host")
        visit = Window.partitionBy("host", "session")
        several = numbered.withColumn("several", F.min("least").over(visit) < F.max("greatest").over(visit)).where("several")
        pages = placed.select("slot", "host", "endpoint").join(several.select("slot", "host", "session"), ["slot", "host"])
        return stored(pages.select("host", "session", "endpoint").distinct(), "visit-pages")
    finally:
        placed.unpersist()


def pages_visited_together(lines: DataFrame, per_mille: int = 1) -> DataFrame:
    """Ordered pairs of endpoints that at least ``per_mille`` of a thousand visits contain together.

    Columns: endpoint, other_endpoint, visits (with both), confidence (the part
    of the visits with ``endpoint`` that also have the other) and lift
    (confidence against the other's part of all visits). Only visits with two
    or more different endpoints count.

    A pair can't be more frequent than its rarer page, so only frequent pages
    are paired. There are at most 1000 / ``per_mille`` times as many of them as
    an average visit has pages, however large the log. Visits with the same
    frequent pages are paired once, with their number.
    """
    pages = visit_pages(lines)
    visit = ["host", "session"]
    total = pages.select(*visit).distinct().count()
    often = F.col("visits") * 1000 >= per_mille * total
    single = stored(pages.groupBy("endpoint").agg(F.count(F.lit(1)).alias("visits")).where(often), "frequent-pages")

    baskets = pages.join(single.select("endpoint"), "endpoint").groupBy(*visit).agg(F.sort_array(F.collect_list("endpoint")).alias("pages"))
    baskets = baskets.where(F.size("pages") > 1).groupBy("pages").agg(F.count(F.lit(1)).alias("visits"))
    firsts = baskets.select("visits", "pages", F.posexplode("pages").alias("place", "one"))
    pairs = firsts.select("visits", "one", F.explode(F.expr("slice(pages, place + 2, size(pages))")).alias("two"))
    pairs = stored(pairs.groupBy("one", "two").agg(F.sum("visits").alias("visits")).where(often), "page-pairs")

    both = pairs.select(F.col("one").alias("endpoint"), F.col("two").alias("other_endpoint"), "visits").union(pairs.select("two", "one", "visits"))
    own = single.select("endpoint", F.col("visits").alias("own"))
    others = single.select(F.col("endpoint").alias("other_endpoint"), F.col("visits").alias("others"))
    confidence = F.col("visits") / F.col("own")
    return both.join(own, "endpoint").join(others, "other_endpoint").select(
        "endpoint", "other_endpoint", "visits", confidence.alias("confidence"), (confidence / (F.col("others") / total)).alias("lift")
    )
