"""Importance of pages by weighted PageRank over the steps of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored

DAMPING = 0.85
#: Steps of the iteration that one job makes before its result is stored.
STEPS = 8


def page_importance(transitions: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """endpoint and importance (they sum to 1) of every page in ``transitions`` (from_endpoint, to_endpoint, share).

    A page passes on 85% of its importance, by the shares of its steps; the
    rest, and that of pages that lead nowhere, goes to all pages alike. What
    all get alike only scales the result. So the iteration leaves it out, and
    the scores are divided by their sum at the end.

    Scores only grow from step to step. They are final once no page's score,
    however small, grows by more than ``tolerance`` of itself in one job; what
    would still be added is a fraction of that.
    """
    steps = stored(transitions.select("from_endpoint", "to_endpoint", (DAMPING * F.col("share")).alias("part")), "page-steps")
    endpoints = steps.select(F.col("from_endpoint").alias("endpoint")).union(steps.select("to_endpoint")).distinct()
    pages = stored(endpoints.withColumn("page", F.monotonically_increasing_id()), "pages")
    # Every step of the iteration reads all links, so they hold numbers instead of texts.
    source, target = (pages.select(F.col("endpoint").alias(f"{end}_endpoint"), F.col("page").alias(end)) for end in ("from", "to"))
    links = stored(steps.join(source, "from_endpoint").join(target, "to_endpoint").select("from", "to", "part"), "page-links")
    start = pages.select("page", F.lit(1.0).alias("score"))
    scores, growth = start, 1.0
    while growth > tolerance:
        before = scores
        for _ in range(STEPS):
            passed = scores.join(links, F.col("page") == F.col("from")).select(
                F.col("to").alias("page"), (F.col("score") * F.col("part")).alias("score")
            )
            scores = start.union(passed).groupBy("page").agg(F.sum("score").alias("score"))
        scores = stored(scores, "page-scores")
        grown = scores.join(before.select("page", F.col("score").alias("earlier")), "page")
        growth = grown.agg(F.max(1 - F.col("earlier") / F.col("score"))).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0]
    return scores.join(pages, "page").select("endpoint", (F.col("score") / F.lit(total)).alias("importance"))
