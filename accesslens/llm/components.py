"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) from links ``a``, ``b``.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest node it knows. Stars form in a number of rounds that grows
    with the logarithm of a component's size. A node with very many neighbours
    is one row of a pre-aggregated minimum, and its links can be split between
    tasks. Nodes without links are not in the result.

    Joins are merge joins: both sides grow with the graph, and a broadcast would
    collect one of them on the driver in every round.
    """
    state = None
    # Links can be dear to compute, and each round reads its edges several times.
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("root")).distinct(), "links")
    while True:
        both = edges.union(edges.select("root", "child")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        edges = both.where("other > node").join(least.hint("merge"), "node").select(F.col("other").alias("child"), "root").distinct()
        least = edges.groupBy("child").agg(F.min("root").alias("least"))
        small = edges.join(least.hint("merge"), "child")
        edges = stored(
            small.select("child", F.col("least").alias("root"))
            .union(small.where("root != least").select("root", "least"))
            .distinct(),
            "components",
        )
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("child", "root").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select(F.col("root").alias("node"), "root").distinct()
            return edges.select(F.col("child").alias("node"), "root").union(roots)
