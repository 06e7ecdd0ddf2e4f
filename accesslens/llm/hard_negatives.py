"""Hard negatives: rows of another label that an anchor takes for almost as near as its positives.

Anchors are searched together. A group of them is linked to a minimum spanning
tree, so each anchor but the first has a parent close to it. The score of a
candidate at an anchor can't differ from that at the parent by more than the
edge's length times the candidate's own length. From these bounds most
candidates are seen to lie outside the window of scores that an anchor asks
for; only those that may lie inside are scored again.

Components are rounded down to whole steps, so scores are whole numbers and
ties are real.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.session import stored

#: Candidates that are searched together, and anchors of a tree.
BLOCK, GROUP = 8192, 512


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: the points in an order with parents first, each one's parent and distance to it."""
    size = (points**2).sum(1)
    squares = np.maximum(size[:, None] + size - 2 * (points @ points.T), 0)
    near, parent = squares[0].copy(), np.zeros(len(points), np.int64)
    order, left = [0], np.ones(len(points), bool)
    left[0] = False
    for _ in range(len(points) - 1):
        new = int(np.where(left, near, np.inf).argmin())
        order.append(new)
        left[new] = False
        closer = left & (squares[new] < near)
        near[closer], parent[closer] = squares[new][closer], new
    near[0] = 0
    return np.array(order), parent, np.sqrt(near)


def first_best(scores: np.ndarray, many: int) -> np.ndarray:
    """Positions of the highest scores, best first; of equal ones the earliest."""
    if len(scores) > many:
        least = np.partition(scores, len(scores) - many)[len(scores) - many]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        picked = np.sort(np.concatenate([above, level[: many - len(above)]]))
    else:
        picked = np.arange(len(scores))
    return picked[np.argsort(-scores[picked], kind="stable")]


class Candidates:
    """A block of rows, smallest id first, with bounds on their scores at each anchor of a group."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():  # rows that share an id count as the smallest of them
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.length = np.sqrt((self.vectors**2).sum(1)) * (1 + 1e-9)
        self.anchors = anchors
        self.order, self.parent, self.edge = spanning_tree(anchors)
        self.low, self.high = np.full((2, len(anchors), len(order)), -np.inf)
        self.high[:] = np.inf

    def bound(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each row can have at an anchor, given those at its parent."""
        reach = self.edge[at] * self.length + 1e-6
        self.low[at], self.high[at] = self.low[self.parent[at]] - reach, self.high[self.parent[at]] + reach
        return self.low[at], self.high[at]

    def score(self, at: int, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of the wanted rows, which tighten the bounds of the anchors that follow."""
        if 2 * len(wanted) > len(self.ids):
            self.low[at] = self.high[at] = self.vectors @ self.anchors[at]
        else:
            self.low[at, wanted] = self.high[at, wanted] = self.vectors[wanted] @ self.anchors[at]
        return self.low[at, wanted].astype(np.int64)


def _positives(block: Candidates, anchors: pa.Table, many: int, percent: int):
    """For each anchor the best rows of its own label."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for at in block.order:
        low, high = block.bound(at)
        own = np.flatnonzero((block.labels == labels[at]) & (block.ids != ids[at]))
        if len(own) > many:
            # That many rows reach this score for certain, so a row below it can't be among the best.
            own = own[high[own] >= np.partition(low[own], len(own) - many)[len(own) - many]]
        scores = block.score(at, own)
        for i in first_best(scores, many):
            yield ids[at], None, None, block.ids[own[i]], scores[i]


def _negatives(block: Candidates, anchors: pa.Table, many: int, percent: int):
    """For each anchor and positive the best rows of other labels, from ``percent`` of the positive's score up to all of it."""
    ids, labels, positives = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
    for at in block.order:
        low, high = block.bound(at)
        levels = [p["score"] for p in positives[at]]
        least, most = min(levels) * percent / 100 - 1, max(levels)
        other = np.flatnonzero((high >= least) & (low <= most) & (block.labels != labels[at]) & (block.ids != ids[at]))
        scores = block.score(at, other)
        for p in positives[at]:
            inside = np.flatnonzero((percent * p["score"] <= 100 * scores) & (scores <= p["score"]))
            for i in inside[first_best(scores[inside], many)]:
                yield ids[at], p["id"], p["score"], block.ids[other[i]], scores[i]


def _search(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], find, many: int, percent: int) -> DataFrame:
    """Every group of anchors against every block of rows: what ``find`` yields, as columns."""
    blocks, groups = sizes
    deal = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    keys = ["size", "block", "group"]
    index = rows.select("id", "label", "v", F.size("v").alias("size"), deal(blocks, "id").alias("block"), every(groups).alias("group"))
    asked = anchors.select("*", F.size("v").alias("size"), every(blocks).alias("block"), deal(groups, "id").alias("group"))
    schema = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score", "id", "score")])

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)

    def run(key: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(own) or not len(asking):
            return schema.empty_table()
        block = Candidates(own["id"].to_numpy(), own["label"].to_numpy(), matrix(own), matrix(asking))
        found = list(zip(*find(block, asking, many, percent))) or [[]] * len(schema)
        return pa.table([pa.array(c, pa.int64()) for c in found], schema)

    columns = "anchor_id long, positive_id long, positive_score long, id long, score long"
    return index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, columns)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, steps: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Positives are the rows of an anchor's own label with the highest scores;
    for each, its negatives are the rows of other labels that score highest
    without passing it, and at least ``percent`` of it. Ties go to the smaller
    id. A score is the inner product of components times ``steps``, rounded
    down; products beyond 2^53 are not exact.

    Rows whose id, label or vector is null, or whose vector holds a null or
    non-finite component, take no part; vectors of different sizes do not meet.
    Of rows that share an id the one with the smallest label, then vector,
    counts. An anchor without positives, or a positive with a negative score,
    has no negatives. Other columns are ignored.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"),
        is_anchor.alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & usable)
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * steps)))
    total, asking = rows.agg(F.count("*"), F.count_if("anchor")).first()
    sizes = max(1, -(-total // BLOCK)), max(1, -(-asking // GROUP))
    anchors = stored(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"), "anchors")

    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    best = _search(rows, anchors, sizes, _positives, positives, percent).withColumn("rank", rank("anchor_id")).where(F.col("rank") <= positives)
    lists = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _search(rows, stored(anchors.join(lists, "id"), "anchors-with-positives"), sizes, _negatives, negatives, percent)
    return found.withColumn("rank", rank("anchor_id", "positive_id")).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
