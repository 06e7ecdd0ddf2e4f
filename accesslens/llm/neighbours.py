"""Nearest neighbours by inner product, over stable projections in kd-trees.

Vectors are first lifted by one component to equal length, which turns the
largest inner product into the smallest distance. A Gaussian projection to a
few dimensions keeps distances in a known way: the squared projected distance
over the squared true one follows a chi-square distribution. So a query walks
the projected vectors from near to far, leaf by leaf of a kd-tree, and checks
each in full. It stops once a vector better than its k-th best so far would
already have come by with probability ``sure``.

One kd-tree over the projections of all vectors deals them into cells. A query
first searches the cell it lies in. Its k-th best there says how near the others
have to be, and by the same test it visits only those cells that may still hold
a better one. Within a cell the search goes on leaf by leaf.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.session import stored

PROJECTED = 8
#: Vectors that are searched together, queries that search them together, and vectors of a leaf.
BLOCK, QUERIES, LEAF = 4096, 2048, 128
#: The cells are drawn from the projections of at most this many vectors, in the order of a hash of their ids.
TRAINING_ROWS, MOST_CELLS = 50_000, 1024


def chi_square_quantile(share: float, freedom: int = PROJECTED) -> float:
    """The value that a chi-square variable of an even number of degrees of freedom stays below with probability ``share``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def kd_leaves(points: np.ndarray, most: int = LEAF) -> list[np.ndarray]:
    """Row numbers of the leaves: parts halved at the median of their widest dimension."""
    leaves, parts = [], [np.arange(len(points))]
    while parts:
        part = parts.pop()
        if len(part) <= most:
            leaves.append(part)
            continue
        own = points[part]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(part) // 2)
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return leaves


@dataclass
class Cells:
    """Boxes that part the projected space: for each split its dimension, place and first child (a leaf's cell is -1 less its child)."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, many: int) -> Cells:
        """About ``many`` cells that hold as many of the points each."""
        splits, low, high = [None], [], []
        free = np.full(PROJECTED, np.inf)
        parts = [(0, points, -free, free)]
        least = max(1, len(points) // many)
        while parts:
            node, own, a, b = parts.pop()
            d = np.ptp(own, axis=0).argmax() if len(own) else 0
            cut = float(np.median(own[:, d])) if len(own) else 0.0
            below = own[:, d] < cut
            if len(own) < 2 * least or not below.any():
                splits[node] = (0, np.inf, -1 - len(low))
                low.append(a)
                high.append(b)
                continue
            splits[node] = (d, cut, len(splits))
            side = np.arange(PROJECTED) == d
            parts += [(len(splits), own[below], a, np.where(side, cut, b)), (len(splits) + 1, own[~below], np.where(side, cut, a), b)]
            splits += [None, None]
        return cls(np.array(splits, float), np.array(low), np.array(high))

    def find(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        while (inner := np.flatnonzero(node >= 0)).size:
            d, cut, child = self.splits[node[inner]].T
            right = points[inner, d.astype(np.int64)] >= cut
            node[inner] = np.where(child < 0, child, child + right).astype(np.int64)
        return -1 - node

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """The squared distance from each point to each cell."""
        gap = np.zeros((len(points), len(self.low)))
        for d in range(PROJECTED):
            gap += np.maximum(0, np.maximum(self.low[:, d] - points[:, d, None], points[:, d, None] - self.high[:, d])) ** 2
        return gap


def project(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Projections of vectors lifted to equal length by one more component."""
    axes = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, PROJECTED))
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest]) @ axes


def project_queries(queries: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Projections of queries stretched to that length, and the factor of each."""
    scale = longest / np.sqrt((queries**2).sum(1))
    return project(queries * scale[:, None], longest), scale


def best_columns(scores: np.ndarray, names: np.ndarray, many: int) -> np.ndarray:
    """For each row the columns of its highest scores; of equal ones those of the smallest names."""
    top = np.argpartition(-scores, many - 1, axis=1)[:, :many]
    picked = np.take_along_axis(scores, top, 1)
    least = picked.min(1, keepdims=True)
    # Where the lowest score picked also stands outside, its places go by name.
    tied = np.flatnonzero(((scores == least).sum(1) > (picked == least).sum(1)) & np.isfinite(least[:, 0]))
    if len(tied):
        top[tied] = np.lexsort((names[tied], -scores[tied]), axis=1)[:, :many]
    return top


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int, longest: float, sure: float
):
    """For each query the k best of one block: lists of ids and of scores, best first, ties to the smaller id.

    Of scores below ``known``, that of a query's k-th best elsewhere, some may be missing.

    Equal vectors are searched as one, so a much repeated vector can't crowd out the others.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, same = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    # Distinct vectors are numbered in the order of their smallest ids, so that ties go to the smaller number.
    renumbered = np.argsort(np.argsort(first))
    first, same = np.sort(first), renumbered[same.ravel()]
    by_vector = np.argsort(same, kind="stable")  # rows of each distinct vector, smallest id first
    copies = np.bincount(same)
    begin = np.cumsum(copies) - copies
    distinct = vectors[first]

    projected = project(distinct, longest)
    asked, scale = project_queries(queries, longest)

    leaves = kd_leaves(projected)
    gap = Cells(np.zeros(0), np.stack([projected[x].min(0) for x in leaves]), np.stack([projected[x].max(0) for x in leaves])).gaps(asked)
    nearest = gap.argsort(1)

    want = min(k + 1, len(distinct))  # one more, as the query itself may be among them
    best = np.full((len(queries), want), -np.inf)
    found = np.zeros((len(queries), want), np.int64)
    limit, active = chi_square_quantile(sure), np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = nearest[active, turn]
        distance = 2 * longest**2 - 2 * scale[active] * np.maximum(best[active].min(1), known[active])
        go = ~(gap[active, leaf] > limit * distance)
        active, leaf = active[go], leaf[go]
        for at in np.unique(leaf):
            rows, members = active[leaf == at], leaves[at]
            scores = np.concatenate([best[rows], queries[rows] @ distinct[members].T], 1)
            names = np.concatenate([found[rows], np.broadcast_to(members, (len(rows), len(members)))], 1)
            top = best_columns(scores, names, want)
            best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)

    out_ids, out_scores = [], []
    for i in range(len(queries)):
        hits = found[i][np.isfinite(best[i])]
        scores = (distinct[hits] * queries[i]).sum(1)
        rows = [by_vector[begin[h] : begin[h] + min(copies[h], k + 1)] for h in hits]
        value = np.repeat(scores, np.array([len(r) for r in rows], np.int64))
        name = ids[np.concatenate([np.zeros(0, np.int64), *rows])]
        value, name = value[name != query_ids[i]], name[name != query_ids[i]]
        keep = np.lexsort((name, -value))[:k]
        out_ids.append(name[keep])
        out_scores.append(value[keep])
    return out_ids, out_scores


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, sure: float = 0.999, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k largest inner products.

    Queries are the rows that ``is_query`` holds for; candidates are all rows
    but the query's own id. Ties go to the smaller id. Vectors that are null,
    zero, or hold null or non-finite components take no part, nor do null ids;
    vectors of different sizes do not meet. With fewer than k candidates all
    are returned. Scores are double-precision products of the stored vectors.
    A row that stands there repeatedly is a candidate each time; of rows that
    share a query's id the one with the smallest vector asks. Other columns are
    ignored.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & usable)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    longest = (longest or 1.0) * (1 + 1e-12)
    few = _projections(rows.select("id", "v"), longest).orderBy(F.xxhash64("id"), "point").limit(TRAINING_ROWS if total > BLOCK else 0)
    points = np.array([r["point"] for r in few.collect()]).reshape(-1, PROJECTED)
    cells = Cells.fit(points, min(MOST_CELLS, max(1, -(-total // BLOCK))))

    index = stored(_locate(rows.select("id", "v"), cells, longest, False), "vectors")
    asked = rows.where("query").groupBy("id").agg(F.min("v").alias("v"))
    asked = stored(_locate(asked, cells, longest, True).withColumn("known", F.lit(float("-inf"))), "queries")
    sizes = {r["cell"]: r["count"] for r in index.groupBy("cell").count().collect()}

    hits = stored(_search(index, asked, sizes, len(cells.low), k, longest, sure), "near-hits")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    if len(cells.low) > 1:
        best = hits.withColumn("rank", rank).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
        going_on = asked.join(best, "id", "left").select("id", "v", "cell", F.coalesce("kth", "known").alias("known"))
        visits = stored(_remaining_cells(going_on, cells, longest, chi_square_quantile(sure)), "visits")
        hits = hits.union(_search(index, visits, sizes, len(cells.low), k, longest, sure))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_size(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each size in a batch."""
    column = batch.column(batch.schema.get_field_index("v"))
    lengths = column.value_lengths().to_numpy()
    of_size = [(n, np.flatnonzero(lengths == n)) for n in np.unique(lengths)]
    return [(rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(-1, n)) for n, rows in of_size]


def _projections(rows: DataFrame, longest: float) -> DataFrame:
    """``id`` and ``point`` (the projection) of every vector: a few numbers, however long the vectors are."""

    def run(batches):
        for batch in batches:
            for own, matrix in _by_size(batch):
                points = pa.FixedSizeListArray.from_arrays(pa.array(project(matrix, longest).ravel()), PROJECTED)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), points.cast(pa.list_(pa.float64()))], ["id", "point"])

    return rows.mapInArrow(run, "id long, point array<double>")


def _locate(rows: DataFrame, cells: Cells, longest: float, asking: bool) -> DataFrame:
    """``rows`` with the ``cell`` each vector lies in, as a candidate or as a query."""

    def run(batches):
        for batch in batches:
            cell = np.zeros(len(batch), np.int32)
            for own, matrix in _by_size(batch):
                cell[own] = cells.find(project_queries(matrix, longest)[0] if asking else project(matrix, longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return rows.mapInArrow(run, "id long, v array<double>, cell int")


def _remaining_cells(asked: DataFrame, cells: Cells, longest: float, limit: float) -> DataFrame:
    """A row for each query and each other cell that the stopping test can't rule out."""

    def run(batches):
        for batch in batches:
            home, known = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            for own, matrix in _by_size(batch):
                points, scale = project_queries(matrix, longest)
                for at in range(0, len(own), QUERIES):
                    part = slice(at, at + QUERIES)
                    distance = 2 * longest**2 - 2 * scale[part] * known[own[part]]
                    query, cell = np.nonzero(~(cells.gaps(points[part]) > (limit * distance)[:, None]))
                    row = own[part][query]
                    away = cell != home[row]
                    taken = batch.take(pa.array(row[away]))
                    yield pa.RecordBatch.from_arrays(
                        [taken.column(0), taken.column(1), pa.array(cell[away].astype(np.int32)), taken.column(3)], ["id", "v", "cell", "known"]
                    )

    return asked.mapInArrow(run, "id long, v array<double>, cell int, known double")


def _search(index: DataFrame, asked: DataFrame, sizes: dict[int, int], cells: int, k: int, longest: float, sure: float) -> DataFrame:
    """The k best of every cell that a query visits: query_id, vec_id, score.

    A large cell is searched in blocks, and by its queries in groups.
    """
    calls = {r["cell"]: r["count"] for r in asked.groupBy("cell").count().collect()}
    of_cell = lambda counts, most: F.get(F.lit([-(-counts.get(c, 0) // most) for c in range(cells)]), F.col("cell"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), n).cast("int")
    keys = ["size", "cell", "block", "group"]
    blocks, groups = of_cell(sizes, BLOCK), of_cell(calls, QUERIES)
    dealt = index.where(groups > 0).select("id", "v", F.size("v").alias("size"), "cell", deal(blocks, 1).alias("block"), every(groups).alias("group"))
    asking = asked.where(blocks > 0).select(
        "id", "v", "known", F.size("v").alias("size"), "cell", every(blocks).alias("block"), deal(groups, 2).alias("group")
    )

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def run(key: tuple, own: pa.Table, queries: pa.Table) -> pa.Table:
        names, ids, scores = queries["id"].to_numpy() if len(own) and len(queries) else np.zeros(0, np.int64), [], []
        if len(names):
            ids, scores = search_block(
                own["id"].to_numpy(), matrix(own), names, matrix(queries), queries["known"].to_numpy(), k, longest, sure
            )
        return pa.table({
            "query_id": pa.array(np.repeat(names, [len(i) for i in ids]), pa.int64()),
            "vec_id": pa.array(np.concatenate([np.zeros(0, np.int64), *ids]), pa.int64()),
            "score": pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()),
        })

    return dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
