"""Hard negatives against a search of every pair, on vectors with many ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import hard_negatives


def brute_force(rows, is_anchor, positives, negatives, percent):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows]))
    found = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = (vectors @ vectors[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and percent * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:negatives], 1)}
    return {tuple(map(int, x)) for x in found}


@pytest.mark.parametrize("kind", ["clusters", "ties"])
def test_negatives_equal_a_search_of_every_pair(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "GROUP", 20)
    rng = np.random.default_rng(8)
    if kind == "clusters":
        centres = rng.normal(size=(6, 12))
        vectors = [centres[i % 6] + 0.2 * rng.normal(size=12) for i in range(500)]
    else:
        vectors = rng.integers(-1, 2, (500, 4)).astype(float)
    rows = [(i, int(i % 6 if rng.random() < 0.7 else rng.integers(6)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, 1, None), (1010, None, rows[0][2]), (None, 1, rows[0][2]), (1020, 1, [float("nan")] * len(rows[0][2])), (1030, 1, [1.0, None]), (1040, 1, [3.0])]
    # A row that stands there twice counts once; the extra columns have names used inside.
    table = spark.createDataFrame([(*r, 1, "x") for r in [*rows, rows[10], *odd]], "vec_id long, label int, embedding array<double>, size int, block string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3, percent=70).collect()
    want = brute_force(rows, lambda i: i % 10 == 0, 4, 3, 70)
    assert len(got) == len(want) and {tuple(r) for r in got} == want and want


def test_few_candidates_are_scored_again_where_anchors_are_close():
    rng = np.random.default_rng(9)
    centres = 1000 * rng.normal(size=(10, 16))
    points = np.floor(np.repeat(centres, 50, 0) + 5 * rng.normal(size=(500, 16)))
    block = hard_negatives.Candidates(np.arange(500), np.zeros(500, int), points, points[::5])
    asked = 0
    for at in block.order:
        low, high = block.bound(at)
        exact = points @ points[::5][at]
        assert (low <= exact).all() and (exact <= high).all()
        wanted = np.flatnonzero(high >= 0.9 * exact.max())
        assert set(np.flatnonzero(exact >= 0.9 * exact.max())) <= set(wanted)
        asked += len(wanted)
        block.score(at, wanted)
    assert asked < 0.3 * 500 * 100


def test_tables_without_anchors_or_positives(spark):
    rows = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.where("false"), F.lit(True)).count() == 0
