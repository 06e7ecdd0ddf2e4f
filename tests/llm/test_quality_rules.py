"""Quality rules: measurements against a plain recount, and verdicts on held-out documents."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from accesslens.llm import quality_rules

WORD = r"[^\x20\x09-\x0D]+"
#: Made-up texts: null, blank, repeated lines and windows, overlapping repeats, symbols, a no-break space.
TEXTS = [
    None, "", " \t\n", "one", "a b c d e f g h " * 3, "x " * 9, "same line\nsame line\n\nsame line \n  \n", "#a *b$ | <c> & %",
    "no break ein Wörtchen", "a b c d e f g h i a b c d e f g h", " ".join(str(i % 7001) for i in range(20_000)), "a b c d e f g " * 2,
]


def recount(text):
    words, seen = re.findall(WORD, text or ""), defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i : i + 8])].append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_a_recount(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, n_words string")
    got = {r[0]: tuple(r)[1:] for r in quality_rules.text_statistics(docs).collect()}
    assert got == {i: recount(t) for i, t in enumerate([*TEXTS, TEXTS[4]])}


def made_up(spark, n=600):
    """Random prose, every fifth text of it full of symbols or repeated lines, with labels that say so."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(list("aeioustrn"), int(rng.integers(2, 9)))) for _ in range(int(rng.integers(30, 300)))]
        if i % 10 == 0:
            words = [w + "$$" for w in words]
        if i % 10 == 5:
            words[5:] = ["\nsubscribe now"] * len(words[5:])
        rows.append((i, " ".join(words), int(i % 5 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_verdicts_on_held_out_documents(spark):
    docs = made_up(spark)
    measured = quality_rules.text_statistics(docs)
    forest = quality_rules.fit(measured, docs.where("doc_id < 300"))
    judged = quality_rules.judge(measured, forest).join(docs, "doc_id").where("doc_id >= 300")
    assert judged.where("quality = 0 AND kept").count() <= 2 and judged.where("quality = 1 AND NOT kept").count() <= 5
    assert judged.where("quality = 0 AND NOT base_failed AND NOT kept").count() >= 25  # what the fixed rules let through


def test_every_labelled_document_counts(spark):
    """Bad documents are few and stand last in the order of any hash that a part of the rows could be taken by."""
    nth = "row_number() OVER (ORDER BY xxhash64(doc_id), doc_id)"
    rows = spark.range(10_000).toDF("doc_id").selectExpr("doc_id", f"CAST({nth} <= 9900 AS INT) AS quality")
    measured = rows.selectExpr(
        "doc_id", "100L AS n_words", "500 + doc_id % 50 AS word_chars", "IF(quality = 1, doc_id % 3, 90L) AS n_symbols",
        "10L AS n_lines", "0L AS n_dup_lines", "0L AS n_repeat_words",
    )
    judged = quality_rules.judge(measured, quality_rules.fit(measured, rows)).join(rows, "doc_id")
    assert {tuple(r) for r in judged.select("quality", "kept").distinct().collect()} == {(1, True), (0, False)}


def test_fixed_rules_decide_alone_without_labels(spark):
    docs = spark.createDataFrame([(1, "w " * 5), (2, " ".join(map(str, range(30)))), (3, None), (2, "again " * 30)], "doc_id long, text string")
    measured = quality_rules.text_statistics(docs)
    none = spark.createDataFrame([(2, None), (9, 1)], "doc_id long, quality int")
    assert quality_rules.fit(measured, none) is None
    got = quality_rules.judge(measured, None).collect()
    assert sorted((r.doc_id, r.base_failed, r.kept, r.anomaly) for r in got) == [(1, True, False, 0), (2, False, True, 0), (2, True, False, 0), (3, True, False, 0)]
    assert quality_rules.judge(measured.where("false"), None).count() == 0


@pytest.mark.parametrize("good", [[True] * 50, [False] * 50, [True] * 49 + [False]])
def test_equal_documents_are_never_anomalous(good):
    x = np.ones((50, 4))
    forest = quality_rules.IsolationForest.fit(x, np.array(good))
    forest.calibrate(x, np.array(good))
    assert (forest.score(x) < forest.threshold).all() or not any(good)
