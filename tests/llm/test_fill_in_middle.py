"""Fill-in-the-middle: cuts against a plain recount, and the exact round trip."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from accesslens.llm import fill_in_middle

#: Made-up texts: null, blank, markers of their own, parts of markers, other scripts, one very long word.
TEXTS = [
    None, "", "  \n", "one", " lead and trail \t", "has <S> inside", "nearly <P <S< M>", "日本語 テスト é", "x y \x1c z\x00 end", "y" * 300_000,
    " ".join(f"w{i}" for i in range(5000)), "\n\n\n", "a  b   c", "Don't stop.",
]


def expected(i, text, share, suffix_first):
    text = text or ""
    units = re.findall(fill_in_middle.UNIT, text)
    digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= share:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_as_drawn_and_comes_back(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 8)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, form string")
    for share, suffix_first in ((50, 80), (100, 50), (0, 0)):
        arranged = fill_in_middle.fill_in_middle(docs, share, suffix_first)
        got = arranged.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
        assert len(got) == len(rows) + 1
        for r in got:
            text = rows[r.doc_id][1]
            assert tuple(r)[1:-1] == expected(r.doc_id, text, share, suffix_first) and r.restored == (text or "")
        assert {r.form for r in got} == {0: {"plain"}}.get(share, {"plain", "psm", "spm"})


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text here"), (None, "some text here")], "doc_id long, text string")
    first, second = fill_in_middle.fill_in_middle(docs, share=100).collect()
    assert first == second and first.form != "plain"
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0
