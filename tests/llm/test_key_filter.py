"""Rows with listed keys are all found, and hardly any others."""

from pyspark.sql import functions as F

from accesslens.llm.key_filter import split_by_keys


def test_listed_keys_are_told_from_the_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 2, F.col("id")).alias("key"), F.lit("x").alias("bits"), F.lit(1).alias("part"))
    for listed in (rows.where("key % 7 = 0 OR key IS NULL").select("key"), rows.where("key % 7 = 0").select("key")):
        maybe, others = split_by_keys(rows, rows["key"], listed, listed["key"])
        assert maybe.columns == others.columns == rows.columns
        keys = lambda df: sorted((r["key"] for r in df.collect()), key=str)
        found, left, wanted = keys(maybe), keys(others), keys(listed)
        assert sorted(found + left, key=str) == keys(rows)
        assert not set(left) & set(wanted)
        assert len(found) <= len(wanted) + 20


def test_an_empty_list_touches_no_row(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "key long")
    maybe, others = split_by_keys(rows, rows["key"], rows.where("false"), F.col("key"))
    assert maybe.count() == 0 and others.count() == 3
