"""Find licence notices in documents by an exact set-similarity join.

A notice template matches a text block when the block holds at least
``threshold`` of the template's distinct words. Blocks are 64-word windows that
start every 32 words, so a notice of up to 33 words lies whole in some block.

The join never compares every block with every template. Template words are
ordered by their frequency in the whole corpus, rarest first. For a template
of t words that needs o of them, a match must hold one of its t - o + 1 rarest
words (prefix filter), so only blocks holding such a word enter the join, on
that word. Blocks with too few template words (length filter), or too few of
them from the shared word on (positional filter), leave before the overlap is
counted.

Phrase templates need all their words, standing consecutively; every place
counts. Everything is built-in Spark functions; the templates are a short
argument list, so their index is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
STEP = 32


class Template(NamedTuple):
    """A licence label with its wording.

    ``phrase``: the words must stand consecutively. ``share``: how much of this
    template must be there, where one word tells two licences apart.
    """

    label: str
    text: str
    phrase: bool = False
    share: float | None = None


PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("lgpl", "this library is free software you can redistribute it under the terms of the gnu lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "licensed under the creative commons attribution international license"),
    Template("cc-by-nc", "licensed cc by nc", share=1.0),
    Template("cc-by-sa", "licensed cc by sa", share=1.0),
)


def _words(text: Column) -> Column:
    """The words of a text, in their original case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def template_word_counts(docs: DataFrame, vocabulary: Sequence[str], text_col: str = "text") -> dict[str, int]:
    """How often each template word stands in the corpus (at most one row a word reaches the driver)."""
    words = docs.select(F.explode(_words(F.col(text_col))).alias("word")).select(F.lower("word").alias("word"))
    return dict.fromkeys(vocabulary, 0) | dict(words.where(F.col("word").isin(*vocabulary)).groupBy("word").count().collect())


def _index(templates: Sequence[Template], order: Sequence[str], threshold: float) -> list[dict]:
    """One entry for each template and prefix word."""
    place = {w: i for i, w in enumerate(order)}
    rows = []
    for n, t in enumerate(templates):
        phrase = t.text.split()
        if len(phrase) > STEP + 1:
            raise ValueError(f"template {t.label!r} is longer than {STEP + 1} words")
        ranked = sorted(set(phrase), key=place.__getitem__)
        need = len(ranked) if t.phrase else math.ceil((t.share or threshold) * len(ranked) - 1e-9)
        rows += [
            {"template": n, "label": t.label, "phrase": phrase if t.phrase else [], "ranked": ranked, "need": need, "prefix_word": w, "prefix_at": i}
            for i, w in enumerate(ranked[: len(ranked) - need + 1])
        ]
    return rows


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Template] = PHRASES,
    notices: Sequence[Template] = NOTICES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for every input row: its words, phrase places and licence labels.

    Columns: the id, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of one, words
    from 0, else null), ``base_labels`` (of phrases) and ``labels`` (of
    phrases and notices), both distinct, sorted and comma-joined, and ``score``
    (the best share of a template's words found in a block; 0 without a match).

    A null or empty text has no words and no labels. Repeated rows and ids are
    judged each on its own. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    templates = [*phrases, *notices]
    counts = template_word_counts(docs, sorted({w for t in templates for w in t.text.split()}))
    order = sorted(counts, key=lambda w: (counts[w], w))
    index = _index(templates, order, threshold)

    # One pass over the texts keeps each row's word count and the blocks that hold a prefix word.
    prefix = sorted({r["prefix_word"] for r in index})
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(*prefix), i)))
    starts = F.array_distinct(F.flatten(F.transform("hits", lambda i: F.array((i / STEP).cast("int"), (i / STEP).cast("int") - 1))))
    block = lambda b: F.struct(
        b.alias("block"),
        F.transform(F.slice("words", b * STEP + 1, 2 * STEP), lambda w: F.translate(w, UPPER, LOWER)).alias("words"),
    )
    rows = stored(
        docs.select("doc", F.explode(F.array(_words(F.col("text")))).alias("words"))
        .select("doc", "words", F.explode(F.array(hits)).alias("hits"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.transform(F.filter(starts, lambda b: b >= 0), block).alias("blocks"),
        ),
        "license-blocks",
    )

    ranked = F.array_intersect(F.array(*map(F.lit, order)), F.col("b.words"))
    blocks = (
        rows.select("row", F.explode("blocks").alias("b"))
        .select("row", "b.block", "b.words", ranked.alias("held"))
        .select("row", "block", "words", "held", F.posexplode("held").alias("held_at", "prefix_word"))
    )
    schema = "template int, label string, phrase array<string>, ranked array<string>, need int, prefix_word string, prefix_at int"
    candidates = blocks.join(F.broadcast(spark.createDataFrame(index, schema)), "prefix_word").where(
        (F.size("held") >= F.col("need"))
        & (F.least(F.size("ranked") - F.col("prefix_at"), F.size("held") - F.col("held_at")) >= F.col("need"))
    )
    shared = F.array_intersect("held", "ranked")
    width = F.size("phrase")
    places = F.filter(
        F.sequence(F.lit(0), F.lit(STEP - 1)),
        lambda i: F.slice("words", i + 1, width) == F.col("phrase"),
    )
    found = (
        candidates.withColumn("shared", shared)
        # A pair can meet on several prefix words; the rarest one speaks for it.
        .where((F.size("shared") >= F.col("need")) & (F.col("shared")[0] == F.col("prefix_word")))
        .withColumn("places", F.when(width > 0, F.transform(places, lambda i: i + F.col("block") * STEP)))
        .where((width == 0) | (F.size("places") > 0))
    )
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    per_row = found.groupBy("row").agg(
        F.sum(F.when(width > 0, F.size("places"))).alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        joined(F.when(width > 0, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max(F.size("shared") / F.size("ranked")).alias("score"),
    )
    return rows.drop("blocks").join(per_row, "row", "left").select(
        F.col("doc").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
