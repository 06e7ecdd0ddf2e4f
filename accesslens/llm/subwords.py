"""Hashed character n-grams of words, for models that sum a value for each n-gram."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.session import stored

#: Words beyond this many are forgotten and computed again when met, which bounds a worker's memory.
KNOWN_WORDS = 200_000
#: Parts into which the documents of a label are dealt before they are ranked.
LABEL_SHARES = 1_000


def subwords(words: Sequence[str], sizes: Sequence[int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """For every n-gram of the marked words <word>: the word's index, and the n-gram's bucket."""
    points = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, grams = [], []
    for n in sizes:
        size = max(0, len(points) - n + 1)
        value = np.full(size, n, np.uint64)
        for i in range(n):
            value = value * np.uint64(0x100000001B3) ^ points[i : i + size]
        value = (value ^ value >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        inside = word[:size] == word[n - 1 : n - 1 + size]
        owners.append(word[:size][inside])
        grams.append((value[inside] >> np.uint64(33)).astype(np.int64) % buckets)
    return np.concatenate(owners), np.concatenate(grams)


class WordValues:
    """Values of words, each word's being the sum of its n-grams' values, computed once a word.

    ``table`` has a row for each bucket. ``clean`` turns a white-space-separated
    word into the form the model knows; an empty form has no n-grams.
    """

    def __init__(self, table: np.ndarray, sizes: Sequence[int], clean: Callable[[str], str]):
        self.table, self.sizes, self.clean = table, sizes, clean
        self.codes: dict[str, int] = {}
        self.values, self.counts = np.zeros((0, table.shape[1])), np.zeros(0)

    def look_up(self, texts: list[list[str]]) -> np.ndarray:
        """The codes of all words of the texts, one after the other; rows of ``values`` and ``counts``."""
        if len(self.codes) > KNOWN_WORDS:
            self.codes.clear()
            self.values, self.counts = self.values[:0], self.counts[:0]
        codes = self.codes
        new = list(dict.fromkeys(w for text in texts for w in text if w not in codes))
        if new:
            codes.update(zip(new, range(len(codes), len(codes) + len(new))))
            cleaned = [self.clean(w) for w in new]
            word, gram = subwords(cleaned, self.sizes, len(self.table))
            some = np.array([bool(w) for w in cleaned])
            word, gram = word[some[word]], gram[some[word]]
            sums = [np.bincount(word, self.table[gram, k], len(new)) for k in range(self.table.shape[1])]
            self.values = np.concatenate([self.values, np.stack(sums, 1)])
            self.counts = np.concatenate([self.counts, np.bincount(word, minlength=len(new))])
        return np.fromiter((codes[w] for text in texts for w in text), np.int64)


def training_rows(docs: DataFrame, per_label: int, max_chars: int, usable: str, labels: DataFrame | None = None) -> list[Row]:
    """Rows ``doc``, ``label``, ``text`` to fit a model on, for the driver.

    Of each label at most ``per_label`` documents in which the pattern
    ``usable`` is found: those of up to ``max_chars`` characters first, in the
    order of a hash of the id, then longer ones, shortest first, as long as the
    label's texts have no more than ``per_label`` times ``max_chars`` characters
    together. So their number is bounded at any size of the corpus, and the same
    on every run. An id that stands there repeatedly counts once, with its
    shortest text.

    ``docs`` has ``doc``, ``text`` and ``label``; or ``labels`` has ``doc`` and ``label``.
    """
    texts = docs.where(F.col("text").rlike(usable)).withColumn("chars", F.length("text"))
    known = texts.drop("text") if labels is None else texts.drop("text").join(labels, "doc")
    once = known.where("label IS NOT NULL").groupBy("doc").agg(F.min(F.struct("chars", "label")).alias("least"))
    # Shares follow the order of choice: hashes first, then lengths beyond ``max_chars``.
    beyond = F.floor(LABEL_SHARES * (1 + F.log2(F.col("chars") / max_chars)))
    share = F.when(F.col("chars") <= max_chars, F.pmod(F.xxhash64("doc"), F.lit(LABEL_SHARES))).otherwise(beyond)
    ranked = stored(once.select("doc", "least.*").withColumn("share", share), "training-shares")
    # Only the first shares that hold enough are sorted, so that no task gets a whole label.
    earlier = Window.partitionBy("label").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = ranked.groupBy("label", "share").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    first = ranked.join(F.broadcast(shares.where(F.col("before") < per_label).select("label", "share")), ["label", "share"])
    order = Window.partitionBy("label").orderBy("share", F.greatest("chars", F.lit(max_chars)), F.xxhash64("doc"), "doc")
    picked = first.withColumn("nth", F.row_number().over(order)).withColumn("total", F.sum("chars").over(order))
    picked = picked.where((F.col("nth") <= per_label) & (F.col("total") <= per_label * max_chars))
    found = texts.join(F.broadcast(picked.select("doc", "chars", "label")), [c for c in texts.columns if c != "text"])
    return sorted(found.groupBy("doc", "label").agg(F.min("text").alias("text")).collect())
