"""Quality rules for documents, with an isolation forest over what the rules measure.

Fixed rules drop texts that are too short or mostly repeat themselves. What
else looks odd is judged from the same measurements: trees of random splits
isolate a document with unusual values after few steps, one like all others
only after many. Labelled documents show how short a path has to be before a
document is more likely bad than good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.byte_bpe import groups
from accesslens.session import stored

#: Texts are measured in groups of about this many characters, which bounds a worker's memory.
GROUP_CHARS = 2_000_000
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
TREES, DEEPEST = 100, 8
#: Scores are counted in steps of one part in so many, which bounds what is gathered to set the threshold.
SCORE_STEPS = 10_000
#: The threshold rejects at most this share of the good training rows.
GOOD_LOST = 0.005
#: Below this many words, or above this percentage of repeated ones, a document fails whatever the forest says.
LEAST_WORDS, MOST_REPEATED = 20, 30


def repeated_words(codes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text, how many of its words stand in a window of eight words that it holds more than once.

    ``codes`` numbers the words and ``text`` names the text of each. Windows of
    two and of four words are numbered first; only where both halves of a
    window recur in the text can the whole recur.
    """
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= WINDOW:
        _, two = np.unique(codes[:-1].astype(np.int64) * (codes.max() + 1) + codes[1:], return_inverse=True)
        _, four = np.unique(two[:-2].astype(np.int64) * len(codes) + two[2:], return_inverse=True)
        _, own, times = np.unique(text[: len(four)].astype(np.int64) * len(codes) + four, return_inverse=True, return_counts=True)
        often = times[own] > 1
        begin = np.flatnonzero(often[:-4] & often[4:] & (text[: len(four) - 4] == text[WINDOW - 1 :]))
        _, whole, times = np.unique(own[begin].astype(np.int64) * len(codes) + own[begin + 4], return_inverse=True, return_counts=True)
        begin = begin[times[whole] > 1]
        covered += np.bincount(begin, minlength=len(covered)) - np.bincount(begin + WINDOW, minlength=len(covered))
    return np.bincount(text[np.cumsum(covered)[:-1] > 0], minlength=n_texts)


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text; a null text counts as empty."""
    texts, n = texts.fill_null(""), len(texts)

    def parts(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
        return lists.flatten(), pc.list_parent_indices(lists).to_numpy()

    words, of = parts(pc.ascii_split_whitespace(texts))
    real = pc.not_equal(words, "")
    words, of = words.filter(real), of[real.to_numpy(zero_copy_only=False)]
    lines, line_of = parts(pc.split_pattern(texts, "\n"))
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    lines, line_of = lines.filter(full), line_of[full.to_numpy(zero_copy_only=False)]
    line = lines.dictionary_encode().indices.to_numpy()
    distinct = np.unique(line_of.astype(np.int64) * (len(lines) + 1) + line) // (len(lines) + 1)
    n_lines = np.bincount(line_of, minlength=n)
    return [
        np.bincount(of, minlength=n),
        np.bincount(of, pc.utf8_length(words).to_numpy(), n).astype(np.int64),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
        n_lines,
        n_lines - np.bincount(distinct, minlength=n),
        repeated_words(words.dictionary_encode().indices.to_numpy(), of, n),
    ]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and what the rules measure of every row.

    Words stand between ASCII white space. ``n_words``; ``word_chars`` (their
    characters); ``n_symbols`` (characters of ``#*$%&|<>``); ``n_lines`` (lines
    with a word) and ``n_dup_lines`` (those equal to an earlier one);
    ``n_repeat_words`` (words in eight-word windows that the text holds more
    than once). All are 0 for null, empty and blank texts. Repeated rows are
    measured each; other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            ids, texts = batch.columns
            for part in groups(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), GROUP_CHARS):
                values = measure(texts[part.start : part.stop])
                yield pa.RecordBatch.from_arrays([ids[part.start : part.stop], *map(pa.array, values)], [id_col, *STATISTICS])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.dtypes[0][1]}, " + ", ".join(f"{s} long" for s in STATISTICS))


def features(statistics: list[np.ndarray]) -> np.ndarray:
    """What the forest looks at: shares that don't depend on how long a text is.

    Their square roots spread small shares, so that a split falls between none and few as easily as between few and many.
    """
    words, chars, symbols, lines, dup_lines, repeated = (np.asarray(s, np.float64) for s in statistics)
    n = np.maximum(words, 1)
    return np.sqrt(np.stack([chars / n, symbols / n, dup_lines / np.maximum(lines, 1), repeated / n], 1))


def usual_depth(rows: np.ndarray) -> np.ndarray:
    """The mean depth at which random splits isolate one of so many rows."""
    n = np.maximum(np.asarray(rows, np.float64), 2)
    return np.where(np.asarray(rows) > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass
class IsolationForest:
    """Full trees of random splits: the feature and value of each inner node, and the depth at which paths to each leaf end.

    The children of node i are 2i + 1 and 2i + 2. What a forest learns are sums
    over rows, so they can be counted in many places and added up.
    """

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray | None = None
    scale: float = 1.0
    #: Documents that score at least this much are anomalous.
    threshold: float = np.inf

    @classmethod
    def grow(cls, low: np.ndarray, high: np.ndarray, seed: int = 7) -> IsolationForest:
        """Trees whose splits are drawn from the range of all rows, bad ones included.

        So what no good document has is cut off early, also where the good ones
        are all alike and bad ones are many.
        """
        rng = np.random.default_rng(seed)
        varied = np.flatnonzero(high > low)
        feature, value = np.zeros((TREES, 2**DEEPEST - 1), np.int64), np.full((TREES, 2**DEEPEST - 1), np.inf)
        if not len(varied):
            return cls(feature, value)
        lows, highs = (np.tile(edge, (TREES, 1, 1)) for edge in (low, high))
        for level in range(DEEPEST):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            feature[:, nodes] = f = rng.choice(varied, (TREES, 2**level))
            least, most = (np.take_along_axis(edge, f[..., None], 2)[..., 0] for edge in (lows, highs))
            value[:, nodes] = cut = rng.uniform(least, most)
            side = np.arange(len(low)) == f[..., None]
            below, above = np.where(side, cut[..., None], highs), np.where(side, cut[..., None], lows)
            lows = np.stack([lows, above], 2).reshape(TREES, -1, len(low))
            highs = np.stack([below, highs], 2).reshape(TREES, -1, len(low))
        return cls(feature, value)

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf of every row."""
        row = np.arange(len(x))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEEPEST):
                node = 2 * node + 1 + (x[row, feature[node]] > value[node])
            yield node - len(feature)

    def count(self, x: np.ndarray) -> np.ndarray:
        """How many of the rows each leaf of each tree gets."""
        return np.stack([np.bincount(leaf, minlength=2**DEEPEST) for leaf in self.leaves(x)])

    def learn(self, counts: np.ndarray) -> None:
        """Set the depths from the leaves' counts of usual rows: a path ends where fewer than two of them are left."""
        self.depth = DEEPEST + usual_depth(counts)
        for level in range(DEEPEST - 1, -1, -1):
            left = counts.reshape(TREES, 2**level, -1).sum(2).repeat(2 ** (DEEPEST - level), 1)
            self.depth[left < 2] = level
        self.scale = float(usual_depth(counts[0].sum())) or 1.0

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, seed: int = 7) -> IsolationForest:
        """A forest that knows the good ones of these rows as usual, or all if none is good."""
        forest = cls.grow(x.min(0), x.max(0), seed)
        forest.learn(forest.count(x[good] if good.any() else x))
        return forest

    def score(self, x: np.ndarray) -> np.ndarray:
        """How anomalous each row is: 1 for the shortest paths, about 0.5 for usual ones."""
        total = np.zeros(len(x))
        for depth, leaf in zip(self.depth, self.leaves(x)):
            total += depth[leaf]
        return 2.0 ** (-total / len(self.depth) / self.scale)

    def count_scores(self, x: np.ndarray, good: np.ndarray) -> np.ndarray:
        """How many bad (first row) and good rows (second) score each step."""
        step = (self.score(x) * SCORE_STEPS).astype(np.int64)
        return np.stack([np.bincount(step[good == kind], minlength=SCORE_STEPS + 1) for kind in (False, True)])

    def set_threshold(self, counts: np.ndarray) -> None:
        """Tell bad from good rows best, by their counted scores, losing at most ``GOOD_LOST`` of the good ones."""
        caught, lost = (c[::-1].cumsum()[::-1] / max(c.sum(), 1) for c in counts)
        gain = np.where((lost <= GOOD_LOST) & (counts[0] > 0), caught - lost, 0.0)
        if gain.max() > 0:
            best = int(gain.argmax())
            # Halfway to the next lower score, which a document just like these may fall short of.
            lower = np.flatnonzero(counts.sum(0)[:best])
            self.threshold = (best + (lower[-1] + 1 if len(lower) else best)) / 2 / SCORE_STEPS

    def calibrate(self, x: np.ndarray, good: np.ndarray) -> None:
        """Set the threshold by these rows."""
        self.set_threshold(self.count_scores(x, good))


def add_up(rows: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of what ``count`` makes of the features and the flag ``good`` of all ``rows``, an array of this shape."""

    def run(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            good, *statistics = (c.to_numpy() for c in batch.columns)
            total += count(features(statistics), good > 0)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "n"])

    sums = rows.select("good", *STATISTICS).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    total = np.zeros(shape, np.int64)
    for place, n in sums:
        total.flat[place] = n
    return total


def fit(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> IsolationForest | None:
    """A forest fitted and calibrated on all labelled rows; None without any.

    ``label_col`` is 1 for good documents and 0 for bad ones. Only ranges and
    counts are gathered, which are as many for any number of rows.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).cast("long").alias("good"))
    rows = stored(statistics.join(known, id_col).select("good", *STATISTICS), "labelled-statistics")

    def ranges(batches):
        for batch in batches:
            if len(batch):
                x = features([c.to_numpy() for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([x.min(0).tolist()]), pa.array([x.max(0).tolist()])], ["low", "high"])

    found = rows.select(*STATISTICS).mapInArrow(ranges, "low array<double>, high array<double>")
    n_features = features([np.zeros(1)] * len(STATISTICS)).shape[1]
    edges = [f(F.get(side, F.lit(i))) for side, f in (("low", F.min), ("high", F.max)) for i in range(n_features)]
    edges = found.agg(*edges).first()
    if edges[0] is None:
        return None
    forest = IsolationForest.grow(np.array(edges[:n_features]), np.array(edges[n_features:]))
    usual = rows.where("good > 0")
    forest.learn(add_up(rows if usual.isEmpty() else usual, lambda x, good: forest.count(x), (TREES, 2**DEEPEST)))
    forest.set_threshold(add_up(rows, forest.count_scores, (2, SCORE_STEPS + 1)))
    return forest


def judge(statistics: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``statistics`` with ``base_failed`` (by the fixed rules), ``anomaly`` (0 to 1) and ``kept``.

    Without a forest the fixed rules decide alone, and ``anomaly`` is 0.
    """
    shared = statistics.sparkSession.sparkContext.broadcast(forest)

    def run(batches):
        model = shared.value
        for batch in batches:
            values = [batch.column(batch.schema.get_field_index(s)).to_numpy() for s in STATISTICS]
            words, repeated = values[0], values[-1]
            failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * words)
            scores = model.score(features(values)) if model else np.zeros(len(words))
            kept = ~failed & (scores < (model.threshold if model else np.inf))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(failed), pa.array(scores), pa.array(kept)], names)

    names = [*statistics.columns, "base_failed", "anomaly", "kept"]
    columns = ", ".join(f"`{n}` {t}" for n, t in statistics.dtypes)
    return statistics.mapInArrow(run, f"{columns}, base_failed boolean, anomaly double, kept boolean")
