"""Language identification: first the language family, then the language in it.

A text is its character n-gram frequencies. Linear support vector machines,
one for each family against the rest, choose the family; inside it, machines
for each pair of languages vote, so closely related languages are told apart
by what differs between just the two.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.byte_bpe import text_groups
from accesslens.llm.subwords import WordValues, training_rows, subwords

#: Language codes by family. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
SIZES, BUCKETS = (1, 2, 3), 4096
#: The classifier is fitted on at most this many documents of each language, of at most this many characters on average.
ROWS_PER_LANGUAGE, ROW_CHARS = 500, 20_000
UNKNOWN = "und"


def letters(word: str) -> str:
    """The letters of a word, lower-cased."""
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def has_letter(text: str | None) -> bool:
    """Whether there is anything to tell a language by."""
    return any(map(str.isalpha, text or ""))


def support_vectors(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, both classes weighing the same).

    The last column of ``x`` is constant; its weight is the threshold.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    rate = 0.5 / (float((share * (x**2).sum(1)).sum()) + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead + 2 * rate * (x.T @ (share * y * slack) - penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class LanguageModel:
    """Families, pairs of languages and the weights of their machines, a column each."""

    def __init__(self, texts: list[str], langs: list[str]):
        family = {lang: name for name, members in FAMILIES.items() for lang in members}
        self.langs = sorted(set(langs))
        self.families = sorted({family.get(x, x) for x in self.langs})
        self.members = [[i for i, x in enumerate(self.langs) if family.get(x, x) == f] for f in self.families]
        self.pairs = [p for m in self.members for p in combinations(m, 2)]
        x, lang = np.stack([self._features(t) for t in texts]), np.array([self.langs.index(v) for v in langs])
        own = np.array([next(i for i, m in enumerate(self.members) if v in m) for v in lang])
        columns = [support_vectors(x, own == f) for f in range(len(self.families))]
        for a, b in self.pairs:
            rows = (lang == a) | (lang == b)
            columns.append(support_vectors(x[rows], lang[rows] == a))
        weights = np.stack(columns, 1).astype(np.float64)
        self.table, self.threshold = weights[:-1], weights[-1]

    @staticmethod
    def _features(text: str) -> np.ndarray:
        """Square-root scaled so that a text's n-gram shares have a useful size, and a constant 1."""
        _, grams = subwords([w for w in map(letters, text.split()) if w], SIZES, BUCKETS)
        shares = np.bincount(grams, minlength=BUCKETS) * (BUCKETS**0.5 / max(len(grams), 1))
        return np.append(shares, 1.0).astype(np.float32)

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language index and confidence of each row of machine outputs."""
        n = len(self.families)
        families = margins[:, :n]
        chosen = families.argmax(1)
        sure = np.sort(families, 1)
        least = (sure[:, -1] - sure[:, -2]) / 2 if n > 1 else np.full(len(margins), 3.0)
        votes = np.full((len(margins), len(self.langs)), -np.inf)
        for f, members in enumerate(self.members):
            votes[np.ix_(chosen == f, members)] = 0
        closest = np.full((len(margins), len(self.langs)), np.inf)
        for k, (a, b) in enumerate(self.pairs, n):
            m = margins[:, k]
            votes[:, a] += (m > 0) + np.tanh(m) / 1e3  # the margins break a tie of votes
            votes[:, b] += (m <= 0) - np.tanh(m) / 1e3
            closest[:, a], closest[:, b] = np.minimum(closest[:, a], m), np.minimum(closest[:, b], -m)
        best = votes.argmax(1)
        least = np.minimum(least, closest[np.arange(len(best)), best])
        return best, 1 / (1 + np.exp(-3 * np.clip(least, -10, 10)))


def fit(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on a bounded number of the rows that ``learn_from`` holds for; None without labelled text."""
    labelled = docs.where(learn_from).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    rows = [r for r in training_rows(labelled, ROWS_PER_LANGUAGE, ROW_CHARS, r"\p{L}") if letters(r.text)]
    return LanguageModel([r.text for r in rows], [r.label for r in rows]) if rows else None


class Identifier:
    """A model at work in one task, with the words it has met."""

    def __init__(self, model: LanguageModel | None):
        self.model = model
        self.words = WordValues(model.table, SIZES, letters) if model else None

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language and confidence of each text."""
        parts = [self._group(group) for _, group in text_groups(texts)]
        return [lang for langs, _ in parts for lang in langs], np.concatenate([np.zeros(0), *(s for _, s in parts)])

    def _group(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not self.model:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        split = [t.split() for t in texts]
        codes = self.words.look_up(split)
        text = np.repeat(np.arange(len(split)), [len(s) for s in split])
        total = np.bincount(text, self.words.counts[codes], len(split))
        sums = np.stack([np.bincount(text, v[codes], len(split)) for v in self.words.values.T], 1)
        best, sure = self.model.predict(sums * (BUCKETS**0.5 / np.maximum(total, 1))[:, None] + self.model.threshold)
        return [self.model.langs[b] if n else UNKNOWN for b, n in zip(best, total)], np.where(total > 0, sure, 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (confidence, 0 to 1) of every row, by its whole text.

    ``lang_pred`` is ``und``, with score 0, for a null text and one without a
    letter, and for every text if there was nothing to learn from. Repeated
    rows are judged each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        identify = Identifier(shared.value)
        for batch in batches:
            langs, scores = identify(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.dtypes[0][1]}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without null texts and those without a letter, and with a language wherever it was missing.

    A null ``lang_col`` gets the model's prediction, if it has one; all other
    values stay as they were. A text with letters stays whatever the model says
    of it, and without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def run(batches):
        identify = Identifier(shared.value)
        for batch in batches:
            texts, columns = batch.column(at), batch.columns
            langs, _ = identify(texts)
            known = pa.array([None if lang == UNKNOWN else lang for lang in langs], columns[lang_at].type)
            columns[lang_at] = pc.coalesce(columns[lang_at], known)
            keep = pa.array([lang != UNKNOWN or has_letter(t.as_py()) for lang, t in zip(langs, texts)], pa.bool_())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(keep)

    return docs.mapInArrow(run, docs.schema)
