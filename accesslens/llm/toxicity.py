"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word's embedding is the mean of its character n-grams' vectors, so a
misspelt or inflected insult lies near the one the model knows. The words of a
short passage are averaged and a linear softmax reads the result; vectors and
softmax are trained jointly. A document scores as its worst passage, so one
insult counts as much in a long text as in a short one.

Labels belong to documents, not passages. So the fit compares the label with a
soft maximum over the document's passages: in a toxic document the passages
that look worst learn, in a clean one all that look bad are corrected.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.byte_bpe import text_groups
from accesslens.llm.subwords import WordValues, training_rows, subwords

#: Punctuation that is no part of a word it stands around.
AROUND = ".,;:!?\"'()[]{}<>|%&$#*"
SIZES, BUCKETS, DIMENSIONS = (3, 4, 5), 1 << 16, 4
PASSAGE_WORDS = 2
#: The model is fitted on at most this many documents of each label, of at most this many characters on average.
ROWS_PER_LABEL, ROW_CHARS = 2_500, 6_000
#: N-grams or words whose values are summed at a time in the fit, which bounds what it holds beside its indexes.
SUMMED = 1 << 18
#: Steps of the fit, how sharply the soft maximum picks the worst passage, and the pull of n-gram vectors to zero.
STEPS, SHARPNESS, DECAY = 60, 2.0, 1e-5


def plain(word: str) -> str:
    """A word as the model reads it: lower case, without punctuation around it."""
    return word.lower().strip(AROUND)


def passages(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of texts of so many words begin, and which text each belongs to; a text without words has none."""
    count = -(-lengths // PASSAGE_WORDS)
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return (np.cumsum(lengths) - lengths)[text] + nth * PASSAGE_WORDS, text


def gather(at: np.ndarray, rows: np.ndarray, index: np.ndarray, size: int, weight: np.ndarray | None = None) -> np.ndarray:
    """``size`` rows of sums: ``rows[index[i]]`` is added to row ``at[i]``, times that row's ``weight``."""
    sums = np.zeros((rows.shape[1], size))
    columns = np.ascontiguousarray(rows.T)
    for first in range(0, len(at), SUMMED):
        to, of = at[first : first + SUMMED].astype(np.int64), index[first : first + SUMMED].astype(np.int64)
        times = 1.0 if weight is None else weight[to]
        for total, column in zip(sums, columns):
            np.add.at(total, to, times * column[of])
    return np.ascontiguousarray(sums.T)


class ToxicityModel:
    """``table``: what each n-gram adds to the log odds of toxicity; ``bias``: the log odds without words."""

    def __init__(self, texts: list[str], toxic: list[int], seed: int = 7):
        codes: dict[str, int] = {}
        coded, counts = array("i"), []
        for t in texts:  # only one text at a time stands there as words
            before = len(coded)
            coded.extend([codes.setdefault(w, len(codes)) for w in map(plain, t.split()) if w])
            counts.append(len(coded) - before)
        word, lengths = np.array(coded, np.int32), np.array(counts, np.int64)
        label, lengths = np.array(toxic, float)[lengths > 0], lengths[lengths > 0]
        start, text = passages(lengths)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        in_passage = np.diff(np.append(start, len(word)))
        passage = np.repeat(np.arange(len(start), dtype=np.int32), in_passage)
        owner, gram = (a.astype(np.int32) for a in subwords(list(codes), SIZES, BUCKETS))
        share, part = 1 / np.bincount(owner, minlength=len(codes)), 1 / in_passage
        balance = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())

        rng = np.random.default_rng(seed)
        params = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)]
        first_moment, second_moment = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        product = lambda a, b: np.einsum("ij,jk->ik", a, b)  # so narrow that threads of a matrix library only wait
        for step in range(1, STEPS + 1):
            grams, softmax, bias = params
            words = gather(owner, grams, gram, len(codes), share)
            mean = gather(passage, words, word, len(start), part)
            logits = product(mean, softmax) + bias
            odds = SHARPNESS * (logits[:, 1] - logits[:, 0])
            pull = np.exp(odds - np.maximum.reduceat(odds, first)[text])
            pull /= np.add.reduceat(pull, first)[text]
            p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(pull * odds, first) / SHARPNESS, -50, 50)))
            wrong = ((p - label) * balance)[text] * pull
            wrong = np.stack([-wrong, wrong], 1)
            to_words = gather(word, part[:, None] * product(wrong, softmax.T), passage, len(codes))
            slopes = [gather(gram, share[:, None] * to_words, owner, BUCKETS) + DECAY * grams, product(mean.T, wrong), wrong.sum(0)]
            for param, slope, m, v in zip(params, slopes, first_moment, second_moment):  # Adam
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                param -= 0.1 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        grams, softmax, bias = params
        self.table, self.bias = grams @ (softmax[:, 1:] - softmax[:, :1]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Fit on a bounded number of the labelled documents that ``learn_from`` (a condition on labels) holds for; None without both labels."""
    labels = labels.where(learn_from).select(F.col(id_col).alias("doc"), F.col(label_col).alias("label"))
    texts, word = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), rf"(?U)[^\s{re.escape(AROUND)}]"
    rows = [r for r in training_rows(texts, ROWS_PER_LABEL, ROW_CHARS, word, labels) if r.text.strip()]
    return ToxicityModel([r.text for r in rows], [r.label for r in rows]) if {r.label for r in rows} == {0, 1} else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every row, by its whole text.

    A null, empty or blank text scores 0, and so does every text if there was
    nothing to learn from. Repeated rows are scored each; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        words = WordValues(own.table, SIZES, plain) if own else None
        for batch in batches:
            for part, texts in text_groups(batch.column(1)):
                split = [t.split() for t in texts]
                scores = np.zeros(len(split))
                start, text = passages(np.array([len(s) for s in split], np.int64))
                if own and len(start):
                    codes = words.look_up(split)
                    mean = words.values[:, 0] / np.maximum(words.counts, 1)
                    real = (words.counts > 0).astype(float)
                    logits = np.add.reduceat(mean[codes], start) / np.maximum(np.add.reduceat(real[codes], start), 1) + own.bias
                    np.maximum.at(scores, text, 1 / (1 + np.exp(-np.clip(logits, -50, 50))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start : part.stop], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                    [id_col, "score", "predicted"],
                )

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.dtypes[0][1]}, score double, predicted int")
