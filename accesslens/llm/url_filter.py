"""Allow or block web addresses: written rules first, a learned judgement elsewhere.

A rule names a host and the start of a path. It fits the host and its
subdomains, and the longest fitting rule decides. Addresses without a rule are
judged by logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled addresses.

All of it is built-in Spark functions and Spark's own regression; the model is
a short array of weights inside the scoring expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.license_scan import LOWER, UPPER
from accesslens.session import stored

GRAM, BUCKETS = 3, 1024
#: The model is fitted on at most this many addresses of each verdict.
ADDRESSES_PER_VERDICT = 1000


class Rule(NamedTuple):
    """``verdict`` (allow or block) and the host with the start of the path, such as ``example.org/en/``."""

    verdict: str
    prefix: str


class UrlModel(NamedTuple):
    """A weight for each n-gram bucket, and the log odds of a block without any."""

    weights: list[float]
    intercept: float


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` and for null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct ``prefix``, ``verdict``; null without one."""
    choice = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        domain, slash, start = rule.prefix.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def gram_buckets(host: Column, path: Column) -> Column:
    """The buckets of all character n-grams; those of host and path are told apart."""
    def buckets(text: Column, part: int) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        # A look ahead takes no characters, so the next match starts one further on.
        grams = F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), 1)
        grams = F.when(F.size(grams) == 0, F.array(marked)).otherwise(grams)
        return F.transform(grams, lambda g: F.pmod(F.xxhash64(F.lit(part), g), F.lit(BUCKETS)).cast("int"))

    return F.concat(buckets(host, 0), buckets(path, 1))


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Logistic regression on ``host``, ``path`` and ``verdict``.

    Uses at most ``ADDRESSES_PER_VERDICT`` different addresses a verdict, first in
    the order of a hash. With one verdict or none there is nothing to tell apart, and the
    model follows the one there is, or allows.
    """
    order = F.xxhash64("host", "path")
    labelled = labelled.select("host", "path", "verdict").distinct()
    parts = [labelled.where(F.col("verdict") == v).orderBy(order, "host", "path").limit(ADDRESSES_PER_VERDICT) for v in ("allow", "block")]
    held = F.array_repeat(F.lit(0.0), BUCKETS)
    grams = F.array_distinct(gram_buckets(F.col("host"), F.col("path")))
    features = F.transform(held, lambda x, i: F.when(F.array_contains("grams", i), 1.0).otherwise(0.0))
    known = stored(
        parts[0].union(parts[1]).select((F.col("verdict") == "block").cast("double").alias("label"), grams.alias("grams")).coalesce(1),
        "url-training-rows",
    )
    labels = {r["label"] for r in known.select("label").distinct().collect()}
    if len(labels) < 2:
        return UrlModel([0.0] * BUCKETS, 1.0 if labels == {1.0} else -1.0)
    model = LogisticRegression(regParam=1e-3, maxIter=40, standardization=False).fit(known.select("label", array_to_vector(features).alias("features")))
    return UrlModel([float(w) for w in model.coefficients], float(model.intercept))


def block_probability(model: UrlModel, host: Column, path: Column) -> Column:
    """The regression's probability that an address should be blocked."""
    weights = F.lit(model.weights)
    odds = F.aggregate(F.array_distinct(gram_buckets(host, path)), F.lit(model.intercept), lambda a, g: a + weights[g])
    return 1 / (1 + F.exp(-odds))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The id, ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``block_score`` of every row.

    Without a ``model`` one is trained on the addresses of ``pages`` that a
    rule decides. Null urls and such without ``://`` have empty host and path
    and are judged like any other. Repeated rows are judged each; other columns
    are ignored.
    """
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    if model is None:
        model = fit_url_model(judged.where("rule IS NOT NULL").select("host", "path", "rule.verdict"))
    score = judged.withColumn("block_score", block_probability(model, F.col("host"), F.col("path")))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return score.select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.prefix").alias("rule"),
        F.coalesce("rule.verdict", learned).alias("verdict"), "block_score",
    )
