"""The operators applied to a folder of corpus tables, each as ``fn(spark, folder) -> DataFrame``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label). The folder named by TOKENIZER_DIR holds the vocabularies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import (
    byte_bpe, exact_dedup, fill_in_middle, language_id, license_scan, neighbours, packing, quality_rules, secret_scan, simhash, toxicity,
    url_filter,
)
from accesslens.llm.tables import read_table
from accesslens.session import stored

URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)
SEQUENCE_TOKENS = 4096


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(divisor: int) -> Column:
    """Which of ``divisor`` parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the rules or else by the model trained on what they decide."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"], s["end"])), ",")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(listed(F.filter("found", lambda s: s["base"])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        "n_live",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every 20th vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five parts of the labels; ``held_out`` marks the fifth."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), fold(5) != 0)
    return toxicity.score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def pack_documents(docs: DataFrame) -> DataFrame:
    """The pieces of documents with their places in sequences of 4096 tokens."""
    pieces = packing.tokenize_pieces(docs, vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)
    # Only a checksum of the ids goes on, so no text is shuffled.
    narrow = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(narrow, ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed."""
    return pack_documents(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four parts of the labelled ones; ``held_out`` marks the fourth."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit(docs, fold(4) != 2)
    return language_id.identify_languages(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def first_arrivals(docs: DataFrame) -> Column:
    """Ids grow as documents arrive: those up to the mean id count as the history that later ones are looked up in."""
    return F.col("doc_id") <= F.lit(docs.agg(F.avg("doc_id")).first()[0]).cast("double")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document's text, white space aside."""
    docs = read_table(spark, folder, "documents")
    return exact_dedup.find_exact_duplicates(docs, first_arrivals(docs))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure on every document, and whether it is kept."""
    measured = stored(quality_rules.text_statistics(read_table(spark, folder, "documents")), "text-statistics")
    forest = quality_rules.fit(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, forest)


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged to fill in the middle, as digests of the result and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return arranged.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
