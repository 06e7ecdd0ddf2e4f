"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes (spark, documents, folder of tables) and returns what it keeps,
with the columns of ``documents``; the last returns packed pieces. Between
stages the rows are written as Parquet and read again, so a stage starts from
files whatever happened before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import exact_dedup, language_id, secret_scan, simhash
from accesslens.llm.queries import first_arrivals, fold, pack_documents
from accesslens.llm.tables import read_table
from accesslens.session import stored


#: Documents that go to a Python worker at once. Texts can be long, and executors keep buffers as large as the largest batch.
ARROW_BATCH_ROWS = 500


def send_few_at_once(spark: SparkSession) -> None:
    """Bound the batches between executors and their Python workers, for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in missing languages; drop documents whose language cannot be told: null texts and those without a letter."""
    send_few_at_once(spark)
    return language_id.keep_identified(docs, language_id.fit(docs, fold(4) != 2))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs, first_arrivals(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: three-word shingles, at most three differing bits."""
    send_few_at_once(spark)
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    send_few_at_once(spark)
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    send_few_at_once(spark)
    return pack_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
