"""Request counts kept current by merging batches of lines.

The stored table holds, for each batch, the requests of its lines: line_id and
the keys they count for. A batch is one partition, and merging it replaces that
partition, so a replayed batch changes nothing. Readers count each line_id
once, so neither does a line that several batches delivered. A late line counts
for its old day like any other, and no other batch is read or written.

Batches don't depend on each other, so a run that has fallen behind merges all
that wait in one write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.ranking import request_counts
from accesslens.plans.reports import request_table
from accesslens.sinks.tables import write_partitioned


def hourly_batches(lines: DataFrame) -> DataFrame:
    """Lines with their ``batch_id``: the hour of arrival, in whole hours since 1970-01-01 UTC."""
    return lines.withColumn("batch_id", F.floor(F.unix_seconds("ingested_at") / 3600))


def merge_batches(lines: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Store the batches that ``lines`` holds, each replacing what an earlier run stored of it."""
    rows = request_table(lines, "batch_id", *keys).select("line_id", *keys, "batch_id")
    write_partitioned(rows, path, ["batch_id"], replace_written_partitions_only=True)


def read_counts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The keys and ``count`` over all batches merged so far."""
    schema = "line_id BIGINT, " + ", ".join(f"{k} STRING" for k in keys) + ", batch_id BIGINT"
    return request_counts(spark.read.schema(schema).parquet(path).select("line_id", *keys).distinct(), *keys)
