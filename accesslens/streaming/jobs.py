"""Structured Streaming jobs over arriving log lines.

Every job reads a stream of delivered lines (the columns of ``access_lines``),
de-duplicates it on ``line_id`` with streaming state, and keeps its output
current. There is no watermark: a copy of a line, or a late line, may arrive at
any time and must still be recognised or counted, so the set of seen line_ids
is kept in the state store for good (use the RocksDB provider, which keeps it
on local disk and checkpoints it incrementally, rather than in the JVM heap).

Progress and state live in the checkpoint folder, so a stopped job restarted
with the same checkpoint neither loses nor repeats a line:

- file sinks (request table, quarantine, corrupt lines) are exactly-once by
  Spark's sink log;
- keyed sinks are written in ``foreachBatch`` by replacing whole day
  partitions with values computed from the running totals, so rewriting a
  batch after a restart produces the same files.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.operators.ranking import exclude_response_codes, top_n
from accesslens.sinks.tables import write_partitioned
from accesslens.sources.tables import ACCESS_LINES_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_line_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Delivered lines landing as Parquet files in ``folder``, as a stream.

    ``file_pattern`` restricts the stream to file names matching a glob.
    """
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def start_stream(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def await_query(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Keyed count sinks ----------------------------------------------------------


class KeyedCountSink:
    """A count table keyed by ``keys`` (one of them the day text ``date``), stored
    partitioned by day, updated from a stream of changed running totals."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], ranked_top_n: int | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.ranked_top_n = ranked_top_n
        self.counts_path = os.path.join(path, "counts")
        self.ranked_path = os.path.join(path, "ranked")
        self.stage_path = os.path.join(path, "stage")

    @property
    def counts_schema(self) -> str:
        return ", ".join(f"{k} STRING" for k in self.keys if k != "date") + ", count BIGINT, date STRING"

    def _existing(self, days: DataFrame) -> DataFrame:
        try:
            stored = self.spark.read.schema(self.counts_schema).parquet(self.counts_path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.counts_schema)
        # An empty day text is stored as the default partition.
        return stored.withColumn("date", F.coalesce("date", F.lit(""))).join(days, "date", "left_semi")

    def write_batch(self, changed: DataFrame, epoch_id: int) -> None:
        """Replace changed keys with their new totals, day by touched day.

        The merged days are written aside first, since their old files are
        still being read; two folders take turns, so that space stays bounded.
        """
        changed = changed.select(*self.keys, F.col("count").cast("bigint").alias("count")).persist()
        try:
            self._write_changed(changed, epoch_id)
        finally:
            changed.unpersist()

    def _write_changed(self, changed: DataFrame, epoch_id: int) -> None:
        days = changed.select("date").distinct()
        kept = self._existing(days).join(changed.select(*self.keys), self.keys, "left_anti")
        merged = kept.select(*self.keys, "count").unionByName(changed)
        stage = os.path.join(self.stage_path, f"turn={epoch_id % 2}")
        merged.write.mode("overwrite").parquet(stage)
        staged = self.spark.read.parquet(stage)
        values = [k for k in self.keys if k != "date"]
        write_partitioned(
            staged.select(*values, "count", "date"),
            self.counts_path,
            ["date"],
            replace_written_partitions_only=True,
        )
        if self.ranked_top_n:
            ranked = top_n(staged, self.ranked_top_n, counts_are_stored=True)
            write_partitioned(
                ranked.select(*values, "count", "dense_rank", "date"),
                self.ranked_path,
                ["date"],
                replace_written_partitions_only=True,
            )

    def counts(self) -> DataFrame:
        stored = self.spark.read.schema(self.counts_schema).parquet(self.counts_path)
        return stored.select(*self.keys, "count").withColumn("date", F.coalesce("date", F.lit("")))

    def ranked(self) -> DataFrame:
        schema = self.counts_schema.replace(", date STRING", ", dense_rank INT, date STRING")
        stored = self.spark.read.schema(schema).parquet(self.ranked_path)
        return stored.select(*self.keys, "count", "dense_rank").withColumn(
            "date", F.coalesce("date", F.lit(""))
        )


def running_counts(lines: DataFrame, keys: Sequence[str], exclude_codes: Sequence[str] = ()) -> DataFrame:
    """Running request counts per key over a line stream, each line_id once."""
    cols = [*keys, "responseCode"] if exclude_codes else list(keys)
    reqs = parse.requests(lines).select("line_id", *cols).dropDuplicates(["line_id"])
    reqs = exclude_response_codes(reqs, exclude_codes)
    return reqs.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def start_keyed_counts(
    lines: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    exclude_codes: Sequence[str] = (),
    ranked_top_n: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, KeyedCountSink]:
    """Start a stream keeping per-key counts (and optionally a top-N) in ``out_dir``."""
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    sink = KeyedCountSink(spark, os.path.join(out_dir, "sink"), keys, ranked_top_n)
    writer = running_counts(lines, keys, exclude_codes).writeStream.outputMode("update").foreachBatch(
        sink.write_batch
    )
    return start_stream(writer, os.path.join(out_dir, "checkpoint"), available_now), sink


# Append-only sinks ----------------------------------------------------------


def start_request_ingest(lines: DataFrame, out_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Append each request line once to a Parquet table partitioned by day text,
    and each rejected line once to a quarantine partitioned by class."""
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    classed = parse.classify(lines)
    reqs = (
        classed.where(F.col("line_class").isin(*L.REQUEST_CLASSES))
        .select("line_id", *parse.REQUEST_FIELDS)
        .dropDuplicates(["line_id"])
    )
    rejected = (
        classed.where(F.col("line_class").isin(*L.REJECTED_CLASSES))
        .select("line_id", "server", "file_name", "line_no", "value", "line_class")
        .dropDuplicates(["line_id"])
    )
    q1 = start_stream(
        reqs.writeStream.format("parquet").option("path", os.path.join(out_dir, "requests")).partitionBy("date"),
        os.path.join(out_dir, "checkpoint-requests"),
        available_now,
    )
    q2 = start_stream(
        rejected.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, "quarantine"))
        .partitionBy("line_class"),
        os.path.join(out_dir, "checkpoint-quarantine"),
        available_now,
    )
    return [q1, q2]


def read_ingested_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "line_id BIGINT, host STRING, method STRING, endpoint STRING, responseCode STRING, date STRING"
    stored = spark.read.schema(schema).parquet(os.path.join(out_dir, "requests"))
    return stored.select(
        "line_id", "host", F.coalesce("date", F.lit("")).alias("date"), "method", "endpoint", "responseCode"
    )


def start_corrupt_quarantine(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each corrupt line once, rendered, to a Parquet file sink."""
    use_rocksdb_state(lines.sparkSession)
    corrupt = parse.corrupt_lines(lines.select("line_id", "value")).dropDuplicates(["line_id"])
    return start_stream(
        corrupt.writeStream.format("parquet").option("path", os.path.join(out_dir, "corrupt")),
        os.path.join(out_dir, "checkpoint"),
        available_now,
    )


def read_corrupt_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("line_id BIGINT, value STRING").parquet(os.path.join(out_dir, "corrupt"))


def start_line_class_counts(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep running line counts per class (at most five rows), replaced every batch."""
    spark = lines.sparkSession
    use_rocksdb_state(spark)
    classed = parse.classify(lines.select("line_id", "value")).select("line_id", "line_class")
    counts = classed.dropDuplicates(["line_id"]).groupBy("line_class").agg(F.count(F.lit(1)).alias("lines"))
    table = os.path.join(out_dir, "class_counts")

    def replace(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace)
    return start_stream(writer, os.path.join(out_dir, "checkpoint"), available_now)


def read_line_class_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("line_class STRING, lines BIGINT").parquet(os.path.join(out_dir, "class_counts"))
