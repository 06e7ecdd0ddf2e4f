"""Error rates of servers in five-minute windows, over a stream of log lines.

A request counts if it arrives before its window has been closed for an hour.
That is decided by the request's own times, so the result is the same however
the stream is cut into batches.

Each micro-batch adds its part of the counts as one folder, and readers sum the
parts. So the stream holds no windows at all; its only state is the ids of the
lines of the last hour, to know copies by. A batch repeated after a stop
replaces its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import parse
from accesslens.streaming.jobs import start_stream, use_rocksdb_state

WINDOW_SECONDS = 300
LATENESS_SECONDS = 3600
#: Lines stream in the order of their arrival time; copies share it. Ids are kept for this long after.
COPIES_WITHIN = "1 hour"
COUNTS_SCHEMA = "server STRING, window_start TIMESTAMP, requests BIGINT, server_errors BIGINT"
LATE_SCHEMA = (
    "line_id BIGINT, server STRING, window_start TIMESTAMP, requested_at TIMESTAMP, "
    "ingested_at TIMESTAMP, responseCode STRING"
)


def windowed_requests(lines: DataFrame) -> DataFrame:
    """Requests with the start of their window, and whether they came in time for it."""
    start = F.floor(F.unix_seconds("requested_at") / WINDOW_SECONDS) * WINDOW_SECONDS
    closes = (F.unix_seconds("window_start") + WINDOW_SECONDS + LATENESS_SECONDS) * 1_000_000
    return (
        parse.timed_requests(lines)
        .withColumn("window_start", F.timestamp_seconds(start))
        .withColumn("in_time", F.unix_micros("ingested_at") < closes)
        .select("line_id", "server", "window_start", "requested_at", "ingested_at", "responseCode", "in_time")
    )


def start_server_errors(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; counts, late requests and the checkpoint go to ``out_dir``."""
    use_rocksdb_state(lines.sparkSession)
    reqs = windowed_requests(lines).withWatermark("ingested_at", COPIES_WITHIN)

    def add(batch: DataFrame, epoch_id: int) -> None:
        folder = f"batch={epoch_id}"
        batch = batch.persist()
        try:
            is_error = F.col("responseCode").rlike(r"\A5[0-9][0-9]\z")
            counts = batch.where("in_time").groupBy("server", "window_start").agg(
                F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("server_errors")
            )
            counts.write.mode("overwrite").parquet(os.path.join(out_dir, "counts", folder))
            late = batch.where("NOT in_time").drop("in_time")
            late.write.mode("overwrite").parquet(os.path.join(out_dir, "late", folder))
        finally:
            batch.unpersist()

    writer = reqs.dropDuplicatesWithinWatermark(["line_id"]).writeStream.foreachBatch(add)
    return start_stream(writer, os.path.join(out_dir, "checkpoint"), available_now)


def read_server_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """server, window_start, requests and server_errors as of the last batch."""
    parts = spark.read.schema(COUNTS_SCHEMA).parquet(os.path.join(out_dir, "counts"))
    return parts.groupBy("server", "window_start").agg(
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors")
    )


def read_late_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The requests that came too late to count."""
    return spark.read.schema(LATE_SCHEMA).parquet(os.path.join(out_dir, "late")).select(
        "line_id", "server", "window_start", "requested_at", "ingested_at", "responseCode"
    )
