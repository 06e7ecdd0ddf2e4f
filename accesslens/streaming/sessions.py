"""Visits closed while log lines stream in, each written once.

A request counts if it arrives within an hour of its time. So once the stream
has moved on by that hour and half an hour of silence, nothing can change a
visit any more: it is written and forgotten. Lines stream in the order of their
arrival time.

What is kept between batches is one row for each open visit, so a host that
never falls silent costs no more than any other. Beside them are the ids of the
lines of the last hour, by which copies in a later batch are known.
Two folders take turns, so a batch repeated after a stop starts from the same
summaries and ids and replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import parse, visits
from accesslens.streaming.jobs import start_stream

LATENESS_SECONDS = 3600
#: Copies of a line share its arrival time. Ids are kept for this long after.
COPIES_WITHIN_SECONDS = 3600
ARRIVALS_SCHEMA = "line_id BIGINT, arrived BIGINT"
REQUEST = "STRUCT<at: BIGINT, line_id: BIGINT, endpoint: STRING>"
OPEN_SCHEMA = f"host STRING, first {REQUEST}, last {REQUEST}, requests BIGINT, epoch BIGINT"
SESSIONS_SCHEMA = (
    "host STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT, entry_endpoint STRING, exit_endpoint STRING"
)
SESSION_COLUMNS = ("host", "session_start", "session_end", "requests", "entry_endpoint", "exit_endpoint")
LATE_SCHEMA = "line_id BIGINT, host STRING, endpoint STRING, requested_at TIMESTAMP, ingested_at TIMESTAMP"


def _turn_folder(out_dir: str, name: str, epoch: int) -> str:
    return os.path.join(out_dir, name, f"turn={epoch % 2}")


def start_visitor_sessions(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; closed sessions, late requests, open visits and the checkpoint go to ``out_dir``."""
    spark = lines.sparkSession
    arrived = F.unix_micros("ingested_at")
    is_late = arrived - F.unix_micros("requested_at") > LATENESS_SECONDS * 1_000_000

    def advance(batch: DataFrame, epoch: int) -> None:
        arrivals = batch.select("line_id", arrived.alias("arrived"))
        reqs = parse.timed_requests(batch).withColumn("at", F.unix_seconds("requested_at"))
        if epoch:
            known = spark.read.schema(ARRIVALS_SCHEMA).parquet(_turn_folder(out_dir, "arrivals", epoch - 1))
            before = known.agg(F.max("arrived")).first()[0]
            if before is not None:
                # A line from before the known ids can only be a copy.
                reqs = reqs.where(arrived >= before - COPIES_WITHIN_SECONDS * 1_000_000).join(known, "line_id", "left_anti")
            arrivals = arrivals.union(known)
        latest = arrivals.agg(F.max("arrived")).first()[0]
        recent = arrivals.where(F.col("arrived") >= F.lit(latest).cast("long") - COPIES_WITHIN_SECONDS * 1_000_000)
        recent.distinct().write.mode("overwrite").parquet(_turn_folder(out_dir, "arrivals", epoch))

        # Lines are parsed once, for both kinds of requests: each late one is kept apart, as a visit of its own.
        late = F.when(is_late, F.struct("line_id", "ingested_at"))
        summaries = visits.line_summaries(reqs.where(is_late.isNotNull()).withColumn("late", late), "host", "late")
        if epoch:
            earlier = spark.read.schema(OPEN_SCHEMA).parquet(_turn_folder(out_dir, "open", epoch - 1))
            earlier = earlier.where("host IS NOT NULL").drop("epoch")
            summaries = summaries.drop("slot").unionByName(earlier, allowMissingColumns=True)
        numbered = visits.number_sessions(summaries, "host", "late").persist()
        try:
            came_late = numbered.where("late IS NOT NULL").select(
                "late.line_id", "host", "first.endpoint", F.timestamp_seconds("first.at").alias("requested_at"), "late.ingested_at"
            )
            came_late.write.mode("overwrite").parquet(os.path.join(out_dir, "late", f"batch={epoch}"))
            # What still comes arrives no earlier than the latest line, so its own time is at most an hour before.
            settled = F.lit(latest).cast("double") / 1_000_000 - LATENESS_SECONDS
            sessions = visits.merge_sessions(numbered.where("late IS NULL"), "host", "late")
            is_closed = F.coalesce(F.col("last.at") + visits.GAP_SECONDS < settled, F.lit(False))
            closed = visits.session_report(sessions.where(is_closed))
            closed.write.mode("overwrite").parquet(os.path.join(out_dir, "sessions", f"batch={epoch}"))
            # A row without a host tells which of the two folders is the latest, also when no visit is open.
            marker = spark.createDataFrame([(None, None, None, None, epoch)], OPEN_SCHEMA)
            kept = sessions.where(~is_closed).select("host", "first", "last", "requests", F.lit(epoch).cast("long").alias("epoch"))
            kept.unionByName(marker).write.mode("overwrite").parquet(_turn_folder(out_dir, "open", epoch))
        finally:
            numbered.unpersist()

    delivered = lines.select("line_id", "value", "ingested_at")
    return start_stream(delivered.writeStream.foreachBatch(advance), os.path.join(out_dir, "checkpoint"), available_now)


def read_closed_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions closed so far."""
    return spark.read.schema(SESSIONS_SCHEMA).parquet(os.path.join(out_dir, "sessions")).select(*SESSION_COLUMNS)


def read_open_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions still open after the last batch, as they stand; final if the stream has ended."""
    kept = spark.read.schema(OPEN_SCHEMA).parquet(os.path.join(out_dir, "open"))
    latest = kept.agg(F.max("epoch")).first()[0]
    summaries = kept.where((F.col("epoch") == latest) & F.col("host").isNotNull())
    return visits.session_report(visits.merge_sessions(visits.number_sessions(summaries, "host"), "host"))


def read_late_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The requests that came too late to count."""
    return spark.read.schema(LATE_SCHEMA).parquet(os.path.join(out_dir, "late")).drop("batch")
