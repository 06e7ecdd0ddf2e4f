"""Bursts of server errors, and the log file that their server had opened last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators import parse
from accesslens.operators.dedupe import one_per_line
from accesslens.operators.visits import merge_sessions, number_sessions, slot_summaries
from accesslens.session import stored

GAP_SECONDS = 300


def error_bursts(lines: DataFrame) -> DataFrame:
    """server, burst_start, burst_end and errors of every run of two or more 5xx responses without a longer gap.

    Found as visits are, so that no server's errors are sorted in one task.
    """
    failed = parse.timed_requests(lines).where(F.col("responseCode").rlike(r"\A5[0-9][0-9]\z"))
    errors = one_per_line(failed.withColumn("at", F.unix_seconds("requested_at")), "server", "at", "endpoint")
    numbered = number_sessions(slot_summaries(errors, "server", gap=GAP_SECONDS), "server", gap=GAP_SECONDS)
    return merge_sessions(numbered, "server").where("requests > 1").select(
        "server", F.timestamp_seconds("first.at").alias("burst_start"), F.timestamp_seconds("last.at").alias("burst_end"),
        F.col("requests").alias("errors"),
    )


def errors_after_rotation(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every burst with file_name, opened_at and seconds_after_opening of the file its server opened last before it.

    Of files opened at the same time the last by name counts. A file is the
    latest until the next one opens; it is listed for each day of that time, so
    bursts find theirs by an equality join on server and day.
    """
    bursts = stored(error_bursts(lines), "error-bursts")
    latest = bursts.agg(F.max("burst_start")).first()[0]
    opened = manifest.where("opened_at IS NOT NULL").groupBy("server", "opened_at").agg(F.max("file_name").alias("file_name"))
    until = F.lead("opened_at").over(Window.partitionBy("server").orderBy("opened_at"))
    opened = opened.withColumn("until", until).where(F.col("opened_at") <= F.lit(latest))
    days = F.sequence(F.to_date("opened_at"), F.to_date(F.least(F.coalesce("until", F.lit(latest)), F.lit(latest))))
    files = opened.select("*", F.explode(days).alias("day")).withColumnRenamed("server", "file_server")
    in_use = (F.col("opened_at") <= F.col("burst_start")) & (F.col("until").isNull() | (F.col("burst_start") < F.col("until")))
    found = bursts.join(files, (F.col("server") == F.col("file_server")) & (F.to_date("burst_start") == F.col("day")) & in_use, "left")
    micros = F.unix_micros("burst_start") - F.unix_micros("opened_at")
    return found.select(*bursts.columns, "file_name", "opened_at", F.floor(micros / 1_000_000).alias("seconds_after_opening"))
