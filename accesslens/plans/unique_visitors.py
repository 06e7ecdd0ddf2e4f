"""Distinct visitors over any span of days, from one small stored summary a day.

A day's summary is a HyperLogLog sketch of its hosts. Sketches of several days
merge into that of the whole span, in which a host of several days counts
once. Adding the same lines again changes nothing, and a late line only
rewrites the summary of its own day, so old log lines are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.session import stored
from accesslens.sinks.tables import write_partitioned

#: A sketch has 2 to this power of buckets (12 KB); the standard error of an estimate is then below 1%.
BUCKET_BITS = 14
SUMMARY_SCHEMA = "hosts BINARY, day DATE"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``day`` and ``hosts`` (a sketch) of every stored day; empty before the first lines."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def add_visitors(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Merge the hosts of new lines into the summaries of their days, and of no other."""
    reqs = parse.requests(lines).select("host", L.day_of("date").alias("day")).where("day IS NOT NULL")
    new = stored(reqs.groupBy("day").agg(F.hll_sketch_agg("host", BUCKET_BITS).alias("hosts")).select("hosts", "day"), "new-visitors")
    known = read_summaries(spark, path).join(new.select("day"), "day", "left_semi").select("hosts", "day")
    # Written aside first, as the files they replace are still being read.
    merged = stored(new.union(known).groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts")).select("hosts", "day"), "merged-visitors")
    write_partitioned(merged, path, ["day"], replace_written_partitions_only=True)


def rolling_unique_visitors(summaries: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """day, span_days and approx_visitors (distinct hosts of the days that end with it) for every stored day and span."""
    span = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    counted_on = F.explode(F.expr("sequence(day, date_add(day, span_days - 1))")).alias("day")
    spread = summaries.select("hosts", "day", span).select("hosts", "span_days", counted_on)
    return spread.join(summaries.select("day"), "day", "left_semi").groupBy("day", "span_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_visitors")
    )
