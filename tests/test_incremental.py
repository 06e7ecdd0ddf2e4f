"""Restart safety of streams, batch merges and incremental ingestion."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir

from accesslens.plans import reports, upsert
from accesslens.plans.report_job import corrupt_line_table
from accesslens.sources import tables
from accesslens.streaming import error_rates, jobs
from accesslens.streaming import queries as stream_queries


def _landing_chunks(spark, folder):
    """The landing table cut into ingestion-time slices, plus late copies of early lines."""
    lines = tables.access_lines(spark, folder)
    sliced = lines.withColumn("slice", F.floor(F.unix_seconds("ingested_at") / (86400 * 8)))
    slices = [r["slice"] for r in sliced.select("slice").distinct().orderBy("slice").collect()]
    chunks = [sliced.where(F.col("slice") == s).drop("slice") for s in slices]
    early_copies = chunks[0].where(F.col("line_id") % 5 == 0)
    chunks.append(early_copies)
    return lines, chunks


def _land(chunk, path):
    chunk.coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("kind", ["visitors", "host_counts", "ingest", "corrupt", "classes", "errors"])
def test_stream_restarts_lose_and_repeat_nothing(spark, scratch, kind):
    lines, chunks = _landing_chunks(spark, data_dir("sf0.001"))
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    half = len(chunks) // 2
    for phase in (chunks[:half], chunks[half:]):
        for chunk in phase:
            _land(chunk, landing)
        stream = jobs.read_line_stream(spark, landing, max_files_per_trigger=1)
        if kind == "visitors":
            query, sink = jobs.start_keyed_counts(stream, ("host", "date"), out, ranked_top_n=10)
            jobs.await_query(query)
            got, want = sink.ranked(), reports.top_visitors(lines)
        elif kind == "host_counts":
            query, sink = jobs.start_keyed_counts(stream, ("host", "date"), out)
            jobs.await_query(query)
            got, want = sink.counts(), reports.daily_host_counts(lines)
        elif kind == "ingest":
            for query in jobs.start_request_ingest(stream, out):
                jobs.await_query(query)
            got = jobs.read_ingested_requests(spark, out)
            want = reports.request_table(lines, "host", "date", "method", "endpoint", "responseCode")
        elif kind == "errors":
            jobs.await_query(error_rates.start_server_errors(stream, out))
            got = error_rates.read_server_errors(spark, out)
            reqs = error_rates.windowed_requests(lines).distinct()
            want = reqs.where("in_time").groupBy("server", "window_start").agg(
                F.count("*"), F.count_if(F.col("responseCode").rlike("^5[0-9]{2}$"))
            )
        elif kind == "corrupt":
            jobs.await_query(jobs.start_corrupt_quarantine(stream, out))
            got = jobs.read_corrupt_quarantine(spark, out)
            want = corrupt_line_table(lines)
        else:
            jobs.await_query(jobs.start_line_class_counts(stream, out))
            got = jobs.read_line_class_counts(spark, out)
            want = reports.classified_table(lines).groupBy("line_class").count()
    assert_same_rows(got, want.collect())
    if kind == "errors":
        assert_same_rows(
            error_rates.read_late_requests(spark, out).select("line_id"),
            reqs.where("NOT in_time").select("line_id").collect(),
        )


def test_upsert_replays_and_cross_batch_copies_change_nothing(spark, scratch):
    lines, chunks = _landing_chunks(spark, data_dir("sf0.001"))
    path, keys = os.path.join(scratch, "store"), ("host", "date")
    for i, chunk in enumerate(chunks):
        batches = chunk.withColumn("batch_id", F.lit(10 * i) + F.col("line_id") % 3)  # several at once
        upsert.merge_batches(batches, path, keys)
        before = upsert.read_counts(spark, path, keys).collect()
        upsert.merge_batches(batches.where("batch_id % 10 = 1"), path, keys)
        assert_same_rows(upsert.read_counts(spark, path, keys), before)
    assert_same_rows(upsert.read_counts(spark, path, keys), reports.daily_host_counts(lines).collect())


def test_hourly_batches_in_order_match_batch_counts(spark, scratch):
    lines = tables.access_lines(spark, data_dir("sf0.001"))
    store, keys = os.path.join(scratch, "store"), ("endpoint", "date")
    upsert.merge_batches(upsert.hourly_batches(lines), store, keys)
    result = upsert.read_counts(spark, store, keys)
    assert_same_rows(result, reports.daily_url_counts(lines).collect())


def test_streams_read_paths_and_uris(spark):
    folder = data_dir("sf0.001")
    by_path = {tuple(r) for r in stream_queries.stream_line_class_counts(spark, folder).collect()}
    assert by_path == {tuple(r) for r in stream_queries.stream_line_class_counts(spark, f"file://{folder}").collect()}
    assert sum(n for _, n in by_path) > 0


def test_an_empty_day_text_survives_later_batches(spark, scratch):
    # Made-up lines without a day text before the time; line 1 is delivered twice.
    line = '%s - - [:10:00:00 +0100] "GET /a HTTP/1.0" 200 5'
    batches = [[(1, line % "a"), (2, line % "b")], [(1, line % "a"), (3, line % "c"), (4, line % "a")]]
    store, keys = os.path.join(scratch, "store"), ("host", "date")
    sink = jobs.KeyedCountSink(spark, os.path.join(scratch, "sink"), ["host", "date"])
    seen = []
    for i, rows in enumerate(batches):
        seen += rows
        upsert.merge_batches(spark.createDataFrame([(*r, i) for r in rows], "line_id BIGINT, value STRING, batch_id BIGINT"), store, keys)
        totals = reports.daily_host_counts(spark.createDataFrame(seen, "line_id BIGINT, value STRING"))
        hosts = {r[1].split()[0] for r in rows}
        sink.write_batch(totals.where(totals["host"].isin(*hosts)), i)
    want = {("a", "", 2), ("b", "", 1), ("c", "", 1)}
    assert {(r["host"], r["date"], r["count"]) for r in upsert.read_counts(spark, store, keys).collect()} == want
    assert {(r["host"], r["date"], r["count"]) for r in sink.counts().collect()} == want
