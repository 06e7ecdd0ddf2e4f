"""Daily traffic reports over a table of log lines.

Each report takes a DataFrame of lines with a ``value`` column. When the
lines carry a ``line_id`` (the landing table), each line counts once however
often it was delivered; a plain text scan has no ids and every line counts.

The plans follow one shape: parse in a projection, keep only the columns the
report needs, de-duplicate on ``line_id`` (an evenly spread shuffle with a
map-side partial step), aggregate (partial aggregation absorbs hot hosts and
endpoints before the shuffle), then rank the distinct counts of each day.
Nothing is collected and nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.operators.dedupe import one_per_line
from accesslens.operators.ranking import exclude_response_codes, rank_totals, request_counts, top_n
from accesslens.session import stored

DEFAULT_TOP_N = 10
DEFAULT_EXCLUDED_CODES = ("304", "400")


def request_table(lines: DataFrame, *columns: str) -> DataFrame:
    """Requests with the given columns, one row per line.

    ``columns`` may name request fields (host, date, method, endpoint,
    responseCode) and any column of ``lines``. ``line_id`` is kept when the
    input has it.
    """
    reqs = parse.requests(lines)
    if "line_id" in lines.columns:
        return one_per_line(reqs, *columns)
    return reqs.select(*columns)


def classified_table(lines: DataFrame, *columns: str) -> DataFrame:
    """Every line with its class and the given columns, one row per line."""
    classed = parse.classify(lines)
    cols = ["line_class", *[c for c in columns if c != "line_class"]]
    if "line_id" in lines.columns:
        return one_per_line(classed, *cols)
    return classed.select(*cols)


# Counts -------------------------------------------------------------------


def daily_host_counts(lines: DataFrame) -> DataFrame:
    """Requests per (host, date): host, date, count."""
    return request_counts(request_table(lines, "host", "date"), "host", "date")


def daily_url_counts(lines: DataFrame, exclude_codes: Sequence[str] = ()) -> DataFrame:
    """Requests per (endpoint, date) after dropping excluded codes: endpoint, date, count."""
    cols = ("endpoint", "date", "responseCode") if exclude_codes else ("endpoint", "date")
    reqs = exclude_response_codes(request_table(lines, *cols), exclude_codes)
    return request_counts(reqs, "endpoint", "date")


def daily_code_counts(lines: DataFrame) -> DataFrame:
    """Requests per (date, responseCode): date, responseCode, requests."""
    reqs = request_table(lines, "date", "responseCode")
    return reqs.groupBy("date", "responseCode").agg(F.count(F.lit(1)).alias("requests"))


def status_class(code: str = "responseCode"):
    """'1xx' to '5xx' for a code of three ASCII digits starting 1-5, else 'other'."""
    c = F.col(code)
    return F.when(
        (F.length(c) == 3) & c.rlike("^[1-5][0-9][0-9]$"), F.concat(F.substring(c, 1, 1), F.lit("xx"))
    ).otherwise(F.lit("other"))


def daily_status_classes(lines: DataFrame) -> DataFrame:
    """Requests per (date, status_class): date, status_class, requests."""
    reqs = request_table(lines, "date", "responseCode")
    return reqs.groupBy("date", status_class().alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def daily_request_summary(lines: DataFrame) -> DataFrame:
    """Per date: requests, distinct_hosts, distinct_endpoints (exact)."""
    reqs = request_table(lines, "date", "host", "endpoint")
    return reqs.groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("host").alias("distinct_hosts"),
        F.countDistinct("endpoint").alias("distinct_endpoints"),
    )


def bytes_served_per_day(lines: DataFrame) -> DataFrame:
    """Bytes served per (host, date) with their rank in the day: host, date, bytes, dense_rank.

    The byte count is a line's last token. Anything but one to fifteen digits
    counts 0, and so does a line that lost its byte count: its last token is
    the response code, behind the closing quote of the request.
    """
    classed = parse.classify(lines, keep_tokens=True).where(F.col("line_class").isin(*L.REQUEST_CLASSES))
    last = L.trim_field(L.token(F.col("tokens"), F.col("n_tokens") - 1))
    is_count = last.rlike(r"\A[0-9]{1,15}\z") & ~F.col("responseCode").endswith('"')
    reqs = classed.withColumn("bytes", F.when(is_count, last.cast("bigint")).otherwise(F.lit(0)))
    reqs = one_per_line(reqs, "host", "date", "bytes") if "line_id" in lines.columns else reqs
    return rank_totals(reqs.groupBy("host", "date").agg(F.sum("bytes").alias("bytes")), "bytes")


def line_class_counts(lines: DataFrame) -> DataFrame:
    """Lines per class, one row for each of the five classes (0 when absent)."""
    counted = (
        classified_table(lines)
        .groupBy("line_class")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    spark = lines.sparkSession
    classes = spark.createDataFrame([(c,) for c in L.LINE_CLASSES], "line_class string")
    return (
        F.broadcast(classes)
        .join(counted, "line_class", "left")
        .select("line_class", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    )


def server_line_quality(lines: DataFrame) -> DataFrame:
    """Per (server, line_class): lines and their share of the server's lines."""
    counted = (
        classified_table(lines, "server")
        .groupBy("server", "line_class")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_server = F.sum("lines").over(Window.partitionBy("server"))
    return counted.withColumn("share", F.col("lines") / per_server)


# Top-N reports ------------------------------------------------------------


def top_visitors(
    lines: DataFrame, n: int = DEFAULT_TOP_N, window: WindowSpec | None = None
) -> DataFrame:
    """Top N hosts per day by requests, ties kept: host, date, count, dense_rank."""
    return top_n(daily_host_counts(lines), n, window=window)


def top_urls(
    lines: DataFrame,
    n: int = DEFAULT_TOP_N,
    exclude_codes: Sequence[str] = DEFAULT_EXCLUDED_CODES,
    window: WindowSpec | None = None,
) -> DataFrame:
    """Top N endpoints per day after dropping excluded codes: endpoint, date, count, dense_rank."""
    return top_n(daily_url_counts(lines, exclude_codes), n, window=window)


def top_urls_unfiltered(lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top N endpoints per day over every response code."""
    return top_urls(lines, n, exclude_codes=())


def is_error_code(code: str = "responseCode"):
    """A client or server error: exactly three ASCII digits starting with 4 or 5."""
    c = F.col(code)
    return (F.length(c) == 3) & c.rlike("^[45][0-9][0-9]")


def top_error_urls(lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top N endpoints per day among requests answered with a 4xx or 5xx code."""
    reqs = request_table(lines, "endpoint", "date", "responseCode").where(is_error_code())
    return top_n(request_counts(reqs, "endpoint", "date"), n)


def top_urls_per_server(
    lines: DataFrame,
    n: int = DEFAULT_TOP_N,
    exclude_codes: Sequence[str] = DEFAULT_EXCLUDED_CODES,
) -> DataFrame:
    """Top N endpoints per (server, date): server, endpoint, date, count, dense_rank."""
    reqs = request_table(lines, "server", "endpoint", "date", "responseCode")
    counts = request_counts(exclude_response_codes(reqs, exclude_codes), "server", "endpoint", "date")
    return top_n(counts, n, partition_by=("server", "date"))


def top_visitors_whole_period(lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top N hosts over the whole log, ties kept: host, count, dense_rank.

    The ranking has no partition key, so the limit runs partially in every
    partition before the single final ranking task sees the survivors.
    """
    counts = request_counts(request_table(lines, "host"), "host")
    return top_n(counts, n, partition_by=())


def rank_changes(report: DataFrame, key: str) -> DataFrame:
    """Each row of a daily top-N report with the key's rank on the previous calendar day.

    ``report`` has ``key``, date and dense_rank. prev_rank is null when the key
    is not in the previous day's report or the day text does not read as a
    date. The report is read twice (each row and its previous day), so pass a
    materialized one to compute it once; both sides are report-sized, and the
    join is on (key, day), so no day is collected into one task.
    """
    report = report.select(key, "date", "dense_rank")
    current = report.withColumn("prev_date", L.previous_day_text("date"))
    previous = report.select(
        F.col(key).alias("p_key"),
        F.col("date").alias("p_date"),
        F.col("dense_rank").alias("prev_rank"),
    )
    joined = current.join(
        previous,
        (current[key] == previous["p_key"]) & (current["prev_date"] == previous["p_date"]),
        "left",
    )
    return joined.select(key, "date", "dense_rank", "prev_rank")


def visitor_rank_changes(
    lines: DataFrame, n: int = DEFAULT_TOP_N, report: DataFrame | None = None
) -> DataFrame:
    """Each top visitor of a day with its rank on the previous calendar day."""
    return rank_changes(top_visitors(lines, n) if report is None else report, "host")


def endpoint_rank_changes(
    lines: DataFrame,
    n: int = DEFAULT_TOP_N,
    exclude_codes: Sequence[str] = DEFAULT_EXCLUDED_CODES,
    report: DataFrame | None = None,
) -> DataFrame:
    """Each top endpoint of a day (URL report rules) with its rank on the previous day."""
    if report is None:
        report = top_urls(lines, n, exclude_codes)
    return rank_changes(report, "endpoint")


def report_corrections(lines: DataFrame, n: int = DEFAULT_TOP_N, published_after_days: int = 2) -> DataFrame:
    """Rows of the top visitors and top URLs that late lines changed after a day was published.

    A day is published at 00:00 UTC ``published_after_days`` days later, from the
    lines ingested before. Columns: report (visitors or urls), key, date,
    first_count, first_rank, final_count, final_rank; a pair is null where that
    version lacks the row. Days that don't read as a date are left out.
    """
    published = (F.unix_date(L.day_of("date")) + published_after_days).cast("bigint") * 86_400_000_000
    reqs = parse.requests(lines).withColumn("in_time", F.unix_micros("ingested_at") < published)
    reqs = reqs.where(F.col("in_time").isNotNull())
    urls = exclude_response_codes(reqs, DEFAULT_EXCLUDED_CODES)
    return _corrections(reqs, "host", "visitors", n).unionByName(_corrections(urls, "endpoint", "urls", n))


def _corrections(reqs: DataFrame, key: str, report: str, n: int) -> DataFrame:
    # Both versions are counted in one pass.
    counts = one_per_line(reqs, key, "date", "in_time").groupBy(F.col(key).alias("key"), "date").agg(
        F.count_if("in_time").alias("first_count"), F.count(F.lit(1)).alias("final_count")
    )
    counts = stored(counts, f"{report}-versions")

    def version(name: str) -> DataFrame:
        own = counts.where(F.col(f"{name}_count") > 0).select("key", "date", f"{name}_count")
        ranked = top_n(own, n, order_col=f"{name}_count", counts_are_stored=True)
        return ranked.withColumnRenamed("dense_rank", f"{name}_rank")

    joined = version("first").join(version("final"), ["key", "date"], "full")
    changed = "NOT (first_count <=> final_count AND first_rank <=> final_rank)"
    return joined.where(changed).select(
        F.lit(report).alias("report"), "key", "date", "first_count", "first_rank", "final_count", "final_rank"
    )
