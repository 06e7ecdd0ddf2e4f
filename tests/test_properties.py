"""Laws the jobs must obey, checked on the test tables and on generated lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from support import data_dir

from accesslens import queries as q
from accesslens.operators import parse
from accesslens.operators.ranking import dense_rank_per_day, sort_report, top_n
from accesslens.plans import reports
from accesslens.sources import tables


def _lines(spark, folder="odd"):
    return tables.access_lines(spark, data_dir(folder))


def test_class_counts_sum_to_distinct_lines(spark):
    lines = _lines(spark)
    total = sum(r["lines"] for r in reports.line_class_counts(lines).collect())
    assert total == lines.select("line_id").distinct().count()


def test_daily_counts_sum_to_requests(spark):
    lines = _lines(spark)
    requests = reports.request_table(lines, "host").count()
    assert reports.daily_host_counts(lines).agg(F.sum("count")).first()[0] == requests
    assert reports.daily_url_counts(lines).agg(F.sum("count")).first()[0] == requests
    per_day = reports.daily_code_counts(lines).groupBy("date").agg(F.sum("requests").alias("s"))
    summary = reports.daily_request_summary(lines).join(per_day, "date")
    assert summary.where("s != requests").count() == 0


def test_top_n_is_contained_in_top_n_plus_one(spark):
    lines = _lines(spark)
    for n in (1, 3, 10):
        small = reports.top_visitors(lines, n).select("host", "date", "count")
        large = reports.top_visitors(lines, n + 1).select("host", "date", "count")
        assert small.exceptAll(large).count() == 0
        small = reports.top_urls(lines, n).select("endpoint", "date", "count")
        large = reports.top_urls(lines, n + 1).select("endpoint", "date", "count")
        assert small.exceptAll(large).count() == 0


def test_every_day_with_requests_has_a_top_visitor(spark):
    lines = _lines(spark)
    days = reports.request_table(lines, "date").select("date").distinct()
    assert days.join(reports.top_visitors(lines), "date", "left_anti").count() == 0


def test_excluded_codes_only_shrink_counts(spark):
    lines = _lines(spark)
    all_codes = reports.daily_url_counts(lines).withColumnRenamed("count", "all")
    some = reports.daily_url_counts(lines, ("304", "400"))
    assert some.join(all_codes, ["endpoint", "date"]).where("count > all").count() == 0
    top_all = reports.top_urls_unfiltered(lines).groupBy("date").agg(F.max("count").alias("a"))
    top_some = reports.top_urls(lines).groupBy("date").agg(F.max("count").alias("s"))
    assert top_all.join(top_some, "date").where("a < s").count() == 0


def test_repartitioning_changes_nothing(spark):
    lines = _lines(spark)
    base = reports.top_visitors(lines)
    shuffled = reports.top_visitors(lines.repartition(13))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_server_shares_sum_to_one(spark):
    shares = q.server_line_quality(spark, data_dir("odd")).groupBy("server").agg(F.sum("share").alias("s"))
    assert shares.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_whole_period_counts_are_sums_of_daily_counts(spark):
    lines = _lines(spark)
    daily = reports.daily_host_counts(lines).groupBy("host").agg(F.sum("count").alias("s"))
    top = reports.top_visitors_whole_period(lines)
    assert top.join(daily, "host").where("s != count").count() == 0


def _java_split(line: str) -> list[str]:
    """String.split(" ") of Java: trailing empty strings removed."""
    parts = line.rstrip(" ").split(" ") if line.strip(" ") or line == "" else []
    return parts if line != "" else [""]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=' a\t"b', max_size=12), min_size=1, max_size=200))
def test_tokenizer_matches_java_split(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id BIGINT, value STRING")
    got = {r["line_id"]: r["tokens"] for r in parse.tokenize(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == _java_split(v), repr(v)


def test_layout_parsers_together_equal_the_one_pass_parse(spark):
    lines = _lines(spark)
    both = parse.union_requests(parse.parse_with_protocol(lines), parse.parse_without_protocol(lines))
    one_pass = parse.requests(lines)
    cols = ["line_id", *parse.REQUEST_FIELDS]
    a, b = both.select(*cols), one_pass.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sort_report_orders_by_day_text_count_and_key(spark):
    rows = [("b", "31/Jul/1995", 2, 1), ("a", "31/Jul/1995", 2, 1), ("c", "01/Aug/1995", 1, 1), ("d", "31/Jul/1995", 5, 1)]
    report = spark.createDataFrame(rows, "host STRING, date STRING, count BIGINT, dense_rank INT")
    assert [r["host"] for r in sort_report(report, "host").collect()] == ["c", "d", "a", "b"]
    assert [r["host"] for r in sort_report(report, "host", chronological=True).collect()] == ["d", "a", "b", "c"]


_DAYS = st.sampled_from([None, "", "01/Jul/1995", "02/Jul/1995"])


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(_DAYS, st.integers(1, 4)), min_size=1, max_size=120),
    st.integers(1, 3),
)
def test_ranking_by_count_levels_matches_a_window_dense_rank(spark, rows, n):
    # Hosts h0, h1, ... with few distinct counts, so a day is mostly ties.
    counts = spark.createDataFrame(
        [(f"h{i}", d, c) for i, (d, c) in enumerate(rows)], "host STRING, date STRING, count BIGINT"
    )
    window = Window.partitionBy("date").orderBy(F.col("count").desc())
    brute = counts.withColumn("dense_rank", F.dense_rank().over(window).cast("int"))
    assert sorted(dense_rank_per_day(counts).collect()) == sorted(brute.collect())
    assert sorted(top_n(counts, n).collect()) == sorted(brute.where(F.col("dense_rank") <= n).collect())
    whole = counts.withColumn(
        "dense_rank", F.dense_rank().over(Window.orderBy(F.col("count").desc())).cast("int")
    )
    got = top_n(counts, n, partition_by=()).collect()
    assert sorted(got) == sorted(whole.where(F.col("dense_rank") <= n).collect())
