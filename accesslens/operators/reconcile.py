"""Check report rows against a recount of the raw log.

A recount finds its keys without the parser, straight from the line text, and
counts every distinct line (rejected ones too), so a row whose count differs
from its recount shows traffic the report left out.

Both recounts count first and join last: lines are de-duplicated on
``line_id``, their keys counted with a partial step before the shuffle, and only
the counts meet the report, on exact keys. No hot host travels uncounted. Of the
words of a line only those that the report names are looked at further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators.dedupe import one_per_line


def _once(lines: DataFrame, *columns: str) -> DataFrame:
    """The columns of every distinct line."""
    return one_per_line(lines, *columns) if "line_id" in lines.columns else lines.select(*columns)


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_count"))


def _flag(report: DataFrame, raw: DataFrame, key: str) -> DataFrame:
    joined = report.join(raw, [key, "date"], "left")
    return joined.select(
        key,
        "date",
        "count",
        F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count"),
        (F.col("count") == F.coalesce("raw_count", F.lit(0))).alias("matched"),
    )


def reconcile_visitor_report(report: DataFrame, lines: DataFrame) -> DataFrame:
    """host, date, count, raw_count, matched for every row of a visitor report.

    raw_count counts distinct lines whose text before the first space is the
    host and whose bracketed day text is the date.
    """
    raw = lines.withColumns({"host": L.raw_host("value"), "date": L.raw_date("value")})
    return _flag(report, _count(_once(raw, "host", "date"), "host", "date"), "host")


def reversed_endpoint_mentions(value: str = "value") -> F.Column:
    """Every text E, reversed, such that the line contains ' ' + E + ' ' or ' ' + E + '"'.

    An endpoint holds no space, so such an E starts right after a space and is
    either a whole token followed by another space, or the part of a token
    before one of its double quotes. In the reversed line the first kind are
    the inner tokens of the split, and each quote followed by a run of
    non-spaces and a space marks one of the second kind; a capture inside a
    lookahead lets consecutive quotes of one token yield overlapping texts.
    Matching reversed texts against reversed endpoints needs no per-element
    reversal, so the whole derivation stays in built-in expressions.
    """
    reversed_line = F.reverse(L.line_text(value))
    parts = F.split(reversed_line, " ", -1)
    inner_tokens = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    before_quotes = F.regexp_extract_all(reversed_line, F.lit('"(?=([^ ]*) )'), 1)
    return F.array_distinct(F.concat(inner_tokens, before_quotes))


def reconcile_url_report(report: DataFrame, lines: DataFrame) -> DataFrame:
    """endpoint, date, count, raw_count, matched for every row of a URL report.

    raw_count counts distinct lines of the row's bracketed day text that
    mention the endpoint after a space and before a space or a double quote.
    """
    named = report.select(F.reverse("endpoint").alias("reversed_endpoint"), "date").distinct()
    mentions = lines.select(
        *(["line_id"] if "line_id" in lines.columns else []),
        L.raw_date("value").alias("date"),
        F.explode(reversed_endpoint_mentions("value")).alias("reversed_endpoint"),
    ).join(named, ["reversed_endpoint", "date"], "left_semi")
    counts = _count(_once(mentions, "reversed_endpoint", "date"), "reversed_endpoint", "date")
    return _flag(report, counts.withColumn("endpoint", F.reverse("reversed_endpoint")).drop("reversed_endpoint"), "endpoint")
