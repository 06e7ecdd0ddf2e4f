"""Turn a table of raw log lines into tokens, line classes and requests.

Every function takes a DataFrame with a ``value`` column (one row per log line,
null read as an empty line) and keeps its other columns, so the same code
serves a text scan, the landing table and a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import lines as L

REQUEST_FIELDS = ("host", "date", "method", "endpoint", "responseCode")


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` (array of strings) and ``n_tokens`` (int) to every line.

    The tokens come out of a one-element ``explode``. A filter on the line
    class would otherwise be pushed below the projection that defines the
    tokens, and the optimizer would inline the split into every use of a
    token (eight copies per line); a generator output cannot be inlined, so
    each line is split exactly once. This makes the parse about 2.5x faster.
    """
    return lines.select("*", F.explode(F.array(L.tokens("value"))).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def classify(lines: DataFrame, keep_tokens: bool = False) -> DataFrame:
    """Add ``line_class`` and the five request fields to every line.

    The fields are null unless the line is a request (with_protocol or
    without_protocol); any text in them is accepted, as the only validation is
    the token count plus the checks that keep the field extraction defined.
    """
    tokenized = tokenize(lines)
    t, n = F.col("tokens"), F.col("n_tokens")
    classed = tokenized.withColumn("line_class", L.line_class(t, n))
    fields = L.request_fields(t, n, F.col("line_class"))
    out = classed.select("*", *[expr.alias(name) for name, expr in fields.items()])
    return out if keep_tokens else out.drop("tokens", "n_tokens")


def requests(lines: DataFrame) -> DataFrame:
    """Keep the request lines: the other columns plus the five request fields."""
    return (
        classify(lines)
        .where(F.col("line_class").isin(*L.REQUEST_CLASSES))
        .drop("line_class")
    )


def lines_with_protocol(tokenized: DataFrame) -> DataFrame:
    """Tokenized lines of exactly 10 tokens (method, endpoint and protocol quoted)."""
    return tokenized.where(F.col("n_tokens") == 10)


def lines_without_protocol(tokenized: DataFrame) -> DataFrame:
    """Tokenized lines of exactly 9 tokens (no protocol, or a missing byte count)."""
    return tokenized.where(F.col("n_tokens") == 9)


def short_lines(tokenized: DataFrame) -> DataFrame:
    """Tokenized lines of fewer than 9 tokens: too short to parse."""
    return tokenized.where(F.col("n_tokens") < 9)


def format_corrupt_lines(tokenized: DataFrame) -> DataFrame:
    """Replace ``value`` with '<token count> - <tokens joined by one space>'."""
    return tokenized.withColumn(
        "value", L.corrupt_text(F.col("tokens"), F.col("n_tokens"))
    ).drop("tokens", "n_tokens")


def parse_with_protocol(lines: DataFrame) -> DataFrame:
    """Requests of the 10-token layout: endpoint and code trimmed."""
    return _requests_of(lines, L.WITH_PROTOCOL)


def parse_without_protocol(lines: DataFrame) -> DataFrame:
    """Requests of the 9-token layout: endpoint less its closing quote, untrimmed."""
    return _requests_of(lines, L.WITHOUT_PROTOCOL)


def _requests_of(lines: DataFrame, line_class: str) -> DataFrame:
    return classify(lines).where(F.col("line_class") == line_class).drop("line_class")


def union_requests(with_protocol: DataFrame, without_protocol: DataFrame) -> DataFrame:
    """All requests from the two layouts (UNION ALL by column name).

    ``requests`` gives the same rows from one scan and one projection, which
    is what the report plans use.
    """
    return without_protocol.unionByName(with_protocol)


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines of fewer than 9 tokens, rendered as '<count> - <tokens>' in ``value``.

    Lines of 11 or more tokens are overlong, never corrupt.
    """
    return format_corrupt_lines(short_lines(tokenize(lines)))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the parser cannot use (corrupt, overlong, malformed), with their class.

    ``value`` is kept exactly as delivered, nulls and trailing white space included.
    """
    classed = classify(lines)
    return classed.where(F.col("line_class").isin(*L.REJECTED_CLASSES)).drop(*REQUEST_FIELDS)


def timed_requests(lines: DataFrame) -> DataFrame:
    """Requests whose time reads as an instant: as ``requests``, plus ``requested_at``.

    Reading a time is the dearest step of the parse. Like the tokens, it comes
    out of a one-element ``explode``, so that filters on it don't read it again.
    """
    reqs = classify(lines, keep_tokens=True).where(F.col("line_class").isin(*L.REQUEST_CLASSES))
    timed = reqs.select("*", F.explode(F.array(L.request_time(F.col("tokens")))).alias("requested_at"))
    return timed.where(F.col("requested_at").isNotNull()).drop("line_class", "tokens", "n_tokens")
