"""Collapse re-delivered log lines.

The shipper may deliver a line more than once; all copies carry the same
``line_id`` and are equal in every column. Because every column derived from a
line is a function of the line, a projection that keeps ``line_id`` can be
de-duplicated with a plain ``distinct()``. Rows are dealt out by ``line_id`` plus
the projected columns first, which spreads evenly whatever the skew of hosts,
endpoints or days. Nearly all lines are delivered once, so collapsing copies
before the shuffle would save little, and a task that reads a large file would
hold all of its lines in memory for it.

Project first, then de-duplicate: only the columns a query needs cross the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt_out(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` spread over all shuffle partitions by the values of ``columns``.

    With a number given, Spark does not merge partitions. Ids and numbers
    compress so well that a merged one of modest size on disk would hold very
    many rows in memory.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *columns)


def one_per_line(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``line_id`` over ``line_id`` and the given columns.

    The columns must be functions of the delivered line (its stored columns or
    anything parsed from them), so copies of a line give equal rows.

    For rows that are grouped next, ``by`` names what they are grouped by. They
    are dealt out by it and copies found in its order, so the grouping needs
    neither a shuffle nor a sort of its own. No group may grow with the input.
    """
    if by:
        cols = [*by, "line_id", *[c for c in columns if c not in (*by, "line_id")]]
        return dealt_out(df.select(*cols), *by).dropDuplicates([*by, "line_id"])
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return dealt_out(df.select(*cols), *cols).distinct()


def compact_lines(lines: DataFrame) -> DataFrame:
    """The landing table with each delivered line once, every column unchanged."""
    return dealt_out(lines, *lines.columns).distinct()


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """``line_id`` and number of ``copies`` for lines delivered more than once."""
    return (
        lines.groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
