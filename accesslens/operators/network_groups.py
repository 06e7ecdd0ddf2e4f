"""Busy hosts and the networks they lie in, without counting a busy member again in its parent.

A group can only be reported if it has the least share of a day's requests in
all. There are few such groups on any day (at most 1 / share on each level of
nesting), so counts find them first, and only they are judged, day by day,
from the smallest to the widest.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.operators import parse
from accesslens.operators.dedupe import one_per_line
from accesslens.operators.ranking import request_counts
from accesslens.session import stored


def network_groups(host: Column) -> Column:
    """The groups a host lies in, from itself to the widest.

    An address (it has a colon, or starts with a digit and has only digits and
    dots) lies in its beginnings that end in a colon, or in a dot if it has no
    colon; a name in its endings that start with a dot. A group lies in the
    wider ones by the same rule.
    """
    colon = host.contains(":")

    def wider(separator: str, beginnings: bool) -> Column:
        parts = F.split(host, f"[{separator}]")
        several = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast("array<int>"))
        if beginnings:
            return F.reverse(F.transform(several, lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), separator), F.lit(separator))))
        return F.transform(several, lambda i: F.concat(F.lit(separator), F.array_join(F.slice(parts, i + 1, F.size(parts)), separator)))

    found = F.when(colon, wider(":", True)).when(host.rlike(r"\A[0-9][0-9.]*\z"), wider(".", True)).otherwise(wider(".", False))
    return F.array_distinct(F.concat(F.array(host), found))


def judge_day(groups: pa.Table, percent: float) -> pa.Table:
    """Of one day's candidates those that are busy apart from their busy members."""
    covered: dict[str, int] = defaultdict(int)
    rows = []
    for g in sorted(groups.to_pylist(), key=lambda g: -len(g["network_group"])):  # a member is longer than its group
        own = g["requests"] - covered[g["network_group"]]
        if 100 * own >= percent * g["day_requests"]:
            rows.append((g["network_group"], g["date"], g["requests"], own))
            for wider in g["wider"]:
                covered[wider] += own
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["network_group", "date", "requests", "own_requests"])


def heavy_network_groups(lines: DataFrame, percent: float = 1) -> DataFrame:
    """Groups with at least ``percent`` of a day's requests of their own: network_group, date, requests, own_requests.

    ``own_requests`` leaves out the hosts of reported groups inside the group.
    """
    counts = stored(request_counts(one_per_line(parse.requests(lines), "host", "date"), "host", "date"), "host-counts")
    days = counts.groupBy("date").agg(F.sum("count").alias("day_requests"))
    groups = counts.select("date", "count", F.explode(network_groups(F.col("host"))).alias("network_group"))
    busy = groups.groupBy("network_group", "date").agg(F.sum("count").alias("requests")).join(days, "date")
    busy = busy.where(100 * F.col("requests") >= percent * F.col("day_requests"))
    nested = F.array_except(network_groups(F.col("network_group")), F.array("network_group"))
    return busy.withColumn("wider", nested).groupBy("date").applyInArrow(
        lambda day: judge_day(day, percent), "network_group string, date string, requests long, own_requests long"
    )
