"""Visits of hosts: sessions, the steps within them, and hosts that come back.

A session ends when its host is silent for more than ``GAP_SECONDS``. One busy
proxy can send a large share of all requests, so no host's requests are ever
sorted in one place. They are cut by the clock instead:

- Requests within one slot of ``GAP_SECONDS`` can't be further apart than that,
  so they belong to one session. Sessions are built from one summary row for
  each host and slot, which a partial aggregate makes before the shuffle.
- Steps from page to page are found within a host's minute, and between the
  last request of a minute and the first of the host's next one.

What is left to order for a host grows with the time covered, not with traffic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import lines as L
from accesslens.operators import parse
from accesslens.operators.dedupe import dealt_out, one_per_line
from accesslens.session import stored

GAP_SECONDS = 1800
MINUTE_SECONDS = 60


def _visits(lines: DataFrame) -> DataFrame:
    """host, endpoint and ``at`` (seconds since 1970) of every request with a readable time, once a line."""
    reqs = parse.timed_requests(lines).withColumn("at", F.unix_seconds("requested_at"))
    return one_per_line(reqs, "host", "at", "endpoint")


def _slot(seconds: int) -> Column:
    return F.floor(F.col("at") / seconds).alias("slot")


def slot_summaries(
    requests: DataFrame, *keys: str, gap: int = GAP_SECONDS, details: Sequence[str] = ("line_id", "endpoint"), more: Sequence[Column] = ()
) -> DataFrame:
    """The keys, ``slot``, ``first`` and ``last`` request and number of ``requests`` of each slot of ``gap`` seconds.

    The first and last request hold their time and ``details``; ``more`` are
    further aggregates of a slot. Requests may know their ``slot`` already.
    """
    request = F.struct("at", *details)
    return requests.groupBy("slot" if "slot" in requests.columns else _slot(gap), *keys).agg(
        F.min(request).alias("first"), F.max(request).alias("last"), F.count(F.lit(1)).alias("requests"), *more
    )


def line_summaries(requests: DataFrame, *keys: str, details: Sequence[str] = ("line_id", "endpoint")) -> DataFrame:
    """``slot_summaries`` of requests that hold copies of lines: each line counts once.

    Requests move once, to the task of their keys' slot. However long the log,
    a busy host brings no more than half an hour's requests to one place.
    """
    slotted = requests.withColumn("slot", _slot(GAP_SECONDS))
    return slot_summaries(one_per_line(slotted, "at", *details, by=("slot", *keys)), *keys, details=details)


def number_sessions(summaries: DataFrame, *keys: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Summaries, which may overlap in time, with the number of the ``session`` each belongs to."""
    # Both windows name one column, so that rows are sorted once. It is added after the shuffle, to keep what moves narrow.
    in_order = Window.partitionBy(*keys).orderBy("begins")
    summaries = dealt_out(summaries, *keys).withColumn("begins", F.col("first.at"))
    silence = F.col("begins") - F.max("last.at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = summaries.withColumn("starts", (F.coalesce(silence, F.lit(gap + 1)) > gap).cast("int"))
    return starts.withColumn("session", F.sum("starts").over(in_order)).drop("begins", "starts")


def merge_sessions(numbered: DataFrame, *keys: str) -> DataFrame:
    """One row for each session: its first and last request and their number."""
    return numbered.groupBy(*keys, "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests")
    )


def session_report(sessions: DataFrame) -> DataFrame:
    """host, session_start, session_end, requests, entry_endpoint, exit_endpoint of merged sessions."""
    return sessions.select(
        "host",
        F.timestamp_seconds("first.at").alias("session_start"),
        F.timestamp_seconds("last.at").alias("session_end"),
        "requests",
        F.col("first.endpoint").alias("entry_endpoint"),
        F.col("last.endpoint").alias("exit_endpoint"),
    )


def visitor_sessions(lines: DataFrame) -> DataFrame:
    """One row per session: host, session_start, session_end, requests, entry_endpoint, exit_endpoint.

    Requests at the same second are in the order of their line_id.
    """
    return session_report(merge_sessions(number_sessions(slot_summaries(_visits(lines), "host"), "host"), "host"))


def page_steps(lines: DataFrame) -> DataFrame:
    """endpoint and next_endpoint of every step within a session, one row a step.

    Requests move once, to the task of their host's minute. Copies of a line
    are neighbours there, so a step is where the line changes.
    """
    reqs = parse.timed_requests(lines).withColumn("at", F.unix_seconds("requested_at"))
    placed = dealt_out(reqs.select("host", _slot(MINUTE_SECONDS), "at", "line_id", "endpoint"), "host", "slot")
    minute = Window.partitionBy("host", "slot").orderBy("at", "line_id")
    following = F.lead(F.struct("line_id", "endpoint")).over(minute)
    within = placed.withColumn("next", following).where("next.line_id <> line_id").select("endpoint", F.col("next.endpoint").alias("next_endpoint"))

    # A minute's first and last request, the only ones with a neighbour in another minute.
    request = F.struct("at", "line_id", "endpoint")
    ends = placed.groupBy("host", "slot").agg(F.min(request).alias("first"), F.max(request).alias("last"))
    ends = ends.select("host", "slot", *[F.struct(f"{end}.at", f"{end}.endpoint").alias(end) for end in ("first", "last")])
    between = (
        ends.withColumn("next", F.lead("first").over(Window.partitionBy("host").orderBy("slot")))
        .where(F.col("next.at") - F.col("last.at") <= GAP_SECONDS)
        .select("last.endpoint", F.col("next.endpoint").alias("next_endpoint"))
    )
    return within.union(between)


def page_transitions(lines: DataFrame) -> DataFrame:
    """How often each endpoint follows another within a session: from_endpoint, to_endpoint, transitions, share.

    ``share`` is the part of all steps from ``from_endpoint``.
    """
    steps = stored(
        page_steps(lines)
        .groupBy(F.col("endpoint").alias("from_endpoint"), F.col("next_endpoint").alias("to_endpoint"))
        .agg(F.count(F.lit(1)).alias("transitions")),
        "page-transitions",
    )
    # A popular page has very many successors: its total is a partial sum and a join, not a window.
    totals = steps.groupBy("from_endpoint").agg(F.sum("transitions").alias("total"))
    return steps.join(totals, "from_endpoint").select(
        "from_endpoint", "to_endpoint", "transitions", (F.col("transitions") / F.col("total")).alias("share")
    )


def returning_visitors(lines: DataFrame) -> DataFrame:
    """Per first day of hosts and number of days later: how many came that day, and their share.

    Columns: first_day, days_later, visitors, share. Requests whose day text
    does not read as a day are left out. A host needs one request on a day to
    count, so copies of a line make no difference.
    """
    days = parse.requests(lines).select("host", L.day_of("date").alias("day")).where("day IS NOT NULL").distinct()
    first = F.min("day").over(Window.partitionBy("host"))
    came = days.withColumn("first_day", first).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")
    ).agg(F.count(F.lit(1)).alias("visitors"))
    # On the first day all of them came.
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))
    return came.withColumn("share", F.col("visitors") / everyone)


def most_open(sessions: DataFrame, key: str, open_seconds: int) -> DataFrame:
    """The most merged sessions open at one instant for each ``key``, and the first such instant: key, ``most``, ``at``.

    A session is open from its first request until ``open_seconds`` after its
    last, both instants included. Openings and closings are summed for each
    second, then for each hour, so a running total is never built over more
    than an hour's seconds or a key's hours in one task. Within an hour, what
    was open before it adds the same to every second: only its peak is needed.
    """
    opens = F.struct(F.col("first.at").alias("at"), F.lit(1).alias("change"))
    closes = F.struct((F.col("last.at") + open_seconds + 1).alias("at"), F.lit(-1).alias("change"))
    changes = sessions.where(F.col(key).isNotNull()).select(key, F.explode(F.array(opens, closes)).alias("c")).select(key, "c.*")
    changes = dealt_out(changes.withColumn("hour", F.floor(F.col("at") / 3600)), key, "hour")

    seconds = changes.groupBy(key, "hour", "at").agg(F.sum("change").alias("change"))
    within = F.sum("change").over(Window.partitionBy(key, "hour").orderBy("at"))
    most = F.max(F.struct(F.col("within").alias("most"), (-F.col("at")).alias("earliest")))
    hours = seconds.withColumn("within", within).groupBy(key, "hour").agg(F.sum("change").alias("total"), most.alias("peak"))
    before = F.sum("total").over(Window.partitionBy(key).orderBy("hour")) - F.col("total")
    peak = F.max(F.struct((F.col("before") + F.col("peak.most")).alias("most"), "peak.earliest"))
    return hours.withColumn("before", before).groupBy(key).agg(peak.alias("peak")).select(
        key, "peak.most", F.timestamp_seconds(-F.col("peak.earliest")).alias("at")
    )


def peak_concurrent_visits(lines: DataFrame) -> DataFrame:
    """The most visits open at one instant on each server, and the first such instant: server, peak_visits, peak_at.

    A server's visits are the sessions of its own requests. A visit is open
    until ``GAP_SECONDS`` after its last request, as the next could still belong
    to it.
    """
    reqs = parse.timed_requests(lines).withColumn("at", F.unix_seconds("requested_at"))
    summaries = line_summaries(reqs, "server", "host", details=())
    visits = merge_sessions(number_sessions(summaries, "server", "host"), "server", "host")
    return most_open(visits, "server", GAP_SECONDS).toDF("server", "peak_visits", "peak_at")


def visit_funnels(lines: DataFrame, funnels: dict[str, Sequence[str]]) -> DataFrame:
    """How many visits reach each step of ordered paths: funnel, step (from 1), visits, share (of those that reach step 1).

    ``funnels`` names lists of steps; a request fits a step if its endpoint
    begins with the step's text. A visit reaches a step by a request that comes
    after the one with which it reached the step before. The earliest such
    request is a minimum, so however long a visit is, it is never sorted.
    """
    reqs = _visits(lines)
    numbered = number_sessions(slot_summaries(reqs, "host"), "host").select("host", "slot", "session")
    steps = [(name, i, text) for name, texts in funnels.items() for i, text in enumerate(texts, 1)]
    fits = F.array(*[F.when(F.col("endpoint").startswith(text), F.struct(F.lit(name).alias("funnel"), F.lit(i).alias("step"))) for name, i, text in steps])
    hits = reqs.select("host", _slot(GAP_SECONDS), F.struct("at", "line_id").alias("request"), F.explode(F.array_compact(fits)).alias("fit"))
    hits = stored(hits.join(numbered, ["host", "slot"]).select("fit.*", "host", "session", "request"), "funnel-hits")

    visit = ["funnel", "host", "session"]
    reached, counts = None, []
    for i in range(1, max(i for _, i, _ in steps) + 1):
        own = hits.where(F.col("step") == i)
        if reached is not None:
            own = own.join(reached, visit).where(F.col("request") > F.col("reached"))
        reached = stored(own.groupBy(*visit).agg(F.min("request").alias("reached")), "funnel-step")
        counts.append(reached.groupBy("funnel").agg(F.count(F.lit(1)).alias("visits")).withColumn("step", F.lit(i)))
    every = lines.sparkSession.createDataFrame([s[:2] for s in steps], "funnel string, step int")
    found = every.join(reduce(DataFrame.unionByName, counts), ["funnel", "step"], "left").fillna(0, "visits")
    first = F.max("visits").over(Window.partitionBy("funnel"))  # no later step is reached by more
    return found.select("funnel", "step", "visits", F.when(first > 0, F.col("visits") / first).alias("share"))
