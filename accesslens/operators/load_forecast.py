"""Forecasts of each server's requests per hour for a week ahead.

Traffic follows the hour of the day, on some sites also the day of the week,
and now and then simply repeats the last week. Three plain forecasts stand for
these cases. Each server gets the one that would have served it best in the
last week known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.traffic_hours import HOURS_OF_WEEK, hourly_counts
from accesslens.session import stored

#: Weeks of history that a forecast looks back on.
HISTORY_WEEKS = 8
METHODS = ("same_day_hours", "same_week_hours", "last_week")


def _forecasts(counts: DataFrame, start: int) -> DataFrame:
    """server, hour and one column for each of ``METHODS``, for the week from hour ``start``, from earlier hours alone.

    Hours without requests count as 0 from a server's first request on.
    """
    past = counts.where(F.col("hour") < start)
    since = F.greatest(F.min("hour"), F.lit(start - HISTORY_WEEKS * HOURS_OF_WEEK))
    servers = past.groupBy("server").agg(since.alias("since"))
    hours = servers.select("server", F.explode(F.sequence("since", F.lit(start - 1).cast("long"))).alias("hour"))
    history = hours.join(past, ["server", "hour"], "left").fillna(0, "requests")

    day_hour, week_hour = (F.pmod("hour", F.lit(n)) for n in (24, HOURS_OF_WEEK))
    daily = history.groupBy("server", day_hour.alias("day_hour")).agg(F.avg("requests").alias("same_day_hours"))
    latest = F.max(F.when(F.col("hour") >= start - HOURS_OF_WEEK, F.col("requests")))
    weekly = history.groupBy("server", week_hour.alias("week_hour")).agg(F.avg("requests").alias("same_week_hours"), latest.cast("double").alias("last_week"))
    ahead = F.explode(F.sequence(F.lit(start).cast("long"), F.lit(start + HOURS_OF_WEEK - 1).cast("long"))).alias("hour")
    week = servers.select("server", ahead).select("*", day_hour.alias("day_hour"), week_hour.alias("week_hour"))
    found = week.join(daily, ["server", "day_hour"], "left").join(weekly, ["server", "week_hour"], "left")
    return found.select("server", "hour", *METHODS).fillna(0.0, list(METHODS))


def forecast_week(counts: DataFrame, start: int) -> DataFrame:
    """server, hour and forecast for the week from hour ``start``, from the counts of earlier hours alone.

    ``counts`` has server, hour and requests, as from ``hourly_counts``. A
    server too young for a trial gets the average of the same hours of the day.
    """
    trial = _forecasts(counts, start - HOURS_OF_WEEK).join(counts, ["server", "hour"], "left").fillna(0, "requests")
    errors = trial.groupBy("server").agg(*[F.sum(F.abs(F.col(m) - F.col("requests"))).alias(m) for m in METHODS])
    best = F.array_min(F.array(*[F.struct(F.col(m).alias("error"), F.lit(i).alias("method")) for i, m in enumerate(METHODS)]))
    chosen = errors.select("server", best["method"].alias("method"))
    forecast = F.element_at(F.array(*METHODS), F.coalesce("method", F.lit(0)) + 1)
    return _forecasts(counts, start).join(chosen, "server", "left").select("server", "hour", forecast.alias("forecast"))


def forecast_server_load(lines: DataFrame, path: str) -> DataFrame:
    """Write the forecast for the week after the log to ``path``; return that of the log's last week beside what came.

    Columns of both: server, hour_start, forecast; the returned rows also have
    ``requests``. They are forecast from what was known before that week, so
    they show how far the written forecast can be trusted.
    """
    counts = stored(hourly_counts(lines), "hourly-counts")
    end = counts.agg(F.coalesce(F.max("hour"), F.lit(0))).first()[0] + 1
    hour_start = F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")
    forecast_week(counts, end).select("server", hour_start, "forecast").write.parquet(path)
    proven = forecast_week(counts, end - HOURS_OF_WEEK).join(counts, ["server", "hour"], "left").fillna(0, "requests")
    return proven.select("server", hour_start, "requests", "forecast")
