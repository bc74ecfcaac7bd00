"""Per-page traffic baselines over a lagged period.

One baseline run at ``as_of`` counts each page's distinct stored hit seconds
strictly inside ``(as_of - lag - period, as_of - lag)`` and divides by a
divisor, rounding down.  With the defaults (one-minute period, one-minute lag,
divisor 6) this is the every-minute run.  ``baseline_history`` computes every
run at once: each hit falls in exactly one period, so all minutes come out of
a single grouped pass over the hits instead of one scan per minute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.wire import utc_instant
from pagepulse.functions.serving import interval_average
from pagepulse.operators.stores import hits_in_range

PERIOD_SECONDS = 60
LAG_SECONDS = 60
DIVISOR = 6


def lagged_bounds(
    as_of: dt.datetime, period_seconds: int = PERIOD_SECONDS, lag_seconds: int = LAG_SECONDS
) -> tuple[dt.datetime, dt.datetime]:
    """The (lo, hi) time range a run at ``as_of`` scans."""
    hi = as_of - dt.timedelta(seconds=lag_seconds)
    return hi - dt.timedelta(seconds=period_seconds), hi


def page_baseline(
    hits: DataFrame,
    as_of: dt.datetime,
    period_seconds: int = PERIOD_SECONDS,
    lag_seconds: int = LAG_SECONDS,
    divisor: int = DIVISOR,
    collapse: bool = True,
    include_start: bool = False,
) -> DataFrame:
    """One baseline run: ``url, time, average`` with ``time = as_of``.

    ``collapse=True`` counts distinct (url, starttime) pairs, as a store keyed
    by page and second keeps them; ``collapse=False`` counts every hit.  The
    range filter is applied first so it reaches the scan.
    """
    lo, hi = lagged_bounds(as_of, period_seconds, lag_seconds)
    rows = hits_in_range(hits, lo, hi, include_start).select("url", "starttime")
    if collapse:
        rows = rows.distinct()
    counts = rows.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "url",
        utc_instant(as_of).alias("time"),
        interval_average(F.col("n"), divisor).alias("average"),
    )


def baseline_history(
    hits: DataFrame,
    period_seconds: int = PERIOD_SECONDS,
    lag_seconds: int = LAG_SECONDS,
    divisor: int = DIVISOR,
    collapse: bool = True,
    include_start: bool = False,
) -> DataFrame:
    """Every baseline the periodic run would produce: ``url, time, average``.

    Each hit belongs to the period ``[m, m + period)`` aligned to the epoch;
    unless ``include_start``, hits exactly at ``m`` count in no period, as the
    run's strict lower bound excludes them.  ``time = m + period + lag``.
    """
    period_start = F.timestamp_seconds(
        F.floor(F.unix_micros("starttime") / F.lit(period_seconds * 1_000_000)) * period_seconds
    )
    rows = hits.select("url", "starttime").withColumn("m", period_start)
    if not include_start:
        rows = rows.where(F.col("starttime") > F.col("m"))
    if collapse:
        rows = rows.groupBy("url", "m", "starttime").agg(F.lit(1).alias("_one"))
    counts = rows.groupBy("url", "m").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "url",
        F.timestamp_add("SECOND", F.lit(period_seconds + lag_seconds), F.col("m")).alias("time"),
        interval_average(F.col("n"), divisor).alias("average"),
    )


def successful_minutes(schedule: DataFrame) -> DataFrame:
    """Distinct scheduled minutes with at least one successful attempt."""
    return (
        schedule.where(F.col("state") == "success")
        .select(F.col("scheduled_for").alias("time"))
        .distinct()
    )


def scheduled_baselines(hits: DataFrame, schedule: DataFrame, **params) -> DataFrame:
    """Baselines for exactly the minutes whose run succeeded.

    Computes the whole history in one pass and keeps the successful minutes
    with a semi-join; the schedule has one row per minute, so the join side
    is small and Spark broadcasts it by its measured size.
    """
    return baseline_history(hits, **params).join(successful_minutes(schedule), "time", "left_semi")


def true_mean_baseline(
    hits: DataFrame,
    as_of: dt.datetime,
    period_seconds: int = PERIOD_SECONDS,
    lag_seconds: int = LAG_SECONDS,
) -> DataFrame:
    """The true mean count per window of the lagged period, rounded down.

    Every hit counts and the start bound is included, so the divisor is the
    number of 5-second windows in the period.
    """
    return page_baseline(
        hits,
        as_of,
        period_seconds,
        lag_seconds,
        divisor=period_seconds // 5,
        collapse=False,
        include_start=True,
    )
