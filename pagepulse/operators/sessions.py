"""Visitor sessions: runs of hits without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def visitor(ip: str) -> Column:
    """The visitor address of a hit: its ip without white space at both ends."""
    return F.regexp_replace(F.col(ip), r"^\s+|\s+\z", "")


def visits_per_second(hits: DataFrame) -> DataFrame:
    """``ip, starttime, url, hits``: hits of known visitors, combined before they move."""
    return (
        hits.select(visitor("ip").alias("ip"), "starttime", "url")
        .where(F.col("ip") != "")
        .groupBy("ip", "starttime", "url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def sessions(visits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``ip, session_start, session_end, hits, pages`` from ``visits_per_second``.

    Visits are first ordered per visitor and hour, so a busy address spreads over
    many tasks, and combined to one row per page and run without a pause.  Those
    few rows are then ordered per visitor: a session starts where no earlier row
    reaches close enough.
    """
    longest = gap_seconds * 1_000_000
    within = Window.partitionBy("ip", "_hour").orderBy("starttime")
    pause = F.unix_micros("starttime") - F.unix_micros(F.lag("starttime").over(within))
    runs = (
        visits.withColumn("_hour", F.date_trunc("hour", "starttime"))
        .withColumn("_starts", F.when(pause > longest, 1).otherwise(0))
        .withColumn("_run", F.sum("_starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ip", "_hour", "_run", "url")
        .agg(F.min("starttime").alias("first"), F.max("starttime").alias("last"), F.sum("hits").alias("hits"))
    )
    order = Window.partitionBy("ip").orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.unix_micros("first") - F.unix_micros(reached) <= longest, 0).otherwise(1)
    numbered = runs.withColumn("_starts", starts).withColumn(
        "_session", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_page = numbered.groupBy("ip", "_session", "url").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits")
    )
    return per_page.groupBy("ip", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.count(F.lit(1)).alias("pages"),
    ).drop("_session")
