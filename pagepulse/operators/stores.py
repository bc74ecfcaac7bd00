"""Resolving keyed stores kept as write logs.

The hit, count and baseline stores are upserted by key; at rest each is a log
of every write.  The current content is the last write per key, found with
one partial-then-final hash aggregate: ``max`` over a struct whose first
field is the write order.  The key includes a time column, so even the
busiest page spreads over many keys and no task sees a hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagepulse.functions.wire import utc_instant

HIT_KEY = ["url", "starttime"]
VISIT_KEY = ["url", "interval_time"]
BASELINE_KEY = ["url", "time"]


def last_write(df: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` then ``values``.

    Struct comparison is field by field with nulls lowest, and strings compare
    by code point, which gives the ``ip`` tie-break of the hit store directly.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + values])


def current_hits(hit_store: DataFrame) -> DataFrame:
    """Current hit store: per (url, starttime) the largest batch, then greatest ip."""
    return last_write(hit_store, HIT_KEY, ["batch_id"], ["ip"]).select(
        "url", "starttime", "ip", "batch_id"
    )


def current_visits(visit_store: DataFrame) -> DataFrame:
    """Current count store: per (url, interval_time) the largest batch."""
    return last_write(visit_store, VISIT_KEY, ["batch_id"], ["visits"]).select(
        "url", "interval_time", "visits", "batch_id"
    )


def current_baselines(baseline_store: DataFrame) -> DataFrame:
    """Current baseline store: per (url, time) the largest run."""
    return last_write(baseline_store, BASELINE_KEY, ["run_id"], ["average"]).select(
        "url", "time", "average", "run_id"
    )


def collapse_hits(hits: DataFrame) -> DataFrame:
    """What a store keyed by (url, starttime) keeps of a set of parsed hits.

    The survivor is the last written hit: largest ``kafka_time``, then the
    greatest ip, then the largest record identity.  ``writes`` counts the hits
    that shared the key.
    """
    winner = F.max(
        F.struct("kafka_time", "ip", "topic", "kafka_partition", "kafka_offset")
    ).alias("_w")
    return hits.groupBy(*HIT_KEY).agg(winner, F.count(F.lit(1)).alias("writes")).select(
        "url", "starttime", F.col("_w.ip").alias("ip"), "writes"
    )


def hits_in_range(hits: DataFrame, lo: dt.datetime, hi: dt.datetime, include_start: bool = False) -> DataFrame:
    """Rows with ``lo < starttime < hi`` (``lo <=`` when ``include_start``).

    Written as two comparisons so both reach the Parquet scan as pushed
    filters and row groups outside the range are skipped.  A table kept by
    ``day`` is also filtered by it, as Spark does not derive days from times.
    """
    if "day" in hits.columns:
        hits = hits.where(F.col("day").between(*[F.to_date(utc_instant(t)) for t in (lo, hi)]))
    t = F.col("starttime")
    low = t >= utc_instant(lo) if include_start else t > utc_instant(lo)
    return hits.where(low & (t < utc_instant(hi)))


def batch_write_stats(hit_store: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, distinct keys and keys overwritten later.

    Each step aggregates on the map side before it shuffles: one busy page
    can write a great many rows in one second, and replays repeat them, so
    raw rows are never sent to the task of their key.  After the first two
    steps a key has one row per batch that wrote it, and ``overwritten``
    compares each with the largest batch of its key, a window over those few
    rows instead of a self-join.
    """
    by_key = Window.partitionBy("url", "starttime")
    per_key_batch = (
        hit_store.groupBy("url", "starttime", "batch_id", "ip")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("url", "starttime", "batch_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("_last", F.max("batch_id").over(by_key))
    )
    return per_key_batch.groupBy("batch_id").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_last") > F.col("batch_id"), 1)).alias("overwritten"),
    )


def compact_hits(hit_store: DataFrame, open_batches: int) -> DataFrame:
    """Last writes of all but the newest ``open_batches`` batches, and those as written.

    ``folded`` tells the two parts apart.  Repeated rows of an open batch stand once.
    """
    newest = hit_store.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(open_batches + 1)
    found, oldest = newest.agg(F.count(F.lit(1)), F.min("batch_id")).first()
    closed = F.col("batch_id") <= oldest if found > open_batches else F.lit(False)
    snapshot = current_hits(hit_store.where(closed)).withColumn("folded", F.lit(True))
    recent = hit_store.where(~closed).select("url", "starttime", "ip", "batch_id").distinct()
    return snapshot.unionByName(recent.withColumn("folded", F.lit(False)))
