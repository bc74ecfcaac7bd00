"""Traffic analytics over the parsed log: windows, rankings, delays, sessions.

All jobs start from the distinct accepted hits of the log.  Aggregations are
keyed by page *and* time bucket wherever the question allows, so the busiest
page spreads over many keys; where a question needs a per-visitor order
(sessions), hits are first combined per visitor and second so the ordered
step sees at most one row per second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators import logs, sessions, stores
from pagepulse.operators.asof import asof_latest
from pagepulse.operators.serving import baselines_above
from pagepulse.operators.windows import count_gaps, dense_series, ewma_series, fill_gaps, sliding_visits, windowed_visits
from pagepulse.session import use_utc
from pagepulse.sources.tables import read_table

# A hit is late when it reached the log more than this many seconds after it happened.
LATE_SECONDS = 60

# Alert when a window's count exceeds this multiple of the shown baseline.
ALERT_FACTOR = 3

# Weight of the newest count in the moving average.
EWMA_ALPHA = 0.2

TOP_PAGES = 5
TOP_IPS = 10


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return logs.accepted_hits(read_table(use_utc(spark), root, "log_messages"))


def _delay_seconds() -> F.Column:
    return (F.unix_micros("kafka_time") - F.unix_micros("starttime")) / F.lit(1_000_000.0)


def window_visits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits per page per 5-second event-time window."""
    return windowed_visits(_hits(spark, root))


def arrival_window_visits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits per page per 5-second window of arrival (broker) time."""
    return windowed_visits(_hits(spark, root), time_col="kafka_time")


def sliding_window_visits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits per page in one-minute windows advancing every 5 seconds."""
    return sliding_visits(_hits(spark, root), 60, 5)


def past_visits(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits per page per 5-second window, without hits dated after the log's end."""
    log = read_table(use_utc(spark), root, "log_messages")
    newest_arrival = log.agg(F.max("kafka_time")).scalar()
    return windowed_visits(logs.accepted_hits(log).where(F.col("starttime") <= newest_arrival))


def dense_visit_series(spark: SparkSession, root: str) -> DataFrame:
    """Each page's 5-second counts with zero rows for its empty windows."""
    return dense_series(past_visits(spark, root))


def ewma_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted moving average of each page's dense series.

    Over empty windows the average only fades, so it is computed at the counts
    and the zero rows are added last: they outnumber the counts many times and
    are never shuffled.
    """
    averages = ewma_series(count_gaps(past_visits(spark, root)), EWMA_ALPHA)
    faded = F.col("ewma") * F.pow(F.lit(1 - EWMA_ALPHA), F.col("after"))
    return fill_gaps(averages).select("url", "interval_time", "visits", faded.alias("ewma"))


def baseline_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Each 5-second count with the newest stored baseline existing at that moment."""
    counts = window_visits(spark, root)
    current = stores.current_baselines(read_table(spark, root, "baseline_store"))
    return asof_latest(
        counts, current, "url", "interval_time", "time", ["average"], prefix="b_"
    ).select("url", "interval_time", "visits", F.col("b_time").alias("baseline_time"), F.col("b_average").alias("average"))


def alerting(counts: DataFrame, shown: DataFrame) -> DataFrame:
    """Rows of ``counts`` above three times the baseline shown at that moment, as ``b_average``."""
    paired = asof_latest(counts, shown, "url", "interval_time", "time", ["average"], prefix="b_")
    return paired.where(F.col("b_average").isNotNull() & (F.col("visits") > ALERT_FACTOR * F.col("b_average")))


def traffic_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Windows where a page's count exceeds three times its shown baseline."""
    counts = window_visits(spark, root)
    shown = baselines_above(stores.current_baselines(read_table(spark, root, "baseline_store")))
    return alerting(counts, shown).select(
        "url",
        "interval_time",
        "visits",
        F.col("b_average").alias("average"),
        (F.col("visits") / F.col("b_average")).alias("ratio"),
    )


def page_burst_windows(spark: SparkSession, root: str) -> DataFrame:
    """Bursts: maximal runs of consecutive alerting 5-second windows of a page.

    Alerting windows of one page that follow each other without a gap form
    one burst, reported with its start (the first window's start), its end
    (the last window's end), its length in windows, its total and peak visits
    and its peak ratio to the shown baseline.  Consecutive windows share
    ``window index - rank``, so one ordered pass per page labels the runs;
    a page has at most one alert row per window of the covered span.
    """
    alerts = traffic_alerts(spark, root)
    index = F.floor(F.unix_seconds("interval_time") / F.lit(5))
    rank = F.row_number().over(Window.partitionBy("url").orderBy("interval_time"))
    return (
        alerts.withColumn("_run", index - rank)
        .groupBy("url", "_run")
        .agg(
            F.min("interval_time").alias("_first"),
            F.max("interval_time").alias("burst_end"),
            F.count(F.lit(1)).alias("windows"),
            F.sum("visits").cast("bigint").alias("visits"),
            F.max("visits").alias("peak_visits"),
            F.max("ratio").alias("peak_ratio"),
        )
        .select(
            "url",
            F.timestamp_add("SECOND", F.lit(-5), F.col("_first")).alias("burst_start"),
            "burst_end",
            "windows",
            "visits",
            "peak_visits",
            "peak_ratio",
        )
    )


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hits per page per hour, per hour, and in total.

    A rollup repeats its input once per level, so it gets the counts, not the hits.
    """
    hour = F.date_trunc("hour", "starttime").alias("hour")
    counts = _hits(spark, root).groupBy(hour, "url").agg(F.count(F.lit(1)).alias("n"))
    return counts.rollup("hour", "url").agg(F.sum("n").alias("hits")).select("url", "hour", "hits")


def source_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct pages per producer source per minute."""
    hits = _hits(spark, root).select("source", F.date_trunc("minute", "starttime").alias("minute"), "url")
    return hits.groupBy("source", "minute").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("url").alias("pages")
    )


def top_pages_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """The five most visited pages in each minute of event time."""
    per_page = (
        _hits(spark, root)
        .groupBy(F.date_trunc("minute", "starttime").alias("minute"), "url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    w = Window.partitionBy("minute").orderBy(F.col("hits").desc(), F.col("url").asc())
    return (
        per_page.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_PAGES)
        .select("minute", F.col("rank").cast("int").alias("rank"), "url", "hits")
    )


def distinct_visitors_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct non-empty visitor addresses per page per minute."""
    ip = sessions.visitor("ip")
    hits = _hits(spark, root).select(
        "url", F.date_trunc("minute", "starttime").alias("minute"), F.when(ip != "", ip).alias("visitor")
    )
    return hits.groupBy("url", "minute").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor").alias("visitors")
    )


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's hits grouped into sessions split by 30 idle minutes."""
    return sessions.sessions(sessions.visits_per_second(_hits(spark, root)))


def late_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per page, hits that reached the log over a minute late, and the worst delay."""
    delay = _delay_seconds()
    return (
        _hits(spark, root)
        .select("url", delay.alias("delay"))
        .where(F.col("delay") > LATE_SECONDS)
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("late"), F.max("delay").cast("double").alias("max_delay_s"))
    )


def ingest_delay(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay per topic partition and arrival minute."""
    return (
        _hits(spark, root)
        .select(
            "topic",
            "kafka_partition",
            F.date_trunc("minute", "kafka_time").alias("arrival_minute"),
            _delay_seconds().alias("delay"),
        )
        .groupBy("topic", "kafka_partition", "arrival_minute")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.avg("delay").alias("mean_delay_s"),
            F.max("delay").cast("double").alias("max_delay_s"),
        )
    )


def hot_ips(spark: SparkSession, root: str) -> DataFrame:
    """The ten visitor addresses with the most valid hits, and their share."""
    # Empty addresses are counted too: they belong to the total, not the ranking.
    # The total is summed from the per-address counts, so the subquery reuses
    # their shuffle instead of reading the log again.
    counts = _hits(spark, root).select(sessions.visitor("ip").alias("ip")).groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits")
    )
    total = counts.agg(F.sum("hits")).scalar()
    per_ip = counts.where(F.col("ip") != "")
    # A global ordered limit keeps only the top rows of each partition before
    # merging, so the ranking never gathers every address in one task.
    top = per_ip.orderBy(F.col("hits").desc(), F.col("ip").asc()).limit(TOP_IPS)
    w = Window.orderBy(F.col("hits").desc(), F.col("ip").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "ip",
        "hits",
        (F.col("hits") / total).alias("share"),
    )


def section_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits per catalogue section per hour.

    Hits are counted per (page, hour) before the join, so the join sees one
    row per page and hour however busy the page is, and each such row is one
    distinct page of its section.
    """
    catalogue = read_table(spark, root, "site_pages").select("url", "section")
    per_page = (
        _hits(spark, root)
        .select("url", F.date_trunc("hour", "starttime").alias("hour"))
        .groupBy("url", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_page.join(catalogue, "url")
        .groupBy("section", "hour")
        .agg(F.sum("n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("pages"))
    )
