"""Who reads what: page engagement, related pages, traffic under all spellings
of a page's URL, and the addresses and late hits behind traffic alerts.

All jobs start from the distinct accepted hits of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.functions.serving import plain_url
from pagepulse.operators import logs, serving, stores
from pagepulse.operators.sessions import SESSION_GAP_SECONDS, visitor
from pagepulse.operators.windows import WINDOW_SECONDS
from pagepulse.plans.traffic_jobs import ALERT_FACTOR, LATE_SECONDS, alerting
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources.tables import read_table

RELATED_PAGES = 5


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return logs.accepted_hits(read_table(use_utc(spark), root, "log_messages"))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate table that several branches read."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def page_engagement(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per page: views, visits that start, end or bounce there, and mean stay.

    A visit ends after 30 idle minutes.  Hits are ordered per visitor and hour,
    so that a busy address spreads over many tasks; the first and last hit of
    an hour take their neighbour from the visitor's other hours.
    """
    hits = _written(
        _hits(spark, root)
        .withColumn("ip", visitor("ip"))
        .where(F.col("ip") != "")
        .select("ip", F.date_trunc("hour", "starttime").alias("hour"), "starttime", "kafka_time", *logs.RECORD_ID, "url"),
        f"{work_dir or new_work_dir(spark, 'engagement')}/hits",
    )
    by_hour = Window.partitionBy("ip").orderBy("hour")
    around = (
        hits.groupBy("ip", "hour")
        .agg(F.min("starttime").alias("first"), F.max("starttime").alias("last"))
        .select("ip", "hour", F.lag("last").over(by_hour).alias("before"), F.lead("first").over(by_hour).alias("after"))
    )
    order = Window.partitionBy("ip", "hour").orderBy("starttime", "kafka_time", *logs.RECORD_ID)
    placed = (
        hits.withColumn("previous", F.lag("starttime").over(order))
        .withColumn("next", F.lead("starttime").over(order))
        .join(around, ["ip", "hour"])
    )

    def pause(start: Column, end: Column) -> Column:
        return F.unix_micros(end) - F.unix_micros(start)

    longest = SESSION_GAP_SECONDS * 1_000_000
    since = pause(F.coalesce("previous", "before"), F.col("starttime"))
    until = pause(F.col("starttime"), F.coalesce("next", "after"))
    visits = placed.select(
        "url",
        (since.isNull() | (since > longest)).alias("entry"),
        (until.isNull() | (until > longest)).alias("exit"),
        F.when(until <= longest, until).alias("stay"),
    )
    return visits.groupBy("url").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if("entry").alias("entries"),
        F.count_if("exit").alias("exits"),
        F.count_if(F.col("entry") & F.col("exit")).alias("bounces"),
        (F.sum("stay") / F.count("stay") / 1e6).alias("mean_seconds"),
    )


def related_pages(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """For each catalogue page, the five others with the most similar visitors.

    The score is the share of both pages' visitors that saw both.  Visitors who
    saw the same set of pages are counted together first.  A set is no larger
    than the catalogue, and its pairs are added up before they are shuffled.
    """
    pages = read_table(use_utc(spark), root, "site_pages").groupBy("url").agg(F.min("page_id").alias("page"))
    seen = _hits(spark, root).select("url", visitor("ip").alias("ip")).where(F.col("ip") != "").distinct()
    sets = _written(
        seen.join(pages, "url")
        .groupBy("ip")
        .agg(F.array_sort(F.collect_set("page")).alias("pages"))
        .groupBy("pages")
        .agg(F.count(F.lit(1)).alias("visitors")),
        f"{work_dir or new_work_dir(spark, 'related')}/sets",
    )
    totals = sets.select(F.explode("pages").alias("page"), "visitors").groupBy("page").agg(
        F.sum("visitors").alias("visitors")
    )
    common = (
        sets.where(F.size("pages") > 1)
        .select("pages", "visitors", F.posexplode("pages").alias("at", "a"))
        .select("a", F.explode(F.slice("pages", F.col("at") + 2, F.size("pages"))).alias("b"), "visitors")
        .groupBy("a", "b")
        .agg(F.sum("visitors").alias("common"))
    )
    both_ways = common.select(
        F.explode(F.array(F.struct(F.col("a").alias("page"), F.col("b").alias("other")),
                          F.struct(F.col("b").alias("page"), F.col("a").alias("other")))).alias("p"),
        "common",
    ).select("p.*", "common")
    named = totals.join(pages, "page")
    scored = both_ways.join(named, "page").join(
        named.select(F.col("page").alias("other"), F.col("url").alias("related_url"), F.col("visitors").alias("others")),
        "other",
    ).withColumn("score", F.col("common") / (F.col("visitors") + F.col("others") - F.col("common")))
    best = Window.partitionBy("url").orderBy(F.desc("score"), "related_url")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= RELATED_PAGES)
        .select("url", "rank", "related_url", "common", "score")
    )


def canonical_page_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits per catalogue page under every spelling of its URL, and exactly as stored.

    One more row, without page, counts the hits that belong to no page.
    """
    counts = (
        _hits(spark, root).groupBy("url").agg(F.count(F.lit(1)).alias("n")).withColumn("plain", plain_url("url"))
    )
    pages = read_table(spark, root, "site_pages").select("page_id", F.col("url").alias("page_url"), plain_url("url").alias("plain"))
    nothing = F.lit(0).cast("bigint")
    known = (
        pages.join(counts, "plain", "left")
        .groupBy("page_id", F.col("page_url"))
        .agg(
            F.coalesce(F.sum("n"), nothing).alias("hits"),
            F.coalesce(F.sum(F.when(F.col("url") == F.col("page_url"), F.col("n"))), nothing).alias("exact_hits"),
        )
        .withColumnRenamed("page_url", "url")
    )
    other = counts.join(pages, "plain", "left_anti").agg(F.coalesce(F.sum("n"), nothing).alias("hits")).select(
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("string").alias("url"), "hits", nothing.alias("exact_hits")
    )
    return known.unionByName(other)


def alert_sources(spark: SparkSession, root: str) -> DataFrame:
    """For each traffic alert, how many addresses caused it, and the busiest one.

    Hits are counted per page, window and address first; the window's visits
    come from the same counts, so the log is read once.
    """
    window_end = F.window("starttime", f"{WINDOW_SECONDS} seconds")["end"]
    per_address = (
        _hits(spark, root)
        .groupBy("url", window_end.alias("interval_time"), F.coalesce(visitor("ip"), F.lit("")).alias("ip"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = F.col("ip") != ""
    counts = per_address.groupBy("url", "interval_time").agg(
        F.sum("n").alias("visits"),
        F.count_if(known).alias("addresses"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "ip"))).alias("top"),
    )
    shown = serving.baselines_above(stores.current_baselines(read_table(spark, root, "baseline_store")))
    return alerting(counts, shown).select(
        "url",
        "interval_time",
        "visits",
        "addresses",
        F.col("top.ip").alias("top_ip"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("bigint").alias("top_hits"),
    )


def late_alerts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Traffic alerts that only late hits raise, and when the count passed the threshold.

    A hit is late if it reached the log over a minute after it happened.
    ``passed_after_s`` runs from the window's end to the arrival of the hit that
    lifted the count above three times the baseline.
    """
    late = F.unix_micros("kafka_time") - F.unix_micros("starttime") > LATE_SECONDS * 1_000_000
    arrivals = _written(
        _hits(spark, root)
        .groupBy("url", F.window("starttime", f"{WINDOW_SECONDS} seconds")["end"].alias("interval_time"), "kafka_time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(~late).alias("on_time")),
        f"{work_dir or new_work_dir(spark, 'late-alerts')}/arrivals",
    )
    counts = arrivals.groupBy("url", "interval_time").agg(F.sum("n").alias("visits"), F.sum("on_time").alias("on_time"))
    shown = serving.baselines_above(stores.current_baselines(read_table(spark, root, "baseline_store")))
    threshold = ALERT_FACTOR * F.col("average")
    raised = alerting(counts, shown).withColumnRenamed("b_average", "average").where(F.col("on_time") <= threshold)
    order = Window.partitionBy("url", "interval_time").orderBy("kafka_time").rowsBetween(Window.unboundedPreceding, 0)
    passed = (
        arrivals.select("url", "interval_time", "kafka_time", "n")
        .join(raised.select("url", "interval_time", "visits", "average", "on_time"), ["url", "interval_time"])
        .withColumn("so_far", F.sum("n").over(order))
        .where(F.col("so_far") > threshold)
    )
    waited = F.unix_micros(F.min("kafka_time")) - F.unix_micros("interval_time")
    return passed.groupBy("url", "interval_time", "visits", "average", "on_time").agg((waited / 1e6).alias("passed_after_s"))
