"""Estimates, samples and models over the parsed log.

Quantile summaries are merged partially on each executor and finally per
key, so their cost is one small shuffle of summary states.  Distinct visitors
are counted exactly in two levels, which at this key cardinality shuffles
less than dense distinct-count sketches would.  The models learn per page
from aggregated window counts, never from raw hits on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators import logs
from pagepulse.operators.windows import WINDOW_SECONDS, count_gaps, fill_gaps, windowed_visits
from pagepulse.plans.traffic_jobs import past_visits
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources.tables import read_table

# Accuracy of quantile summaries: rank error at most 1/ACCURACY of the count,
# a tenth of the 0.01 rank error the quantile reports allow.  Summaries grow
# with the accuracy, and they are what each task merges and shuffles.
QUANTILE_ACCURACY = 1_000

# Pages with at least this share of all hits are heavy hitters.
HEAVY_SHARE = 0.01

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20251102

# Number of traffic-shape clusters and the length of a profile bucket.
CLUSTERS = 4
PROFILE_BUCKET = "hour"

# Share of the series held out for forecasting, and the recent span the
# flat forecast averages.
HOLDOUT_SHARE = 0.2
RECENT_WINDOWS = 60


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return logs.accepted_hits(read_table(use_utc(spark), root, "log_messages"))


def approx_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct visitor addresses per page, counted exactly.

    Counting in two levels, distinct (url, ip) pairs and then pairs per page,
    costs one shuffle of distinct pairs: a busy page spreads over the
    address hash, and the per-page step combines on the map side.  A
    HyperLogLog++ sketch precise enough for a 5% bound on every page keeps a
    dense register array of about 13 KB per page and task, which the many
    rarely hit URL variants make larger than the pairs themselves, and it
    still needs an exact pass for small pages.
    """
    ip = F.regexp_replace(F.col("ip"), r"^\s+|\s+\z", "")
    pairs = (
        _hits(spark, root)
        .select("url", ip.alias("ip"))
        .where(F.col("ip") != "")
        .groupBy("url", "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("url").agg(
        F.sum("n").cast("bigint").alias("hits"),
        F.count(F.lit(1)).cast("double").alias("visitors"),
    )


def delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per partition."""
    delay = (F.unix_micros("kafka_time") - F.unix_micros("starttime")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _hits(spark, root)
        .groupBy("topic", "kafka_partition")
        .agg(F.count(F.lit(1)).alias("hits"), q.alias("_q"))
        .select(
            "topic",
            "kafka_partition",
            "hits",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages with at least 1% of all valid hits, with their hit counts.

    Per-page counts are combined on the map side, so the shuffle carries one
    partial count per page and partition.  The total is a scalar subquery
    over those counts, so it reuses their shuffle instead of reading the log
    again.
    """
    per_page = _hits(spark, root).select("url").groupBy("url").agg(F.count(F.lit(1)).alias("hits_est"))
    total = per_page.agg(F.sum("hits_est")).scalar()
    return per_page.where(F.col("hits_est") >= F.lit(HEAVY_SHARE) * total)


def sampled_hits(spark: SparkSession, root: str) -> DataFrame:
    """A 1% Bernoulli sample of the distinct accepted hits."""
    hits = _hits(spark, root).select(*logs.HIT_COLUMNS).drop("source")
    return hits.sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)


def visit_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each page's non-empty counts."""
    q = F.percentile_approx("visits", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        windowed_visits(_hits(spark, root))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
        .select("url", "windows", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p95"))
    )


def page_profile_clusters(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Cluster pages by the shape of their traffic over the covered hours.

    Each page's profile is its hit count per hour bucket divided by its total,
    so pages of different popularity but the same shape cluster together.
    The per-(page, hour) counts are written once below the shared work
    folder: k-means makes many passes over its input, and each would
    otherwise parse and de-duplicate the whole log again.  K-means runs in
    Spark ML over one vector per page.
    """
    hits = _hits(spark, root).select("url", F.date_trunc(PROFILE_BUCKET, "starttime").alias("b"))
    newest_arrival = read_table(spark, root, "log_messages").agg(F.max("kafka_time")).scalar()
    per_bucket = (
        hits.where(F.col("b") <= newest_arrival).groupBy("url", "b").agg(F.count(F.lit(1)).alias("n"))
    )
    path = f"{work_dir or new_work_dir(spark, 'profiles')}/counts"
    per_bucket.write.parquet(path)
    counts = spark.read.parquet(path)
    # Hour buckets are few (the covered span in hours); they size the vectors.
    buckets = counts.select("b").distinct().withColumn(
        "i", F.row_number().over(Window.orderBy("b")) - 1
    )
    n_buckets = buckets.count()
    profiles = (
        counts.join(buckets, "b")
        .groupBy("url")
        .agg(F.sum("n").alias("hits"), F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("_m"))
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(n_buckets - 1)),
        lambda i: F.coalesce(F.col("_m")[i], F.lit(0)) / F.col("hits"),
    )
    features = profiles.select("url", "hits", array_to_vector(shares).alias("features"))
    model = KMeans(k=CLUSTERS, seed=7, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("url", "hits", F.col("cluster").cast("int").alias("cluster"))


def visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the final fifth of each page's dense 5-second series.

    The model predicts a constant per page chosen on history only: the value
    minimising absolute error over the page's earlier windows, i.e. their
    median, which resists bursts and suits sparse counts.  The cut between
    history and holdout is computed from the series' own time span.  Zero rows
    outnumber the counts many times: history only counts them, and those to
    forecast are added last.
    """
    series = count_gaps(past_visits(spark, root))
    span = series.agg(
        F.unix_micros(F.min("interval_time")).alias("s"), F.unix_micros(F.max("interval_time")).alias("e")
    )
    cut_micros = span.select(
        (F.col("s") + (F.col("e") - F.col("s")) * F.lit(1 - HOLDOUT_SHARE)).alias("c")
    ).scalar()
    # Of a count's window and the empty ones after it, how many are history.
    step = F.lit(WINDOW_SECONDS * 1_000_000).cast("bigint")
    until_cut = F.floor((cut_micros - F.unix_micros("interval_time")) / step) + 1
    split = series.withColumn("_past", F.greatest(F.lit(0), F.least(F.col("empty") + 1, until_cut)))
    zeros = F.struct(F.lit(0).cast("bigint").alias("visits"), (F.col("_past") - 1).alias("n"))
    model = (
        split.where(F.col("_past") > 0)
        .select("url", F.inline(F.array(F.struct("visits", F.lit(1).cast("bigint").alias("n")), zeros)))
        .groupBy("url")
        .agg(F.percentile("visits", 0.5, F.col("n")).alias("predicted"), F.max("visits").alias("_peak"))
        .where(F.col("_peak") > 0)
    )
    held = split.where(F.col("_past") <= F.col("empty")).select(
        "url",
        F.timestamp_micros(F.unix_micros("interval_time") + F.col("_past") * step).alias("interval_time"),
        F.when(F.col("_past") == 0, F.col("visits")).otherwise(F.lit(0)).alias("visits"),
        (F.col("empty") - F.col("_past")).alias("empty"),
    )
    return fill_gaps(held.join(model.drop("_peak"), "url")).select("url", "interval_time", "visits", "predicted")
