"""Dashboard jobs: chart series, request answers and serving load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.serving import SITE, clamp_points as clamp, page_url
from pagepulse.operators import serving, stores
from pagepulse.session import use_utc
from pagepulse.sources.tables import read_table

# Number of catalogue pages the site names page1 .. pageN.
CATALOG_SIZE = 1000

# A chart is stale when its page has no count newer than this.
STALE_SECONDS = 10


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), root, name)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged dashboard requests, one per request id (logged copies are identical)."""
    return _table(spark, root, "dashboard_requests").dropDuplicates(["request_id"])


def dashboard_series(spark: SparkSession, root: str) -> DataFrame:
    """Every page's 10 newest counts beside its newest baseline above 4."""
    visits = stores.current_visits(_table(spark, root, "visit_store"))
    baselines = stores.current_baselines(_table(spark, root, "baseline_store"))
    return serving.series_with_baseline(visits, baselines)


def series_extents(spark: SparkSession, root: str) -> DataFrame:
    """Axis ranges of each page's displayed series."""
    return serving.series_extents(dashboard_series(spark, root))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged refresh with the chart data visible when it was made."""
    pages = serving.request_pages(_requests(spark, root))
    visits = stores.current_visits(_table(spark, root, "visit_store"))
    baselines = stores.current_baselines(_table(spark, root, "baseline_store"))
    return serving.answer_requests(pages, visits, baselines)


def clamp_points(spark: SparkSession, root: str) -> DataFrame:
    """The number of points each request typed, read and clamped to 10..100."""
    return _requests(spark, root).select("request_id", "num_points", clamp("num_points").alias("points"))


def request_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each request's chosen pages as URLs, flagged when not in the catalogue."""
    names = _requests(spark, root).select(
        "request_id", F.posexplode("page_names").alias("pos", "page_name")
    )
    catalogue = _table(spark, root, "site_pages").select("url", F.lit(True).alias("known"))
    return (
        names.select(
            "request_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            "page_name",
            page_url("page_name").alias("url"),
        )
        .join(catalogue, "url", "left")
        .select(
            "request_id", "position", "page_name", "url", F.coalesce("known", F.lit(False)).alias("known")
        )
    )


def requested_page_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Requests and sessions that asked for each known catalogue page."""
    asked = (
        _requests(spark, root)
        .select("request_id", "session_id", F.explode("page_names").alias("page_name"))
        .where(F.col("page_name").isNotNull())
        .select("request_id", "session_id", page_url("page_name").alias("url"))
    )
    known = asked.join(_table(spark, root, "site_pages").select("url"), "url", "left_semi")
    return known.groupBy("url").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
    )


def dashboard_load(spark: SparkSession, root: str) -> DataFrame:
    """Requests, open sessions and page lookups per minute."""
    names = F.coalesce("page_names", F.array().cast("array<string>"))
    lookups = F.size(F.array_distinct(F.filter(names, lambda x: x.isNotNull())))
    return (
        _requests(spark, root)
        .select(
            F.date_trunc("minute", "requested_at").alias("minute"),
            "session_id",
            lookups.alias("lookups"),
        )
        .groupBy("minute")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum("lookups").cast("bigint").alias("lookups"),
        )
    )


def page_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The site's page list page1 .. page1000 checked against the catalogue table."""
    pages = spark.range(1, CATALOG_SIZE + 1).select(
        F.concat(F.lit("page"), F.col("id").cast("string")).alias("page")
    )
    catalogue = _table(spark, root, "site_pages").select("url", "page_id")
    return (
        pages.select("page", page_url("page", SITE).alias("url"))
        .join(catalogue, "url", "left")
        .select("page", "url", "page_id", F.col("page_id").isNotNull().alias("in_catalog"))
    )


def request_latency_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, requests whose pages all or partly lacked a count of the last 10 seconds.

    Time is cut into blocks of that length.  A fresh count lies either in the
    request's own block, whose earliest count then tells, or in the block
    before, whose latest one does.  So a page needs two values per block, and
    requests find them with a plain join.
    """
    length = STALE_SECONDS * 1_000_000
    blocks = (
        _table(spark, root, "visit_store")
        .select("url", F.unix_micros("interval_time").alias("at"))
        .groupBy("url", F.floor(F.col("at") / length).alias("block"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .select(
            "url",
            F.explode(
                F.array(
                    F.struct("block", "first", F.lit(None).cast("bigint").alias("last")),
                    F.struct((F.col("block") + 1).alias("block"), F.lit(None).cast("bigint").alias("first"), "last"),
                )
            ).alias("b"),
        )
        .groupBy("url", "b.block")
        .agg(F.max("b.first").alias("first"), F.max("b.last").alias("last"))
    )
    asked = serving.request_pages(_requests(spark, root)).select(
        "request_id", "requested_at", "url", F.unix_micros("requested_at").alias("now")
    )
    fresh = (F.col("first") <= F.col("now")) | (F.col("last") > F.col("now") - length)
    per_request = (
        asked.withColumn("block", F.floor(F.col("now") / length))
        .join(blocks, ["url", "block"], "left")
        .groupBy("request_id", F.date_trunc("minute", "requested_at").alias("minute"))
        .agg(F.count_if(fresh).alias("fresh"), F.count(F.lit(1)).alias("pages"))
    )
    return per_request.groupBy("minute").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("fresh") == 0).alias("stale"),
        F.count_if((F.col("fresh") > 0) & (F.col("fresh") < F.col("pages"))).alias("partly_stale"),
    )
