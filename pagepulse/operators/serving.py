"""Chart data for the dashboard: recent counts beside the newest baseline.

Each page's chart shows its newest N stored 5-second counts and one baseline,
the newest stored baseline above a floor, however old.  All pages are served
by one plan instead of two lookups per page.  Per-page top-N uses a
``row_number`` filter, which Spark turns into a ``WindowGroupLimit`` that
trims each page to N rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.serving import (
    BASELINE_FLOOR,
    DISPLAY_OFFSET_HOURS,
    POINTS_MAX,
    POINTS_MIN,
    SITE,
    clamp_points,
    display_label,
    page_url,
)
from pagepulse.operators.asof import asof_latest


def latest_visits(visits: DataFrame, limit: int = POINTS_MAX) -> DataFrame:
    """Each page's ``limit`` newest counts (all of them if fewer)."""
    w = Window.partitionBy("url").orderBy(F.col("interval_time").desc())
    return visits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")


def recent_points(visits: DataFrame, points_text: str | None) -> DataFrame:
    """Each page's newest N counts, N read from typed text and clamped to 10..100."""
    n = clamp_points(F.lit(points_text).cast("string"))
    w = Window.partitionBy("url").orderBy(F.col("interval_time").desc())
    return visits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def baselines_above(baselines: DataFrame, floor: int = BASELINE_FLOOR) -> DataFrame:
    """Baselines strictly above the floor; apply after resolving versions."""
    return baselines.where(F.col("average") > floor)


def latest_baseline(baselines: DataFrame, floor: int = BASELINE_FLOOR) -> DataFrame:
    """Per page the newest baseline above the floor, even if newer lower ones exist."""
    newest = F.max(F.struct("time", "average")).alias("_n")
    return (
        baselines_above(baselines, floor)
        .groupBy("url")
        .agg(newest)
        .select("url", F.col("_n.time").alias("time"), F.col("_n.average").alias("average"))
    )


def series_with_baseline(
    visits: DataFrame,
    baselines: DataFrame,
    points: int = POINTS_MIN,
    floor: int = BASELINE_FLOOR,
    offset_hours: int = DISPLAY_OFFSET_HOURS,
) -> DataFrame:
    """One row per shown point: ``url, label, visits, average``.

    Every point of a page carries the same baseline, null when the page has
    none above the floor.  Pages without counts have no rows.
    """
    shown = latest_visits(visits, points)
    base = latest_baseline(baselines, floor).select("url", "average")
    return shown.join(base, "url", "left").select(
        "url", display_label("interval_time", offset_hours).alias("label"), "visits", "average"
    )


def series_extents(series: DataFrame) -> DataFrame:
    """Axis ranges of each page's shown points; the baseline plays no part."""
    return series.groupBy("url").agg(
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.min("visits").alias("min_visits"),
        F.max("visits").alias("max_visits"),
    )


def request_pages(requests: DataFrame, site: str = SITE) -> DataFrame:
    """Each request's distinct non-null page names as URLs, with its point count.

    Names are taken as logged: no trimming or case change.
    """
    return requests.select(
        "request_id",
        "requested_at",
        clamp_points("num_points").alias("points"),
        F.explode(F.array_distinct(F.filter("page_names", lambda x: x.isNotNull()))).alias("page_name"),
    ).select("request_id", "requested_at", "points", page_url("page_name", site).alias("url"))


def newest_ranks(visits: DataFrame) -> DataFrame:
    """``visits`` with each count's ``rank`` on its page, from 1 for the newest."""
    newest = Window.partitionBy("url").orderBy(F.col("interval_time").desc())
    return visits.withColumn("rank", F.row_number().over(newest))


def answer_requests(
    pages: DataFrame,
    visits: DataFrame,
    baselines: DataFrame,
    floor: int = BASELINE_FLOOR,
    offset_hours: int = DISPLAY_OFFSET_HOURS,
) -> DataFrame:
    """Chart rows for each (request, page) as the stores stood at request time.

    ``pages`` holds ``request_id, requested_at, points, url``; ``visits`` and
    ``baselines`` are resolved stores; ranks that ``visits`` has from
    ``newest_ranks`` are used again.  The newest visible count of a page is
    found by an as-of lookup that returns its newest-first rank ``r0``; the
    shown points are then ranks ``r0 .. r0 + points - 1``, fetched by an
    equi-join on (url, rank).  Work is proportional to the rows returned, with
    no join between a request and a page's whole history.

    Stores stamp whole seconds, so all requests for a page within a second see
    the same.  Only distinct (page, second) pairs are looked up, and a crowd that
    watches one page adds nothing to the ordered steps.
    """
    ranked = visits if "rank" in visits.columns else newest_ranks(visits)
    pages = pages.withColumn("second", F.date_trunc("second", "requested_at"))
    with_rank = asof_latest(
        pages.select("url", "second").distinct(), ranked, "url", "second", "interval_time", ["rank"], prefix="_vis_"
    ).where(F.col("_vis_rank").isNotNull())
    with_base = asof_latest(
        with_rank, baselines_above(baselines, floor), "url", "second", "time", ["average"], prefix="_base_"
    )
    wanted = pages.join(with_base, ["url", "second"]).select(
        "request_id",
        "url",
        F.col("_base_average").alias("average"),
        F.explode(
            F.sequence(F.col("_vis_rank"), F.col("_vis_rank") + F.col("points") - 1)
        ).alias("rank"),
    )
    return wanted.join(ranked, ["url", "rank"]).select(
        "request_id",
        "url",
        display_label("interval_time", offset_hours).alias("label"),
        "visits",
        "average",
    )
