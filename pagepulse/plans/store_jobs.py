"""Jobs over the three keyed stores (hits, 5-second counts, baselines).

The stores are write logs; these jobs resolve them to their current content
and answer the lookups the dashboard and the baseline run make.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.serving import display_label
from pagepulse.functions.wire import encode_hit
from pagepulse.operators import serving, stores
from pagepulse.operators.windows import WINDOW_SECONDS, ranked_newest_first, windowed_visits
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources import keyed
from pagepulse.sources.tables import HIT_STORE, read_table

# Range the baseline run at 00:05 scans: strictly between these stamps (UTC).
RANGE_LO = dt.datetime(2025, 11, 2, 0, 3, 0)
RANGE_HI = dt.datetime(2025, 11, 2, 0, 4, 0)

# Page whose full count history is looked up.
HISTORY_URL = "http://news.example/page7"

# Catalogue section whose pages are selected as a table of pages.
CHOSEN_SECTION = "tech"

# Point count as a user typed it, read as the dashboard reads it.
TYPED_POINTS = " 42 "

# Source field written into re-published wire lines.
PUBLISH_SOURCE = "1"

# Newest hit-store batches that compaction leaves as written: ten minutes of them.
OPEN_BATCHES = 120


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), root, name)


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return stores.current_visits(_table(spark, root, "visit_store"))


def _baselines(spark: SparkSession, root: str) -> DataFrame:
    return stores.current_baselines(_table(spark, root, "baseline_store"))


def current_hits(spark: SparkSession, root: str) -> DataFrame:
    """Current hit store: last write per (url, starttime)."""
    return stores.current_hits(_table(spark, root, "hit_store"))


def current_visits(spark: SparkSession, root: str) -> DataFrame:
    """Current count store: last write per (url, interval_time)."""
    return _visits(spark, root)


def current_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Current baseline store: last write per (url, time)."""
    return _baselines(spark, root)


def upsert_hit_store(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Apply all of the hit store's batches to a lasting keyed table and return it.

    Per (url, starttime) the largest batch wins, then the greatest ip.  With a
    ``work_dir`` that holds the table of an earlier run, that table is extended.
    """
    batches = _table(spark, root, "hit_store").select(*HIT_STORE.fieldNames())
    path = f"{work_dir or new_work_dir(spark, 'hit-table')}/hits"
    return keyed.extend_table(batches, path, stores.HIT_KEY, ["batch_id"], ["ip"])


def hits_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored hit rows strictly inside the range one baseline run scans."""
    return stores.hits_in_range(_table(spark, root, "hit_store"), RANGE_LO, RANGE_HI)


def page_history(spark: SparkSession, root: str) -> DataFrame:
    """All current 5-second counts of one page, matched exactly."""
    visit_log = _table(spark, root, "visit_store").where(F.col("url") == HISTORY_URL)
    return stores.current_visits(visit_log).select("url", "interval_time", "visits")


def baselines_above_floor(spark: SparkSession, root: str) -> DataFrame:
    """Current baselines strictly above the dashboard's floor."""
    return serving.baselines_above(_baselines(spark, root)).select("url", "time", "average")


def select_pages_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts of the pages chosen from the catalogue by section.

    Pages are chosen first, so only their writes are resolved.
    """
    chosen = _table(spark, root, "site_pages").where(F.col("section") == CHOSEN_SECTION)
    written = _table(spark, root, "visit_store").join(chosen.select("url"), "url", "left_semi")
    return stores.current_visits(written).join(chosen.select("url", "page"), "url").select(
        "url", "page", "interval_time", "visits"
    )


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each page's current counts ranked from newest (1) to oldest."""
    return ranked_newest_first(_visits(spark, root), "interval_time").select(
        "url", "interval_time", "visits", F.col("rank").cast("int").alias("rank")
    )


def latest_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each page's newest 100 current counts."""
    return serving.latest_visits(_visits(spark, root), 100).select("url", "interval_time", "visits")


def latest_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each page's newest current baseline above the floor."""
    return serving.latest_baseline(_baselines(spark, root))


def recent_points(spark: SparkSession, root: str) -> DataFrame:
    """Each page's newest N counts, N typed by a user and clamped to 10..100."""
    return serving.recent_points(_visits(spark, root), TYPED_POINTS).select(
        "url", "interval_time", "visits"
    )


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Chart label of every current count."""
    return _visits(spark, root).select("url", "interval_time", display_label("interval_time").alias("label"))


def batch_write_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per hit-store batch: rows, distinct rows, keys and keys overwritten later."""
    return stores.batch_write_stats(_table(spark, root, "hit_store"))


def encode_hits(spark: SparkSession, root: str) -> DataFrame:
    """Every stored hit row with its wire line."""
    return _table(spark, root, "hit_store").select(
        "url",
        "starttime",
        "ip",
        encode_hit(F.lit(PUBLISH_SOURCE), F.col("starttime"), F.col("ip"), F.col("url")).alias("line"),
    )


def publish_lines(lines: DataFrame, fmt: str, options: dict[str, str], path: str | None = None) -> None:
    """Send each line as one unkeyed message.

    ``fmt="kafka"`` writes the line as the record value with no key; ``"text"``
    writes one line per message into a folder.
    """
    out = lines.select(F.col("line").alias("value"))
    writer = out.write.format(fmt).options(**options)
    if fmt == "text":
        writer.mode("overwrite").save(path)
    else:
        writer.save()


def publish_log(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Publish the hit store's current content as wire lines, one per hit."""
    current = stores.current_hits(_table(spark, root, "hit_store"))
    lines = current.select(
        encode_hit(F.lit(PUBLISH_SOURCE), F.col("starttime"), F.col("ip"), F.col("url")).alias("line")
    )
    out = f"{work_dir or new_work_dir(spark, 'published')}/lines"
    publish_lines(lines, "text", {}, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def recount_visits(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Recount 5-second counts from the current hit store and upsert them.

    The count table starts as the count store's current content.  The
    recount is merged into it as one more batch, numbered after every batch
    already there, so it wins on each key it covers; the merged table is a new
    version of a lasting table: running again on the same ``work_dir`` extends
    it.  Returns the recounted rows as written.
    """
    hits = stores.current_hits(_table(spark, root, "hit_store"))
    store = _table(spark, root, "visit_store")
    current = stores.current_visits(store)
    last = store.agg(F.max("batch_id")).first()[0]
    next_batch = 0 if last is None else last + 1
    recount = windowed_visits(hits).select(
        "url", "interval_time", "visits", F.lit(next_batch).cast("bigint").alias("batch_id")
    )
    path = f"{work_dir or new_work_dir(spark, 'count-table')}/counts"
    written = keyed.extend_table(recount, path, stores.VISIT_KEY, ["batch_id"], ["visits"], start=current)
    return written.where(F.col("batch_id") == next_batch).select("url", "interval_time", "visits")


def visit_store_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per page and window: the live count, a recount of the hit store, and their difference.

    Live stamps are the writer's clock and belong to the window that closed
    last.  ``written`` counts every hit the store was given, ``kept`` those
    that no later write of the same second replaced.
    """
    closed = F.timestamp_seconds(F.floor(F.unix_micros("interval_time") / (WINDOW_SECONDS * 1_000_000)) * WINDOW_SECONDS)
    nothing = F.lit(0).cast("bigint")
    live = _visits(spark, root).select(
        "url", closed.alias("interval_time"), F.col("visits").alias("live"), nothing.alias("written"), nothing.alias("kept")
    )
    hits = _table(spark, root, "hit_store").groupBy("url", "starttime", "ip", "batch_id").agg(F.lit(1).alias("one"))
    seconds = hits.groupBy("url", "starttime").agg(F.count(F.lit(1)).alias("n"))
    recount = seconds.groupBy("url", F.window("starttime", f"{WINDOW_SECONDS} seconds").alias("w")).agg(
        F.sum("n").alias("written"), F.count(F.lit(1)).alias("kept")
    )
    both = live.unionByName(recount.select("url", F.col("w.end").alias("interval_time"), nothing.alias("live"), "written", "kept"))
    return (
        both.groupBy("url", "interval_time")
        .agg(*[F.sum(c).alias(c) for c in ("live", "written", "kept")])
        .withColumn("drift", F.col("live") - F.col("written"))
    )


def hit_store_compaction(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write the hit store as a resolved snapshot and the newest batches; return both.

    Readers resolve this store like the full log and get the same content.
    """
    path = f"{work_dir or new_work_dir(spark, 'compacted')}/hits"
    stores.compact_hits(_table(spark, root, "hit_store"), OPEN_BATCHES).write.partitionBy("folded").parquet(path)
    stored = spark.read.schema("url string, starttime timestamp, ip string, batch_id bigint, folded boolean")
    return stored.parquet(path).select("url", "starttime", "ip", "batch_id", "folded")
