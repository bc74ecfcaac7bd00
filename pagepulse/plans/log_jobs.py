"""Jobs over the raw message log: decoding, parsing, quarantine and log health.

Every job takes the Spark session and the folder holding the tables, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagepulse.operators import logs
from pagepulse.operators.stores import collapse_hits as collapse_by_key
from pagepulse.session import use_utc
from pagepulse.sources.tables import read_table

# Offsets are grouped in blocks of this size when looking for gaps, so one
# busy partition of the log spreads over many tasks.
OFFSET_BLOCK = 1 << 20


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(use_utc(spark), root, "log_messages")


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return logs.accepted_hits(_log(spark, root))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct log records as UTF-8 text lines, without the message key."""
    return logs.decoded_records(_log(spark, root))


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accepted records parsed into typed page hits."""
    return _hits(spark, root)


def reject_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records that do not parse, with the first failing check."""
    return logs.quarantined(_log(spark, root))


def log_fields(spark: SparkSession, root: str) -> DataFrame:
    """Distinct decodable records split into their four text fields."""
    return logs.line_fields(_log(spark, root))


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """The typed time field of each record with at least two fields."""
    return logs.event_times(_log(spark, root))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each log record; producer resends under new offsets stay."""
    return logs.distinct_records(_log(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered as more than one record, and how far apart they arrived.

    Landed copies are dropped on the record identity first, which spreads
    evenly; the per-payload totals are then combined on the map side, so a
    payload repeated across a large share of the log (a junk line, say)
    reaches the final step as one partial row per task, never as all its
    records in one task.
    """
    records = logs.distinct_records(
        _log(spark, root)
        .where(F.col("value").isNotNull() & (F.length("value") > 0))
        .select("topic", "value", "kafka_partition", "kafka_offset", "kafka_time")
    )
    return (
        records.groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("kafka_time").alias("first_time"),
            F.max("kafka_time").alias("last_time"),
        )
        .where(F.col("copies") > 1)
    )


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition.

    Offsets are split into fixed blocks; the gap after each offset is found
    with ``lead`` inside its block, and the gap between blocks from the
    per-block extremes.  Landed copies repeat an offset and never look like a
    gap, so no separate de-duplication pass is needed.
    """
    part = ["topic", "kafka_partition"]
    offsets = _log(spark, root).select(
        *part, "kafka_offset", F.floor(F.col("kafka_offset") / OFFSET_BLOCK).alias("block")
    )
    inside = Window.partitionBy(*part, "block").orderBy("kafka_offset")
    within = (
        offsets.withColumn("next", F.lead("kafka_offset").over(inside))
        .where(F.col("next") > F.col("kafka_offset") + 1)
        .select(*part, (F.col("kafka_offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    blocks = offsets.groupBy(*part, "block").agg(
        F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")
    )
    across = (
        blocks.withColumn("next_lo", F.lead("lo").over(Window.partitionBy(*part).orderBy("block")))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select(*part, (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return within.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: rows, records, copies, accepted, rejected, late, early."""
    classified = logs.classify(_log(spark, root)).select(
        *logs.RECORD_ID, "kafka_time", "starttime", "reason"
    )
    # Partitioned on the identity first, as in record de-duplication, so the
    # per-record step sorts once, after the shuffle.
    per_record = classified.repartition(*logs.RECORD_ID).groupBy(*logs.RECORD_ID).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("kafka_time").alias("kafka_time"),
        F.first("starttime").alias("starttime"),
        F.first("reason", ignorenulls=False).alias("reason"),
    )
    accepted = F.col("reason").isNull()
    delay = F.unix_micros("kafka_time") - F.unix_micros("starttime")
    return per_record.groupBy("topic", "kafka_partition").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & (delay > 60_000_000), 1)).alias("late"),
        F.count(F.when(accepted & (delay < 0), 1)).alias("early"),
    )


def collapse_hits(spark: SparkSession, root: str) -> DataFrame:
    """What a store keyed by (url, starttime) keeps of the parsed log."""
    return collapse_by_key(_hits(spark, root))


def collapse_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the hits a store keyed by page and second would overwrite."""
    per_key = _hits(spark, root).groupBy("url", "starttime").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("url")
        .agg(F.sum("n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("keys"))
        .withColumn("lost", F.col("hits") - F.col("keys"))
        .withColumn("share_lost", F.col("lost") / F.col("hits"))
    )


def hits_per_page(spark: SparkSession, root: str) -> DataFrame:
    """Valid hits per exact URL over the whole log."""
    return _hits(spark, root).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def unknown_pages(spark: SparkSession, root: str) -> DataFrame:
    """Hit URLs that match no catalogue page, with their hit counts."""
    catalogue = read_table(spark, root, "site_pages").select("url")
    return hits_per_page(spark, root).join(catalogue, "url", "left_anti")


def idle_pages(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue pages that received no valid hit."""
    hit_urls = _hits(spark, root).select("url").distinct()
    return (
        read_table(spark, root, "site_pages")
        .select("page_id", "page", "url")
        .join(hit_urls, "url", "left_anti")
        .select("page_id", "page", "url")
    )
