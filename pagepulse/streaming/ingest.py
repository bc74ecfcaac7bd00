"""Streaming ingest of the message log.

One query reads the log as a stream and hands each record on once
(``records.each_new_record``).  Each micro-batch is parsed once and written to
three tables:

* ``hits``: every accepted record, with its identity, arrival time and hit;
* ``quarantine``: every rejected record with the first failing check;
* ``counts``: the batch's 5-second page counts, as increments.

Every table keeps one partition folder per micro-batch, written with
overwrite.  A batch that is replayed after a failure, even one interrupted
half-way through its writes, replaces its own folders and nothing else, so
the tables are exactly-once without a transactional sink.  The count of a key
is the sum of its increments over batches; counting increments instead of
keeping running totals in state means late hits are never dropped from the
counts, however late they arrive.  ``update_site_counts`` and
``update_site_hits`` fold finished batches into tables with one row per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators import logs
from pagepulse.operators.stores import HIT_KEY, last_write
from pagepulse.operators.windows import windowed_visits
from pagepulse.sources import keyed
from pagepulse.streaming.records import each_new_record

HITS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("starttime", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("interval_time", T.TimestampType()),
        T.StructField("visits", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


@dataclass(frozen=True)
class IngestTables:
    """Folders of one ingest deployment; all below one shared work folder.

    Counts go by ``counted_by``: a hit's own time, or ``kafka_time`` for the
    window in which it arrived.
    """

    root: str
    counted_by: str = "starttime"

    @property
    def hits(self) -> str:
        return f"{self.root}/hits"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def site_hits(self) -> str:
        return f"{self.root}/site-hits"

    @property
    def site_counts(self) -> str:
        return f"{self.root}/site-counts"


def write_ingest_batch(batch: DataFrame, batch_id: int, tables: IngestTables) -> None:
    """Write one micro-batch's hits, rejects and count increments.

    The parsed batch is kept for the three writes, without the payload and the
    texts that none of them stores.
    """
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    parsed = [*logs.RECORD_ID, "kafka_time", "ip", "starttime", "url", line, "reason"]
    classified = logs.classify(batch).select(*parsed).persist()
    try:
        hits = classified.where(F.col("reason").isNull()).select(
            *logs.RECORD_ID, "kafka_time", "ip", "starttime", "url"
        )
        keyed.write_batch(hits, tables.hits, "batch", batch_id)
        rejects = classified.where(F.col("reason").isNotNull()).select(
            *logs.RECORD_ID, "kafka_time", "line", "reason"
        )
        keyed.write_batch(rejects, tables.quarantine, "batch", batch_id)
        keyed.write_batch(windowed_visits(hits, time_col=tables.counted_by), tables.counts, "batch", batch_id)
    finally:
        classified.unpersist()


def start_ingest(
    log_stream: DataFrame,
    tables: IngestTables,
    available_now: bool = True,
    processing_time: str = "5 seconds",
    batch_writer: Callable[[DataFrame, int, IngestTables], None] = write_ingest_batch,
) -> StreamingQuery:
    """Start the ingest query; it resumes from its checkpoint if present.

    ``batch_writer`` writes one micro-batch; callers may wrap the default to
    add side outputs, as long as the wrapper stays idempotent per batch id.
    """
    return each_new_record(
        log_stream, tables.root, lambda df, bid: batch_writer(df, bid, tables), available_now, processing_time
    )


def read_hits(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The hits table: one row per accepted record."""
    stored = keyed.read_log(spark, tables.hits, HITS_SCHEMA)
    return stored.drop("batch")


def read_quarantine(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The quarantine table: one row per rejected record with its reason."""
    stored = keyed.read_log(spark, tables.quarantine, QUARANTINE_SCHEMA)
    return stored.drop("batch")


def read_counts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """The counts table: per (url, interval_time) the sum of its increments."""
    stored = keyed.read_log(spark, tables.counts, COUNTS_SCHEMA)
    return stored.groupBy("url", "interval_time").agg(F.sum("visits").cast("bigint").alias("visits"))


def update_site_counts(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Upsert the counts of batches since the last call into a table keyed by page and window."""
    return keyed.fold_batches(
        keyed.read_log(spark, tables.counts, COUNTS_SCHEMA),
        tables.site_counts,
        "interval_time",
        lambda rows: rows.groupBy("url", "interval_time").agg(F.sum("visits").alias("visits")),
    )


def update_site_hits(spark: SparkSession, tables: IngestTables) -> DataFrame:
    """Upsert the hits of batches since the last call into a table keyed by page and second.

    The hit that arrived last stays, whichever batch brought it; ties go to the greatest ip.
    """
    hits = keyed.read_log(spark, tables.hits, HITS_SCHEMA).select("url", "starttime", "ip", "kafka_time", "batch")
    return keyed.fold_batches(
        hits,
        tables.site_hits,
        "starttime",
        lambda rows: last_write(rows, HIT_KEY, ["kafka_time"], ["ip"]).select("url", "starttime", "ip", "kafka_time"),
    )
