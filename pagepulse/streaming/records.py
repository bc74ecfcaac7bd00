"""Each log record once, however late, over any number of runs.

A record is known by topic, partition and offset.  Copies can land at any
distance from each other and log partitions can lag by hours, so no watermark
may decide what is new.  Instead the offsets that were handed on are stored as
ranges: neighbouring offsets merge, and what remains is one row per gap in the
log instead of one per record.  A micro-batch rewrites only the blocks of offsets
that it touches.

A batch mostly goes on where those before it ended, so it is first held against
their blocks.  What passes shows whether it also reaches into older ones; then the
rows at hand are held against these too.  So the log is read once per micro-batch,
except for the first one after a restart, whose blocks are looked up beforehand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.streaming.state import BlockState

# Ranges end at the border of a slice, so slices of one log partition are separate tasks.
OFFSETS_PER_SLICE = 10_000
SLICES_PER_BLOCK = 100
RANGES = "topic string, kafka_partition int, first bigint, last bigint"
_SLICE = ["topic", "kafka_partition", "slice"]


def _sliced(rows: DataFrame, offset: str) -> DataFrame:
    return rows.withColumn("slice", F.floor(F.col(offset) / OFFSETS_PER_SLICE))


def unseen_records(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset is in none of the ranges, each once.

    Ranges and records of a slice pass by in the order of their offsets, and the
    end of the farthest range so far tells whether a record is known.
    """
    starts = ranges.withColumnRenamed("first", "kafka_offset")
    order = Window.partitionBy(*_SLICE).orderBy("kafka_offset", F.desc_nulls_last("last"))
    known = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, 0)) >= F.col("kafka_offset")
    copy = F.lag("kafka_offset").over(order) == F.col("kafka_offset")
    return (
        _sliced(records.unionByName(starts, allowMissingColumns=True), "kafka_offset")
        .withColumn("old", F.coalesce(known, F.lit(False)) | F.coalesce(copy, F.lit(False)))
        .where(F.col("last").isNull() & ~F.col("old"))
        .select(*records.columns)
    )


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as slices and gaps allow."""
    order = Window.partitionBy(*_SLICE).orderBy("first")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (
        _sliced(ranges, "first")
        .withColumn("starts", starts)
        .withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_SLICE, "number")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("topic", "kafka_partition", "first", "last")
    )


def each_new_record(
    log_stream: DataFrame,
    work: str,
    write: Callable[[DataFrame, int], None],
    available_now: bool = True,
    processing_time: str = "5 seconds",
) -> StreamingQuery:
    """Start a query that gives ``write`` the new records of each micro-batch.

    A batch that runs again after a failure sees the same records as new, so a
    ``write`` that replaces its own batch stays exactly-once.
    """
    seen = BlockState(log_stream.sparkSession, f"{work}/_ranges", RANGES)

    def block(offset: str):
        return F.floor(F.col(offset) / (OFFSETS_PER_SLICE * SLICES_PER_BLOCK))

    def touched_by(records: DataFrame) -> list[int]:
        return [r[0] for r in records.select(block("kafka_offset")).distinct().dropna().collect()]

    def apply(batch: DataFrame, batch_id: int) -> None:
        recent = seen.recent(batch_id)
        if recent is None:
            recent = touched_by(batch)
        new = first = unseen_records(batch, seen.before(recent, batch_id)).persist()
        try:
            touched = touched_by(new)
            older = seen.stored([b for b in touched if b not in recent], batch_id)
            if older:
                new = unseen_records(first, seen.before(older, batch_id)).persist()
                touched = touched_by(new)
                first.unpersist()
            write(new, batch_id)
            if touched:
                added = new.select("topic", "kafka_partition", *[F.col("kafka_offset").alias(c) for c in ("first", "last")])
                merged = merged_ranges(seen.before(touched, batch_id).unionByName(added)).withColumn("block", block("first"))
                seen.replace(merged, touched, batch_id)
        finally:
            new.unpersist()
            first.unpersist()

    writer = log_stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
