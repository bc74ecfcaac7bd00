"""Reading the page-hit message log as a stream, from a message bus or files.

A message-bus source (format ``kafka``) yields its own column names; they are
renamed to the log table's, so every downstream transform sees one schema
whether the records come live from the bus, from landed Parquet files, or
from a batch table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import SCHEMAS

# Topics the producers write page hits to, separated by commas.
DEFAULT_TOPICS = "site_log"

# Bus column -> log-table column.
BUS_COLUMNS = {
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_time",
    "key": "msg_key",
    "value": "value",
}


def from_bus(records: DataFrame) -> DataFrame:
    """Rename a message-bus record frame to the log table's columns and types."""
    schema = SCHEMAS["log_messages"]
    return records.select(
        *[F.col(src).cast(schema[dst].dataType).alias(dst) for src, dst in BUS_COLUMNS.items()]
    )


def log_stream(
    spark: SparkSession,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    topics: str = DEFAULT_TOPICS,
    path: str | None = None,
) -> DataFrame:
    """The message log as a streaming DataFrame with the log table's schema.

    ``topics`` lists the subscribed topics, separated by commas.
    ``fmt="kafka"`` connects with the given ``options``; the offsets a query has read are
    kept in its checkpoint, so a restarted query resumes where it stopped.
    ``fmt="parquet"`` reads log records landed as files below ``path``.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", topics)
        opts.setdefault("startingOffsets", "earliest")
        return from_bus(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(SCHEMAS["log_messages"]).options(**opts)
    return reader.format(fmt).load(path).where(F.col("topic").isin(topics.split(",")))
