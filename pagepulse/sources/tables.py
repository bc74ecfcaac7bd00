"""Declared schemas of the monitored tables and their batch and stream readers.

Tables are read with their declared schema, never an inferred one, so a
malformed file fails loudly instead of silently changing types.  Readers take
the folder holding ``<name>.parquet`` as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

HIT_STORE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("starttime", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

VISIT_STORE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("interval_time", T.TimestampType()),
        T.StructField("visits", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

BASELINE_STORE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("average", T.LongType()),
        T.StructField("run_id", T.LongType()),
    ]
)

BASELINE_SCHEDULE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scheduled_for", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

DASHBOARD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("num_points", T.StringType()),
        T.StructField("page_names", T.ArrayType(T.StringType())),
    ]
)

SITE_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("page", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "log_messages": LOG_MESSAGES,
    "hit_store": HIT_STORE,
    "visit_store": VISIT_STORE,
    "baseline_store": BASELINE_STORE,
    "baseline_schedule": BASELINE_SCHEDULE,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "site_pages": SITE_PAGES,
}


def table_path(root: str, name: str) -> str:
    """Location of a table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table of a data or landing folder.

    Everything in ``root`` named ``<name>*.parquet`` belongs to the table: single
    files, files that keep arriving, and folders of part files.
    """
    return stream_folder(spark, f"{root.rstrip('/')}/{name}*.parquet", name, max_files_per_trigger)


def stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
