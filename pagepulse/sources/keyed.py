"""Keyed tables on Parquet: upserts that are idempotent by construction.

Two layouts serve two cadences.  A stream's micro-batches each land in their
own folder named by a write-order column (``write_batch``), so a replayed
batch replaces exactly its own folder; readers take, per key, the row of the
greatest write order.

Lasting tables that runs extend are kept by day (``update_days``).  A run reads
and writes only the days that its rows fall in, each to a new folder, and then
writes the next version: a small list of the folders that make up the table.
That list appears as a whole or not at all, so a run that dies half-way leaves
the table as it was, and readers of an older version keep a consistent one.
Rows of a day are sorted by the table's first column and carry a Bloom filter on
it, so that a look-up of one page skips most of a day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.operators.stores import last_write
from pagepulse.session import use_utc


def write_batch(df: DataFrame, path: str, order_col: str, order_value: int) -> None:
    """Write one batch under ``order_col=order_value``, replacing an earlier copy."""
    df.drop(order_col).write.mode("overwrite").parquet(f"{path}/{order_col}={order_value}")


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every stored write, including the order column taken from the folder names."""
    return spark.read.schema(schema).parquet(path)


def merge(
    current: DataFrame | None,
    updates: DataFrame,
    key: list[str],
    order: list[str],
    values: list[str],
) -> DataFrame:
    """Upsert ``updates`` into ``current``: per key the greatest write of both.

    The result depends only on the set of rows offered, so applying a batch
    again, or applying batches in any grouping, leaves the table unchanged.
    One shuffle on the key resolves everything; the key includes a time
    column, so a busy page spreads over many keys.
    """
    rows = updates if current is None else current.unionByName(updates)
    return last_write(rows, key, order, values).select(*updates.columns)


VERSION = "day string, part string, batch bigint"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().toString() for f in found]


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Number of the newest completely written version of the table at ``path``."""
    complete = _folders(spark, f"{path}/version=*/_SUCCESS")
    return max((int(f.split("/version=")[-1].removesuffix("/_SUCCESS")) for f in complete), default=None)


def _contents(spark: SparkSession, path: str) -> tuple[dict[str, str], int | None]:
    """The part that holds each day, and the last batch folded in."""
    version = newest_version(spark, path)
    if version is None:
        return {}, None
    rows = spark.read.schema(VERSION).parquet(f"{path}/version={version}").collect()
    return {r.day: r.part for r in rows if r.day}, max((r.batch for r in rows if r.batch is not None), default=None)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The last batch that the lasting table at ``path`` took in."""
    return _contents(spark, path)[1]


def read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The lasting table with its ``day``, by which Spark skips whole folders."""
    return _read_parts(spark, path, schema, _contents(spark, path)[0])


def _read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: dict[str, str]) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("day", T.DateType())])
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/rows/part={part}/day={day}" for day, part in sorted(parts.items())]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.names)


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that the newest version doesn't use; free to delete once no reader has an older one open."""
    used = {f"part={part}/day={day}" for day, part in _contents(spark, path)[0].items()}
    return [f for f in _folders(spark, f"{path}/rows/part=*/day=*") if "/".join(f.split("/")[-2:]) not in used]


def update_days(
    rows: DataFrame,
    path: str,
    time: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    start: DataFrame | None = None,
    batch: int | None = None,
    days: list[dt.date | None] | None = None,
) -> DataFrame:
    """Bring ``rows`` into the lasting table at ``path``; return the whole table.

    ``combine`` gets the table's rows of the days that ``rows`` touch by their
    ``time``, and the new rows, and returns what those days shall hold.
    ``start`` is the content of a table that doesn't exist yet.  ``days`` are
    those of ``rows``; a caller that knows them saves a pass over the rows.
    """
    spark, schema = use_utc(rows.sparkSession), rows.schema
    parts, _ = _contents(spark, path)
    day = F.to_date(time).alias("day")
    if days is None:
        days = [r.day for r in rows.select(day).distinct().collect()]
    touched = [NO_DAY if d is None else str(d) for d in days]
    if not parts and start is not None:
        current = start.select(*schema.names)
        touched = sorted({*touched, *(NO_DAY if r.day is None else str(r.day) for r in start.select(day).distinct().collect())})
    else:
        current = _read_parts(spark, path, schema, {d: parts[d] for d in touched if d in parts}).drop("day")
    if touched:
        part, first = uuid.uuid4().hex[:12], schema.names[0]
        (
            combine(current, rows)
            .select("*", day)
            .hint("rebalance", "day")
            .sortWithinPartitions("day", first)
            .write.partitionBy("day")
            .option(f"parquet.bloom.filter.enabled#{first}", "true")
            .parquet(f"{path}/rows/part={part}")
        )
        parts |= dict.fromkeys(touched, part)
    if touched or batch is not None:
        begun = [int(f.split("/version=")[-1]) for f in _folders(spark, f"{path}/version=*")]
        listed = [(d, p, batch) for d, p in parts.items()] or [(None, None, batch)]
        spark.createDataFrame(listed, VERSION).coalesce(1).write.parquet(f"{path}/version={max(begun, default=-1) + 1}")
    return _read_parts(spark, path, schema, parts).drop("day")


def extend_table(
    updates: DataFrame, path: str, key: list[str], order: list[str], values: list[str], start: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates`` into the lasting table at ``path``; return it.

    The last column of ``key`` is the time by which the table is kept in days.
    """
    return update_days(updates, path, key[-1], lambda current, new: merge(current, new, key, order, values), start)


def replace_stamps(rows: DataFrame, path: str, time: str, batch: int | None = None) -> DataFrame:
    """Put ``rows`` in place of all that the lasting table holds for their ``time`` stamps."""

    def replaced(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.join(new.select(time).distinct(), time, "left_anti").unionByName(new)

    return update_days(rows, path, time, replaced, batch=batch)


def fold_batches(written: DataFrame, path: str, time: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the lasting table at ``path`` up to date with a stream's batches; return it.

    ``written`` holds the stream's rows with their ``batch``.  The table knows
    the last batch in it, so only later ones are read, each counts once, and
    nothing is written when there are none.  ``combine`` reduces the old rows
    and the new ones to one per key.
    """
    spark = use_utc(written.sparkSession)
    parts, done = _contents(spark, path)
    new = written if done is None else written.where(F.col("batch") > done)
    found = new.groupBy(F.to_date(time).alias("day")).agg(F.max("batch").alias("batch")).collect()
    last, rows = max((r.batch for r in found if r.batch is not None), default=None), new.drop("batch")
    if last is None:
        return _read_parts(spark, path, rows.schema, parts).drop("day")
    return update_days(
        rows, path, time, lambda current, added: combine(current.unionByName(added)), batch=last, days=[r.day for r in found]
    )
