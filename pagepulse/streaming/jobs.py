"""Structured Streaming jobs over the log and the stores.

Each job takes streaming DataFrames and a work folder below the shared
checkpoint root, keeps its checkpoint there, and writes a table that readers
resolve on read.  Running totals emitted in update mode land in per-batch
folders; the newest batch per key holds the current total, so a replayed
batch replaces its own folder and nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagepulse.functions.serving import BASELINE_FLOOR, POINTS_MAX, POINTS_MIN, display_label
from pagepulse.functions.wire import encode_hit
from pagepulse.operators import logs, serving, stores
from pagepulse.operators.asof import asof_latest
from pagepulse.operators.sessions import sessions as visitor_sessions
from pagepulse.operators.sessions import visits_per_second
from pagepulse.operators.windows import WINDOW_SECONDS, windowed_visits
from pagepulse.session import new_work_dir
from pagepulse.sources import keyed
from pagepulse.streaming.recent import RecentRows
from pagepulse.streaming.records import each_new_record
from pagepulse.streaming.state import BlockState

def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, path, "batch", batch_id)

    return write


def _resolved(spark: SparkSession, path: str, schema_ddl: str, key: list[str]) -> DataFrame:
    stored = spark.read.schema(schema_ddl + ", batch bigint").parquet(path)
    values = [c for c in stored.columns if c not in key and c != "batch"]
    return stores.last_write(stored, key, ["batch"], values).drop("batch")


def _new_records(
    log_stream: DataFrame, work: str, table: str, rows: Callable[[DataFrame], DataFrame], available_now: bool
) -> StreamingQuery:
    """Write ``rows`` of each batch's new records into ``table``, one folder per batch."""
    write = _batch_writer(f"{work}/{table}")
    return each_new_record(log_stream, work, lambda batch, bid: write(rows(batch), bid), available_now)


def window_counts(log_stream: DataFrame, work: str, watermark: str = "1 minute", available_now: bool = True) -> StreamingQuery:
    """Live 5-second event-time counts with one watermark per log partition.

    Log partitions advance at their own pace, so a hit is late only if its own
    partition had passed the end of its window by ``watermark`` before this
    batch.  The watermark follows the earlier of a hit's own time and its
    arrival: a producer whose clock is ahead cannot close every page's windows,
    and its hits still count in the window they name.  Late hits are counted
    apart, so that ``read_counts`` can leave them out or add them.
    """
    spark, partition = log_stream.sparkSession, ["topic", "kafka_partition"]
    passed = _watermarks(spark, work)
    write = _batch_writer(f"{work}/counts")
    step = WINDOW_SECONDS * 1_000_000

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = passed.before([0], batch_id)
        moment = F.least("starttime", "kafka_time")
        hits = logs.parse_hits(batch).withColumn("moment", moment)
        closes = F.timestamp_micros((F.floor(F.unix_micros("moment") / step) + 1) * step)
        late = F.coalesce(closes <= F.col("reached") - F.expr(f"INTERVAL {watermark}"), F.lit(False))
        write(windowed_visits(hits.join(before, partition, "left").withColumn("late", late), by=["late"]), batch_id)
        now = hits.select(*partition, F.col("moment").alias("reached")).unionByName(before)
        now = now.groupBy(*partition).agg(F.max("reached").alias("reached"))
        passed.replace(now.withColumn("block", F.lit(0)), [0], batch_id)

    return each_new_record(log_stream, work, apply, available_now)


def _watermarks(spark: SparkSession, work: str) -> BlockState:
    return BlockState(spark, f"{work}/_watermarks", "topic string, kafka_partition int, reached timestamp")


def arrival_counts(log_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """5-second counts by broker arrival time, kept as one increment per batch."""
    def counts(batch: DataFrame) -> DataFrame:
        return windowed_visits(logs.parse_hits(batch), time_col="kafka_time")

    return _new_records(log_stream, work, "increments", counts, available_now)


def complete_counts(log_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Event-time 5-second counts with no lateness limit, one increment per batch."""
    return _new_records(
        log_stream, work, "increments", lambda batch: windowed_visits(logs.parse_hits(batch)), available_now
    )


def read_increments(spark: SparkSession, work: str) -> DataFrame:
    """Counts per (url, interval_time): the sum of what each batch added."""
    ddl = "url string, interval_time timestamp, visits bigint, batch bigint"
    stored = spark.read.schema(ddl).parquet(f"{work}/increments")
    return stored.groupBy("url", "interval_time").agg(F.sum("visits").alias("visits"))


def read_counts(spark: SparkSession, work: str, late: bool = False) -> DataFrame:
    """Current counts of ``window_counts``, one per page and window, with or without late hits."""
    stored = spark.read.schema("url string, interval_time timestamp, late boolean, visits bigint, batch bigint")
    kept = stored.parquet(f"{work}/counts").where(F.lit(late) | ~F.col("late"))
    return kept.groupBy("url", "interval_time").agg(F.sum("visits").alias("visits"))


def closed_until(spark: SparkSession, work: str, watermark: str = "1 minute") -> dt.datetime | None:
    """Windows that end by this time are closed on every log partition."""
    slowest = _watermarks(spark, work).now().agg(F.min("reached") - F.expr(f"INTERVAL {watermark}"))
    return slowest.first()[0]


def quarantine(log_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Route every unparsable record to a quarantine table; bad rows never fail."""
    return _new_records(log_stream, work, "quarantine", logs.reject_lines, available_now)


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    ddl = "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, line string, reason string"
    return spark.read.schema(ddl + ", batch bigint").parquet(f"{work}/quarantine").drop("batch")


def dedupe(log_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Store each record once, the first time it is seen."""
    return _new_records(log_stream, work, "records", lambda batch: batch, available_now)


def read_records(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/records").drop("batch")


def page_totals(log_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Accepted hits per page, kept as one increment per batch."""
    def totals(batch: DataFrame) -> DataFrame:
        return logs.parse_hits(batch).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))

    return _new_records(log_stream, work, "totals", totals, available_now)


def read_page_totals(spark: SparkSession, work: str) -> DataFrame:
    """Hits per page over all batches."""
    stored = spark.read.schema("url string, hits bigint, batch bigint").parquet(f"{work}/totals")
    return stored.groupBy("url").agg(F.sum("hits").alias("hits"))


def visit_upsert(visit_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Apply the count store's write stream to a table keyed by (url, interval_time).

    Rows land per stream batch; readers keep the row of the largest store
    batch per key, so writes arriving out of order or twice change nothing.
    """
    writer = visit_stream.writeStream.foreachBatch(_batch_writer(f"{work}/visits"))
    return _run(writer, f"{work}/_checkpoint", available_now)


def read_visit_table(spark: SparkSession, work: str) -> DataFrame:
    stored = spark.read.schema(
        "url string, interval_time timestamp, visits bigint, batch_id bigint, batch bigint"
    ).parquet(f"{work}/visits")
    return stores.current_visits(stored.drop("batch"))


def _baseline_state(spark: SparkSession, work: str, floor: int) -> RecentRows:
    return RecentRows(spark, f"{work}/baselines", floor=floor)


def latest_baselines(baseline_stream: DataFrame, work: str, floor: int = 4, available_now: bool = True) -> StreamingQuery:
    """Keep each page's newest baselines up to date, one row per page.

    A row that overwrites the shown baseline with a value at or below the floor
    makes room for the page's previous baseline above it.
    """
    state = _baseline_state(baseline_stream.sparkSession, work, floor)
    writes = baseline_stream.select("url", "time", F.col("run_id").alias("version"), F.col("average").alias("value"))
    return _run(writes.writeStream.foreachBatch(state.update), f"{work}/_checkpoint", available_now)


def read_latest_baselines(spark: SparkSession, work: str, floor: int = 4) -> DataFrame:
    latest = _baseline_state(spark, work, floor).newest_above_floor()
    return latest.select("url", "time", F.col("value").alias("average"))


def live_charts(visit_stream: DataFrame, baseline_stream: DataFrame, work: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep what the dashboard shows, the newest counts and baselines, in one row per page each."""
    counts = visit_stream.select(
        "url", F.col("interval_time").alias("time"), F.col("batch_id").alias("version"), F.col("visits").alias("value")
    )
    state = RecentRows(visit_stream.sparkSession, f"{work}/counts/newest", keep=POINTS_MAX)
    return [
        _run(counts.writeStream.foreachBatch(state.update), f"{work}/counts/_checkpoint", available_now),
        latest_baselines(baseline_stream, work, BASELINE_FLOOR, available_now),
    ]


def read_charts(spark: SparkSession, work: str, points: int = POINTS_MIN) -> DataFrame:
    """Every page's chart as ``serving.series_with_baseline`` returns it, from one row per page."""
    shown = RecentRows(spark, f"{work}/counts/newest", keep=POINTS_MAX).state.now()
    shown = shown.select("url", F.explode(F.slice("recent", 1, points)).alias("p"))
    base = read_latest_baselines(spark, work, BASELINE_FLOOR).select("url", "average")
    return shown.join(base, "url", "left").select(
        "url", display_label("p.time").alias("label"), F.col("p.value").alias("visits"), "average"
    )


def publish(hit_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Stream stored hits back out as wire lines, one message per stored row.

    The text file sink records committed batches, so a restart on the same
    checkpoint sends nothing twice.  A Kafka sink takes the same ``value``
    column with no key.
    """
    lines = hit_stream.select(
        encode_hit(F.lit("1"), F.col("starttime"), F.col("ip"), F.col("url")).alias("value")
    )
    writer = lines.writeStream.format("text").option("path", f"{work}/lines").outputMode("append")
    return _run(writer, f"{work}/_checkpoint", available_now)


def serve_requests(
    request_stream: DataFrame, visits: DataFrame, baselines: DataFrame, work: str, available_now: bool = True
) -> StreamingQuery:
    """Answer refresh requests as they arrive from the static resolved stores.

    The stores are resolved and ranked once, when the stream starts.  A batch
    then takes only the rows of the pages that it asks for.

    A logged copy of a request gets the same answer from static stores, so
    copies in later batches are dropped on read and no request is ever too late.
    """

    spark = request_stream.sparkSession
    folder = new_work_dir(spark, "serving")
    serving.newest_ranks(visits).write.parquet(f"{folder}/visits")
    baselines.write.parquet(f"{folder}/baselines")

    def answer(batch: DataFrame, batch_id: int) -> None:
        pages = serving.request_pages(batch.dropDuplicates(["request_id"]))
        asked = pages.select("url").distinct()
        stores = [spark.read.parquet(f"{folder}/{name}").join(asked, "url", "left_semi") for name in ("visits", "baselines")]
        keyed.write_batch(serving.answer_requests(pages, *stores), f"{work}/answers", "batch", batch_id)

    writer = request_stream.writeStream.foreachBatch(answer)
    return _run(writer, f"{work}/_checkpoint", available_now)


def read_answers(spark: SparkSession, work: str) -> DataFrame:
    ddl = "request_id bigint, url string, label string, visits bigint, average bigint, batch bigint"
    return spark.read.schema(ddl).parquet(f"{work}/answers").drop("batch").dropDuplicates(
        ["request_id", "url", "label"]
    )


def alerts(
    visit_stream: DataFrame,
    baseline_stream: DataFrame,
    work: str,
    factor: int = 3,
    floor: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Hold each new count to the newest baseline above the floor before it, however old.

    Both streams run through one query.  A batch first takes in its baselines
    and then compares its counts, so a count never waits.  An alert stays even
    if its count is corrected later.
    """
    spark = visit_stream.sparkSession
    state = _baseline_state(spark, work, floor)
    counts = visit_stream.select(
        F.lit(True).alias("counted"), "url", F.col("interval_time").alias("time"),
        F.col("batch_id").alias("version"), F.col("visits").alias("value"),
    )
    baselines = baseline_stream.select(
        F.lit(False).alias("counted"), "url", "time", F.col("run_id").alias("version"), F.col("average").alias("value")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.update(batch.where(~F.col("counted")).drop("counted"), batch_id)
        new = stores.last_write(batch.where("counted"), ["url", "time"], ["version"], ["value"])
        new = new.select("url", F.col("time").alias("interval_time"), F.col("value").alias("visits"), "version").persist()
        try:
            shown = state.known_for(new.select("url", F.col("interval_time").alias("time"))).where(F.col("value") > floor)
            shown = shown.select("url", F.col("time").alias("baseline_time"), F.col("value").alias("average"))
            held = asof_latest(new, shown, "url", "interval_time", "baseline_time", ["average"])
            raised = held.where(F.col("visits") > factor * F.col("average"))
            raised = raised.withColumn("ratio", F.col("visits") / F.col("average"))
            keyed.write_batch(raised, f"{work}/alerts", "batch", batch_id)
        finally:
            new.unpersist()

    return _run(counts.unionByName(baselines).writeStream.foreachBatch(apply), f"{work}/_checkpoint", available_now)


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    """One alert per page and window, for the last count written there."""
    ddl = (
        "url string, interval_time timestamp, visits bigint, version bigint, baseline_time timestamp, "
        "average bigint, ratio double, batch bigint"
    )
    stored = spark.read.schema(ddl).parquet(f"{work}/alerts")
    values = ["visits", "baseline_time", "average", "ratio"]
    return stores.last_write(stored, ["url", "interval_time"], ["version", "batch"], values).drop("version", "batch")


def sessions(log_stream: DataFrame, work: str, available_now: bool = True) -> StreamingQuery:
    """Store each batch's visits per visitor, second and page for ``read_sessions``."""
    return _new_records(
        log_stream, work, "visits", lambda batch: visits_per_second(logs.parse_hits(batch)), available_now
    )


def read_sessions(spark: SparkSession, work: str) -> DataFrame:
    """Visitor sessions so far, open ones included and late hits in their place."""
    ddl = "ip string, starttime timestamp, url string, hits bigint, batch bigint"
    return visitor_sessions(spark.read.schema(ddl).parquet(f"{work}/visits"))


def continuous_baselines(
    hit_stream: DataFrame, work: str, divisor: int = 6, available_now: bool = True
) -> StreamingQuery:
    """One-minute lagged baselines computed continuously from the hit store's writes.

    Distinct (url, second) pairs of each minute are counted.  A minute shows as
    soon as it has hits and is updated until the watermark, one minute behind,
    closes it, which is the grace the scheduled run gives late hits; read the
    result with ``read_baselines``.  ``time`` is the minute's
    end plus the one-minute lag, the stamp the scheduled run would use.
    """
    distinct_seconds = (
        hit_stream.select("url", "starttime")
        .withWatermark("starttime", "1 minute")
        .dropDuplicatesWithinWatermark(["url", "starttime"])
    )
    minute = F.window("starttime", "1 minute").alias("m")
    counted = (
        distinct_seconds.where(F.date_trunc("minute", "starttime") != F.col("starttime"))
        .groupBy("url", minute)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = counted.select(
        "url",
        F.timestamp_add("MINUTE", F.lit(1), F.col("m.end")).alias("time"),
        F.call_function("div", F.col("n"), F.lit(divisor)).alias("average"),
    )
    writer = out.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{work}/baselines"))
    return _run(writer, f"{work}/_checkpoint", available_now)


def read_baselines(spark: SparkSession, work: str) -> DataFrame:
    """Baselines so far, those of minutes still open included."""
    return _resolved(spark, f"{work}/baselines", "url string, time timestamp, average bigint", ["url", "time"])
