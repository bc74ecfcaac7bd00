"""Baseline jobs: one run, the whole history, the scheduled minutes and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import baselines, logs, stores
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources import keyed
from pagepulse.sources.tables import read_table

# Moment of the single baseline run (UTC).
AS_OF = dt.datetime(2025, 11, 2, 0, 5, 0)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(use_utc(spark), root, name)


def _write_and_read(spark: SparkSession, rows: DataFrame, name: str, work_dir: str | None) -> DataFrame:
    """Write baselines to the lasting table, in place of those of the same minutes."""
    path = f"{work_dir or new_work_dir(spark, name)}/baselines"
    return keyed.replace_stamps(rows.select("url", "time", "average"), path, "time")


def refresh_baselines(hits: DataFrame, path: str) -> DataFrame:
    """Bring the baseline table at ``path`` up to date with the hit store; return it.

    Only minutes in which hits were written since the last call are counted
    again, so a late hit costs one minute, not the history.  On a hit store kept
    by ``day``, only the days of those minutes are read.
    """
    done = keyed.last_batch(hits.sparkSession, path)
    hits = hits.withColumn("minute", F.date_trunc("minute", "starttime"))
    new = hits if done is None else hits.where(F.col("batch_id") > done)
    touched = [c for c in ("day", "minute") if c in hits.columns]
    rows = baselines.baseline_history(hits.join(new.select(*touched).distinct(), touched, "left_semi"))
    last = new.agg(F.max("batch_id")).first()[0]
    return keyed.replace_stamps(rows, path, "time", batch=done if last is None else last)


def baseline_run(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """One baseline run at a fixed moment, written to the baseline table."""
    rows = baselines.page_baseline(_table(spark, root, "hit_store"), AS_OF)
    return _write_and_read(spark, rows, "baseline-run", work_dir)


def baseline_backfill(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Every baseline the minute-by-minute run would produce, in one job."""
    rows = baselines.baseline_history(_table(spark, root, "hit_store"))
    return _write_and_read(spark, rows, "baseline-backfill", work_dir)


def scheduled_baselines(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Baselines of exactly the minutes whose scheduled run succeeded."""
    rows = baselines.scheduled_baselines(
        _table(spark, root, "hit_store"), _table(spark, root, "baseline_schedule")
    )
    return _write_and_read(spark, rows, "baseline-scheduled", work_dir)


def true_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """True mean 5-second count over the lagged minute, from the parsed log."""
    hits = logs.accepted_hits(_table(spark, root, "log_messages"))
    return baselines.true_mean_baseline(hits, AS_OF)


def baseline_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each stored baseline of a scheduled minute beside its recomputed value."""
    schedule = _table(spark, root, "baseline_schedule").select("run_id", "scheduled_for")
    stored = (
        stores.current_baselines(_table(spark, root, "baseline_store"))
        .join(schedule, "run_id")
        .groupBy("url", "scheduled_for")
        .agg(F.max(F.struct("time", "average")).alias("_s"))
        .select("url", "scheduled_for", F.col("_s.average").alias("stored"))
    )
    recomputed = baselines.baseline_history(_table(spark, root, "hit_store")).select(
        "url", F.col("time").alias("scheduled_for"), F.col("average").alias("recomputed")
    )
    return (
        stored.join(recomputed, ["url", "scheduled_for"], "left")
        .withColumn("recomputed", F.coalesce("recomputed", F.lit(0)).cast("bigint"))
        .withColumn("agrees", F.col("stored") == F.col("recomputed"))
    )


def retried_runs(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled minutes that needed more than one attempt, and what they left."""
    schedule = _table(spark, root, "baseline_schedule")
    minutes = (
        schedule.groupBy("scheduled_for")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("attempt", "state")).alias("_last"),
            F.min("started_at").alias("first_start"),
            F.max("ended_at").alias("last_end"),
        )
        .where(F.col("attempts") > 1)
        .select(
            "scheduled_for", "attempts", F.col("_last.state").alias("final_state"), "first_start", "last_end"
        )
    )
    written = (
        _table(spark, root, "baseline_store")
        .select("run_id", "url", "time")
        .join(schedule.select("run_id", "scheduled_for"), "run_id")
        .groupBy("scheduled_for")
        .agg(
            F.count_distinct("url", "time").alias("rows_written"),
            F.count_distinct("time").alias("times_written"),
        )
    )
    return (
        minutes.join(written, "scheduled_for", "left")
        .withColumn("rows_written", F.coalesce("rows_written", F.lit(0)).cast("bigint"))
        .withColumn("times_written", F.coalesce("times_written", F.lit(0)).cast("bigint"))
    )


def schedule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes of the scheduled range without a successful baseline run.

    The minute grid is generated in hour chunks so no single array spans the
    whole range.
    """
    schedule = _table(spark, root, "baseline_schedule")
    per_minute = schedule.groupBy(F.col("scheduled_for").alias("minute")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("state") == "success", 1).otherwise(0)).alias("ok"),
    )
    span = schedule.agg(
        F.unix_seconds(F.min("scheduled_for")).alias("lo"), F.unix_seconds(F.max("scheduled_for")).alias("hi")
    )
    hours = span.select(
        "lo", "hi", F.explode(F.sequence(F.lit(0), F.floor((F.col("hi") - F.col("lo")) / 3600).cast("long"))).alias("h")
    )
    start = F.col("lo") + F.col("h") * 3600
    grid = hours.select(
        F.explode(F.sequence(start, F.least(F.col("hi"), start + 3540), F.lit(60).cast("long"))).alias("s")
    ).select(F.timestamp_seconds("s").alias("minute"))
    return (
        grid.join(per_minute, "minute", "left")
        .where(F.coalesce("ok", F.lit(0)) == 0)
        .select(
            "minute",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.when(F.coalesce("attempts", F.lit(0)) == 0, "not_scheduled").otherwise("no_success").alias("reason"),
        )
    )

