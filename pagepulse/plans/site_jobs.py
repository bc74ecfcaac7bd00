"""The whole system from the message log to the dashboard.

``log_to_dashboard`` builds the hit, count and baseline tables in one batch run.
``lasting_site_tables`` keeps the first two up to date over many streaming runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import logs, serving, stores
from pagepulse.operators.baselines import baseline_history
from pagepulse.operators.windows import windowed_visits
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources.messages import log_stream
from pagepulse.sources.tables import read_table
from pagepulse.streaming import ingest, jobs


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def log_to_dashboard(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Write hits, 5-second counts and minute baselines of the log; return every page's chart.

    The log is parsed once; counts go by arrival, baselines by the stored hits.
    """
    work = work_dir or new_work_dir(spark, "site")
    accepted = logs.accepted_hits(read_table(use_utc(spark), root, "log_messages")).drop("source")
    accepted = _stored(accepted, f"{work}/accepted")
    hits = _stored(stores.collapse_hits(accepted).drop("writes"), f"{work}/hits")
    counts = _stored(windowed_visits(accepted, time_col="kafka_time"), f"{work}/counts")
    baselines = _stored(baseline_history(hits, collapse=False), f"{work}/baselines")
    return serving.series_with_baseline(counts, baselines)


def update_site_tables(spark: SparkSession, landing: str, topics: str, work: str) -> DataFrame:
    """Take in what has landed since the last run; return the hits table.

    The counts table is kept beside it, by the windows in which hits arrived.
    Without new records neither changes.
    """
    tables = ingest.IngestTables(work, counted_by="kafka_time")
    jobs.run_to_end(ingest.start_ingest(log_stream(spark, "parquet", topics=topics, path=landing), tables))
    ingest.update_site_counts(spark, tables)
    return ingest.update_site_hits(spark, tables).drop("kafka_time")


def lasting_site_tables(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Hits per page and second after two runs, the log arriving in two parts.

    The log lands half by half, as a bus would deliver it, and each run extends
    the tables of the one before.
    """
    work = work_dir or new_work_dir(use_utc(spark), "site-tables")
    log = read_table(use_utc(spark), root, "log_messages")
    topics = ",".join(sorted(r.topic for r in log.select("topic").distinct().collect()))
    middle = log.agg(F.percentile_approx("kafka_time", 0.5)).first()[0]
    first_half = F.coalesce(F.col("kafka_time") <= F.lit(middle), F.lit(True))
    for part in (first_half, ~first_half):
        log.where(part).write.mode("append").parquet(f"{work}/landing")
        hits = update_site_tables(spark, f"{work}/landing", topics, f"{work}/tables")
    return hits
