"""Streaming jobs run end to end: read a table folder as a stream until no data
is left, then return the table the stream maintained.

``root`` is any folder that receives ``<table>*.parquet`` files: a landing
folder in production, or a data folder holding one file per table.  Work
folders (checkpoints and output tables) go below the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import stores
from pagepulse.session import new_work_dir, use_utc
from pagepulse.sources.tables import read_table, stream_folder, stream_table
from pagepulse.streaming import ingest, jobs

# Log records that one landed file holds, about.
LANDED_RECORDS = 500_000


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or new_work_dir(spark, name)


def stream_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the log stream into hits, quarantine and count tables; return hits."""
    tables = ingest.IngestTables(_work(use_utc(spark), "ingest", work_dir))
    jobs.run_to_end(ingest.start_ingest(stream_table(spark, root, "log_messages"), tables))
    ingest.update_site_counts(spark, tables)
    return ingest.read_hits(spark, tables)


def restart_ingest(spark: SparkSession, root: str, work_dir: str | None = None, batches: int = 6) -> DataFrame:
    """Stop the log's ingest while it runs, restart it, and return its hits.

    The log is landed as files of bounded size, which are read in about
    ``batches`` batches, however long the log is.  The running query is stopped once it has finished a batch; the next start
    resumes from its checkpoint, and one more start finds nothing to do.
    """
    work = _work(use_utc(spark), "restart-ingest", work_dir)
    log = read_table(spark, root, "log_messages")
    files = max(batches, log.count() // LANDED_RECORDS)
    log.repartitionByRange(files, "kafka_time").write.parquet(f"{work}/landing")
    source = stream_folder(spark, f"{work}/landing", "log_messages", max_files_per_trigger=-(-files // batches))
    tables = ingest.IngestTables(f"{work}/tables")
    query = ingest.start_ingest(source, tables)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    for _ in range(2):
        jobs.run_to_end(ingest.start_ingest(source, tables))
    return ingest.read_hits(spark, tables)


def stream_window_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Live event-time counts, a one-minute watermark per log partition; return the count table."""
    work = _work(use_utc(spark), "window-counts", work_dir)
    jobs.run_to_end(jobs.window_counts(stream_table(spark, root, "log_messages"), work))
    return jobs.read_counts(spark, work)


def stream_arrival_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Counts by arrival time from the log stream; return the count table."""
    work = _work(use_utc(spark), "arrival-counts", work_dir)
    jobs.run_to_end(jobs.arrival_counts(stream_table(spark, root, "log_messages"), work))
    return jobs.read_increments(spark, work)


def replay_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Replay the whole log as a finite stream and keep complete counts."""
    work = _work(use_utc(spark), "replay-counts", work_dir)
    jobs.run_to_end(jobs.complete_counts(stream_table(spark, root, "log_messages"), work))
    return jobs.read_increments(spark, work)


def stream_rejects(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Quarantine unparsable records from the log stream; return the quarantine."""
    work = _work(use_utc(spark), "rejects", work_dir)
    jobs.run_to_end(jobs.quarantine(stream_table(spark, root, "log_messages"), work))
    return jobs.read_quarantine(spark, work)


def stream_dedupe(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Emit each log record once; return the appended records."""
    work = _work(use_utc(spark), "dedupe", work_dir)
    jobs.run_to_end(jobs.dedupe(stream_table(spark, root, "log_messages"), work))
    return jobs.read_records(spark, work)


def stream_page_totals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running hit totals per page; return the totals table."""
    work = _work(use_utc(spark), "page-totals", work_dir)
    jobs.run_to_end(jobs.page_totals(stream_table(spark, root, "log_messages"), work))
    return jobs.read_page_totals(spark, work)


def stream_visit_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Apply the count store's write stream to a keyed table; return the table."""
    work = _work(use_utc(spark), "visit-upsert", work_dir)
    jobs.run_to_end(jobs.visit_upsert(stream_table(spark, root, "visit_store"), work))
    return jobs.read_visit_table(spark, work)


def stream_latest_baseline(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep each page's newest baseline above 4 current; return that table."""
    work = _work(use_utc(spark), "latest-baseline", work_dir)
    jobs.run_to_end(jobs.latest_baselines(stream_table(spark, root, "baseline_store"), work))
    return jobs.read_latest_baselines(spark, work)


def stream_dashboard(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Keep every page's chart ready as counts and baselines stream in; return all charts.

    A chart is read from one row per page instead of the whole stores.
    """
    work = _work(use_utc(spark), "dashboard", work_dir)
    for query in jobs.live_charts(stream_table(spark, root, "visit_store"), stream_table(spark, root, "baseline_store"), work):
        jobs.run_to_end(query)
    return jobs.read_charts(spark, work)


def stream_publish(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream stored hits out as wire lines; return the lines sent."""
    work = _work(use_utc(spark), "publish", work_dir)
    jobs.run_to_end(jobs.publish(stream_table(spark, root, "hit_store"), work))
    return spark.read.text(f"{work}/lines").withColumnRenamed("value", "line")


def stream_request_serving(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Answer streamed dashboard requests from the stored counts and baselines."""
    work = _work(use_utc(spark), "serving", work_dir)
    visits = stores.current_visits(read_table(spark, root, "visit_store"))
    baselines = stores.current_baselines(read_table(spark, root, "baseline_store"))
    query = jobs.serve_requests(stream_table(spark, root, "dashboard_requests"), visits, baselines, work)
    jobs.run_to_end(query)
    return jobs.read_answers(spark, work)


def stream_alerts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Alerts from joining the count stream with the baseline stream."""
    work = _work(use_utc(spark), "alerts", work_dir)
    query = jobs.alerts(
        stream_table(spark, root, "visit_store"), stream_table(spark, root, "baseline_store"), work
    )
    jobs.run_to_end(query)
    return jobs.read_alerts(spark, work)


def stream_sessions(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Visitor sessions from the log stream with 30-minute gaps."""
    work = _work(use_utc(spark), "sessions", work_dir)
    jobs.run_to_end(jobs.sessions(stream_table(spark, root, "log_messages"), work))
    return jobs.read_sessions(spark, work)


def stream_baselines(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Lagged one-minute baselines computed continuously from the hit store stream."""
    work = _work(use_utc(spark), "stream-baselines", work_dir)
    jobs.run_to_end(jobs.continuous_baselines(stream_table(spark, root, "hit_store"), work))
    return jobs.read_baselines(spark, work)
