"""Streams over a data folder whose tables are folders of part files.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from pagepulse.plans import stream_jobs
from pagepulse.session import new_work_dir
from tests.builders import at, log, table

PAGE = "http://news.example/page1"


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory) -> tuple[str, str]:
    """The same tables twice: each as a single file, and each as a folder."""
    lines = [f"1;2018-06-27 12:00:{s:02d};10.0.0.{s % 3};{PAGE}" for s in range(1, 31)]
    tables = {
        "log_messages": log(spark, [*lines, "no hit", None]),
        "hit_store": table(spark, "hit_store", [(PAGE, at(12, 0, s), "10.0.0.1", s // 10) for s in range(1, 31)]),
        "visit_store": table(spark, "visit_store", [(PAGE, at(12, 5, s), 10 + s, s) for s in range(0, 30, 5)]),
        "baseline_store": table(spark, "baseline_store", [(PAGE, at(12, m, 0), 4 + m, m) for m in range(4)]),
        "dashboard_requests": table(
            spark, "dashboard_requests", [(i, at(12, 5, 0) + dt.timedelta(seconds=9 * i), 1, "10", ["page1"]) for i in range(4)]
        ),
    }
    files, folders = str(tmp_path_factory.mktemp("files")), new_work_dir(spark, "folders")
    for name, rows in tables.items():
        pq.write_table(rows.toArrow(), f"{files}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{folders}/{name}.parquet")
    return files, folders


@pytest.mark.parametrize(
    "job",
    [
        stream_jobs.replay_counts,
        stream_jobs.stream_latest_baseline,
        stream_jobs.stream_dashboard,
        stream_jobs.stream_publish,
        stream_jobs.stream_alerts,
        stream_jobs.stream_arrival_counts,
        stream_jobs.stream_baselines,
        stream_jobs.stream_dedupe,
        stream_jobs.stream_ingest,
        stream_jobs.stream_page_totals,
        stream_jobs.stream_rejects,
        stream_jobs.stream_sessions,
        stream_jobs.stream_request_serving,
        stream_jobs.stream_visit_upsert,
        stream_jobs.stream_window_counts,
    ],
)
def test_folders_give_the_same_rows_as_files(spark, layouts, job):
    from_files, from_folders = [sorted(job(spark, root).collect(), key=str) for root in layouts]
    assert from_files
    assert from_folders == from_files
