"""Physical-plan checks: filters reach the scan, columns are pruned, per-page
limits trim before the shuffle, and traffic jobs stay free of Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import serving
from pagepulse.plans import log_jobs, serving_jobs, store_jobs, traffic_jobs


@pytest.fixture(scope="module")
def root(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_range_filter_is_pushed_to_the_scan(spark, root):
    plan = _plan(store_jobs.hits_in_range(spark, root))
    assert "GreaterThan(starttime" in plan and "LessThan(starttime" in plan


def test_page_lookup_is_pushed_to_the_scan(spark, root):
    assert "EqualTo(url,http://news.example/page7)" in _plan(store_jobs.page_history(spark, root))


def test_counting_reads_only_needed_columns(spark, root):
    plan = _plan(log_jobs.hits_per_page(spark, root))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "msg_key" not in schema and "kafka_time" not in schema


def test_per_page_limit_trims_before_shuffle(spark, root):
    plan = _plan(serving_jobs.dashboard_series(spark, root))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize(
    "job",
    [
        traffic_jobs.window_visits,
        traffic_jobs.sliding_window_visits,
        traffic_jobs.visitor_sessions,
        traffic_jobs.baseline_asof_join,
        traffic_jobs.dense_visit_series,
        traffic_jobs.ewma_traffic,
        traffic_jobs.page_burst_windows,
        serving_jobs.dashboard_refresh,
        log_jobs.log_quality_report,
    ],
)
def test_no_python_in_the_plan(spark, root, job):
    plan = _plan(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize(
    "job",
    [
        log_jobs.duplicate_deliveries,
        log_jobs.log_quality_report,
        log_jobs.hits_per_page,
        store_jobs.batch_write_stats,
        traffic_jobs.section_traffic,
        traffic_jobs.visitor_sessions,
    ],
)
def test_only_record_identities_are_repartitioned_raw(spark, root, job):
    """Explicit repartitions send raw rows to their key's task; only the
    record identity, which never repeats beyond a landed copy, may be used."""
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "REPARTITION_BY_COL" in line:
            keys = line.split("hashpartitioning(")[1].split("),")[0]
            names = [k.split("#")[0].strip() for k in keys.split(",")[:-1]]
            assert names == ["topic", "kafka_partition", "kafka_offset"], line


def test_a_busy_address_is_ordered_by_the_hour(spark, root):
    windows = [line for line in _plan(traffic_jobs.visitor_sessions(spark, root)).splitlines() if "windowspecdefinition" in line]
    raw = [w for w in windows if "starttime" in w]
    assert raw and all("_hour" in w.split("windowspecdefinition(")[1] for w in raw)


def test_repeated_requests_are_looked_up_once(spark, monkeypatch):
    looked_up, lookup = [], serving.asof_latest

    def counted(left, *args, **kwargs):
        looked_up.append(left.count())
        return lookup(left, *args, **kwargs)

    monkeypatch.setattr(serving, "asof_latest", counted)
    # Requests made up for the test: a thousand browsers watch one page.
    second = F.timestamp_seconds(F.lit(1_530_000_000))
    pages = spark.range(1_000).select(
        F.col("id").alias("request_id"), (second + F.expr("INTERVAL 0.3 SECOND")).alias("requested_at"), F.lit(10).alias("points"), F.lit("u").alias("url")
    )
    visits = spark.range(1).select(F.lit("u").alias("url"), second.alias("interval_time"), F.lit(3).alias("visits"))
    baselines = spark.range(1).select(F.lit("u").alias("url"), second.alias("time"), F.lit(7).alias("average"))
    answers = serving.answer_requests(pages, visits, baselines)
    assert answers.where("visits = 3 AND average = 7").count() == 1_000
    assert looked_up == [1, 1]
