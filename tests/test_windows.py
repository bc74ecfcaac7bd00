"""Tumbling, sliding and dense window counts, and the moving average."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagepulse.operators import logs
from pagepulse.operators.windows import dense_series, ewma_series, sliding_visits, windowed_visits
from pagepulse.plans import estimate_jobs, traffic_jobs
from pagepulse.sources.tables import read_table
from tests.builders import at, log, table

BASE = dt.datetime(2025, 11, 2)


def _hits(spark, n=400, seed=5):
    rnd = random.Random(seed)
    rows = [
        (rnd.choice(["a", "b", "c"]), BASE + dt.timedelta(seconds=rnd.randint(0, 900), microseconds=rnd.randint(0, 999_999)))
        for _ in range(n)
    ]
    return rows, spark.createDataFrame(rows, "url string, starttime timestamp")


def _end(t: dt.datetime, step: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    s = int((t - epoch).total_seconds() // step) * step + step
    return epoch + dt.timedelta(seconds=s)


def test_tumbling_matches_brute_force(spark):
    rows, df = _hits(spark)
    got = {(r.url, r.interval_time): r.visits for r in windowed_visits(df).collect()}
    expected: dict = {}
    for url, t in rows:
        key = (url, _end(t, 5))
        expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_sliding_counts_every_hit_twelve_times(spark):
    rows, df = _hits(spark)
    got = {(r.url, r.interval_time): r.visits for r in sliding_visits(df, 60, 5).collect()}
    expected: dict = {}
    for url, t in rows:
        last = _end(t, 5)
        for k in range(12):
            key = (url, last + dt.timedelta(seconds=5 * k))
            expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_dense_series_fills_zeros_only(spark):
    _, df = _hits(spark, n=60)
    counts = windowed_visits(df)
    dense = dense_series(counts, chunk_windows=7)
    assert sorted(dense.where(F.col("visits") > 0).collect()) == sorted(counts.collect())
    spans = dense.groupBy("url").agg(F.count("*").alias("n"), F.min("interval_time").alias("lo"), F.max("interval_time").alias("hi"))
    for r in spans.collect():
        assert r.n == (r.hi - r.lo).total_seconds() / 5 + 1


def test_zero_rows_are_made_in_many_tasks(spark):
    rows = [(f"page{i}", BASE + dt.timedelta(hours=h), 1) for i in range(100) for h in (0, 1)]
    dense = dense_series(spark.createDataFrame(rows, "url string, interval_time timestamp, visits long"))
    zeros = dense.where(F.col("visits") == 0).groupBy(F.spark_partition_id()).count().collect()
    assert len(zeros) > 4 and sum(r["count"] for r in zeros) == 100 * 719


def test_lines_are_parsed_once(spark, data_root, capsys):
    logs.parse_hits(read_table(spark, f"{data_root}/sf0.001", "log_messages")).explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1


def test_ewma_recurrence(spark):
    rows = [("a", BASE + dt.timedelta(seconds=5 * i), v) for i, v in enumerate([3, 0, 0, 5, 1])]
    df = spark.createDataFrame(rows, "url string, interval_time timestamp, visits long")
    got = [r.ewma for r in ewma_series(df).orderBy("interval_time").collect()]
    expected, prev = [], None
    for _, _, v in rows:
        prev = v if prev is None else 0.2 * v + 0.8 * prev
        expected.append(prev)
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, expected))


def test_ewma_across_blocks_matches_the_recurrence(spark):
    rnd = random.Random(11)
    rows = []
    # Series start at different places inside a block of five windows.
    for url, n, first in (("a", 37, 2), ("b", 1, 4), ("c", 12, 0), ("d", 9, 3)):
        for i in range(n):
            rows.append((url, BASE + dt.timedelta(seconds=5 * (first + i)), rnd.choice([0, 0, 1, 2, 7, 300])))
    df = spark.createDataFrame(rows, "url string, interval_time timestamp, visits long")
    got = {(r.url, r.interval_time): r.ewma for r in ewma_series(df, block_windows=5).collect()}
    expected, prev = {}, {}
    for url, t, v in rows:
        prev[url] = v if url not in prev else 0.2 * v + 0.8 * prev[url]
        expected[(url, t)] = prev[url]
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) <= 1e-9 * max(1.0, abs(expected[k])) for k in expected)


def test_late_hits_that_raise_an_alert(spark, work_dir):
    from pagepulse.plans import audience_jobs

    # Made-up hits: 15 are the threshold; page1 passes it with its sixth late hit, page2 without any.
    second, lines = "2018-06-27 12:00:01", []
    lines += [("page1", at(12, 0, 2))] * 10 + [("page1", at(12, 5, i)) for i in range(8)] + [("page2", at(12, 0, 3))] * 16
    rows = [
        ("site_log", 0, i, arrival, None, f"1;{second};10.0.0.1;http://news.example/{page}".encode())
        for i, (page, arrival) in enumerate(lines)
    ]
    table(spark, "log_messages", rows).write.parquet(f"{work_dir}/log_messages.parquet")
    baselines = [(f"http://news.example/{p}", at(11, 59, 0), 5, 1) for p in ("page1", "page2")]
    table(spark, "baseline_store", baselines).write.parquet(f"{work_dir}/baseline_store.parquet")
    got = [tuple(r) for r in audience_jobs.late_alerts(spark, work_dir).collect()]
    assert got == [("http://news.example/page1", at(12, 0, 5), 18, 5, 10, 300.0)]


def test_ewma_is_the_same_without_zero_rows(spark):
    # Made-up counts, with gaps inside a block, over a border and over whole blocks.
    stamps = [at(12, 0, 0) + dt.timedelta(seconds=5 * i) for i in (0, 1, 4, 9, 10, 31, 57)]
    counts = table(spark, "visit_store", [("u", t, i + 1, 0) for i, t in enumerate(stamps)]).drop("batch_id")
    dense = {r.interval_time: r.ewma for r in ewma_series(dense_series(counts), block_windows=5).collect()}
    sparse = {r.interval_time: r.ewma for r in ewma_series(counts, block_windows=5).collect()}
    assert len(sparse) == len(stamps)
    assert sparse == pytest.approx({t: dense[t] for t in sparse})


@pytest.fixture()
def sparse_log(spark, tmp_path) -> str:
    """A made-up log with one hit every seven minutes."""
    lines = [f"1;2018-06-27 11:{m:02d}:00;10.0.0.1;u" for m in range(0, 60, 7)]
    pq.write_table(log(spark, lines).toArrow(), tmp_path / "log_messages.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [traffic_jobs.ewma_traffic, estimate_jobs.visit_forecast])
def test_zero_rows_are_not_shuffled(spark, sparse_log, capsys, job):
    job(spark, sparse_log).explain()
    above, *below = capsys.readouterr().out.split("explode(sequence")
    assert below and "Exchange" not in above
