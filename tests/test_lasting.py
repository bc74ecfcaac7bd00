"""Tables that several runs extend, and time parameters on machines anywhere."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagepulse.operators import baselines, stores
from pagepulse.plans import baseline_jobs, site_jobs, store_jobs, stream_jobs, traffic_jobs
from pagepulse.sources import keyed
from pagepulse.sources.tables import HIT_STORE
from pagepulse.streaming import ingest
from tests.builders import at, log, table


def test_upserting_again_leaves_the_table_unchanged(spark, data_root, work_dir):
    root = f"{data_root}/sf0.001"
    for job in (store_jobs.upsert_hit_store, store_jobs.recount_visits):
        first = sorted(map(repr, job(spark, root, f"{work_dir}/{job.__name__}").collect()))
        assert first
        assert sorted(map(repr, job(spark, root, f"{work_dir}/{job.__name__}").collect())) == first


def test_a_stopped_ingest_ends_like_an_uninterrupted_one(spark, data_root, work_dir):
    root = f"{data_root}/sf0.001"
    stream_jobs.restart_ingest(spark, root, f"{work_dir}/restarted")
    stream_jobs.stream_ingest(spark, root, f"{work_dir}/whole")
    for read in (ingest.read_hits, ingest.read_quarantine, ingest.read_counts):
        restarted = read(spark, ingest.IngestTables(f"{work_dir}/restarted/tables"))
        whole = read(spark, ingest.IngestTables(f"{work_dir}/whole"))
        assert restarted.count() == whole.count()
        assert restarted.exceptAll(whole).isEmpty()


def test_a_longer_log_lands_in_more_files(spark, tmp_path, work_dir, monkeypatch):
    monkeypatch.setattr(stream_jobs, "LANDED_RECORDS", 3)
    lines = [f"1;2018-06-27 12:00:{s:02d};10.0.0.1;u" for s in range(40)]  # made up
    pq.write_table(log(spark, lines).toArrow(), tmp_path / "log_messages.parquet")
    assert stream_jobs.restart_ingest(spark, str(tmp_path), work_dir).count() == 40
    landed = spark.read.parquet(f"{work_dir}/landing").groupBy(F.input_file_name()).count()
    assert landed.agg(F.max("count")).first()[0] < 40 / 6


def test_ranges_are_utc_on_every_machine(data_root):
    script = (
        "import sys; from pyspark.sql import SparkSession; from pagepulse.plans import store_jobs, baseline_jobs;"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate();"
        "print('rows', store_jobs.hits_in_range(s, sys.argv[1]).count(), baseline_jobs.baseline_run(s, sys.argv[1]).count())"
    )
    counts = set()
    for zone in ("UTC", "America/New_York"):
        done = subprocess.run(
            [sys.executable, "-c", script, f"{data_root}/sf0.001"],
            env=os.environ | {"TZ": zone, "PYTHONPATH": os.pathsep.join(sys.path)},
            capture_output=True, text=True, check=True,
        )
        counts.add(done.stdout.split("rows")[1])
    assert len(counts) == 1 and "0" not in counts.pop().split()


def test_later_runs_extend_the_site_tables(spark, work_dir):
    url = "http://news.example/page1"
    lines = [f"1;2018-06-27 12:00:0{s};{ip};{url}" for s, ip in ((1, "a"), (1, "c"), (2, "b"), (1, "b"))]
    records = log(spark, lines)
    landing, work = f"{work_dir}/landing", f"{work_dir}/tables"

    def land_and_run(offsets):
        if offsets:
            records.where(F.col("kafka_offset").isin(offsets)).write.mode("append").parquet(landing)
        hits = site_jobs.update_site_tables(spark, landing, "other,site_log", work)
        counts = ingest.update_site_counts(spark, ingest.IngestTables(work))
        return {(r.starttime.second, r.ip) for r in hits.collect()}, sum(r.visits for r in counts.collect())

    assert land_and_run([1, 2]) == ({(1, "c"), (2, "b")}, 2)
    # An earlier hit comes late, beside a copy of a record of the first run.
    assert land_and_run([0, 1]) == ({(1, "c"), (2, "b")}, 3)
    assert land_and_run([3]) == ({(1, "b"), (2, "b")}, 4)
    version = keyed.newest_version(spark, f"{work}/site-hits")
    assert land_and_run([]) == ({(1, "b"), (2, "b")}, 4)
    assert keyed.newest_version(spark, f"{work}/site-hits") == version


def test_lasting_counts_go_by_arrival(spark, data_root, work_dir):
    root = f"{data_root}/sf0.01"
    site_jobs.lasting_site_tables(spark, root, work_dir)
    counts = ingest.update_site_counts(spark, ingest.IngestTables(f"{work_dir}/tables"))
    expected = traffic_jobs.arrival_window_visits(spark, root)
    assert counts.count() == expected.count() and counts.exceptAll(expected).isEmpty()


def _hits(spark, days, url="u", batch=1):
    rows = [(url, at(12, 0, s) + dt.timedelta(days=d), "a", batch) for d in days for s in (1, 2)]
    return table(spark, "hit_store", rows)


def _upsert(rows, path):
    return keyed.extend_table(rows, path, stores.HIT_KEY, ["batch_id"], ["ip"])


def test_a_run_writes_only_the_days_it_touches(spark, work_dir):
    path = f"{work_dir}/hits"
    _upsert(_hits(spark, range(5)).unionByName(table(spark, "hit_store", [("u", None, "a", 1)])), path)
    before = set(keyed.read_days(spark, path, HIT_STORE).inputFiles())
    out = _upsert(_hits(spark, [3], "v", 2), path)
    after = set(keyed.read_days(spark, path, HIT_STORE).inputFiles())
    assert {f.split("/day=")[1].split("/")[0] for f in before ^ after} == {"2018-06-30"}
    assert (out.count(), out.where("url = 'v'").count()) == (13, 2)
    unused = keyed.unused_folders(spark, path)
    assert len(unused) == 1 and all(unused[0].split("/rows/")[1] in f for f in before - after)


def test_folding_batches_reads_their_rows_twice(spark, work_dir):
    passed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(url):
        passed.add(1)
        return True

    def fold(batches):
        rows = batches.select("url", "starttime", "ip", F.col("batch_id").alias("batch")).where(counted("url"))
        out = keyed.fold_batches(rows, f"{work_dir}/hits", "starttime", lambda hits: hits.distinct())
        return sorted(map(tuple, out.select("url", F.dayofmonth("starttime")).distinct().collect()), key=repr)

    # Once to find their days and the last batch, once to fold them in.
    first = _hits(spark, [0, 2]).unionByName(table(spark, "hit_store", [(None, None, None, 1)]))
    assert fold(first) == [("u", 27), ("u", 29), (None, None)]
    assert passed.value == 2 * 5
    both = first.unionByName(_hits(spark, [2, 3], "v", 2))
    assert fold(both) == fold(both) == [("u", 27), ("u", 29), ("v", 29), ("v", 30), (None, None)]
    assert keyed.last_batch(spark, f"{work_dir}/hits") == 2 and keyed.newest_version(spark, f"{work_dir}/hits") == 1


def test_a_crash_half_way_leaves_the_old_table(spark, work_dir):
    path = f"{work_dir}/hits"
    _upsert(_hits(spark, range(2)), path)

    def fails(current, new):
        return new.withColumn("ip", F.when(F.col("url") == "v", F.raise_error(F.lit("executor lost"))).otherwise("b"))

    with pytest.raises(Exception, match="executor lost"):
        keyed.update_days(_hits(spark, [0, 1], "v").unionByName(_hits(spark, [0])), path, "starttime", fails)
    # A version that was begun but never finished doesn't count either.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=7")
    assert {tuple(r)[2:] for r in keyed.read_days(spark, path, HIT_STORE).drop("day").collect()} == {("a", 1)}
    assert _upsert(_hits(spark, [1], "v"), path).count() == 6


def test_a_late_hit_costs_one_minute_of_baselines(spark, work_dir):
    hits = _hits(spark, range(3)).unionByName(table(spark, "hit_store", [("u", at(13, 5, s), "a", 1) for s in range(1, 30)]))
    path = f"{work_dir}/baselines"
    baseline_jobs.refresh_baselines(hits, path)
    late = hits.unionByName(table(spark, "hit_store", [("u", at(13, 5, s), "a", 2) for s in range(25, 50)]))
    got = baseline_jobs.refresh_baselines(late, path)
    assert sorted(got.collect()) == sorted(baselines.baseline_history(late).collect())
    assert len(keyed.unused_folders(spark, path)) == 1
    assert sorted(baseline_jobs.refresh_baselines(late, path).collect()) == sorted(got.collect())


def test_lookups_skip_days_and_pages(spark, work_dir):
    path = f"{work_dir}/hits"
    rows = spark.range(40_000).select(
        F.format_string("http://site.example/page%04d", F.col("id") % 1000).alias("url"),
        F.timestamp_seconds(F.lit(1_530_000_000) + F.col("id") * 7).alias("starttime"), F.lit("a").alias("ip"), F.lit(1).cast("bigint").alias("batch_id"),
    )
    spark.conf.set("parquet.block.size", 20_000)
    try:
        _upsert(rows, path)
    finally:
        spark.conf.unset("parquet.block.size")
    store = keyed.read_days(spark, path, HIT_STORE)

    def scanned(df):
        plan = df._jdf.queryExecution().executedPlan()
        df._jdf.queryExecution().toRdd().count()
        scan = plan.collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value(), scan.toString()

    one_page, _ = scanned(store.where("url = 'http://site.example/page0500'"))
    assert 0 < one_page < 20_000
    moment = dt.datetime(2018, 6, 27, 12, 2)
    run = baselines.page_baseline(store, moment)
    assert "PartitionFilters: [isnotnull(day" in run._jdf.queryExecution().toString()
    assert sorted(run.collect()) == sorted(baselines.page_baseline(rows, moment).collect()) != []
