"""Streaming jobs over files landed one after another.

Lines are made up for the test.  Each landed folder is written after the
previous one, so the file source sees them in arrival order.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import logs
from pagepulse.operators.windows import windowed_visits
from pagepulse.sources import keyed
from pagepulse.sources.tables import read_table, stream_folder
from pagepulse.streaming import ingest, jobs, records, state
from pagepulse.streaming.state import BlockState
from tests.builders import table

T0 = dt.datetime(2018, 6, 27, 12, 0, 0)


def _record(offset: int, line: str | None, arrival: dt.datetime, partition: int = 0):
    return ("site_log", partition, offset, arrival, None, None if line is None else line.encode())


def _hit(offset: int, second: int, url: str = "http://site.example/page1", arrival_delay: int = 1):
    t = T0 + dt.timedelta(seconds=second)
    return _record(offset, f"1;{t:%Y-%m-%d %H:%M:%S};10.0.0.1;{url}", t + dt.timedelta(seconds=arrival_delay))


def _land(spark, landing: str, files: list[list[tuple]]) -> None:
    for i, rows in enumerate(files):
        table(spark, "log_messages", rows).coalesce(1).write.parquet(f"{landing}/part-{i:03d}")


def test_update_mode_counts_with_watermark(spark, work_dir):
    files = [
        [_hit(0, 1), _hit(1, 2)],
        [_hit(2, 30)],
        [_hit(3, 31)],
        [_hit(4, 3, arrival_delay=30), _hit(5, 32)],
    ]
    _land(spark, f"{work_dir}/landing", files)
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)
    jobs.run_to_end(jobs.window_counts(source, f"{work_dir}/out", watermark="10 seconds"))
    got = sorted((r.interval_time, r.visits) for r in jobs.read_counts(spark, f"{work_dir}/out").collect())
    assert got == [(T0 + dt.timedelta(seconds=5), 2), (T0 + dt.timedelta(seconds=35), 3)]


def _odd_log_files():
    late = T0 + dt.timedelta(hours=1)
    first = [
        _hit(0, 1),
        _hit(1, 1),
        _record(2, "1;2018-06-27 12:00:02;;http://site.example/page2", T0 + dt.timedelta(seconds=3)),
        _record(3, None, T0 + dt.timedelta(seconds=3)),
    ]
    second = [
        _hit(4, 7),
        _record(5, "1;2018-11-31 12:00:00;10.0.0.9;http://site.example/page3", T0 + dt.timedelta(seconds=8)),
        _record(6, "GET /page7 HTTP/1.1", T0 + dt.timedelta(seconds=8)),
        _hit(1, 1),
    ]
    third = [
        _hit(7, 9, arrival_delay=3600),
        _record(8, "1;2018-06-27 12:00:04;10.0.0.2;http://site.example/page1;ref=3", late),
        _record(0, "1;2018-06-27 12:00:01;10.0.0.1;http://site.example/page1", T0 + dt.timedelta(seconds=2), 1),
    ]
    return [first, second, third]


def _batch_results(spark, files):
    log = table(spark, "log_messages", [r for f in files for r in f])
    hits = logs.accepted_hits(log)
    return (
        sorted(tuple(r) for r in hits.drop("source").collect()),
        sorted(tuple(r) for r in logs.quarantined(log).collect()),
        sorted(tuple(r) for r in windowed_visits(hits).collect()),
    )


def _stream_results(spark, tables):
    return (
        sorted(tuple(r) for r in ingest.read_hits(spark, tables).collect()),
        sorted(tuple(r) for r in ingest.read_quarantine(spark, tables).collect()),
        sorted(tuple(r) for r in ingest.read_counts(spark, tables).collect()),
    )


def test_ingest_equals_batch(spark, work_dir):
    files = _odd_log_files()
    _land(spark, f"{work_dir}/landing", files)
    tables = ingest.IngestTables(f"{work_dir}/tables")
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)
    jobs.run_to_end(ingest.start_ingest(source, tables))
    assert _stream_results(spark, tables) == _batch_results(spark, files)


def test_restart_after_half_written_batch(spark, work_dir):
    files = _odd_log_files()
    landing = f"{work_dir}/landing"
    tables = ingest.IngestTables(f"{work_dir}/tables")
    source = stream_folder(spark, f"{landing}/part-*", "log_messages", max_files_per_trigger=1)
    _land(spark, landing, files)

    def crash_in_second_batch(batch, batch_id, tbl):
        if batch_id == 1:
            # Part of the batch reaches the hits table, then the job dies.
            keyed.write_batch(logs.parse_hits(batch).drop("source").limit(1), tbl.hits, "batch", batch_id)
            raise RuntimeError("executor lost")
        ingest.write_ingest_batch(batch, batch_id, tbl)

    with pytest.raises(Exception):
        jobs.run_to_end(ingest.start_ingest(source, tables, batch_writer=crash_in_second_batch))
    jobs.run_to_end(ingest.start_ingest(source, tables))
    assert _stream_results(spark, tables) == _batch_results(spark, files)
    batches = spark.read.parquet(tables.hits).select("batch").distinct().count()
    jobs.run_to_end(ingest.start_ingest(source, tables))
    assert spark.read.parquet(tables.hits).select("batch").distinct().count() == batches


def test_a_parsed_batch_is_kept_without_its_payload(spark, work_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(keyed, "write_batch", lambda df, *_: plans.append(df._jdf.queryExecution().withCachedData().toString()))
    ingest.write_ingest_batch(table(spark, "log_messages", [_hit(0, 1)]), 0, ingest.IngestTables(work_dir))
    kept = [line for plan in plans for line in plan.splitlines() if "InMemoryRelation" in line]
    assert len(kept) == 3
    assert not [line for line in kept if "value#" in line or "msg_key#" in line or "time_text#" in line]


def test_replay_counts_equal_batch_counts(spark, work_dir):
    files = _odd_log_files()
    _land(spark, f"{work_dir}/landing", files)
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)
    jobs.run_to_end(jobs.complete_counts(source, f"{work_dir}/out"))
    got = sorted(tuple(r) for r in jobs.read_increments(spark, f"{work_dir}/out").collect())
    assert got == _batch_results(spark, files)[2]


@pytest.mark.parametrize("newest_first", [False, True])
def test_log_partitions_that_lag_lose_nothing(spark, work_dir, newest_first):
    # One log partition per micro-batch, each hours away from the last, with a copy in the next.
    files = []
    for hour in range(3):
        at = T0 + dt.timedelta(hours=5 * hour)
        line = f"1;{at:%Y-%m-%d %H:%M:%S};10.0.0.1;http://site.example/page1"
        files.append([_record(0, line, at, hour), _record(1, line, at, hour), _record(2, "junk", at, hour)])
    files[1].append(files[0][0])
    files = files[::-1] if newest_first else files
    _land(spark, f"{work_dir}/landing", files)
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)
    tables = ingest.IngestTables(f"{work_dir}/tables")
    jobs.run_to_end(ingest.start_ingest(source, tables))
    assert _stream_results(spark, tables) == _batch_results(spark, files)
    jobs.run_to_end(jobs.dedupe(source, f"{work_dir}/dedupe"))
    assert jobs.read_records(spark, f"{work_dir}/dedupe").count() == 9
    jobs.run_to_end(jobs.page_totals(source, f"{work_dir}/totals"))
    assert [r.hits for r in jobs.read_page_totals(spark, f"{work_dir}/totals").collect()] == [6]


def test_latest_baseline_falls_back_when_overwritten(spark, work_dir):
    t1, t2 = T0, T0 + dt.timedelta(minutes=1)
    batches = [
        [("u", t1, 7, 1), ("u", t2, 9, 2), ("v", t1, 2, 1)],
        [("u", t2, 3, 3)],
    ]
    for i, rows in enumerate(batches):
        table(spark, "baseline_store", rows).coalesce(1).write.parquet(f"{work_dir}/landing/part-{i:03d}")
    source = spark.readStream.schema(table(spark, "baseline_store", []).schema).option(
        "maxFilesPerTrigger", "1"
    ).parquet(f"{work_dir}/landing/part-*")
    jobs.run_to_end(jobs.latest_baselines(source, f"{work_dir}/out"))
    got = [tuple(r) for r in jobs.read_latest_baselines(spark, f"{work_dir}/out").collect()]
    assert got == [("u", t1, 7)]


def test_bus_records_take_the_log_schema(spark):
    from pagepulse.sources.messages import from_bus
    from pagepulse.sources.tables import SCHEMAS

    # Bus records made up for the test, in the bus's own column names.
    bus = spark.createDataFrame(
        [(b"k", b"1;2018-06-27 12:00:01;10.0.0.1;http://site.example/page1", "site_log", 3, 17, T0, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    out = from_bus(bus)
    assert out.schema == SCHEMAS["log_messages"]
    row = out.first()
    assert (row.topic, row.kafka_partition, row.kafka_offset, row.kafka_time) == ("site_log", 3, 17, T0)
    hits = logs.parse_hits(out).collect()
    assert [h.url for h in hits] == ["http://site.example/page1"]


def test_log_stream_reads_landed_files(spark, work_dir):
    from pagepulse.sources.messages import log_stream

    landing = f"{work_dir}/landing"
    _land(spark, landing, [[_hit(0, 1), _hit(1, 2)], [_hit(2, 3)]])
    stream = log_stream(spark, fmt="parquet", path=f"{landing}/part-*")
    query = (
        stream.writeStream.format("memory").queryName("landed_log").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("landed_log").count() == 3


def _visit(ip: str, offset: int, at: dt.datetime, url: str):
    return _record(offset, f"1;{at:%Y-%m-%d %H:%M:%S};{ip};{url}", at + dt.timedelta(seconds=1))


def test_live_sessions_include_open_ones(spark, work_dir):
    page = "http://site.example/page"
    files = [
        [_visit("10.0.0.1", 0, T0, page + "1"), _visit("10.0.0.1", 1, T0 + dt.timedelta(seconds=60), page + "2")],
        [_visit("10.0.0.1", 2, T0 + dt.timedelta(minutes=40), page + "1")],
        [_visit("10.0.0.2", 3, T0 + dt.timedelta(hours=3), page + "1")],
        [_visit("10.0.0.2", 4, T0 + dt.timedelta(hours=3, seconds=1), page + "1")],
    ]
    _land(spark, f"{work_dir}/landing", files)
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)
    jobs.run_to_end(jobs.sessions(source, f"{work_dir}/out"))
    got = sorted(tuple(r) for r in jobs.read_sessions(spark, f"{work_dir}/out").collect())
    assert got == [
        ("10.0.0.1", T0, T0 + dt.timedelta(seconds=60), 2, 2),
        ("10.0.0.1", T0 + dt.timedelta(minutes=40), T0 + dt.timedelta(minutes=40), 1, 1),
        ("10.0.0.2", T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=3, seconds=1), 2, 1),
    ]


def test_continuous_baselines_equal_the_batch_history(spark, work_dir):
    from pagepulse.operators.baselines import baseline_history

    def hit(url, m, s, batch):
        return (f"http://site.example/{url}", T0 + dt.timedelta(minutes=m, seconds=s), "10.0.0.1", batch)

    files = [
        [hit("page1", 0, 10, 0), hit("page1", 0, 10, 0), hit("page1", 0, 20, 0), hit("page1", 0, 0, 0), hit("page2", 0, 30, 0)],
        [hit("page1", 1, 5, 1), hit("page1", 0, 20, 1)],
        [hit("page1", 3, 0, 2)],
        [hit("page2", 5, 1, 3)],
    ]
    landing = f"{work_dir}/landing"
    for i, rows in enumerate(files):
        table(spark, "hit_store", rows).coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
    source = stream_folder(spark, f"{landing}/part-*", "hit_store", max_files_per_trigger=1)
    jobs.run_to_end(jobs.continuous_baselines(source, f"{work_dir}/out", divisor=1))
    got = sorted(tuple(r) for r in jobs.read_baselines(spark, f"{work_dir}/out").collect())
    everything = table(spark, "hit_store", [r for f in files for r in f])
    expected = sorted(tuple(r) for r in baseline_history(everything, divisor=1).collect())
    assert got == expected
    assert got == [
        ("http://site.example/page1", T0 + dt.timedelta(minutes=2), 2),
        ("http://site.example/page1", T0 + dt.timedelta(minutes=3), 1),
        ("http://site.example/page2", T0 + dt.timedelta(minutes=2), 1),
        ("http://site.example/page2", T0 + dt.timedelta(minutes=7), 1),
    ]


def test_alerts_use_the_newest_baseline_however_old(spark, work_dir):
    url1, url2 = "http://site.example/page1", "http://site.example/page2"

    def at(m, s=0):
        return T0 + dt.timedelta(minutes=m, seconds=s)

    # The second batch comes alone: its baselines are in the state, its last count before all that is kept there.
    visits = [
        [(url1, at(1), 16, 1), (url1, at(1, 5), 15, 1), (url1, at(5), 100, 2), (url2, at(1), 50, 1)],
        [(url1, at(300), 40, 9), (url1, at(300), 10, 8), (url1, at(2), 17, 9), (None, at(1), 99, 9)],
    ]
    baselines = [(url1, at(-1), 5, 0), (url1, at(0), 5, 1), (url2, at(0), 4, 1), *((url1, at(m), 3 + (m == 20), 2) for m in range(10, 240))]
    baselines.append((url1, at(20), 6, 3))
    for i, rows in enumerate(visits):
        table(spark, "visit_store", rows).coalesce(1).write.parquet(f"{work_dir}/visits/part-00{i}")
        table(spark, "baseline_store", baselines if i == 0 else []).coalesce(1).write.parquet(f"{work_dir}/baselines/part-00{i}")
        query = jobs.alerts(
            stream_folder(spark, f"{work_dir}/visits/part-*", "visit_store"),
            stream_folder(spark, f"{work_dir}/baselines/part-*", "baseline_store"),
            f"{work_dir}/out",
        )
        jobs.run_to_end(query)
    got = sorted(tuple(r) for r in jobs.read_alerts(spark, f"{work_dir}/out").collect())
    assert got == [
        (url1, at(1), 16, at(0), 5, 3.2),
        (url1, at(2), 17, at(0), 5, 3.4),
        (url1, at(5), 100, at(0), 5, 20.0),
        (url1, at(300), 40, at(20), 6, 40 / 6),
    ]


def test_live_counts_keep_every_hit_of_lagging_partitions(spark, data_root, work_dir):
    log = read_table(spark, f"{data_root}/sf0.001", "log_messages")
    parts = log.select("topic", "kafka_partition").distinct().collect()
    for i, (topic, partition) in enumerate(parts):
        own = log.where((F.col("topic") == topic) & (F.col("kafka_partition") == partition))
        own.coalesce(1).write.parquet(f"{work_dir}/landing/part-{i:03d}")
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)
    jobs.run_to_end(jobs.window_counts(source, f"{work_dir}/out"))
    got = jobs.read_counts(spark, f"{work_dir}/out")
    expected = windowed_visits(logs.accepted_hits(log))
    assert len(parts) > 1 and got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()
    assert jobs.closed_until(spark, f"{work_dir}/out") < log.agg(F.max("kafka_time")).first()[0]


def test_reading_back_offsets_costs_the_same_after_many_batches(spark, work_dir):
    schema = "topic string, kafka_partition int, kafka_offset bigint"
    state, files, expected = BlockState(spark, f"{work_dir}/ranges", records.RANGES), [], set()
    for batch in range(12):
        # Every tenth offset is missing until the last batch brings it; each batch repeats some of the one before.
        offsets = [o for o in range(9_990 + 50 * batch - 20, 9_990 + 50 * (batch + 1)) if o % 10]
        offsets = offsets if batch < 11 else range(9_960, 10_600)
        ranges = state.before([0], batch)
        files.append(len(ranges.inputFiles()))
        new = records.unseen_records(spark.createDataFrame([("t", 0, o) for o in [*offsets, offsets[0]]], schema), ranges)
        found = [r.kafka_offset for r in new.collect()]
        assert sorted(found) == sorted(set(offsets) - expected)
        expected |= set(offsets)
        added = new.select("topic", "kafka_partition", F.col("kafka_offset").alias("first"), F.col("kafka_offset").alias("last"))
        state.replace(records.merged_ranges(ranges.unionByName(added)).withColumn("block", F.lit(0)), [0], batch)
    assert len(set(files[1:])) == 1
    merged = sorted((r.first, r.last) for r in state.before([0], 12).select(F.col("first"), F.col("last")).toPandas().itertuples())
    assert merged == [(9_960, 9_999), (10_000, 10_599)]
    # A batch that runs again sees what the one before it left.
    again = BlockState(spark, f"{work_dir}/ranges", records.RANGES)
    assert again.before([0], 12).count() == 2 and again.before([5], 12).count() == 0


def test_a_batch_is_read_once_and_copies_from_long_ago_are_known(spark, work_dir, monkeypatch):
    monkeypatch.setattr(records, "OFFSETS_PER_SLICE", 10)
    monkeypatch.setattr(records, "SLICES_PER_BLOCK", 1)
    monkeypatch.setattr(state, "RECENT_BATCHES", 1)
    # The last but one repeats records of the first, beside a new one of its block; the last brings only copies.
    offsets = [[0, 1, 3], [10, 11], [20, 21, 21], [0, 2, 3, 30], [1, 10]]
    _land(spark, f"{work_dir}/landing", [[_hit(o, o % 60) for o in file] for file in offsets])
    passed, found = spark.sparkContext.accumulator(0), {}

    @F.udf("boolean")
    def counted(offset):
        passed.add(1)
        return True

    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages", max_files_per_trigger=1)

    def keep(new, batch_id):
        found[batch_id] = sorted(r.kafka_offset for r in new.collect())

    jobs.run_to_end(records.each_new_record(source.where(counted("kafka_offset")), f"{work_dir}/out", keep))
    assert found == {0: [0, 1, 3], 1: [10, 11], 2: [20, 21], 3: [2, 30], 4: []}
    assert passed.value == sum(map(len, offsets))
    # Another run knows the blocks of this one.
    _land(spark, f"{work_dir}/more", [[_hit(o, 1) for o in (1, 2, 30, 31)]])
    more = stream_folder(spark, f"{work_dir}/{{landing,more}}/part-*", "log_messages")
    jobs.run_to_end(records.each_new_record(more, f"{work_dir}/out", keep))
    assert found[5] == [31]


def test_the_running_ingest_takes_in_what_lands(spark, work_dir):
    tables = ingest.IngestTables(f"{work_dir}/tables")
    _land(spark, f"{work_dir}/landing", [[_hit(0, 1)]])
    source = stream_folder(spark, f"{work_dir}/landing/part-*", "log_messages")
    query = ingest.start_ingest(source, tables, available_now=False, processing_time="5 seconds")
    try:
        query.processAllAvailable()
        table(spark, "log_messages", [_hit(0, 1), _hit(1, 2)]).coalesce(1).write.parquet(f"{work_dir}/landing/part-001")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(r.kafka_offset for r in ingest.read_hits(spark, tables).collect()) == [0, 1]


def test_strict_parsing_fails_on_the_first_bad_line(spark):
    good, bad = _hit(0, 1), _record(1, "GET /page7 HTTP/1.1", T0)
    assert logs.parse_hits(table(spark, "log_messages", [good]), strict=True).count() == 1
    with pytest.raises(Exception, match="rejected log record: no_url"):
        logs.parse_hits(table(spark, "log_messages", [good, bad]), strict=True).collect()
