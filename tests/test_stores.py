"""Resolving write logs of keyed stores, and the keyed-table writer."""

from __future__ import annotations

from pagepulse.operators import stores
from pagepulse.sources import keyed
from pagepulse.sources.tables import HIT_STORE
from tests.builders import at, table


def test_last_write_per_key_with_ip_tie_break(spark):
    rows = [
        ("u1", at(12, 0, 0), "b", 1),
        ("u1", at(12, 0, 0), "a", 2),
        ("u1", at(12, 0, 0), None, 2),
        ("u1", at(12, 0, 0), "", 2),
        ("u1", at(12, 0, 1), None, 3),
        ("u1", at(12, 0, 1), None, 3),
        ("u1", at(12, 0, 1, 5000), "x", 1),
        ("U1", at(12, 0, 0), "z", 9),
    ]
    got = sorted(stores.current_hits(table(spark, "hit_store", rows)).collect())
    assert [tuple(r) for r in got] == [
        ("U1", at(12, 0, 0), "z", 9),
        ("u1", at(12, 0, 0), "a", 2),
        ("u1", at(12, 0, 1), None, 3),
        ("u1", at(12, 0, 1, 5000), "x", 1),
    ]


def test_empty_ip_beats_null(spark):
    rows = [("u", at(12, 0, 0), None, 1), ("u", at(12, 0, 0), "", 1)]
    assert stores.current_hits(table(spark, "hit_store", rows)).first().ip == ""


def test_upsert_is_idempotent_under_replays(spark, work_dir):
    first = table(spark, "hit_store", [("u", at(12, 0, 0), "a", 1), ("v", at(12, 0, 0), "b", 1)])
    later = table(spark, "hit_store", [("u", at(12, 0, 0), "c", 2)])

    def upserted(folder, *batches):
        for batch in batches:
            out = keyed.extend_table(batch, f"{work_dir}/{folder}", stores.HIT_KEY, ["batch_id"], ["ip"])
        return out

    once = upserted("once", first.unionByName(later))
    stepwise = upserted("stepwise", first, later)
    replayed = upserted("replayed", later, first, later.unionByName(later), first)
    expected = [("u", at(12, 0, 0), "c", 2), ("v", at(12, 0, 0), "b", 1)]
    for got in (once, stepwise, replayed):
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_merge_offers_every_write_once(spark):
    current = table(spark, "hit_store", [("u", at(12, 0, 0), "a", 1)])
    older = table(spark, "hit_store", [("u", at(12, 0, 0), "z", 0), ("w", at(12, 0, 0), None, 0)])
    merged = keyed.merge(current, older, stores.HIT_KEY, ["batch_id"], ["ip"])
    assert merged.columns == HIT_STORE.fieldNames()
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("u", at(12, 0, 0), "a", 1),
        ("w", at(12, 0, 0), None, 0),
    ]


def test_batch_write_stats(spark):
    rows = [
        ("u", at(12, 0, 0), "a", 1),
        ("u", at(12, 0, 0), "a", 1),
        ("u", at(12, 0, 0), None, 1),
        ("u", at(12, 0, 0), None, 1),
        ("v", at(12, 0, 0), "a", 1),
        ("u", at(12, 0, 0), "b", 2),
    ]
    got = {r.batch_id: tuple(r)[1:] for r in stores.batch_write_stats(table(spark, "hit_store", rows)).collect()}
    assert got == {1: (5, 3, 2, 1), 2: (1, 1, 1, 0)}


def test_collapse_keeps_last_written(spark):
    hits = spark.createDataFrame(
        [
            ("t", 0, 1, at(12, 0, 5), "1", "10.0.0.1", at(12, 0, 0), "u"),
            ("t", 0, 2, at(12, 0, 6), "1", "10.0.0.0", at(12, 0, 0), "u"),
            ("t", 1, 1, at(12, 0, 6), "1", "10.0.0.0", at(12, 0, 0), "u"),
        ],
        "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, "
        "source string, ip string, starttime timestamp, url string",
    )
    once = stores.collapse_hits(hits)
    assert [tuple(r) for r in once.collect()] == [("u", at(12, 0, 0), "10.0.0.0", 3)]
