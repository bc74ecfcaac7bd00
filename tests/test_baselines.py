"""Baseline arithmetic: strict bounds, distinct seconds, integer division."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pagepulse.operators import baselines
from tests.builders import at, table


def _hits(spark):
    rows = []
    for s in range(0, 61):
        rows += [("p1", at(12, 0, 0) + dt.timedelta(seconds=s), f"ip{k}", 1) for k in range(3)]
    rows += [("p2", at(12, 0, s), "ip", 1) for s in range(1, 31)]
    rows += [("p3", at(12, 0, s), "ip", 1) for s in range(1, 30)]
    rows += [("p4", at(12, 0, s), "ip", 1) for s in range(1, 6)]
    rows += [("p5", at(12, 0, 0), "ip", 1), ("p5", at(12, 1, 0), "ip", 1)]
    # A replayed write of the same hit must not count twice.
    rows += [("p2", at(12, 0, 1), "ip", 2)]
    return table(spark, "hit_store", rows)


def test_default_run(spark):
    got = {r.url: r.average for r in baselines.page_baseline(_hits(spark), at(12, 2, 0)).collect()}
    assert got == {"p1": 9, "p2": 5, "p3": 4, "p4": 0}


def test_true_mean(spark):
    got = {r.url: r.average for r in baselines.true_mean_baseline(_hits(spark), at(12, 2, 0)).collect()}
    # 3 hits in each of seconds 0..59 (61 seconds minus the end bound) over 12 windows.
    assert got["p1"] == 15
    assert got["p2"] == 2 and got["p3"] == 2 and got["p4"] == 0 and got["p5"] == 0


def test_history_equals_run_at_every_minute(spark):
    hits = _hits(spark)
    history = baselines.baseline_history(hits)
    for minute in range(0, 4):
        as_of = at(12, minute, 0)
        run = sorted(tuple(r) for r in baselines.page_baseline(hits, as_of).collect())
        hist = sorted(tuple(r) for r in history.where(F.col("time") == as_of).collect())
        assert run == hist


def test_scheduled_keeps_only_successful_minutes(spark):
    schedule = table(
        spark,
        "baseline_schedule",
        [
            (1, at(12, 2, 0), 1, "failed", at(12, 2, 1), at(12, 2, 2)),
            (2, at(12, 2, 0), 2, "success", at(12, 2, 8), at(12, 2, 9)),
            (3, at(12, 3, 0), 1, "running", at(12, 3, 1), None),
        ],
    )
    got = baselines.scheduled_baselines(_hits(spark), schedule)
    assert {r.time for r in got.collect()} == {at(12, 2, 0)}
