"""Chart series, per-page limits, baselines above the floor and request answers."""

from __future__ import annotations

import datetime as dt
import random


from pagepulse.operators import serving
from pagepulse.operators.asof import asof_latest
from tests.builders import table

T0 = dt.datetime(2018, 6, 27, 3, 55, 0)


def _stores(spark):
    visits = [("p1", T0 + dt.timedelta(seconds=5 * i), i + 1, 1) for i in range(120)]
    visits += [("p2", T0 + dt.timedelta(seconds=5 * i), i + 1, 1) for i in range(3)]
    base = [
        ("p1", dt.datetime(2018, 6, 27, 4, 1), 9, 1),
        ("p1", dt.datetime(2018, 6, 27, 4, 2), 5, 2),
        ("p1", dt.datetime(2018, 6, 27, 4, 3), 4, 3),
        ("p2", dt.datetime(2018, 6, 27, 4, 3), 4, 3),
        ("p3", dt.datetime(2018, 6, 27, 4, 3), 7, 3),
    ]
    v = table(spark, "visit_store", visits).drop("batch_id")
    b = table(spark, "baseline_store", base).drop("run_id")
    return v, b


def test_latest_baseline_applies_floor_before_newest(spark):
    _, b = _stores(spark)
    got = {r.url: r.average for r in serving.latest_baseline(b).collect()}
    assert got == {"p1": 5, "p3": 7}


def test_series_with_baseline(spark):
    v, b = _stores(spark)
    rows = serving.series_with_baseline(v, b, points=10).collect()
    p1 = sorted((r.label, r.visits, r.average) for r in rows if r.url == "p1")
    assert len(p1) == 10
    assert p1[0] == ("2018-06-27 00:04:10", 111, 5) and p1[-1] == ("2018-06-27 00:04:55", 120, 5)
    p2 = sorted((r.label, r.visits, r.average) for r in rows if r.url == "p2")
    assert p2 == [
        ("2018-06-26 23:55:00", 1, None),
        ("2018-06-26 23:55:05", 2, None),
        ("2018-06-26 23:55:10", 3, None),
    ]
    assert not [r for r in rows if r.url == "p3"]
    extents = {r.url: tuple(r)[1:] for r in serving.series_extents(serving.series_with_baseline(v, b)).collect()}
    assert extents["p1"] == ("2018-06-27 00:04:10", "2018-06-27 00:04:55", 111, 120)


def test_latest_visits_limits_per_page(spark):
    v, _ = _stores(spark)
    counts = {r.url: r["count"] for r in serving.latest_visits(v, 100).groupBy("url").count().collect()}
    assert counts == {"p1": 100, "p2": 3}


def test_asof_matches_brute_force_across_buckets(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    right = [("k", base + dt.timedelta(minutes=rnd.randint(0, 600)), i) for i in range(30)]
    right += [("j", base + dt.timedelta(minutes=5), 99)]
    left = [("k", base + dt.timedelta(minutes=rnd.randint(-30, 700))) for _ in range(80)]
    left += [("j", base + dt.timedelta(hours=9)), ("z", base)]
    # Ties: a left row stamped exactly at a right row matches it.
    left += [("k", right[0][1])]
    ldf = spark.createDataFrame(left, "key string, t timestamp")
    rdf = spark.createDataFrame(right, "key string, rt timestamp, v long")
    got = sorted(
        (r.key, r.t, r.m_v) for r in asof_latest(ldf, rdf, "key", "t", "rt", ["v"], prefix="m_").collect()
    )
    expected = []
    for key, t in left:
        cands = [(rt, v) for k, rt, v in right if k == key and rt <= t]
        expected.append((key, t, max(cands)[1] if cands else None))
    assert got == sorted(expected)


def test_answer_requests_matches_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2025, 11, 2)
    visits = [
        (f"u{p}", base + dt.timedelta(seconds=rnd.randint(0, 7200)), rnd.randint(1, 9))
        for p in range(3)
        for _ in range(150)
    ]
    visits = list({(u, t): (u, t, n) for u, t, n in visits}.values())
    baselines = [
        (f"u{p}", base + dt.timedelta(minutes=rnd.randint(0, 120)), rnd.randint(0, 9)) for p in range(3) for _ in range(20)
    ]
    baselines = list({(u, t): (u, t, a) for u, t, a in baselines}.values())
    requests = [
        (i, base + dt.timedelta(seconds=rnd.randint(-600, 8000)), rnd.choice([10, 20, 100]), f"u{rnd.randint(0, 3)}")
        for i in range(40)
    ]
    v = spark.createDataFrame(visits, "url string, interval_time timestamp, visits long")
    b = spark.createDataFrame(baselines, "url string, time timestamp, average long")
    pages = spark.createDataFrame(requests, "request_id long, requested_at timestamp, points long, url string")
    got = sorted(
        (r.request_id, r.url, r.label, r.visits, r.average)
        for r in serving.answer_requests(pages, v, b).collect()
    )
    expected = []
    for rid, t, n, url in requests:
        shown = sorted([x for x in visits if x[0] == url and x[1] <= t], key=lambda x: x[1], reverse=True)[:n]
        quals = [x for x in baselines if x[0] == url and x[1] <= t and x[2] > 4]
        avg = max(quals, key=lambda x: x[1])[2] if quals else None
        for _, it, vis in shown:
            expected.append((rid, url, (it - dt.timedelta(hours=4)).strftime("%Y-%m-%d %H:%M:%S"), vis, avg))
    assert got == sorted(expected)


def test_request_pages_keep_names_as_logged(spark):
    req = table(
        spark,
        "dashboard_requests",
        [(1, T0, 7, " 42 ", ["page7", "page7", None, " page7", "PAGE7"]), (2, T0, 7, None, None), (3, T0, 7, "x", [])],
    )
    got = sorted((r.request_id, r.points, r.url) for r in serving.request_pages(req).collect())
    assert got == [
        (1, 42, "http://news.example/ page7"),
        (1, 42, "http://news.example/PAGE7"),
        (1, 42, "http://news.example/page7"),
    ]
