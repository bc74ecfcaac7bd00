"""Sketch estimates, samples and models checked against exact brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagepulse.operators import logs
from pagepulse.operators.windows import windowed_visits
from pagepulse.plans import estimate_jobs, graph_jobs, traffic_jobs
from pagepulse.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def hits(spark, root):
    cached = logs.accepted_hits(read_table(spark, root, "log_messages")).cache()
    yield cached
    # Later plan checks must see the scan, not this cached relation.
    cached.unpersist()


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def test_distinct_visitors_within_five_percent(spark, root, hits):
    exact = (
        hits.select("url", _trim(F.col("ip")).alias("ip"))
        .where("ip != ''")
        .groupBy("url")
        .agg(F.count_distinct("ip").alias("exact"), F.count("*").alias("hits"))
    )
    est = estimate_jobs.approx_distinct_visitors(spark, root)
    joined = est.join(exact, ["url", "hits"], "full").collect()
    assert joined and all(r.visitors is not None and r.exact is not None for r in joined)
    assert all(abs(r.visitors - r.exact) <= 0.05 * r.exact for r in joined)


def _exact_quantile(values: list[float], r: float) -> float:
    k = min(max(math.ceil(r * len(values)), 1), len(values))
    return values[k - 1]


def test_delay_quantiles_rank_bounds(spark, root, hits):
    delay = (F.unix_micros("kafka_time") - F.unix_micros("starttime")) / F.lit(1e6)
    exact = {
        (r.topic, r.kafka_partition): sorted(r.d)
        for r in hits.groupBy("topic", "kafka_partition").agg(F.collect_list(delay).alias("d")).collect()
    }
    for r in estimate_jobs.delay_quantiles(spark, root).collect():
        values = exact[(r.topic, r.kafka_partition)]
        assert r.hits == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _exact_quantile(values, q - 0.01) <= got <= _exact_quantile(values, q + 0.01)


def test_visit_count_quantiles_rank_bounds(spark, root, hits):
    exact = {
        r.url: sorted(r.v)
        for r in windowed_visits(hits).groupBy("url").agg(F.collect_list("visits").alias("v")).collect()
    }
    rows = estimate_jobs.visit_count_quantiles(spark, root).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[r.url]
        assert r.windows == len(values)
        for q, got in ((0.5, r.median), (0.95, r.p95)):
            assert _exact_quantile(values, q - 0.01) <= got <= _exact_quantile(values, q + 0.01)


def test_heavy_hitters_membership(spark, root, hits):
    n = hits.count()
    exact = {r.url: r["count"] for r in hits.groupBy("url").count().collect()}
    got = {r.url: r.hits_est for r in estimate_jobs.approx_top_pages(spark, root).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_sample_size_and_membership(spark, root, hits):
    n = hits.count()
    sample = estimate_jobs.sampled_hits(spark, root)
    rows = sample.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    ids = [(r.topic, r.kafka_partition, r.kafka_offset) for r in rows]
    assert len(ids) == len(set(ids))
    population = hits.drop("source")
    assert sample.exceptAll(population).count() == 0


def test_components_cross_long_chains_in_few_rounds(spark, work_dir):
    # Made-up visits: each address links two neighbours of a chain of 200 pages.
    order = [(37 * i) % 200 for i in range(200)]
    rows = [(f"p{order[i + k]:03}", f" ip{i} ") for i in range(199) for k in (0, 1)]
    rows += [("alone", ""), ("alone", None), ("p000", "ip0"), ("q", "only")]
    got = graph_jobs.components(spark.createDataFrame(rows, "url string, ip string"), work_dir).collect()
    expected = {(f"p{i:03}", "p000", 200, 199) for i in range(200)} | {("alone", "alone", 1, 0), ("q", "q", 1, 1)}
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert len([name for name in os.listdir(work_dir) if name.startswith("round-")]) < 30


def test_components_match_union_find(spark, root, hits, work_dir):
    rows = hits.select("url", _trim(F.col("ip")).alias("ip")).distinct().collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        find(("u", r.url))
        if r.ip:
            a, b = find(("u", r.url)), find(("i", r.ip))
            if a != b:
                parent[a] = b
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in members.values():
        urls = sorted(n[1] for n in nodes if n[0] == "u")
        ips = [n for n in nodes if n[0] == "i"]
        for u in urls:
            expected[u] = (urls[0], len(urls), len(ips))
    got = {
        r.url: (r.component, r.urls, r.ips)
        for r in graph_jobs.components(hits.select("url", "ip"), work_dir).collect()
    }
    assert got == expected


def test_forecast_beats_flat_recent_mean(spark, root):
    pred = estimate_jobs.visit_forecast(spark, root)
    assert pred.where("predicted < 0").count() == 0
    cut = pred.agg(F.min("interval_time")).first()[0]
    history = traffic_jobs.dense_visit_series(spark, root).where(F.col("interval_time") < cut)
    recent = Window.partitionBy("url").orderBy(F.col("interval_time").desc())
    flat = (
        history.withColumn("rn", F.row_number().over(recent))
        .where("rn <= 60")
        .groupBy("url")
        .agg(F.avg("visits").alias("flat"))
    )
    scores = pred.join(flat, "url").agg(
        F.avg(F.abs(F.col("visits") - F.col("predicted"))).alias("model"),
        F.avg(F.abs(F.col("visits") - F.col("flat"))).alias("flat"),
    ).first()
    assert scores.model <= scores.flat


def test_profile_clusters_cover_every_page(spark, root, hits):
    clusters = estimate_jobs.page_profile_clusters(spark, root)
    assert clusters.count() == hits.select("url").distinct().count()
    assert {r.cluster for r in clusters.collect()} <= set(range(estimate_jobs.CLUSTERS))
