"""Chats, vectors and URLs against plain Python versions."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from pagepulse.llm import chat, link_trust, nearest

EVENTS = "conv_id bigint, message_id bigint, seq bigint, role string, kind string, text string, turns string"


def test_events_fold_into_messages_and_read_back(spark):
    # Made-up chat with texts that look like turn marks.
    marks = "\\<|end|><|start|>assistant<|message|>\\"
    events = [
        (1, 1, 1, "user", "delta", "old"), (1, 1, 2, "user", "edit", marks), (1, 1, 3, "user", "delta", "!"),
        (1, 2, 4, "assistant", "delta", "draft"), (1, 2, 5, "assistant", "regenerate", "ignored"),
        (1, 2, 6, "assistant", "delta", "a"), (1, 2, 7, "assistant", None, marks), (1, 2, 7, "assistant", "delta", None),
        (1, 3, 8, None, "delta", None), (None, 1, None, "assistant", "edit", "alone"),
    ]
    out = {r.conv_id: r for r in chat.digest_conversations(spark.createDataFrame([(*e, "x") for e in events], EVENTS)).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert (out[1].n_turns, out[1].turns_sha256) == (3, sha(f"user\n{marks}!\nassistant\na{marks}\n\n\n"))
    assert (out[1].loss_chars, out[1].loss_sha256) == (len(marks) + 1, sha("a" + marks))
    assert out[1].formatted_chars == len(out[1].formatted)
    assert out[None].turns_sha256 == sha("assistant\nalone\n")
    assert chat.digest_conversations(spark.createDataFrame([], EVENTS)).count() == 0


def test_nearest_vectors_reach_the_exact_ones(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((3_000, 16)) * rng.uniform(0.5, 2, (3_000, 1))
    data[1_000:2_000] = data[1_000]  # a large group of copies: ties go to the smaller id
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16]
    rows = [(i, v.tolist(), i) for i, v in enumerate(data)] + [(5_000 + 20 * i, v, 0) for i, v in enumerate(odd)] + [(40, data[40].tolist(), 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {}
    for r in nearest.nearest_vectors(frame, F.col("vec_id") % 20 == 0, 20, block=256).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3_000, 20))
    hits = 0
    for q, own in found.items():
        scores = (data * data[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort([np.arange(3_000), -scores])[:20]
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert np.allclose([s for _, _, s in own], scores[[v for _, v, _ in own]], rtol=0, atol=1e-12)
        hits += len(set(best.tolist()) & {v for _, v, _ in own})
    assert hits / (20 * len(found)) >= 0.9
    few = nearest.nearest_vectors(frame.where("vec_id < 3"), F.lit(True))
    assert few.count() == 6
    assert nearest.nearest_vectors(frame.where("vec_id > 4999"), F.lit(True)).count() == 0


def test_near_copies_do_not_hide_farther_neighbours(spark):
    rng = np.random.default_rng(7)
    data = np.repeat(rng.standard_normal((3_000, 12)), 3, axis=0) + 1e-4 * rng.standard_normal((9_000, 12))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id bigint, embedding array<double>")
    sampled = set(nearest.fit_tables(nearest.usable_vectors(frame), 4, 3).sample_ids.tolist())
    # Queries whose copy is in the sample; two of the four neighbours are no copies.
    asked = [i for i in range(0, 9_000, 3) if sampled & {i + 1, i + 2}][:300]
    hits = 0
    found = nearest.nearest_vectors(frame, F.col("vec_id").isin(asked), 4).collect()
    for q in asked:
        scores = data @ data[q]
        scores[q : q + 3] = -np.inf
        hits += len(set(np.argsort(-scores)[:2].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits / (2 * len(asked)) >= 0.85


def test_rules_and_trust(spark):
    rules = [link_trust.Rule("allow", "good.example"), link_trust.Rule("block", "good.example", "/ads"), link_trust.Rule("block", "bad.example")]
    link = lambda u: f'<p><A class="x" HREF="{u}">'
    pages = [
        (1, "https://WWW.Good.example/a?x#y", link("http://friend.example/")), (2, "http://good.example/ads/1", ""),
        (3, "http://notgood.example", link("http://bad.example/x")), (4, "http://friend.example/p", ""),
        (5, None, None), (6, "no scheme/at all", link("/local")), (7, "http://bad.example?q", ""), (7, "http://bad.example/", ""),
    ]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, trust string")
    out = link_trust.judge_urls(frame, link_trust.page_links(frame), rules)
    got = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in out.collect()), key=repr)
    assert got == sorted([
        (1, "www.good.example", "/a", "good.example/", "allow"), (2, "good.example", "/ads/1", "good.example/ads", "block"),
        (3, "notgood.example", "", None, "block"), (4, "friend.example", "/p", None, "allow"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow"),
        (7, "bad.example", "", None, "block"), (7, "bad.example", "/", "bad.example/", "block"),
    ], key=repr)
    assert link_trust.judge_urls(frame.limit(0), link_trust.page_links(frame.limit(0)), rules).count() == 0


def test_trust_reaches_the_end_of_long_chains(spark):
    rng = np.random.default_rng(9)
    links = [(f"c{i}", f"c{i + 1}") for i in range(40)] + [(f"r{a}", f"r{b}") for a, b in rng.integers(0, 15, (60, 2))]
    links += [("c0", "r1"), ("r2", "c5"), ("", "c1"), ("c1", "")]
    seeds = [("c0", 3, 0), ("c40", 0, 2), ("r3", 1, 1), ("", 5, 5)]
    got = link_trust.host_trust(
        spark.createDataFrame(seeds, "host string, trusted bigint, blocked bigint"), spark.createDataFrame(links, "source string, target string"), 1e-7
    )
    names = sorted({h for link in links for h in link} - {""})
    at = {h: i for i, h in enumerate(names)}
    graph = np.zeros((len(names), len(names)))
    for a, b in links:
        if a and b and a != b:
            graph[at[a], at[b]] += 1
    expected = []
    for steps, column in ((graph, 1), (graph.T, 2)):
        start = np.zeros(len(names))
        for seed in seeds[:3]:
            start[at[seed[0]]] = seed[column]
        start /= start.sum()
        shares = steps / np.maximum(steps.sum(axis=1, keepdims=True), 1)
        expected.append(np.linalg.solve(np.eye(len(names)) - 0.85 * shares.T, 0.15 * start))
    found = {r.host: (r.trust, r.distrust) for r in got.collect()}
    assert found["c40"][0] > 0 and found["c0"][1] > 0
    for host, i in at.items():
        assert np.allclose(found.get(host, (0, 0)), (expected[0][i], expected[1][i]), atol=1e-6)
