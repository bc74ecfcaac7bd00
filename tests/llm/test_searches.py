"""Ranked search, licence scans and hard negatives against plain Python versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagepulse.llm import hard_negatives, lexical_search, licences
from pagepulse.llm.words import split_words
from tests.llm.odd_documents import documents, odd_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(docs, items, limit):
    held = [(i, Counter(words(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, frequency = sum(sum(c.values()) for _, c in held), Counter(w for _, c in held for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            norm = 100 - 25 + 25 * sum(c.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[w] + 1)))
                * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * norm))
                for w in words(text) if c[w]
            )
            if score:
                scores.append((-score, i is None, i))
        out += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:limit])]
    return sorted(out, key=repr)


def test_ranked_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    vocabulary = [f"W{i}é" for i in range(60)]
    rows = [(100 + i, " ".join(rng.choices(vocabulary, range(60, 0, -1), k=rng.randint(1, 40))), "en", "s") for i in range(700)]
    rows += [*odd_rows(), *rows[:50]]
    items = [(i, " ".join(rng.choices(vocabulary, k=9))) for i in range(12)]
    items += [(20, "The river, THE river!"), (21, None), (22, ""), (23, "nowhere"), (None, "w1é fox"), (24, "w2é")]
    queries = spark.createDataFrame([(*i, 1) for i in [*items, items[0]]], "item_id bigint, text string, doc_id int")
    for block, batch_bytes in ((4_096, 1 << 20), (37, 200)):
        got = lexical_search.rank_documents(documents(spark, rows), queries, 5, block, batch_bytes)
        assert sorted(map(tuple, got.collect()), key=repr) == ranked([r[:2] for r in rows], items, 5)
    nothing = documents(spark, [])
    assert lexical_search.rank_documents(nothing, queries).count() == 0
    assert lexical_search.rank_documents(documents(spark, rows), queries.limit(0)).count() == 0


def test_pair_limits_hold_and_leave_lists_unread():
    rng = np.random.default_rng(1)
    places = [np.sort(rng.choice(500, n, replace=False)) for n in (20, 25, 30, 400)]
    row = {
        "ids": np.arange(500), "lengths": np.full(500, 50), "terms": np.arange(4), "holding": np.array([len(p) for p in places]),
        "places": np.concatenate(places), "counts": rng.integers(1, 5, sum(map(len, places))),
    }
    query = lexical_search.Query(1, [0, 1, 2, 3], [1, 2, 1, 1])
    block = lexical_search.Block(row, 500, 25_000, np.array([3000, 2900, 2800, 200]), [(0, 1), (2, 3)])
    everything, scores = block.search(query, 0)
    for unit in query.pairs():
        alone = lexical_search.Query(1, [query.terms[i] for i in unit], [query.repeats[i] for i in unit])
        assert block.search(alone, 0)[1].max() <= block.limit(query, unit)
    independent = sum(block.greatest[t] * n for t, n in zip(query.terms, query.repeats))
    assert sum(block.limit(query, u) for u in query.pairs()) < independent
    floor = int(np.sort(scores)[-5])
    found, best = block.search(query, floor)
    assert set(found) == set(everything[scores >= floor]) and set(best) == set(scores[scores >= floor])


def test_licence_phrases_and_spans(spark):
    rng = random.Random(4)
    parts = ["cc by", "CC-BY", "general public license", "all rights", "reserved", "general", "cc", "All rights reserved.", "x"]
    mit = dict(licences.TEMPLATES[-4:])["mit"]
    changed = mit.replace("the Software without restriction", "the Acme Program without any restriction").upper()
    rows = [(i, " ".join(rng.choices(parts, k=30)), "en", "s") for i in range(200)]
    rows += [*odd_rows(), (900, f"hello {changed} bye", "en", "s"), (901, "cc " * 300_000 + "by", "en", "s"), (901, "Released under\nthe MIT License", "en", "s")]
    got = sorted(licences.scan_licences(documents(spark, rows)).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0, r.n_words))
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, len(words(r[1]))))
    assert len(got) == len(rows)
    for row, (doc_id, text, *_) in zip(got, rows):
        own, starts, labels = words(text), [], set()
        for phrase, label in licences.PHRASES.items():
            size = len(phrase.split())
            places = [i for i in range(len(own)) if own[i : i + size] == phrase.split()]
            starts, labels = starts + places, labels | ({label} if places else set())
        assert (row.doc_id, row.n_words, row.n_phrases) == (doc_id, len(own), len(starts))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert set(row.phrase_labels) == labels
    by_id = {(r.doc_id, r.n_words): r for r in got}
    span = by_id[900, len(words(changed)) + 2].spans
    assert [(s.label, s.first_word, s.last_word) for s in span] == [("mit", 1, len(words(changed)))] and span[0].covered > 0.9
    assert [s.label for s in by_id[901, 5].spans] == ["mit"]
    assert by_id[1, len(words(odd_rows()[0][1]))].best < 0.8
    assert licences.scan_licences(documents(spark, [])).count() == 0


def test_automaton_knows_every_run_and_its_places():
    rng = random.Random(5)
    texts = [[w for p in split_words(" ".join(rng.choices("abc", k=rng.randint(1, 25)))) for w in p] for _ in range(30)]
    automaton = licences.Automaton()
    automaton.add(texts)
    places = {}
    for number, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start, len(text)):
                places.setdefault(tuple(text[start : end + 1]), set()).add((number, end))
    for run, ends in places.items():
        state = 0
        for word in run:
            state = automaton.steps[state][word]
        assert set(automaton.ends[state]) == ends


@pytest.mark.parametrize("spread", [1, 20])
def test_hard_negatives_equal_comparing_all_pairs(spark, spread):
    rng = np.random.default_rng(6)
    data = rng.standard_normal((900, 12)) * rng.uniform(0.2, spread, (900, 1)) * np.geomspace(4, 0.1, 12)
    data[300:500] = data[300]  # a large group of copies
    labels = rng.integers(0, 4, 900)
    labels[:3] = [7, 8, 8]  # anchors with no positive or one
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(data, labels))]
    odd = [None, [], [float("nan")] * 12, [float("inf")] * 12, [None] * 12]
    extra = [(1_000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, data[0].tolist(), 1, "x"), (1_010, data[0].tolist(), None, "x")]
    zeros = (1_020, [0.0] * 12, 2, "x")
    frame = spark.createDataFrame([*rows, *extra, zeros, rows[20], rows[301]], "vec_id bigint, embedding array<double>, label int, score string")
    asked = F.col("vec_id").isin(0, 1, 1_010, 1_020) | (F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(frame, asked).collect()))

    ids, labels = np.append(np.arange(900), 1_020), np.append(labels, 2)
    whole = np.floor(256 * np.vstack([data, np.zeros(12)])).astype("i8")
    expected = []
    for a in [i for i, own in enumerate(ids) if own in (0, 1, 1_020) or own % 10 == 0]:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort([ids, -scores]) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected += [tuple(map(int, (ids[a], ids[p], r + 1, ids[i], scores[p], scores[i]))) for r, i in enumerate(fits[:3])]
    assert got == sorted(expected)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), asked).count() == 0


def test_focus_coordinates_prune_only_what_cannot_score(spark):
    rng = np.random.default_rng(8)
    whole = (rng.standard_normal((600, 8)) * [900, 300, 100, 50, 9, 9, 9, 9]).astype("i8")
    orders = np.argsort(whole / np.linalg.norm(whole, axis=1)[:, None], axis=0, kind="stable").T.astype("i2")
    bucket = hard_negatives.Bucket(np.arange(600), np.zeros(600), whole.ravel(), orders.ravel())
    visited = 0
    for anchor in whole[:50]:
        scores = whole @ anchor
        wanted = int(np.sort(scores)[-4])
        places = np.arange(600)[bucket.reachable(anchor, float(np.linalg.norm(anchor)), wanted, 3)]
        assert set(np.flatnonzero(scores >= wanted)) <= set(places)
        visited += len(places)
    assert visited < 0.7 * 50 * 600
