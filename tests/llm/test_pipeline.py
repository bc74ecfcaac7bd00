"""Odd documents through single stages and the whole pipeline; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pagepulse.llm import boilerplate, grading, packing, quality_rules, simhash
from tests.llm.odd_documents import documents, odd_rows

SYLLABLES = ["ra", "to", "mi", "len", "sor", "ba", "ke", "du", "an", "os"]


def prose(rng, words=150):
    common = ["the", "of", "and", "to", "in", "that", "is", "was", "he", "for"]
    word = lambda: rng.choice(common) if rng.random() < 0.45 else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
    return " ".join(word() + ("." if i % 12 == 11 else "") for i in range(words))


def test_long_white_space_gets_the_tokenizers_ids():
    folder = Path(os.environ["TOKENIZER_DIR"])
    model = packing.byte_tokenizer((folder / "byte_bpe_50k.tiktoken").read_bytes())
    exact = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    spaces, lines = " " * 1_000_000, "\n" * 1_000_000
    for text in (f"a{spaces}b", f"a{lines}b", lines, f"a{spaces[:20_000]}<|endoftext|>{lines[:20_000]} b", f"　{spaces[:20_000]}\nb"):
        assert np.frombuffer(packing.encode(model, text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids


def test_noise_under_a_language_of_its_own_is_rejected(spark):
    rng = random.Random(1)
    noise = " ".join(rng.choice("#$%{}[]") * rng.randint(1, 5) + str(rng.random()) for _ in range(200))
    rows = [(i, prose(rng), "en", "s") for i in range(60)] + [(100, noise, "xx", "s"), (101, noise, "en", "s"), (102, prose(rng), "yy", "s")]
    named = documents(spark, rows).withColumn("refs", F.lit(1)).withColumn("own_refs", F.lit(2)).withColumn("reference_lang", F.lit(3))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(named).collect()}
    assert not kept[100] and not kept[101] and kept[102] and sum(kept.values()) == 61
    left = quality_rules.keep_documents(named)
    assert left.columns == named.columns and left.count() == 61


def test_columns_may_have_any_name(spark):
    rows = odd_rows()
    taken = ["_shared", "shared", "Rest", "doc", "key", "lines_removed"]
    named = documents(spark, rows).select("*", *[F.lit("x").alias(c) for c in taken])
    cleaned = boilerplate.remove_shared_lines(named)
    assert cleaned.columns == named.columns and cleaned.count() == len(rows)
    assert cleaned.where("lines_removed > 0").count() == 11
    assert simhash.drop_near_duplicates(named).columns == named.columns


def test_documents_without_ids_are_judged_one_by_one(spark):
    rng = random.Random(2)
    texts = [prose(rng) for _ in range(3)]
    rows = [(None, t, "en", "s") for t in (*texts, texts[0])] + [(7, texts[1], "en", "s"), (None, None, "en", "s"), (None, None, "en", "t")]
    kept = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=repr) == sorted([(None, texts[0]), (7, texts[1]), (None, texts[2]), (None, None)], key=repr)

    good = [(i, prose(rng), "en", "s") for i in range(60)]
    bad = [(100 + i, "vile hateful filth " * 20 + prose(rng, 20), "en", "s") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100), int(i >= 100)) for i, *_ in good + bad], "doc_id bigint, quality int, toxic int")
    unnamed = [(None, good[0][1], "en", "s"), (None, bad[0][1], "en", "s")]
    kept = grading.keep_good_documents(documents(spark, good + bad + unnamed), labels).where("doc_id IS NULL").collect()
    assert [r.text for r in kept] == [good[0][1]]


def test_the_pipeline_takes_odd_documents(spark, work_dir):
    rng = random.Random(3)
    rows = [(1_000 + i, prose(rng), "it", "s") for i in range(80)]
    rows += [*odd_rows(), (2_000, rows[0][1], "it", "t"), (None, prose(rng), "it", "s"), (None, prose(rng), "it", "s")]
    rows.append((2_001, prose(rng) + " " * 1_000_000 + prose(rng), "it", "s"))
    rows += [(3_000 + i, "vile hateful filth " * 20 + prose(rng, 60), "it", "s") for i in range(80)]
    extra = documents(spark, rows).withColumn("refs", F.lit(0)).withColumn("_shared", F.lit(0))
    extra.write.parquet(f"{work_dir}/documents.parquet")
    labels = [(1_000 + i, 1, 0) for i in range(80)] + [(3_000 + i, 0, 1) for i in range(80)] + [(5, 0, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, work_dir).collect()
    ids = [r.doc_id for r in packed if r.piece == 0]
    assert ids.count(None) == 3 and {*range(1_000, 1_080), 2_001} <= set(ids) and not {2_000, *range(3_000, 3_080)} & set(ids)
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1_024
