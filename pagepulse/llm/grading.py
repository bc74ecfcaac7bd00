"""Grade documents with an ordinal (cumulative-link) regression.

Ratings are ordered: harmful, poor, good.  One weight per hashed word places a
document on a single scale, and ordered thresholds cut the scale into grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``.  Thus poor and harmful
examples both teach what lies below good, and selection can use the expected
grade or the probability of the top grade.

The model is fitted on a bounded sample of the rated documents; all documents
are graded, on their whole text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.chunk_table import slices
from pagepulse.llm.columns import document_key, unused

WORD = re.compile(r"\w+|[^\w\s]{2,}")
BUCKETS = 1 << 20
GRADES = 3


def features(text: str) -> set[str]:
    """The distinct lower-case words, and runs of symbols, of a text."""
    return set(WORD.findall(text.lower()))


def bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8")) % BUCKETS


@dataclass
class OrdinalModel:
    """Word weights (float32 by bucket) and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and probability of the top grade."""
        above = 1 / (1 + np.exp(self.thresholds[None, :] - scores[:, None]))
        return above.sum(axis=1), above[:, -1]


def fit(
    rows: list[np.ndarray], grades: np.ndarray, rounds: int = 100, rate: float = 0.5, sparsity: float = 1e-3
) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by proximal adaptive gradient steps.

    ``rows`` holds the buckets of each document.  The penalty leaves only
    words that tell grades apart, so long texts gather no noise.  Buckets of
    fewer than three documents keep weight zero.
    """
    used, columns, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    common = seen[columns] >= 3
    columns, of = columns[common], of[common]
    share = np.cumsum(np.bincount(grades, minlength=GRADES) + 1)[:-1] / (len(grades) + GRADES)
    cuts = np.log(share / (1 - share))
    balance = len(grades) / (GRADES * np.maximum(np.bincount(grades, minlength=GRADES), 1))
    importance = np.sqrt(balance)[grades] / len(grades)
    w, w_seen, cut_seen = np.zeros(len(used)), np.full(len(used), 1e-12), np.full(len(cuts), 1e-12)
    for _ in range(rounds):
        score = np.bincount(of, weights=w[columns], minlength=len(rows))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        upper = 1 / (1 + np.exp(np.clip(score - edges[grades + 1], -40, 40)))
        lower = 1 / (1 + np.exp(np.clip(score - edges[grades], -40, 40)))
        upper[grades == GRADES - 1], lower[grades == 0] = 1.0, 0.0
        chance = np.maximum(upper - lower, 1e-9)
        pull = (1 - upper - lower) * importance
        slope = np.bincount(columns, weights=pull[of], minlength=len(used))
        w_seen += slope**2
        step = rate / np.sqrt(w_seen)
        w -= step * slope
        w = np.sign(w) * np.maximum(np.abs(w) - step * sparsity, 0)
        cut_slope = np.zeros(len(cuts))
        for k in range(len(cuts)):
            at, next_up = grades == k, grades == k + 1
            cut_slope[k] = -(upper * (1 - upper) / chance * importance)[at].sum()
            cut_slope[k] += (lower * (1 - lower) / chance * importance)[next_up].sum()
        cut_seen += cut_slope**2
        cuts = np.maximum.accumulate(cuts - 0.3 * rate * cut_slope / np.sqrt(cut_seen) + np.arange(len(cuts)) * 1e-6)
    weights = np.zeros(BUCKETS, "f4")
    weights[used] = w
    return OrdinalModel(weights, cuts)


def rated_documents(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text, grade`` of at most ``limit`` rated documents, picked by id hash.

    ``labels`` has ``doc_id, quality, toxic``.  Toxic is grade 0, other poor
    documents 1, good ones 2; of repeated labels the lowest grade counts.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = (
        labels.select("doc_id", grade.alias("grade"))
        .where("doc_id is not null and grade is not null")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    # At most ``limit`` small rows, so they can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("text", "grade")


def fit_grades(docs: DataFrame, labels: DataFrame, limit: int = 12_000) -> OrdinalModel | None:
    """A model from a bounded sample of labels; None if no document is rated."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.unique(np.array([bucket(w) for w in features(t or "")], "i4")) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], ["buckets", "grade"]
            )

    sample = rated_documents(docs, labels, limit).mapInArrow(hashed, "buckets binary, grade int").toArrow()
    if not len(sample):
        return None
    order = np.lexsort([sample["buckets"].to_numpy(), sample["grade"].to_numpy()])
    rows = [np.frombuffer(b, "i4") for b in sample["buckets"].to_pylist()]
    return fit([rows[i] for i in order], sample["grade"].to_numpy()[order].astype("i8"))


def grade_documents(docs: DataFrame, model: OrdinalModel | None, min_top: float = 0.3) -> DataFrame:
    """``doc_id, expected_grade, top_probability, kept`` for ``doc_id, text``.

    Null and empty texts are graded by the thresholds alone.  Without a model
    both figures are null and every document is kept.
    """
    if model is None:
        none = F.lit(None).cast("double")
        return docs.select("doc_id", none.alias("expected_grade"), none.alias("top_probability"), F.lit(True).alias("kept"))
    weights = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(*weights.value)
        known: dict[str, float] = {}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts):
                words = [features(t) for t in texts[start:end]]
                if len(known) > 500_000:
                    known.clear()
                for w in set().union(*words).difference(known):
                    known[w] = float(own.weights[bucket(w)])
                expected, top = own.grade(np.array([sum(map(known.__getitem__, w)) for w in words]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(expected), pa.array(top)],
                    ["doc_id", "expected_grade", "top_probability"],
                )

    out = docs.select("doc_id", "text").mapInArrow(
        graded, "doc_id bigint, expected_grade double, top_probability double"
    )
    return out.withColumn("kept", F.col("top_probability") >= min_top)


def keep_good_documents(docs: DataFrame, labels: DataFrame, min_top: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that are probably good, with their columns unchanged.

    Rows that share a ``doc_id`` go if one of them does; rows without one are
    judged each by its own text.
    """
    key = unused(docs, "key")
    model = fit_grades(docs, labels)
    docs = docs.withColumn(key, document_key())
    graded = grade_documents(docs.select(F.col(key).alias("doc_id"), "text"), model, min_top)
    rejected = graded.where(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(rejected, key, "left_anti").drop(key)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and selection of every document of the folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return grade_documents(docs, fit_grades(docs, spark.read.parquet(f"{root}/labels.parquet")))
