"""Hard negatives for contrastive training, by LEMP-style coordinate pruning.

An anchor's positives are the nearest vectors of its own label.  A hard
negative has another label and scores close to a positive, but clearly below
it, as anything closer may be mislabelled.  Scores are inner products of
integer vectors, so ties are real and results exact.

Vectors lie in buckets of similar length, longest first.  A bucket whose
longest vector cannot reach an anchor's wanted score is passed over.  In the
others the wanted score leads to a smallest cosine, and that to a range of
values that a vector may have at one coordinate.  Each bucket holds its vectors
sorted by every coordinate, so the vectors within the range are a slice.  The
slices of the anchor's few largest coordinates, its focus, are intersected, and
what remains is verified by the whole product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.ranking import first_rows
from pagepulse.session import new_work_dir

LOWEST, HIGHEST = -(2**63), 2**63 - 1
EXACT = 2.0**52  # doubles add integers below this without loss
RESULT = "anchor_id bigint, range int, vec_id bigint, score bigint"
BUCKET = "ids array<bigint>, labels array<bigint>, vectors array<bigint>, orders array<smallint>"


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``: components times ``scale``, rounded down.

    Rows with a null id, label, vector or component, with a non-finite
    component or without components are left out.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))
    ).select("vec_id", F.col("label").cast("bigint").alias("label"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))


def length_buckets(rows: DataFrame, size: int = 2_048) -> DataFrame:
    """The vectors in buckets of similar length, with their order by each coordinate.

    Vectors are ranged by length and then id, so equal vectors spread too.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    ranged = rows.withColumn("square", squares).repartitionByRange(F.desc("square"), "vec_id")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                ids, labels, lists = batch.slice(start, size).columns[:3]
                vectors = np.array(lists.flatten()).reshape(len(ids), -1)
                lengths = np.maximum(np.linalg.norm(vectors.astype("f8"), axis=1), 1e-9)
                orders = np.argsort(vectors / lengths[:, None], axis=0, kind="stable").T.astype("i2")
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (ids, labels, pa.array(vectors.ravel()), pa.array(orders.ravel()))],
                    ["ids", "labels", "vectors", "orders"],
                )

    return ranged.sortWithinPartitions(F.desc("square"), "vec_id").mapInArrow(fill, BUCKET)


class Bucket:
    """Vectors of similar length and their values sorted by coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, orders: np.ndarray):
        self.ids, self.labels = ids, labels
        self.vectors = vectors.reshape(len(ids), -1)
        self.doubles = self.vectors.astype("f8")
        lengths = np.linalg.norm(self.doubles, axis=1)
        self.longest = float(lengths.max())
        self.units = self.doubles / np.maximum(lengths, 1e-9)[:, None]
        self.orders = orders.reshape(-1, len(ids))
        self.sorted = np.take_along_axis(self.units.T, self.orders.astype("i8"), axis=1)

    def reachable(self, anchor: np.ndarray, length: float, wanted: float, focus: int) -> np.ndarray | slice:
        """Places of the vectors that may score ``wanted`` with the anchor."""
        if wanted <= 0:
            return slice(None)
        cosine = wanted / max(length * self.longest, 1e-9)
        if cosine > 1 + 1e-9:
            return np.zeros(0, "i8")
        # A vector within this angle of the anchor is as near to each axis as the anchor, give or take the angle.
        angle = np.arccos(min(1.0, cosine))
        chosen = np.argsort(-np.abs(anchor))[:focus]
        axes = np.arccos(np.clip(anchor[chosen] / length, -1, 1))
        lows = np.cos(np.minimum(np.pi, axes + angle)) - 1e-9
        highs = np.cos(np.maximum(0, axes - angle)) + 1e-9
        slices = [np.searchsorted(self.sorted[c], (lo, hi)) for c, lo, hi in zip(chosen, lows, highs)]
        first = min(range(len(chosen)), key=lambda i: slices[i][1] - slices[i][0])
        start, end = slices[first]
        if end - start > 0.8 * len(self.ids):
            return slice(None)  # nearly all remain, which one product settles sooner
        places = self.orders[chosen[first], start:end].astype("i8")
        for i, c in enumerate(chosen):
            if i != first:
                values = self.units[places, c]
                places = places[(values >= lows[i]) & (values <= highs[i])]
        return places

    def scores(self, places: np.ndarray | slice, anchor: np.ndarray, length: float) -> np.ndarray:
        if length * self.longest < EXACT:
            return (self.doubles[places] @ anchor.astype("f8")).astype("i8")
        return self.vectors[places] @ anchor


def best_in_ranges(buckets: DataFrame, asked: DataFrame, same_label: bool, limit: int, focus: int = 3) -> DataFrame:
    """``anchor_id, range, rank, vec_id, score``: the best vectors within score ranges.

    ``asked`` has ``vec_id, label, vector`` and the arrays ``lows`` and
    ``highs``, equally long in all rows.  For each range the ``limit`` highest
    scores from low to high count, of vectors with the anchor's label or of all
    others.  Anchors and buckets meet in blocks, every pair of blocks once.
    """
    parts = -(-asked.count() // 512)
    columns = ["vec_id", "label", "vector", "lows", "highs"]
    grouped = (
        asked.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).alias("part"))
        .agg(F.collect_list(F.struct(*columns)).alias("a"))
        .select("a.vec_id", "a.label", *[F.flatten(f"a.{c}").alias(c) for c in columns[2:]])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(len(batch)):
                *held, anchors, labels, vectors, lows, highs = (np.array(c[row].values) for c in batch.columns)
                bucket = Bucket(*held)
                vectors, lows, highs = (x.reshape(len(anchors), -1) for x in (vectors, lows, highs))
                lengths = np.linalg.norm(vectors.astype("f8"), axis=1)
                for i, anchor in enumerate(anchors.tolist()):
                    floors = [
                        max(low, int(own[0][-1])) if (own := best.get((anchor, r))) and len(own[0]) == limit else low
                        for r, low in enumerate(lows[i].tolist())
                    ]
                    open_ranges = [r for r, floor in enumerate(floors) if floor <= highs[i, r]]
                    if not open_ranges:
                        continue
                    wanted = min(floors[r] for r in open_ranges)
                    places = bucket.reachable(vectors[i], lengths[i], wanted, focus)
                    scores = bucket.scores(places, vectors[i], lengths[i])
                    fits = ((bucket.labels[places] == labels[i]) == same_label) & (scores >= wanted)
                    fits &= bucket.ids[places] != anchor
                    ids, scores = bucket.ids[places][fits], scores[fits]
                    for r in open_ranges:
                        inside = (scores >= floors[r]) & (scores <= highs[i, r])
                        if inside.any():
                            old = best.get((anchor, r), (scores[:0], ids[:0]))
                            best[anchor, r] = _first(np.append(old[0], scores[inside]), np.append(old[1], ids[inside]), limit)
        for (anchor, r), (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([anchor] * len(ids), pa.int64()), pa.array([r] * len(ids), pa.int32()), pa.array(ids), pa.array(scores)],
                ["anchor_id", "range", "vec_id", "score"],
            )

    found = buckets.crossJoin(grouped).mapInArrow(search, RESULT).distinct()
    return first_rows(found, ["anchor_id", "range"], "vec_id", [F.desc("score"), F.asc("vec_id")], limit)


def _first(scores: np.ndarray, ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``limit`` pairs; a repeated pair counts once."""
    order = np.lexsort([ids, -scores])
    scores, ids = scores[order], ids[order]
    new = np.append(True, (np.diff(scores) != 0) | (np.diff(ids) != 0))
    return scores[new][:limit], ids[new][:limit]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label`` (an integer) and ``embedding``, all of
    one dimension; ``is_anchor`` picks the anchors.  For each anchor and each of
    its ``positives`` nearest vectors of the same label, the ``negatives``
    highest-scoring vectors of other labels follow whose score is between
    ``low_percent`` and ``high_percent`` of the positive's.  Equal scores go to
    the smaller id.

    Rows without id, label or finite vector take no part (``integer_vectors``).
    Rows that repeat an id, label and vector count once.  Of different rows
    under one id, the smallest by label and vector can be the anchor; the others
    only answer.  Scores have to fit 64-bit integers.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = integer_vectors(vectors, scale)
    buckets = stored(length_buckets(rows), "buckets")
    anchors = (
        integer_vectors(vectors.where(is_anchor), scale)
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")).select("vec_id", "a.*")
    )
    everything = anchors.withColumn("lows", F.array(F.lit(LOWEST))).withColumn("highs", F.array(F.lit(HIGHEST)))
    nearest = stored(best_in_ranges(buckets, everything, True, positives), "positives")

    # One range per positive; anchors with fewer positives get empty ranges.
    low = F.ceil(F.col("score") * low_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint")
    high = F.floor(F.col("score") * high_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint")
    ranges = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("r"))
    filled = lambda part, empty: F.concat(f"r.{part}", F.array_repeat(F.lit(empty).cast("bigint"), positives - F.size("r")))
    asked = anchors.join(ranges, anchors["vec_id"] == ranges["anchor_id"]).select(
        *anchors.columns, filled("low", 1).alias("lows"), filled("high", 0).alias("highs")
    )
    found = best_in_ranges(buckets, asked, False, negatives)
    positive = nearest.select(
        "anchor_id", (F.col("rank") - 1).alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return found.join(positive, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one has its label shifted by one first.

    The shift puts vectors among others of their kind under a wrong label, which
    gives every anchor close negatives.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
