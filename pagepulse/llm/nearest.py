"""Approximate nearest vectors by inner product, with multi-probe hashing.

Vectors are hashed by p-stable (Gaussian) projections: each of a table's
functions projects a vector on a random line and cuts the line into slots, so
close vectors mostly share slots.  A query does not look into its own bucket
only: it visits buckets around it in the order in which they are estimated to
hold a near vector, until they hold one with the wanted probability.  The
candidates of all tables are merged and ranked by their exact inner product.
How far a query has to look is first judged by a sample.  Where the last wanted
candidate found is farther than that, as for a query with a few near copies,
the query searches again as far as that candidate.

Inner product becomes distance by one more coordinate that gives all indexed
vectors the same length, so the search is right for vectors of any length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import new_work_dir

SEED = 20_240_607
SLOTS = range(-3, 4)


@dataclass(frozen=True)
class HashTables:
    """The random lines of all tables and what they were fitted to."""

    lines: np.ndarray  # tables x functions x (dimensions + 1)
    shifts: np.ndarray  # tables x functions
    width: float
    longest: float
    sample_ids: np.ndarray
    sample: np.ndarray  # lifted vectors
    rank: int  # neighbours to find, scaled down to the sample

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors whose distance falls as the inner product rises."""
        if query:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            return np.hstack([unit, np.zeros((len(vectors), 1))])
        scaled = vectors / self.longest
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])

    def positions(self, lifted: np.ndarray) -> np.ndarray:
        """Place of each vector on each line, in slots: vectors x tables x functions."""
        return np.einsum("nd,tfd->ntf", lifted, self.lines) / self.width + self.shifts

    def radii(self, ids: np.ndarray, lifted: np.ndarray, rank: int | None = None) -> np.ndarray:
        """How far each query's last wanted neighbour is, judging by the sample.

        With ``rank``, how far the sampled vector of that rank is.
        """
        rank = self.rank if rank is None else min(rank, len(self.sample_ids) - 1)
        distance = np.sqrt(np.maximum(0, 2 - 2 * lifted @ self.sample.T))
        distance[ids[:, None] == self.sample_ids[None, :]] = 2.0
        return np.maximum(0.01, np.partition(distance, rank, axis=1)[:, rank])

    def probes(self, position: np.ndarray, radius: float, success: float) -> np.ndarray:
        """Slots of the buckets to visit in one table, likeliest first.

        A near vector is ``radius`` away, so its place on a line is normally
        distributed around the query's.  Bucket probabilities are products
        over the lines; visits stop once their sum reaches ``success``.
        """
        home = np.floor(position).astype("i8")
        found, chance = np.zeros((1, 0), "i8"), np.ones(1)
        scale = self.width / (radius * math.sqrt(2))
        for at, slot in zip(position, home):
            edges = np.array([math.erf((slot + s - at) * scale) for s in (*SLOTS, SLOTS[-1] + 1)])
            chance = np.outer(chance, np.diff(edges) / 2).ravel()
            found = np.hstack([np.repeat(found, len(SLOTS), axis=0), np.tile(slot + np.array(SLOTS), len(found))[:, None]])
            # Buckets that together hold next to nothing need no further lines.
            order = np.argsort(-chance, kind="stable")
            order = order[: np.searchsorted(np.cumsum(chance[order]), 0.995 * chance.sum()) + 1]
            found, chance = found[order], chance[order]
        return found[: np.searchsorted(np.cumsum(chance), success) + 1]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without null, empty, zero and non-finite vectors."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .where(F.exists("vector", lambda x: x != 0))
    )


def fit_tables(
    vectors: DataFrame, neighbours: int, tables: int, sample: int = 2_000, bucket: int = 512
) -> HashTables | None:
    """Hash functions for ``vectors``; None if there are none.

    The number of lines per table grows with the logarithm of the row count,
    which keeps buckets near ``bucket`` rows.  At most ``sample`` vectors,
    picked by id hash, go along to tell how far a query has to look; slots are
    as wide as suits those that look far, as a large group of copies needs no
    width at all.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    ids, picked = rows["vec_id"].to_numpy(), np.array(rows["vector"].to_pylist())
    functions = max(1, round(math.log(max(1, count / bucket), 3)))
    rng = np.random.default_rng(SEED)
    lines = rng.standard_normal((tables, functions, picked.shape[1] + 1))
    shifts = rng.random((tables, functions))
    rank = min(len(ids) - 1, len(ids) * neighbours // count)
    draft = HashTables(lines, shifts, 1.0, longest, ids, picked, rank)
    hashes = replace(draft, sample=draft.lift(picked, False))
    return replace(hashes, width=1.5 * float(np.quantile(hashes.radii(ids, draft.lift(picked, True)), 0.9)))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``bucket, ids, vectors``: the rows of each bucket in blocks of about ``size``."""
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    block = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / size))
    return (
        rows.join(counts, "bucket")
        .groupBy("bucket", block.alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("bucket", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"))
    )


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    tables: int = 3,
    success: float = 0.56,
    block: int = 2_048,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found per query.

    ``vectors`` has ``vec_id, embedding``, all of one dimension; ``is_query``
    picks the rows to search for.  Candidates are all rows with another id;
    rows that repeat an id and vector count once.  Nearest is the largest
    inner product, ties go to the smaller id.  ``success`` is the estimated
    chance that one table finds a neighbour; ``tables`` of them find it with
    ``1 - (1 - success) ** tables``.

    Buckets meet in pairs of bounded blocks, so a bucket that holds a third of
    all vectors is many small tasks.
    """
    rows = usable_vectors(vectors)
    hashes = fit_tables(rows, neighbours, tables)
    if hashes is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def place(batches: Iterator[pa.RecordBatch], query: bool, again: bool = False) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.array(batch.column(1).flatten()).reshape(len(batch), -1) if len(batch) else np.zeros((0, 1))
            for start in range(0, len(batch), 256):
                lifted = hashes.lift(data[start : start + 256], query)
                places = hashes.positions(lifted)
                if query:
                    ids = np.array(batch.column(0)[start : start + 256])
                    radii = hashes.radii(ids, lifted)
                    if again:
                        # A neighbour is never farther than one already known of its rank.
                        last = np.array(batch.column(2)[start : start + 256].to_pylist(), "f8")
                        last /= np.linalg.norm(data[start : start + 256], axis=1) * hashes.longest
                        known = np.fmin(np.sqrt(np.maximum(0, 2 - 2 * last)), hashes.radii(ids, lifted, neighbours - 1))
                        radii = np.where(known > radii, known, 0)
                at, keys = [], []
                for i, own in enumerate(places):
                    if query and not radii[i]:
                        continue
                    for t, position in enumerate(own):
                        slots = hashes.probes(position, radii[i], success) if query else np.floor(position).astype("i8")[None]
                        keys.extend(f"{t}:{','.join(map(str, s))}" for s in slots.tolist())
                        at.extend([start + i] * len(slots))
                picked = batch.take(pa.array(at, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *picked.columns[:2]], ["bucket", "vec_id", "vector"])

    kinds = "bucket string, vec_id bigint, vector array<double>"
    spark = rows.sparkSession
    folder = new_work_dir(spark, "nearest")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    index = stored(_blocks(rows.mapInArrow(lambda b: place(b, False), kinds), block), "index")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, queries, ids, data = (
                    np.array(batch.column(c)[row].values) for c in ("query_ids", "queries", "ids", "vectors")
                )
                queries, data = queries.reshape(len(query_ids), -1), data.reshape(len(ids), -1)
                scores = queries @ data.T
                scores[query_ids[:, None] == ids[None, :]] = -np.inf
                found = []
                for q, own in enumerate(scores):
                    floor = np.partition(own, -neighbours)[-neighbours] if len(own) > neighbours else -np.inf
                    near = np.flatnonzero((own >= floor - 1e-9) & (own > -np.inf))
                    # The same pair must score the same in every block.
                    exact = (data[near] * queries[q]).sum(axis=1)
                    best = np.lexsort([ids[near], -exact])[:neighbours]
                    found.append((ids[near][best], exact[best]))
                offsets = np.cumsum([0, *(len(i) for i, _ in found)], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(query_ids),
                        pa.ListArray.from_arrays(offsets, np.concatenate([i for i, _ in found])),
                        pa.ListArray.from_arrays(offsets, np.concatenate([s for _, s in found])),
                    ],
                    ["query_id", "ids", "scores"],
                )

    scored = F.arrays_zip(F.transform("scores", lambda s: -s).alias("behind"), F.col("ids").alias("vec_id"))

    def merged(found: DataFrame) -> DataFrame:
        return (
            found.groupBy("query_id")
            .agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
            # Equal pairs from several tables lie side by side once sorted.
            .withColumn("found", F.filter("found", lambda near, at: ~near.eqNullSafe(F.get("found", at - 1))))
            .withColumn("found", F.slice("found", 1, neighbours))
        )

    def find(queries: DataFrame, again: bool) -> DataFrame:
        asked = _blocks(queries.mapInArrow(lambda b: place(b, True, again), kinds), block // 4)
        return merged(
            asked.select("bucket", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
            .join(index, "bucket")
            .select("query_ids", "queries", "ids", "vectors")
            .mapInArrow(search, "query_id bigint, ids array<bigint>, scores array<double>")
            .select("query_id", scored.alias("found"))
        )

    queries = rows.where(is_query).select("vec_id", "vector")
    first = stored(find(queries, False), "found")
    last = first.select(F.col("query_id").alias("vec_id"), (-F.get("found", F.lit(neighbours - 1))["behind"]).alias("last"))
    found = merged(first.unionByName(find(queries.join(last, "vec_id", "left"), True)))
    return found.select("query_id", F.posexplode("found").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.behind")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
