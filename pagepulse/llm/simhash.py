"""Near-duplicate documents by SimHash and pigeonring filtering.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes; near copies differ in few bits.  To find all fingerprints
within four bits of each other, the 64 bits are seen as a ring of five
segments.  If two fingerprints differ in at most four bits, some segment
starts a chain whose differences never exceed the proportional budget: none
in its first segment, at most one in the first two, two in three, three in
four.  The first two budgets make the join keys: the starting segment must be
equal, and of the next one, which may differ in one bit, one half must be.
The whole chain is checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.columns import document_key, unused
from pagepulse.llm.components import connected_components
from pagepulse.session import new_work_dir

BITS = 64


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of ``text``: a bit is set if over half the shingles set it."""
    words = text.encode("utf-8").lower().split()  # bytes: only A-Z and ASCII space count
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], 42) for a, b in zip(starts, stops)), "<u8", len(starts))
    votes = np.zeros(BITS, "i8")
    for part in np.array_split(hashes, -(-len(hashes) // 65_536)):
        votes += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for ``doc_id, text``.

    A text of fewer words than a shingle is one shingle; null texts and texts
    without words have fingerprint zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            bits = pa.array(np.array(found, "u8").view("i8"))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id bigint, bits bigint")


class Ring:
    """``distance + 1`` segments of the fingerprint's bits, joined end to end."""

    def __init__(self, distance: int):
        self.distance, self.count = distance, distance + 1
        cuts = [BITS * i // self.count for i in range(self.count + 1)]
        self.masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
        self.halves = []
        for a, b in zip(cuts, cuts[1:]):
            middle = (a + b) // 2
            self.halves.append(((1 << middle) - (1 << a), (1 << b) - (1 << middle)))

    def key_masks(self) -> list[int]:
        """Bits that a linked pair shares under at least one of the masks."""
        return [
            self.masks[i] | half for i in range(self.count) for half in self.halves[(i + 1) % self.count]
        ]

    def linked(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which pairs pass the chain from segment ``start`` and the full check."""
        differing = a ^ b
        masks = np.array(self.masks, "u8")
        alive, total = np.arange(len(differing)), np.zeros(len(differing), "i4")
        for step in range(self.count):
            own = differing[alive] & masks[(start[alive] + step) % self.count]
            total = total + np.bitwise_count(own)
            budget = self.distance * (step + 1) // self.count
            alive, total = alive[total <= budget], total[total <= budget]
        passed = np.zeros(len(differing), bool)
        passed[alive] = np.bitwise_count(differing[alive]) <= self.distance
        return passed


def spanning_links(bits: np.ndarray, ring: Ring, start: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one bucket that links connect.

    Each fingerprint reached is compared with those not reached yet, so a
    dense group costs about one pass per link kept, and at most one link per
    fingerprint comes out, never all pairs.
    """
    links, rest = [], np.arange(1, len(bits))
    waiting = [0]
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
            continue
        at = waiting.pop()
        other = bits[rest]
        near = ring.linked(np.full(len(other), bits[at]), other, np.full(len(other), start))
        links.extend((at, int(i)) for i in rest[near])
        waiting.extend(rest[near].tolist())
        rest = rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, distance: int, block: int = 4096) -> DataFrame:
    """``a, b``: links that connect the same fingerprints as all pairs would.

    ``distinct`` has one row per fingerprint, ``bits``, and is read once per
    use.  Buckets are the fingerprints that share a join key.  One with more
    than ``block`` of them is split into blocks, and every two blocks meet in
    a task of their own, so no task holds a whole bucket.
    """
    ring = Ring(distance)
    masks = ring.key_masks()
    signed = lambda m: m - (1 << BITS) if m >= 1 << (BITS - 1) else m
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(signed(m))).alias("key"))
            for i, m in enumerate(masks)
        ]
    )
    rows = distinct.select("bits", F.explode(keys).alias("k")).select("k.mask", "k.key", "bits")
    sizes = rows.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    dealt = (
        rows.join(sizes, ["mask", "key"])
        .select("mask", "key", "bits", F.explode(meetings).alias("m"))
        .select("mask", "key", "m.low", "m.high", "bits")
        .repartition("mask", "key", "low", "high")
        .sortWithinPartitions("mask", "key", "low", "high", "bits")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _with_end(batches):
            table = held if batch is None else pa.Table.from_batches([batch])
            if batch is not None and held is not None:
                table = pa.concat_tables([held, table])
            if table is None or not len(table):
                continue
            columns = [table.column(i).to_numpy() for i in range(5)]
            changed = np.zeros(len(table), bool)
            changed[0] = True
            for c in columns[:4]:
                changed[1:] |= c[1:] != c[:-1]
            starts = np.flatnonzero(changed)
            if batch is None:
                ends, held = np.append(starts[1:], len(table)), None
            else:  # the last bucket may go on in the next batch
                held = table.slice(int(starts[-1]))
                ends, starts = starts[1:], starts[:-1]
            yield from _linked(columns[4].view("u8"), columns[0] // 2, starts, ends, ring)

    return dealt.mapInArrow(compare, "a bigint, b bigint").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linked(bits, segment, starts, ends, ring: Ring, small: int = 32) -> Iterator[pa.RecordBatch]:
    """Links of the sorted buckets ``starts[i]:ends[i]``."""
    found = []
    # Small buckets together: compare every row with the 1st, 2nd, ... after it.
    sizes = ends - starts
    last = np.zeros(len(bits), "i8")
    for a, b in zip(starts[sizes <= small], ends[sizes <= small]):
        last[a:b] = b
    rows = np.flatnonzero(last)
    for step in range(1, small):
        rows = rows[rows + step < last[rows]]
        if not len(rows):
            break
        near = ring.linked(bits[rows], bits[rows + step], segment[rows])
        found.append(np.stack([bits[rows[near]], bits[rows[near] + step]]))
    for a, b in zip(starts[sizes > small], ends[sizes > small]):
        pairs = np.array(spanning_links(bits[a:b], ring, int(segment[a])), "i8").reshape(-1, 2)
        found.append(np.stack([bits[a + pairs[:, 0]], bits[a + pairs[:, 1]]]))
    if found:
        a, b = np.concatenate(found, axis=1).view("i8")
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links reach.
    Exact copies meet as one fingerprint before anything is compared.  A null
    ``doc_id`` has a component, but never names one unless it has no other.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("bits").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    reached = connected_components(fingerprint_links(distinct.select("bits"), distance))
    grouped = distinct.join(reached, distinct["bits"] == reached["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The row of each group of near duplicates with the smallest ``doc_id``.

    Columns stay as they are.  Rows that repeat a ``doc_id`` count as copies.
    Rows without one are documents of their own, and stay only if their group
    has no other.
    """
    key = unused(docs, "key")
    docs = docs.withColumn(key, document_key())
    groups = near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"), shingle, distance)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents of the folder."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
