"""Ranked lexical search with pair-bound MaxScore.

Documents are indexed in blocks: for every term that the queries hold, a block
lists the documents with it and how often.  A term's impact on a document
depends on counts over all documents, so the search starts once the whole index
is written.

MaxScore adds up the greatest impacts of a query's terms and leaves lists out
that together cannot lift a document into the best found so far.  The sum of
independent maxima is loose, as the documents behind them mostly differ.
Before its queries run, each block therefore intersects the lists of term pairs
that stand together in a query and keeps the greatest joint impact.  Queries
combine these into tighter limits, and more lists stay unread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.ranking import first_rows
from pagepulse.llm.words import split_words
from pagepulse.session import new_work_dir

INDEX = (
    "documents bigint, words bigint, ids array<bigint>, lengths array<bigint>,"
    " terms array<int>, holding array<int>, places array<int>, counts array<int>"
)


@dataclass(frozen=True)
class Query:
    """A query's terms, rarest first, and how often it holds each."""

    item_id: int | None
    terms: list[int]
    repeats: list[int]

    def pairs(self) -> list[tuple[int, ...]]:
        """Places of neighbouring terms, two by two; an odd last term stays alone."""
        return [tuple(range(i, min(i + 2, len(self.terms)))) for i in range(0, len(self.terms), 2)]


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], block: int) -> DataFrame:
    """Blocks of up to ``block`` documents as term lists; ``docs`` has ``doc_id, text``.

    ``documents`` and ``words`` count everything in the block, the lists hold
    the vocabulary's terms only.
    """

    def listed(docs: list[tuple[int | None, int, dict[int, int]]], documents: int, words: int) -> pa.RecordBatch:
        sizes = [len(found) for _, _, found in docs]
        places = np.repeat(np.arange(len(docs), dtype="i4"), sizes)
        terms = np.fromiter((t for _, _, found in docs for t in found), "i4", len(places))
        counts = np.fromiter((c for _, _, found in docs for c in found.values()), "i4", len(places))
        order = np.argsort(terms, kind="stable")
        present, holding = np.unique(terms, return_counts=True)
        lists = [present, holding.astype("i4"), places[order], counts[order]]
        columns = [[documents], [words], [[d for d, _, _ in docs]], [[n for _, n, _ in docs]]]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)]
            + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in lists],
            ["documents", "words", "ids", "lengths", "terms", "holding", "places", "counts"],
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, documents, words = [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                length, found = 0, Counter()
                for piece in split_words(text.as_py() or ""):
                    length += len(piece)
                    found.update(piece)
                documents, words = documents + (length > 0), words + length
                if known := {vocabulary[w]: c for w, c in found.items() if w in vocabulary}:
                    waiting.append((doc_id, length, known))
                if len(waiting) == block:
                    yield listed(waiting, documents, words)
                    waiting, documents, words = [], 0, 0
        if documents:
            yield listed(waiting, documents, words)

    return docs.select("doc_id", "text").mapInArrow(index, INDEX)


class Block:
    """One block's term lists with impacts, greatest impacts and joint impacts of pairs."""

    def __init__(self, row: dict, documents: int, words: int, weights: np.ndarray, pairs: list[tuple[int, int]]):
        self.ids, self.places, lengths = row["ids"], row["places"], row["lengths"]
        norm = 75 + 25 * lengths * documents // words
        weight = np.repeat(weights[row["terms"]], row["holding"])
        counts = row["counts"].astype("i8")
        self.impacts = weight * (1_000_000_000 * counts // (1000 * counts + 12 * norm[self.places]))
        ends = np.cumsum(row["holding"])
        self.lists = {t: slice(e - n, e) for t, n, e in zip(row["terms"].tolist(), row["holding"].tolist(), ends.tolist())}
        greatest = np.maximum.reduceat(self.impacts, ends - row["holding"]) if len(ends) else ends
        self.greatest = dict(zip(self.lists, greatest.tolist()))
        self.joint = self._intersect(pairs)

    def _intersect(self, pairs: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """The greatest impact both terms of each pair have together on a document."""
        joint, first, spread = {}, None, np.zeros(len(self.ids), "i8")
        for a, b in pairs:
            if a in self.lists and b in self.lists:
                if a != first:
                    spread[:] = 0
                    spread[self.places[self.lists[a]]] = self.impacts[self.lists[a]]
                    first = a
                own = self.lists[b]
                together = int((spread[self.places[own]] + self.impacts[own]).max())
                joint[a, b] = max(self.greatest[a], together)
        return joint

    def limit(self, query: Query, unit: tuple[int, ...]) -> int:
        """The most that the terms at ``unit`` can add to a document's score."""
        alone = [self.greatest.get(query.terms[i], 0) * query.repeats[i] for i in unit]
        pair = tuple(query.terms[i] for i in unit)
        if pair not in self.joint:
            return sum(alone)
        shared = min(query.repeats[i] for i in unit)
        rest = sum(self.greatest[query.terms[i]] * (query.repeats[i] - shared) for i in unit)
        return shared * self.joint[pair] + rest

    def search(self, query: Query, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score ``floor`` or more, and maybe some others."""
        units = sorted((limit, unit) for unit in query.pairs() if (limit := self.limit(query, unit)))
        reach = np.cumsum([0, *(limit for limit, _ in units)])
        # Documents that only have terms of the first units stay below the floor.
        optional = max(0, int(np.searchsorted(reach, floor, "left")) - 1)
        scores = np.zeros(len(self.ids), "i8")
        for _, unit in units[optional:]:
            for i in unit:
                if own := self.lists.get(query.terms[i]):
                    scores[self.places[own]] += query.repeats[i] * self.impacts[own]
        found = np.flatnonzero(scores)
        for rest in range(optional, 0, -1):
            found = found[scores[found] + reach[rest] >= floor]
            if not len(found):
                break
            for i in units[rest - 1][1]:
                if own := self.lists.get(query.terms[i]):
                    places = self.places[own]
                    at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                    here = places[at] == found
                    scores[found[here]] += query.repeats[i] * self.impacts[own][at[here]]
        found = found[scores[found] >= max(1, floor)]
        return found, scores[found]


def _search_blocks(
    index: DataFrame, queries: list[Query], documents: int, words: int, weights: np.ndarray, limit: int
) -> DataFrame:
    """``query, item_id, doc_id, score``: each task's best documents per query."""
    pairs = sorted({tuple(q.terms[i] for i in unit) for q in queries for unit in q.pairs() if len(unit) == 2})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "i8"), np.zeros(0, "?"), np.zeros(0, "i8"))] * len(queries)
        for batch in batches:
            for at in range(len(batch)):
                lists = {n: batch.column(n)[at].values for n in ("ids", "lengths", "terms", "holding", "places", "counts")}
                if not len(lists["ids"]):
                    continue
                unnamed = np.array(lists["ids"].is_null())
                row = {n: np.array(v.fill_null(0)) for n, v in lists.items()}
                block = Block(row, documents, words, weights, pairs)
                for q, query in enumerate(queries):
                    ids, nulls, scores = best[q]
                    found, new = block.search(query, int(scores[-1]) if len(scores) == limit else 0)
                    if len(found):
                        ids, nulls = np.append(ids, row["ids"][found]), np.append(nulls, unnamed[found])
                        scores = np.append(scores, new)
                        first = np.lexsort([ids, nulls, -scores])[:limit]
                        best[q] = ids[first], nulls[first], scores[first]
        for q, (ids, nulls, scores) in enumerate(best):
            if len(ids):
                own = [pa.array([q] * len(ids), pa.int32()), pa.array([queries[q].item_id] * len(ids), pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(ids, mask=nulls), pa.array(scores)], ["query", "item_id", "doc_id", "score"]
                )

    return index.mapInArrow(search, "query int, item_id bigint, doc_id bigint, score bigint")


def rank_documents(
    docs: DataFrame, queries: DataFrame, limit: int = 20, block: int = 4_096, batch_bytes: int = 8 << 20
) -> DataFrame:
    """``item_id, rank, doc_id, score``: each query's ``limit`` best documents.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; further
    columns are ignored.  A term's weight falls with the share of documents
    that hold it, its impact on a document rises with its count there and falls
    with the document's length.  Only scores above zero count.  Equal scores go
    to the smaller ``doc_id``, null last.

    Null and empty texts hold no terms.  Each row of ``docs`` is a document of
    its own, also where rows repeat.  Repeated rows of ``queries`` are one query;
    different texts under one ``item_id`` are ranked apart.

    Queries run in batches of about ``batch_bytes`` of text, which bounds what
    the driver and each task hold of them.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    batches = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / batch_bytes)
    results = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for turn in range(batches):
        texts = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == turn).collect()
        results = results.unionByName(_rank_batch(docs, [(r.item_id, r.text) for r in texts], limit, block))
    return results


def _rank_batch(docs: DataFrame, texts: list[tuple[int | None, str]], limit: int, block: int) -> DataFrame:
    spark = docs.sparkSession
    held = [Counter(w for piece in split_words(text) for w in piece) for _, text in texts]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*held)))}
    folder = new_work_dir(spark, "lexical-index")
    index_documents(docs, vocabulary, block).write.parquet(folder)
    index = spark.read.schema(INDEX).parquet(folder)
    documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
    documents, words = documents or 0, words or 0
    holding = (
        index.select(F.explode(F.arrays_zip("terms", "holding")).alias("t"))
        .groupBy("t.terms")
        .agg(F.sum("t.holding").alias("n"))
        .toArrow()
    )
    frequency = np.zeros(len(vocabulary), "i8")
    frequency[np.array(holding["terms"])] = np.array(holding["n"])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()], "i8")
    queries = []
    for (item_id, _), words_held in zip(texts, held):
        terms = sorted((frequency[vocabulary[w]], vocabulary[w], n) for w, n in words_held.items())
        terms = [(t, n) for f, t, n in terms if f]
        queries.append(Query(item_id, [t for t, _ in terms], [n for _, n in terms]))

    found = _search_blocks(index, queries, documents, words, weights, limit)
    best = first_rows(found, ["query"], "doc_id", [F.desc("score"), F.asc_nulls_last("doc_id")], limit)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test passages."""
    return rank_documents(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
