"""Score texts with a language model that mixes bit predictions online.

Every word is a sequence of bits, its code in a Huffman tree over the common
words, so a text is a bit stream that is an order of magnitude shorter than
its bytes.  Three predictors guess each bit: one from the tree node alone, and
two from the words that followed the last word, or the last two, in training.
Their guesses are added in the logistic domain with weights that a gate picks
by how much evidence the two contexts have, and the weights of each document
are refined block by block as its bits become known.

Words outside the tree share one code and are told apart by how often each of
them followed the same contexts and by their own counts.

What training has seen grows with the corpus: the counts of words and of the
words after each context are tables, dealt over partitions by hash.  Documents
are gathered in chunks; a chunk sends each partition the (context, word) pairs
it needs and gets back what other chunks add to its own counts.  A context
travels once for all its words, and the count of a tree node once for all words
below it.  Contexts of each length are exchanged on their own, so that only one
exchange is on disk.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.chunk_table import slices
from pagepulse.session import new_work_dir, removing_shuffles

END, RARE = 0, 1
COMMON_WORDS = 1 << 17
#: A pair's key: bits of the context's hash, then the word's place in the tree.
PLACE_BITS = 18
PLACES = np.uint64((1 << PLACE_BITS) - 1)
#: Characters of a chunk of documents, about.  What is exchanged for a chunk grows more slowly than the chunk.
CHUNK_CHARS = 4_000_000
#: Pairs that one partition of the context counts holds, about.
PARTITION_PAIRS = 1_000_000
#: Words of context in each exchange; without any, words outside the tree are counted.
ORDERS = (0, 1, 2)
#: Steps of the exchange of each order, as longer contexts make more pairs.
STEPS = (1, 1, 2)
#: Chunks meet their counts in so many steps, each of which has only its share of them in a shuffle.
PASSES = 4
GATES = 4
#: Words after which weights are refined: 8 at first, twice as many each time, up to BLOCK.
FIRST_BLOCK, BLOCK = 8, 128
#: Longer words count as long; texts with such words fill at most LONG_TEXTS bytes of a task's word counts.
LONG_WORD, LONG_TEXTS = 200, 64 << 20
#: Pairs whose counts a chunk reads together, about.
KEYS_AT_ONCE = 1 << 17
#: Tokens whose documents are scored together, about.
SIDE_BY_SIDE = 1 << 15
#: Evidence (words seen) from which a context counts as weak, fair and strong.
EVIDENCE = (0, 4, 32)
PRIOR = 4.0


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8").lower().split()


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42)


@dataclass
class WordTree:
    """Huffman codes of the common words, END and RARE, as flat arrays.

    A code lists the nodes from the word up to the root.  Words are placed so
    that those below a node lie side by side.  One more id, with an empty code
    and the last place, stands for a single word outside the tree.
    """

    ids: dict[bytes, int]
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    chance: np.ndarray  # of the branch taken, at each step of each code
    low: np.ndarray  # first place below the node, at each step
    high: np.ndarray  # and the place after the last
    places: np.ndarray
    at_place: np.ndarray
    shared: np.ndarray  # [k, p]: nodes above all of the 2**k + 1 places from p

    @classmethod
    def build(cls, words: list[bytes], counts: list[int]) -> WordTree:
        """``counts`` are those of END, RARE and then ``words``."""
        leaves = len(counts)
        heap = [(max(1, n), i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        weight = [max(1, n) for n in counts]
        parent, children = {}, []
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            node = len(weight)
            parent[left] = parent[right] = node
            children.append((left, right))
            weight.append(a + b)
            heapq.heappush(heap, (a + b, node))
        size = [1] * leaves
        for left, right in children:
            size.append(size[left] + size[right])
        low = [0] * len(weight)
        for node in range(len(weight) - 1, leaves - 1, -1):
            left, right = children[node - leaves]
            low[left], low[right] = low[node], low[node] + size[left]
        below, nodes, starts = [], [], [0]
        for at in range(leaves):
            while at in parent:
                below.append(at)
                at = parent[at]
                nodes.append(at)
            starts.append(len(nodes))
        below, nodes = np.array(below, "i8"), np.array(nodes, "i8")
        weight, size, low = np.array(weight, "f8"), np.array(size, "u4"), np.array(low, "u4")
        places = np.append(low[:leaves].astype("u8"), PLACES)
        at_place = np.full(1 << PLACE_BITS, leaves, "i4")
        at_place[places] = np.arange(leaves + 1)
        # A node is also above the place before a word if it begins there or earlier.
        own = np.repeat(low[:leaves], np.diff(starts))
        shared = [np.zeros(leaves, "u1")]
        shared[0][low[:leaves].astype("i8") - 1] = np.add.reduceat((low[nodes] < own).astype("u1"), starts[:-1])
        while 2 << len(shared) - 1 < leaves:
            ahead = 1 << len(shared) - 1
            shared.append(np.minimum(shared[-1], np.append(shared[-1][ahead:], np.zeros(ahead, "u1"))))
        return cls(
            {w: i + 2 for i, w in enumerate(words)}, np.array(counts, "f8"),
            np.array([END, RARE, *map(word_hash, words)], "u8"), np.array([*starts, starts[-1]], "i8"),
            np.clip(weight[below] / weight[nodes], 1e-6, 1 - 1e-6).astype("f4"),
            low[nodes], low[nodes] + size[nodes], places, at_place, np.array(shared),
        )


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all ``text``; the empty word counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        long = 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py() or "")
                seen.update(words)
                seen[b""] += 1
                if max(map(len, words), default=0) > LONG_WORD:
                    long += sum(map(len, words))
                if len(seen) > 500_000 or long > LONG_TEXTS:
                    yield _counts(seen)
                    seen.clear()
                    long = 0
        yield _counts(seen)

    return docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"]
    )


def _mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of two."""
    mixed = (a ^ (b * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x165667B19E3779F9))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def gather_chunks(docs: DataFrame, shared: Broadcast[WordTree]) -> DataFrame:
    """Tokenized ``docs`` (``doc_id, text, held_out, row``), many to a row.

    ``ids`` are those of the tree, packed, each text ended by END; ``rare`` has the
    hashes of the words outside it.  A chunk is named by its first ``row``.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.ids.get
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts, CHUNK_CHARS):
                ids, rare, lengths = [], [], []
                for text in texts[start:end]:
                    words = words_of(text)
                    own = np.fromiter(map(known, words, repeat(RARE)), "i4", len(words))
                    rare.extend(word_hash(words[i]) for i in np.flatnonzero(own == RARE))
                    ids.extend((own, [END]))
                    lengths.append(len(words) + 1)
                lists = [
                    batch.column(0)[start:end], batch.column(2)[start:end], batch.column(3)[start:end],
                    pa.array(lengths, pa.int64()), pa.array([len(t.encode("utf-8")) + 1 for t in texts[start:end]], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(3)[start : start + 1],
                        *[pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), c) for c in lists],
                        pa.array([_packed(np.concatenate(ids).astype("<i4"))]),
                        pa.array([np.array(rare, "<u8").tobytes()]),
                    ],
                    ["chunk", "doc_id", "held_out", "row", "length", "bytes", "ids", "rare"],
                )

    return docs.select("doc_id", "text", "held_out", "row").mapInArrow(
        gather,
        "chunk bigint, doc_id array<bigint>, held_out array<boolean>, row array<bigint>, length array<bigint>,"
        " bytes array<bigint>, ids binary, rare binary",
    )


@dataclass
class Chunk:
    """The tokens of a chunk."""

    ids: np.ndarray
    rare: np.ndarray
    lengths: np.ndarray
    training: np.ndarray  # per token
    outside: np.ndarray  # tokens outside the tree

    @classmethod
    def read(cls, batch: pa.RecordBatch, at: int) -> Chunk:
        column = lambda name: batch.column(name)[at]
        lengths = np.array(column("length").values)
        ids, rare = _unpacked(column("ids").as_py(), lengths.sum(), "<i4"), np.frombuffer(column("rare").as_buffer(), "<u8")
        training = np.repeat(~np.array(column("held_out").as_py(), "?"), lengths)
        return cls(ids, rare, lengths, training, np.flatnonzero(ids == RARE))


@dataclass
class Pairs:
    """The distinct pairs of context and word that a chunk needs counts of.

    With context, these are each token with the words before it, and then the
    same for each single word outside the tree; ``wanted`` has their places in
    ``keys`` in this order.  Without, they are the words outside the tree.
    ``keys`` are sorted by partition and then by value.
    """

    keys: np.ndarray
    limits: np.ndarray  # of each partition in keys
    wanted: np.ndarray
    seen: np.ndarray  # how often training tokens have each key

    @classmethod
    def of(cls, chunk: Chunk, order: int, tree: WordTree, partitions: int) -> Pairs:
        ids, rare, outside = chunk.ids, chunk.rare, chunk.outside
        trained = chunk.training[outside]
        if order:
            hashes = tree.hashes[ids]
            hashes[outside] = rare
            # Every text begins as if an END stood before it.
            last = np.concatenate([tree.hashes[:1], hashes[:-1]])
            context = _mix(last, np.uint64(1))
            if order == 2:
                first = np.concatenate([[END], ids[:-1]]) == END
                context = _mix(context, np.where(first, tree.hashes[0], np.concatenate([tree.hashes[:1], last[:-1]])))
            context = np.concatenate([context, _mix(context[outside], rare)])
            # 40 bits tell the contexts of one partition apart.
            keys = context >> np.uint64(6) & ~PLACES | np.concatenate([tree.places[ids], np.full(len(rare), PLACES)])
            trained = np.concatenate([chunk.training, trained])
        else:
            keys = context = rare
        partition = ((context & PLACES) % np.uint64(partitions)).astype("u2" if partitions < 1 << 16 else "i8")
        order = np.argsort(keys)
        order = order[np.argsort(partition[order], kind="stable")]
        keys, partition = keys[order], partition[order]
        new = np.ones(len(keys), "?")
        new[1:] = (keys[1:] != keys[:-1]) | (partition[1:] != partition[:-1])
        wanted = np.empty(len(keys), "i8")
        wanted[order] = np.cumsum(new) - 1
        return cls(
            keys[new], np.searchsorted(partition[new], np.arange(partitions + 1)), wanted,
            np.bincount(wanted, weights=trained, minlength=int(new.sum())).astype("<u4"),
        )


def _packed(values: np.ndarray) -> bytes:
    """Compressed unsigned integers; small ones pack best with equal bytes of all values side by side."""
    return pa.compress(values.view("u1").reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * size, "zstd", asbytes=True), "u1").reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_keys(keys: np.ndarray, order: int, tree: WordTree) -> tuple[int, bytes, bytes, bytes]:
    """Number of contexts, contexts, words after each and these words, of sorted ``keys``."""
    context, words = keys >> np.uint64(PLACE_BITS), keys & PLACES
    starts = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    widths = np.diff(starts, append=len(keys)).astype("<u4")
    words = (tree.at_place[words] if order else words).astype("<u4")
    return len(starts), _packed(np.diff(context[starts], prepend=np.uint64(0))), _packed(widths), _packed(words)


def unpack_keys(order: int, tree: WordTree, size: int, contexts: int, context: bytes, widths: bytes, words: bytes) -> np.ndarray:
    """The ``size`` keys that ``pack_keys`` packed."""
    context = np.cumsum(_unpacked(context, contexts, "<u8")) << np.uint64(PLACE_BITS)
    words = _unpacked(words, size, "<u4")
    return np.repeat(context, _unpacked(widths, contexts, "<u4")) | (tree.places[words] if order else words)


@dataclass
class Paths:
    """The tree nodes from the root to the word of each key, as far as keys differ.

    Keys are sorted between limits, and a word shares its first nodes with the
    word before it in the same context.
    """

    shared: np.ndarray
    depth: np.ndarray  # of the word itself; the root has 0
    seen: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, seen: np.ndarray, limits: np.ndarray, order: int, tree: WordTree) -> Paths:
        shared = np.zeros(len(keys), "u1")
        if not order:
            return cls(shared, shared, seen.astype("i8"))
        context, place = keys >> np.uint64(PLACE_BITS), (keys & PLACES).astype("i4")
        same = np.zeros(len(keys) + 1, "?")
        same[1:-1] = (context[1:] == context[:-1]) & (place[1:] != PLACES)
        same[limits] = False
        at = np.flatnonzero(same)
        left, right = place[at - 1], place[at]
        level = np.frexp((right - left).astype("f4"))[1] - 1
        shared[at] = np.minimum(tree.shared[level, left], tree.shared[level, right - (1 << level)])
        return cls(shared, np.diff(tree.starts).astype("u1")[tree.at_place[place]], seen.astype("i8"))

    def nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First key, number of keys and what was seen of each node at ``depth``; all keys must be so deep."""
        starts = np.flatnonzero(self.shared <= depth)
        return starts, np.diff(starts, append=len(self.shared)), np.add.reduceat(self.seen, starts)

    def only(self, chosen: np.ndarray) -> Paths:
        """Some of the keys: with one, all that go on below the same node."""
        return Paths(self.shared[chosen], self.depth[chosen], self.seen[chosen])


def others_counts(asked: list[np.ndarray], seen: np.ndarray, order: int, tree: WordTree) -> list[np.ndarray]:
    """What others than each of ``asked`` saw of its contexts with a word below each node.

    They are listed by depth.  Where others add nothing to a node, nothing is
    told of those below it, and of two siblings only the first is told.  All but
    the root are given by how much more the node above has, as that is small
    more often.
    """
    sizes = [len(keys) for keys in asked]
    keys = np.concatenate(asked)
    own = Paths.of(keys, seen, np.cumsum([0, *sizes]), order, tree)
    keys, at = np.unique(keys, return_inverse=True)
    every = Paths.of(keys, np.bincount(at, weights=seen), np.array([0, len(keys)]), order, tree)
    asker = np.repeat(np.arange(len(asked), dtype="u2" if len(asked) < 1 << 16 else "i8"), sizes)
    above, told, askers, depth = np.zeros(len(at), "i8"), [], [], 0
    while len(at):
        starts, widths, counts = own.nodes(depth)
        all_starts, all_widths, all_counts = every.nodes(depth)
        node = np.repeat(np.arange(len(all_starts)), all_widths)[at[starts]]
        added = all_counts[node] - counts
        first = own.shared[starts] < depth if depth else np.ones(len(starts), "?")
        told.append((above[starts[first]] - added[first]) if depth else added)
        askers.append(asker[starts[first]])
        # Only nodes that others add to are followed further down.
        left = np.flatnonzero(np.repeat(added > 0, widths) & (own.depth > depth))
        used = np.zeros(len(all_starts), "?")
        used[node[added > 0]] = True
        kept = np.repeat(used, all_widths) & (every.depth > depth)
        at = (np.cumsum(kept) - 1)[at[left]]
        above, asker = np.repeat(added, widths)[left], asker[left]
        own, every = own.only(left), every.only(np.flatnonzero(kept))
        depth += 1
    askers = np.concatenate([np.zeros(0, "u2"), *askers])
    told = np.concatenate([np.zeros(0, "i8"), *told])[np.argsort(askers, kind="stable")].astype("<u4")
    return np.split(told, np.cumsum(np.bincount(askers, minlength=len(asked)))[:-1])


def context_counts(chunks: DataFrame, order: int, step: int, shared: Broadcast[WordTree], partitions: int) -> DataFrame:
    """``chunk, order, part, size, counts``: what other chunks add to the counts of each chunk's pairs.

    A step takes every partition whose number leaves ``step`` when divided by the number of steps.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                pairs = Pairs.of(Chunk.read(batch, at), order, shared.value, partitions)
                used = np.flatnonzero(np.diff(pairs.limits))
                used = used[used % STEPS[order] == step]
                rows = []
                for part in used:
                    own = slice(pairs.limits[part], pairs.limits[part + 1])
                    rows.append((own.stop - own.start, *pack_keys(pairs.keys[own], order, shared.value), _packed(pairs.seen[own])))
                names = ["size", "contexts", "context", "widths", "words", "seen"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used, pa.int64()),
                        pa.array([batch.column("chunk")[at].as_py()] * len(used), pa.int64()),
                        *[pa.array([r[i] for r in rows], pa.int64() if i < 2 else pa.binary()) for i in range(len(names))],
                    ],
                    ["part", "chunk", *names],
                )

    def answer(asked: pa.Table) -> pa.Table:
        columns = [asked[c].to_pylist() for c in ("size", "contexts", "context", "widths", "words")]
        seen = np.concatenate([_unpacked(k, n, "<u4") for k, n in zip(asked["seen"].to_pylist(), columns[0])])
        counts = others_counts([unpack_keys(order, shared.value, *row) for row in zip(*columns)], seen, order, shared.value)
        return pa.table(
            {
                "chunk": asked["chunk"], "part": asked["part"], "size": pa.array(map(len, counts), pa.int64()),
                "counts": pa.array(map(_packed, counts), pa.binary()),
            }
        )

    return (
        chunks.select("chunk", "held_out", "length", "ids", "rare")
        .mapInArrow(
            ask,
            "part bigint, chunk bigint, size bigint, contexts bigint, context binary, widths binary, words binary, seen binary",
        )
        .groupBy("part")
        .applyInArrow(answer, "chunk bigint, part bigint, size bigint, counts binary")
        .select("chunk", F.lit(order).alias("order"), "part", "size", "counts")
    )


@dataclass
class Counts:
    """What training has seen of a chunk's pairs: each pair, then its context with a word below each node up to the root."""

    wanted: np.ndarray  # the key of each pair
    counts: np.ndarray
    begins: np.ndarray  # of each key's counts

    @classmethod
    def read(cls, answers: list[dict], chunk: Chunk, order: int, tree: WordTree, partitions: int) -> Counts:
        pairs = Pairs.of(chunk, order, tree, partitions)
        limits = pairs.limits[np.append(np.flatnonzero(np.diff(pairs.limits)), partitions)]
        depths, counts = [np.zeros(0, "u1")], [np.zeros(0, "u4")]
        # A few answers at a time, as this takes several times the memory of the result.
        cuts = np.flatnonzero(np.diff(limits[:-1] // KEYS_AT_ONCE, prepend=-1, append=-1))
        for first, last in zip(cuts, cuts[1:]):
            own, inner = slice(limits[first], limits[last]), limits[first : last + 1] - limits[first]
            paths = Paths.of(pairs.keys[own], pairs.seen[own], inner, order, tree)
            depths.append(paths.depth)
            counts.append(_path_counts(paths, inner, [_unpacked(a["counts"], a["size"], "<u4") for a in answers[first:last]]))
        begins = np.concatenate([[0], np.cumsum(np.concatenate(depths) + np.uint8(1), dtype="i8")])
        return cls(pairs.wanted, np.concatenate(counts), begins)


def _path_counts(paths: Paths, limits: np.ndarray, answers: list[np.ndarray]) -> np.ndarray:
    """What training has seen of each key and below each node above it, given what others add to the keys between ``limits``."""
    told = np.concatenate(answers)
    # Where the next numbers of each answer are, and the answer to each key.
    at = np.cumsum([0, *map(len, answers)])[:-1]
    answer = np.repeat(np.arange(len(at)), np.diff(limits))
    # Below a node with a single key, to which others add nothing, all counts are those of the key.
    counts = np.repeat(paths.seen.astype("u4"), paths.depth + np.uint8(1))
    place = np.cumsum(paths.depth + np.uint8(1), dtype="i8") - 1
    above, depth = np.zeros(len(place), "i8"), 0
    while len(place):
        starts, widths, seen = paths.nodes(depth)
        shared, more = paths.shared[starts], above[starts]
        chosen = np.flatnonzero((more > 0) & (shared < depth)) if depth else np.arange(len(starts))
        sizes = np.bincount(answer[starts[chosen]], minlength=len(at))
        values = told[np.arange(len(chosen)) + np.repeat(at - (np.cumsum(sizes) - sizes), sizes)]
        at = at + sizes
        added = np.zeros(len(starts), "i8")
        added[chosen] = more[chosen] - values if depth else values
        if depth:
            siblings = np.flatnonzero(shared == depth)
            added[siblings] = more[siblings] - added[siblings - 1]
        counts[place] = np.repeat((added + seen).astype("u4"), widths)
        left = np.flatnonzero(np.repeat((added > 0) | (widths > 1), widths) & (paths.depth > depth))
        place, above, answer, paths = place[left] - 1, np.repeat(added, widths)[left], answer[left], paths.only(left)
        depth += 1
    return counts


@dataclass
class Evidence:
    """What the predictors say about a chunk's tokens."""

    chunk: Chunk
    own: np.ndarray  # how often training has each word outside the tree
    contexts: list[Counts]

    @classmethod
    def read(cls, batch: pa.RecordBatch, at: int, tree: WordTree, partitions: int) -> Evidence:
        chunk = Chunk.read(batch, at)
        answers = {order: [] for order in ORDERS}
        for answer in batch.column("counts")[at].as_py():
            answers[answer["order"]].append(answer)
        own, *contexts = (Counts.read(answers[order], chunk, order, tree, partitions) for order in ORDERS)
        return cls(chunk, own.counts[own.wanted], contexts)

    def bits(self, tree: WordTree, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Number of bits of each token that ``order`` lists; gate and three guesses of every bit.

        Guesses are log odds of the bit that came.
        """
        ids = self.chunk.ids[order]
        codes = tree.starts[ids]
        sizes = tree.starts[ids + 1] - codes
        before = np.cumsum(sizes) - sizes
        bit = np.arange(sizes.sum())
        chance = tree.chance.take(np.repeat(codes - before, sizes) + bit)
        guesses = [np.log(chance / (1 - chance))]
        gate = np.zeros(len(bit), "u1")
        for context in self.contexts:
            at = np.repeat(context.begins[context.wanted[order]] - before, sizes) + bit
            came, total = context.counts.take(at).astype("f4"), context.counts.take(at + 1).astype("f4")
            guesses.append(np.log((came + PRIOR * chance) / (total - came + PRIOR * (1 - chance))))
            gate *= GATES
            for least in EVIDENCE:
                gate += (total > least).view("u1")
        return sizes, gate, guesses

    def rare_shares(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word outside the tree: its chance among these by context, and what is left to its own count."""
        outside, tokens = self.chunk.outside, len(self.chunk.ids)
        met, left = np.zeros(len(outside)), np.ones(len(outside))
        for context in reversed(self.contexts):
            begins = context.begins[context.wanted]
            total = context.counts[begins[outside]] + PRIOR
            met += left * context.counts[begins[tokens:]] / total
            left *= PRIOR / total
        return met, left


def first_weights() -> np.ndarray:
    """Weights by evidence of the one-word and the two-word context."""
    weights = np.zeros((GATES, GATES, 3), "f4")
    for one in range(GATES):
        for two in range(GATES):
            share_two = 0.2 * two
            share_one = (1 - share_two) * 0.25 * one
            weights[one, two] = 1 - share_one - share_two, share_one, share_two
    return weights.reshape(GATES * GATES, 3)


def block_numbers(places: np.ndarray) -> np.ndarray:
    """The block of each word of a document, given its place there."""
    growing = np.log2(np.maximum(places, 1) / FIRST_BLOCK).astype("i8") + 1
    growing[places < FIRST_BLOCK] = 0
    return np.where(places < BLOCK, growing, places // BLOCK + int(math.log2(BLOCK / FIRST_BLOCK)))


def log_likelihood(tree: WordTree, evidence: Evidence, rate: float = 0.02) -> np.ndarray:
    """Natural log probability of each document's ids under the mixture."""
    lengths = evidence.chunk.lengths
    starts = np.cumsum(lengths) - lengths
    limits = np.flatnonzero(np.diff(starts // SIDE_BY_SIDE, prepend=-1, append=-1))
    return np.concatenate(
        [_side_by_side(tree, evidence, starts[a], lengths[a:b], rate) for a, b in zip(limits, limits[1:])]
    )


def _side_by_side(tree: WordTree, evidence: Evidence, start: int, lengths: np.ndarray, rate: float) -> np.ndarray:
    """The same for neighbouring documents, the first of which begins at token ``start``.

    They are scored one block of words after the other; a block is predicted
    with the weights that the document's earlier blocks left behind.  Blocks
    start small, so that short documents adapt too.
    """
    block = block_numbers(np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths))
    # Sorting small integers is several times faster.
    order = np.argsort(block.astype("u2" if block.max(initial=0) < 1 << 16 else "i8"), kind="stable")
    sizes, gate, guesses = evidence.bits(tree, order + start)
    limits = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(np.bincount(block))]
    sets = np.repeat(np.repeat(np.arange(len(lengths)) * GATES**2, lengths)[order], sizes) + gate
    weights = np.tile(first_weights(), (len(lengths), 1)).T.copy()
    result = np.zeros(len(weights[0]))
    for begin, end in zip([0, *limits], limits):
        own, given = sets[begin:end], [x[begin:end] for x in guesses]
        odds = np.exp(np.clip(-sum(w.take(own) * x for w, x in zip(weights, given)), -60, 60))
        result -= np.bincount(own, weights=np.log(1 + odds), minlength=len(result))
        error = odds / (1 + odds)
        share = rate / np.sqrt(np.maximum(1, np.bincount(own, minlength=len(result))))
        for w, x in zip(weights, given):
            w += share * np.bincount(own, weights=error * x, minlength=len(result))
    return result.reshape(len(lengths), -1).sum(axis=1)


def score_documents(docs: DataFrame, held_out_of: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (``doc_id, text``).

    The model learns from documents whose id, as text, has a CRC-32 that does
    not leave ``held_out`` when divided by ``held_out_of``; a null id counts as
    empty text.  Tokens are the words and one end per text (null: empty).

    ``n_known`` counts tokens that training has seen, ``base_score`` is that of
    single-word frequencies with one added to each count, ``score`` that of the
    mixture over the same events, and ``bits_per_byte`` spreads it over the
    text's bytes and its end.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mixing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        with removing_shuffles(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % held_out_of
    docs = docs.select("doc_id", "text", (fold == held_out).alias("held_out"))
    vocabulary = stored(count_words(docs.where(~F.col("held_out"))), "words")
    # Bounded: the end count and the COMMON_WORDS most frequent words.
    ends = vocabulary.where("word = X''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = vocabulary.where("word != X''")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common_words, common_counts = common["word"].to_pylist(), common["n"].to_pylist()
    rest = total - sum(common_counts)
    shared = spark.sparkContext.broadcast(WordTree.build(common_words, [ends, rest, *common_counts]))
    tokens, kinds = total + ends, distinct + (ends > 0)
    rare_mass = rest + distinct - len(common_words) + 1
    chunks = stored(gather_chunks(docs.withColumn("row", F.monotonically_increasing_id()), shared), "chunks")
    partitions = 1 + tokens // PARTITION_PAIRS
    counts = [
        stored(context_counts(chunks, order, step, shared, partitions), f"counts-{order}-{step}")
        for order in ORDERS
        for step in range(STEPS[order])
    ]
    counts = reduce(DataFrame.union, counts)
    answers = F.sort_array(F.collect_list(F.struct("order", "part", "size", "counts"))).alias("counts")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        logs = np.log10(tree.counts + 1)
        known = tree.counts > 0
        for batch in batches:
            for at in range(len(batch)):
                evidence = Evidence.read(batch, at, tree, partitions)
                ids, lengths, outside = evidence.chunk.ids, evidence.chunk.lengths, evidence.chunk.outside
                starts = np.cumsum(lengths) - lengths
                base, seen = logs[ids], known[ids].astype("i8")
                base[outside], seen[outside] = np.log10(evidence.own + 1.0), evidence.own > 0
                met, left = evidence.rare_shares()
                among_rare = np.zeros(len(ids))
                among_rare[outside] = np.log10(met + left / rare_mass * (evidence.own + 1.0))
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(c)[at].values for c in ("doc_id", "held_out", "length", "bytes")],
                        pa.array(np.add.reduceat(seen, starts)),
                        pa.array(np.add.reduceat(base, starts) - lengths * math.log10(tokens + kinds + 1)),
                        pa.array(log_likelihood(tree, evidence) / math.log(10) + np.add.reduceat(among_rare, starts)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "bytes", "n_known", "base_score", "score"],
                )

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, bytes bigint, n_known bigint, base_score double, score double"
    scored = []
    for number in range(PASSES):
        own = F.pmod(F.xxhash64("chunk"), F.lit(PASSES)) == number
        met = chunks.where(own).join(counts.where(own).groupBy("chunk").agg(answers), "chunk")
        scored.append(stored(met.mapInArrow(score, schema), f"scored-{number}"))
    return reduce(DataFrame.union, scored).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") * math.log2(10) / F.col("bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents of the folder."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))
