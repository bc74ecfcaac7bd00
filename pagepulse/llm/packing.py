"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; their first piece takes the odd
length, so all others are full.  Pieces are dealt into groups of bounded size,
and each group is packed on its own: best fit, longest first, then a local
search that empties bins.  A group ends with about one bin that is not full,
so many groups cost next to nothing against packing all pieces at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.chunk_table import slices
from pagepulse.session import new_work_dir

#: How the byte-level BPE vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space as the pattern has it, which is not Python's.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def byte_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: one base64 token and its id per line.

    The end-of-text mark takes the id after the last rank, also inside texts.
    """
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
    )


def encode(model: tiktoken.Encoding, text: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers.

    The pattern that splits texts runs out of memory on very long white space.
    Such a run is one piece by the pattern, but for its last character if more
    text follows, so it is merged by itself and the rest encoded around it.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        alone = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if alone else run.end() - 1
        ids.append(model.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        ids.append(np.array(model._encode_single_piece(text[run.start() : end]), "u4"))
        at = end
    ids.append(model.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(ids).astype("<u4").tobytes()


def tokenize_documents(docs: DataFrame, ranks: bytes, max_length: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for ``docs`` (``doc_id, text``).

    ``ranks`` is the content of a byte-level BPE rank file.  Every document
    ends with ``end_id``; null and empty texts consist of it alone.  ``ids``
    holds the piece's ids as little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = byte_tokenizer(ranks)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for first, last in slices(texts):
                rows = []
                for doc_id, text in zip(doc_ids[first:last], texts[first:last]):
                    own = encode(model, text) + end
                    length = len(own) // 4
                    at, upto, piece = 0, length % max_length or max_length, 0
                    while at < length:
                        rows.append((doc_id, piece, at, upto - at, own[4 * at : 4 * upto]))
                        at, upto, piece = upto, upto + max_length, piece + 1
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item positions: longest first, each into the fullest bin it fits."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r tokens of room
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = capacity, len(bins)
            bins.append([i])
        left = room - lengths[i]
        if left:
            with_room[left].append(at)
            rooms |= 1 << left
    return bins


def handfuls(lengths: list[int]) -> dict[tuple[int, int], tuple[int, ...]]:
    """None, one or two of ``lengths``, once per number and sum; single ones first, longest first."""
    counts = Counter(lengths)
    own = sorted(counts, reverse=True)
    found: dict[tuple[int, int], tuple[int, ...]] = {(1, n): (n,) for n in own}
    for k, a in enumerate(own):
        for b in own[k + (counts[a] == 1) :]:
            found.setdefault((2, a + b), (a, b))
    found[0, 0] = ()
    return found


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search between underfull bins until no exchange raises the sum of squared fills.

    An exchange moves one or two items to another bin and up to two, but fewer
    than four in all, back.  Emptier bins give first, and bins left without
    items are dropped.  The search ends early once the items could not be in
    fewer bins.

    If a bin gives ``size`` and gets ``back``, squared fills rise exactly when
    ``back < size`` and the receiver's room plus ``back`` is below the giver's
    room plus ``size``.  So bins are listed by room plus ``back``.
    """
    bins = [list(b) for b in bins]
    fill = [sum(lengths[i] for i in b) for b in bins]
    minimum, count = -(-sum(fill) // capacity), len(bins)
    changes = [0] * len(bins)
    # offers[room + back][number of items back, back]: bins, and their changes so far.
    offers: dict[int, dict[tuple[int, int], list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    known = 0  # bit n is set while offers[n] may have bins

    def held(at: int) -> dict[tuple[int, int], tuple[int, ...]]:
        return handfuls([lengths[i] for i in bins[at]])

    def offer(at: int) -> None:
        nonlocal known
        if 0 < fill[at] < capacity:
            for hand in held(at):
                size = capacity - fill[at] + hand[1]
                offers[size][hand].append((at, changes[at]))
                known |= 1 << size

    def unchanged(listed: list[tuple[int, int]], giver: int) -> int | None:
        """A listed bin, other than ``giver``, that has not changed since."""
        own = []
        while listed and (listed[-1][0] == giver or listed[-1][1] != changes[listed[-1][0]]):
            at, version = listed.pop()
            if version == changes[at]:
                own.append((at, version))
        found = listed[-1][0] if listed else None
        listed.extend(own)
        return found

    def taker(number: int, size: int, giver: int) -> tuple[int, tuple[int, int]] | None:
        """The bin that ``size`` fills best, and what it gives back."""
        nonlocal known
        sizes = known >> size & (1 << capacity - fill[giver]) - 1
        while sizes:
            at_size = size + (sizes & -sizes).bit_length() - 1
            for hand, listed in list(offers[at_size].items()):
                if hand[1] < size and hand[0] + number < 4:
                    at = unchanged(listed, giver)
                    if at is not None:
                        return at, hand
                    if not listed:
                        del offers[at_size][hand]
            if not offers[at_size]:
                known &= ~(1 << at_size)
            sizes &= sizes - 1
        return None

    def move(items: tuple[int, ...], giver: int, at: int) -> None:
        for length in items:
            item = next(i for i in bins[giver] if lengths[i] == length)
            bins[giver].remove(item)
            bins[at].append(item)
            fill[giver] -= length
            fill[at] += length

    def give(giver: int) -> bool:
        """One exchange that takes from ``giver``, if any raises the squared fills."""
        for (number, size), items in held(giver).items():
            found = taker(number, size, giver) if number else None
            if found:
                at, hand = found
                back = held(at)[hand]
                move(items, giver, at)
                move(back, at, giver)
                changes[giver] += 1
                changes[at] += 1
                offer(at)
                return True
        return False

    for at in range(len(bins)):
        offer(at)
    improved = True
    while improved and count > minimum:
        improved = False
        for giver in sorted((i for i in range(len(bins)) if 0 < fill[i] < capacity), key=fill.__getitem__):
            if count == minimum:
                break
            before = changes[giver]
            while fill[giver] and give(giver):
                improved = True
            count -= not fill[giver]
            if changes[giver] != before:
                offer(giver)
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, max_length: int, group_size: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` must be read from storage: groups are dealt by row position,
    which only a table scan repeats when a lost task runs again.  Its column
    ``length`` is at most ``max_length``.  Within a group rows are packed in
    the order of their columns, so reruns give equal results.
    """
    groups = -(-pieces.count() // group_size) or 1
    columns = pieces.columns
    row = F.monotonically_increasing_id()

    def pack(group: pa.Table) -> pa.Table:
        rows = group.sort_by([(c, "ascending") for c in columns])
        lengths = rows["length"].to_pylist()
        sequence, offset = np.zeros(len(rows), "i8"), np.zeros(len(rows), "i8")
        for number, items in enumerate(empty_bins(best_fit(lengths, max_length), lengths, max_length)):
            at = 0
            for i in items:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        sequence += group["packing_group"][0].as_py() << 32
        packed = rows.drop_columns("packing_group")
        return packed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        pieces.withColumn("packing_group", F.pmod(F.xxhash64(row), F.lit(groups)))
        .groupBy("packing_group")
        .applyInArrow(pack, f"{kinds}, sequence_id bigint, offset bigint")
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, max_length: int = 1024, end_id: int = 2
) -> DataFrame:
    """Where every piece of every document (``doc_id, text``) goes.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  The
    checksum covers the piece's ids, so a writer of the sequences can prove
    that it holds the same tokens.  ``tokenizer_dir`` holds
    ``byte_bpe_50k.tiktoken`` and defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        tokenized = tokenize_documents(docs, f.read(), max_length, end_id)
    table = new_work_dir(docs.sparkSession, "pieces")
    tokenized.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(table)
    return pack_pieces(docs.sparkSession.read.parquet(table), max_length)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of the folder, packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
