"""Token ids of text chunks, each distinct chunk tokenized once per task.

Where a tokenizer can never join characters across some boundary, the ids of
a text are those of its chunks in order.  Words repeat, so looking chunks up
is much cheaper than tokenizing the text again.
"""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

import numpy as np


class ChunkTable:
    """Maps chunks to their ids as little-endian unsigned 32-bit bytes.

    ``limit`` bounds the memory in bytes: a larger table is emptied and
    refilled, which costs time but never changes a result.
    """

    #: What an entry takes besides its chunk and ids, about.
    ENTRY = 100

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 128 << 20):
        self._encode = encode
        self._limit = limit
        self._table: dict[str, bytes] = {}
        self.size = 0

    def join(self, documents: list[list[str]]) -> list[bytes]:
        """The ids of each document, given as its list of chunks."""
        new = list(set().union(*documents).difference(self._table))
        if new:
            ids = self._encode(new)
            flat = np.fromiter((i for each in ids for i in each), "<u4").tobytes()
            at = 0
            for chunk, each in zip(new, ids):
                self._table[chunk] = own = flat[at : at + 4 * len(each)]
                self.size += getsizeof(chunk) + getsizeof(own) + self.ENTRY
                at += 4 * len(each)
        joined = [b"".join(map(self._table.__getitem__, chunks)) for chunks in documents]
        if self.size > self._limit:
            self._table.clear()
            self.size = 0
        return joined


def slices(texts: list[str], max_chars: int = 2_000_000):
    """Consecutive (start, end) ranges of about ``max_chars`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
