"""SentencePiece encoding and decoding of whole documents.

The model marks white space with ``▁`` and its pieces start with the mark or
hold none, so no piece reaches from one marked word into the next.  Each task
keeps a table of the distinct marked words it has met, has the library segment
each of them once, and joins the ids back by position.  Models whose pieces do
cross a mark, or that normalize text, have every text segmented as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.chunk_table import ChunkTable, slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
PROBE = "  Two  words,\n\tthen  ﬁve　more ½ "


def marked_words(text: str) -> list[str]:
    """``text`` cut before every run of white-space marks; empty for no text."""
    return MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []


class PieceEncoder:
    """Encodes texts exactly as the library does, without begin or end ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        alone = [self.library.piece_to_id(MARK)]
        # The library puts the first mark of a text itself, except on no text.
        self._table = ChunkTable(
            lambda words: [
                ids if word != MARK else alone
                for word, ids in zip(words, self.library.encode([w[1:] for w in words], num_threads=1))
            ]
        )
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.by_word = not any(MARK in p.lstrip(MARK) for p in pieces)
        self.by_word = self.by_word and self.encode([PROBE])[0].tolist() == self.library.encode(PROBE)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, "<i4") for ids in self.library.encode(texts, num_threads=1)]
        return [np.frombuffer(ids, "<i4") for ids in self._table.join([marked_words(t) for t in texts])]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist()) if len(ids) else ""


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``ids`` are the piece ids of the whole text, ``decoded`` is the text read
    back from them.  Null and empty texts have no ids and decode to nothing.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts):
                ids = encoder.encode(texts[start:end])
                offsets = np.cumsum([0, *map(len, ids)], dtype="i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:end],
                        pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")


def digest_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece count and fingerprints of the ids and the decoded text per document.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
