"""Words of whole texts: letters, digits and everything other than ASCII, with A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
PIECE = 1 << 20


def split_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, a piece at a time, so that a very long text needs little memory."""
    data = text.encode("utf-8").translate(WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
