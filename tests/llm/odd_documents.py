"""Documents that a real table holds now and then, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint,"
    " row bigint, line string, kept boolean, ids string, bits bigint, word string, batch bigint"
)
PROSE = "the quick brown fox jumps over the lazy dog and runs to the river in the early light of a cold morning"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text, lang, source), with further columns whose names operators use inside."""
    return spark.createDataFrame([(*r, 0, 1, "l", False, "i", 2, "w", 3) for r in rows], SCHEMA)


def odd_rows() -> list[tuple]:
    notice = "this notice stands on every site of the network and says nothing new at all"
    return [
        (1, PROSE, "en", "a"),
        (2, PROSE, "en", "b"),
        (2, PROSE, "en", "b"),
        (3, None, "en", "c"),
        (4, "", None, None),
        (5, " \n\t\x0b ", "xx", "d"),
        (None, PROSE + " again", "en", "e"),
        (6, " ".join(f"Word{i % 977}" for i in range(60_000)), "en", "f"),
        (7, "x" * 50_000, "en", "g"),
        (8, "Été ▁ <|end|> \\<| <|endoftext|> \x00 \U0001f600 z", "fr", "h"),
        *((20 + i, f"{notice}\nown text {i}\n{notice}", "en", f"s{i}") for i in range(12)),
    ]
