"""Columns that operators add to documents for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def document_key() -> Column:
    """``doc_id``; where it is null, a number above 2**62 from the text, so that only equal texts share one."""
    from_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return F.coalesce(F.col("doc_id").cast("bigint"), from_text)
