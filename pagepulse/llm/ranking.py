"""The first rows of each group, where tasks have already kept their own best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(found: DataFrame, keys: list[str], spread: str, order: list[Column], limit: int) -> DataFrame:
    """Each group's first ``limit`` rows in ``order``, numbered from 1 in ``rank``.

    Groups are first cut in parts by the hash of ``spread``, so that the
    candidates of one group do not all meet in one task.
    """
    part = F.pmod(F.xxhash64(spread), F.lit(64))
    for group in ([*keys, part], keys):
        number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        found = found.withColumn("rank", number).where(F.col("rank") <= limit)
    return found
