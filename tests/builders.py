"""Small tables built inside tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pagepulse.sources.tables import SCHEMAS

DAY = dt.datetime(2018, 6, 27)


def at(hh: int, mm: int, ss: int, micros: int = 0) -> dt.datetime:
    """A UTC instant on the test day."""
    return DAY.replace(hour=hh, minute=mm, second=ss, microsecond=micros)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def log(spark: SparkSession, lines: list[str | bytes | None], topic: str = "site_log") -> DataFrame:
    """Log records on one partition; offsets are the line numbers, arrival
    one second apart from 12:00:00."""
    rows = []
    for i, line in enumerate(lines):
        value = line.encode("utf-8") if isinstance(line, str) else line
        rows.append((topic, 0, i, at(12, 0, 0) + dt.timedelta(seconds=i), None, value))
    return table(spark, "log_messages", rows)
