"""Turning raw message-log records into typed page hits and quarantined rejects.

A record is identified by ``(topic, kafka_partition, kafka_offset)``; rows that
share the identity are copies landed twice and are identical, so any copy may
stand for the record.  Producer resends carry a new offset and are separate
records.

Parsing is a pure function of a row, so it runs before de-duplication: the
de-duplicating shuffle then carries only the parsed columns a query needs
instead of the raw payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.wire import SEPARATOR, decode_utf8, parse_event_time, wire_field, wire_fields

RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]

# Reasons a record is quarantined, in the order they are checked.
NO_VALUE = "no_value"
NOT_UTF8 = "not_utf8"
NO_URL = "no_url"
BAD_TIME = "bad_time"

HIT_COLUMNS = RECORD_ID + ["kafka_time", "source", "ip", "starttime", "url"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record identity; landed copies collapse to one.

    Copies are identical, so any one may stand for its record.  Hash
    partitioning on the identity first lets the de-duplication run as one
    sort after the shuffle; left to itself the planner sorts on both sides
    of it, and the map-side pass removes almost nothing because copies are
    rare.  Columns a query drops are still pruned before the shuffle.
    """
    return log.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)


def with_line(log: DataFrame) -> DataFrame:
    """Add ``line``: the payload decoded as UTF-8, or null when undecodable."""
    return log.withColumn("line", decode_utf8("value"))


def split_lines(log: DataFrame) -> DataFrame:
    """Add the line, its fields and the four named text fields."""
    fields = wire_fields(F.col("line"))
    return (
        with_line(log)
        .withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields"))
        .withColumn("source", wire_field(F.col("fields"), 1))
        .withColumn("time_text", wire_field(F.col("fields"), 2))
        .withColumn("ip", wire_field(F.col("fields"), 3))
        .withColumn("url", wire_field(F.col("fields"), 4))
    )


def classify(log: DataFrame) -> DataFrame:
    """Parse every row and give the first reason it is rejected, or null.

    Adds ``line``, ``source``, ``time_text``, ``ip``, ``url``, ``starttime``
    and ``reason``.  A row is accepted when its payload is valid UTF-8, its
    fourth field (the URL) exists and is non-empty, and its second field is
    an accepted event time.

    A non-empty fourth field means at least four fields survive the dropping
    of trailing empty ones, so the plain split serves here: the costly strip
    of trailing separators is only needed where the field count is reported.
    """
    parts = with_line(log).withColumn("parts", F.split(F.col("line"), SEPARATOR, -1))
    parsed = (
        parts.withColumn("source", wire_field(F.col("parts"), 1))
        .withColumn("time_text", wire_field(F.col("parts"), 2))
        .withColumn("ip", wire_field(F.col("parts"), 3))
        .withColumn("url", wire_field(F.col("parts"), 4))
        .withColumn("starttime", parse_event_time(F.col("time_text")))
        .drop("parts")
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit(NO_VALUE))
        .when(F.col("line").isNull(), F.lit(NOT_UTF8))
        .when(F.coalesce(F.col("url"), F.lit("")) == "", F.lit(NO_URL))
        .when(F.col("starttime").isNull(), F.lit(BAD_TIME))
    )
    return parsed.withColumn("reason", reason)


def _accepted() -> Column:
    """Acceptance as a predicate on parsed columns."""
    return (F.col("url") != "") & F.col("starttime").isNotNull()


def parse_hits(log: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted rows of the log as typed hits, one per input row.

    With ``strict=True`` the first rejected row fails the job instead, which
    suits pipelines that must never quarantine silently.

    The parsed fields pass through ``inline``: a filter on plain columns would be
    pushed below the parse with a copy of it, and every line parsed twice or more.
    """
    rows = classify(log)
    if strict:
        rows = rows.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("rejected log record: "), F.col("reason"))),
            ),
        )
        return rows.where(F.col("reason").isNull()).select(*HIT_COLUMNS)
    fields = F.inline(F.array(F.struct("source", "ip", "starttime", "url")))
    return rows.select(*RECORD_ID, "kafka_time", fields).where(_accepted())


def reject_lines(log: DataFrame) -> DataFrame:
    """Rejected rows of the log with their reason, one per input row."""
    return (
        classify(log)
        .where(F.col("reason").isNotNull())
        .select(*RECORD_ID, "kafka_time", "line", "reason")
    )


def accepted_hits(log: DataFrame) -> DataFrame:
    """Distinct accepted records: the hits every traffic query starts from.

    Parses first and de-duplicates on the record identity afterwards, so the
    shuffle carries parsed columns and Catalyst prunes the ones a query drops.
    """
    return distinct_records(parse_hits(log))


def quarantined(log: DataFrame) -> DataFrame:
    """Distinct rejected records with the first failing check."""
    return distinct_records(reject_lines(log))


def decoded_records(log: DataFrame) -> DataFrame:
    """Distinct records as text lines; the message key is dropped."""
    return distinct_records(with_line(log).select(*RECORD_ID, "kafka_time", "line"))


def line_fields(log: DataFrame) -> DataFrame:
    """Distinct decodable records split into their four named text fields."""
    return distinct_records(
        split_lines(log)
        .where(F.col("line").isNotNull())
        .select(*RECORD_ID, F.col("n_fields").cast("int").alias("n_fields"), "source", "time_text", "ip", "url")
    )


def event_times(log: DataFrame) -> DataFrame:
    """Distinct decodable records with at least two fields, with typed times."""
    return distinct_records(
        split_lines(log)
        .where(F.col("line").isNotNull() & (F.col("n_fields") >= 2))
        .select(*RECORD_ID, "time_text", parse_event_time(F.col("time_text")).alias("starttime"))
    )
