"""Column expressions for the page-hit wire format ``source;time;ip;url``.

Every function here returns a ``Column`` built only from Spark's built-in
functions, so the work stays inside whole-stage code generation and runs on
the executors next to the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the wire format.
SEPARATOR = ";"

# Accepted event-time text once surrounding white space is ignored: a 4-digit
# year, 1 or 2 digits for month, day, hour, minute and second, one space, and
# an optional fraction of 1 to 9 digits.  Group 1 is the time without the
# surrounding white space.
EVENT_TIME_REGEX = (
    r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,9})?)\s*\z"
)

# Output format of wire times and display labels: whole seconds.
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def decode_utf8(value: Column | str) -> Column:
    """Decode a binary payload as UTF-8 text, byte for byte.

    Null when the payload is null or not valid UTF-8; an empty payload gives
    an empty string.  Nothing is trimmed, so byte-order marks and newlines stay.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(v.cast("string"))


def wire_fields(line: Column | str) -> Column:
    """Split a line at every separator, dropping trailing empty fields.

    This follows the JVM's ``String.split`` with no limit: an empty line is one
    empty field, a line of separators only has no fields, and empty fields
    between separators are kept.  No quoting, escaping or trimming is applied.
    """
    text = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(text, r";+\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR, -1))
    )


def wire_field(fields: Column, position: int) -> Column:
    """Field at a one-based position, or null when the line is shorter."""
    return F.get(fields, position - 1)


def parse_event_time(text: Column | str) -> Column:
    """Read an event-time field as a UTC timestamp, or null if not accepted.

    White space at both ends is ignored.  The rest must match
    ``EVENT_TIME_REGEX`` and be a real calendar date and time; fractions beyond
    microseconds are truncated.  A cast reads such text faster than a datetime
    pattern does.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(t, EVENT_TIME_REGEX, 1).try_cast("timestamp")


def clock_seconds(at: Column | str | None = None) -> Column:
    """A stamp cut to whole seconds: ``at``, or the query's current time.

    Stores stamp writes to the second; cutting (not rounding) keeps a stamp
    from moving into the next second.
    """
    ts = F.current_timestamp() if at is None else (F.col(at) if isinstance(at, str) else at)
    return F.date_trunc("second", ts)


def format_seconds(ts: Column | str) -> Column:
    """Format a timestamp to whole seconds in the session time zone (UTC)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, SECONDS_FORMAT)


def encode_hit(source: Column, starttime: Column, ip: Column, url: Column) -> Column:
    """Build the four-field wire line ``source;time;ip;url``.

    A null field is written as empty text so later fields never shift; the
    time is cut to whole seconds.  Nothing is quoted or escaped.
    """
    parts = [source, format_seconds(starttime), ip, url]
    return F.concat_ws(SEPARATOR, *[F.coalesce(p, F.lit("")) for p in parts])


def utc_instant(stamp: dt.datetime) -> Column:
    """``stamp`` as a timestamp; without a zone of its own it is read as UTC.

    Python would otherwise take it in the zone of the machine that plans the
    query.
    """
    return F.lit(stamp if stamp.tzinfo else stamp.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
