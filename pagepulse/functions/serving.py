"""Column expressions used when serving chart data."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagepulse.functions.wire import SECONDS_FORMAT

# Site prefix of every catalogue page.
SITE = "http://news.example/"

# Bounds of the number of points a chart shows, and the value used when the
# typed text is not an integer.
POINTS_MIN = 10
POINTS_MAX = 100

# Baselines at or below this value are not shown.
BASELINE_FLOOR = 4

# Fixed shift from stored UTC stamps to chart labels, in hours, with no
# daylight saving.
DISPLAY_OFFSET_HOURS = -4

_INTEGER_TEXT = r"^\s*([+-]?)0*(\d+)\s*\z"


def clamp_points(text: Column | str, lo: int = POINTS_MIN, hi: int = POINTS_MAX) -> Column:
    """Number of chart points from user-typed text.

    The text is an integer when, ignoring white space at both ends, it is an
    optional sign and ASCII digits.  Anything else, null included, counts as
    ``lo``.  The value is limited to ``lo..hi`` without overflow: the digit
    count decides for numbers too long to cast.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(_INTEGER_TEXT)
    sign = F.regexp_extract(t, _INTEGER_TEXT, 1)
    digits = F.regexp_extract(t, _INTEGER_TEXT, 2)
    # Up to 18 significant digits fit a bigint; longer ones are beyond any bound.
    short = F.length(digits) <= 18
    magnitude = F.when(short, digits.cast("bigint"))
    value = F.when(sign == "-", -magnitude).otherwise(magnitude)
    huge = F.when(sign == "-", F.lit(lo)).otherwise(F.lit(hi))
    clamped = F.least(F.lit(hi), F.greatest(F.lit(lo), value))
    return (
        F.when(~ok | t.isNull(), F.lit(lo).cast("bigint"))
        .when(short, clamped.cast("bigint"))
        .otherwise(huge.cast("bigint"))
    )


def page_url(page: Column | str, site: str = SITE) -> Column:
    """Full URL of a page name: the site prefix followed by the name, unchanged."""
    p = F.col(page) if isinstance(page, str) else page
    return F.concat(F.lit(site), p)


def plain_url(url: Column | str) -> Column:
    """One spelling for all variants of a URL.

    Drops white space at both ends, query and fragment, the default port and
    one slash at the end, and turns A-Z into lower case.  All else stays.
    """
    u = F.col(url) if isinstance(url, str) else url
    u = F.regexp_replace(F.regexp_replace(u, r"^\s+|\s+\z", ""), r"(?s)[?#].*\z", "")
    u = F.translate(u, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(F.regexp_replace(u, r"^([^/]*//[^/]*):80(?=/|\z)", "$1"), r"/\z", "")


def display_label(ts: Column | str, offset_hours: int = DISPLAY_OFFSET_HOURS) -> Column:
    """Chart label: the stamp shifted by a fixed number of hours, to the second."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.timestamp_add("HOUR", F.lit(offset_hours), t), SECONDS_FORMAT)


def interval_average(n: Column, divisor: int) -> Column:
    """Truncating integer division used for baselines (1 to 5 of 6 give 0)."""
    return F.call_function("div", n, F.lit(divisor))
