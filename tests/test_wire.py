"""Parsing and encoding of wire lines ``source;time;ip;url``.

Every line here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepulse.functions.serving import clamp_points, display_label
from pagepulse.functions.wire import encode_hit
from pagepulse.operators import logs
from tests.builders import at, log


def _parsed(spark, lines):
    rows = logs.classify(log(spark, lines)).orderBy("kafka_offset").collect()
    return [(r.reason, r.source, r.ip, r.starttime, r.url) for r in rows]


def test_accepted_and_rejected_lines(spark):
    lines = [
        "1;2018-06-27 12:00:00;10.0.0.1;/a;extra",
        "1;2018-6-7 12:00:01;10.0.0.1;/a",
        "1;2018-06-27 12:00:01.250;10.0.0.1;/a",
        "1;2018-06-27 12:00:00;;/a",
        "1;2018-06-27 12:00:00;10.0.0.1",
        "1;2018-06-27 12:00:00;10.0.0.1;",
        "1;junk;10.0.0.1;/a",
        "1;2018-06-27T12:00:01;10.0.0.1;/a",
        "1;2018-02-30 12:00:00;10.0.0.1;/a",
        "",
        None,
        b"1;2018-06-27 12:00:00;10.0.0.1;/p\xff",
        "1; 2018-06-27 12:00:02 ;10.0.0.1;/a",
        "1;2018-06-27 12:00:03.1234567;10.0.0.1;/a",
        "1;2018-06-27 12:00:60;10.0.0.1;/a",
        "1;1530100800;10.0.0.1;/a",
        "﻿1;2018-06-27 12:00:04;10.0.0.1;/a\n",
        "1;2018-06-27 12:00:05;10.0.0.1;;;",
        ";;;",
    ]
    got = _parsed(spark, lines)
    assert got[0] == (None, "1", "10.0.0.1", at(12, 0, 0), "/a")
    assert got[1][3] == dt.datetime(2018, 6, 7, 12, 0, 1)
    assert got[2][3] == at(12, 0, 1, 250_000)
    assert got[3][:3] == (None, "1", "")
    assert [g[0] for g in got[4:11]] == [
        "no_url", "no_url", "bad_time", "bad_time", "bad_time", "no_url", "no_value"
    ]
    assert got[11][0] == "not_utf8"
    assert got[12][3] == at(12, 0, 2)
    assert got[13][3] == at(12, 0, 3, 123_456)
    assert got[14][0] == "bad_time"
    assert got[15][0] == "bad_time"
    assert got[16] == (None, "﻿1", "10.0.0.1", at(12, 0, 4), "/a\n")
    assert got[17][0] == "no_url"
    assert got[18][0] == "no_url"


def test_fields_follow_jvm_split(spark):
    lines = ["", "a", "a;b;;", ";;;", "a;;b", "a;b;c;d;e"]
    rows = logs.line_fields(log(spark, lines)).orderBy("kafka_offset").collect()
    assert [r.n_fields for r in rows] == [1, 1, 2, 0, 3, 5]
    assert (rows[0].source, rows[0].time_text) == ("", None)
    assert (rows[4].source, rows[4].time_text, rows[4].ip) == ("a", "", "b")
    assert rows[5].url == "d"


def test_landed_copies_count_once(spark):
    base = log(spark, ["1;2018-06-27 12:00:00;10.0.0.1;/a", "1;2018-06-27 12:00:00;10.0.0.1;/a"])
    doubled = base.unionByName(base)
    assert doubled.count() == 4
    # Two records (a producer resend has its own offset), each landed twice.
    assert logs.accepted_hits(doubled).count() == 2


def test_clamp_points(spark):
    cases = {
        None: 10, "": 10, "abc": 10, "12.5": 10, "-3": 10, "5": 10, "10": 10, " 42 ": 42,
        "100": 100, "101": 100, "99999999999": 100, "0x20": 10, "+77": 77,
        "-99999999999999999999999": 10, "99999999999999999999999": 100, "007": 10, "0050": 50,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", clamp_points("t").alias("p")).collect()}
    assert got == cases


def test_display_label_shifts_without_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 0, 0, 7, 900_000),)], "t timestamp")
    assert df.select(display_label("t")).first()[0] == "2025-11-01 20:00:07"


def test_clock_seconds_cuts_to_the_second(spark):
    from pagepulse.functions.wire import clock_seconds

    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 0, 0, 7, 999_999),)], "t timestamp")
    row = df.select(clock_seconds("t").alias("cut"), clock_seconds().alias("now")).first()
    assert row.cut == dt.datetime(2025, 11, 2, 0, 0, 7)
    assert row.now.microsecond == 0


@settings(max_examples=25, deadline=None)
@given(
    ip=st.text(st.characters(blacklist_characters=";", blacklist_categories=("Cs",)), max_size=12),
    url=st.text(st.characters(blacklist_characters=";", blacklist_categories=("Cs",)), min_size=1, max_size=20),
    second=st.integers(0, 86_399),
    micros=st.integers(0, 999_999),
)
def test_encode_then_parse_round_trip(spark, ip, url, second, micros):
    t = dt.datetime(2025, 11, 2) + dt.timedelta(seconds=second, microseconds=micros)
    line = (
        spark.createDataFrame([(t, ip, url)], "t timestamp, ip string, url string")
        .select(encode_hit(F.lit("1"), F.col("t"), F.col("ip"), F.col("url")).alias("line"))
        .first()
        .line
    )
    if url.rstrip(";") != url:
        return
    got = _parsed(spark, [line])[0]
    assert got == (None, "1", ip, t.replace(microsecond=0), url)
