"""Column expressions: landing-time parsing and state-code cleaning.

The malformed times and state values (including the injection-like text) are
made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from vitrine.functions.states import classify_state, clean_state, is_two_capitals, strip_ws
from vitrine.functions.times import days_between, parse_landing_time


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-02-30 10:00:00", None),
        ("31/12/2024 08:15:00", None),
        ("2024-07-01T12:00:00Z", None),
        ("", None),
        ("n/a", None),
        ("2024-7-1 1:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("2024-01-01 10:00:60", None),
        ("2024-01-01 10:00:00\n", None),
        (" 2024-01-01 10:00:00", None),
        (None, None),
    ],
)
def test_parse_landing_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_landing_time("t").alias("x")).first().x
    assert got == expected


def test_parse_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_landing_time("t").alias("x")).first().x
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "raw, clean, status",
    [
        ("SP", "SP", "valid"),
        (" sp ", "SP", "valid"),
        ("sp", "SP", "valid"),
        ("rj\t", "RJ", "valid"),
        ("MG\n", "MG", "valid"),
        (" ba ", "BA", "valid"),
        (None, None, "absent"),
        ("", None, "invalid"),
        ("ZZ", None, "invalid"),
        ("XXX", None, "invalid"),
        ("S P", None, "invalid"),
        ("São", None, "invalid"),
        ("' OR 1=1 --", None, "invalid"),
        ("x" * 600, None, "invalid"),
    ],
)
def test_state_cleaning(spark, raw, clean, status):
    df = spark.createDataFrame([(raw,)], "s string")
    r = df.select(clean_state("s").alias("c"), classify_state("s").alias("k")).first()
    assert (r.c, r.k) == (clean, status)


def test_strip_ws_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("  a b\t",)], "s string")
    assert df.select(strip_ws("s").alias("x")).first().x == "a b"


def test_two_capitals_rejects_trailing_newline(spark):
    df = spark.createDataFrame([("SP",), ("SP\n",), ("sp",), ("SPX",)], "s string")
    got = [r.x for r in df.select(is_two_capitals("s").alias("x")).collect()]
    assert got == [True, False, False, False]


def test_days_between_ignores_time_of_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 6, 29, 23, 59, 59),), (dt.datetime(2024, 4, 1, 0, 0),),
         (dt.datetime(2024, 7, 2, 10, 0),)],
        "t timestamp_ntz",
    )
    got = [r.d for r in df.select(days_between(dt.date(2024, 6, 30), "t").alias("d")).collect()]
    assert got == [1, 90, -2]


@pytest.mark.parametrize("raw", [" sp ", "sp\u3000", "\u00a0SP\n", "sp\x1c", "s p", ""])
def test_parameter_and_column_cleaning_agree(spark, raw):
    from vitrine.functions.states import clean_code

    df = spark.createDataFrame([(raw,)], "s string")
    assert clean_code(raw) == df.select(clean_state("s").alias("c")).first().c
