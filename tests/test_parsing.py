"""Reading the export's text fields: numbers, times, months and hex payload bits."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainfold.functions import hex_bits, parse_integer, parse_seconds, parse_wei, parse_whole, utc_month

# Made-up field texts, one per way the export writes (or garbles) a number.
CASES = [
    # text, wei, whole, integer, seconds
    ("2.8574e+22", Decimal("28574000000000000000000"), None, None, None),
    (" 12 ", Decimal(12), 12, 12, 12),
    ("1.5", Decimal(2), 2, None, 1),
    ("-1.5", Decimal(-2), -2, None, -2),
    ("1539348460.0", Decimal(1539348460), 1539348460, None, 1539348460),
    ("1539348460.9999999", Decimal(1539348461), 1539348461, None, 1539348460),
    ("nan", None, None, None, None),
    ("Infinity", None, None, None, None),
    ("1_000", None, None, None, None),
    ("0x10", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
    ("+7", Decimal(7), 7, 7, 7),
    ("1,5", None, None, None, None),
    (".5", Decimal(1), 1, None, 0),
    ("1e400", None, None, None, None),
    ("9" * 39, None, None, None, None),
    ("99999999999999999999", Decimal("99999999999999999999"), None, None, None),
    ("253402300800", Decimal(253402300800), 253402300800, 253402300800, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    out = df.select(
        "s",
        parse_wei("s").alias("wei"),
        parse_whole("s").alias("whole"),
        parse_integer("s").alias("integer"),
        parse_seconds("s").alias("seconds"),
    ).collect()
    return {r["s"]: r for r in out}


@pytest.mark.parametrize("case", CASES, ids=[repr(c[0]) for c in CASES])
def test_parsing(parsed, case):
    text, wei, whole, integer, seconds = case
    r = parsed[text]
    assert (r["wei"], r["whole"], r["integer"], r["seconds"]) == (wei, whole, integer, seconds)


def test_utc_month_ignores_session_zone(spark):
    df = spark.createDataFrame([(0,), (1438387199,), (1438387200,), (-1,), (253402300799,)], "t long")
    got = [r[0] for r in df.select(utc_month("t")).collect()]
    assert got == ["1970-01", "2015-07", "2015-08", "1969-12", "9999-12"]


def test_hex_bits(spark):
    df = spark.createDataFrame([("0x" + "f" * 64,), ("",), (None,), ("0",), ("0x",)], "h string")
    assert [r[0] for r in df.select(hex_bits("h")).collect()] == [256, 0, 0, -4, 0]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(10**30), max_value=10**30), min_size=1, max_size=20))
def test_integer_text_reads_exactly(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "s string")
    got = [r[0] for r in df.select(parse_wei("s")).collect()]
    assert got == [Decimal(v) for v in values]
