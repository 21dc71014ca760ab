"""Conversion rules on hand-picked texts, including the odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    blank_to_null,
    canonical_numeric,
    date_is_valid,
    double_text,
    flag_is_valid,
    format_date,
    int_is_valid,
    parse_date,
    parse_flag,
    parse_int,
    parse_price,
    price_is_valid,
)


def _apply(spark, values, *exprs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [tuple(r) for r in df.select(*[e(F.col("v")) for e in exprs]).collect()]


def test_dates_accept_unpadded_and_trailing_time_and_never_read_month_as_minutes(spark):
    rows = _apply(spark, ["2017-02-25", "2017-2-25", "2017-02-25 00:00:00", " 2017-2-5 ", "1843-12-21"], parse_date)
    assert [r[0] for r in rows] == [dt.date(2017, 2, 25)] * 3 + [dt.date(2017, 2, 5), dt.date(1843, 12, 21)]


@pytest.mark.parametrize("text,valid", [("", True), ("   ", True), (None, True), ("2017-02-30", False),
                                         ("2017-02-29", False), ("17-02-01", False), ("2017/02/01", False),
                                         ("2017-02-01T00:00", False), ("2016-02-29", True)])
def test_date_validity(spark, text, valid):
    assert _apply(spark, [text], date_is_valid)[0][0] is valid


def test_canonical_date_text(spark):
    assert _apply(spark, ["2017-2-5 00:00:00"], lambda c: format_date(parse_date(c)))[0][0] == "2017-02-05"


def test_blank_to_null_only_for_empty_text(spark):
    assert [r[0] for r in _apply(spark, ["", " ", "x", None], blank_to_null)] == [None, " ", "x", None]


@pytest.mark.parametrize("text,value,valid", [(" 7 ", 7, True), ("+7", 7, True), ("-0", 0, True), ("7.5", None, False),
                                               ("", None, False), (None, None, True), ("99999999999", None, False)])
def test_integers(spark, text, value, valid):
    assert _apply(spark, [text], parse_int, int_is_valid)[0] == (value, valid)


@pytest.mark.parametrize("text,value", [("True", True), ("y", True), ("on", True), ("1", True), (" TRU ", True),
                                         ("FALSE", False), ("off", False), ("0", False), ("n", False)])
def test_flag_spellings(spark, text, value):
    assert _apply(spark, [text], parse_flag, flag_is_valid)[0] == (value, True)


@pytest.mark.parametrize("text", ["1.0", "o", "maybe", "yess"])
def test_bad_flags(spark, text):
    assert _apply(spark, [text], parse_flag, flag_is_valid)[0] == (None, False)


@pytest.mark.parametrize("text,value,valid", [("71.49", 71.49, True), ("+71.49", 71.49, True), ("071.49", 71.49, True),
                                               (".5", 0.5, True), ("12.", 12.0, True), ("", None, True),
                                               ("71,49", None, False), ("1.5d", None, False), ("1e3", None, False),
                                               ("-", None, False)])
def test_prices(spark, text, value, valid):
    assert _apply(spark, [text], parse_price, price_is_valid)[0] == (value, valid)


@pytest.mark.parametrize("text,canonical", [("012.50", "12.50"), ("+3", "3"), (".5", "0.5"), ("-0.0", "-0.0"),
                                             ("146.480", "146.480"), ("000", "0"), ("12.", "12"), ("71,49", None)])
def test_canonical_numeric(spark, text, canonical):
    assert _apply(spark, [text], canonical_numeric)[0][0] == canonical


@pytest.mark.parametrize("value,text", [(100.0, "100"), (12.5, "12.5"), (1e7, "10000000"), (0.0, "0"),
                                         (2090.0, "2090"), (0.1 + 0.2, "0.30000000000000004"), (0.0001, "0.0001"),
                                         (123456789012345.0, "123456789012345"), (None, None)])
def test_double_text_is_shortest_round_trip(spark, value, text):
    assert _apply(spark, [value], double_text, dtype="double")[0][0] == text
