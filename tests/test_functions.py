"""Scalar expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cleanframe.functions.text import fold
from cleanframe.functions import (
    ci,
    ci_startswith,
    divide_by_text,
    parse_mdy,
    parse_mdy_strict,
    round_half_even,
    text_as_number,
    trim_spaces,
    trim_trailing,
    unquote_csv,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_fold_ignores_case_and_accents_not_spaces(spark):
    df = spark.createDataFrame([("Café", "CAFE"), ("a ", "a"), (" ", ""), ("Tálo", "talo")], "a string, b string")
    got = [r["eq"] for r in df.select((ci("a") == ci("b")).alias("eq")).collect()]
    assert got == [True, False, False, True]


def test_prefix_under_fold(spark):
    assert one(spark, lambda c: ci_startswith(c, "ab"), "Ábc") is True
    assert one(spark, lambda c: ci_startswith(c, "Crypto"), " Crypto") is False


def test_text_as_number(spark):
    assert one(spark, lambda c: text_as_number(c) == 1, "1.0") is True
    assert one(spark, lambda c: text_as_number(c) == 1, "1") is True
    assert one(spark, text_as_number, "12abc") is None
    assert one(spark, text_as_number, "") is None


def test_trims(spark):
    assert one(spark, trim_spaces, " \ta\t ") == "\ta\t"
    assert one(spark, lambda c: trim_trailing(c, "."), "a.b..") == "a.b"
    with pytest.raises(ValueError):
        trim_trailing(F.col("v"), "..")


def test_dates(spark):
    assert one(spark, parse_mdy, "3/6/2023") == dt.date(2023, 3, 6)
    assert one(spark, parse_mdy, "03/06/2023") == dt.date(2023, 3, 6)
    for bad in ["2/30/2023", "3/6/23", "3/6/2023 x", " 3/6/2023", "NULL", "003/6/2023", "3/6/2023\n"]:
        assert one(spark, parse_mdy, bad) is None, bad
    with pytest.raises(PySparkException):
        one(spark, parse_mdy_strict, "2/30/2023")


def test_division_and_half_even_rounding(spark):
    df = spark.createDataFrame([(5, "0"), (5, "0.4"), (7, "0.56"), (3, "0.08"), (5, "")], "n int, p string")
    got = [r["r"] for r in df.select(round_half_even(divide_by_text("n", "p")).alias("r")).collect()]
    # 5 / 0.4 = 12.5 -> 12; 7 / 0.56 = 12.5 -> 12; 3 / 0.08 = 37.5 -> 38
    assert got == [None, 12.0, 12.0, 38.0, None]
    assert one(spark, lambda c: round_half_even(c), 2.5, "double") == 2.0


def test_unquote_csv(spark):
    assert one(spark, unquote_csv, '"Acme, Inc."') == "Acme, Inc."
    assert one(spark, unquote_csv, '"say ""hi"""') == 'say "hi"'
    assert one(spark, unquote_csv, '"') == '"'
    assert one(spark, unquote_csv, "plain") == "plain"


def test_fold_matches_what_collation_ignores(spark):
    pairs = [("e\u0301", "e"), ("İ", "i"), ("Ø", "o"), ("Ł", "l"), ("ß", "ss"), ("ς", "σ"), ("Ǿ", "o"), ("Æ", "ae")]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.filter(fold("a") != fold("b")).count() == 0
    assert spark.createDataFrame([("é ", "e")], "a string, b string").filter(fold("a") == fold("b")).count() == 0
