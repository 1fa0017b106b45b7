from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import na_to_null, parse_number, parse_timestamp, standard_color, strip_ws


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_parse_or_become_null(spark):
    got = _one(spark, ["99.99", "abc", "0", ".5000", " 86.16 ", "1,250.00", "NaN", "", None, "-5.00", "1e3"],
               lambda c: parse_number(c, "decimal(18,4)"))
    assert got == [Decimal("99.9900"), None, Decimal("0.0000"), Decimal("0.5000"), Decimal("86.1600"),
                   None, None, None, None, Decimal("-5.0000"), Decimal("1000.0000")]


def test_decimal_rounds_half_up(spark):
    assert _one(spark, ["2.67455", "99.99999"], lambda c: parse_number(c, "decimal(18,4)")) == [
        Decimal("2.6746"), Decimal("100.0000")]


def test_timestamps(spark):
    got = _one(spark, ["2019-04-30 00:00:00.000", "junk", None, "2019-02-30", "2021-01-03",
                       "2022-06-16T20:41:55", "31/12/2020"], parse_timestamp)
    assert got == [dt.datetime(2019, 4, 30), None, None, None, dt.datetime(2021, 1, 3),
                   dt.datetime(2022, 6, 16, 20, 41, 55), None]


def test_title_case_by_letter_runs(spark):
    got = _one(spark, ["silver/black", "o'neil x2y", " BLUE ", "na", None, "", "N/A", "　red\t"],
               standard_color)
    assert got == ["Silver/Black", "O'Neil X2Y", "Blue", "N/A", "N/A", "N/A", "N/A", "Red"]


def test_strip_unicode_white_space(spark):
    # Made-up names padded with tabs, line breaks, no-break and ideographic spaces.
    got = _one(spark, ["\n Tundra Rack 　", " Fjäll ", "a b"], strip_ws)
    assert got == ["Tundra Rack", "Fjäll", "a b"]


def test_na_tokens_are_exact(spark):
    got = _one(spark, ["NA", "na", " NA", "NULL", "nan", "#N/A", "", "Blue"], na_to_null)
    assert got == [None, "na", " NA", None, None, None, None, "Blue"]
