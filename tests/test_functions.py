"""Boundary cases of the shared column expressions, on values built by the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxflow.functions.columns import (
    folded,
    iso_date,
    js_trim,
    leading_decimal,
    leading_int,
    stock_band,
    truthy_number,
    valid_email,
)
from rxflow.operators.offers import discount_percent
from rxflow.operators.payments import donation_amount


def values(spark, expr, rows, ddl="x string"):
    df = spark.createDataFrame([(r,) for r in rows], ddl)
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_stock_bands(spark):
    rows = [None, -1, 0, 1, 20, 21, 40, 41, 101]
    assert values(spark, stock_band, rows, "x int") == [
        "out-of-stock", "out-of-stock", "out-of-stock", "critical", "critical", "low", "low", "normal", "normal"]


def test_discount_tiers(spark):
    rows = [0, -1, 19, 20, 49, 50, 99, 100]
    assert values(spark, discount_percent, rows, "x int") == [30, 25, 25, 20, 20, 15, 15, 10]


def test_lenient_numbers(spark):
    assert values(spark, leading_int, ["12abc", "12.7", " 12", "abc", "", "-5x", None]) == [12, 12, 12, None, None, -5, None]
    assert values(spark, leading_decimal, ["24.88", "172", "abc", "", "12.345", ".5"]) == [
        Decimal("24.88"), Decimal("172.00"), None, None, Decimal("12.35"), Decimal("0.50")]
    assert values(spark, truthy_number, ["0", "7", "7.0", "x", None, " 3 "]) == [None, 7, 7, None, None, 3]


def test_iso_dates(spark):
    assert values(spark, iso_date, ["2024-02-29", "29/02/2024", "2024-02-30", "2024-02-29\n", None]) == [
        dt.date(2024, 2, 29), None, None, None, None]


def test_donation_rounding_and_points(spark):
    df = spark.createDataFrame([(Decimal("1.40"),), (Decimal("100.20"),)], "t decimal(10,2)")
    rows = df.select(donation_amount(F.col("t")).alias("d"), F.floor("t").alias("p")).collect()
    assert [(r.d, r.p) for r in rows] == [(Decimal("0.04"), 1), (Decimal("2.51"), 100)]


def test_email_check(spark):
    # Made-up addresses for the test.
    rows = ["a@b.co", "a@b", "a b@c.de", "a@b.c\n", "@b.co", "a@b.c.d", "a@b .co"]
    assert values(spark, valid_email, rows) == [True, False, False, False, False, True, False]


def test_trim_and_case_keys(spark):
    assert values(spark, js_trim, ["\t x  ", "﻿y\n", "   "]) == ["x", "y", ""]
    assert values(spark, folded, ["Paid ", " PAID", "paid\t"]) == ["paid", " paid", "paid\t"]
