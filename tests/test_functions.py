"""Column functions on hand-written values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from starmart.functions import (
    clean_label,
    exact_parts,
    format_count,
    format_percent,
    is_missing,
    number_text,
    parse_date,
    parse_decimal,
    parse_number,
    parts_value,
    price_tier,
    quarter_label,
    round_half_away,
    round_half_even,
    sum_parts,
    tenure_years,
    to_int_half_even,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens(spark):
    got = _one(spark, ["NA", "null", "", "a", None, " NA", "<NA>"], is_missing)
    assert got == [True, True, True, False, True, False, True]


def test_parse_number(spark):
    got = _one(spark, ["1.5", " 2 ", "1e3", "?", "1,000", "NaN", "1d", "$5", "1.234e+02", "-3", "inf"], parse_number)
    assert got == [1.5, 2.0, 1000.0, None, None, None, None, None, 123.4, -3.0, None]


def test_parse_decimal_is_exact(spark):
    got = _one(spark, ["0.1", "0.2", "1.234e+02", "0.005", "1e17"], parse_decimal)
    assert got == [Decimal(v) for v in ("0.1", "0.2", "123.4", "0.005", "100000000000000000")]


def test_label_cleaning_repeats_without_change(spark):
    once = _one(spark, [" None", "none", " n/a ", "south-west\t"], clean_label)
    assert once == [None, None, None, "South-West"]


def test_parse_date(spark):
    values = ["2024-02-25", "2/3/2024", "2023-13-01", "2024-02-30", "2024", " 2024-1-5\t",
              "2024-01-05 07:03:22", "31/12/2024", "0000-00-00", None]
    got = _one(spark, values, parse_date)
    assert got == [dt.date(2024, 2, 25), dt.date(2024, 2, 3), None, None, None,
                   dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None]


def test_clean_label(spark):
    values = ["south-west", "EAST\t", "o'neil 3rd", " North ", "N/A", "   ", None, "élan"]
    got = _one(spark, values, clean_label)
    assert got == ["South-West", "East", "O'Neil 3Rd", "North", None, None, None, "Élan"]


def test_clean_label_is_idempotent(spark):
    values = ["south-west", " \tEAST", "north-east  ", "line b - baking"]
    once = _one(spark, values, clean_label)
    twice = _one(spark, once, clean_label)
    assert once == twice


def test_title_case_matches_pandas_on_simple_words(spark):
    values = ["south-west", "EAST", "o'neil", "mIxEd case-words"]
    got = _one(spark, values, clean_label)
    assert got == list(pd.Series(values).str.title())


def test_rounding_rules(spark):
    values = [0.125, 1.005, 8.345]
    assert _one(spark, values, round_half_away, "double") == [0.13, 1.0, 8.35]
    assert _one(spark, values, round_half_even, "double") == [0.12, 1.0, 8.35]


def test_integer_rounding_half_even(spark):
    assert _one(spark, [1.5, 2.5, 2.7, None], to_int_half_even, "double") == [2, 2, 3, None]


def test_price_tier(spark):
    values = [None, float("nan"), -1.0, 334.99, 335.0, 666.99, 667.0]
    got = _one(spark, values, price_tier, "double")
    assert got == ["Unknown", "Unknown", "Low", "Low", "Medium", "Medium", "High"]


def test_tenure_and_quarter(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (None,), (dt.date(2024, 11, 30),)], "d date")
    rows = df.select(tenure_years("d", dt.date(2024, 1, 1)), quarter_label("d")).collect()
    assert rows[0][0] == 4.0 and rows[0][1] == "Q1"
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][1] == "Q4"


def test_formats(spark):
    assert _one(spark, [1234567.0, 0.0, 29854.5, 12345.5], lambda c: format_count(c, "units"), "double") == [
        "1,234,567 units", "0 units", "29,854 units", "12,346 units"]
    assert _one(spark, [3.0, 4.15], format_percent, "double") == ["3.0%", "4.15%"]


def test_nan_is_not_a_number(spark):
    got = _one(spark, ["NaN", "nan"], parse_number)
    assert all(v is None or not math.isnan(v) for v in got) and got == [None, None]


def test_parse_date_ignores_session_time_zone(spark):
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 2400, 7)]
    texts = [d.isoformat() for d in days] + [f"{d.month}/{d.day}/{d.year}" for d in days]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Santiago", "Asia/Tehran", "Pacific/Apia"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, texts, parse_date) == days + days, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exact_sums_have_no_size_limit(spark):
    amounts = ["1e25", "-1e25", "0.1", "0.2", " 4e-7 ", "0.30", "?", None]
    sums = [(amounts, 0.6000004), (amounts[:1], 1e25), (["4e-7"], 4e-7), (["1e300", "1"], 1e300), (["3e-30"] * 2, 6e-30), (["?"], None), (["0", "-0.5"], -0.5),
            (["123456789012345678.9", "0.1"], 123456789012345679.0), (["9" * 27, "1"], 1e27)]
    kept = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            for texts, total in sums:
                texts = spark.createDataFrame([(v,) for v in texts], "v string").repartition(3)
                once = texts.agg(parts_value(sum_parts(exact_parts(number_text("v"))))).first()[0]
                twice = texts.groupBy(F.length("v")).agg(sum_parts(exact_parts(parse_number("v"))).alias("s")).agg(parts_value(sum_parts("s"))).first()[0]
                assert once == twice == total, (texts.collect(), once, twice)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", kept)
