"""Tolerant conversions and text cleaning on made-up field values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.functions.parse import parse_date, parse_decimal, parse_timestamp, parse_whole_number
from ordermart.functions.text import landed_text


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_and_white_space(spark):
    got = _one(spark, landed_text, ["NULL", "null", "", "  ", "Null", " \tR0000001\t ", None, "N/A"])
    assert got == [None, None, None, None, "Null", "R0000001", None, "N/A"]


def test_dates(spark):
    got = _one(spark, parse_date, ["2024-01-15", "01/15/2024", "15-JAN-2024", "05-mar-2024", "2024-02-30",
                                   "TBD", "31/31/2024", "2024", "2024-01-15 junk", None])
    assert got == [dt.date(2024, 1, 15)] * 3 + [dt.date(2024, 3, 5), None, None, None, None, None, None]


def test_timestamps(spark):
    got = _one(spark, parse_timestamp, ["2024-01-05 13:30:00", "2024-01-05T13:30:00", "2022-05-30T17:39:51.000123",
                                        "01/07/2023 19:30", "yesterday", "2024-02-30 10:00:00", "2024-01-05"])
    assert got == [
        dt.datetime(2024, 1, 5, 13, 30), dt.datetime(2024, 1, 5, 13, 30), dt.datetime(2022, 5, 30, 17, 39, 51, 123),
        dt.datetime(2023, 1, 7, 19, 30), None, None, None,
    ]


def test_numbers(spark):
    assert _one(spark, parse_whole_number, ["1", "2.5", "-1", "-2.5", "two", "", "1e3", None]) == [1, 3, -1, -3, None, None, None, None]
    prices = _one(spark, lambda c: parse_decimal(c, 10, 2), ["12.50", "1.005", "1,234.00", "249", "113.005", "12345678901"])
    assert prices == [Decimal("12.50"), Decimal("1.01"), None, Decimal("249.00"), Decimal("113.01"), None]
    pct = _one(spark, lambda c: parse_decimal(c, 5, 2), ["12.55", "1000", "0", "12.505"])
    assert pct == [Decimal("12.55"), None, Decimal("0.00"), Decimal("12.51")]
