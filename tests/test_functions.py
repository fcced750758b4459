"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapmart.functions.dates import date_key, file_date, iso_week, iso_year, padded_day_name, padded_month_name, parse_report_date
from snapmart.functions.keys import stable_id
from snapmart.functions.text import coerce_coordinate, coerce_count, strip_whitespace


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_coerce_count_numbers(spark):
    values = ["12", "12.0", "12.9", " 7 ", "1e3", "2.5E4", "+17", "0012", "3000000000", "9223372036854775807", "\t5 "]
    assert _one(spark, values, coerce_count) == [12, 12, 12, 7, 1000, 25000, 17, 12, 3000000000, 9223372036854775807, 5]


def test_coerce_count_junk_is_zero(spark):
    values = ["-5", "abc", "1,234", "1d", "inf", "NaN", "", None, "--", "n.a.", "?", "-0.5"]
    assert _one(spark, values, coerce_count) == [0] * len(values)


def test_coerce_coordinate(spark):
    values = ["-121.7", "abc", "1234.5", "0.0", "1e2", "999.9999994", "999.9999995", "-0.0000005", None]
    got = _one(spark, values, coerce_coordinate)
    assert got == [
        Decimal("-121.700000"),
        None,
        None,
        Decimal("0.000000"),
        Decimal("100.000000"),
        Decimal("999.999999"),
        None,
        Decimal("-0.000001"),
        None,
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/22/2020 17:00", dt.date(2020, 1, 22)),
        ("1/22/20 17:00", dt.date(2020, 1, 22)),
        ("1/25/2020", dt.date(2020, 1, 25)),
        ("2020-03-01T10:13:19", dt.date(2020, 3, 1)),
        ("2020-03-22 23:45:00", dt.date(2020, 3, 22)),
        ("2020-05-29 00:41", dt.date(2020, 5, 29)),
        ("2021-1-5 7:05", dt.date(2021, 1, 5)),
        ("2/30/2020 1:00", None),
        ("1/22/20", None),
        (" 1/22/2020 17:00", None),
        ("1/22/2020 17:00 ", None),
        ("1/22/2020 25:00", None),
        ("TBD", None),
        ("#VALUE!", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_report_date(spark, text, expected):
    assert _one(spark, [text], parse_report_date) == [expected]


def test_calendar_of_new_year_2021(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    row = df.select(
        F.year("d"), iso_week(F.col("d")), iso_year(F.col("d")), padded_month_name(F.col("d")),
        padded_day_name(F.col("d")), date_key(F.col("d")),
    ).first()
    assert tuple(row) == (2021, 53, 2020, "January  ", "Friday   ", 20210101)


def test_stable_id_separates_swapped_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", None)], "c string, p string")
    ids = [r[0] for r in df.select(stable_id(F.col("c"), F.col("p"))).collect()]
    assert ids[0] == ids[3]
    assert len({ids[0], ids[1], ids[2]}) == 3
    assert all(0 <= i < 2**60 for i in ids)


def test_file_date_strict_and_lenient(spark):
    assert _one(spark, ["03-09-2023.csv"], file_date) == [dt.date(2023, 3, 9)]
    assert _one(spark, ["feed_notes.txt"], lambda c: file_date(c, strict=False)) == [None]
    with pytest.raises(Exception):
        _one(spark, ["feed_notes.txt"], file_date)


def test_strip_whitespace_unicode(spark):
    values = ["  Burma\t", "   ", "Korea,  South ", None]
    assert _one(spark, values, strip_whitespace) == ["Burma", "", "Korea,  South", None]
