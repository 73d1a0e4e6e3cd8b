"""Typing, calendar and holiday column expressions on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bronzewing.functions.calendar import (
    date_from_parts,
    holiday_calendar,
    holiday_flag,
    year_month_key,
)
from bronzewing.functions.parsing import parse_double, parse_int

# The 35 US federal holiday dates of 2023-2025, observed weekdays included.
HOLIDAYS_2023_2025 = [
    "2023-01-01", "2023-01-02", "2023-01-16", "2023-02-20", "2023-05-29", "2023-06-19", "2023-07-04",
    "2023-09-04", "2023-10-09", "2023-11-10", "2023-11-11", "2023-11-23", "2023-12-25",
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04", "2024-09-02",
    "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26", "2025-06-19", "2025-07-04", "2025-09-01",
    "2025-10-13", "2025-11-11", "2025-11-27", "2025-12-25",
]


def test_parse_int_and_double(spark):
    rows = [(" 0005 ",), ("12.0",), ("+5",), ("NA",), ("",), (None,), ("2400",), ("99999999999",), (" 7",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(parse_int(F.col("s")).alias("i"), parse_double(F.col("s")).alias("d")).collect()
    assert [r.i for r in got] == [5, None, 5, None, None, None, 2400, None, 7]
    assert [r.d for r in got] == [5.0, 12.0, 5.0, None, None, None, 2400.0, 99999999999.0, 7.0]


def test_dates_and_month_keys(spark):
    rows = [(2023, 2, 29), (2024, 2, 29), (2023, None, 5), (None, 7, 1), (None, None, 1), (2023, 11, 10)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = df.select(
        date_from_parts(F.col("y"), F.col("m"), F.col("d")).alias("date"),
        year_month_key(F.col("y"), F.col("m")).alias("ym"),
    ).collect()
    assert [r.date for r in got] == [None, dt.date(2024, 2, 29), None, None, None, dt.date(2023, 11, 10)]
    assert [r.ym for r in got] == ["2023-02", "2024-02", "2023", "07", None, "2023-11"]


def test_holiday_calendar_matches_known_dates(spark):
    cal = holiday_calendar(spark, 2023, 2025).collect()
    assert [str(r.date) for r in cal] == HOLIDAYS_2023_2025
    observed = {str(r.date) for r in cal if r.observed}
    assert observed == {"2023-01-02", "2023-11-10"}


def test_holiday_flag_every_day(spark):
    days = spark.range(0, 3 * 366).select(F.date_add(F.lit(dt.date(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    flagged = {str(r.d) for r in days.where(holiday_flag(F.col("d")) == 1).collect()}
    assert flagged == set(HOLIDAYS_2023_2025) | {"2026-01-01"}


def test_holiday_flag_of_null_is_zero(spark):
    df = spark.createDataFrame([(None,)], "d date")
    assert df.select(holiday_flag(F.col("d")).alias("h")).first().h == 0


def test_saturday_new_year_observed_on_friday_before(spark):
    df = spark.createDataFrame([(dt.date(2021, 12, 31),), (dt.date(2022, 1, 1),), (dt.date(2022, 12, 26),)], "d date")
    assert [r.h for r in df.select(holiday_flag(F.col("d")).alias("h")).collect()] == [1, 1, 1]


def test_listed_holidays_agree_with_the_rules(spark):
    import datetime as _dt

    from bronzewing.functions.calendar import holiday_day_numbers

    epoch = _dt.date(1970, 1, 1)
    listed = {epoch + _dt.timedelta(days=n) for n in holiday_day_numbers()}
    ruled = {r.date for r in holiday_calendar(spark, 1950, 2100).collect()}
    assert {d for d in listed if 1950 <= d.year <= 2100} == ruled


def test_flag_outside_the_listed_years_uses_the_rules(spark):
    import datetime as _dt

    from bronzewing.functions.calendar import holiday_day_numbers

    epoch = _dt.date(1970, 1, 1)
    want = {epoch + _dt.timedelta(days=n) for n in holiday_day_numbers(years=(2250, 2251))}
    days = spark.range(0, 730).select(F.date_add(F.lit(_dt.date(2250, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.d for r in days.where(holiday_flag(F.col("d")) == 1).collect()}
    assert got == {d for d in want if d.year in (2250, 2251)}
