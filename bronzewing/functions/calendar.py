"""Calendar columns: flight date, month key, weekday and US federal holidays.

Holidays are evaluated as a pure column expression over the date (month,
day of month, weekday and year), so flagging a flight costs a few integer
comparisons inside generated code: no Python per row, no join and nothing
to broadcast, for any number of rows and any years.
"""

from __future__ import annotations

import calendar as _pycal
import datetime as _dt
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUNDAY, MONDAY, THURSDAY, FRIDAY, SATURDAY = 1, 2, 5, 6, 7  # F.dayofweek numbering


@dataclass(frozen=True)
class HolidayRule:
    """One US federal holiday rule, valid for years first..last inclusive.

    kind is 'day' (fixed day of the month), 'nth' (the nth given weekday)
    or 'last' (the last given weekday of the month).
    """

    name: str
    month: int
    kind: str
    day: int = 0
    weekday: int = MONDAY
    nth: int = 0
    first: int = 1871
    last: int = 9999


# US federal holidays, with the years each rule applies to. Fixed-date
# holidays falling on a Saturday are also observed on the Friday before, and
# on a Sunday on the Monday after.
US_FEDERAL_HOLIDAYS = (
    HolidayRule("New Year's Day", 1, "day", day=1),
    HolidayRule("Martin Luther King Jr. Day", 1, "nth", nth=3, first=1986),
    HolidayRule("Washington's Birthday", 2, "day", day=22, first=1879, last=1970),
    HolidayRule("Washington's Birthday", 2, "nth", nth=3, first=1971),
    HolidayRule("Memorial Day", 5, "day", day=30, first=1888, last=1970),
    HolidayRule("Memorial Day", 5, "last", first=1971),
    HolidayRule("Juneteenth National Independence Day", 6, "day", day=19, first=2021),
    HolidayRule("Independence Day", 7, "day", day=4),
    HolidayRule("Labor Day", 9, "nth", nth=1, first=1894),
    HolidayRule("Columbus Day", 10, "day", day=12, first=1937, last=1970),
    HolidayRule("Columbus Day", 10, "nth", nth=2, first=1971),
    HolidayRule("Veterans Day", 11, "day", day=11, first=1938, last=1970),
    HolidayRule("Veterans Day", 10, "nth", nth=4, first=1971, last=1977),
    HolidayRule("Veterans Day", 11, "day", day=11, first=1978),
    HolidayRule("Thanksgiving", 11, "nth", weekday=THURSDAY, nth=4, first=1942),
    HolidayRule("Christmas Day", 12, "day", day=25),
)

OBSERVED_SUFFIX = " (observed)"


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day; NULL when a part is NULL, the date is impossible or the year hasn't four digits.

    A cast reads the text several times faster than a date pattern does.
    """
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    four_digits = year.between(1000, 9999) | year.between(-9999, -1000)
    return F.when(four_digits & month.isNotNull() & day.isNotNull(), text.try_cast("date"))


def year_month_key(year: Column, month: Column) -> Column:
    """'YYYY-MM' from the raw parts, month zero-padded below 10.

    A NULL part is left out together with its dash ('2023' for a NULL
    month, '01' for a NULL year); both NULL gives NULL, which is also how
    a partitioned table stores an empty key.
    """
    m = month.cast("string")
    padded = F.when(month < 10, F.concat(F.lit("0"), m)).otherwise(m)
    return F.when(year.isNull() & month.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws("-", year.cast("string"), padded)
    )


def day_of_week(date: Column) -> Column:
    """Weekday number, 1 = Sunday .. 7 = Saturday; NULL for a NULL date."""
    return F.dayofweek(date)


def weekend_flag(date: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (also 0 for a NULL date)."""
    return F.when(F.dayofweek(date).isin(SUNDAY, SATURDAY), 1).otherwise(0)


def _rule_matches(rule: HolidayRule, date: Column) -> Column:
    y, m, dom, dow = F.year(date), F.month(date), F.dayofmonth(date), F.dayofweek(date)
    cond = (m == rule.month) & y.between(rule.first, rule.last)
    if rule.kind == "day":
        return cond & (dom == rule.day)
    if rule.kind == "nth":
        lo = 7 * (rule.nth - 1) + 1
        return cond & (dow == rule.weekday) & dom.between(lo, lo + 6)
    if rule.kind == "last":
        return cond & (dow == rule.weekday) & (F.dayofmonth(F.last_day(date)) - dom < 7)
    raise ValueError(f"unknown holiday rule kind {rule.kind!r}")


def _any_rule(rules, date: Column, kinds=None) -> Column:
    conds = [_rule_matches(r, date) for r in rules if kinds is None or r.kind in kinds]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def _rule_hit(date: Column, rules, observed: bool) -> Column:
    hit = _any_rule(rules, date)
    if observed:
        dow = F.dayofweek(date)
        hit = (
            hit
            | ((dow == FRIDAY) & _any_rule(rules, F.date_add(date, 1), {"day"}))
            | ((dow == MONDAY) & _any_rule(rules, F.date_add(date, -1), {"day"}))
        )
    return hit


def _rule_dates(rule: HolidayRule, year: int) -> list[_dt.date]:
    """The dates a rule gives in one year (Python weekday numbering inside)."""
    if not rule.first <= year <= rule.last:
        return []
    if rule.kind == "day":
        return [_dt.date(year, rule.month, rule.day)]
    py_weekday = (rule.weekday + 5) % 7
    if rule.kind == "nth":
        first = _dt.date(year, rule.month, 1)
        return [first + _dt.timedelta(days=(py_weekday - first.weekday()) % 7 + 7 * (rule.nth - 1))]
    last = _dt.date(year, rule.month, _pycal.monthrange(year, rule.month)[1])
    return [last - _dt.timedelta(days=(last.weekday() - py_weekday) % 7)]


# Years whose holidays are listed as day numbers; other years use the rules directly.
LISTED_YEARS = (1900, 2199)


@lru_cache(maxsize=8)
def holiday_day_numbers(rules=US_FEDERAL_HOLIDAYS, observed: bool = True, years=LISTED_YEARS) -> tuple[int, ...]:
    """Days since 1970-01-01 of every holiday (and observed weekday) in the listed years.

    A few thousand constants: a date is tested with one hash lookup.
    """
    epoch = _dt.date(1970, 1, 1)
    days = set()
    for year in range(years[0] - 1, years[1] + 2):
        for rule in rules:
            for d in _rule_dates(rule, year):
                days.add(d)
                if observed and rule.kind == "day":
                    if d.weekday() == 5:
                        days.add(d - _dt.timedelta(days=1))
                    elif d.weekday() == 6:
                        days.add(d + _dt.timedelta(days=1))
    lo, hi = _dt.date(years[0], 1, 1), _dt.date(years[1], 12, 31)
    return tuple(sorted((d - epoch).days for d in days if lo <= d <= hi))


def holiday_flag(date: Column, rules=US_FEDERAL_HOLIDAYS, observed: bool = True) -> Column:
    """1 when the date is a holiday (or its observed weekday), else 0; NULL date gives 0.

    Dates of the listed years are looked up in one constant, a byte string with a
    byte for each day; dates outside them evaluate the rules.
    """
    epoch = _dt.date(1970, 1, 1)
    lo = (_dt.date(LISTED_YEARS[0], 1, 1) - epoch).days
    hi = (_dt.date(LISTED_YEARS[1], 12, 31) - epoch).days
    day = F.unix_date(date)
    marks = bytearray(hi - lo + 1)
    for number in holiday_day_numbers(tuple(rules), observed):
        marks[number - lo] = 1
    listed = F.substring(F.lit(marks), day - lo + 1, F.lit(1)) == F.lit(bytearray(b"\x01"))
    hit = F.when(day.between(lo, hi), listed).otherwise(_rule_hit(date, rules, observed))
    return F.when(date.isNotNull() & hit, 1).otherwise(0)


def holiday_name(date: Column, rules=US_FEDERAL_HOLIDAYS, observed: bool = True) -> Column:
    """Name of the holiday on the date, '... (observed)' for an observed weekday, else NULL."""
    named = None
    for r in rules:
        cond = _rule_matches(r, date)
        named = F.when(cond, F.lit(r.name)) if named is None else named.when(cond, F.lit(r.name))
    if observed:
        dow = F.dayofweek(date)
        for shift, wd in ((1, FRIDAY), (-1, MONDAY)):
            for r in rules:
                if r.kind == "day":
                    cond = (dow == wd) & _rule_matches(r, F.date_add(date, shift))
                    named = named.when(cond, F.lit(r.name + OBSERVED_SUFFIX))
    return named


def holiday_calendar(
    spark: SparkSession,
    first_year: int,
    last_year: int,
    rules=US_FEDERAL_HOLIDAYS,
    observed: bool = True,
) -> DataFrame:
    """Holidays of the given years as rows (date, name, observed), in date order.

    The day spine has 366 rows per year, so the result is bounded by the
    year range and safe to broadcast.
    """
    if last_year < first_year:
        raise ValueError(f"reversed year range {first_year}..{last_year}")
    return holiday_calendar_between(
        spark.range(1).select(
            F.make_date(F.lit(first_year), F.lit(1), F.lit(1)).alias("first_day"),
            F.make_date(F.lit(last_year), F.lit(12), F.lit(31)).alias("last_day"),
        ),
        rules,
        observed,
    )


def holiday_calendar_between(bounds: DataFrame, rules=US_FEDERAL_HOLIDAYS, observed: bool = True) -> DataFrame:
    """Holidays between first_day and last_day of each row of ``bounds``."""
    days = bounds.select(
        F.explode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    name = holiday_name(F.col("date"), rules, observed)
    return (
        days.where(_rule_hit(F.col("date"), rules, observed))
        .select("date", name.alias("name"))
        .select("date", "name", F.col("name").endswith(OBSERVED_SUFFIX).alias("observed"))
        .orderBy("date")
    )


#: Dates (month-day) that the common holiday package lists for the United States by default, by year.
PACKAGE_HOLIDAYS = {
    2022: "01-01 01-17 02-21 05-30 06-19 06-20 07-04 09-05 10-10 11-11 11-24 12-25 12-26",
    2023: "01-01 01-02 01-16 02-20 05-29 06-19 07-04 09-04 10-09 11-10 11-11 11-23 12-25",
    2024: "01-01 01-15 02-19 05-27 06-19 07-04 09-02 10-14 11-11 11-28 12-25",
    2025: "01-01 01-20 02-17 05-26 06-19 07-04 09-01 10-13 11-11 11-27 12-25",
}


def holiday_package_parity(bronze: DataFrame) -> DataFrame:
    """Per date that the package lists or the table flags: flights, flagged ones, and whether both agree."""
    days = " ".join(f"{year}-{day}" for year, listed in PACKAGE_HOLIDAYS.items() for day in listed.split())
    listed = bronze.sparkSession.range(1).select(
        F.explode(F.split(F.lit(days), " ").cast("array<date>")).alias("holiday_date")
    )
    per_day = (
        bronze.where(F.year("FlightDate").between(min(PACKAGE_HOLIDAYS), max(PACKAGE_HOLIDAYS)))
        .groupBy(F.col("FlightDate").alias("holiday_date"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("IsPublicHoliday") == 1).alias("flagged"))
    )
    found = listed.withColumn("in_package", F.lit(True)).join(per_day, "holiday_date", "full_outer")
    none = F.lit(0).cast("long")
    return found.select(
        "holiday_date", F.coalesce("in_package", F.lit(False)).alias("in_package"),
        F.coalesce("flights", none).alias("flights"), F.coalesce("flagged", none).alias("flagged"),
    ).where("in_package or flagged > 0").withColumn("agrees", F.expr("in_package and flagged = flights"))
