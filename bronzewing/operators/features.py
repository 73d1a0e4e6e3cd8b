"""Scope filter and derived analysis columns of the bronze table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzewing.functions.calendar import (
    date_from_parts,
    day_of_week,
    holiday_flag,
    weekend_flag,
    year_month_key,
)
from bronzewing.functions.flight import base_name, delay_label, directional_time, touches_scope
from bronzewing.functions.layout import DEFAULT_SCOPE


def scope_filter(df: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Rows whose ORIGIN or DEST equals a scope code exactly (case and spaces count)."""
    return df.where(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope))


def run_timestamp(run_ts=None) -> Column:
    """The run time as a timestamp column: a Column as given, a text or datetime
    as a literal, or now (UTC, whole seconds) when not given."""
    if isinstance(run_ts, Column):
        return run_ts
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    if isinstance(run_ts, str):
        return F.to_timestamp(F.lit(run_ts))
    return F.lit(run_ts).cast("timestamp")


def feature_columns(
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    run_ts=None,
    observed: bool = True,
) -> dict[str, Column]:
    """The derived columns (except source_file and FlightDate) over typed columns.

    The calendar columns read an existing FlightDate column, so the date is
    parsed once per row.
    """
    flight_date = F.col("FlightDate")
    return {
        "year_month": year_month_key(F.col("YEAR"), F.col("MONTH")),
        "sort_time": directional_time(F.col("ORIGIN"), F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME"), scope),
        "is_delayed_15": delay_label(F.col("ARR_DELAY_NEW"), threshold),
        "DayOfWeek": day_of_week(flight_date),
        "IsWeekend": weekend_flag(flight_date),
        "IsPublicHoliday": holiday_flag(flight_date, observed=observed),
        "processing_timestamp": run_timestamp(run_ts),
    }


def derive_features(
    df: DataFrame,
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    run_ts=None,
    with_source_file: bool = False,
    observed: bool = True,
) -> DataFrame:
    """Append the derived columns to typed flight rows in one projection.

    No filtering, sorting or writing; the row count is unchanged. With
    ``with_source_file`` the base name of file_path is added after FlightDate;
    ``observed`` also flags the weekday on which a weekend holiday is observed.
    """
    cols = feature_columns(scope, threshold, run_ts, observed)
    out = [F.col(c) for c in df.columns]
    dated = df.select(
        *out, date_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")).alias("FlightDate")
    )
    names = list(cols)
    if with_source_file:
        names.insert(0, "source_file")
        cols["source_file"] = base_name(F.col("file_path"))
    return dated.select(*out, "FlightDate", *[cols[n].alias(n) for n in names])
