"""Flights over time: every reported outcome, and features free of hindsight.

- ``flight_outcome_history``: what was known of each flight, and from when to when.
- ``flight_delay_features``: each flown flight with the record of its airline, route
  and airport over the days before it, to learn delays from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.flight import in_scope, is_one
from bronzewing.functions.layout import DEFAULT_SCOPE
from bronzewing.plans.maintenance import FLIGHT_KEY, flight_candidates

OUTCOME = ("ARR_DELAY_NEW", "CANCELLED", "DEP_DELAY_NEW", "DIVERTED")


def flight_outcome_history(lines: DataFrame, landings: DataFrame, threshold: float = 15, **kw) -> DataFrame:
    """One row per flight and version of its outcome, with the time that the version held.

    A landing whose outcome of a flight differs from the landing before starts a version;
    landings without the flight change nothing. Where a landing has differing lines of a
    flight, the greatest outcome counts (in the order of OUTCOME, NULL lowest). valid_to is
    NULL for the newest version. Lines are reduced to one per flight and landing
    before the versions are told apart.
    """
    per_landing = (
        flight_candidates(lines, landings, **kw)
        .groupBy(*FLIGHT_KEY, "delivered_at", "delivery_id")
        .agg(F.max(F.struct(*OUTCOME)).alias("outcome"))
    )
    w = Window.partitionBy(*FLIGHT_KEY).orderBy("delivered_at", "delivery_id")
    before = F.lag("outcome").over(w)
    starts = per_landing.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("outcome"))).where("starts")
    return starts.select(
        *FLIGHT_KEY,
        F.row_number().over(w).alias("version"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(w).alias("valid_to"),
        "delivery_id",
        "outcome.DEP_DELAY_NEW", "outcome.ARR_DELAY_NEW", "outcome.CANCELLED", "outcome.DIVERTED",
        F.when(F.col("outcome.ARR_DELAY_NEW") >= threshold, 1).otherwise(0).alias("is_delayed_15"),
    )


def _attach_equal(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Join facts, one row per keys, to the rows; NULL equals NULL."""
    renamed = facts.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & rows[k].eqNullSafe(renamed[f"_{k}"])
    return rows.join(renamed, same, "left").drop(*[f"_{k}" for k in keys])


def _record(flown: DataFrame, keys: list[str], name: str, days: int) -> DataFrame:
    """Per keys and date: flights and delay share over the days before the date."""
    daily = flown.groupBy(*keys, "FlightDate").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_delayed_15") == 1).alias("late")
    )
    w = Window.partitionBy(*keys).orderBy(F.unix_date("FlightDate")).rangeBetween(-days, -1)
    n, late = F.coalesce(F.sum("n").over(w), F.lit(0)), F.sum("late").over(w)
    return daily.select(
        *keys, "FlightDate", n.alias(f"{name}_flights"),
        F.try_divide(late.cast("double"), n.cast("double")).alias(f"{name}_delay_rate"),
    )


def flight_delay_features(bronze: DataFrame, scope=DEFAULT_SCOPE, days: int = 28) -> DataFrame:
    """Each flown bronze flight with its label, recent records and the load of its hour.

    Flown means dated, and neither cancelled nor diverted. A record counts flown flights
    dated 1 to ``days`` days earlier with the same airline, route or scope airport.
    hour_load counts all flights scheduled at the airport in the same hour.
    Counts per day are small next to the flights, so windows run on them and no
    airport's flights meet in one task.
    """
    airport: Column = F.when(in_scope(F.col("ORIGIN"), scope), F.col("ORIGIN")).otherwise(F.col("DEST"))
    rows = bronze.where(F.col("FlightDate").isNotNull()).withColumns(
        {"airport": airport, "hour": F.expr("sort_time div 100")}
    )
    dropped = F.coalesce(is_one(F.col("CANCELLED")), F.lit(False)) | F.coalesce(is_one(F.col("DIVERTED")), F.lit(False))
    flown = rows.where(~dropped)
    hour = ["airport", "FlightDate", "hour"]
    out = _attach_equal(flown, rows.groupBy(*hour).agg(F.count(F.lit(1)).alias("hour_load")), hour)
    for name, keys in (("carrier", ["OP_UNIQUE_CARRIER"]), ("route", ["ORIGIN", "DEST"]), ("airport", ["airport"])):
        out = _attach_equal(out, _record(flown, keys, name, days), [*keys, "FlightDate"])
    return out.select(
        "FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "airport", "sort_time", "DISTANCE",
        "DayOfWeek", "IsWeekend", "IsPublicHoliday", "carrier_flights", "carrier_delay_rate", "route_flights",
        "route_delay_rate", "airport_flights", "airport_delay_rate", "hour_load", "is_delayed_15",
    )
