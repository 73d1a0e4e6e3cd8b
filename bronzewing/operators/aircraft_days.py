"""What is known of an aircraft as its flights follow each other.

- ``inbound_aircraft_state``: where an aircraft was last seen before each scheduled
  departure, and how late it ran then.
- ``delay_root_chain``: the flight on which the delay of a late flight began.

Both look back along one aircraft's flights. A junk tail number may hold a large share of
all lines, so no task gets all rows of an aircraft. A delay is traced within one day. A sighting may be
older, so each day's rows are compared on their own, and hand one small row to the next day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.calendar import date_from_parts
from bronzewing.functions.flight import in_scope
from bronzewing.functions.layout import DEFAULT_SCOPE, EXTRACT_COLUMNS
from bronzewing.operators.legs import clock_minutes, first_copies
from bronzewing.sources.extract import csv_scan

STRETCH = "_stretch"


def with_last_known(df: DataFrame, group: list[str], stretch: Column, order: list[str], value: str) -> DataFrame:
    """Every row with ``known``: the last value that isn't NULL up to the row, itself included, in its group.

    ``order`` must tell all rows of a group apart, NULLs first, and ``stretch`` must not fall along it. A row with a NULL in its group sees its own stretch only.
    """
    rows, keys = df.withColumn(STRETCH, stretch), [*group, STRETCH]
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = rows.groupBy(*keys).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end")
    )
    earlier = Window.partitionBy(*group).orderBy(STRETCH).rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*keys, F.last("_end", ignorenulls=True).over(earlier).alias("_handed"))
    known = rows.withColumn("_known", F.last(value, ignorenulls=True).over(so_far)).join(handed, keys, "left")
    return known.select(*df.columns, F.coalesce("_known", "_handed").alias("known"))


def typed_legs(lines: DataFrame) -> DataFrame:
    """Typed legs with FlightDate; ``_id1`` and ``_id2`` are the same for lines alike in all fields only."""
    fields = [*[F.col(c) for c in EXTRACT_COLUMNS], F.array(*[F.col(c).isNull() for c in EXTRACT_COLUMNS])]
    return csv_scan(lines, keep=()).select(
        "TAIL_NUM", date_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")).alias("FlightDate"),
        "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN_AIRPORT_ID", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME",
        "CRS_ELAPSED_TIME", "DEP_DELAY_NEW", "ARR_DELAY_NEW",
        F.xxhash64(*fields).alias("_id1"), F.xxhash64(F.lit("again"), *fields).alias("_id2"),
    )


def valid_clock(hhmm: Column) -> Column:
    """Whether an hhmm value is a time of day; 2400 is the end of the day."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def utc_minutes(date: Column, hhmm: Column, offset_hours: Column) -> Column:
    """Minutes since 1970 in UTC of a local date and clock time; NULL if either is missing or impossible."""
    return F.when(valid_clock(hhmm), F.unix_date(date) * 1440 + clock_minutes(hhmm) - offset_hours * 60)


def inbound_aircraft_state(lines: DataFrame, airports: DataFrame, scope=DEFAULT_SCOPE, stretch_minutes: int = 1440) -> DataFrame:
    """Each scope departure with the latest sighting of its aircraft before the scheduled time.

    A leg shows its aircraft twice: leaving ORIGIN and, after the scheduled flight time
    and its delay, arriving at DEST. Of sightings at one moment, a departure counts before an
    arrival, then the greater delay, then the first airport by name. Input: text lines of all
    airports. Nothing that happens from the scheduled departure on can change a row.
    """
    offsets = airports.select(F.col("airport_id").cast("int").alias("ORIGIN_AIRPORT_ID"), "utc_offset_hours")

    def with_due(legs: DataFrame) -> DataFrame:
        due = utc_minutes(F.col("FlightDate"), F.col("CRS_DEP_TIME"), F.col("utc_offset_hours")).cast("double")
        return legs.join(offsets, "ORIGIN_AIRPORT_ID", "left").withColumn("due", due).where(F.col("due").isNotNull())

    # repeated lines give the same sightings, so only the departures asked for are shuffled to count once
    legs = typed_legs(lines)
    departures = with_due(legs.where(in_scope(F.col("ORIGIN"), scope)).distinct())
    left = F.struct((F.col("due") + F.col("DEP_DELAY_NEW")).alias("at"), F.lit(0).alias("event"),
                    (-F.col("DEP_DELAY_NEW")).alias("early"), F.col("ORIGIN").alias("airport"))
    came = F.struct((F.col("due") + F.col("CRS_ELAPSED_TIME") + F.col("ARR_DELAY_NEW")).alias("at"), F.lit(1).alias("event"),
                    (-F.col("ARR_DELAY_NEW")).alias("early"), F.col("DEST").alias("airport"))
    seen = (
        with_due(legs.where(F.col("TAIL_NUM").isNotNull())).select("TAIL_NUM", F.explode(F.array(left, came)).alias("s"))
        .where(F.col("s.at").isNotNull() & F.col("s.airport").isNotNull())
        .groupBy("TAIL_NUM", F.col("s.at").alias("at"))
        .agg(F.min("s").alias("seen"))
        .select("TAIL_NUM", "at", F.lit(1).alias("after"), "seen")
    )
    identity = ["FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]
    asked = departures.select(
        "TAIL_NUM", F.col("due").alias("at"), F.lit(0).alias("after"), F.struct(*identity).alias("leg")
    )
    # at the same minute the departure comes first, so it sees earlier sightings only
    events = asked.unionByName(seen, allowMissingColumns=True)
    stretch = F.floor(F.col("at") / stretch_minutes)
    known = with_last_known(events, ["TAIL_NUM"], stretch, ["at", "after"], "seen").where(F.col("leg").isNotNull())
    return known.select(
        "leg.FlightDate", "TAIL_NUM", *[f"leg.{c}" for c in identity[1:]],
        F.when(F.col("known.event") == 0, "departed").when(F.col("known.event") == 1, "arrived").alias("last_event"),
        F.col("known.airport").alias("last_airport"),
        F.abs("known.early").alias("last_delay"),
        (F.col("at") - F.col("known.at")).alias("minutes_ago"),
    )


def delay_root_chain(lines: DataFrame, scope=DEFAULT_SCOPE, threshold: float = 15) -> DataFrame:
    """Each late scope flight with the flight of the same aircraft and day on which its delay began.

    A late flight inherits its delay if the flight directly before it was late too and ended
    where it begins; otherwise the delay began with it. Input: text lines of all airports.
    """
    legs = typed_legs(lines).where(
        F.col("TAIL_NUM").isNotNull() & F.col("FlightDate").isNotNull() & F.col("CRS_DEP_TIME").isNotNull()
    )
    group, ids = ["TAIL_NUM", "FlightDate"], ["_id1", "_id2"]
    order = ["CRS_DEP_TIME", "CRS_ARR_TIME", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "ARR_DELAY_NEW"]
    day = Window.partitionBy(*group).orderBy(*order, *ids)
    late = F.coalesce(F.col("ARR_DELAY_NEW") >= threshold, F.lit(False))
    placed = first_copies(legs, group, order, ids).withColumn("late", late).withColumns(
        {"position": F.row_number().over(day), "before": F.lag(F.struct("late", "DEST")).over(day)}
    )
    inherits = F.col("late") & F.coalesce(F.col("before.late") & (F.col("before.DEST") == F.col("ORIGIN")), F.lit(False))
    begins = F.struct("position", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "ARR_DELAY_NEW")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    traced = placed.withColumn("root", F.when(~inherits, begins)).withColumn(
        "known", F.last("root", ignorenulls=True).over(so_far)
    )
    touches = F.coalesce(in_scope(F.col("ORIGIN"), scope), F.lit(False)) | F.coalesce(in_scope(F.col("DEST"), scope), F.lit(False))
    return traced.where(F.col("late") & touches).select(
        "FlightDate", "TAIL_NUM", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "ARR_DELAY_NEW",
        (F.col("position") - F.col("known.position")).cast("int").alias("steps_back"),
        F.col("known.OP_CARRIER_FL_NUM").alias("root_fl_num"), F.col("known.ORIGIN").alias("root_origin"),
        F.col("known.DEST").alias("root_dest"), F.col("known.CRS_DEP_TIME").alias("root_dep_time"),
        F.col("known.ARR_DELAY_NEW").alias("root_delay"),
    )
