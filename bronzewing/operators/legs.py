"""Aircraft rotations: consecutive legs of one tail number on one day.

Legs are ordered per (TAIL_NUM, FlightDate) by scheduled departure, then
arrival, and each leg is paired with the next one of the same aircraft. A group is one
aircraft's day, so a junk tail number shared by a large share of all lines is spread over as
many groups as there are days. Lines are shuffled once, to their group, where
repeated ones are found and legs are paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.calendar import date_from_parts
from bronzewing.functions.flight import in_scope, is_one
from bronzewing.functions.layout import DEFAULT_SCOPE
from bronzewing.functions.parsing import typed
from bronzewing.operators.profiling import line_fingerprint


def clock_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of a local hhmm clock value (2400 is 1440)."""
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def first_copies(df: DataFrame, group: list[str], order: list[Column], ids: list[str]) -> DataFrame:
    """One row of those alike in ``ids``, which tell all fields apart.

    Repeated rows follow each other in their group, so none of the tables of rows seen
    that ``distinct`` keeps in memory is needed.
    """
    window = Window.partitionBy(*group).orderBy(*order, *ids)
    again = F.lag(F.struct(*ids)).over(window).eqNullSafe(F.struct(*ids))
    return df.withColumn("_again", again).where(~F.col("_again")).drop("_again")


def tie_hash(columns: list[str]) -> Column:
    """A hash of the columns, NULLs told apart from other values."""
    return F.xxhash64(*[F.col(c) for c in columns], F.array(*[F.col(c).isNull() for c in columns]))


def with_next(df: DataFrame, group: list[str], bucket: Column | None, order: list[Column], carry: list[str]) -> DataFrame:
    """Every row with the ``carry`` columns of the next row of its group, as ``next_*``.

    The last row of a group gets NULLs. Where groups may hold a large share of all rows, ``bucket``
    cuts them into stretches that follow each other in ``order``, to be split over many tasks;
    None keeps each group in one task, which takes a single shuffle. The successor is found within
    each bucket; a bucket's last row is linked to the first row of the group's next bucket. Rows that
    tie are ordered by a hash of all their columns, so every evaluation gives the same pairs. Rows that come
    with it as ``_tie``, and in that order, aren't sorted again.
    """
    base = [c for c in df.columns if c != "_tie"]
    ties = F.col("_tie") if "_tie" in df.columns else tie_hash(base)
    following, after = F.struct(*carry), [F.col(f"_next.{c}").alias(f"next_{c}") for c in carry]
    across = Window.partitionBy(*group).orderBy(*order, "_tie")
    if bucket is None:
        return df.withColumn("_tie", ties).withColumn("_next", F.lead(following).over(across)).select(*base, *after)
    rows = df.withColumns({"_bucket": bucket, "_tie": ties})
    within = Window.partitionBy(*group, "_bucket").orderBy(*order, "_tie")
    stepped = rows.withColumns({"_next": F.lead(following).over(within), "_first": F.lag(F.lit(1)).over(within).isNull()})
    edges = stepped.where(F.col("_first") | F.col("_next").isNull())
    linked = edges.withColumn("_after", F.lead(following).over(across)).where(F.col("_next").isNull())
    parts = stepped.where(F.col("_next").isNotNull()).select(*base, "_next").unionByName(
        linked.select(*base, F.col("_after").alias("_next"))
    )
    return parts.select(*base, *after)


def leg_pairs(lines: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Consecutive (prev, next) legs of an aircraft and day connecting at a scope airport.

    Input: text lines (current copies of in-range files). Repeated lines
    count once. Rows without TAIL_NUM, a valid date or CRS_DEP_TIME are left
    out before pairing. Legs are ordered by scheduled departure, then
    arrival (NULL first).
    """
    legs = (
        lines.select(
            "TAIL_NUM",
            date_from_parts(typed("YEAR"), typed("MONTH"), typed("DAY_OF_MONTH")).alias("FlightDate"),
            typed("OP_CARRIER_FL_NUM"), "ORIGIN", "DEST",
            typed("CRS_DEP_TIME"), typed("CRS_ARR_TIME"),
            typed("DEP_DELAY_NEW"), typed("ARR_DELAY_NEW"), typed("CANCELLED"),
            *line_fingerprint(),
        )
        .where(F.col("TAIL_NUM").isNotNull() & F.col("FlightDate").isNotNull() & F.col("CRS_DEP_TIME").isNotNull())
    )
    order = [F.col("CRS_DEP_TIME").asc(), F.col("CRS_ARR_TIME").asc_nulls_first()]
    carry = ["OP_CARRIER_FL_NUM", "ORIGIN", "CRS_DEP_TIME", "DEP_DELAY_NEW", "CANCELLED"]
    group = ["TAIL_NUM", "FlightDate"]
    # one sort serves both to find repeated lines and to pair legs, so a task holds its legs in memory once
    tied = legs.withColumn("_tie", tie_hash([c for c in legs.columns if c not in ("_h1", "_h2")]))
    once = first_copies(tied, group, [*order, F.col("_tie")], ["_h1", "_h2"]).drop("_h1", "_h2")
    paired = with_next(once, group, None, order, carry).select(
        "TAIL_NUM", "FlightDate",
        F.col("DEST").alias("airport"),
        F.col("OP_CARRIER_FL_NUM").alias("prev_fl_num"),
        F.col("CRS_ARR_TIME").alias("prev_arr"),
        F.col("ARR_DELAY_NEW").alias("prev_arr_delay"),
        F.col("CANCELLED").alias("prev_cancelled"),
        F.col("next_OP_CARRIER_FL_NUM").alias("next_fl_num"),
        F.col("next_ORIGIN").alias("next_origin"),
        F.col("next_CRS_DEP_TIME").alias("next_dep"),
        F.col("next_DEP_DELAY_NEW").alias("next_dep_delay"),
        F.col("next_CANCELLED").alias("next_cancelled"),
    )
    return paired.where(in_scope(F.col("airport"), scope) & (F.col("next_origin") == F.col("airport")))


def tail_turnaround_times(lines: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Scheduled ground minutes between consecutive legs of an aircraft at a scope airport."""
    ground = (clock_minutes(F.col("next_dep")) - clock_minutes(F.col("prev_arr"))).cast("int")
    return leg_pairs(lines, scope).select(
        "TAIL_NUM", "FlightDate", "airport", "prev_fl_num", "next_fl_num", ground.alias("ground_minutes")
    )


def delay_propagation_legs(lines: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Per scope airport: how often a late arrival is followed by a late departure of the same aircraft."""
    late_in = F.coalesce(F.col("prev_arr_delay") >= 15, F.lit(False))
    late_out = F.coalesce(F.col("next_dep_delay") >= 15, F.lit(False))
    return (
        leg_pairs(lines, scope)
        .where(~is_one(F.col("prev_cancelled")) & ~is_one(F.col("next_cancelled")))
        .groupBy("airport")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(late_in).alias("late_in"),
            F.count_if(late_in & late_out).alias("late_in_late_out"),
            F.count_if(~late_in & late_out).alias("on_in_late_out"),
        )
        .select("airport", "pairs", "late_in", "late_in_late_out", "on_in_late_out",
                F.try_divide(F.col("late_in_late_out").cast("double"), F.col("late_in").cast("double"))
                .alias("propagation_rate"))
    )
