"""Delay, cancellation and traffic reports over bronze rows.

Every report aggregates the bronze rows first (partial aggregation on each
task, so a hot airport or day costs no more than any other key) and only then
applies windows or joins, which therefore work on small aggregated tables.
Reports that count a flight at each scope airport it touches expand a row
into at most two (airport) rows with a generator, never a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.flight import in_scope, is_one, rate
from bronzewing.functions.layout import CAUSE_COLUMNS, DEFAULT_SCOPE


def _rows() -> Column:
    return F.count(F.lit(1))


def _flights() -> Column:
    return _rows().alias("flights")


def _delayed() -> Column:
    return F.count_if(F.col("is_delayed_15") == 1).alias("delayed")


def _cancelled() -> Column:
    return F.count_if(is_one(F.col("CANCELLED"))).alias("cancelled")


def _delay_rate() -> Column:
    return rate(F.col("delayed"), F.col("flights")).alias("delay_rate")


def scope_airports(scope=DEFAULT_SCOPE) -> Column:
    """Distinct scope airports among ORIGIN and DEST of a row (0, 1 or 2 codes)."""
    codes = F.array(F.col("ORIGIN"), F.col("DEST"))
    return F.array_distinct(F.filter(codes, lambda c: F.coalesce(c.isin(list(scope)), F.lit(False))))


def monthly_scope_delay_rate(bronze: DataFrame) -> DataFrame:
    """Flights, delayed flights and delay share per year_month (NULL its own group)."""
    return bronze.groupBy("year_month").agg(_flights(), _delayed()).select(
        "year_month", "flights", "delayed", _delay_rate()
    )


def airport_direction_month_delay(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Per scope airport, direction and month: flights, delays, cancellations, mean delay."""
    ends = F.array(
        F.struct(F.col("ORIGIN").alias("airport"), F.lit("departure").alias("direction")),
        F.struct(F.col("DEST").alias("airport"), F.lit("arrival").alias("direction")),
    )
    hit = F.filter(ends, lambda e: F.coalesce(e["airport"].isin(list(scope)), F.lit(False)))
    return (
        bronze.select("year_month", "is_delayed_15", "CANCELLED", "ARR_DELAY_NEW", F.explode(hit).alias("e"))
        .groupBy(F.col("e.airport").alias("airport"), F.col("e.direction").alias("direction"), "year_month")
        .agg(_flights(), _delayed(), _cancelled(), F.avg("ARR_DELAY_NEW").alias("mean_arr_delay"))
    )


def carrier_delay_scorecard(bronze: DataFrame) -> DataFrame:
    """Per airline: flights, delayed, cancelled, diverted and rates."""
    return bronze.groupBy("OP_UNIQUE_CARRIER").agg(
        _flights(), _delayed(), _cancelled(),
        F.count_if(is_one(F.col("DIVERTED"))).alias("diverted"),
        F.avg("ARR_DELAY_NEW").alias("mean_arr_delay"),
    ).select(
        "OP_UNIQUE_CARRIER", "flights", "delayed", "cancelled", "diverted",
        rate(F.col("delayed"), F.col("flights") - F.col("cancelled") - F.col("diverted")).alias("delay_rate"),
        "mean_arr_delay",
        rate(F.col("cancelled"), F.col("flights")).alias("p_cancel"),
    )


def weekday_delay_profile(bronze: DataFrame) -> DataFrame:
    """Flights and delay share per DayOfWeek (NULL for impossible dates)."""
    return bronze.groupBy("DayOfWeek").agg(_flights(), _delayed()).select(
        "DayOfWeek", "flights", "delayed", _delay_rate()
    )


def holiday_weekend_delay(bronze: DataFrame) -> DataFrame:
    """Delay and cancellation shares per (IsPublicHoliday, IsWeekend)."""
    return bronze.groupBy("IsPublicHoliday", "IsWeekend").agg(_flights(), _delayed(), _cancelled()).select(
        "IsPublicHoliday", "IsWeekend", "flights", "delayed", "cancelled", _delay_rate(),
        rate(F.col("cancelled"), F.col("flights")).alias("cancel_rate"),
    )


def departure_hour_delay(bronze: DataFrame) -> DataFrame:
    """Delay share per scheduled hour at the scope end (sort_time div 100)."""
    hour = F.expr("sort_time div 100").cast("int")
    return bronze.groupBy(hour.alias("hour")).agg(_flights(), _delayed()).select(
        "hour", "flights", "delayed", _delay_rate()
    )


def delay_cause_breakdown(bronze: DataFrame, causes=CAUSE_COLUMNS) -> DataFrame:
    """Delay minutes by cause per month, with each cause's share of the month's minutes.

    One aggregation per month computes all causes side by side; the five
    rows per month are produced from that small result.
    """
    aggs = []
    for c in causes:
        aggs.append(F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(f"m_{c}"))
        aggs.append(F.count_if(F.col(c) > 0).alias(f"n_{c}"))
    per_month = bronze.groupBy("year_month").agg(*aggs)
    total = sum((F.col(f"m_{c}") for c in causes), F.lit(0.0))
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("cause"),
            F.col(f"m_{c}").cast("double").alias("minutes"),
            F.col(f"n_{c}").alias("flights_with_cause"),
            rate(F.col(f"m_{c}"), total).alias("share"),
        )
        for c in causes
    ])
    return per_month.select("year_month", F.inline(rows))


def _ranked_top(counts: DataFrame, order: list[Column], k: int, partition: list[str] | None = None) -> DataFrame:
    """Top k rows of an aggregated table, numbered 1..k (per partition when given)."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    if not partition:
        counts = counts.orderBy(*order).limit(k)
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k) if partition else ranked


def route_volume_top(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest (ORIGIN, DEST) routes with their delay share."""
    counts = bronze.groupBy("ORIGIN", "DEST").agg(_flights(), _delayed())
    order = [F.desc("flights"), F.col("ORIGIN").asc_nulls_last(), F.col("DEST").asc_nulls_last()]
    return _ranked_top(counts, order, k).select(
        "rank", "ORIGIN", "DEST", "flights", "delayed", _delay_rate()
    )


def daily_airport_volume(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Departures, arrivals and cancellations per scope airport and day."""
    return (
        bronze.where(F.col("FlightDate").isNotNull())
        .select("FlightDate", "ORIGIN", "DEST", "CANCELLED", F.explode(scope_airports(scope)).alias("airport"))
        .groupBy("airport", "FlightDate")
        .agg(
            F.count_if(F.col("ORIGIN") == F.col("airport")).alias("departures"),
            F.count_if(F.col("DEST") == F.col("airport")).alias("arrivals"),
            _cancelled(),
        )
    )


def cancellation_code_mix(bronze: DataFrame) -> DataFrame:
    """Cancellations per month and reason code, with the code's share of the month."""
    counts = (
        bronze.where(is_one(F.col("CANCELLED")))
        .groupBy("year_month", "CANCELLATION_CODE").agg(_rows().alias("cancelled"))
    )
    month_total = F.sum("cancelled").over(Window.partitionBy("year_month"))
    return counts.select("year_month", "CANCELLATION_CODE", "cancelled",
                         rate(F.col("cancelled"), month_total).alias("share"))


def _airport_days(bronze: DataFrame, scope) -> DataFrame:
    return (
        bronze.where(F.col("FlightDate").isNotNull())
        .select("FlightDate", "is_delayed_15", F.explode(scope_airports(scope)).alias("airport"))
        .groupBy("airport", "FlightDate").agg(_flights(), _delayed())
    )


def rolling_7day_delay_rate(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Per scope airport and day with flights: trailing seven calendar days of flights and delays."""
    daily = _airport_days(bronze, scope).withColumn("day_no", F.unix_date("FlightDate"))
    w = Window.partitionBy("airport").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select(
        "airport", "FlightDate",
        F.sum("flights").over(w).alias("flights_7d"),
        F.sum("delayed").over(w).alias("delayed_7d"),
    ).select("airport", "FlightDate", "flights_7d", "delayed_7d",
             rate(F.col("delayed_7d"), F.col("flights_7d")).alias("rate_7d"))


def month_over_month_change(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Per scope airport and month: flights, delay share and change from the calendar month before."""
    monthly = (
        bronze.where(F.col("year_month").rlike(r"^[0-9]{4}-[0-9]{2}$"))
        .select("year_month", "is_delayed_15", F.explode(scope_airports(scope)).alias("airport"))
        .groupBy("airport", "year_month").agg(_flights(), _delayed())
        .select("airport", "year_month", "flights", _delay_rate())
    )
    prev = monthly.select(
        "airport",
        F.date_format(F.add_months(F.try_to_date(F.concat("year_month", F.lit("-01"))), 1), "yyyy-MM").alias("year_month"),
        F.col("flights").alias("prev_flights"),
        F.col("delay_rate").alias("prev_delay_rate"),
    )
    return monthly.join(prev, ["airport", "year_month"], "left").select(
        "airport", "year_month", "flights", "delay_rate", "prev_flights", "prev_delay_rate",
        (F.col("flights") - F.col("prev_flights")).alias("flights_change"),
    )


def carrier_month_rank(bronze: DataFrame, min_flights: int = 50) -> DataFrame:
    """Airlines with at least min_flights in a month, dense-ranked by delay share, worst first."""
    counts = (
        bronze.where(F.col("OP_UNIQUE_CARRIER").isNotNull())
        .groupBy("year_month", "OP_UNIQUE_CARRIER").agg(_flights(), _delayed())
        .where(F.col("flights") >= min_flights)
        .select("year_month", "OP_UNIQUE_CARRIER", "flights", _delay_rate())
    )
    w = Window.partitionBy("year_month").orderBy(F.desc("delay_rate"))
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


def first_last_departures(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Per scope origin and day: first and last scheduled departure and whether one at that time was late.

    One aggregation: the smallest (time, -delayed) and largest (time, delayed)
    pairs carry the delay outcome at the first and last departure time.
    """
    late = F.col("is_delayed_15")
    return (
        bronze.where(in_scope(F.col("ORIGIN"), scope) & F.col("FlightDate").isNotNull()
                     & F.col("CRS_DEP_TIME").isNotNull())
        .groupBy("ORIGIN", "FlightDate")
        .agg(
            _rows().alias("departures"),
            F.min(F.struct(F.col("CRS_DEP_TIME").alias("t"), (-late).alias("d"))).alias("first"),
            F.max(F.struct(F.col("CRS_DEP_TIME").alias("t"), late.alias("d"))).alias("last"),
        )
        .select(
            "ORIGIN", "FlightDate", "departures",
            F.col("first.t").alias("first_dep"), F.col("last.t").alias("last_dep"),
            (-F.col("first.d")).cast("int").alias("first_delayed"),
            F.col("last.d").cast("int").alias("last_delayed"),
        )
    )


def intra_scope_flights(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Flights between two scope airports per (ORIGIN, DEST, year_month)."""
    return (
        bronze.where(in_scope(F.col("ORIGIN"), scope) & in_scope(F.col("DEST"), scope))
        .groupBy("ORIGIN", "DEST", "year_month").agg(_flights(), _delayed())
    )


def carrier_airport_share(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Each airline's share of departures per scope origin and month."""
    counts = (
        bronze.where(in_scope(F.col("ORIGIN"), scope))
        .groupBy("ORIGIN", "year_month", "OP_UNIQUE_CARRIER").agg(_rows().alias("departures"))
    )
    total = F.sum("departures").over(Window.partitionBy("ORIGIN", "year_month"))
    return counts.select("ORIGIN", "year_month", "OP_UNIQUE_CARRIER", "departures",
                         rate(F.col("departures"), total).alias("share"))


def on_time_rollup(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Totals at every level of month > carrier > scope airport, with subtotals and a grand total."""
    airport = F.when(in_scope(F.col("ORIGIN"), scope), F.col("ORIGIN")).otherwise(F.col("DEST"))
    level = (
        F.when(F.col("gid") == 0, "month_carrier_airport")
        .when(F.col("gid") == 1, "month_carrier")
        .when(F.col("gid") == 3, "month")
        .otherwise("total")
    )
    return (
        bronze.select("year_month", "OP_UNIQUE_CARRIER", airport.alias("airport"), "is_delayed_15", "CANCELLED")
        .rollup("year_month", "OP_UNIQUE_CARRIER", "airport")
        .agg(F.grouping_id().alias("gid"), _flights(), _delayed(), _cancelled())
        .select(level.alias("level"), "year_month", "OP_UNIQUE_CARRIER", "airport",
                "flights", "delayed", "cancelled", _delay_rate())
    )


def diverted_flights_report(bronze: DataFrame) -> DataFrame:
    """Every diverted bronze row with its schedule and any recorded arrival."""
    return bronze.where(is_one(F.col("DIVERTED"))).select(
        "FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
        "CRS_DEP_TIME", "CRS_ARR_TIME", "ARR_TIME", "source_file",
    )


def block_time_overrun(bronze: DataFrame) -> DataFrame:
    """Per route: mean scheduled and actual gate-to-gate minutes and overruns of 15 or more."""
    sched, actual = F.col("CRS_ELAPSED_TIME"), F.col("ACTUAL_ELAPSED_TIME")
    return (
        bronze.where(sched.isNotNull() & actual.isNotNull())
        .groupBy("ORIGIN", "DEST")
        .agg(
            _flights(),
            F.avg(sched).alias("mean_scheduled"),
            F.avg(actual).alias("mean_actual"),
            F.avg(actual - sched).alias("mean_overrun"),
            F.count_if(actual - sched >= 15).alias("overrun_15"),
        )
    )


def delay_distribution_buckets(bronze: DataFrame, width: int = 15, cap: int = 12) -> DataFrame:
    """Histogram of arrival delay in width-minute buckets per month, the last bucket open-ended."""
    bucket = F.least(F.floor(F.col("ARR_DELAY_NEW") / width), F.lit(cap)).cast("int")
    return (
        bronze.groupBy("year_month", bucket.alias("bucket")).agg(_flights())
        .select("year_month", "bucket", (F.col("bucket") * width).cast("int").alias("lower_minutes"), "flights")
    )


def market_rollup(bronze: DataFrame, airports: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Flights and delay share per city market and state at the non-scope end.

    Rows are first aggregated per other-end code, so the airport list joins a
    table with one row per code; the list has a fixed size and is broadcast.
    """
    other = F.when(in_scope(F.col("ORIGIN"), scope), F.col("DEST")).otherwise(F.col("ORIGIN"))
    per_code = bronze.groupBy(other.alias("code")).agg(_flights(), _delayed())
    ref = F.broadcast(airports.select(F.col("airport_code").alias("code"), "city_market_id", "state_code"))
    return (
        per_code.join(ref, "code", "left")
        .groupBy("city_market_id", "state_code")
        .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
        .select("city_market_id", "state_code", "flights", "delayed", _delay_rate())
    )


def tail_utilization(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The k aircraft with most legs per month (not cancelled), ties by TAIL_NUM."""
    counts = (
        bronze.where(F.col("TAIL_NUM").isNotNull() & ~is_one(F.col("CANCELLED")))
        .groupBy("year_month", "TAIL_NUM")
        .agg(_rows().alias("legs"), F.count_distinct("FlightDate").alias("days"))
    )
    top = _ranked_top(counts, [F.desc("legs"), F.col("TAIL_NUM").asc()], k, partition=["year_month"])
    return top.select("year_month", "rank", "TAIL_NUM", "legs", "days")


def overnight_arrivals(bronze: DataFrame) -> DataFrame:
    """Rows whose scheduled arrival clock time is earlier than the departure clock time."""
    dep, arr = F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME")
    return (
        bronze.where(dep.isNotNull() & arr.isNotNull() & (arr < dep))
        .groupBy("ORIGIN", "DEST", "year_month").agg(_flights(), _delayed())
    )


def distance_band_delay(bronze: DataFrame, width: int = 500) -> DataFrame:
    """Delay share and mean arrival delay per distance band of width miles."""
    band = (F.floor(F.col("DISTANCE") / width) * width).try_cast("int")
    return (
        bronze.groupBy(band.alias("band"))
        .agg(_flights(), _delayed(), F.avg("ARR_DELAY_NEW").alias("mean_arr_delay"))
        .select("band", "flights", "delayed", _delay_rate(), "mean_arr_delay")
    )


def weekly_delay_trend(bronze: DataFrame) -> DataFrame:
    """Flights, delays and cancellations per ISO week (Monday start)."""
    d = F.col("FlightDate")
    week_start = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    return (
        bronze.where(d.isNotNull())
        .groupBy(week_start.alias("week_start"))
        .agg(_flights(), _delayed(), _cancelled())
        .select("week_start", "flights", "delayed", "cancelled", _delay_rate())
    )


def holiday_window_delay(bronze: DataFrame, holidays: DataFrame, reach: int = 3) -> DataFrame:
    """Flights and delay share by day offset (-reach..reach) from the nearest holiday, earlier one on ties.

    Rows are first counted per flight date; each holiday is expanded to its
    2 * reach + 1 neighbouring days (a calendar-sized table, broadcast), and
    every date keeps its nearest holiday among those that reach it.
    """
    per_day = (
        bronze.where(F.col("FlightDate").isNotNull())
        .groupBy("FlightDate").agg(_flights(), _delayed())
    )
    around = holidays.select(
        F.col("date").alias("holiday"),
        F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("offset"),
    ).select("holiday", "offset", F.date_add("holiday", F.col("offset")).alias("FlightDate"))
    nearest = (
        per_day.join(F.broadcast(around), "FlightDate")
        .groupBy("FlightDate", "flights", "delayed")
        .agg(F.min_by("offset", F.struct(F.abs("offset"), F.col("holiday"))).alias("offset"))
    )
    return (
        nearest.groupBy(F.col("offset").cast("int").alias("offset"))
        .agg(F.sum("flights").cast("bigint").alias("flights"), F.sum("delayed").cast("bigint").alias("delayed"))
        .select("offset", "flights", "delayed", _delay_rate())
    )
