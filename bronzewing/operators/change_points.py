"""Dates on which an airport's delay level shifts for good.

An airport's days are split into periods so that delays vary least within them, with a
fixed price for each period. The best of all splits is found exactly, from daily counts. These are
bounded by the calendar, however many flights there are, so one airport is one small task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.flight import is_one, rate
from bronzewing.functions.layout import DEFAULT_SCOPE
from bronzewing.operators.delay_analytics import scope_airports

TIE = 1e-9  # totals closer than this are equal


def best_starts(flights: np.ndarray, delayed: np.ndarray, least_days: int, price: float) -> list[int]:
    """Where the periods of the cheapest split begin, as day indices.

    A period costs the squared distances of its flights' labels from their mean, plus the
    price. Ties go to fewer periods, then to the earlier first start that differs.
    """
    n_days = len(flights)
    flights, delayed = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (flights, delayed))
    total, periods, follow = np.full(n_days + 1, np.inf), np.zeros(n_days + 1), np.full(n_days + 1, n_days)
    total[n_days] = 0
    for begin in range(n_days - 1, -1, -1):
        ends = np.arange(begin + least_days, n_days + 1)
        if begin == 0 and not len(ends):
            return [0]
        if not len(ends):
            continue
        n, late = flights[ends] - flights[begin], delayed[ends] - delayed[begin]
        cost = late * (n - late) / n + price + total[ends]
        near = np.flatnonzero(cost <= cost.min() + TIE)
        if not np.isfinite(cost.min()):
            continue
        best = near[np.lexsort((ends[near], periods[ends[near]]))[0]]
        total[begin], periods[begin], follow[begin] = cost[best], periods[ends[best]] + 1, ends[best]
    starts = [0]
    while follow[starts[-1]] < n_days:
        starts.append(int(follow[starts[-1]]))
    return starts


def delay_change_points(bronze: DataFrame, scope=DEFAULT_SCOPE, least_days: int = 28, penalty: float = 3.0) -> DataFrame:
    """One row per scope airport and period of steady delay level, with the change from the period before.

    Cancelled, diverted and undated flights are left out. A period has at least ``least_days`` days with
    flights; an airport with fewer than two such stretches has one period. The price of a period is
    penalty * p * (1 - p) * ln(n), for n flights of which the share p is late.
    """
    daily = (
        bronze.where(F.col("FlightDate").isNotNull() & ~is_one(F.col("CANCELLED")) & ~is_one(F.col("DIVERTED")))
        .select("FlightDate", "is_delayed_15", F.explode(scope_airports(scope)).alias("airport"))
        .groupBy("airport", "FlightDate")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("is_delayed_15") == 1).alias("delayed"))
    )

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("FlightDate", ignore_index=True)
        n, late = days["flights"].sum(), days["delayed"].sum()
        price = penalty * late / n * (1 - late / n) * np.log(n)
        starts = best_starts(days["flights"].to_numpy(), days["delayed"].to_numpy(), least_days, price)
        return days.assign(period=np.searchsorted(starts, np.arange(len(days)), side="right").astype("int32"))

    named = daily.groupBy("airport").applyInPandas(periods, "airport string, FlightDate date, flights long, delayed long, period int")
    found = named.groupBy("airport", "period").agg(
        F.min("FlightDate").alias("first_date"), F.max("FlightDate").alias("last_date"),
        F.sum("flights").alias("flights"), rate(F.sum("delayed"), F.sum("flights")).alias("delay_rate"),
    )
    before = F.lag("delay_rate").over(Window.partitionBy("airport").orderBy("period"))
    return found.withColumn("rate_change", F.col("delay_rate") - before)
