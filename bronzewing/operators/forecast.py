"""A delay forecast as a monthly run would make it, with what had been reported by then.

Each run learns from the copies of the extract files that were current when it started.
A file's copy is current from its landing until the next one of the same path, so
one pass over the lines serves all runs: flights are counted by the runs that know them.
The forecast adds up, fact by fact, how much likelier a delay is with it (naive Bayes).
It is made of counts only, so the same reports always give the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.flight import base_name, is_one, touches_scope
from bronzewing.functions.layout import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, DEFAULT_SCOPE
from bronzewing.operators.features import derive_features
from bronzewing.operators.joins import attach
from bronzewing.plans.bronze import bronze_rows
from bronzewing.sources.extract import csv_scan
from bronzewing.sources.landings import manifest_months, month_manifest

PRIOR = 50  # flights of the average delay share that each fact's count begins with
IDENTITY = ("FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "CANCELLED", "DIVERTED")


def schedule_facts() -> dict[str, Column]:
    """What is known of a flight before its day, as text; NULL is a value of its own."""
    facts = {
        "hour": F.expr("sort_time div 100"),
        "carrier": F.col("OP_UNIQUE_CARRIER"),
        "route": F.concat_ws(">", "ORIGIN", "DEST"),
        "month": F.col("MONTH"),
        "weekday": F.col("DayOfWeek"),
        "holiday": F.col("IsPublicHoliday"),
    }
    return {name: F.coalesce(value.cast("string"), F.lit("")) for name, value in facts.items()}


def known_flights(lines: DataFrame, landings: DataFrame, first_run: str, last_run: str, first_month: str, last_month: str,
                  scope, threshold: float) -> DataFrame:
    """Flown scope flights of all landings as derived rows, with the runs to which their copy was the current one."""

    def is_current(day: Column) -> Column:
        start = F.timestamp_seconds(F.unix_date(day) * 86400)
        return (F.col("delivered_at") < start) & F.coalesce(F.col("replaced_at") >= start, F.lit(True))

    runs = F.transform(F.filter(manifest_months(first_run, last_run), is_current), lambda day: F.date_format(day, "yyyy-MM"))
    path = Window.partitionBy("file_path").orderBy("delivered_at", "delivery_id")
    names = month_manifest(lines.sparkSession, first_month, last_month).select("expected_file")
    copies = (
        landings.withColumn("replaced_at", F.lead("delivered_at").over(path))
        .join(F.broadcast(names), base_name(F.col("file_path")) == F.col("expected_file"), "left_semi")
        .select("delivery_id", runs.alias("runs")).where(F.size("runs") > 0)
    )
    kept = attach(lines.where(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope)), copies, "delivery_id")
    rows = derive_features(csv_scan(kept, keep=("runs",)), scope, threshold, run_ts="1970-01-01")
    return rows.where(~is_one(F.col("CANCELLED")) & ~is_one(F.col("DIVERTED")))


def fact_weights(flights: DataFrame, prior: float = PRIOR) -> tuple[DataFrame, DataFrame]:
    """(runs, weights): each run's training_rows, trained_through and base, and the weight of each fact's values.

    Base and weights are log odds; a weight is what the value adds to the base.
    """
    facts = F.array(*[F.struct(F.lit(name).alias("fact"), value.alias("value")) for name, value in schedule_facts().items()])
    late = F.count_if(F.col("is_delayed_15") == 1)
    # counted per set of runs before it is spread over them
    sums = flights.groupBy("runs").agg(F.count(F.lit(1)).alias("n"), late.alias("late"), F.max("FlightDate").alias("last"))
    share = (F.col("late") + 1) / (F.col("n") + 2)
    totals = sums.select(F.explode("runs").alias("score_month"), "n", "late", "last").groupBy("score_month").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("last").alias("trained_through")
    ).select("score_month", F.col("n").alias("training_rows"), "trained_through", F.ln(share / (1 - share)).alias("base"),
             share.alias("share"))
    counts = flights.select("runs", "is_delayed_15", F.explode(facts).alias("f")).groupBy("runs", "f").agg(
        F.count(F.lit(1)).alias("n"), late.alias("late")
    )
    by_run = counts.select(F.explode("runs").alias("score_month"), "f.*", "n", "late").groupBy("score_month", "fact", "value").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late")
    )
    own = (F.col("late") + prior * F.col("share")) / (F.col("n") + prior)
    weights = by_run.join(totals, "score_month").select("score_month", "fact", "value", (F.ln(own / (1 - own)) - F.col("base")).alias("weight"))
    return totals.drop("share"), weights


def monthly_delay_forecast(
    lines: DataFrame, landings: DataFrame, first_run: str = "2024-07", last_run: str = "2025-01",
    first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH, scope=DEFAULT_SCOPE, threshold: float = 15,
) -> DataFrame:
    """Every scope flight of the months first_run..last_run with the chance that it arrives late.

    A month's scores come from a run at its start (00:00 UTC), which learns from flights in files of
    first_month..last_month landed before; without any, scores are NULL. The scored flights are those of all landings.
    """
    known = known_flights(lines, landings, first_run, last_run, first_month, last_month, scope, threshold)
    totals, weights = fact_weights(known)
    rows = bronze_rows(lines, landings, first_month, max(last_month, last_run), scope, threshold, run_ts="1970-01-01")
    facts = schedule_facts()
    rows = rows.where(F.col("year_month").between(first_run, last_run) & (F.length("year_month") == 7)).select(
        F.col("year_month").alias("score_month"), *IDENTITY, "is_delayed_15", *[v.alias(f"_{n}") for n, v in facts.items()]
    ).join(totals, "score_month", "left")
    odds = F.col("base")
    for name in facts:
        side = weights.where(F.col("fact") == name).select("score_month", F.col("value").alias(f"_{name}"), F.col("weight").alias(f"w_{name}"))
        rows = rows.join(side, ["score_month", f"_{name}"], "left")
        odds = odds + F.coalesce(f"w_{name}", F.lit(0.0))
    return rows.select(
        "score_month", F.coalesce("training_rows", F.lit(0)).alias("training_rows"), "trained_through", *IDENTITY, "is_delayed_15",
        (1 / (1 + F.exp(-odds))).alias("score"),
    )
