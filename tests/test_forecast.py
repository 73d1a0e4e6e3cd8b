"""The monthly forecast: what each run knew, and how well its scores tell late flights."""

from __future__ import annotations

from pyspark.sql import functions as F

from bronzewing import jobs
from bronzewing.operators.forecast import monthly_delay_forecast
from bronzewing.plans.bronze import bronze_rows

KEYS = ["FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME"]


def area_under_curve(rows) -> float:
    """The chance that a late flight scores higher than one on time."""
    ranked = sorted((r.score, r.is_delayed_15) for r in rows)
    late = sum(y for _, y in ranked)
    above = seen = 0
    for _, y in ranked:
        above, seen = (above + seen, seen) if y else (above, seen + 1)
    return above / late / (len(ranked) - late)


def test_scores_tell_late_flights(spark, data_root):
    rows = jobs.monthly_delay_forecast(spark, f"{data_root}/sf0.1").where("score is not null").collect()
    flown = [r for r in rows if r.CANCELLED != 1 and r.DIVERTED != 1]
    assert len(flown) > 1000 and area_under_curve(flown) > 0.57 and all(0 <= r.score <= 1 for r in rows)


def test_each_run_knows_what_had_landed(spark, small):
    lines, landings = jobs.table(spark, small, "ontime_rows"), jobs.table(spark, small, "extract_files")
    found = monthly_delay_forecast(lines, landings).cache()
    want = bronze_rows(lines, landings, "2023-01", "2025-01").where("year_month between '2024-07' and '2025-01'")
    assert sorted(found.select(KEYS).collect(), key=repr) == sorted(want.select(KEYS).collect(), key=repr)
    for month, n, last in found.select("score_month", "training_rows", "trained_through").distinct().collect():
        before = landings.where(F.col("delivered_at") < F.lit(f"{month}-01T00:00:00Z").cast("timestamp"))
        known = bronze_rows(lines, before).where("not coalesce(CANCELLED = 1, false) and not coalesce(DIVERTED = 1, false)")
        assert known.agg(F.count(F.lit(1)), F.max("FlightDate")).first() == (n, last)


def test_outcomes_that_land_later_change_no_score(spark, small):
    lines, landings = jobs.table(spark, small, "ontime_rows"), jobs.table(spark, small, "extract_files")
    late = [r[0] for r in landings.where("delivered_at >= '2024-10-01'").select("delivery_id").collect()]
    changed = lines.withColumn("ARR_DELAY_NEW", F.when(F.col("delivery_id").isin(late), "99.00").otherwise(F.col("ARR_DELAY_NEW")))
    scores = [
        sorted(monthly_delay_forecast(x, landings).where("score_month <= '2024-10'").select(*KEYS, "score").collect(), key=repr)
        for x in (lines, changed)
    ]
    assert scores[0] == scores[1]


def test_a_run_without_flights_has_no_scores(spark, small):
    lines, landings = jobs.table(spark, small, "ontime_rows"), jobs.table(spark, small, "extract_files")
    found = monthly_delay_forecast(lines, landings.where("delivered_at >= '2024-09-01'"))
    months = {r.score_month: (r.n, r.scored) for r in found.groupBy("score_month").agg(F.max("training_rows").alias("n"), F.count("score").alias("scored")).collect()}
    assert months["2024-08"] == (0, 0) and months["2024-12"][1] > 0, months
