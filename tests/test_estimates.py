"""Percentile sketch within its rank bound; delay-risk model quality on held-out months."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bronzewing import jobs
from bronzewing.operators.delay_analytics import scope_airports
from bronzewing.operators.estimates import QUANTILES, approx_delay_percentiles
from bronzewing.operators.risk_model import delay_risk_model


def test_percentiles_are_group_values_within_rank_bounds(spark, medium):
    bronze = jobs.bronze(spark, medium)
    got = {(r.airport, r.year_month): r for r in approx_delay_percentiles(bronze).collect()}
    values = (
        bronze.select("year_month", "ARR_DELAY_NEW", F.explode(scope_airports()).alias("airport"))
        .where(F.col("ARR_DELAY_NEW").isNotNull())
        .groupBy("airport", "year_month").agg(F.sort_array(F.collect_list("ARR_DELAY_NEW")).alias("v"))
        .collect()
    )
    assert values
    for row in values:
        v, n = row.v, len(row.v)
        est = got[(row.airport, row.year_month)]
        assert est.n == n
        for q, name in zip(QUANTILES, ("p50", "p90", "p99")):
            x = getattr(est, name)
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks, (row.airport, row.year_month, name)
            lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
            assert any(lo <= r <= hi for r in ranks) or math.isclose(lo, hi)


def test_delay_risk_model_beats_chance_on_later_months(spark, medium):
    scored = delay_risk_model(jobs.bronze(spark, medium)).cache()
    assert scored.count() > 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert {r.year_month for r in scored.select(F.date_format("FlightDate", "yyyy-MM").alias("year_month"))
            .where(F.col("year_month").isNotNull()).distinct().collect()} <= {f"2024-{m:02d}" for m in range(7, 13)}
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("is_delayed_15").cast("double"))
    )
    assert auc >= 0.57, auc
