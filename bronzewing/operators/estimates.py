"""Percentiles, distinct aircraft and heavy-hitter routes over bronze rows.

Percentiles use Spark's mergeable quantile sketch (``percentile_approx``):
each task summarises its rows and the summaries merge, so no group is ever
sorted in full. Distinct aircraft and heavy-hitter routes are answered
exactly: their key spaces (tails per airline and month, airport pairs) are
small, and a two-level aggregation that combines map-side costs less than a
sketch while meeting any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.layout import DEFAULT_SCOPE
from bronzewing.operators.delay_analytics import scope_airports

QUANTILES = (0.5, 0.9, 0.99)


def approx_delay_percentiles(bronze: DataFrame, scope=DEFAULT_SCOPE, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile arrival delay per scope airport and month.

    ``accuracy`` 1000 bounds the rank error by n / 1000 per group; n is exact.
    """
    q = F.percentile_approx("ARR_DELAY_NEW", list(QUANTILES), accuracy)
    return (
        bronze.select("year_month", "ARR_DELAY_NEW", F.explode(scope_airports(scope)).alias("airport"))
        .groupBy("airport", "year_month")
        .agg(F.count("ARR_DELAY_NEW").alias("n"), q.alias("q"))
        .select("airport", "year_month", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_tails(bronze: DataFrame) -> DataFrame:
    """Flights and distinct non-NULL TAIL_NUM texts per airline and month."""
    pairs = bronze.groupBy("OP_UNIQUE_CARRIER", "year_month", "TAIL_NUM").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("OP_UNIQUE_CARRIER", "year_month").agg(
        F.sum("n").cast("bigint").alias("flights"),
        F.count("TAIL_NUM").alias("tails"),
    )


def approx_top_routes(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all rows, with their flight counts."""
    routes = bronze.groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    return (
        routes.withColumn("_n", total)
        .where(F.col("flights") >= F.lit(share) * F.col("_n"))
        .select("ORIGIN", "DEST", "flights")
    )
