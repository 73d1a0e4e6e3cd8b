"""Spells of cancellations at an airport, followed as extract files land.

A revised file can add or withdraw a cancellation of any earlier day, so no episode is ever
closed for good. The stream therefore keeps each flight's outcome per landing as its state, in its
checkpoint, and writes only what a batch changed. Episodes are read off from these changes at
any time; cancelled flights are few, and what is sorted per airport is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from bronzewing.functions.calendar import date_from_parts
from bronzewing.functions.flight import base_name, in_scope, is_one
from bronzewing.functions.layout import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, DEFAULT_SCOPE
from bronzewing.functions.parsing import typed
from bronzewing.operators.aircraft_days import utc_minutes
from bronzewing.plans.maintenance import FLIGHT_KEY
from bronzewing.sources.landings import month_manifest

OUTCOME = "struct<ARR_DELAY_NEW: double, CANCELLED: double, DEP_DELAY_NEW: double>"
CHANGES = ("FlightDate date, OP_UNIQUE_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, CRS_DEP_TIME int, "
           f"delivery_id long, outcome {OUTCOME}")


def follow_outcomes(
    lines: DataFrame, path: str, checkpoint: str, first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH, scope=DEFAULT_SCOPE, available_now: bool = True,
) -> StreamingQuery:
    """Write the outcomes of scope departures that each batch of lines changes under ``path``; returns the query.

    Each batch has a folder of its own, which a replay after a stop writes again.
    """
    names = month_manifest(lines.sparkSession, first_month, last_month).select("expected_file")
    kept = lines.where(in_scope(F.col("ORIGIN"), scope)).join(
        F.broadcast(names), base_name(F.col("file_path")) == F.col("expected_file"), "left_semi"
    )
    flights = kept.select(
        date_from_parts(typed("YEAR"), typed("MONTH"), typed("DAY_OF_MONTH")).alias("FlightDate"),
        "OP_UNIQUE_CARRIER", typed("OP_CARRIER_FL_NUM"), "ORIGIN", "DEST", typed("CRS_DEP_TIME"), "delivery_id",
        F.struct(*[typed(c) for c in ("ARR_DELAY_NEW", "CANCELLED", "DEP_DELAY_NEW")]).alias("outcome"),
    ).dropna(subset=list(FLIGHT_KEY))
    outcomes = flights.groupBy(*FLIGHT_KEY, "delivery_id").agg(F.max("outcome").alias("outcome"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = outcomes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def disruption_episodes(spark: SparkSession, path: str, landings: DataFrame, airports: DataFrame,
                        quiet_minutes: int = 120) -> DataFrame:
    """One row per spell of cancellations at an airport: times of the first and last flight, flights and airlines.

    Of each flight the newest landing counts. A spell ends when no flight is cancelled for more than
    ``quiet_minutes``. Flights with an impossible clock time, or at an airport missing in the list, are left out.
    """
    newest = (
        spark.read.schema(CHANGES).parquet(path).join(landings.select("delivery_id", "delivered_at"), "delivery_id")
        .groupBy(*FLIGHT_KEY).agg(F.max(F.struct("delivered_at", "delivery_id", "outcome")).alias("newest"))
    )
    offsets = airports.select(F.col("airport_code").alias("ORIGIN"), "utc_offset_hours")
    cancelled = newest.where(is_one(F.col("newest.outcome.CANCELLED"))).join(offsets, "ORIGIN").select(
        F.col("ORIGIN").alias("airport"), "OP_UNIQUE_CARRIER",
        utc_minutes(F.col("FlightDate"), F.col("CRS_DEP_TIME"), F.col("utc_offset_hours")).alias("at"),
    )
    moments = cancelled.where(F.col("at").isNotNull()).groupBy("airport", "at", "OP_UNIQUE_CARRIER").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("airport").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(order) > quiet_minutes, F.lit(True)).cast("int")
    spells = moments.withColumn("opens", opens).withColumn("spell", F.sum("opens").over(order))
    return spells.groupBy("airport", "spell").agg(
        F.timestamp_seconds(F.min("at") * 60).alias("started_at"), F.timestamp_seconds(F.max("at") * 60).alias("ended_at"),
        F.sum("n").alias("cancelled_flights"), F.count_distinct("OP_UNIQUE_CARRIER").alias("airlines"),
    ).drop("spell")
