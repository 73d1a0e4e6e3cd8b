"""Structured Streaming ingestion of landed extract lines.

The stream carries extract lines (file_path, delivery_id, 31 text fields);
the landing log gives each landing's path and time. Progress lives in the
query's checkpoint; what a micro-batch stores is keyed by its batch id
and replaces only what that batch id wrote before, so a batch replayed after
a stop writes the same files again instead of adding rows twice.

- ``bronze_stream_ingest`` stores each batch's derived bronze rows by month
  and adds them to the bronze table; only months that hold copies which the batch
  replaces are rebuilt, reading only those months of the store.
- ``stream_monthly_delay_rate`` keeps per-landing partial aggregates as its
  state; the monthly figures are sums over the current landing of every
  path, so a replaced copy's counts drop out (are retracted) as soon as a
  newer landing of that path is seen.
- ``stream_file_retention`` is a streaming aggregation per landing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bronzewing.functions.calendar import year_month_key
from bronzewing.functions.flight import base_name, pct, rate, touches_scope
from bronzewing.functions.layout import (
    BRONZE_COLUMNS,
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    DEFAULT_SCOPE,
    ddl,
)
from bronzewing.functions.parsing import typed
from bronzewing.operators.features import derive_features
from bronzewing.plans.bronze import PARTITION_COLUMN, path_exists, write_bronze
from bronzewing.plans.maintenance import clear_months, months_filter, months_of
from bronzewing.sources.extract import csv_scan
from bronzewing.sources.landings import in_range_files, month_manifest

BATCH = "batch_id"
LandingLog = DataFrame | Callable[[], DataFrame]
STORE_SCHEMA = ddl(BRONZE_COLUMNS) + ", `delivery_id` bigint, `batch_id` bigint"
INDEX_SCHEMA = f"delivery_id bigint, {PARTITION_COLUMN} string, {BATCH} bigint"


def log_now(landings: LandingLog) -> DataFrame:
    """The landing log as it stands. A stream that waits for new landings is given a function that reads the
    log, as a DataFrame keeps to the files that it found when it was made."""
    return landings() if callable(landings) else landings


def _store_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch under its own batch folder (a replay rewrites the same folder)."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _seen_landings(landings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Landings up to the newest landing whose lines have arrived.

    Header-only landings bring no lines; they count as landed once a later
    landing has been seen, and at the end when the stream is settled.
    """
    upto = landings.join(seen_ids, "delivery_id", "left_semi").agg(F.max("delivered_at")).first()[0]
    if upto is None:
        return landings.limit(0)
    return landings.where(F.col("delivered_at") <= F.lit(upto))


def _apply_landings(
    seen: DataFrame, store_path: str, bronze_path: str, previous: int, batch_id: int, arrived: bool, again: bool,
    first_month: str, last_month: str,
) -> None:
    """Bring the bronze table up to the landings seen, after a batch of lines (``arrived``) or without one.

    Months that lose or regain rows of earlier batches, as a file's current landing changed, are
    rebuilt from the store. To all others the batch's own rows are added, so a batch costs what it
    brings and not what the table holds. A batch run ``again`` after a stop may have added its rows
    before, so it rebuilds their months too. The current landings are kept for each batch, so
    a landing without lines that replaces a file removes the file's rows, and a replayed batch finds the
    same changes.
    """
    spark = seen.sparkSession
    applied = f"{store_path}/applied"
    current = in_range_files(seen, month_manifest(spark, first_month, last_month)).select("delivery_id")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{store_path}/index")
    own = F.lit(arrived) & (F.col(BATCH) == batch_id)
    changed = current
    if previous >= 0:
        before = spark.read.parquet(f"{applied}/{BATCH}={previous}")
        changed = current.join(before, "delivery_id", "left_anti").unionByName(before.join(current, "delivery_id", "left_anti"))
    touched = index.where(~own).join(changed, "delivery_id", "left_semi")
    if again:
        touched = touched.unionByName(index.where(own))
    months = [r[0] for r in touched.select(PARTITION_COLUMN).distinct().collect()]
    kept = spark.read.schema(STORE_SCHEMA).parquet(f"{store_path}/rows").join(current, "delivery_id", "left_semi")
    if months:
        fresh = kept.where(months_filter(months)).select(*BRONZE_COLUMNS)
        write_bronze(fresh, bronze_path, dynamic=True)
        clear_months(spark, bronze_path, set(months) - months_of(fresh))
    if arrived or not path_exists(spark, bronze_path):
        added = kept.where(own & ~F.coalesce(months_filter(months), F.lit(False)))
        write_bronze(added.select(*BRONZE_COLUMNS), bronze_path, mode="append")
    current.write.mode("overwrite").parquet(f"{applied}/{BATCH}={batch_id}")


def settle_bronze(
    landings: DataFrame, store_path: str, bronze_path: str,
    first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH,
) -> None:
    """Apply the landings without lines that came after all others, once a stopped stream has caught up."""
    spark = landings.sparkSession
    last = spark.read.parquet(f"{store_path}/seen").agg(F.max(BATCH)).first()[0]
    if last is not None:
        _apply_landings(landings, store_path, bronze_path, last, last, False, False, first_month, last_month)


def bronze_stream_ingest(
    lines: DataFrame,
    landings: LandingLog,
    store_path: str,
    bronze_path: str,
    checkpoint: str,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the bronze table current as landings stream in; returns the running query.

    Each micro-batch derives the bronze rows of its own lines (expected file
    names, scope filter, typing, derived columns stamped with the batch time)
    and stores them under its own batch folder, partitioned by year_month,
    with a small index of (delivery_id, year_month). It then rebuilds only the months of the
    copies that its landings replace, reading just those month partitions of the store and
    keeping the rows of each path's current landing, and adds its rows to the other
    months. Every write to the store is keyed by the batch id, so a replayed batch
    rewrites the same folders.
    """
    stored_rows, index_path, seen_path = f"{store_path}/rows", f"{store_path}/index", f"{store_path}/seen"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        names = F.broadcast(month_manifest(spark, first_month, last_month).select("expected_file"))
        kept = batch.where(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope)).join(
            names, base_name(F.col("file_path")) == F.col("expected_file"), "left_semi"
        )
        derived = derive_features(csv_scan(kept, keep=("file_path", "delivery_id")), scope, threshold, run_ts,
                                  with_source_file=True)
        rows = derived.select(*BRONZE_COLUMNS, "delivery_id")
        again = path_exists(spark, f"{index_path}/{BATCH}={batch_id}")
        rows.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{stored_rows}/{BATCH}={batch_id}")
        ids = batch.select("delivery_id").distinct()
        ids.write.mode("overwrite").parquet(f"{seen_path}/{BATCH}={batch_id}")
        stored = spark.read.schema(STORE_SCHEMA).parquet(stored_rows).where(F.col(BATCH) == batch_id)
        index = stored.select("delivery_id", PARTITION_COLUMN).distinct()
        index.write.mode("overwrite").parquet(f"{index_path}/{BATCH}={batch_id}")

        seen = _seen_landings(log_now(landings), spark.read.parquet(seen_path).select("delivery_id"))
        _apply_landings(seen, store_path, bronze_path, batch_id - 1, batch_id, True, again, first_month, last_month)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_monthly_rate(
    seen: DataFrame, state_path: str, result_path: str, batch_id: int, first_month: str, last_month: str
) -> None:
    """Sum the counts of every file's current landing by month, as the batch's result."""
    spark = seen.sparkSession
    current = in_range_files(seen, month_manifest(spark, first_month, last_month)).select("delivery_id")
    result = (
        spark.read.parquet(state_path).join(current, "delivery_id", "left_semi")
        .groupBy("year_month")
        .agg(F.sum("flights").cast("bigint").alias("flights"), F.sum("delayed").cast("bigint").alias("delayed"))
        .where(F.col("flights") > 0)
        .select("year_month", "flights", "delayed", rate(F.col("delayed"), F.col("flights")).alias("delay_rate"))
    )
    result.write.mode("overwrite").parquet(f"{result_path}/{BATCH}={batch_id}")


def settle_monthly_rate(
    landings: DataFrame, state_path: str, result_path: str,
    first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH,
) -> None:
    """Apply the landings without lines that came after all others, once a stopped stream has caught up."""
    last = landings.sparkSession.read.parquet(state_path).agg(F.max(BATCH)).first()[0]
    if last is not None:
        _write_monthly_rate(landings, state_path, result_path, last, first_month, last_month)


def stream_monthly_delay_rate(
    lines: DataFrame,
    landings: LandingLog,
    state_path: str,
    result_path: str,
    checkpoint: str,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    available_now: bool = True,
) -> StreamingQuery:
    """Monthly scope flights and delay share, kept current as landings stream in."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hit = F.coalesce(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope), F.lit(False))
        late = F.coalesce(typed("ARR_DELAY_NEW") >= threshold, F.lit(False))
        # Every landing leaves a row, also one without scope flights, so it can replace an older copy.
        partial = (
            batch.select("delivery_id", year_month_key(typed("YEAR"), typed("MONTH")).alias("year_month"),
                         hit.alias("hit"), late.alias("late"))
            .groupBy("delivery_id", "year_month")
            .agg(F.count_if("hit").alias("flights"), F.count_if(F.col("hit") & F.col("late")).alias("delayed"))
        )
        _store_batch(partial, batch_id, state_path)
        seen = _seen_landings(log_now(landings), spark.read.parquet(state_path).select("delivery_id"))
        _write_monthly_rate(seen, state_path, result_path, batch_id, first_month, last_month)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_result(spark, result_path: str) -> DataFrame:
    """The newest batch's result table of a streaming report."""
    all_batches = spark.read.parquet(result_path)
    last = all_batches.agg(F.max(BATCH).alias(BATCH))
    return all_batches.join(F.broadcast(last), BATCH, "left_semi").drop(BATCH)


def retention_report(spark, report_path: str) -> DataFrame:
    """The report of stream_file_retention: the newest row of each landing."""
    rows = spark.read.parquet(report_path)
    values = F.struct(*[c for c in rows.columns if c not in ("delivery_id", BATCH)])
    return rows.groupBy("delivery_id").agg(F.max_by(values, BATCH).alias("row")).select("delivery_id", "row.*")


def stream_file_retention(
    lines: DataFrame,
    landings: LandingLog,
    report_path: str,
    checkpoint: str,
    scope=DEFAULT_SCOPE,
    available_now: bool = True,
) -> StreamingQuery:
    """Per landing that brought lines: lines read, lines in scope and percent kept, one row each.

    A streaming aggregation keyed by landing keeps running counts in the
    checkpointed state store; each batch appends the rows of the landings it
    brought lines of, so it costs no more as the report grows. Read the report with
    retention_report: a landing whose lines span several batches counts once.
    """
    hit = touches_scope(F.col("ORIGIN"), F.col("DEST"), scope)
    counts = lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(hit).alias("rows_in_scope")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        report = batch.join(log_now(landings).select("delivery_id", "file_path", "delivered_at"), "delivery_id", "left").select(
            "delivery_id", "file_path", "delivered_at", "rows_read", "rows_in_scope",
            pct(F.col("rows_in_scope"), F.col("rows_read")).alias("pct_kept"),
        )
        report.write.mode("overwrite").parquet(f"{report_path}/{BATCH}={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

