"""Keeping the bronze table current and checking what was written.

- ``bronze_month_refresh``: replace only the month partitions that new
  landings touch (dynamic partition overwrite), leaving other months' files
  untouched.
- ``write_roundtrip_check``: compare what a build meant to write with what
  storage holds, per month, by order-independent checksums (one aggregation
  per side, no row-level join), and check each stored file's row order.
- ``revised_flight_upsert``: one row per flight key with its newest values,
  as an associative merge (a max over landing time), so landings can be
  merged in any order and merging one twice changes nothing.
- ``invalid_row_quarantine``: split lines into loadable and quarantined rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.calendar import date_from_parts, year_month_key
from bronzewing.functions.flight import base_name, pct, touches_scope
from bronzewing.functions.layout import (
    BRONZE_COLUMNS,
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    DEFAULT_SCOPE,
    EXTRACT_COLUMNS,
    REQUIRED_INPUT_COLUMNS,
    spark_type,
)
from bronzewing.functions.parsing import typed
from bronzewing.operators.joins import attach, keep_matching
from bronzewing.operators.profiling import quarantine_reasons
from bronzewing.plans.bronze import BRONZE_SCHEMA, PARTITION_COLUMN, bronze_rows, path_exists, read_bronze, write_bronze
from bronzewing.sources.extract import csv_scan, current_lines
from bronzewing.sources.landings import (
    current_landings,
    in_range_files,
    lines_per_landing,
    month_manifest,
)

# ---------------------------------------------------------------------------
# Incremental refresh


def affected_months(lines: DataFrame, landings: DataFrame, since, first_month=DEFAULT_FIRST_MONTH,
                    last_month=DEFAULT_LAST_MONTH) -> DataFrame:
    """year_month values of lines in in-range files landed after ``since`` and in the copies they replace."""
    spark = lines.sparkSession
    manifest = F.broadcast(month_manifest(spark, first_month, last_month).select("expected_file"))
    named = landings.join(manifest, base_name(F.col("file_path")) == F.col("expected_file"), "left_semi")
    new = named.where(F.col("delivered_at") > F.lit(since).cast("timestamp"))
    before = current_landings(landings.where(F.col("delivered_at") <= F.lit(since).cast("timestamp")))
    replaced = before.join(new.select("file_path").distinct(), "file_path", "left_semi").select("delivery_id")
    ids = new.select("delivery_id").unionByName(replaced)
    touched = keep_matching(lines, ids, "delivery_id")
    return touched.select(year_month_key(typed("YEAR"), typed("MONTH")).alias(PARTITION_COLUMN)).distinct()


def months_filter(months: list) -> Column:
    """Filter for a small list of year_month values, NULL included when listed."""
    named = [m for m in months if m is not None]
    cond = F.col(PARTITION_COLUMN).isin(named) if named else F.lit(False)
    return cond | F.col(PARTITION_COLUMN).isNull() if None in months else cond


def bronze_month_refresh(
    lines: DataFrame,
    landings: DataFrame,
    path: str,
    since,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    run_ts=None,
) -> DataFrame:
    """Rewrite the months touched by landings after ``since`` from the current files; return the table.

    Only the affected month partitions are replaced; every other month's
    files stay as they were. The set of months is bounded by the calendar,
    so it is brought to the driver once and used as a literal filter. An affected month that no longer has
    any row is overwritten with no rows, so it disappears as it would from a
    full build.
    """
    spark = lines.sparkSession
    months = [r[0] for r in affected_months(lines, landings, since, first_month, last_month).collect()]
    if not months:
        return read_bronze(spark, path)
    rows = bronze_rows(lines, landings, first_month, last_month, scope, threshold, run_ts)
    fresh = rows.where(months_filter(months))
    write_bronze(fresh, path, dynamic=True)
    clear_months(spark, path, set(months) - months_of(fresh))
    return read_bronze(spark, path)


NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # where Spark keeps the rows whose partition column is NULL


def months_of(rows: DataFrame) -> set:
    """The year_month values of the rows (None for NULL); their number is bounded by the calendar."""
    return {r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()}


def clear_months(spark, path: str, months) -> None:
    """Overwrite the given month partitions (None: that of NULL) of the table at ``path`` with no rows.

    Uses Spark's static partition overwrite through a temporary external
    table over the same location; the table entry is dropped afterwards and
    the other months are not touched.
    """
    if not months:
        return
    name = f"bronzewing_months_{uuid.uuid4().hex}"
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({BRONZE_SCHEMA}) USING parquet PARTITIONED BY ({PARTITION_COLUMN}) "
        f"LOCATION '{location}'"
    )
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        columns = [c for c in BRONZE_COLUMNS if c != PARTITION_COLUMN]
        spark.createDataFrame([], ", ".join(f"`{c}` {spark_type(c)}" for c in columns)) \
            .createOrReplaceTempView(f"{name}_none")
        for month in months:
            value = (month or NULL_FOLDER).replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({PARTITION_COLUMN} = '{value}') "
                      f"SELECT * FROM {name}_none")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_none")


# ---------------------------------------------------------------------------
# Round-trip check


def _checksums(df: DataFrame, columns) -> DataFrame:
    # hashes skip NULLs, so where they are is hashed too
    cols = [*(F.col(c) for c in columns), F.array(*[F.col(c).isNull() for c in columns])]
    return df.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
        F.sum(F.xxhash64(F.lit("salt"), *cols).cast("decimal(38,0)")).alias("h3"),
    )


def stored_order_ok(spark, path: str) -> DataFrame:
    """Per month: true when every stored file lists rows by FlightDate, then sort_time, NULLs first."""
    low = F.lit(-(10 ** 9))
    stored = (
        spark.read.parquet(path)
        .select(
            PARTITION_COLUMN,
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("pos"),
            F.coalesce(F.unix_date("FlightDate"), low).alias("d"),
            F.coalesce(F.col("sort_time"), low).alias("t"),
        )
    )
    w = Window.partitionBy("file").orderBy("pos")
    pd, pt = F.lag("d").over(w), F.lag("t").over(w)
    step_ok = pd.isNull() | (pd < F.col("d")) | ((pd == F.col("d")) & (pt <= F.col("t")))
    return (
        stored.select(PARTITION_COLUMN, step_ok.alias("ok"))
        .groupBy(PARTITION_COLUMN).agg(F.bool_and("ok").alias("in_order"))
    )


def write_roundtrip_check(expected: DataFrame, spark, path: str) -> DataFrame:
    """Per month: rows the build computed, rows stored, whether the multisets match, and file order."""
    columns = list(BRONZE_COLUMNS)
    exp = _checksums(expected.select(*columns), columns).alias("e")
    got = _checksums(read_bronze(spark, path), columns).alias("g")
    joined = exp.join(got, F.col("e.year_month").eqNullSafe(F.col("g.year_month")), "full_outer")
    month = F.coalesce(F.col("e.year_month"), F.col("g.year_month"))
    match = (
        F.col("e.n").eqNullSafe(F.col("g.n"))
        & F.col("e.h1").eqNullSafe(F.col("g.h1"))
        & F.col("e.h2").eqNullSafe(F.col("g.h2"))
        & F.col("e.h3").eqNullSafe(F.col("g.h3"))
    )
    summary = joined.select(
        month.alias(PARTITION_COLUMN),
        F.coalesce(F.col("e.n"), F.lit(0)).alias("rows_expected"),
        F.coalesce(F.col("g.n"), F.lit(0)).alias("rows_read"),
        match.alias("rows_match"),
    )
    order = stored_order_ok(spark, path).withColumnRenamed(PARTITION_COLUMN, "_m")
    return summary.join(order, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_m")), "left").select(
        PARTITION_COLUMN, "rows_expected", "rows_read", "rows_match",
        F.coalesce(F.col("in_order"), F.lit(True)).alias("in_order"),
    )


# ---------------------------------------------------------------------------
# Flight-keyed merge of revisions

FLIGHT_KEY = ("FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME")
UPSERT_COLUMNS = EXTRACT_COLUMNS + ("FlightDate", "source_file", "delivery_id", "delivered_at")


def _newest_first() -> Column:
    """Merge order: newest landing, then greatest ARR_DELAY_NEW, CANCELLED, DEP_DELAY_NEW (NULL lowest)."""
    rest = [c for c in UPSERT_COLUMNS if c not in ("delivered_at", "delivery_id", "ARR_DELAY_NEW",
                                                    "CANCELLED", "DEP_DELAY_NEW")]
    return F.struct("delivered_at", "delivery_id", "ARR_DELAY_NEW", "CANCELLED", "DEP_DELAY_NEW", *rest)


def flight_candidates(
    lines: DataFrame,
    landings: DataFrame,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    scope=DEFAULT_SCOPE,
) -> DataFrame:
    """Typed in-scope lines of every landing of in-range files, with their landing, keyed rows only."""
    spark = lines.sparkSession
    manifest = F.broadcast(month_manifest(spark, first_month, last_month).select("expected_file"))
    named = (
        landings.join(manifest, base_name(F.col("file_path")) == F.col("expected_file"), "left_semi")
        .select("delivery_id", "delivered_at")
    )
    kept = lines.where(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope))
    with_landing = attach(kept, named, "delivery_id")
    typed_rows = csv_scan(with_landing, keep=("file_path", "delivery_id", "delivered_at"))
    rows = typed_rows.select(
        *EXTRACT_COLUMNS,
        date_from_parts(F.col("YEAR"), F.col("MONTH"), F.col("DAY_OF_MONTH")).alias("FlightDate"),
        base_name(F.col("file_path")).alias("source_file"),
        "delivery_id", "delivered_at",
    )
    has_key = F.lit(True)
    for k in FLIGHT_KEY:
        has_key = has_key & F.col(k).isNotNull()
    return rows.where(has_key)


def merge_flights(*frames: DataFrame) -> DataFrame:
    """Merge flight rows (an existing table and new landings) to one row per key, newest winning.

    The merge is a per-key maximum, so it is associative, commutative and
    idempotent: landings may arrive in any order, and merging the same one
    twice changes nothing. Partial aggregation keeps a hot key cheap.
    """
    rows = frames[0].select(*UPSERT_COLUMNS)
    for f in frames[1:]:
        rows = rows.unionByName(f.select(*UPSERT_COLUMNS))
    best = F.max_by(F.struct(*UPSERT_COLUMNS), _newest_first())
    return rows.groupBy(*FLIGHT_KEY).agg(best.alias("r")).select("r.*")


def revised_flight_upsert(lines: DataFrame, landings: DataFrame, **kw) -> DataFrame:
    """One row per flight key across all landings, with the newest landing's values."""
    return merge_flights(flight_candidates(lines, landings, **kw))


def upsert_flights(lines: DataFrame, landings: DataFrame, path: str, since=None, **kw) -> DataFrame:
    """Merge the landings after ``since`` (all, if None) into the flight table at ``path``; return the table.

    The table is partitioned by the flights' month. Only lines of the new landings and the
    months that they touch are read, and only those months are rewritten. Merging
    the same landings again changes nothing.
    """
    spark = lines.sparkSession
    if since is not None:
        landings = landings.where(F.col("delivered_at") > F.lit(since).cast("timestamp"))
    month = F.date_format("FlightDate", "yyyy-MM").alias("flight_month")
    new = merge_flights(flight_candidates(lines, landings, **kw)).select("*", month)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
    if path_exists(spark, path):
        months = [r[0] for r in new.select("flight_month").distinct().collect()]
        stored = spark.read.schema(fields).parquet(path).where(F.col("flight_month").isin(months))
        new = merge_flights(new, stored).select("*", month)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flight_month").parquet(path)
    return spark.read.schema(fields).parquet(path).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------------------
# Quarantine and input profile


def invalid_row_quarantine(lines: DataFrame, landings: DataFrame, path: str, **kw) -> DataFrame:
    """Validate current in-range lines in one pass and write both outcomes; return the quarantine.

    Lines are written under ``path`` partitioned by outcome: ``status=quarantined``
    holds every failing line with its sorted reasons, ``status=loadable`` every
    other line; each folder reads as a table of its own. Together they hold
    every input line exactly once. A task keeps a file of each outcome open, so lines are
    written as they are read and not sorted by outcome first.
    """
    cur = current_lines(lines, landings, **kw)
    checked = cur.select("file_path", "delivery_id", quarantine_reasons().alias("reasons"), *EXTRACT_COLUMNS)
    status = F.when(F.size("reasons") > 0, "quarantined").otherwise("loadable")
    spark, writers = lines.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, 2)
    try:
        checked.withColumn("status", status).write.partitionBy("status").parquet(path)
    finally:
        spark.conf.set(writers, before)
    return _outcome(spark, path, "quarantined")


def _outcome(spark, path: str, status: str) -> DataFrame:
    """The lines with one outcome; none if no line had it."""
    fields = ", ".join(f"`{c}` string" for c in EXTRACT_COLUMNS)
    schema = f"file_path string, delivery_id bigint, reasons array<string>, {fields}, status string"
    return spark.read.schema(schema).parquet(path).where(F.col("status") == status).drop("status")


def loadable_lines(spark, path: str) -> DataFrame:
    """The lines that passed validation, as written by ``invalid_row_quarantine``."""
    return _outcome(spark, path, "loadable").drop("reasons")


def input_profile(
    lines: DataFrame,
    landings: DataFrame,
    scope=DEFAULT_SCOPE,
    required=REQUIRED_INPUT_COLUMNS,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
) -> DataFrame:
    """Per current in-range file: lines, header columns, missing required columns, share in scope."""
    spark = lines.sparkSession
    files = in_range_files(landings, month_manifest(spark, first_month, last_month))
    names = F.split(F.col("header_line"), ",", -1)
    missing = F.array_compact(F.array(*[F.when(~F.array_contains(names, c), F.lit(c)) for c in required]))
    counts = lines_per_landing(lines, scope)
    return files.join(counts, "delivery_id", "left").select(
        "file_path",
        F.col("base_name").alias("source_file"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("rows_read"),
        F.size(names).cast("int").alias("column_count"),
        F.array_join(missing, ",").alias("missing_required"),
        F.coalesce("rows_in_scope", F.lit(0)).cast("bigint").alias("rows_in_scope"),
        pct(F.col("rows_in_scope"), F.col("row_count")).alias("pct_in_scope"),
    )


def input_preview(lines: DataFrame, landings: DataFrame, n: int = 3) -> DataFrame:
    """A few current in-range lines: the date parts, airports and arrival delay, typed."""
    cols = ("YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", "ARR_DELAY_NEW")
    return current_lines(lines, landings).select(*[typed(c) for c in cols]).limit(n)

