"""The bronze table: build, write, read back and audit.

The build is one lazy plan: the landing log picks the current copy of every
in-range monthly file, the extract lines of those copies are restricted to
flights touching the scope (the predicate reaches the Parquet scan), typed by
column name, given their derived columns in one projection, shuffled once by
year_month with adaptive rebalancing, sorted inside each task and written
partitioned by month. Nothing is collected and no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pyspark.sql.window import Window

from bronzewing.functions.flight import in_scope, is_one, pct
from bronzewing.functions.layout import (
    BRONZE_COLUMNS,
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    DEFAULT_SCOPE,
    DERIVED_COLUMNS,
    FILE_PREFIX,
    FILE_SUFFIX,
    REQUIRED_INPUT_COLUMNS,
    ddl,
)
from bronzewing.operators.features import derive_features
from bronzewing.sources.extract import csv_scan, current_lines
from bronzewing.sources.landings import (
    in_range_files,
    lines_per_landing,
    manifest_months,
    month_manifest,
)

SORT_KEYS = ("FlightDate", "sort_time")
PARTITION_COLUMN = "year_month"
BRONZE_SCHEMA = ddl(BRONZE_COLUMNS)


def bronze_rows(
    lines: DataFrame,
    landings: DataFrame,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    run_ts=None,
    prefix: str = FILE_PREFIX,
    suffix: str = FILE_SUFFIX,
) -> DataFrame:
    """The rows a build writes, unsorted, in bronze column order.

    Raises ValueError when no expected in-range file has landed.
    """
    kept = current_lines(lines, landings, first_month, last_month, prefix, suffix, scope=scope)
    typed = csv_scan(kept, keep=("file_path",))
    derived = derive_features(typed, scope, threshold, run_ts, with_source_file=True)
    return derived.select(*BRONZE_COLUMNS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (any scheme)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def _check_target(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that holds something other than a bronze table."""
    if not path_exists(spark, path):
        return
    try:
        cols = spark.read.parquet(path).columns
    except AnalysisException as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return  # nothing there, or a table written without rows
        raise ValueError(f"{path} exists and is not a bronze table") from err
    if PARTITION_COLUMN not in cols or not set(DERIVED_COLUMNS) <= set(cols):
        raise ValueError(f"{path} exists and is not a bronze table")


def write_bronze(rows: DataFrame, path: str, mode: str = "overwrite", dynamic: bool = False) -> None:
    """Write bronze rows as Parquet partitioned by year_month, each file in time order.

    One shuffle on year_month: adaptive execution splits a large (or hot)
    month into tasks of the advisory size and merges small ones, so a month
    is stored as a few large files; each task sorts its rows by month, date
    and scheduled time (NULLs first), so every stored file is in order.
    ``dynamic`` replaces only the months present in ``rows``.
    """
    _check_target(rows.sparkSession, path)
    writer = (
        rows.hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, *SORT_KEYS)
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
    )
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """The stored bronze table in bronze column order, with the columns that its files have.

    A table without files has all columns.
    """
    try:
        found = set(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        found = set(BRONZE_COLUMNS)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*[c for c in BRONZE_COLUMNS if c in found])


def bronze_build(
    lines: DataFrame,
    landings: DataFrame,
    path: str,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    scope=DEFAULT_SCOPE,
    threshold: float = 15,
    run_ts=None,
    retention_path: str | None = None,
) -> DataFrame:
    """Build and write the bronze table at ``path``, replacing it; return it as read back.

    With ``retention_path`` the per-file retention report (lines read, lines
    in scope, percent kept) is also written there as Parquet.
    """
    rows = bronze_rows(lines, landings, first_month, last_month, scope, threshold, run_ts)
    write_bronze(rows, path)
    if retention_path is not None:
        file_retention(lines, landings, scope, first_month, last_month).write.parquet(retention_path)
    return read_bronze(lines.sparkSession, path)


def read_dates(spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    """Stored rows with FlightDate in [first_day, last_day], reading only the months involved.

    A valid FlightDate always lies in its row's year_month, so the month list
    is an exact partition filter next to the date filter.
    """
    first, last = F.to_date(F.lit(str(first_day))), F.to_date(F.lit(str(last_day)))
    months = [
        f"{y:04d}-{m:02d}"
        for y in range(int(str(first_day)[:4]), int(str(last_day)[:4]) + 1)
        for m in range(1, 13)
        if f"{y:04d}-{m:02d}" >= str(first_day)[:7] and f"{y:04d}-{m:02d}" <= str(last_day)[:7]
    ]
    return read_bronze(spark, path).where(
        F.col(PARTITION_COLUMN).isin(months) & F.col("FlightDate").between(first, last)
    )


def bronze_month_slice(spark: SparkSession, path: str, months=("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """Stored rows of the chosen months; the partition filter prunes all other folders."""
    return read_bronze(spark, path).where(F.col(PARTITION_COLUMN).isin(list(months)))


def chronological_sort(bronze: DataFrame) -> DataFrame:
    """All bronze rows ordered by FlightDate, then sort_time, NULLs first."""
    return bronze.orderBy(F.col("FlightDate").asc_nulls_first(), F.col("sort_time").asc_nulls_first())


# ---------------------------------------------------------------------------
# Audit


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required names absent from the schema (exact, case-sensitive); no scan."""
    return [c for c in required if c not in df.columns]


AUDIT_REQUIRED = tuple(REQUIRED_INPUT_COLUMNS) + tuple(DERIVED_COLUMNS)


def audit_scalars(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Every audit figure in one aggregation (one pass, one row)."""
    origin, dest = in_scope(F.col("ORIGIN"), scope), in_scope(F.col("DEST"), scope)
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("FlightDate").alias("min_date"),
        F.max("FlightDate").alias("max_date"),
        F.count_distinct(PARTITION_COLUMN).alias("unique_months"),
        F.count_if(origin).alias("from_scope"),
        F.count_if(dest).alias("to_scope"),
        F.count_if(origin | dest).alias("touching"),
        F.count_if(F.col("is_delayed_15") == 0).alias("delay_0"),
        F.count_if(F.col("is_delayed_15") == 1).alias("delay_1"),
        F.count_if(is_one(F.col("CANCELLED"))).alias("cancelled"),
        F.count_if(F.col("IsPublicHoliday") == 1).alias("holiday_flights"),
        F.count_distinct(F.when(F.col("IsPublicHoliday") == 1, F.col("FlightDate"))).alias("holiday_dates"),
    )


def bronze_audit(
    bronze: DataFrame,
    scope=DEFAULT_SCOPE,
    lower: int = 900_000,
    upper: int = 1_200_000,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    expected_months: int = 24,
) -> DataFrame:
    """One row per check (check, observed, status) from one aggregation of the table.

    The schema check runs first, on the schema alone; when a required column
    is missing the audit reports that single FAIL row and reads nothing.
    """
    spark = bronze.sparkSession
    missing = missing_columns(bronze, AUDIT_REQUIRED)
    if missing:
        return spark.createDataFrame(
            [("schema", "false", "FAIL")], "check string, observed string, status string"
        )
    s = audit_scalars(bronze, scope)

    def text(c):
        return F.col(c).cast("string")

    in_range = (
        (F.date_format("min_date", "yyyy-MM") == first_month)
        & (F.date_format("max_date", "yyyy-MM") == last_month)
    )
    dates_ok = F.when(F.coalesce(in_range, F.lit(False)), "PASS").otherwise("WARN")
    checks = [
        ("schema", F.lit("true"), F.lit("PASS")),
        ("total_rows", text("total_rows"),
         F.when(F.col("total_rows").between(lower, upper), "PASS").otherwise("WARN")),
        ("min_date", text("min_date"), dates_ok),
        ("max_date", text("max_date"), dates_ok),
        ("unique_months", text("unique_months"),
         F.when(F.col("unique_months") == expected_months, "PASS").otherwise("WARN")),
        ("from_scope", text("from_scope"), F.lit("INFO")),
        ("to_scope", text("to_scope"), F.lit("INFO")),
        ("nyc_coverage", text("touching"),
         F.when(F.col("touching") == F.col("total_rows"), "PASS").otherwise("FAIL")),
        ("delay_0", text("delay_0"), F.lit("INFO")),
        ("delay_1", text("delay_1"), F.lit("INFO")),
        ("cancelled", text("cancelled"), F.lit("INFO")),
        ("holiday_flights", text("holiday_flights"), F.lit("INFO")),
    ]
    rows = F.array(*[
        F.struct(F.lit(name).alias("check"), obs.alias("observed"), status.alias("status"))
        for name, obs, status in checks
    ])
    return s.select(F.inline(rows))


def row_count_check(bronze: DataFrame, lower: int = 900_000, upper: int = 1_200_000) -> DataFrame:
    """Total rows and whether lower <= total <= upper."""
    return bronze.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows",
        F.lit(lower).cast("bigint").alias("lower"),
        F.lit(upper).cast("bigint").alias("upper"),
        F.col("total_rows").between(lower, upper).alias("within_range"),
    )


def date_range_check(
    bronze: DataFrame, first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH
) -> DataFrame:
    """Earliest and latest FlightDate and whether they fall in the first and last month."""
    return bronze.agg(F.min("FlightDate").alias("min_date"), F.max("FlightDate").alias("max_date")).select(
        "min_date", "max_date",
        F.coalesce(
            (F.date_format("min_date", "yyyy-MM") == first_month)
            & (F.date_format("max_date", "yyyy-MM") == last_month),
            F.lit(False),
        ).alias("in_range"),
    )


def month_coverage_check(
    bronze: DataFrame, first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH
) -> DataFrame:
    """Distinct months present, months expected, and the expected months with no rows."""
    expected = F.transform(manifest_months(first_month, last_month), lambda d: F.date_format(d, "yyyy-MM"))
    present = bronze.agg(
        F.count_distinct(PARTITION_COLUMN).alias("unique_months"),
        F.collect_set(PARTITION_COLUMN).alias("months"),
    )
    # collect_set holds at most one entry per distinct month text.
    return present.select(
        "unique_months",
        F.size(expected).cast("bigint").alias("expected"),
        F.array_sort(F.array_except(expected, F.col("months"))).alias("missing_months"),
    ).select(
        "unique_months", "expected", "missing_months",
        ((F.col("unique_months") == F.col("expected")) & (F.size("missing_months") == 0)).alias("complete"),
    )


def month_histogram(bronze: DataFrame) -> DataFrame:
    """Rows per year_month, ascending as text, NULL first."""
    return (
        bronze.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col(PARTITION_COLUMN).asc_nulls_first())
    )


def scope_coverage_check(bronze: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Rows from, to and touching the scope, and whether every row touches it."""
    origin, dest = in_scope(F.col("ORIGIN"), scope), in_scope(F.col("DEST"), scope)
    return bronze.agg(
        F.count_if(origin).alias("from_scope"),
        F.count_if(dest).alias("to_scope"),
        F.count_if(origin | dest).alias("touching"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        "from_scope", "to_scope", "touching", "total_rows",
        pct(F.col("touching"), F.col("total_rows")).alias("pct_touching"),
        (F.col("touching") == F.col("total_rows")).alias("complete"),
    )


def label_distribution(bronze: DataFrame) -> DataFrame:
    """Rows and percent for is_delayed_15 = 0 and 1; both rows always present."""
    s = bronze.agg(
        F.count_if(F.col("is_delayed_15") == 0).alias("n0"),
        F.count_if(F.col("is_delayed_15") == 1).alias("n1"),
        F.count(F.lit(1)).alias("n"),
    )
    return s.select(F.inline(F.array(
        F.struct(F.lit(0).alias("is_delayed_15"), F.col("n0").alias("rows"), pct(F.col("n0"), F.col("n")).alias("pct")),
        F.struct(F.lit(1).alias("is_delayed_15"), F.col("n1").alias("rows"), pct(F.col("n1"), F.col("n")).alias("pct")),
    )))


def cancellation_rate(bronze: DataFrame) -> DataFrame:
    """Cancelled rows (CANCELLED = 1), all rows and the percentage."""
    return bronze.agg(
        F.count_if(is_one(F.col("CANCELLED"))).alias("cancelled"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select("cancelled", "total_rows", pct(F.col("cancelled"), F.col("total_rows")).alias("pct_cancelled"))


def holiday_volume(bronze: DataFrame) -> DataFrame:
    """Rows on holidays, distinct holiday dates among them, and all rows."""
    hol = F.col("IsPublicHoliday") == 1
    return bronze.agg(
        F.count_if(hol).alias("holiday_flights"),
        F.count_distinct(F.when(hol, F.col("FlightDate"))).alias("holiday_dates"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def top_origins(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest ORIGIN texts (NULL its own group), ties by ORIGIN, NULL last."""
    counts = bronze.groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("flights"))
    top = counts.orderBy(F.desc("flights"), F.col("ORIGIN").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.desc("flights"), F.col("ORIGIN").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ORIGIN", "flights")


def holiday_dates_present(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The k earliest holiday dates in the table with their row counts."""
    return (
        bronze.where(F.col("IsPublicHoliday") == 1)
        .groupBy("FlightDate").agg(F.count(F.lit(1)).alias("flights"))
        .orderBy(F.col("FlightDate").asc_nulls_first())
        .limit(k)
    )


def file_retention(lines: DataFrame, landings: DataFrame, scope=DEFAULT_SCOPE,
                   first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH) -> DataFrame:
    """Per current in-range file: lines read, lines touching the scope, percent kept."""
    manifest = month_manifest(lines.sparkSession, first_month, last_month)
    files = in_range_files(landings, manifest).select("delivery_id", "file_path", "base_name")
    counts = lines_per_landing(lines, scope)
    return files.join(counts, "delivery_id", "left").select(
        "file_path",
        F.col("base_name").alias("source_file"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_in_scope", F.lit(0)).cast("bigint").alias("rows_in_scope"),
        pct(F.col("rows_in_scope"), F.col("row_count")).alias("pct_kept"),
    )

