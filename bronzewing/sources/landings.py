"""The landing log: which monthly files arrived, which copy is current.

A monthly file may land several times under the same path; the latest landing
(by delivered_at, ties to the larger delivery_id) replaces the earlier ones.
Every function here works on the landing log (one row per landing), which is
small next to the extract lines; where extract lines are needed they are
aggregated per landing first, so the join that follows is between two small
tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzewing.functions.flight import base_name, folder_of
from bronzewing.functions.layout import (
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    EXTRACT_COLUMNS,
    FILE_PREFIX,
    FILE_SUFFIX,
    REQUIRED_INPUT_COLUMNS,
)

_MONTH_TEXT = re.compile(r"^(\d{4})-(\d{2})$")


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """The landing log table (delivery_id, file_path, delivered_at, byte_size, header_line)."""
    return spark.read.parquet(path)


def _month_bounds(first_month: str, last_month: str) -> tuple[str, str]:
    for m in (first_month, last_month):
        hit = _MONTH_TEXT.match(m)
        if not hit or not 1 <= int(hit.group(2)) <= 12:
            raise ValueError(f"month must be YYYY-MM, got {m!r}")
    if last_month < first_month:
        raise ValueError(f"reversed month range {first_month}..{last_month}")
    return first_month, last_month


def manifest_months(first_month: str = DEFAULT_FIRST_MONTH, last_month: str = DEFAULT_LAST_MONTH) -> Column:
    """Array column of the first days of every month in the inclusive range."""
    first, last = _month_bounds(first_month, last_month)
    return F.sequence(
        F.to_date(F.lit(first + "-01")),
        F.to_date(F.lit(last + "-01")),
        F.expr("INTERVAL 1 MONTH"),
    )


def expected_name(month_start: Column, prefix: str = FILE_PREFIX, suffix: str = FILE_SUFFIX) -> Column:
    """File name expected for a month: PREFIX + MM_YY + SUFFIX."""
    return F.concat(F.lit(prefix), F.date_format(month_start, "MM_yy"), F.lit(suffix))


def month_manifest(
    spark: SparkSession,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    prefix: str = FILE_PREFIX,
    suffix: str = FILE_SUFFIX,
) -> DataFrame:
    """One row per month of the range: year_month, year, month, expected_file.

    A reversed range raises ValueError. The row count is fixed by the range,
    so the manifest is always safe to broadcast.
    """
    m = F.col("month_start")
    return (
        spark.range(1)
        .select(F.explode(manifest_months(first_month, last_month)).alias("month_start"))
        .select(
            F.date_format(m, "yyyy-MM").alias("year_month"),
            F.year(m).alias("year"),
            F.month(m).alias("month"),
            expected_name(m, prefix, suffix).alias("expected_file"),
        )
    )


def lines_per_landing(lines: DataFrame, scope=None) -> DataFrame:
    """Line count per delivery_id (and lines touching the scope when given).

    Reads only the delivery_id (and airport) columns and combines map-side,
    so a landing holding a third of all lines costs no more than any other.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if scope is not None:
        hit = F.col("ORIGIN").isin(list(scope)) | F.col("DEST").isin(list(scope))
        aggs.append(F.count_if(hit).alias("rows_in_scope"))
    return lines.groupBy("delivery_id").agg(*aggs)


def current_landings(landings: DataFrame) -> DataFrame:
    """One row per file_path with its current landing and number of landings."""
    current = F.max_by(
        F.struct("delivery_id", "delivered_at", "byte_size", "header_line"),
        F.struct("delivered_at", "delivery_id"),
    )
    return (
        landings.groupBy("file_path")
        .agg(current.alias("cur"), F.count(F.lit(1)).alias("landings"))
        .select(
            "file_path",
            folder_of(F.col("file_path")).alias("folder"),
            base_name(F.col("file_path")).alias("base_name"),
            "cur.delivery_id",
            "cur.delivered_at",
            "cur.byte_size",
            "cur.header_line",
            "landings",
        )
    )


def latest_file_state(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Current state of every landed path: current landing, landings, row_count."""
    counts = lines_per_landing(lines)
    return (
        current_landings(landings)
        .join(counts, "delivery_id", "left")
        .select(
            "file_path", "folder", "base_name", "delivery_id", "delivered_at",
            "byte_size", "landings",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
    )


def in_range_files(landings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current landings whose base name is an expected name of the manifest."""
    return current_landings(landings).join(
        F.broadcast(manifest.select("expected_file", "year_month")),
        F.col("base_name") == F.col("expected_file"),
    )


def delivery_check(
    landings: DataFrame,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    prefix: str = FILE_PREFIX,
    suffix: str = FILE_SUFFIX,
) -> DataFrame:
    """Per landing folder: expected monthly files present or missing, plus unexpected files."""
    current = current_landings(landings)
    expected = (
        current.select("folder").distinct()
        .select("folder", F.explode(manifest_months(first_month, last_month)).alias("m"))
        .select(
            "folder",
            expected_name(F.col("m"), prefix, suffix).alias("file_name"),
            F.date_format("m", "yyyy-MM").alias("year_month"),
        )
    )
    found = current.select("folder", F.col("base_name").alias("file_name"), "byte_size")
    listed = expected.join(found, ["folder", "file_name"], "left").select(
        "folder", "file_name", "year_month",
        F.when(F.col("byte_size").isNotNull(), "present").otherwise("missing").alias("status"),
        "byte_size",
    )
    unexpected = found.join(expected, ["folder", "file_name"], "left_anti").select(
        "folder", "file_name", F.lit(None).cast("string").alias("year_month"),
        F.lit("unexpected").alias("status"), "byte_size",
    )
    return listed.unionByName(unexpected)


def out_of_range_files(
    landings: DataFrame,
    lines: DataFrame,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    prefix: str = FILE_PREFIX,
    suffix: str = FILE_SUFFIX,
) -> DataFrame:
    """Current files a build ignores: well-formed names outside the range, or other names."""
    spark = landings.sparkSession
    manifest = month_manifest(spark, first_month, last_month, prefix, suffix)
    pattern = "^" + re.escape(prefix) + r"(0[1-9]|1[0-2])_([0-9]{2})" + re.escape(suffix) + "$"
    state = latest_file_state(landings, lines)
    return (
        state.join(F.broadcast(manifest), F.col("base_name") == F.col("expected_file"), "left_anti")
        .select(
            "file_path", "base_name", F.col("row_count").alias("rows"),
            F.when(F.col("base_name").rlike(pattern), "outside_range")
            .otherwise("unexpected_name").alias("reason"),
        )
    )


def header_names(header: Column) -> Column:
    """Header names split on commas, a trailing empty name included."""
    return F.split(header, ",", -1)


def schema_contract(landings: DataFrame, required=REQUIRED_INPUT_COLUMNS) -> DataFrame:
    """Per current file and required column: presence in the header, without reading rows."""
    names = header_names(F.col("header_line"))
    return current_landings(landings).select(
        "file_path",
        F.explode(F.array(*[F.lit(c) for c in required])).alias("column_name"),
        names.alias("names"),
    ).select(
        "file_path", "column_name",
        F.array_contains("names", F.col("column_name")).alias("present"),
        F.size("names").cast("int").alias("column_count"),
    )


def file_header_drift(landings: DataFrame, standard=EXTRACT_COLUMNS) -> DataFrame:
    """Landings whose header differs from the standard layout: missing, extra, reordered."""
    std = F.array(*[F.lit(c) for c in standard])
    names = F.filter(header_names(F.col("header_line")), lambda x: x != "")
    return (
        landings.select("delivery_id", "file_path", names.alias("names"))
        .where(F.col("names") != std)
        .select(
            "delivery_id", "file_path",
            F.filter(std, lambda x: ~F.array_contains(F.col("names"), x)).alias("missing"),
            F.filter("names", lambda x: ~F.array_contains(std, x)).alias("extra"),
            (
                F.filter("names", lambda x: F.array_contains(std, x))
                != F.filter(std, lambda x: F.array_contains(F.col("names"), x))
            ).alias("reordered"),
        )
    )


def landing_order(landings: DataFrame) -> DataFrame:
    """Landings numbered per path from 1 (earliest), with the path's landing count."""
    w = Window.partitionBy("file_path").orderBy("delivered_at", "delivery_id")
    return landings.select(
        "delivery_id", "file_path", "delivered_at",
        F.row_number().over(w).cast("int").alias("landing_no"),
        F.count(F.lit(1)).over(Window.partitionBy("file_path")).alias("landings"),
    )
