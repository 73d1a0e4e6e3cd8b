"""Extract lines: one row per delivered CSV line, all fields as text.

``csv_scan`` types every field by column name, so a file whose header lists
columns in another order, or lacks one, loads the same way as a standard one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.functions.flight import base_name, touches_scope
from bronzewing.functions.layout import (
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    DOUBLE_COLUMNS,
    EXTRACT_COLUMNS,
    FILE_PREFIX,
    FILE_SUFFIX,
    INT_COLUMNS,
)
from bronzewing.functions.parsing import plain_numbers, typed
from bronzewing.operators.joins import keep_matching
from bronzewing.sources.landings import in_range_files, month_manifest


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The extract lines table (file_path, delivery_id and the 31 text fields)."""
    return spark.read.parquet(path)


def field(lines: DataFrame, name: str):
    """A text field, or a NULL text column when the table lacks it."""
    return F.col(name) if name in lines.columns else F.lit(None).cast("string")


def csv_scan(lines: DataFrame, keep=("file_path", "delivery_id")) -> DataFrame:
    """Every line typed by column name; no line dropped or added."""
    passthrough = [c for c in keep if c in lines.columns]
    ints, decimals = ([F.col(c) for c in names if c in lines.columns] for names in (INT_COLUMNS, DOUBLE_COLUMNS))
    checked = lines.withColumn("_plain", plain_numbers(ints, decimals))
    return checked.select(*passthrough, *[typed(c, field(lines, c), F.col("_plain")) for c in EXTRACT_COLUMNS])


def current_lines(
    lines: DataFrame,
    landings: DataFrame,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    prefix: str = FILE_PREFIX,
    suffix: str = FILE_SUFFIX,
    scope=None,
    require_files: bool = True,
) -> DataFrame:
    """Text lines of the current copies of in-range files, as a build reads them.

    With ``scope`` the lines are also restricted to flights whose ORIGIN or
    DEST text is a scope code; the predicate is applied to the raw column, so
    it reaches the Parquet scan. Raises ValueError when no expected file of
    the range has landed (and ``require_files`` is set).
    """
    spark = lines.sparkSession
    manifest = month_manifest(spark, first_month, last_month, prefix, suffix)
    files = in_range_files(landings, manifest).select("delivery_id")
    if require_files and files.isEmpty():
        raise ValueError(f"no expected monthly file landed for {first_month}..{last_month}")
    selected = keep_matching(lines, files, "delivery_id")
    if scope is not None:
        selected = selected.where(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope))
    return selected


def monthly_ingest(
    lines: DataFrame,
    landings: DataFrame,
    first_month: str = DEFAULT_FIRST_MONTH,
    last_month: str = DEFAULT_LAST_MONTH,
    prefix: str = FILE_PREFIX,
    suffix: str = FILE_SUFFIX,
) -> DataFrame:
    """All lines of the in-range months present, typed, with source_file; fails when none landed."""
    cur = current_lines(lines, landings, first_month, last_month, prefix, suffix)
    return csv_scan(cur, keep=("file_path",)).select(
        *EXTRACT_COLUMNS, base_name(F.col("file_path")).alias("source_file")
    )


def union_by_name(frames) -> DataFrame:
    """UNION ALL of frames by column name (duplicates kept); a column missing in one is NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
