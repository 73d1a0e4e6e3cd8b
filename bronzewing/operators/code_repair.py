"""Repairs airport codes, so that flights which exact matching loses reach the bronze table.

A code is repaired from its own letters, then from the airport number, then from the city
text, which may have one typo. Only distinct combinations of code, number and city that no
airport matches are looked up; the lines then fetch the result. Cities one edit apart
share a text once one letter, or none, is left out of each, so they meet in an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzewing.functions.flight import in_scope
from bronzewing.functions.layout import BRONZE_COLUMNS, DEFAULT_SCOPE, EXTRACT_COLUMNS
from bronzewing.functions.parsing import strip_space, typed
from bronzewing.operators.features import derive_features, scope_filter
from bronzewing.sources.extract import csv_scan

FACTS = ("code", "number", "city")


def city_key(city: Column) -> Column:
    """A city text without case, with single spaces between words and none at its ends."""
    return F.lower(strip_space(F.regexp_replace(city, r"(?U)\s+", " ")))


def less_one_letter(text: Column) -> Column:
    """The distinct texts left when one letter, or none, is taken out."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    cut = F.transform(places, lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), cut))


def _by_city(unknown: DataFrame, airports: DataFrame) -> DataFrame:
    """city and the code of the only airport whose city is at most one edit away."""
    asked = unknown.where(F.col("city").isNotNull()).select("city").distinct().withColumn("_asked", city_key(F.col("city")))
    named = airports.select("airport_code", city_key(F.col("city_name")).alias("_named"))
    met = asked.withColumn("_less", F.explode(less_one_letter(F.col("_asked")))).join(
        named.withColumn("_less", F.explode(less_one_letter(F.col("_named")))), "_less"
    )
    near = met.where(F.levenshtein("_asked", "_named") <= 1)
    return near.groupBy("city").agg(F.count_distinct("airport_code").alias("n"), F.min("airport_code").alias("by_city")).where("n = 1").drop("n")


def repaired_codes(lines: DataFrame, airports: DataFrame) -> DataFrame:
    """(code, number, city, repaired) for each combination in the lines whose code no airport has and which can be repaired."""
    ends = F.explode(F.array(*[
        F.struct(F.col(end).alias("code"), F.col(f"{end}_AIRPORT_ID").alias("number"), F.col(f"{end}_CITY_NAME").alias("city"))
        for end in ("ORIGIN", "DEST")
    ]))
    exact = airports.select(F.col("airport_code").alias("code"))
    unknown = lines.select(ends.alias("e")).select("e.*").distinct().join(exact, "code", "left_anti")
    letters = airports.select(F.upper("airport_code").alias("_letters"), F.col("airport_code").alias("by_letters"))
    numbers = airports.select(F.col("airport_id").cast("int").alias("_number"), F.col("airport_code").alias("by_number"))
    found = (
        unknown.withColumns({"_letters": F.upper(strip_space(F.col("code"))), "_number": typed("ORIGIN_AIRPORT_ID", F.col("number"))})
        .join(letters, "_letters", "left").join(numbers, "_number", "left").join(_by_city(unknown, airports), "city", "left")
    )
    return found.select(*FACTS, F.coalesce("by_letters", "by_number", "by_city").alias("repaired")).where(F.col("repaired").isNotNull())


def code_repair(lines: DataFrame, airports: DataFrame, scope=DEFAULT_SCOPE, threshold: float = 15, run_ts=None) -> DataFrame:
    """Lines with a repaired airport code that touch the scope, as bronze rows, with raw_origin, raw_dest and in_bronze.

    Input: text lines with file_path, before any scope filter. in_bronze says that a build keeps
    the line without repair, so its airports may be mislabelled there rather than lost.
    """
    out = lines.select("file_path", *EXTRACT_COLUMNS)
    codes = repaired_codes(lines, airports)
    for end in ("ORIGIN", "DEST"):
        side = codes.select(*[F.col(c).alias(f"_{c}") for c in FACTS], F.col("repaired").alias(f"_new_{end}"))
        same = (F.col(end).eqNullSafe(F.col("_code")) & F.col(f"{end}_AIRPORT_ID").eqNullSafe(F.col("_number"))
                & F.col(f"{end}_CITY_NAME").eqNullSafe(F.col("_city")))
        out = out.join(side, same, "left").drop(*[f"_{c}" for c in FACTS])
    changed = out.where(F.col("_new_ORIGIN").isNotNull() | F.col("_new_DEST").isNotNull())
    kept = F.coalesce(in_scope(F.col("ORIGIN"), scope), F.lit(False)) | F.coalesce(in_scope(F.col("DEST"), scope), F.lit(False))
    repaired = changed.withColumns({
        "raw_origin": F.col("ORIGIN"), "raw_dest": F.col("DEST"), "in_bronze": kept,
        "ORIGIN": F.coalesce("_new_ORIGIN", "ORIGIN"), "DEST": F.coalesce("_new_DEST", "DEST"),
    })
    extra = ("raw_origin", "raw_dest", "in_bronze")
    rows = scope_filter(csv_scan(repaired, keep=("file_path", *extra)), scope)
    return derive_features(rows, scope, threshold, run_ts, with_source_file=True).select(*BRONZE_COLUMNS, *extra)
