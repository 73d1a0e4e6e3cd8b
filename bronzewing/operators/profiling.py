"""Data-quality profiles of extract lines, before the scope filter.

Each profile aggregates the lines once (map-side combining, so a hot value
costs no more than any other) and only expands or joins the small result.
Column-wise checks over the 31 fields are computed side by side in one
aggregation and turned into rows afterwards, never by scanning once per
column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzewing.functions.calendar import date_from_parts
from bronzewing.functions.flight import base_name, is_one, touches_scope
from bronzewing.functions.layout import (
    CAUSE_COLUMNS,
    DEFAULT_SCOPE,
    EXTRACT_COLUMNS,
    FILE_PREFIX,
    FILE_SUFFIX,
    NUMERIC_COLUMNS,
)
from bronzewing.functions.parsing import parse_int, strip_space, typed, unparsed

IDENTITY_FIELDS = ("FL_DATE", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME")

# Columns a loadable line must carry.
QUARANTINE_REQUIRED = ("YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME")

_CODE = r"^[A-Z]{3}$"


def _typed_date() -> Column:
    return date_from_parts(typed("YEAR"), typed("MONTH"), typed("DAY_OF_MONTH"))


def publisher_date(fl_date: Column) -> Column:
    """FL_DATE text ('M/D/YYYY 12:00:00 AM') read as a date; NULL when unreadable."""
    whole = F.rlike(fl_date, F.lit(r"^\S+( \d{1,2}:\d{2}(:\d{2})?( [AaPp][Mm])?)?$"))
    return F.when(whole, F.try_to_date(F.substring_index(fl_date, " ", 1), "M/d/yyyy"))


def line_fingerprint(columns=EXTRACT_COLUMNS) -> list[Column]:
    """128 bits that tell lines apart, so that repeated ones are found without shuffling every field."""
    fields = [*[F.col(c) for c in columns], F.array(*[F.col(c).isNull() for c in columns])]
    return [F.xxhash64(*fields).alias("_h1"), F.xxhash64(F.lit("again"), *fields).alias("_h2")]


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Lines occurring more than once (all 31 fields equal), with copies and files holding them.

    Lines are grouped by their fingerprint and the fields reported, so neither the other fields
    nor a second reading of the lines is needed, however many lines are repeated.
    """
    line = ["_h1", "_h2", *IDENTITY_FIELDS]
    marked = lines.select("file_path", *line_fingerprint(), *IDENTITY_FIELDS)
    per_file = marked.groupBy(*line, "file_path").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy(*line)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
        .select(*IDENTITY_FIELDS, F.col("copies").cast("bigint"), F.col("files").cast("bigint"))
    )


def file_month(source_file: Column, prefix: str = FILE_PREFIX, suffix: str = FILE_SUFFIX) -> Column:
    """'YYYY-MM' named by a file name PREFIX + MM_YY + SUFFIX; NULL for other names."""
    pat = "^" + re.escape(prefix) + r"([0-9]{2})_([0-9]{2})" + re.escape(suffix) + "$"
    mm, yy = F.regexp_extract(source_file, pat, 1), F.regexp_extract(source_file, pat, 2)
    return F.when(mm != "", F.concat(F.lit("20"), yy, F.lit("-"), mm))


def late_reported_rows(lines: DataFrame) -> DataFrame:
    """Lines whose flight month differs from the month their file is named for."""
    y, m = typed("YEAR"), typed("MONTH")
    flight_month = F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))
    src = base_name(F.col("file_path"))
    return (
        lines.select(src.alias("source_file"), flight_month.alias("flight_year_month"),
                     file_month(src).alias("file_month"))
        .where(~F.col("flight_year_month").eqNullSafe(F.col("file_month")))
        .groupBy("source_file", "flight_year_month").agg(F.count(F.lit(1)).alias("rows"))
    )


def code_case_anomalies(lines: DataFrame, scope=DEFAULT_SCOPE) -> DataFrame:
    """Airport code texts that differ from their trimmed upper-case form, and scope flights they hide."""
    kept = F.coalesce(touches_scope(F.col("ORIGIN"), F.col("DEST"), scope), F.lit(False))
    sides = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in ("ORIGIN", "DEST")
    ])
    norm = F.upper(strip_space(F.col("s.raw_value")))
    return (
        lines.select(kept.alias("kept"), F.explode(sides).alias("s"))
        .where(F.col("s.raw_value").isNotNull() & (F.col("s.raw_value") != norm))
        .groupBy(F.col("s.column_name").alias("column_name"), F.col("s.raw_value").alias("raw_value"))
        .agg(
            F.first(norm).alias("normalized"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(norm.isin(list(scope)) & ~F.col("kept")).alias("scope_hidden"),
        )
    )


def bad_date_rows(lines: DataFrame) -> DataFrame:
    """Lines whose parsed year, month and day form no calendar date, with the publisher's date."""
    y, m, d = typed("YEAR"), typed("MONTH"), typed("DAY_OF_MONTH")
    return lines.where(
        y.isNotNull() & m.isNotNull() & d.isNotNull() & _typed_date().isNull()
    ).select("file_path", y, m, d, "FL_DATE", publisher_date(F.col("FL_DATE")).alias("fl_date_parsed"))


def null_profile(lines: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Per file and column: lines, NULL-or-empty fields, and fields that fail to parse."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(f"z_{c}"))
        aggs.append(F.count_if(unparsed(c)).alias(f"u_{c}"))
    per_file = lines.groupBy(base_name(F.col("file_path")).alias("source_file")).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"z_{c}").alias("nulls"), F.col(f"u_{c}").alias("unparsed"))
        for c in columns
    ])
    return per_file.select("source_file", "rows", F.inline(rows)).select(
        "source_file", "column_name", "rows", "nulls", "unparsed"
    )


def indicator_consistency_check(lines: DataFrame) -> DataFrame:
    """Per outcome rule: lines it applies to and lines breaking it; all six rules always listed."""
    t = {c: typed(c) for c in ("ARR_TIME", "ARR_DELAY_NEW", "CANCELLED", "DIVERTED", *CAUSE_COLUMNS)}
    cancelled = is_one(t["CANCELLED"])
    code = F.col("CANCELLATION_CODE").isNotNull()
    arr_delay = t["ARR_DELAY_NEW"]
    cause_sum = sum((F.coalesce(t[c], F.lit(0.0)) for c in CAUSE_COLUMNS), F.lit(0.0))
    any_cause = F.lit(False)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | t[c].isNotNull()
    late = F.coalesce(arr_delay >= 15, F.lit(False))
    rules = [
        ("cancelled_has_arrival", cancelled, t["ARR_TIME"].isNotNull() | arr_delay.isNotNull()),
        ("code_without_cancel", code, ~cancelled),
        ("cancel_without_code", cancelled, ~code),
        ("both_cancelled_and_diverted", cancelled, is_one(t["DIVERTED"])),
        ("causes_sum", late, F.abs(cause_sum - arr_delay) > 0.005),
        ("causes_when_on_time", any_cause, F.coalesce(arr_delay < 15, F.lit(False))),
    ]
    aggs = []
    for i, (_, applies, broken) in enumerate(rules):
        aggs.append(F.count_if(applies).alias(f"a{i}"))
        aggs.append(F.count_if(applies & F.coalesce(broken, F.lit(False))).alias(f"v{i}"))
    s = lines.agg(*aggs)
    return s.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"a{i}").alias("rows"), F.col(f"v{i}").alias("violations"))
        for i, (name, _, _) in enumerate(rules)
    ])))


def unparsable_values(lines: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Distinct non-NULL texts in numeric columns that do not parse, with occurrences and files."""
    bad = F.array_compact(F.array(*[
        F.when(unparsed(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in columns
    ]))
    per_file = (
        lines.select("file_path", F.explode(bad).alias("b"))
        .groupBy(F.col("b.column_name").alias("column_name"), F.col("b.raw_value").alias("raw_value"), "file_path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_file.groupBy("column_name", "raw_value").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def calendar_field_mismatch(lines: DataFrame) -> DataFrame:
    """Lines whose weekday or date text disagrees with the date built from the parts."""
    d = _typed_date()
    iso_weekday = (F.dayofweek(d) + 5) % 7 + 1
    weekday_bad = d.isNotNull() & (typed("DAY_OF_WEEK") != iso_weekday)
    fl_bad = ~publisher_date(F.col("FL_DATE")).eqNullSafe(d)
    s = lines.agg(
        F.count_if(weekday_bad).alias("weekday"),
        F.count_if(fl_bad).alias("fl_date"),
    )
    return s.select(F.inline(F.array(
        F.struct(F.lit("weekday").alias("kind"), F.col("weekday").alias("lines")),
        F.struct(F.lit("fl_date").alias("kind"), F.col("fl_date").alias("lines")),
    )))


def airport_reference_check(lines: DataFrame, airports: DataFrame) -> DataFrame:
    """(side, code, id) pairs that disagree with the airport list: unknown code, unknown id or mismatch.

    Lines are first counted per pair; the airport list has a fixed size and
    is broadcast into the join with that small result.
    """
    sides = F.array(
        F.struct(F.lit("ORIGIN").alias("side"), F.col("ORIGIN").alias("code"),
                 F.col("ORIGIN_AIRPORT_ID").alias("airport_id_text")),
        F.struct(F.lit("DEST").alias("side"), F.col("DEST").alias("code"),
                 F.col("DEST_AIRPORT_ID").alias("airport_id_text")),
    )
    pairs = (
        lines.select(F.explode(sides).alias("s")).select("s.*")
        .groupBy("side", "code", "airport_id_text").agg(F.count(F.lit(1)).alias("rows"))
    )
    by_code = F.broadcast(airports.select(F.col("airport_code").alias("code"), F.col("airport_id").alias("code_id")))
    by_id = F.broadcast(airports.select(F.col("airport_id").alias("known_id")))
    checked = (
        pairs.join(by_code, "code", "left")
        .join(by_id, parse_int(F.col("airport_id_text")).cast("bigint") == F.col("known_id"), "left")
    )
    problem = (
        F.when(F.col("code_id").isNull(), "unknown_code")
        .when(F.col("known_id").isNull(), "unknown_id")
        .when(F.col("code_id") != F.col("known_id"), "mismatch")
    )
    return (
        checked.select("side", "code", "airport_id_text", problem.alias("problem"), "rows")
        .where(F.col("problem").isNotNull())
    )


def quarantine_reasons(required=QUARANTINE_REQUIRED, numeric=NUMERIC_COLUMNS) -> Column:
    """Sorted array of every validation failure of a text line (empty when loadable)."""
    reasons = [F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(f"null:{c}")) for c in required]
    reasons += [F.when(unparsed(c), F.lit(f"unparsed:{c}")) for c in numeric]
    parts = [typed(c) for c in ("YEAR", "MONTH", "DAY_OF_MONTH")]
    all_parse = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    reasons.append(F.when(all_parse & _typed_date().isNull(), F.lit("bad_date")))
    reasons += [
        F.when(F.col(c).isNotNull() & ~F.col(c).rlike(_CODE), F.lit(f"bad_code:{c}")) for c in ("ORIGIN", "DEST")
    ]
    return F.array_sort(F.array_compact(F.array(*reasons)))
