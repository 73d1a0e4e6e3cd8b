"""The build's derived columns, scope filter and order on hand-written edge rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from bronzewing.functions.layout import EXTRACT_COLUMNS
from bronzewing.operators.features import derive_features, scope_filter
from bronzewing.operators.profiling import duplicate_line_report
from bronzewing.plans.bronze import bronze_build, chronological_sort
from bronzewing.plans.maintenance import stored_order_ok
from bronzewing.sources.extract import csv_scan

import edge_rows as er

RUN_TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def test_scope_filter_drops_out_of_scope_null_and_lower_case(spark):
    typed = csv_scan(er.lines_frame(spark, er.text_rows()))
    kept = sorted(r.OP_CARRIER_FL_NUM for r in scope_filter(typed).collect())
    assert kept == sorted(er.EXPECTED)


def test_scope_filter_is_idempotent(spark):
    typed = csv_scan(er.lines_frame(spark, er.text_rows()))
    once = scope_filter(typed)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, scope_filter(once).collect()))


def test_derived_columns(spark):
    typed = scope_filter(csv_scan(er.lines_frame(spark, er.text_rows())))
    out = derive_features(typed, run_ts=RUN_TS).collect()
    got = {
        r.OP_CARRIER_FL_NUM: (r.FlightDate, r.year_month, r.sort_time, r.is_delayed_15, r.DayOfWeek, r.IsWeekend,
                              r.IsPublicHoliday)
        for r in out
    }
    assert got == er.EXPECTED
    assert {r.processing_timestamp for r in out} == {RUN_TS}


def test_derive_features_keeps_row_count(spark, small):
    lines = spark.read.parquet(f"{small}/ontime_rows.parquet")
    assert derive_features(csv_scan(lines), run_ts=RUN_TS).count() == lines.count()


def test_build_writes_every_row_in_time_order(spark, scratch):
    path = "ontime/shard=000/T_ONTIME_REPORTING-01_23.csv"
    lines = er.lines_frame(spark, er.text_rows(path, 7))
    landings = er.landings_frame(spark, [(7, path, dt.datetime(2023, 2, 1), er.STANDARD_HEADER)])
    out = bronze_build(lines, landings, f"{scratch}/bronze", run_ts=RUN_TS)
    assert sorted(r.OP_CARRIER_FL_NUM for r in out.collect()) == sorted(er.EXPECTED)
    order = [r.OP_CARRIER_FL_NUM for r in chronological_sort(out).collect()]
    assert order == er.CHRONOLOGICAL
    assert all(r.in_order for r in stored_order_ok(spark, f"{scratch}/bronze").collect())
    assert {r.source_file for r in out.collect()} == {"T_ONTIME_REPORTING-01_23.csv"}


def test_build_needs_an_expected_file(spark, scratch):
    path = "ontime/shard=000/T_ONTIME_REPORTING-1_23.csv"
    lines = er.lines_frame(spark, er.text_rows(path, 7))
    landings = er.landings_frame(spark, [(7, path, dt.datetime(2023, 2, 1), er.STANDARD_HEADER)])
    try:
        bronze_build(lines, landings, f"{scratch}/bronze", run_ts=RUN_TS)
    except ValueError as err:
        assert "no expected monthly file" in str(err)
    else:
        raise AssertionError("a build without expected files must fail")


def test_reversed_range_fails(spark, scratch):
    lines = er.lines_frame(spark, er.text_rows())
    landings = er.landings_frame(spark, [(1, "a/T_ONTIME_REPORTING-01_23.csv", dt.datetime(2023, 2, 1), "")])
    try:
        bronze_build(lines, landings, f"{scratch}/b", first_month="2024-12", last_month="2023-01")
    except ValueError as err:
        assert "reversed" in str(err)
    else:
        raise AssertionError("a reversed month range must fail")


def test_header_only_file_gives_zero_rows_and_null_percent(spark):
    from bronzewing.plans.bronze import file_retention

    path, empty = "s/T_ONTIME_REPORTING-01_23.csv", "s/T_ONTIME_REPORTING-02_23.csv"
    lines = er.lines_frame(spark, er.text_rows(path, 1))
    landings = er.landings_frame(spark, [(1, path, dt.datetime(2023, 2, 1), er.STANDARD_HEADER),
                                         (2, empty, dt.datetime(2023, 3, 1), er.STANDARD_HEADER)])
    got = {r.source_file: (r.rows_read, r.pct_kept) for r in file_retention(lines, landings).collect()}
    assert got["T_ONTIME_REPORTING-02_23.csv"] == (0, None)
    assert got["T_ONTIME_REPORTING-01_23.csv"][0] == 14


def test_typed_columns_by_name(spark):
    rows = er.text_rows()
    typed = csv_scan(er.lines_frame(spark, rows))
    r = typed.where(F.col("OP_CARRIER_FL_NUM") == 5).first()
    assert (r.CRS_DEP_TIME, r.ARR_DELAY_NEW, r.CANCELLED) == (5, None, 1.0)


def test_repeated_lines_are_found_in_one_reading(spark):
    a, b = er.text_rows(), er.text_rows("ontime/shard=001/T_ONTIME_REPORTING-01_23.csv", 2)
    # made up for the test: one text stands as either city
    city = 2 + EXTRACT_COLUMNS.index("ORIGIN_CITY_NAME")
    moved = [(*b[1][:city], "x", *b[1][city + 1:]), (*b[1][:city + 3], "x", *b[1][city + 4:])]
    report = duplicate_line_report(er.lines_frame(spark, [a[0], a[0], b[0], a[2], b[2], a[3], *moved]))
    assert report._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    assert {(r.OP_CARRIER_FL_NUM, r.copies, r.files) for r in report.collect()} == {("1", 3, 2), ("3", 2, 2)}


def test_code_that_types_all_columns_can_be_compiled(spark, capsys):
    """The JVM leaves methods of more than 8,000 bytes uncompiled."""
    csv_scan(er.lines_frame(spark, er.text_rows())).explain("codegen")
    told = capsys.readouterr().out
    assert "WholeStageCodegen subtrees" in told
    assert all(int(size) <= 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", told))
