"""Bronze build: round trip, overwrite, partition pruning and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bronzewing.plans import bronze as bz
from bronzewing.plans.maintenance import write_roundtrip_check

RUN_TS = dt.datetime(2025, 1, 1)


def _tables(spark, folder):
    return spark.read.parquet(f"{folder}/ontime_rows.parquet"), spark.read.parquet(f"{folder}/extract_files.parquet")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_roundtrip_keeps_every_row_and_order(spark, small, scratch):
    lines, landings = _tables(spark, small)
    path = f"{scratch}/bronze"
    bz.bronze_build(lines, landings, path, run_ts=RUN_TS)
    check = write_roundtrip_check(bz.bronze_rows(lines, landings, run_ts=RUN_TS), spark, path).collect()
    assert check and all(r.rows_match and r.in_order and r.rows_expected == r.rows_read for r in check)


def test_rebuild_with_fewer_months_removes_the_others(spark, small, scratch):
    lines, landings = _tables(spark, small)
    path = f"{scratch}/bronze"
    bz.bronze_build(lines, landings, path, run_ts=RUN_TS)
    out = bz.bronze_build(lines, landings, path, last_month="2023-06", run_ts=RUN_TS)
    files = {r.source_file for r in out.select("source_file").distinct().collect()}
    assert files == {f"T_ONTIME_REPORTING-{m:02d}_23.csv" for m in range(1, 7)}


def test_same_run_time_gives_identical_rows(spark, small, scratch):
    lines, landings = _tables(spark, small)
    a = bz.bronze_build(lines, landings, f"{scratch}/a", run_ts=RUN_TS)
    b = bz.bronze_build(lines, landings, f"{scratch}/b", run_ts=RUN_TS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refuses_to_replace_a_folder_that_is_not_a_bronze_table(spark, small, scratch):
    lines, landings = _tables(spark, small)
    other = f"{scratch}/other"
    spark.range(3).write.parquet(other)
    with pytest.raises(ValueError):
        bz.bronze_build(lines, landings, other, run_ts=RUN_TS)
    assert spark.read.parquet(other).count() == 3


def test_month_slice_reads_only_chosen_partitions(spark, small, scratch):
    lines, landings = _tables(spark, small)
    path = f"{scratch}/bronze"
    bz.bronze_build(lines, landings, path, run_ts=RUN_TS)
    months = ("2024-01", "2024-02", "2024-03")
    sliced = bz.bronze_month_slice(spark, path, months)
    assert {r.year_month for r in sliced.select("year_month").distinct().collect()} == set(months)
    plan = _physical(sliced)
    assert "PartitionFilters: [year_month#" in plan and "IN (2024-01,2024-02,2024-03)" in plan
    empty = bz.bronze_month_slice(spark, path, ("1999-01",))
    assert empty.count() == 0 and empty.schema == bz.read_bronze(spark, path).schema


def test_build_plan_pushes_scope_filter_and_runs_no_python(spark, small):
    lines, landings = _tables(spark, small)
    plan = _physical(bz.bronze_rows(lines, landings, run_ts=RUN_TS))
    assert "PushedFilters: [Or(In(ORIGIN" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Python" not in plan


def test_audit_is_one_scan_and_one_aggregation(spark, small, scratch):
    lines, landings = _tables(spark, small)
    table = bz.bronze_build(lines, landings, f"{scratch}/bronze", run_ts=RUN_TS)
    plan = _physical(bz.bronze_audit(table))
    assert plan.count("FileScan parquet") == 1
    rows = {r.check: (r.observed, r.status) for r in bz.bronze_audit(table).collect()}
    assert rows["schema"] == ("true", "PASS")
    assert rows["nyc_coverage"][1] == "PASS"
    assert int(rows["delay_0"][0]) + int(rows["delay_1"][0]) == int(rows["total_rows"][0])


def test_audit_reports_missing_columns_before_reading(spark, small, scratch):
    lines, landings = _tables(spark, small)
    table = bz.bronze_build(lines, landings, f"{scratch}/bronze", run_ts=RUN_TS)
    rows = bz.bronze_audit(table.drop("IsPublicHoliday")).collect()
    assert [(r.check, r.status) for r in rows] == [("schema", "FAIL")]


def test_label_counts_sum_to_rows_and_holiday_flag_keeps_rows(spark, medium, scratch):
    lines, landings = _tables(spark, medium)
    table = bz.bronze_build(lines, landings, f"{scratch}/bronze", run_ts=RUN_TS)
    labels = bz.label_distribution(table).collect()
    assert sum(r.rows for r in labels) == table.count()
    assert [r.is_delayed_15 for r in labels] == [0, 1]
    assert table.where(F.col("IsPublicHoliday").isNull()).count() == 0
    assert os.path.isdir(f"{scratch}/bronze")


def test_no_row_in_scope_gives_an_empty_table_that_reads_audits_and_rebuilds(spark, small, scratch):
    lines, landings = _tables(spark, small)
    path = f"{scratch}/bronze"
    empty = bz.bronze_build(lines, landings, path, scope=("XXX",), run_ts=RUN_TS)
    assert empty.count() == 0 and empty.columns == list(bz.read_bronze(spark, path).columns)
    audit = {r.check: (r.observed, r.status) for r in bz.bronze_audit(empty).collect()}
    assert audit["total_rows"] == ("0", "WARN") and audit["min_date"] == (None, "WARN")
    again = bz.bronze_build(lines, landings, path, run_ts=RUN_TS)
    assert again.count() > 0


def test_date_range_read_prunes_months_and_keeps_every_matching_row(spark, small, scratch):
    lines, landings = _tables(spark, small)
    path = f"{scratch}/bronze"
    table = bz.bronze_build(lines, landings, path, run_ts=RUN_TS, retention_path=f"{scratch}/retention")
    got = bz.read_dates(spark, path, "2023-11-20", "2024-01-10")
    want = table.where(F.col("FlightDate").between(F.lit("2023-11-20").cast("date"), F.lit("2024-01-10").cast("date")))
    assert got.count() == want.count() > 0
    plan = _physical(got)
    assert "PartitionFilters: [" in plan and "IN (2023-11,2023-12,2024-01)" in plan
    assert spark.read.parquet(f"{scratch}/retention").count() == 24
