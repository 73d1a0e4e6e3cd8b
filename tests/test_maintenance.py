"""Incremental refresh, flight-keyed merge and quarantine laws."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from pyspark.sql import functions as F

from bronzewing.functions.layout import BRONZE_COLUMNS
from bronzewing.plans import bronze as bz
from bronzewing.plans import maintenance as mt
from bronzewing.sources.extract import current_lines

RUN_TS = dt.datetime(2025, 1, 1)
SINCE = "2024-06-01 00:00:00"


def _tables(spark, folder):
    return spark.read.parquet(f"{folder}/ontime_rows.parquet"), spark.read.parquet(f"{folder}/extract_files.parquet")


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_refresh_equals_full_build_and_leaves_other_months_untouched(spark, small, scratch):
    lines, landings = _tables(spark, small)
    path = f"{scratch}/bronze"
    earlier = landings.where(F.col("delivered_at") <= F.lit(SINCE).cast("timestamp"))
    bz.write_bronze(bz.bronze_rows(lines, earlier, run_ts=RUN_TS), path)
    before = _files(path)
    months = {r.year_month for r in mt.affected_months(lines, landings, SINCE).collect()}
    refreshed = mt.bronze_month_refresh(lines, landings, path, SINCE, run_ts=RUN_TS)
    full = bz.bronze_rows(lines, landings, run_ts=RUN_TS)
    cols = [c for c in BRONZE_COLUMNS]
    assert refreshed.select(cols).exceptAll(full.select(cols)).count() == 0
    assert full.select(cols).exceptAll(refreshed.select(cols)).count() == 0
    after = _files(path)
    untouched = {p: t for p, t in before.items() if not any(f"year_month={m}/" in p for m in months)}
    assert untouched and all(after.get(p) == t for p, t in untouched.items())
    again = mt.bronze_month_refresh(lines, landings, path, SINCE, run_ts=RUN_TS)
    assert again.count() == full.count()


def test_upsert_is_order_independent_and_idempotent(spark, small):
    lines, landings = _tables(spark, small)
    batch = mt.revised_flight_upsert(lines, landings)
    candidates = mt.flight_candidates(lines, landings)
    ids = [r.delivery_id for r in landings.select("delivery_id").collect()]
    random.Random(7).shuffle(ids)
    table = None
    for i in range(0, len(ids), 8):
        part = candidates.where(F.col("delivery_id").isin(ids[i:i + 8]))
        table = part if table is None else mt.merge_flights(table, part)
        table = mt.merge_flights(table)
        table = table.cache()
    table = mt.merge_flights(table, candidates.where(F.col("delivery_id").isin(ids[:8])))
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0
    keys = batch.groupBy(*mt.FLIGHT_KEY).count()
    assert keys.where("count > 1").count() == 0


def test_quarantine_and_loadable_lines_make_up_the_input(spark, odd, scratch):
    lines, landings = _tables(spark, odd)
    bad = mt.invalid_row_quarantine(lines, landings, f"{scratch}/validated")
    good = mt.loadable_lines(spark, f"{scratch}/validated")
    assert bad.count() + good.count() == current_lines(lines, landings).count()
    assert bad.where(F.size("reasons") == 0).count() == 0
    assert bad.where(F.col("reasons") != F.array_sort("reasons")).count() == 0


def test_quarantine_writes_lines_without_sorting_them(spark, odd, scratch):
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    mt.invalid_row_quarantine(*_tables(spark, odd), f"{scratch}/unsorted")
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "status#" in plan and not re.search(r"\[status#\d+ ASC", plan)
    assert spark.conf.get(writers) == before


def test_refresh_removes_a_month_that_lost_all_rows(spark, scratch):
    import edge_rows as er

    path_name = "s/T_ONTIME_REPORTING-01_23.csv"
    first = er.text_rows(path_name, 1)
    # Made-up late report: the first copy carries one December 2022 flight.
    late = list(first[0])
    late[2 + 0], late[2 + 1] = "2022", "12"
    lines = er.lines_frame(spark, first + [tuple(late)] + er.text_rows(path_name, 2)[:5])
    t0 = dt.datetime(2023, 2, 1)
    landings = er.landings_frame(spark, [(1, path_name, t0, er.STANDARD_HEADER),
                                         (2, path_name, t0 + dt.timedelta(days=30), er.STANDARD_HEADER)])
    path = f"{scratch}/bronze"
    since = "2023-02-15 00:00:00"
    earlier = landings.where(F.col("delivered_at") <= F.lit(since).cast("timestamp"))
    bz.write_bronze(bz.bronze_rows(lines, earlier, run_ts=RUN_TS), path)
    before = {r.year_month for r in bz.read_bronze(spark, path).select("year_month").distinct().collect()}
    assert "2022-12" in before
    out = mt.bronze_month_refresh(lines, landings, path, since, run_ts=RUN_TS)
    full = bz.bronze_rows(lines, landings, run_ts=RUN_TS)
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0
    assert "2022-12" not in {r.year_month for r in out.select("year_month").distinct().collect()}
    assert spark.catalog.listTables() == [] or all(not t.name.startswith("bronzewing_") for t in spark.catalog.listTables())


def test_refresh_removes_the_only_month_when_its_file_comes_back_empty(spark, scratch):
    import edge_rows as er

    name = "s/T_ONTIME_REPORTING-01_23.csv"
    lines = er.lines_frame(spark, er.text_rows(name, 1))
    landings = er.landings_frame(spark, [(1, name, dt.datetime(2023, 2, 1), er.STANDARD_HEADER),
                                         (2, name, dt.datetime(2023, 3, 1), er.STANDARD_HEADER)])
    path = f"{scratch}/bronze"
    bz.write_bronze(bz.bronze_rows(lines, landings.where("delivery_id = 1"), run_ts=RUN_TS), path)
    assert bz.read_bronze(spark, path).count() > 0
    for _ in range(2):
        assert mt.bronze_month_refresh(lines, landings, path, "2023-02-15 00:00:00", run_ts=RUN_TS).count() == 0
