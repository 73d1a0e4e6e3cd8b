"""Landing-log resolution on a hand-built log: ties, re-deliveries, odd names, several folders."""

from __future__ import annotations

import datetime as dt

from bronzewing.sources import landings as ld

import edge_rows as er

T = dt.datetime(2024, 1, 1)


def _log(spark):
    # Made-up landings for the test.
    return er.landings_frame(spark, [
        (10, "a/T_ONTIME_REPORTING-01_23.csv", T, er.STANDARD_HEADER),
        (11, "a/T_ONTIME_REPORTING-01_23.csv", T, er.STANDARD_HEADER),
        (12, "a/T_ONTIME_REPORTING-02_23.csv", T, er.STANDARD_HEADER),
        (13, "a/T_ONTIME_REPORTING-02_23.csv", T + dt.timedelta(days=1), er.STANDARD_HEADER),
        (14, "a/T_ONTIME_REPORTING-3_23.csv", T, er.STANDARD_HEADER),
        (15, "b/T_ONTIME_REPORTING-01_23.csv", T, er.STANDARD_HEADER + ","),
        (16, "b/T_ONTIME_REPORTING-12_22.csv", T, er.STANDARD_HEADER),
    ])


def test_current_landing_ties_go_to_the_larger_id_and_later_copies_win(spark):
    lines = er.lines_frame(spark, er.text_rows("a/T_ONTIME_REPORTING-02_23.csv", 12))
    state = {r.file_path: r for r in ld.latest_file_state(_log(spark), lines).collect()}
    assert state["a/T_ONTIME_REPORTING-01_23.csv"].delivery_id == 11
    assert state["a/T_ONTIME_REPORTING-01_23.csv"].landings == 2
    second = state["a/T_ONTIME_REPORTING-02_23.csv"]
    assert (second.delivery_id, second.row_count, second.landings) == (13, 0, 2)
    assert state["a/T_ONTIME_REPORTING-3_23.csv"].folder == "a"


def test_delivery_check_per_folder(spark):
    rows = ld.delivery_check(_log(spark)).collect()
    by = {(r.folder, r.file_name): r.status for r in rows}
    assert by[("a", "T_ONTIME_REPORTING-01_23.csv")] == "present"
    assert by[("a", "T_ONTIME_REPORTING-03_23.csv")] == "missing"
    assert by[("a", "T_ONTIME_REPORTING-3_23.csv")] == "unexpected"
    assert by[("b", "T_ONTIME_REPORTING-12_22.csv")] == "unexpected"
    assert by[("b", "T_ONTIME_REPORTING-02_23.csv")] == "missing"
    assert sum(1 for r in rows if r.status != "unexpected") == 2 * 24


def test_out_of_range_reasons_and_header_columns(spark):
    lines = er.lines_frame(spark, [])
    reasons = {r.base_name: r.reason for r in ld.out_of_range_files(_log(spark), lines).collect()}
    assert reasons == {"T_ONTIME_REPORTING-3_23.csv": "unexpected_name",
                       "T_ONTIME_REPORTING-12_22.csv": "outside_range"}
    counts = {r.file_path: r.column_count for r in ld.schema_contract(_log(spark)).collect()}
    assert counts["b/T_ONTIME_REPORTING-01_23.csv"] == 32 and counts["a/T_ONTIME_REPORTING-01_23.csv"] == 31


def test_reversed_manifest_range_fails(spark):
    try:
        ld.month_manifest(spark, "2024-12", "2023-01")
    except ValueError as err:
        assert "reversed" in str(err)
    else:
        raise AssertionError("a reversed range must fail")
