"""Physical plans of the report and profile jobs stay inside the JVM (no Python evaluation)."""

from __future__ import annotations

import pytest

from bronzewing import jobs

JVM_ONLY = [
    "monthly_scope_delay_rate", "airport_direction_month_delay", "carrier_delay_scorecard",
    "weekday_delay_profile", "holiday_weekend_delay", "departure_hour_delay", "delay_cause_breakdown",
    "route_volume_top", "daily_airport_volume", "cancellation_code_mix", "rolling_7day_delay_rate",
    "month_over_month_change", "carrier_month_rank", "holiday_window_delay", "first_last_departures",
    "intra_scope_flights", "carrier_airport_share", "on_time_rollup", "diverted_flights_report",
    "block_time_overrun", "delay_distribution_buckets", "market_rollup", "tail_utilization",
    "overnight_arrivals", "distance_band_delay", "weekly_delay_trend", "duplicate_line_report",
    "late_reported_rows", "code_case_anomalies", "bad_date_rows", "null_profile",
    "indicator_consistency_check", "unparsable_values", "calendar_field_mismatch",
    "airport_reference_check", "tail_turnaround_times", "delay_propagation_legs", "approx_delay_percentiles",
    "approx_distinct_tails", "approx_top_routes", "csv_scan", "derive_features", "monthly_ingest",
    "latest_file_state", "delivery_check", "file_retention", "input_profile", "delivery_revisions",
    "revised_flight_upsert", "bronze_audit",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan, name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
