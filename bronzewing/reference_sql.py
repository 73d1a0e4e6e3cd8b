"""Reference SQL of the jobs, keyed by job name (DuckDB dialect).

Each statement reads the views ``ontime_rows``, ``extract_files`` and
``airports`` and states what the job of the same name returns (jobs stamp
built rows with the newest landing time of the log). Jobs whose output
carries a wall-clock time, a model score or a sketch estimate have no entry;
their tests check laws and bounds instead.
"""

from __future__ import annotations

from bronzewing.functions import calendar_sql as cs
from bronzewing.functions import columns_sql as co
from bronzewing.operators import delay_analytics_sql as da
from bronzewing.operators import profiling_sql as pf
from bronzewing.plans import bronze_sql as bz
from bronzewing.plans import maintenance_sql as mt
from bronzewing.sources import landings_sql as ld


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over views ontime_rows, extract_files and airports."""
    return {
        "latest_file_state": ld.LATEST_FILE_STATE_SQL,
        "delivery_check": ld.DELIVERY_CHECK_SQL,
        "out_of_range_files": ld.OUT_OF_RANGE_FILES_SQL,
        "schema_contract": ld.SCHEMA_CONTRACT_SQL,
        "file_header_drift": ld.FILE_HEADER_DRIFT_SQL,
        "file_retention": ld.FILE_RETENTION_SQL,
        "input_profile": ld.INPUT_PROFILE_SQL,
        "csv_scan": ld.CSV_SCAN_SQL,
        "scope_filter": ld.SCOPE_FILTER_SQL,
        "monthly_ingest": ld.MONTHLY_INGEST_SQL,
        "union_months": ld.UNION_MONTHS_SQL,
        "delivery_revisions": ld.DELIVERY_REVISIONS_SQL,
        "bronze_audit": bz.BRONZE_AUDIT_SQL,
        "build_then_audit": bz.BRONZE_AUDIT_SQL,
        "row_count_check": bz.ROW_COUNT_CHECK_SQL,
        "date_range_check": bz.DATE_RANGE_CHECK_SQL,
        "month_coverage_check": bz.MONTH_COVERAGE_CHECK_SQL,
        "month_histogram": bz.MONTH_HISTOGRAM_SQL,
        "scope_coverage_check": bz.SCOPE_COVERAGE_CHECK_SQL,
        "label_distribution": bz.LABEL_DISTRIBUTION_SQL,
        "cancellation_rate": bz.CANCELLATION_RATE_SQL,
        "holiday_volume": bz.HOLIDAY_VOLUME_SQL,
        "top_origins": bz.TOP_ORIGINS_SQL,
        "holiday_dates_present": bz.HOLIDAY_DATES_PRESENT_SQL,
        "monthly_scope_delay_rate": da.MONTHLY_SCOPE_DELAY_RATE_SQL,
        "airport_direction_month_delay": da.AIRPORT_DIRECTION_MONTH_DELAY_SQL,
        "carrier_delay_scorecard": da.CARRIER_DELAY_SCORECARD_SQL,
        "weekday_delay_profile": da.WEEKDAY_DELAY_PROFILE_SQL,
        "holiday_weekend_delay": da.HOLIDAY_WEEKEND_DELAY_SQL,
        "departure_hour_delay": da.DEPARTURE_HOUR_DELAY_SQL,
        "delay_cause_breakdown": da.DELAY_CAUSE_BREAKDOWN_SQL,
        "route_volume_top": da.ROUTE_VOLUME_TOP_SQL,
        "daily_airport_volume": da.DAILY_AIRPORT_VOLUME_SQL,
        "cancellation_code_mix": da.CANCELLATION_CODE_MIX_SQL,
        "rolling_7day_delay_rate": da.ROLLING_7DAY_DELAY_RATE_SQL,
        "month_over_month_change": da.MONTH_OVER_MONTH_CHANGE_SQL,
        "carrier_month_rank": da.CARRIER_MONTH_RANK_SQL,
        "first_last_departures": da.FIRST_LAST_DEPARTURES_SQL,
        "intra_scope_flights": da.INTRA_SCOPE_FLIGHTS_SQL,
        "carrier_airport_share": da.CARRIER_AIRPORT_SHARE_SQL,
        "on_time_rollup": da.ON_TIME_ROLLUP_SQL,
        "diverted_flights_report": da.DIVERTED_FLIGHTS_REPORT_SQL,
        "block_time_overrun": da.BLOCK_TIME_OVERRUN_SQL,
        "delay_distribution_buckets": da.DELAY_DISTRIBUTION_BUCKETS_SQL,
        "market_rollup": da.MARKET_ROLLUP_SQL,
        "tail_utilization": da.TAIL_UTILIZATION_SQL,
        "overnight_arrivals": da.OVERNIGHT_ARRIVALS_SQL,
        "distance_band_delay": da.DISTANCE_BAND_DELAY_SQL,
        "weekly_delay_trend": da.WEEKLY_DELAY_TREND_SQL,
        "holiday_window_delay": da.HOLIDAY_WINDOW_DELAY_SQL,
        "approx_distinct_tails": da.APPROX_DISTINCT_TAILS_SQL,
        "approx_top_routes": da.APPROX_TOP_ROUTES_SQL,
        "stream_monthly_delay_rate": da.MONTHLY_SCOPE_DELAY_RATE_SQL,
        "duplicate_line_report": pf.DUPLICATE_LINE_REPORT_SQL,
        "late_reported_rows": pf.LATE_REPORTED_ROWS_SQL,
        "code_case_anomalies": pf.CODE_CASE_ANOMALIES_SQL,
        "bad_date_rows": pf.BAD_DATE_ROWS_SQL,
        "null_profile": pf.NULL_PROFILE_SQL,
        "indicator_consistency_check": pf.INDICATOR_CONSISTENCY_CHECK_SQL,
        "unparsable_values": pf.UNPARSABLE_VALUES_SQL,
        "calendar_field_mismatch": pf.CALENDAR_FIELD_MISMATCH_SQL,
        "airport_reference_check": pf.AIRPORT_REFERENCE_CHECK_SQL,
        "revised_flight_upsert": mt.REVISED_FLIGHT_UPSERT_SQL,
        "invalid_row_quarantine": mt.INVALID_ROW_QUARANTINE_SQL,
        "write_roundtrip_check": mt.WRITE_ROUNDTRIP_CHECK_SQL,
        "date_from_parts": co.DATE_FROM_PARTS_SQL,
        "year_month_key": co.YEAR_MONTH_KEY_SQL,
        "directional_time": co.DIRECTIONAL_TIME_SQL,
        "delay_label": co.DELAY_LABEL_SQL,
        "day_of_week": co.DAY_OF_WEEK_SQL,
        "weekend_flag": co.WEEKEND_FLAG_SQL,
        "holiday_flag": co.HOLIDAY_FLAG_SQL,
        "source_lineage": co.SOURCE_LINEAGE_SQL,
        "holiday_calendar": cs.HOLIDAY_CALENDAR_SQL,
        "holiday_package_parity": cs.HOLIDAY_PACKAGE_PARITY_SQL,
        "month_manifest": cs.MONTH_MANIFEST_SQL,
        "stream_file_retention": cs.STREAM_FILE_RETENTION_SQL,
        "bronze_build": bz.BRONZE_BUILD_SQL,
        "partitioned_scan": bz.BRONZE_BUILD_SQL,
        "chronological_sort": bz.BRONZE_BUILD_SQL,
        "bronze_month_slice": bz.BRONZE_MONTH_SLICE_SQL,
        "derive_features": co.DERIVE_FEATURES_SQL,
        "processing_stamp": co.PROCESSING_STAMP_SQL,
        "bronze_month_refresh": mt.BRONZE_MONTH_REFRESH_SQL,
    }
