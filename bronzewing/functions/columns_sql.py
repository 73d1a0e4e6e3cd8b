"""Reference SQL (DuckDB) for the single derived-column jobs over typed lines."""

from __future__ import annotations

from bronzewing.functions.layout import EXTRACT_COLUMNS
from bronzewing.plans.bronze_sql import HOLIDAYS_VALUES, SCOPE_LIST
from bronzewing.sources.landings_sql import TYPED_COLUMNS_SQL

_TYPED = f"""
WITH holidays(d) AS (VALUES {HOLIDAYS_VALUES}),
t AS (
  SELECT file_path, delivery_id,
  {TYPED_COLUMNS_SQL}
  FROM ontime_rows
),
d AS (
  SELECT *, CASE WHEN YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY_OF_MONTH IS NOT NULL
                 THEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY_OF_MONTH) AS DATE) END AS _date
  FROM t
)
SELECT file_path, delivery_id, {", ".join(EXTRACT_COLUMNS)}, """

DATE_FROM_PARTS_SQL = _TYPED + "_date AS FlightDate FROM d"
YEAR_MONTH_KEY_SQL = _TYPED + """CASE WHEN YEAR IS NULL AND MONTH IS NULL THEN NULL
  ELSE concat_ws('-', CAST(YEAR AS VARCHAR),
                 CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END)
  END AS year_month FROM d"""
DIRECTIONAL_TIME_SQL = _TYPED + f"CASE WHEN ORIGIN IN {SCOPE_LIST} THEN CRS_DEP_TIME ELSE CRS_ARR_TIME END AS sort_time FROM d"
DELAY_LABEL_SQL = _TYPED + "CASE WHEN ARR_DELAY_NEW >= 15 THEN 1 ELSE 0 END AS is_delayed_15 FROM d"
DAY_OF_WEEK_SQL = _TYPED + "CAST(dayofweek(_date) + 1 AS INTEGER) AS DayOfWeek FROM d"
WEEKEND_FLAG_SQL = _TYPED + "CASE WHEN dayofweek(_date) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend FROM d"
HOLIDAY_FLAG_SQL = _TYPED + "CASE WHEN _date IN (SELECT d FROM holidays) THEN 1 ELSE 0 END AS IsPublicHoliday FROM d"
SOURCE_LINEAGE_SQL = _TYPED + "regexp_extract(file_path, '[^/]*$') AS source_file FROM d"

_AS_OF = "(SELECT max(delivered_at) AT TIME ZONE 'UTC' FROM extract_files)"

PROCESSING_STAMP_SQL = _TYPED + f"{_AS_OF} AS processing_timestamp FROM d"

DERIVE_FEATURES_SQL = _TYPED + f"""_date AS FlightDate,
  CASE WHEN YEAR IS NULL AND MONTH IS NULL THEN NULL
       ELSE concat_ws('-', CAST(YEAR AS VARCHAR),
                      CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END)
  END AS year_month,
  CASE WHEN ORIGIN IN {SCOPE_LIST} THEN CRS_DEP_TIME ELSE CRS_ARR_TIME END AS sort_time,
  CASE WHEN ARR_DELAY_NEW >= 15 THEN 1 ELSE 0 END AS is_delayed_15,
  CAST(dayofweek(_date) + 1 AS INTEGER) AS DayOfWeek,
  CASE WHEN dayofweek(_date) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend,
  CASE WHEN _date IN (SELECT d FROM holidays) THEN 1 ELSE 0 END AS IsPublicHoliday,
  {_AS_OF} AS processing_timestamp
FROM d"""
