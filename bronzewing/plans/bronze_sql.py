"""Reference SQL (DuckDB) for the bronze table and its audit checks.

``BRONZE_CTE`` restates the build: current copies of in-range files, the
exact scope filter, typing by name and the derived columns. Its holiday
flag reads a literal list of US federal holiday dates (observed weekdays
included) instead of the rules the Spark code evaluates, so the two are
independent. The run timestamp is left out.
"""

from __future__ import annotations

from bronzewing.sources.landings_sql import CURRENT_FILES_CTE, TYPED_COLUMNS_SQL

# US federal holidays 2022-2025, observed weekdays included, in date order.
HOLIDAY_DATES_2022_2025 = (
    "2022-01-01", "2022-01-17", "2022-02-21", "2022-05-30", "2022-06-19", "2022-06-20", "2022-07-04",
    "2022-09-05", "2022-10-10", "2022-11-11", "2022-11-24", "2022-12-25", "2022-12-26",
    "2023-01-01", "2023-01-02", "2023-01-16", "2023-02-20", "2023-05-29", "2023-06-19",
    "2023-07-04", "2023-09-04", "2023-10-09", "2023-11-10", "2023-11-11", "2023-11-23",
    "2023-12-25",
    "2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19", "2024-07-04",
    "2024-09-02", "2024-10-14", "2024-11-11", "2024-11-28", "2024-12-25",
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26", "2025-06-19", "2025-07-04",
    "2025-09-01", "2025-10-13", "2025-11-11", "2025-11-27", "2025-12-25",
)

HOLIDAYS_VALUES = ", ".join(f"(DATE '{d}')" for d in HOLIDAY_DATES_2022_2025)

SCOPE_LIST = "('JFK', 'LGA', 'EWR')"

BRONZE_CTE = f"""
{CURRENT_FILES_CTE},
holidays(d) AS (VALUES {HOLIDAYS_VALUES}),
typed AS (
  SELECT file_path,
  {TYPED_COLUMNS_SQL}
  FROM ontime_rows
  WHERE delivery_id IN (SELECT delivery_id FROM inrange)
    AND (ORIGIN IN {SCOPE_LIST} OR DEST IN {SCOPE_LIST})
),
dated AS (
  SELECT *,
    CASE WHEN YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY_OF_MONTH IS NOT NULL
         THEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY_OF_MONTH) AS DATE) END AS FlightDate
  FROM typed
),
bronze AS (
  SELECT * EXCLUDE (file_path),
    regexp_extract(file_path, '[^/]*$') AS source_file,
    CASE WHEN YEAR IS NULL AND MONTH IS NULL THEN NULL
         ELSE concat_ws('-', CAST(YEAR AS VARCHAR),
                        CASE WHEN MONTH < 10 THEN '0' || CAST(MONTH AS VARCHAR) ELSE CAST(MONTH AS VARCHAR) END)
    END AS year_month,
    CASE WHEN ORIGIN IN {SCOPE_LIST} THEN CRS_DEP_TIME ELSE CRS_ARR_TIME END AS sort_time,
    CASE WHEN ARR_DELAY_NEW >= 15 THEN 1 ELSE 0 END AS is_delayed_15,
    CAST(dayofweek(FlightDate) + 1 AS INTEGER) AS DayOfWeek,
    CASE WHEN dayofweek(FlightDate) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend,
    CASE WHEN FlightDate IN (SELECT d FROM holidays) THEN 1 ELSE 0 END AS IsPublicHoliday
  FROM dated
)
"""


def over_bronze(select: str) -> str:
    """A statement over the bronze rows as this SQL restates them."""
    return f"WITH {BRONZE_CTE}\n{select}"


BRONZE_AUDIT_SQL = over_bronze("""
, s AS (
  SELECT count(*) AS total_rows, min(FlightDate) AS min_date, max(FlightDate) AS max_date,
         count(DISTINCT year_month) AS unique_months,
         count(*) FILTER (WHERE ORIGIN IN ('JFK', 'LGA', 'EWR')) AS from_scope,
         count(*) FILTER (WHERE DEST IN ('JFK', 'LGA', 'EWR')) AS to_scope,
         count(*) FILTER (WHERE ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR')) AS touching,
         count(*) FILTER (WHERE is_delayed_15 = 0) AS delay_0,
         count(*) FILTER (WHERE is_delayed_15 = 1) AS delay_1,
         count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
         count(*) FILTER (WHERE IsPublicHoliday = 1) AS holiday_flights
  FROM bronze
), d AS (
  SELECT *, coalesce(strftime(min_date, '%Y-%m') = '2023-01' AND strftime(max_date, '%Y-%m') = '2024-12', false) AS ok
  FROM s
)
SELECT 'schema' AS "check", 'true' AS observed, 'PASS' AS status FROM d
UNION ALL SELECT 'total_rows', CAST(total_rows AS VARCHAR),
  CASE WHEN total_rows BETWEEN 900000 AND 1200000 THEN 'PASS' ELSE 'WARN' END FROM d
UNION ALL SELECT 'min_date', CAST(min_date AS VARCHAR), CASE WHEN ok THEN 'PASS' ELSE 'WARN' END FROM d
UNION ALL SELECT 'max_date', CAST(max_date AS VARCHAR), CASE WHEN ok THEN 'PASS' ELSE 'WARN' END FROM d
UNION ALL SELECT 'unique_months', CAST(unique_months AS VARCHAR),
  CASE WHEN unique_months = 24 THEN 'PASS' ELSE 'WARN' END FROM d
UNION ALL SELECT 'from_scope', CAST(from_scope AS VARCHAR), 'INFO' FROM d
UNION ALL SELECT 'to_scope', CAST(to_scope AS VARCHAR), 'INFO' FROM d
UNION ALL SELECT 'nyc_coverage', CAST(touching AS VARCHAR),
  CASE WHEN touching = total_rows THEN 'PASS' ELSE 'FAIL' END FROM d
UNION ALL SELECT 'delay_0', CAST(delay_0 AS VARCHAR), 'INFO' FROM d
UNION ALL SELECT 'delay_1', CAST(delay_1 AS VARCHAR), 'INFO' FROM d
UNION ALL SELECT 'cancelled', CAST(cancelled AS VARCHAR), 'INFO' FROM d
UNION ALL SELECT 'holiday_flights', CAST(holiday_flights AS VARCHAR), 'INFO' FROM d
""")

ROW_COUNT_CHECK_SQL = over_bronze("""
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(900000 AS BIGINT) AS lower, CAST(1200000 AS BIGINT) AS upper,
       count(*) BETWEEN 900000 AND 1200000 AS within_range
FROM bronze
""")

DATE_RANGE_CHECK_SQL = over_bronze("""
SELECT min(FlightDate) AS min_date, max(FlightDate) AS max_date,
       coalesce(strftime(min(FlightDate), '%Y-%m') = '2023-01' AND strftime(max(FlightDate), '%Y-%m') = '2024-12',
                false) AS in_range
FROM bronze
""")

MONTH_COVERAGE_CHECK_SQL = over_bronze("""
, missing AS (
  SELECT list_sort(list(year_month)) AS missing_months FROM manifest
  WHERE year_month NOT IN (SELECT year_month FROM bronze WHERE year_month IS NOT NULL)
)
SELECT CAST((SELECT count(DISTINCT year_month) FROM bronze) AS BIGINT) AS unique_months,
       CAST(24 AS BIGINT) AS expected,
       coalesce(missing_months, []) AS missing_months,
       (SELECT count(DISTINCT year_month) FROM bronze) = 24 AND len(coalesce(missing_months, [])) = 0 AS complete
FROM missing
""")

MONTH_HISTOGRAM_SQL = over_bronze("""
SELECT year_month, CAST(count(*) AS BIGINT) AS rows FROM bronze GROUP BY year_month
""")

SCOPE_COVERAGE_CHECK_SQL = over_bronze("""
, s AS (
  SELECT count(*) FILTER (WHERE ORIGIN IN ('JFK', 'LGA', 'EWR')) AS from_scope,
         count(*) FILTER (WHERE DEST IN ('JFK', 'LGA', 'EWR')) AS to_scope,
         count(*) FILTER (WHERE ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR')) AS touching,
         count(*) AS total_rows
  FROM bronze
)
SELECT from_scope, to_scope, touching, total_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE 100.0 * touching / total_rows END AS pct_touching,
       touching = total_rows AS complete
FROM s
""")

LABEL_DISTRIBUTION_SQL = over_bronze("""
, s AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_delayed_15 = 0) AS n0,
               count(*) FILTER (WHERE is_delayed_15 = 1) AS n1 FROM bronze)
SELECT 0 AS is_delayed_15, n0 AS rows, CASE WHEN n = 0 THEN NULL ELSE 100.0 * n0 / n END AS pct FROM s
UNION ALL
SELECT 1, n1, CASE WHEN n = 0 THEN NULL ELSE 100.0 * n1 / n END FROM s
""")

CANCELLATION_RATE_SQL = over_bronze("""
, s AS (SELECT count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, count(*) AS total_rows FROM bronze)
SELECT cancelled, total_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE 100.0 * cancelled / total_rows END AS pct_cancelled
FROM s
""")

HOLIDAY_VOLUME_SQL = over_bronze("""
SELECT count(*) FILTER (WHERE IsPublicHoliday = 1) AS holiday_flights,
       count(DISTINCT FlightDate) FILTER (WHERE IsPublicHoliday = 1) AS holiday_dates,
       count(*) AS total_rows
FROM bronze
""")

TOP_ORIGINS_SQL = over_bronze("""
SELECT CAST(row_number() OVER (ORDER BY flights DESC, ORIGIN ASC NULLS LAST) AS INTEGER) AS rank, ORIGIN, flights
FROM (SELECT ORIGIN, count(*) AS flights FROM bronze GROUP BY ORIGIN)
ORDER BY flights DESC, ORIGIN ASC NULLS LAST LIMIT 10
""")

HOLIDAY_DATES_PRESENT_SQL = over_bronze("""
SELECT FlightDate, count(*) AS flights FROM bronze WHERE IsPublicHoliday = 1
GROUP BY FlightDate ORDER BY FlightDate LIMIT 10
""")

BRONZE_MONTH_SLICE_COUNTS_SQL = over_bronze("""
SELECT year_month, count(*) AS rows FROM bronze WHERE year_month IN ('2024-01', '2024-02', '2024-03')
GROUP BY year_month
""")

# The jobs stamp rows with the newest landing time of the log.
AS_OF_SQL = "(SELECT max(delivered_at) AT TIME ZONE 'UTC' FROM extract_files)"

BRONZE_BUILD_SQL = over_bronze(f"SELECT *, {AS_OF_SQL} AS processing_timestamp FROM bronze")

BRONZE_MONTH_SLICE_SQL = over_bronze(
    f"SELECT *, {AS_OF_SQL} AS processing_timestamp FROM bronze "
    "WHERE year_month IN ('2024-01', '2024-02', '2024-03')"
)
