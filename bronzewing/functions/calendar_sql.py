"""Reference SQL (DuckDB) for the holiday calendar and the month manifest."""

from __future__ import annotations

from bronzewing.functions.calendar import PACKAGE_HOLIDAYS
from bronzewing.plans.bronze_sql import over_bronze
from bronzewing.sources.landings_sql import CURRENT_FILES_CTE, typed_sql

# US federal holidays 2022-2025 with their names, observed weekdays included, in date order.
NAMED_HOLIDAYS_2022_2025 = (
    ("2022-01-01", "New Year's Day"), ("2022-01-17", "Martin Luther King Jr. Day"),
    ("2022-02-21", "Washington's Birthday"), ("2022-05-30", "Memorial Day"),
    ("2022-06-19", "Juneteenth National Independence Day"),
    ("2022-06-20", "Juneteenth National Independence Day (observed)"), ("2022-07-04", "Independence Day"),
    ("2022-09-05", "Labor Day"), ("2022-10-10", "Columbus Day"), ("2022-11-11", "Veterans Day"),
    ("2022-11-24", "Thanksgiving"), ("2022-12-25", "Christmas Day"), ("2022-12-26", "Christmas Day (observed)"),
    ("2023-01-01", "New Year's Day"), ("2023-01-02", "New Year's Day (observed)"),
    ("2023-01-16", "Martin Luther King Jr. Day"), ("2023-02-20", "Washington's Birthday"),
    ("2023-05-29", "Memorial Day"), ("2023-06-19", "Juneteenth National Independence Day"),
    ("2023-07-04", "Independence Day"), ("2023-09-04", "Labor Day"), ("2023-10-09", "Columbus Day"),
    ("2023-11-10", "Veterans Day (observed)"), ("2023-11-11", "Veterans Day"), ("2023-11-23", "Thanksgiving"),
    ("2023-12-25", "Christmas Day"),
    ("2024-01-01", "New Year's Day"), ("2024-01-15", "Martin Luther King Jr. Day"),
    ("2024-02-19", "Washington's Birthday"), ("2024-05-27", "Memorial Day"),
    ("2024-06-19", "Juneteenth National Independence Day"), ("2024-07-04", "Independence Day"),
    ("2024-09-02", "Labor Day"), ("2024-10-14", "Columbus Day"), ("2024-11-11", "Veterans Day"),
    ("2024-11-28", "Thanksgiving"), ("2024-12-25", "Christmas Day"),
    ("2025-01-01", "New Year's Day"), ("2025-01-20", "Martin Luther King Jr. Day"),
    ("2025-02-17", "Washington's Birthday"), ("2025-05-26", "Memorial Day"),
    ("2025-06-19", "Juneteenth National Independence Day"), ("2025-07-04", "Independence Day"),
    ("2025-09-01", "Labor Day"), ("2025-10-13", "Columbus Day"), ("2025-11-11", "Veterans Day"),
    ("2025-11-27", "Thanksgiving"), ("2025-12-25", "Christmas Day"),
)

_NAMED = ", ".join("(DATE '{}', '{}')".format(d, n.replace("'", "''")) for d, n in NAMED_HOLIDAYS_2022_2025)

HOLIDAY_CALENDAR_SQL = f"""
WITH cal(date, name) AS (VALUES {_NAMED}),
years AS (SELECT DISTINCT {typed_sql("YEAR")} AS y FROM ontime_rows)
SELECT date, name, name LIKE '%(observed)' AS observed
FROM cal WHERE year(date) IN (SELECT y FROM years WHERE y BETWEEN 1 AND 9999)
"""

_PACKAGE = ", ".join(f"(DATE '{year}-{day}')" for year, listed in PACKAGE_HOLIDAYS.items() for day in listed.split())

HOLIDAY_PACKAGE_PARITY_SQL = over_bronze(f"""
, listed(holiday_date) AS (VALUES {_PACKAGE}),
per_day AS (
  SELECT FlightDate, count(*) AS flights, count(*) FILTER (WHERE IsPublicHoliday = 1) AS flagged
  FROM bronze WHERE year(FlightDate) BETWEEN 2022 AND 2025 GROUP BY FlightDate
)
SELECT coalesce(l.holiday_date, p.FlightDate) AS holiday_date, l.holiday_date IS NOT NULL AS in_package,
       CAST(coalesce(p.flights, 0) AS BIGINT) AS flights, CAST(coalesce(p.flagged, 0) AS BIGINT) AS flagged,
       l.holiday_date IS NOT NULL AND coalesce(p.flights, 0) = coalesce(p.flagged, 0) AS agrees
FROM listed l FULL OUTER JOIN per_day p ON l.holiday_date = p.FlightDate
WHERE l.holiday_date IS NOT NULL OR p.flagged > 0
""")

MONTH_MANIFEST_SQL = f"""
WITH {CURRENT_FILES_CTE},
landed AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS expected_file, count(*) AS landings
  FROM extract_files GROUP BY 1
)
SELECT m.year_month, CAST(substr(m.year_month, 1, 4) AS INTEGER) AS year,
       CAST(substr(m.year_month, 6, 2) AS INTEGER) AS month, m.expected_file,
       CAST(coalesce(l.landings, 0) AS BIGINT) AS landings
FROM manifest m LEFT JOIN landed l ON l.expected_file = m.expected_file
"""

STREAM_FILE_RETENTION_SQL = """
WITH c AS (
  SELECT delivery_id, count(*) AS rows_read,
         count(*) FILTER (WHERE ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR')) AS rows_in_scope
  FROM ontime_rows GROUP BY delivery_id
)
SELECT c.delivery_id, e.file_path, e.delivered_at, CAST(c.rows_read AS BIGINT) AS rows_read,
       CAST(c.rows_in_scope AS BIGINT) AS rows_in_scope, 100.0 * c.rows_in_scope / c.rows_read AS pct_kept
FROM c LEFT JOIN extract_files e ON e.delivery_id = c.delivery_id
"""
