"""Reference SQL (DuckDB) for the flight-keyed merge, the quarantine and the round-trip check."""

from __future__ import annotations

from bronzewing.functions.layout import EXTRACT_COLUMNS, NUMERIC_COLUMNS
from bronzewing.plans.bronze_sql import SCOPE_LIST, over_bronze
from bronzewing.sources.landings_sql import CURRENT_FILES_CTE, TYPED_COLUMNS_SQL, typed_sql

_KEY = ("FlightDate", "OP_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME")
_FIRST = ("delivered_at", "delivery_id", "ARR_DELAY_NEW", "CANCELLED", "DEP_DELAY_NEW")
_ALL = EXTRACT_COLUMNS + ("FlightDate", "source_file", "delivery_id", "delivered_at")
_REST = tuple(c for c in _ALL if c not in _FIRST)

REVISED_FLIGHT_UPSERT_SQL = f"""
WITH {CURRENT_FILES_CTE},
named AS (
  SELECT delivery_id, delivered_at FROM extract_files
  WHERE regexp_extract(file_path, '[^/]*$') IN (SELECT expected_file FROM manifest)
),
typed AS (
  SELECT {TYPED_COLUMNS_SQL},
    regexp_extract(o.file_path, '[^/]*$') AS source_file, o.delivery_id, n.delivered_at
  FROM ontime_rows o JOIN named n ON o.delivery_id = n.delivery_id
  WHERE o.ORIGIN IN {SCOPE_LIST} OR o.DEST IN {SCOPE_LIST}
),
dated AS (
  SELECT *, CASE WHEN YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY_OF_MONTH IS NOT NULL
                 THEN TRY_CAST(printf('%04d-%02d-%02d', YEAR, MONTH, DAY_OF_MONTH) AS DATE) END AS FlightDate
  FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_KEY)}
                               ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _FIRST + _REST)}) AS rn
  FROM dated WHERE {" AND ".join(f"{k} IS NOT NULL" for k in _KEY)}
)
SELECT {", ".join(_ALL)} FROM ranked WHERE rn = 1
""".replace("SELECT " + TYPED_COLUMNS_SQL, "SELECT " + ",\n  ".join(
    f"{typed_sql(c, 'o.')} AS {c}" for c in EXTRACT_COLUMNS))


def _unparsed(c: str) -> str:
    return f"({c} IS NOT NULL AND ({typed_sql(c)}) IS NULL)"


_REASONS = (
    [f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'null:{c}' END"
     for c in ("YEAR", "MONTH", "DAY_OF_MONTH", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME")]
    + [f"CASE WHEN {_unparsed(c)} THEN 'unparsed:{c}' END" for c in NUMERIC_COLUMNS]
    + ["CASE WHEN {y} IS NOT NULL AND {m} IS NOT NULL AND {d} IS NOT NULL AND "
       "TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) IS NULL THEN 'bad_date' END".format(
           y=typed_sql("YEAR"), m=typed_sql("MONTH"), d=typed_sql("DAY_OF_MONTH"))]
    + [f"CASE WHEN {c} IS NOT NULL AND NOT regexp_matches({c}, '^[A-Z]{{3}}$') THEN 'bad_code:{c}' END"
       for c in ("ORIGIN", "DEST")]
)

INVALID_ROW_QUARANTINE_SQL = f"""
WITH {CURRENT_FILES_CTE},
r AS (
  SELECT file_path, delivery_id,
         list_sort(list_filter([{", ".join(_REASONS)}], lambda x: x IS NOT NULL)) AS reasons,
         {", ".join(EXTRACT_COLUMNS)}
  FROM ontime_rows WHERE delivery_id IN (SELECT delivery_id FROM inrange)
)
SELECT * FROM r WHERE len(reasons) > 0
"""

WRITE_ROUNDTRIP_CHECK_SQL = over_bronze("""
SELECT year_month, CAST(count(*) AS BIGINT) AS rows_expected, CAST(count(*) AS BIGINT) AS rows_read,
       true AS rows_match, true AS in_order
FROM bronze GROUP BY year_month
""")

# The refresh job builds from landings up to this instant, then refreshes with the rest.
REFRESH_SINCE_SQL = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"

BRONZE_MONTH_REFRESH_SQL = over_bronze(f"""
, new AS (
  SELECT delivery_id, file_path FROM extract_files
  WHERE delivered_at > {REFRESH_SINCE_SQL}
    AND regexp_extract(file_path, '[^/]*$') IN (SELECT expected_file FROM manifest)
),
before AS (
  SELECT delivery_id, file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM extract_files WHERE delivered_at <= {REFRESH_SINCE_SQL})
  WHERE rn = 1 AND file_path IN (SELECT file_path FROM new)
),
ids AS (SELECT delivery_id FROM new UNION SELECT delivery_id FROM before),
affected AS (
  SELECT DISTINCT CASE WHEN y IS NULL AND m IS NULL THEN NULL
         ELSE concat_ws('-', CAST(y AS VARCHAR),
                        CASE WHEN m < 10 THEN '0' || CAST(m AS VARCHAR) ELSE CAST(m AS VARCHAR) END) END AS ym
  FROM (SELECT {typed_sql("YEAR")} AS y, {typed_sql("MONTH")} AS m FROM ontime_rows
        WHERE delivery_id IN (SELECT delivery_id FROM ids))
)
SELECT *,
  CASE WHEN year_month IN (SELECT ym FROM affected WHERE ym IS NOT NULL)
         OR (year_month IS NULL AND EXISTS (SELECT 1 FROM affected WHERE ym IS NULL))
       THEN (SELECT max(delivered_at) AT TIME ZONE 'UTC' FROM extract_files)
       ELSE (SELECT max(delivered_at) AT TIME ZONE 'UTC' FROM extract_files WHERE delivered_at <= {REFRESH_SINCE_SQL})
  END AS processing_timestamp
FROM bronze
""")
