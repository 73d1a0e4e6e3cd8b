"""Reference SQL (DuckDB) for the data-quality profiles of current in-range lines."""

from __future__ import annotations

from bronzewing.functions.layout import EXTRACT_COLUMNS, NUMERIC_COLUMNS
from bronzewing.sources.landings_sql import CURRENT_FILES_CTE, typed_sql

_LINES = f"""
{CURRENT_FILES_CTE},
lines AS (SELECT * FROM ontime_rows WHERE delivery_id IN (SELECT delivery_id FROM inrange))
"""

_ALL = ", ".join(EXTRACT_COLUMNS)
_DATE = ("CASE WHEN {y} IS NOT NULL AND {m} IS NOT NULL AND {d} IS NOT NULL "
         "THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END").format(
    y=typed_sql("YEAR"), m=typed_sql("MONTH"), d=typed_sql("DAY_OF_MONTH"))
_FL_DATE = "TRY_CAST(strptime(split_part(FL_DATE, ' ', 1), '%m/%d/%Y') AS DATE)"

DUPLICATE_LINE_REPORT_SQL = f"""
WITH {_LINES}
SELECT FL_DATE, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM lines GROUP BY {_ALL} HAVING count(*) >= 2
"""

LATE_REPORTED_ROWS_SQL = f"""
WITH {_LINES},
t AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS source_file,
         CASE WHEN {typed_sql("YEAR")} IS NOT NULL AND {typed_sql("MONTH")} IS NOT NULL
              THEN printf('%04d-%02d', {typed_sql("YEAR")}, {typed_sql("MONTH")}) END AS flight_year_month
  FROM lines
),
f AS (
  SELECT *, CASE WHEN regexp_matches(source_file, '^T_ONTIME_REPORTING-[0-9]{{2}}_[0-9]{{2}}[.]csv$')
                 THEN '20' || substr(source_file, 23, 2) || '-' || substr(source_file, 20, 2) END AS file_month
  FROM t
)
SELECT source_file, flight_year_month, CAST(count(*) AS BIGINT) AS rows
FROM f WHERE flight_year_month IS DISTINCT FROM file_month GROUP BY ALL
"""

CODE_CASE_ANOMALIES_SQL = f"""
WITH {_LINES},
s AS (
  SELECT 'ORIGIN' AS column_name, ORIGIN AS raw_value,
         ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR') AS kept FROM lines
  UNION ALL
  SELECT 'DEST', DEST, ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR') FROM lines
),
n AS (SELECT *, upper(regexp_replace(raw_value, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g')) AS normalized
      FROM s WHERE raw_value IS NOT NULL)
SELECT column_name, raw_value, any_value(normalized) AS normalized, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE normalized IN ('JFK', 'LGA', 'EWR') AND NOT coalesce(kept, false)) AS BIGINT)
         AS scope_hidden
FROM n WHERE raw_value <> normalized GROUP BY column_name, raw_value
"""

BAD_DATE_ROWS_SQL = f"""
WITH {_LINES}
SELECT file_path, {typed_sql("YEAR")} AS YEAR, {typed_sql("MONTH")} AS MONTH,
       {typed_sql("DAY_OF_MONTH")} AS DAY_OF_MONTH, FL_DATE, {_FL_DATE} AS fl_date_parsed
FROM lines
WHERE {typed_sql("YEAR")} IS NOT NULL AND {typed_sql("MONTH")} IS NOT NULL
  AND {typed_sql("DAY_OF_MONTH")} IS NOT NULL AND ({_DATE}) IS NULL
"""


def _unparsed(c: str) -> str:
    if c in NUMERIC_COLUMNS:
        return f"({c} IS NOT NULL AND ({typed_sql(c)}) IS NULL)"
    return "false"


NULL_PROFILE_SQL = f"WITH {_LINES}\n" + "\nUNION ALL\n".join(
    f"""SELECT regexp_extract(file_path, '[^/]*$') AS source_file, '{c}' AS column_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE {_unparsed(c)}) AS BIGINT) AS unparsed
FROM lines GROUP BY 1"""
    for c in EXTRACT_COLUMNS
)

_T = {c: typed_sql(c) for c in ("ARR_TIME", "ARR_DELAY_NEW", "CANCELLED", "DIVERTED", "CARRIER_DELAY",
                                "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY")}
_CAUSES = ("CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY")
_CAUSE_SUM = " + ".join(f"coalesce(c_{c}, 0.0)" for c in _CAUSES)
_ANY_CAUSE = " OR ".join(f"c_{c} IS NOT NULL" for c in _CAUSES)

INDICATOR_CONSISTENCY_CHECK_SQL = f"""
WITH {_LINES},
t AS (
  SELECT coalesce({_T["CANCELLED"]} = 1, false) AS canc, CANCELLATION_CODE IS NOT NULL AS code,
         {_T["ARR_TIME"]} AS arr_time, {_T["ARR_DELAY_NEW"]} AS arr_delay,
         coalesce({_T["DIVERTED"]} = 1, false) AS div,
         {", ".join(f'{_T[c]} AS c_{c}' for c in _CAUSES)}
  FROM lines
),
r AS (
  SELECT 'cancelled_has_arrival' AS rule, canc AS applies, arr_time IS NOT NULL OR arr_delay IS NOT NULL AS broken FROM t
  UNION ALL SELECT 'code_without_cancel', code, NOT canc FROM t
  UNION ALL SELECT 'cancel_without_code', canc, NOT code FROM t
  UNION ALL SELECT 'both_cancelled_and_diverted', canc, div FROM t
  UNION ALL SELECT 'causes_sum', coalesce(arr_delay >= 15, false), abs(({_CAUSE_SUM}) - arr_delay) > 0.005 FROM t
  UNION ALL SELECT 'causes_when_on_time', {_ANY_CAUSE}, coalesce(arr_delay < 15, false) FROM t
)
SELECT rule, CAST(count(*) FILTER (WHERE applies) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE applies AND coalesce(broken, false)) AS BIGINT) AS violations
FROM r GROUP BY rule
"""

UNPARSABLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM ontime_rows WHERE {_unparsed(c)} GROUP BY {c}"""
    for c in NUMERIC_COLUMNS
)

CALENDAR_FIELD_MISMATCH_SQL = f"""
WITH {_LINES},
t AS (SELECT {_DATE} AS d, {typed_sql("DAY_OF_WEEK")} AS dow, {_FL_DATE} AS fl FROM lines)
SELECT 'weekday' AS kind, CAST(count(*) FILTER (WHERE d IS NOT NULL AND dow <> isodow(d)) AS BIGINT) AS lines FROM t
UNION ALL
SELECT 'fl_date', CAST(count(*) FILTER (WHERE fl IS DISTINCT FROM d) AS BIGINT) FROM t
"""

AIRPORT_REFERENCE_CHECK_SQL = f"""
WITH {_LINES},
p AS (
  SELECT 'ORIGIN' AS side, ORIGIN AS code, ORIGIN_AIRPORT_ID AS airport_id_text FROM lines
  UNION ALL SELECT 'DEST', DEST, DEST_AIRPORT_ID FROM lines
),
g AS (SELECT side, code, airport_id_text, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY ALL),
c AS (
  SELECT g.*, a.airport_id AS code_id, b.airport_id AS known_id
  FROM g LEFT JOIN airports a ON a.airport_code = g.code
  LEFT JOIN airports b ON b.airport_id = CASE
    WHEN regexp_matches(regexp_replace(g.airport_id_text, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
    THEN TRY_CAST(regexp_replace(g.airport_id_text, '^\\s+|\\s+$', '', 'g') AS INTEGER) END
)
SELECT side, code, airport_id_text,
       CASE WHEN code_id IS NULL THEN 'unknown_code' WHEN known_id IS NULL THEN 'unknown_id'
            WHEN code_id <> known_id THEN 'mismatch' END AS problem, rows
FROM c WHERE code_id IS NULL OR known_id IS NULL OR code_id <> known_id
"""
