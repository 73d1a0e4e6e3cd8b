"""Reference SQL (DuckDB) for the landing-log jobs.

The views are ``ontime_rows``, ``extract_files`` and ``airports``. These
statements restate each job's result independently of the Spark code and are
compared with it in the tests.
"""

from __future__ import annotations

from bronzewing.functions.layout import EXTRACT_COLUMNS, NUMERIC_COLUMNS, INT_COLUMNS

# Current landing of every path, with its base name, folder and landing count.
CURRENT_FILES_CTE = """
cur AS (
  SELECT file_path, delivery_id, delivered_at, byte_size, header_line, landings,
         regexp_extract(file_path, '[^/]*$') AS base_name,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder
  FROM (SELECT *,
               row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, delivery_id DESC) AS rn,
               count(*) OVER (PARTITION BY file_path) AS landings
        FROM extract_files)
  WHERE rn = 1
),
manifest AS (
  SELECT strftime(m, '%Y-%m') AS year_month,
         'T_ONTIME_REPORTING-' || strftime(m, '%m_%y') || '.csv' AS expected_file
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
),
inrange AS (
  SELECT cur.* FROM cur JOIN manifest ON cur.base_name = manifest.expected_file
),
line_counts AS (
  SELECT delivery_id, count(*) AS n,
         count(*) FILTER (WHERE ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR')) AS n_scope
  FROM ontime_rows GROUP BY delivery_id
)
"""


def typed_sql(name: str, source: str = "") -> str:
    """DuckDB expression typing one text column as the Spark jobs do."""
    c = f"{source}{name}"
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    if name in INT_COLUMNS:
        return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END"
    if name in NUMERIC_COLUMNS:
        return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
                f"THEN TRY_CAST({t} AS DOUBLE) END")
    return c


TYPED_COLUMNS_SQL = ",\n  ".join(f"{typed_sql(c)} AS {c}" for c in EXTRACT_COLUMNS)

LATEST_FILE_STATE_SQL = f"""
WITH {CURRENT_FILES_CTE}
SELECT cur.file_path, cur.folder, cur.base_name, cur.delivery_id, cur.delivered_at, cur.byte_size,
       CAST(cur.landings AS BIGINT) AS landings, CAST(coalesce(lc.n, 0) AS BIGINT) AS row_count
FROM cur LEFT JOIN line_counts lc ON cur.delivery_id = lc.delivery_id
"""

DELIVERY_CHECK_SQL = f"""
WITH {CURRENT_FILES_CTE},
folders AS (SELECT DISTINCT folder FROM cur),
expected AS (SELECT f.folder, m.expected_file AS file_name, m.year_month FROM folders f, manifest m)
SELECT e.folder, e.file_name, e.year_month,
       CASE WHEN c.file_path IS NULL THEN 'missing' ELSE 'present' END AS status, c.byte_size
FROM expected e LEFT JOIN cur c ON c.folder = e.folder AND c.base_name = e.file_name
UNION ALL
SELECT c.folder, c.base_name, CAST(NULL AS VARCHAR), 'unexpected', c.byte_size
FROM cur c WHERE c.base_name NOT IN (SELECT expected_file FROM manifest)
"""

OUT_OF_RANGE_FILES_SQL = f"""
WITH {CURRENT_FILES_CTE}
SELECT c.file_path, c.base_name, CAST(coalesce(lc.n, 0) AS BIGINT) AS rows,
       CASE WHEN regexp_matches(c.base_name, '^T_ONTIME_REPORTING-(0[1-9]|1[0-2])_[0-9]{{2}}[.]csv$')
            THEN 'outside_range' ELSE 'unexpected_name' END AS reason
FROM cur c LEFT JOIN line_counts lc ON c.delivery_id = lc.delivery_id
WHERE c.base_name NOT IN (SELECT expected_file FROM manifest)
"""

SCHEMA_CONTRACT_SQL = f"""
WITH {CURRENT_FILES_CTE},
required(column_name) AS (VALUES ('YEAR'), ('MONTH'), ('DAY_OF_MONTH'), ('ORIGIN'), ('DEST'),
                                 ('ARR_DELAY_NEW'), ('CRS_DEP_TIME'), ('CRS_ARR_TIME'))
SELECT c.file_path, r.column_name,
       list_contains(string_split(c.header_line, ','), r.column_name) AS present,
       CAST(len(string_split(c.header_line, ',')) AS INTEGER) AS column_count
FROM cur c, required r
"""

_STANDARD_LIST = "[" + ", ".join(f"'{c}'" for c in EXTRACT_COLUMNS) + "]"

FILE_HEADER_DRIFT_SQL = f"""
WITH h AS (
  SELECT delivery_id, file_path, list_filter(string_split(header_line, ','), lambda x: x <> '') AS names,
         {_STANDARD_LIST} AS std
  FROM extract_files
)
SELECT delivery_id, file_path,
       list_filter(std, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(std, x)) AS extra,
       list_filter(names, lambda x: list_contains(std, x)) <> list_filter(std, lambda x: list_contains(names, x)) AS reordered
FROM h WHERE names <> std
"""

FILE_RETENTION_SQL = f"""
WITH {CURRENT_FILES_CTE}
SELECT r.file_path, r.base_name AS source_file, CAST(coalesce(lc.n, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(lc.n_scope, 0) AS BIGINT) AS rows_in_scope,
       CASE WHEN coalesce(lc.n, 0) = 0 THEN NULL ELSE 100.0 * lc.n_scope / lc.n END AS pct_kept
FROM inrange r LEFT JOIN line_counts lc ON r.delivery_id = lc.delivery_id
"""

INPUT_PROFILE_SQL = f"""
WITH {CURRENT_FILES_CTE},
h AS (SELECT r.*, string_split(r.header_line, ',') AS names FROM inrange r)
SELECT h.file_path, h.base_name AS source_file, CAST(coalesce(lc.n, 0) AS BIGINT) AS rows_read,
       CAST(len(names) AS INTEGER) AS column_count,
       array_to_string(list_filter(['YEAR', 'MONTH', 'DAY_OF_MONTH', 'ORIGIN', 'DEST', 'ARR_DELAY_NEW',
                                    'CRS_DEP_TIME', 'CRS_ARR_TIME'], lambda x: NOT list_contains(names, x)), ',')
         AS missing_required,
       CAST(coalesce(lc.n_scope, 0) AS BIGINT) AS rows_in_scope,
       CASE WHEN coalesce(lc.n, 0) = 0 THEN NULL ELSE 100.0 * lc.n_scope / lc.n END AS pct_in_scope
FROM h LEFT JOIN line_counts lc ON h.delivery_id = lc.delivery_id
"""

CSV_SCAN_SQL = f"""
SELECT file_path, delivery_id,
  {TYPED_COLUMNS_SQL}
FROM ontime_rows
"""

SCOPE_FILTER_SQL = CSV_SCAN_SQL + """
WHERE ORIGIN IN ('JFK', 'LGA', 'EWR') OR DEST IN ('JFK', 'LGA', 'EWR')
"""

UNION_MONTHS_SQL = f"""
WITH {CURRENT_FILES_CTE}
SELECT file_path,
  {TYPED_COLUMNS_SQL}
FROM ontime_rows WHERE delivery_id IN (SELECT delivery_id FROM inrange)
"""

MONTHLY_INGEST_SQL = f"""
WITH {CURRENT_FILES_CTE}
SELECT {TYPED_COLUMNS_SQL},
  regexp_extract(file_path, '[^/]*$') AS source_file
FROM ontime_rows WHERE delivery_id IN (SELECT delivery_id FROM inrange)
"""

DELIVERY_REVISIONS_SQL = """
WITH ord AS (
  SELECT delivery_id, file_path, delivered_at,
         CAST(row_number() OVER (PARTITION BY file_path ORDER BY delivered_at, delivery_id) AS INTEGER) AS landing_no,
         count(*) OVER (PARTITION BY file_path) AS landings
  FROM extract_files
),
multi AS (SELECT * FROM ord WHERE landings >= 2),
lc AS (
  SELECT o.file_path, o.landing_no, """ + ", ".join(f"l.{c}" for c in EXTRACT_COLUMNS) + """, count(*) AS n
  FROM ontime_rows l JOIN multi o ON l.delivery_id = o.delivery_id
  GROUP BY ALL
),
pairs AS (
  SELECT coalesce(a.file_path, b.file_path) AS file_path, coalesce(a.landing_no, b.landing_no + 1) AS landing_no,
         coalesce(a.n, 0) AS n_new, coalesce(b.n, 0) AS n_old
  FROM lc a FULL OUTER JOIN lc b
    ON a.file_path = b.file_path AND a.landing_no = b.landing_no + 1 AND """ + " AND ".join(
    f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in EXTRACT_COLUMNS) + """
),
diffs AS (
  SELECT file_path, landing_no, sum(greatest(n_new - n_old, 0)) AS added, sum(greatest(n_old - n_new, 0)) AS removed
  FROM pairs GROUP BY ALL
),
counts AS (SELECT delivery_id, count(*) AS n FROM ontime_rows GROUP BY delivery_id)
SELECT m.file_path, m.delivery_id, m.delivered_at, m.landing_no, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
       CAST(CASE WHEN m.landing_no = 1 THEN NULL ELSE coalesce(d.added, 0) END AS BIGINT) AS added,
       CAST(CASE WHEN m.landing_no = 1 THEN NULL ELSE coalesce(d.removed, 0) END AS BIGINT) AS removed
FROM multi m LEFT JOIN counts c ON m.delivery_id = c.delivery_id
LEFT JOIN diffs d ON d.file_path = m.file_path AND d.landing_no = m.landing_no
"""
