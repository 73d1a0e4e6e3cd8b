"""Reference SQL (DuckDB) for the delay reports over bronze rows."""

from __future__ import annotations

from bronzewing.plans.bronze_sql import over_bronze

_S = "('JFK', 'LGA', 'EWR')"
_RATE = "CASE WHEN flights = 0 THEN NULL ELSE delayed / flights END AS delay_rate"
_COUNTS = ("CAST(count(*) AS BIGINT) AS flights, "
           "CAST(count(*) FILTER (WHERE is_delayed_15 = 1) AS BIGINT) AS delayed")
_CANC = "CAST(count(*) FILTER (WHERE CANCELLED = 1) AS BIGINT) AS cancelled"

# One row per (row, scope airport) among ORIGIN and DEST, each airport once.
_MEMBERS = f"""
, members AS (
  SELECT ORIGIN AS airport, * FROM bronze WHERE ORIGIN IN {_S}
  UNION ALL
  SELECT DEST AS airport, * FROM bronze WHERE DEST IN {_S} AND DEST IS DISTINCT FROM ORIGIN
)
"""

MONTHLY_SCOPE_DELAY_RATE_SQL = over_bronze(f"""
SELECT year_month, flights, delayed, {_RATE}
FROM (SELECT year_month, {_COUNTS} FROM bronze GROUP BY year_month)
""")

AIRPORT_DIRECTION_MONTH_DELAY_SQL = over_bronze(f"""
, ends AS (
  SELECT ORIGIN AS airport, 'departure' AS direction, * FROM bronze WHERE ORIGIN IN {_S}
  UNION ALL
  SELECT DEST AS airport, 'arrival' AS direction, * FROM bronze WHERE DEST IN {_S}
)
SELECT airport, direction, year_month, {_COUNTS}, {_CANC}, avg(ARR_DELAY_NEW) AS mean_arr_delay
FROM ends GROUP BY airport, direction, year_month
""")

CARRIER_DELAY_SCORECARD_SQL = over_bronze(f"""
SELECT OP_UNIQUE_CARRIER, flights, delayed, cancelled, diverted,
       CASE WHEN flights - cancelled - diverted = 0 THEN NULL
            ELSE delayed / (flights - cancelled - diverted) END AS delay_rate,
       mean_arr_delay,
       CASE WHEN flights = 0 THEN NULL ELSE cancelled / flights END AS p_cancel
FROM (SELECT OP_UNIQUE_CARRIER, {_COUNTS}, {_CANC},
             CAST(count(*) FILTER (WHERE DIVERTED = 1) AS BIGINT) AS diverted,
             avg(ARR_DELAY_NEW) AS mean_arr_delay
      FROM bronze GROUP BY OP_UNIQUE_CARRIER)
""")

WEEKDAY_DELAY_PROFILE_SQL = over_bronze(f"""
SELECT DayOfWeek, flights, delayed, {_RATE}
FROM (SELECT DayOfWeek, {_COUNTS} FROM bronze GROUP BY DayOfWeek)
""")

HOLIDAY_WEEKEND_DELAY_SQL = over_bronze(f"""
SELECT IsPublicHoliday, IsWeekend, flights, delayed, cancelled, {_RATE},
       CASE WHEN flights = 0 THEN NULL ELSE cancelled / flights END AS cancel_rate
FROM (SELECT IsPublicHoliday, IsWeekend, {_COUNTS}, {_CANC} FROM bronze GROUP BY IsPublicHoliday, IsWeekend)
""")

DEPARTURE_HOUR_DELAY_SQL = over_bronze(f"""
SELECT hour, flights, delayed, {_RATE}
FROM (SELECT CAST(sort_time // 100 AS INTEGER) AS hour, {_COUNTS} FROM bronze GROUP BY 1)
""")

_CAUSES = ("CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY")

DELAY_CAUSE_BREAKDOWN_SQL = over_bronze(
    "\n, c AS (\n" + "\n  UNION ALL\n".join(
        f"  SELECT year_month, '{c}' AS cause, coalesce({c}, 0.0) AS m, {c} > 0 AS pos FROM bronze" for c in _CAUSES
    ) + """
), g AS (
  SELECT year_month, cause, CAST(sum(m) AS DOUBLE) AS minutes,
         CAST(count(*) FILTER (WHERE pos) AS BIGINT) AS flights_with_cause
  FROM c GROUP BY year_month, cause
)
SELECT year_month, cause, minutes, flights_with_cause,
       CASE WHEN sum(minutes) OVER (PARTITION BY year_month) = 0 THEN NULL
            ELSE minutes / sum(minutes) OVER (PARTITION BY year_month) END AS share
FROM g
""")

ROUTE_VOLUME_TOP_SQL = over_bronze(f"""
SELECT CAST(row_number() OVER (ORDER BY flights DESC, ORIGIN ASC NULLS LAST, DEST ASC NULLS LAST) AS INTEGER) AS rank,
       ORIGIN, DEST, flights, delayed, {_RATE}
FROM (SELECT ORIGIN, DEST, {_COUNTS} FROM bronze GROUP BY ORIGIN, DEST)
ORDER BY flights DESC, ORIGIN ASC NULLS LAST, DEST ASC NULLS LAST LIMIT 20
""")

DAILY_AIRPORT_VOLUME_SQL = over_bronze(f"""
{_MEMBERS}
SELECT airport, FlightDate,
       CAST(count(*) FILTER (WHERE ORIGIN = airport) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE DEST = airport) AS BIGINT) AS arrivals,
       {_CANC}
FROM members WHERE FlightDate IS NOT NULL GROUP BY airport, FlightDate
""")

CANCELLATION_CODE_MIX_SQL = over_bronze("""
SELECT year_month, CANCELLATION_CODE, cancelled, cancelled / sum(cancelled) OVER (PARTITION BY year_month) AS share
FROM (SELECT year_month, CANCELLATION_CODE, CAST(count(*) AS BIGINT) AS cancelled FROM bronze
      WHERE CANCELLED = 1 GROUP BY year_month, CANCELLATION_CODE)
""")

ROLLING_7DAY_DELAY_RATE_SQL = over_bronze(f"""
{_MEMBERS}
, daily AS (SELECT airport, FlightDate, {_COUNTS} FROM members WHERE FlightDate IS NOT NULL GROUP BY ALL)
SELECT a.airport, a.FlightDate, CAST(sum(b.flights) AS BIGINT) AS flights_7d,
       CAST(sum(b.delayed) AS BIGINT) AS delayed_7d, sum(b.delayed) / sum(b.flights) AS rate_7d
FROM daily a JOIN daily b ON a.airport = b.airport AND b.FlightDate BETWEEN a.FlightDate - 6 AND a.FlightDate
GROUP BY a.airport, a.FlightDate
""")

MONTH_OVER_MONTH_CHANGE_SQL = over_bronze(f"""
{_MEMBERS}
, m AS (
  SELECT airport, year_month, flights, {_RATE}
  FROM (SELECT airport, year_month, {_COUNTS} FROM members
        WHERE regexp_matches(year_month, '^[0-9]{{4}}-[0-9]{{2}}$') GROUP BY ALL)
)
SELECT a.airport, a.year_month, a.flights, a.delay_rate, p.flights AS prev_flights,
       p.delay_rate AS prev_delay_rate, a.flights - p.flights AS flights_change
FROM m a LEFT JOIN m p ON p.airport = a.airport
  AND p.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""")

CARRIER_MONTH_RANK_SQL = over_bronze(f"""
SELECT year_month, OP_UNIQUE_CARRIER, flights, delay_rate,
       CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY delay_rate DESC) AS INTEGER) AS rank
FROM (SELECT year_month, OP_UNIQUE_CARRIER, flights, {_RATE}
      FROM (SELECT year_month, OP_UNIQUE_CARRIER, {_COUNTS} FROM bronze
            WHERE OP_UNIQUE_CARRIER IS NOT NULL GROUP BY ALL)
      WHERE flights >= 50)
""")

FIRST_LAST_DEPARTURES_SQL = over_bronze(f"""
, d AS (SELECT * FROM bronze WHERE ORIGIN IN {_S} AND FlightDate IS NOT NULL AND CRS_DEP_TIME IS NOT NULL),
g AS (SELECT ORIGIN, FlightDate, CAST(count(*) AS BIGINT) AS departures, min(CRS_DEP_TIME) AS first_dep,
             max(CRS_DEP_TIME) AS last_dep FROM d GROUP BY ALL)
SELECT g.ORIGIN, g.FlightDate, g.departures, g.first_dep, g.last_dep,
  CAST((SELECT max(is_delayed_15) FROM d WHERE d.ORIGIN = g.ORIGIN AND d.FlightDate = g.FlightDate
        AND d.CRS_DEP_TIME = g.first_dep) AS INTEGER) AS first_delayed,
  CAST((SELECT max(is_delayed_15) FROM d WHERE d.ORIGIN = g.ORIGIN AND d.FlightDate = g.FlightDate
        AND d.CRS_DEP_TIME = g.last_dep) AS INTEGER) AS last_delayed
FROM g
""")

INTRA_SCOPE_FLIGHTS_SQL = over_bronze(f"""
SELECT ORIGIN, DEST, year_month, {_COUNTS} FROM bronze
WHERE ORIGIN IN {_S} AND DEST IN {_S} GROUP BY ORIGIN, DEST, year_month
""")

CARRIER_AIRPORT_SHARE_SQL = over_bronze(f"""
SELECT ORIGIN, year_month, OP_UNIQUE_CARRIER, departures,
       departures / sum(departures) OVER (PARTITION BY ORIGIN, year_month) AS share
FROM (SELECT ORIGIN, year_month, OP_UNIQUE_CARRIER, CAST(count(*) AS BIGINT) AS departures
      FROM bronze WHERE ORIGIN IN {_S} GROUP BY ALL)
""")

ON_TIME_ROLLUP_SQL = over_bronze(f"""
, r AS (SELECT year_month, OP_UNIQUE_CARRIER, CASE WHEN ORIGIN IN {_S} THEN ORIGIN ELSE DEST END AS airport,
               is_delayed_15, CANCELLED FROM bronze)
SELECT CASE grouping(year_month, OP_UNIQUE_CARRIER, airport)
         WHEN 0 THEN 'month_carrier_airport' WHEN 1 THEN 'month_carrier' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       year_month, OP_UNIQUE_CARRIER, airport, flights, delayed, cancelled, {_RATE}
FROM (SELECT year_month, OP_UNIQUE_CARRIER, airport, {_COUNTS}, {_CANC},
             grouping(year_month, OP_UNIQUE_CARRIER, airport) AS g
      FROM r GROUP BY ROLLUP (year_month, OP_UNIQUE_CARRIER, airport)) x
""".replace("CASE grouping(year_month, OP_UNIQUE_CARRIER, airport)", "CASE g"))

DIVERTED_FLIGHTS_REPORT_SQL = over_bronze("""
SELECT FlightDate, OP_UNIQUE_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, ARR_TIME,
       source_file
FROM bronze WHERE DIVERTED = 1
""")

BLOCK_TIME_OVERRUN_SQL = over_bronze("""
SELECT ORIGIN, DEST, CAST(count(*) AS BIGINT) AS flights, avg(CRS_ELAPSED_TIME) AS mean_scheduled,
       avg(ACTUAL_ELAPSED_TIME) AS mean_actual, avg(ACTUAL_ELAPSED_TIME - CRS_ELAPSED_TIME) AS mean_overrun,
       CAST(count(*) FILTER (WHERE ACTUAL_ELAPSED_TIME - CRS_ELAPSED_TIME >= 15) AS BIGINT) AS overrun_15
FROM bronze WHERE CRS_ELAPSED_TIME IS NOT NULL AND ACTUAL_ELAPSED_TIME IS NOT NULL
GROUP BY ORIGIN, DEST
""")

DELAY_DISTRIBUTION_BUCKETS_SQL = over_bronze("""
SELECT year_month, bucket, CAST(15 * bucket AS INTEGER) AS lower_minutes, flights
FROM (SELECT year_month, CAST(least(floor(ARR_DELAY_NEW / 15), 12) AS INTEGER) AS bucket,
             CAST(count(*) AS BIGINT) AS flights FROM bronze GROUP BY ALL)
""")

MARKET_ROLLUP_SQL = over_bronze(f"""
SELECT a.city_market_id, a.state_code, flights, delayed, {_RATE}
FROM (SELECT a.city_market_id, a.state_code, {_COUNTS}
      FROM bronze b LEFT JOIN airports a
        ON a.airport_code = CASE WHEN b.ORIGIN IN {_S} THEN b.DEST ELSE b.ORIGIN END
      GROUP BY ALL) a
""")

TAIL_UTILIZATION_SQL = over_bronze("""
SELECT year_month, rank, TAIL_NUM, legs, days FROM (
  SELECT year_month, TAIL_NUM, legs, days,
         CAST(row_number() OVER (PARTITION BY year_month ORDER BY legs DESC, TAIL_NUM ASC) AS INTEGER) AS rank
  FROM (SELECT year_month, TAIL_NUM, CAST(count(*) AS BIGINT) AS legs, CAST(count(DISTINCT FlightDate) AS BIGINT) AS days
        FROM bronze WHERE TAIL_NUM IS NOT NULL AND CANCELLED IS DISTINCT FROM 1 GROUP BY ALL)
) WHERE rank <= 10
""")

OVERNIGHT_ARRIVALS_SQL = over_bronze(f"""
SELECT ORIGIN, DEST, year_month, {_COUNTS} FROM bronze
WHERE CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL AND CRS_ARR_TIME < CRS_DEP_TIME
GROUP BY ALL
""")

DISTANCE_BAND_DELAY_SQL = over_bronze(f"""
SELECT band, flights, delayed, {_RATE}, mean_arr_delay
FROM (SELECT CAST(floor(DISTANCE / 500) * 500 AS INTEGER) AS band, {_COUNTS}, avg(ARR_DELAY_NEW) AS mean_arr_delay
      FROM bronze GROUP BY 1)
""")

WEEKLY_DELAY_TREND_SQL = over_bronze(f"""
SELECT week_start, flights, delayed, cancelled, {_RATE}
FROM (SELECT CAST(date_trunc('week', FlightDate) AS DATE) AS week_start, {_COUNTS}, {_CANC}
      FROM bronze WHERE FlightDate IS NOT NULL GROUP BY 1)
""")

HOLIDAY_WINDOW_DELAY_SQL = over_bronze(f"""
, per_day AS (SELECT FlightDate, {_COUNTS} FROM bronze WHERE FlightDate IS NOT NULL GROUP BY 1),
cand AS (
  SELECT p.*, CAST(p.FlightDate - h.d AS INTEGER) AS off, h.d AS hd FROM per_day p JOIN holidays h
    ON p.FlightDate BETWEEN h.d - 3 AND h.d + 3
),
best AS (SELECT *, row_number() OVER (PARTITION BY FlightDate ORDER BY abs(off), hd) AS rn FROM cand)
SELECT off AS "offset", CAST(sum(flights) AS BIGINT) AS flights, CAST(sum(delayed) AS BIGINT) AS delayed,
       sum(delayed) / sum(flights) AS delay_rate
FROM best WHERE rn = 1 GROUP BY off
""")

APPROX_DISTINCT_TAILS_SQL = over_bronze("""
SELECT OP_UNIQUE_CARRIER, year_month, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(DISTINCT TAIL_NUM) AS BIGINT) AS tails
FROM bronze GROUP BY ALL
""")

APPROX_TOP_ROUTES_SQL = over_bronze("""
SELECT ORIGIN, DEST, flights FROM (
  SELECT ORIGIN, DEST, CAST(count(*) AS BIGINT) AS flights, sum(count(*)) OVER () AS n FROM bronze GROUP BY ALL
) WHERE flights >= 0.01 * n
""")
