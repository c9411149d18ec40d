"""Reference SQL (DuckDB dialect) for the flights jobs, over the raw tables as views.

Each constant states what one job returns in plain SQL, written independently of the
Spark plans (windows over whole carriers, INTERSECT-style grouping), and the tests
compare the two.
"""


def _int_sql(col: str) -> str:
    """Lenient integer reading of a text column: trimmed, integer part of a decimal."""
    t = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({t}, '^[+-]?([0-9]*)', 1) END AS INTEGER) END"
    )


def _typed(table: str) -> str:
    return (
        f"SELECT {_int_sql('DayofMonth')} AS day_of_month, {_int_sql('DayOfWeek')} AS day_of_week, "
        f"Carrier, {_int_sql('OriginAirportID')} AS origin_airport_id, "
        f"{_int_sql('DestAirportID')} AS dest_airport_id, {_int_sql('DepDelay')} AS dep_delay, "
        f"{_int_sql('ArrDelay')} AS arr_delay FROM {table}"
    )


TYPED_AIRPORTS_SQL = f"SELECT {_int_sql('airport_id')} AS airport_id, city, state, name FROM airports"

INGEST_FLIGHTS_SQL = (
    f"SELECT 'flights' AS extract, * FROM ({_typed('flights')}) "
    f"UNION ALL SELECT 'flights_raw' AS extract, * FROM ({_typed('flights_raw')})"
)

RECONCILED_FLIGHTS_SQL = f"""
SELECT day_of_month, day_of_week, Carrier, origin_airport_id, dest_airport_id, dep_delay, arr_delay,
       CASE WHEN bool_or(in_a) AND bool_or(in_b) THEN NULL
            WHEN bool_or(in_a) THEN 'flights' ELSE 'flights_raw' END AS source_of_data
FROM (SELECT *, true AS in_a, false AS in_b FROM ({_typed('flights')})
      UNION ALL
      SELECT *, false AS in_a, true AS in_b FROM ({_typed('flights_raw')}))
GROUP BY day_of_month, day_of_week, Carrier, origin_airport_id, dest_airport_id, dep_delay, arr_delay
"""

# Matched rows dated with the latest 2020 date having their weekday (Sunday = 1) and day.
DATED_FLIGHTS_SQL = f"""
WITH matched AS (
  SELECT * EXCLUDE (source_of_data) FROM ({RECONCILED_FLIGHTS_SQL}) WHERE source_of_data IS NULL
), cal AS (
  SELECT dayofweek(d) + 1 AS day_of_week, day(d) AS day_of_month, max(d) AS flight_date
  FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
  GROUP BY 1, 2
)
SELECT m.day_of_month, m.day_of_week, m.Carrier, m.origin_airport_id, m.dest_airport_id,
       m.dep_delay, m.arr_delay, c.flight_date
FROM matched m JOIN cal c ON m.day_of_month = c.day_of_month AND m.day_of_week = c.day_of_week
"""

AIRPORT_TRAFFIC_SQL = f"""
WITH dated AS ({DATED_FLIGHTS_SQL}),
ends AS (
    SELECT origin_airport_id AS id, 1 AS outgoing, 0 AS incoming, dep_delay, NULL AS arr_delay FROM dated
    UNION ALL SELECT dest_airport_id, 0, 1, NULL, arr_delay FROM dated)
SELECT e.id AS airport_id, a.name AS airport_name, CAST(sum(outgoing) AS BIGINT) AS number_of_departures,
       CAST(sum(incoming) AS BIGINT) AS number_of_arrivals, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM ends e LEFT JOIN ({TYPED_AIRPORTS_SQL}) a ON a.airport_id = e.id
WHERE e.id IS NOT NULL GROUP BY e.id, a.name
"""

TOP_DEPARTURES_SQL = f"""
SELECT a.airport_id, c.n AS number_of_departures, a.name AS airport_name
FROM (SELECT origin_airport_id AS id, count(*) AS n FROM ({DATED_FLIGHTS_SQL})
      WHERE origin_airport_id IS NOT NULL GROUP BY 1) c
JOIN ({TYPED_AIRPORTS_SQL}) a ON a.airport_id = c.id
ORDER BY number_of_departures DESC, a.airport_id LIMIT 10
"""

TOP_ARRIVALS_SQL = f"""
SELECT a.airport_id, c.n AS number_of_arrivals, a.name AS airport_name
FROM (SELECT dest_airport_id AS id, count(*) AS n FROM ({DATED_FLIGHTS_SQL})
      WHERE dest_airport_id IS NOT NULL GROUP BY 1) c
JOIN ({TYPED_AIRPORTS_SQL}) a ON a.airport_id = c.id
ORDER BY number_of_arrivals DESC, a.airport_id LIMIT 10
"""

TOP_ROUTES_SQL = f"""
SELECT o.name || ' -> ' || d.name AS track, c.n AS number_of_tracks
FROM (SELECT origin_airport_id AS o_id, dest_airport_id AS d_id, count(*) AS n FROM ({DATED_FLIGHTS_SQL})
      WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1, 2) c
JOIN ({TYPED_AIRPORTS_SQL}) o ON o.airport_id = c.o_id
JOIN ({TYPED_AIRPORTS_SQL}) d ON d.airport_id = c.d_id
ORDER BY number_of_tracks DESC, track LIMIT 10
"""

DELAY_BY_CARRIER_SQL = f"""
SELECT Carrier, count(*) AS num_of_flights, CAST(sum(arr_delay) AS BIGINT) AS total_arr_delay,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       max(arr_delay) AS max_arr_delay, max(flight_date) AS latest_flight_date
FROM ({DATED_FLIGHTS_SQL}) GROUP BY Carrier
"""

RUNNING_RATIO_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN avg_till_now <> 0 THEN arr_delay / avg_till_now END AS avg_diff_percent
  FROM (SELECT *, avg(arr_delay) OVER (PARTITION BY Carrier ORDER BY flight_date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_till_now
        FROM ({DATED_FLIGHTS_SQL})))
WHERE abs(avg_diff_percent) > 3.0
"""

RUNNING_EXCESS_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN avg_till_now <> 0 THEN (abs(arr_delay) - abs(avg_till_now)) / abs(avg_till_now) END
              AS excess_ratio
  FROM (SELECT *, avg(arr_delay) OVER (PARTITION BY Carrier
                  ORDER BY flight_date ASC NULLS FIRST, origin_airport_id ASC NULLS FIRST,
                           dest_airport_id ASC NULLS FIRST, dep_delay ASC NULLS FIRST,
                           arr_delay ASC NULLS FIRST, day_of_month ASC NULLS FIRST, day_of_week ASC NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_till_now
        FROM ({DATED_FLIGHTS_SQL})))
WHERE excess_ratio > 3.0
"""

OVERALL_RATIO_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN avg_all_time <> 0 THEN arr_delay / avg_all_time END AS avg_diff_percent
  FROM (SELECT *, avg(arr_delay) OVER (PARTITION BY Carrier) AS avg_all_time FROM ({DATED_FLIGHTS_SQL})))
WHERE abs(avg_diff_percent) > 5.0
"""

WINDOW_CHANGE_OUTLIERS_SQL = f"""
WITH per_window AS (
  SELECT Carrier, flight_date - CAST(k AS INTEGER) AS start_day, sum(dep_delay + arr_delay) AS total_delay
  FROM ({DATED_FLIGHTS_SQL}), range(0, 10) AS r(k)
  GROUP BY 1, 2
), lagged AS (
  SELECT Carrier, start_day, CAST(total_delay AS BIGINT) AS total_delay,
         CAST(lag(total_delay) OVER (PARTITION BY Carrier ORDER BY start_day) AS BIGINT) AS last_window_delay
  FROM per_window
)
SELECT Carrier,
       CAST(start_day AS TIMESTAMP) AS window_start,
       CAST(start_day + 10 AS TIMESTAMP) AS window_end,
       total_delay, last_window_delay,
       abs(1 - CASE WHEN last_window_delay <> 0 THEN total_delay / last_window_delay END) AS change_percent
FROM lagged
WHERE abs(1 - CASE WHEN last_window_delay <> 0 THEN total_delay / last_window_delay END) > 0.3
"""

DAILY_STREAKS_SQL = f"""
SELECT Carrier, origin_airport_id, dest_airport_id, min(flight_date) AS start_range,
       max(flight_date) AS end_range, count(*) AS num_of_flights
FROM (SELECT *, flight_date - CAST(row_number() OVER (PARTITION BY Carrier, origin_airport_id, dest_airport_id
                                                      ORDER BY flight_date) AS INTEGER) AS grp
      FROM (SELECT DISTINCT Carrier, origin_airport_id, dest_airport_id, flight_date FROM ({DATED_FLIGHTS_SQL})))
GROUP BY Carrier, origin_airport_id, dest_airport_id, grp
"""

DELAY_RANKS_SQL = f"""
SELECT *,
  CAST(row_number() OVER (PARTITION BY Carrier ORDER BY arr_delay ASC NULLS FIRST, flight_date ASC NULLS FIRST,
       origin_airport_id ASC NULLS FIRST, dest_airport_id ASC NULLS FIRST, dep_delay ASC NULLS FIRST,
       day_of_month ASC NULLS FIRST, day_of_week ASC NULLS FIRST) AS INTEGER) AS row_number,
  CAST(rank() OVER (PARTITION BY Carrier ORDER BY arr_delay ASC NULLS FIRST) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY Carrier ORDER BY arr_delay ASC NULLS FIRST) AS INTEGER) AS dense_rank,
  percent_rank() OVER (PARTITION BY Carrier ORDER BY arr_delay ASC NULLS FIRST) AS percent_rank,
  CAST(ntile(2) OVER (PARTITION BY Carrier ORDER BY arr_delay ASC NULLS FIRST, flight_date ASC NULLS FIRST,
       origin_airport_id ASC NULLS FIRST, dest_airport_id ASC NULLS FIRST, dep_delay ASC NULLS FIRST,
       day_of_month ASC NULLS FIRST, day_of_week ASC NULLS FIRST) AS INTEGER) AS ntile,
  cume_dist() OVER (PARTITION BY Carrier ORDER BY arr_delay ASC NULLS FIRST) AS cume_dist
FROM ({DATED_FLIGHTS_SQL})
"""

_CARRIER_WINDOW = (
    "PARTITION BY Carrier ORDER BY flight_date ASC NULLS FIRST, origin_airport_id ASC NULLS FIRST, "
    "dest_airport_id ASC NULLS FIRST, dep_delay ASC NULLS FIRST, arr_delay ASC NULLS FIRST, "
    "day_of_month ASC NULLS FIRST, day_of_week ASC NULLS FIRST"
)

DELAY_NEIGHBOURS_SQL = f"""
SELECT *,
  lag(arr_delay, 1) OVER ({_CARRIER_WINDOW}) AS lag_1,
  lag(arr_delay, 2) OVER ({_CARRIER_WINDOW}) AS lag_2,
  lead(arr_delay, 1) OVER ({_CARRIER_WINDOW}) AS lead_1,
  lead(arr_delay, 2) OVER ({_CARRIER_WINDOW}) AS lead_2
FROM ({DATED_FLIGHTS_SQL})
"""

CARRIER_DELAY_STATS_SQL = f"""
SELECT *,
  avg(arr_delay) OVER (PARTITION BY Carrier) AS carrier_avg,
  CAST(sum(arr_delay) OVER (PARTITION BY Carrier) AS BIGINT) AS carrier_sum,
  min(arr_delay) OVER (PARTITION BY Carrier) AS carrier_min,
  max(arr_delay) OVER (PARTITION BY Carrier) AS carrier_max
FROM ({DATED_FLIGHTS_SQL})
"""

CAPITALIZE_CITIES_SQL = f"""
SELECT airport_id, city, upper(left(city, 1)) || substr(city, 2) AS city_capitalized
FROM ({TYPED_AIRPORTS_SQL})
"""

UNMATCHED_BY_CARRIER_SQL = f"""
SELECT source_of_data, Carrier, count(*) AS num_of_rows FROM ({RECONCILED_FLIGHTS_SQL})
WHERE source_of_data IS NOT NULL GROUP BY source_of_data, Carrier
"""

DELAY_SUBTOTALS_SQL = f"""
SELECT Carrier, origin_airport_id, month, grouping(Carrier) = 1 AS all_carriers,
       grouping(origin_airport_id) = 1 AS all_airports, grouping(month) = 1 AS all_months,
       count(*) AS num_of_flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM ({DATED_FLIGHTS_SQL}))
GROUP BY CUBE (Carrier, origin_airport_id, month)
"""
