"""Reference SQL (DuckDB dialect) for the taxi trip jobs, over the raw tables as views."""

from tessera.plans.sql_helpers import json_text_sql, lenient_number_sql

_FIELDS = [
    "vendorid", "lpep_pickup_datetime", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
    "total_amount", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]

DECODED_TRIPS_SQL = (
    "SELECT " + ", ".join(f"{json_text_sql('value', f)} AS {f}" for f in _FIELDS)
    + " FROM trip_messages WHERE json_valid(value)"
)

CLEAN_TRIPS_SQL = f"""
SELECT vendorid, passenger_count, {lenient_number_sql('trip_distance')} AS trip_distance,
       {lenient_number_sql('pickup_longitude')} AS pickup_longitude,
       {lenient_number_sql('pickup_latitude')} AS pickup_latitude,
       {lenient_number_sql('dropoff_longitude')} AS dropoff_longitude,
       {lenient_number_sql('dropoff_latitude')} AS dropoff_latitude,
       tip_amount, total_amount,
       hour(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) AS hourd,
       minute(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) AS minuted,
       second(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) AS secondd,
       dayofweek(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) + 1 AS dayofweek,
       dayname(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP)) AS week_day_full
FROM ({DECODED_TRIPS_SQL})
WHERE {lenient_number_sql('passenger_count')} > 0 AND {lenient_number_sql('passenger_count')} < 8
  AND {lenient_number_sql('tip_amount')} >= 0 AND {lenient_number_sql('tip_amount')} < 30
  AND {lenient_number_sql('fare_amount')} >= 1 AND {lenient_number_sql('fare_amount')} < 150
  AND {lenient_number_sql('trip_distance')} > 0 AND {lenient_number_sql('trip_distance')} < 100
"""

REJECTED_TRIPS_SQL = f"""
SELECT msg_offset, arrived_at, value, failed_fields
FROM (SELECT msg_offset, arrived_at, value, list_filter([
        CASE WHEN ({lenient_number_sql('p')} > 0 AND {lenient_number_sql('p')} < 8) IS NOT TRUE THEN 'passenger_count' END,
        CASE WHEN ({lenient_number_sql('t')} >= 0 AND {lenient_number_sql('t')} < 30) IS NOT TRUE THEN 'tip_amount' END,
        CASE WHEN ({lenient_number_sql('f')} >= 1 AND {lenient_number_sql('f')} < 150) IS NOT TRUE THEN 'fare_amount' END,
        CASE WHEN ({lenient_number_sql('d')} > 0 AND {lenient_number_sql('d')} < 100) IS NOT TRUE THEN 'trip_distance' END
      ], lambda x: x IS NOT NULL) AS failed_fields
      FROM (SELECT msg_offset, arrived_at, value, {json_text_sql('valid', 'passenger_count')} AS p,
                   {json_text_sql('valid', 'tip_amount')} AS t, {json_text_sql('valid', 'fare_amount')} AS f,
                   {json_text_sql('valid', 'trip_distance')} AS d
            FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS valid FROM trip_messages)))
WHERE len(failed_fields) > 0
"""

TRIP_DEMAND_BY_HOUR_SQL = f"""
SELECT dayofweek, hourd, count(*) AS num_of_trips, avg(trip_distance) AS avg_trip_distance,
       avg({lenient_number_sql('total_amount')}) AS avg_total_amount
FROM ({CLEAN_TRIPS_SQL}) GROUP BY ALL
"""

TRIPS_TO_PARTITIONS_SQL = CLEAN_TRIPS_SQL

TRIP_VENDOR_BUCKETS_SQL = f"""
SELECT key, count(*) AS doc_count
FROM (SELECT {json_text_sql('value', 'vendorid')} AS key FROM trip_messages WHERE json_valid(value))
WHERE key IS NOT NULL GROUP BY key ORDER BY doc_count DESC, key LIMIT 10
"""

FARE_BY_PAYMENT_TYPE_SQL = f"""
SELECT key, count(*) AS doc_count, avg({lenient_number_sql('fare')}) AS avg_fare
FROM (SELECT {json_text_sql('value', 'payment_type')} AS key, {json_text_sql('value', 'fare_amount')} AS fare
      FROM trip_messages WHERE json_valid(value))
WHERE key IS NOT NULL GROUP BY key ORDER BY doc_count DESC, key LIMIT 10
"""

UNIQUE_TRIPS_SQL = CLEAN_TRIPS_SQL.replace("trip_messages", "(SELECT DISTINCT value FROM trip_messages)")

NEW_TRIPS_SQL = CLEAN_TRIPS_SQL.replace("trip_messages", "(SELECT * FROM trip_messages WHERE arrived_at >= TIMESTAMP '2026-03-08')")

PICKUP_HOTSPOTS_SQL = f"""
WITH cells AS (
    SELECT CAST(floor(CAST(CAST(pickup_longitude AS VARCHAR) AS DECIMAL(24, 17)) * 100) AS INT) AS cell_x,
           CAST(floor(CAST(CAST(pickup_latitude AS VARCHAR) AS DECIMAL(24, 17)) * 100) AS INT) AS cell_y, count(*) AS trips
    FROM ({CLEAN_TRIPS_SQL}) WHERE pickup_longitude BETWEEN -180 AND 180 AND pickup_latitude BETWEEN -90 AND 90
      AND NOT (pickup_longitude = 0 AND pickup_latitude = 0) GROUP BY ALL),
     total AS (SELECT count(*) AS n, avg(trips) AS m, stddev_pop(trips) AS s FROM cells),
     near AS (SELECT c.cell_x, c.cell_y, any_value(c.trips) AS num_of_trips, sum(o.trips) AS t, count(*) AS w
              FROM cells c JOIN cells o ON abs(c.cell_x - o.cell_x) <= 1 AND abs(c.cell_y - o.cell_y) <= 1 GROUP BY ALL)
SELECT cell_x, cell_y, num_of_trips, (t - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score FROM near, total
"""
