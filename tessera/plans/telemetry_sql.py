"""Reference SQL (DuckDB dialect) for the telemetry jobs, over the raw tables as views."""

from tessera.plans.sql_helpers import json_int_sql, json_text_sql

READINGS_SQL = f"""
SELECT {json_text_sql('value', 'event_id')} AS event_id,
       TRY_CAST(json_extract_string(value, '$.event_time') AS TIMESTAMPTZ) AS event_time,
       {json_int_sql('value', 'car_id', 'BIGINT')} AS car_id,
       {json_int_sql('value', 'speed')} AS speed, {json_int_sql('value', 'rpm')} AS rpm,
       {json_int_sql('value', 'gear')} AS gear
FROM car_readings WHERE json_valid(value)
"""

LATEST_CAR_READINGS_SQL = f"""
SELECT car_id, event_time, msg_offset, event_id, speed, rpm, gear
FROM ({READINGS_SQL.replace('SELECT ', 'SELECT msg_offset, ', 1)})
WHERE car_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY event_time DESC, msg_offset DESC) = 1
"""

ENRICH_READINGS_SQL = f"""
SELECT r.event_id, r.event_time, r.car_id, r.speed, r.rpm, r.gear, c.driver_id, m.car_brand, m.car_model,
       k.color_name, CAST(ceil(r.speed / 30) AS BIGINT) AS expected_gear
FROM ({READINGS_SQL}) r
JOIN cars c ON c.car_id = r.car_id
JOIN car_models m ON m.model_id = c.model_id
JOIN car_colors k ON k.color_id = c.color_id
"""

DETECT_ALERTS_SQL = f"""
SELECT * FROM ({ENRICH_READINGS_SQL}) WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000
"""

DRIVER_ALERTS_SQL = f"""
SELECT driver_id, count(*) AS num_of_readings,
       count(*) FILTER (WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000) AS num_of_alerts,
       count(*) FILTER (WHERE speed > 120) AS num_of_speeding,
       count(*) FILTER (WHERE gear <> expected_gear) AS num_of_wrong_gear,
       count(*) FILTER (WHERE rpm > 6000) AS num_of_over_revving,
       num_of_alerts / num_of_readings AS alert_share
FROM ({ENRICH_READINGS_SQL}) GROUP BY driver_id
"""

ALERT_COUNTERS_SQL = f"""
SELECT count(event_id) AS num_of_rows,
       count(*) FILTER (WHERE color_name = 'White') AS num_of_white,
       count(*) FILTER (WHERE color_name = 'Silver') AS num_of_silver,
       count(*) FILTER (WHERE color_name = 'Black') AS num_of_black,
       max(speed) AS max_speed, max(rpm) AS max_rpm, max(gear) AS max_gear
FROM ({DETECT_ALERTS_SQL})
"""

CAR_WINDOW_MEANS_SQL = f"""
SELECT car_id, to_timestamp(s) AS start, to_timestamp(s + 10) AS "end",
       avg(speed) AS avg_speed, avg(rpm) AS avg_rpm, avg(gear) AS avg_gear
FROM (SELECT e.car_id, e.speed, e.rpm, e.gear, CAST(floor(epoch_us(e.event_time) / 1000000) AS BIGINT) - k AS s
      FROM ({ENRICH_READINGS_SQL}) e, range(0, 10) AS r(k) WHERE e.event_time IS NOT NULL)
GROUP BY car_id, s
"""

DETECT_SURGES_SQL = f"""
SELECT car_id, start, "end", avg_gear, avg_speed, avg_rpm, last_avg_gear, last_avg_speed, last_avg_rpm
FROM (SELECT *, lag(avg_gear) OVER w AS last_avg_gear, lag(avg_speed) OVER w AS last_avg_speed,
             lag(avg_rpm) OVER w AS last_avg_rpm
      FROM ({CAR_WINDOW_MEANS_SQL}) WINDOW w AS (PARTITION BY car_id ORDER BY start))
WHERE avg_gear - last_avg_gear >= 1
  AND last_avg_speed <> 0 AND avg_speed / last_avg_speed - 1 >= 0.1 AND avg_speed - last_avg_speed >= 30
  AND last_avg_rpm <> 0 AND avg_rpm / last_avg_rpm - 1 >= 0.2 AND avg_rpm - last_avg_rpm >= 500
"""

VEHICLE_DIMENSIONS_SQL = "SELECT model_id, car_brand, car_model FROM car_models"
