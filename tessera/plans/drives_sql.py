"""Reference SQL (DuckDB dialect) for drives, late readings and what surrounds alerts."""

from tessera.plans.telemetry_sql import DETECT_ALERTS_SQL, DETECT_SURGES_SQL, READINGS_SQL

PLACED_READINGS_SQL = f"""
SELECT * FROM ({READINGS_SQL.replace('SELECT ', 'SELECT msg_offset, ', 1)}) WHERE car_id IS NOT NULL AND event_time IS NOT NULL
"""

DRIVE_LOG_SQL = f"""
SELECT car_id, min(event_time) AS drive_start, max(event_time) AS drive_end, count(*) AS num_of_readings,
       count(*) FILTER (WHERE speed > 120) AS num_of_speeding, avg(speed) AS avg_speed, max(speed) AS highest_speed
FROM (SELECT *, sum(begins) OVER (PARTITION BY car_id ORDER BY event_time, msg_offset ROWS UNBOUNDED PRECEDING) AS drive
      FROM (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time, msg_offset)
                               < INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins
            FROM ({PLACED_READINGS_SQL})))
GROUP BY car_id, drive
"""

SPEEDING_IN_DRIVES_SQL = f"""
SELECT a.car_id, driver_id, event_id, event_time, speed, drive_start, drive_end,
       (epoch_us(event_time) - epoch_us(drive_start)) / 1000000 AS seconds_into_drive
FROM ({DETECT_ALERTS_SQL}) a JOIN ({DRIVE_LOG_SQL}) d ON a.car_id = d.car_id AND event_time BETWEEN drive_start AND drive_end
WHERE speed > 120
"""

SAFE_BEFORE_ALERT_SQL = f"""
WITH judged AS (SELECT *, coalesce(speed > 120, false) OR coalesce(gear <> ceil(speed / 30), false)
                          OR coalesce(rpm > 6000, false) AS alert FROM ({PLACED_READINGS_SQL})),
     safe AS (SELECT * FROM judged WHERE NOT alert
              QUALIFY row_number() OVER (PARTITION BY car_id, event_time ORDER BY msg_offset DESC) = 1)
SELECT a.msg_offset, a.car_id, a.event_time, a.speed, a.rpm, a.gear, s.msg_offset AS safe_msg_offset,
       s.event_time AS safe_event_time, s.speed AS safe_speed, s.rpm AS safe_rpm, s.gear AS safe_gear
FROM (SELECT * FROM judged WHERE alert) a ASOF LEFT JOIN safe s ON a.car_id = s.car_id AND a.event_time > s.event_time
"""

ALERTS_NEAR_SURGES_SQL = f"""
SELECT a.car_id, s.start AS surge_start, s."end" AS surge_end, event_id, event_time, driver_id, speed, rpm, gear
FROM ({DETECT_ALERTS_SQL}) a JOIN ({DETECT_SURGES_SQL}) s
  ON a.car_id = s.car_id AND s."end" BETWEEN event_time - INTERVAL 60 SECOND AND event_time + INTERVAL 60 SECOND
"""

LATE_READINGS_SQL = f"""
SELECT *, (epoch_us(latest_event_time) - epoch_us(event_time)) / 1000000 AS seconds_late
FROM (SELECT msg_offset, arrived_at, value, event_time, max(event_time) OVER (ORDER BY msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_event_time
      FROM ({READINGS_SQL.replace('SELECT ', 'SELECT msg_offset, arrived_at, value, ', 1)}))
WHERE latest_event_time > event_time + INTERVAL 10 SECOND
"""
