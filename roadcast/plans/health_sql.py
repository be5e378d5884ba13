"""DuckDB reference SQL for the health queries."""

from roadcast.plans.common_sql import (
    DECODED_MESSAGES_CTE,
    READINGS_CTE,
    STORED_MINUTES_CTE,
)

MONITOR_OUTAGES = f"""
WITH {STORED_MINUTES_CTE},
gaps AS (
    SELECT monitor_id, lag(minute_ts) OVER in_order + INTERVAL 1 MINUTE AS first_missing,
           minute_ts - INTERVAL 1 MINUTE AS last_missing,
           lag(speed) OVER in_order AS speed_before, speed AS speed_after
    FROM minutes WINDOW in_order AS (PARTITION BY monitor_id ORDER BY minute_ts)
),
feed AS (SELECT DISTINCT minute_ts FROM minutes)
SELECT monitor_id, first_missing, last_missing,
       date_diff('minute', first_missing, last_missing) + 1 AS n_minutes,
       (SELECT count(*) FROM feed WHERE minute_ts BETWEEN first_missing AND last_missing)
           AS n_feed_minutes,
       speed_before, speed_after
FROM gaps WHERE n_minutes >= 3
"""

STUCK_MONITORS = f"""
WITH {READINGS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY ts, speed)
            - row_number() OVER (PARTITION BY monitor_id, speed ORDER BY ts) AS run
    FROM (SELECT DISTINCT * FROM readings)
)
SELECT monitor_id, min(ts) AS first_ts, max(ts) AS last_ts, speed, count(*) AS n_readings
FROM numbered GROUP BY monitor_id, speed, run HAVING n_readings >= 10
"""

FAULT_CODE_IMPACT = f"""
WITH {READINGS_CTE}
SELECT monitor_id, date_trunc('minute', ts) AS minute_ts, count(*) AS n_readings,
       count(*) FILTER (speed < 0 OR speed > 250) AS n_faults, avg(speed) AS avg_speed,
       avg(speed) FILTER (speed BETWEEN 0 AND 250) AS clean_speed,
       (avg_speed < 30) != (clean_speed < 30) AS verdict_flipped
FROM readings GROUP BY monitor_id, minute_ts HAVING n_faults > 0
"""

COMPARE_ARRIVAL_AND_EVENT_TIME = f"""
WITH {DECODED_MESSAGES_CTE},
sent AS (
    SELECT monitor_id, date_trunc('minute', ts) AS minute_ts, count(*) AS n, avg(speed) AS speed
    FROM valid WHERE ts IS NOT NULL GROUP BY ALL
),
arrived AS (
    SELECT monitor_id, date_trunc('minute', arrived_at) AS minute_ts, count(*) AS n,
           avg(speed) AS speed
    FROM valid WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT monitor_id, minute_ts, coalesce(sent.n, 0) AS event_count,
       coalesce(arrived.n, 0) AS arrival_count, sent.speed AS event_speed,
       arrived.speed AS arrival_speed, (sent.speed < 30) != (arrived.speed < 30) AS verdict_differs
FROM sent FULL JOIN arrived USING (monitor_id, minute_ts)
"""

# Exact values for validating the three approximate queries.
HOURLY_SPEEDS = f"""
WITH {READINGS_CTE}
SELECT monitor_id, date_trunc('hour', ts) AS hour_ts, list(speed ORDER BY speed) AS speeds
FROM readings GROUP BY ALL
"""

DELIVERY_DELAYS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, arrived_at) AS window_start,
       list_sort(list((epoch_us(arrived_at) - epoch_us(ts)) // 1000)) AS delays
FROM decoded WHERE ts <= arrived_at GROUP BY ALL
"""

EXACT_ACTIVE_MONITORS = f"""
WITH {READINGS_CTE}
SELECT grain, date_trunc(grain, ts) AS period_start, count(*) AS n_readings,
       count(DISTINCT monitor_id) AS n_monitors
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM readings) GROUP BY ALL
"""
