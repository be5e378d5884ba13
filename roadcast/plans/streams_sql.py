"""DuckDB SQL for the streaming jobs' final tables, as batch queries over the entire feed."""

from roadcast.plans.common_sql import (
    ARRIVAL_MINUTES_CTE,
    DECODED_MESSAGES_CTE,
    MODEL_RUNS_CTE,
    SCORED_CTE,
    STORED_MINUTES_CTE,
    FEATURE_VECTORS_CTE,
)
from roadcast.plans.forecasts_sql import ANSWERS_CTE

_PUBLISHED_READINGS_CTE = """
sent AS (
    SELECT CASE WHEN regexp_full_match(monitor_id, '[0-9]{1,3}') THEN lpad(monitor_id, 4, '0')
                ELSE monitor_id END AS monitor_id,
           speed, make_timestamp(epoch_us(ts)) AS ts
    FROM speed_readings WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
)"""

PUBLISH_READINGS = f"""
WITH {_PUBLISHED_READINGS_CTE}
SELECT json_object('monitor_id', monitor_id,
                   'speed', printf(if(speed < 0, '%04d', '%03d'), speed))::VARCHAR AS payload, ts
FROM sent
"""

REPLAY_ARCHIVE_THROUGH_INGEST = f"""
WITH {_PUBLISHED_READINGS_CTE}
SELECT monitor_id, date_trunc('minute', ts) AS minute_ts, sum(speed)::BIGINT AS speed_sum,
       count(*) AS vehicle_count
FROM sent WHERE ts IS NOT NULL GROUP BY ALL
"""

INGEST_TO_HASH_STORE = f"""
WITH {ARRIVAL_MINUTES_CTE}
SELECT strftime(minute_ts + INTERVAL 1 MINUTE, '%Y%m%d_') || monitor_id AS hash_key,
       strftime(minute_ts + INTERVAL 1 MINUTE, '%H%M') AS hash_field,
       speed_sum || '_' || vehicle_count AS hash_value
FROM minutes
"""

INGEST_EVENT_MINUTES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT monitor_id, date_trunc('minute', coalesce(ts, arrived_at)) AS minute_ts,
       minute_ts::DATE AS stat_date, sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
FROM valid WHERE ts IS NULL OR arrived_at BETWEEN ts AND ts + INTERVAL 120 SECOND GROUP BY ALL
"""

# Expected per-monitor totals after ingesting all valid messages, by event time or arrival time.
MONITOR_TOTALS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT monitor_id, sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count FROM valid GROUP BY 1
"""

STREAM_SLIDING_SPEED = f"""
WITH {DECODED_MESSAGES_CTE},
windows AS (
    SELECT *, date_trunc('minute', arrived_at) - to_minutes(unnest([0, 1, 2])) AS window_start
    FROM valid
)
SELECT monitor_id, window_start, count(*) AS vehicle_count, avg(speed) AS avg_speed,
       CASE WHEN avg_speed < 30 THEN 'congested' ELSE 'free' END AS verdict
FROM windows GROUP BY monitor_id, window_start
"""

STREAM_FEED_HEALTH = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT date_trunc('minute', arrived_at) AS minute_ts, count(*) AS n_messages,
       count(*) FILTER (status != 'ok') AS n_invalid, count(DISTINCT monitor_id) AS n_monitors,
       count(*) FILTER (ts IS NULL) AS n_untimed,
       count(*) FILTER (arrived_at > ts + INTERVAL 120 SECOND) AS n_late,
       count(*) FILTER (ts > arrived_at) AS n_ahead
FROM decoded GROUP BY ALL
"""

STREAM_CONGESTION_ALERTS = f"""
WITH {ARRIVAL_MINUTES_CTE},
changes AS (
    SELECT monitor_id, minute_ts, verdict, speed AS avg_speed FROM minutes
    QUALIFY verdict != lag(verdict, 1, 'free') OVER (PARTITION BY monitor_id ORDER BY minute_ts)
)
SELECT *, lag(minute_ts) OVER (PARTITION BY monitor_id ORDER BY minute_ts) AS previous_change
FROM changes
"""

STREAM_SILENT_MONITORS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT monitor_id, arrived_at AS last_seen,
       lead(arrived_at) OVER (PARTITION BY monitor_id ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT monitor_id, arrived_at FROM valid)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM decoded))
        > last_seen + INTERVAL 180 SECOND
"""

STREAM_LATEST_STATE = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT monitor_id, date_trunc('minute', if(ts <= arrived_at, ts, arrived_at)) AS minute_ts,
       count(*) AS vehicle_count, avg(speed) AS avg_speed,
       CASE WHEN avg_speed < 30 THEN 'congested' ELSE 'free' END AS verdict
FROM valid GROUP BY monitor_id, minute_ts
QUALIFY minute_ts = max(minute_ts) OVER (PARTITION BY monitor_id)
"""

_LIVE_FORECASTS_CTE = f"""{ARRIVAL_MINUTES_CTE}, {MODEL_RUNS_CTE},
wanted AS (
    SELECT DISTINCT target_id, run_id, monitors, model_path,
           minute_ts + INTERVAL 1 MINUTE AS minute_ts
    FROM (SELECT *, unnest(monitors) AS monitor_id FROM current_runs)
    JOIN minutes USING (monitor_id)
), {FEATURE_VECTORS_CTE}, {SCORED_CTE},
forecasts AS (
    SELECT target_id, minute_ts, run_id, prediction, verdict FROM scored WHERE prediction NOT NULL
)"""

STREAM_FORECASTS = f"WITH {_LIVE_FORECASTS_CTE} SELECT * FROM forecasts"

STREAM_FORECAST_ACCURACY = f"""
WITH {_LIVE_FORECASTS_CTE}
SELECT target_id, time_bucket(INTERVAL 15 MINUTE, f.minute_ts) AS window_start,
       count(*) AS n_forecasts, count(class) AS n_scored,
       count(*) FILTER (prediction = class) AS n_correct,
       count(*) FILTER (class < 3 AND prediction >= 3) AS n_missed_jams,
       n_correct / nullif(n_scored, 0) AS accuracy
FROM forecasts f LEFT JOIN minutes m ON monitor_id = target_id AND m.minute_ts = f.minute_ts
GROUP BY target_id, window_start
"""

STREAM_ANSWER_REQUESTS = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
requests AS (
    SELECT request_id, q.target_id, time_text, arg_max(run_id, (trained_at, run_id)) AS run_id
    FROM forecast_requests q LEFT JOIN runs r
      ON r.target_id = q.target_id AND epoch_us(trained_at) <= epoch_us(asked_at)
    GROUP BY ALL
), {ANSWERS_CTE}
"""
