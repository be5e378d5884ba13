"""DuckDB SQL equivalents of the pipeline stages whose results are exactly reproducible."""

from roadcast.plans.common_sql import (
    ARRIVAL_MINUTES_CTE,
    DECODED_MESSAGES_CTE,
    HASH_DUMP_CTE,
    NEIGHBOUR_LISTS_CTE,
    READING_MINUTES_CTE,
    MODEL_RUNS_CTE,
    SAMPLES_CTE,
    SCORED_CTE,
    MINUTE_STORE_CTE,
    STORED_MINUTES_CTE,
    FORECAST_SCHEDULE_CTE,
    HAS_VALID_WEIGHTS,
    FEATURE_VECTORS_CTE,
)
from roadcast.plans.streams_sql import PUBLISH_READINGS

ENCODE_READINGS = PUBLISH_READINGS

READ_MESSAGES = f"WITH {DECODED_MESSAGES_CTE} SELECT message_id, payload, ts, arrived_at FROM decoded"

PROJECT_READINGS = f"WITH {DECODED_MESSAGES_CTE} SELECT message_id, ts, arrived_at, monitor_id, speed FROM valid"

MINUTE_STATS = f"WITH {READING_MINUTES_CTE} SELECT * FROM totals"

STREAM_MINUTE_STATS = MINUTE_STATS

RUN_INGEST = f"WITH {ARRIVAL_MINUTES_CTE} SELECT * FROM totals"

DROP_EMPTY_WINDOWS = """
SELECT monitor_id, make_timestamp(epoch_us(minute_ts)) AS minute_ts, speed_sum, vehicle_count,
       write_id
FROM minute_writes WHERE vehicle_count > 0
"""

UPSERT_MINUTE_STATS = f"""
WITH {MINUTE_STORE_CTE} SELECT monitor_id, minute_ts, speed_sum, vehicle_count, write_id FROM stored
"""

TO_HASH_ROWS = f"""
WITH {READING_MINUTES_CTE}
SELECT strftime(minute_ts, '%Y%m%d_') || monitor_id AS hash_key,
       strftime(minute_ts, '%H%M') AS hash_field, speed_sum || '_' || vehicle_count AS hash_value
FROM totals
"""

FROM_HASH_ROWS = f"WITH {HASH_DUMP_CTE} SELECT * FROM dumped"

SCAN_MINUTE_STATS = f"""
WITH {HASH_DUMP_CTE}
SELECT * FROM dumped SEMI JOIN neighbours USING (monitor_id)
WHERE minute_ts BETWEEN '2025-03-12 23:20:00' AND '2025-03-13 00:20:00'
"""

AVERAGE_SPEED = f"""
WITH {STORED_MINUTES_CTE}
SELECT monitor_id, minute_ts, speed_sum, vehicle_count, speed AS avg_speed FROM minutes
"""

SPEED_CLASS = f"""
WITH {STORED_MINUTES_CTE}
SELECT monitor_id, minute_ts, speed AS avg_speed, class AS speed_class FROM minutes
"""

CONGESTION_VERDICT = f"""
WITH {STORED_MINUTES_CTE} SELECT monitor_id, minute_ts, class AS speed_class, verdict FROM minutes
"""

FORECAST_REQUESTS = (
    f"WITH {FORECAST_SCHEDULE_CTE} SELECT target_id, minute_ts FROM timetable"
)

EXPAND_NEIGHBOURS = f"""
WITH {MODEL_RUNS_CTE}
SELECT target_id, run_id, unnest(range(len(monitors)))::INTEGER AS pos,
       unnest(monitors) AS monitor_id
FROM current_runs
"""

LAGGED_SPEEDS = f"""
WITH {STORED_MINUTES_CTE},
members AS (
    SELECT target_id, monitor_id FROM neighbours UNION SELECT target_id, target_id FROM neighbours
),
blocks AS (
    SELECT DISTINCT target_id,
           date_trunc('hour', minute_ts + to_minutes(unnest([0, 3]))) AS block_start
    FROM members JOIN minutes USING (monitor_id)
),
slots AS (
    SELECT *, block_start + to_minutes(unnest(range(-3, 60))) AS minute_ts
    FROM blocks JOIN neighbours USING (target_id)
)
SELECT target_id, block_start, list(speed ORDER BY minute_ts, pos) AS speeds
FROM slots LEFT JOIN minutes USING (monitor_id, minute_ts) GROUP BY ALL
"""

FILL_MISSING_SPEED = f"""
SELECT * REPLACE ([coalesce(speed, 60) FOR speed IN speeds] AS speeds) FROM ({LAGGED_SPEEDS})
"""

ASSEMBLE_FEATURES = f"""
WITH {STORED_MINUTES_CTE}, {FORECAST_SCHEDULE_CTE}, wanted AS (SELECT * FROM timetable), {FEATURE_VECTORS_CTE}
SELECT target_id, minute_ts, features, n_filled FROM vectors
"""

ATTACH_LABEL = f"""
WITH {STORED_MINUTES_CTE}, {SAMPLES_CTE} SELECT target_id, minute_ts, features, label FROM vectors
"""

TRAINING_RANGE = f"""
WITH {STORED_MINUTES_CTE}, {SAMPLES_CTE}
SELECT target_id, minute_ts, label
FROM wanted WHERE minute_ts BETWEEN '2025-03-12 23:23:00' AND '2025-03-13 00:20:00'
"""

ACCEPT_MODELS = f"WITH {MODEL_RUNS_CTE} SELECT * FROM runs"

LOAD_MODELS = f"""
WITH {MODEL_RUNS_CTE}
SELECT target_id, run_id, trained_at, monitors, weights
FROM current_runs JOIN saved_models USING (model_path) WHERE {HAS_VALID_WEIGHTS}
"""

RESOLVE_MODELS = f"""
WITH {MODEL_RUNS_CTE}
SELECT DISTINCT target_id, request_id, run_id
FROM forecast_requests LEFT JOIN current_runs USING (target_id)
"""

SCORE_FEATURES = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
wanted AS (
    SELECT target_id, monitors, model_path, minute_ts, class AS label
    FROM current_runs JOIN minutes ON monitor_id = target_id
), {FEATURE_VECTORS_CTE}, {SCORED_CTE}
SELECT target_id, minute_ts, prediction, label FROM scored WHERE prediction IS NOT NULL
"""

MODEL_ACCURACY = f"""
SELECT target_id, count(*) AS n_test, avg((prediction = label)::INTEGER) AS accuracy
FROM ({SCORE_FEATURES}) GROUP BY target_id
"""

FORECAST = f"""
WITH {STORED_MINUTES_CTE}, {NEIGHBOUR_LISTS_CTE}, {MODEL_RUNS_CTE},
wanted AS (
    SELECT target_id, coalesce(r.monitors, l.monitors) AS monitors, model_path,
           TIMESTAMP '2025-03-13 00:21:00' AS minute_ts
    FROM lists l LEFT JOIN current_runs r USING (target_id)
), {FEATURE_VECTORS_CTE}, {SCORED_CTE}
SELECT target_id, minute_ts, n_filled, prediction, verdict FROM scored
"""
