"""Schemas of the datasets shared between jobs. Timestamps are UTC instants."""

# One row per vehicle passing a monitor. Speed is in km/h.
READINGS = "monitor_id STRING, speed INT, ts TIMESTAMP"

# Raw feed messages: `ts` is the producer's event time, `arrived_at` the consumer's arrival time.
MESSAGES = "message_id BIGINT, payload STRING, ts TIMESTAMP, arrived_at TIMESTAMP"

# Store sum and count rather than a mean, so that minute aggregates can be merged and corrected.
MINUTE_STATS = (
    "monitor_id STRING, minute_ts TIMESTAMP, speed_sum BIGINT, vehicle_count BIGINT"
)

# The minute store's write log. For each monitor and minute, the highest `write_id` is current.
MINUTE_WRITES = f"{MINUTE_STATS}, write_id BIGINT"

# One row per hash field in the key-value store.
HASH_ROWS = "hash_key STRING, hash_field STRING, hash_value STRING"

# Each target's ordered list of related monitors.
NEIGHBOURS = "target_id STRING, pos INT, monitor_id STRING"

# One row per target and training run, with the neighbour list that the run used.
MODEL_RUNS = (
    "run_id BIGINT, target_id STRING, trained_at TIMESTAMP, accuracy DOUBLE,"
    " model_path STRING, monitors ARRAY<STRING>"
)

# Registered runs also record their feature settings and training window length.
REGISTERED_RUNS = f"{MODEL_RUNS}, n_lags INT, n_hours INT, fill_speed DOUBLE"

# One row of weights per speed class, without an intercept.
WEIGHTS = "ARRAY<ARRAY<DOUBLE>>"
SAVED_MODELS = f"model_path STRING, weights {WEIGHTS}"

# User forecast requests. `time_text` is the requested minute as raw user input.
FORECAST_REQUESTS = (
    "request_id BIGINT, target_id STRING, time_text STRING, asked_at TIMESTAMP"
)
FORECAST_TIMES = "time_text STRING"
