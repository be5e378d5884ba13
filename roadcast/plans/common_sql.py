"""Common table expressions shared by the DuckDB reference queries.

Timestamps are converted to naive UTC first, so results do not depend on the session time zone.
"""

READINGS_CTE = """
readings AS (
    SELECT monitor_id, speed, make_timestamp(epoch_us(ts)) AS ts
    FROM speed_readings
    WHERE monitor_id IS NOT NULL AND speed IS NOT NULL AND ts IS NOT NULL
)"""

DECODED_MESSAGES_CTE = r"""
message_fields AS (
    SELECT message_id, payload,
           make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN json_valid(payload) THEN payload END AS document,
           document ->> '$.monitor_id' AS id_text,
           document ->> '$.speed' AS speed_text,
           CASE WHEN regexp_full_match(speed_text, '[+-]?[0-9]+')
                THEN try_cast(speed_text AS INTEGER) END AS number
    FROM monitor_messages
),
decoded AS (
    SELECT message_id, payload, ts, arrived_at,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN id_text IS NULL THEN 'no_monitor'
                WHEN speed_text IS NULL THEN 'no_speed'
                WHEN number IS NULL THEN 'bad_speed'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN id_text END AS monitor_id,
           CASE WHEN status = 'ok' THEN number END AS speed
    FROM message_fields
),
valid AS (SELECT * FROM decoded WHERE status = 'ok')"""

_MINUTES_CTE = """
minutes AS (
    SELECT *, speed_sum / vehicle_count AS speed,
           least(6, greatest(0, floor(speed / 10)))::INTEGER AS class,
           CASE WHEN speed < 30 THEN 'congested' ELSE 'free' END AS verdict
    FROM totals
)"""

MINUTE_STORE_CTE = """
stored AS (
    SELECT monitor_id, make_timestamp(epoch_us(minute_ts)) AS minute_ts, write_id,
           speed_sum, vehicle_count, count(*) OVER same_minute AS n_writes
    FROM minute_writes
    WINDOW same_minute AS (PARTITION BY monitor_id, minute_ts)
    QUALIFY write_id = max(write_id) OVER same_minute AND vehicle_count > 0
)"""

HASH_DUMP_CTE = """
dumped AS (
    SELECT hash_key[10:] AS monitor_id,
           try_strptime(hash_key[:8] || hash_field, '%Y%m%d%H%M') AS minute_ts,
           try_cast(split_part(hash_value, '_', 1) AS BIGINT) AS speed_sum,
           try_cast(split_part(hash_value, '_', 2) AS BIGINT) AS vehicle_count
    FROM hash_rows
    WHERE regexp_matches(hash_key, '^[0-9]{8}_') AND regexp_full_match(hash_field, '[0-9]{4}')
      AND regexp_full_match(hash_value, '-?[0-9]+_[0-9]+')
      AND minute_ts IS NOT NULL AND speed_sum IS NOT NULL AND vehicle_count > 0
)"""

# Each of these four defines `minutes`, with a speed, a class and a verdict per monitor and minute.
STORED_MINUTES_CTE = (
    f"{MINUTE_STORE_CTE}, totals AS (SELECT * FROM stored), {_MINUTES_CTE}"
)
HASH_DUMP_MINUTES_CTE = (
    f"{HASH_DUMP_CTE}, totals AS (SELECT * FROM dumped), {_MINUTES_CTE}"
)
READING_MINUTES_CTE = f"""{READINGS_CTE},
totals AS (
    SELECT monitor_id, date_trunc('minute', ts) AS minute_ts,
           sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
    FROM readings GROUP BY ALL
), {_MINUTES_CTE}"""
ARRIVAL_MINUTES_CTE = f"""{DECODED_MESSAGES_CTE},
totals AS (
    SELECT monitor_id, date_trunc('minute', arrived_at) AS minute_ts,
           sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
    FROM valid GROUP BY ALL
), {_MINUTES_CTE}"""

NEIGHBOUR_LISTS_CTE = """
lists AS (
    SELECT target_id, list(monitor_id ORDER BY pos) AS monitors,
           count(*) FILTER (monitor_id = target_id) AS n_self
    FROM neighbours GROUP BY target_id
)"""

MODEL_RUNS_CTE = """
runs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(trained_at)) AS trained_at)
    FROM model_runs WHERE accuracy > 0
),
current_runs AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC, run_id DESC) = 1
)"""

REQUESTED_MINUTE_EXPR = """
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_text, '%Y-%m-%d %H:%M') END"""

FORECAST_SCHEDULE_CTE = f"""{NEIGHBOUR_LISTS_CTE},
times AS (SELECT DISTINCT {REQUESTED_MINUTE_EXPR} AS minute_ts FROM forecast_times WHERE minute_ts NOT NULL),
timetable AS (
    SELECT target_id, monitors, unnest((SELECT list(minute_ts) FROM times)) AS minute_ts FROM lists
)"""

# Adds `features` and `n_filled` to the distinct rows of `wanted` by looking up every neighbour at
# every lag. `wanted` must have the columns `monitors` and `minute_ts`.
FEATURE_VECTORS_CTE = """
lookups AS (
    SELECT *, unnest([3, 2, 1]) AS lag
    FROM (SELECT *, unnest(range(1, len(monitors) + 1)) AS place FROM wanted)
),
vectors AS (
    SELECT l.* EXCLUDE (lag, place),
           list(coalesce(m.speed, 60) ORDER BY l.lag DESC, l.place) AS features,
           (count(*) - count(m.speed))::INTEGER AS n_filled
    FROM lookups l LEFT JOIN minutes m
      ON m.monitor_id = l.monitors[l.place] AND m.minute_ts = l.minute_ts - to_minutes(l.lag)
    GROUP BY ALL
)"""

SAMPLES_CTE = f"""{NEIGHBOUR_LISTS_CTE},
wanted AS (
    SELECT target_id, monitors, minute_ts, class AS label
    FROM lists JOIN minutes ON monitor_id = target_id WHERE n_self = 1
), {FEATURE_VECTORS_CTE}"""

HAS_VALID_WEIGHTS = """
    (len(weights) = 7 AND list_bool_and([len(w) = 3 * len(monitors) FOR w IN weights]))"""

# Adds `prediction` and `verdict` to `vectors`, which must have a `model_path` column.
SCORED_CTE = f"""
scored AS (
    SELECT vectors.*,
           CASE WHEN {HAS_VALID_WEIGHTS} THEN list_transform(weights, lambda w:
               list_sum(list_transform(features, lambda x, i: x * w[i]))) END AS margins,
           list_position(margins, list_max(margins)) - 1 AS prediction,
           CASE WHEN prediction >= 3 THEN 'free' WHEN prediction < 3 THEN 'congested' END AS verdict
    FROM vectors LEFT JOIN saved_models USING (model_path)
)"""
