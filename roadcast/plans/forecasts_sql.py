"""DuckDB reference SQL for the forecast and evaluation queries."""

from roadcast.plans.common_sql import (
    REQUESTED_MINUTE_EXPR,
    HASH_DUMP_MINUTES_CTE,
    NEIGHBOUR_LISTS_CTE,
    MODEL_RUNS_CTE,
    SCORED_CTE,
    STORED_MINUTES_CTE,
    FORECAST_SCHEDULE_CTE,
    HAS_VALID_WEIGHTS,
    FEATURE_VECTORS_CTE,
)

FORECAST_FROM_HASH_STORE = f"""
WITH {HASH_DUMP_MINUTES_CTE}, {FORECAST_SCHEDULE_CTE},
wanted AS (
    SELECT timetable.*, hash_value AS model_path
    FROM timetable LEFT JOIN hash_rows ON hash_key = 'model' AND hash_field = target_id
), {FEATURE_VECTORS_CTE}, {SCORED_CTE}
SELECT target_id, minute_ts, model_path, prediction, verdict FROM scored
"""

REQUEST_FEATURES = f"""
WITH {STORED_MINUTES_CTE}, {NEIGHBOUR_LISTS_CTE},
wanted AS (
    SELECT target_id, monitors, {REQUESTED_MINUTE_EXPR} AS minute_ts,
           count(DISTINCT request_id) AS n_requests
    FROM forecast_requests JOIN lists USING (target_id) WHERE minute_ts IS NOT NULL GROUP BY ALL
), {FEATURE_VECTORS_CTE}
SELECT target_id, minute_ts, n_requests, features, n_filled FROM vectors
"""

# Answers each row of `requests`, which must have `request_id`, `target_id`, `time_text` and `run_id`.
ANSWERS_CTE = f"""
wanted AS (
    SELECT request_id, requests.target_id, {REQUESTED_MINUTE_EXPR} AS minute_ts, run_id, monitors, model_path
    FROM requests LEFT JOIN runs USING (run_id)
), {FEATURE_VECTORS_CTE}, {SCORED_CTE}
SELECT request_id, w.target_id, w.minute_ts, w.run_id,
       CASE WHEN w.minute_ts IS NULL THEN 'bad_time'
            WHEN w.run_id IS NULL THEN 'no_model'
            WHEN s.prediction IS NULL THEN 'bad_model'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN s.prediction END AS prediction,
       CASE WHEN status = 'ok' THEN s.verdict END AS verdict
FROM wanted w LEFT JOIN scored s USING (request_id)
"""

ANSWER_FORECAST_REQUESTS = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
requests AS (
    SELECT DISTINCT request_id, target_id, time_text, run_id
    FROM forecast_requests LEFT JOIN current_runs USING (target_id)
), {ANSWERS_CTE}
"""

_FORECAST_STEP_TEMPLATE = """
step_{step} AS MATERIALIZED (
    WITH minutes AS (FROM speeds_{before}),
    wanted AS (SELECT *, as_of + INTERVAL {step} MINUTE AS minute_ts FROM models),
    {vectors}, {scored}
    SELECT target_id, {step} AS step, minute_ts, prediction, verdict FROM scored
),
speeds_{step} AS MATERIALIZED (
    FROM speeds_{before}
    UNION ALL SELECT target_id, minute_ts, 10 * prediction + 5 FROM step_{step}
    UNION ALL SELECT monitor_id, minute_ts + INTERVAL {step} MINUTE, speed FROM held
)"""
_FORECAST_STEPS = range(1, 6)

MULTI_STEP_FORECAST = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
serving AS (
    SELECT target_id, monitors, model_path, TIMESTAMP '2025-03-13 00:20:00' AS as_of
    FROM runs WHERE trained_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC, run_id DESC) = 1
),
models AS (SELECT serving.* FROM serving JOIN saved_models USING (model_path) WHERE {HAS_VALID_WEIGHTS}),
speeds_0 AS MATERIALIZED (
    SELECT monitor_id, minute_ts, speed FROM minutes WHERE minute_ts <= '2025-03-13 00:20:00'
),
held AS (
    FROM speeds_0 ANTI JOIN models ON target_id = monitor_id WHERE minute_ts = '2025-03-13 00:20:00'
),
{",".join(_FORECAST_STEP_TEMPLATE.format(step=n, before=n - 1, vectors=FEATURE_VECTORS_CTE, scored=SCORED_CTE) for n in _FORECAST_STEPS)}
{" UNION ALL ".join(f"FROM step_{n}" for n in _FORECAST_STEPS)}
"""

BACKTEST_FORECASTS = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
wanted AS (
    SELECT target_id, minute_ts, run_id, monitors, model_path, class AS label
    FROM minutes JOIN runs ON target_id = monitor_id AND trained_at <= minute_ts
    QUALIFY row_number() OVER (
        PARTITION BY target_id, minute_ts ORDER BY trained_at DESC, run_id DESC) = 1
), {FEATURE_VECTORS_CTE}, {SCORED_CTE}
SELECT target_id, s.minute_ts, run_id, prediction, label, m.class AS previous_class
FROM scored s LEFT JOIN minutes m
  ON m.monitor_id = target_id AND m.minute_ts = s.minute_ts - INTERVAL 1 MINUTE
WHERE prediction IS NOT NULL
"""

LIVE_MODEL_ACCURACY = f"""
SELECT run_id, target_id, accuracy AS recorded_accuracy, count(*) AS n_forecasts,
       avg((prediction = label)::INTEGER) AS live_accuracy,
       avg(((prediction < 3) = (label < 3))::INTEGER) AS verdict_accuracy,
       avg((coalesce(previous_class, 6) = label)::INTEGER) AS baseline_accuracy
FROM ({BACKTEST_FORECASTS}) JOIN model_runs USING (run_id, target_id) GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT target_id, label, prediction, count(*) AS n_forecasts,
       count(*) / sum(count(*)) OVER (PARTITION BY target_id, label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY target_id, prediction) AS share_of_prediction
FROM ({BACKTEST_FORECASTS}) GROUP BY target_id, label, prediction
"""

VERDICT_QUALITY_BY_HOUR = f"""
SELECT date_trunc('hour', minute_ts) AS hour_ts, count(*) AS n_forecasts,
       count(*) FILTER (label < 3) AS n_jams, count(*) FILTER (prediction < 3) AS n_alarms,
       count(*) FILTER (label < 3 AND prediction < 3) AS n_hits,
       n_hits / nullif(n_alarms, 0) AS jam_precision, n_hits / nullif(n_jams, 0) AS jam_recall,
       count(*) FILTER (label < 3 AND previous_class >= 3) AS n_onsets,
       count(*) FILTER (label < 3 AND previous_class >= 3 AND prediction < 3) AS n_onsets_caught
FROM ({BACKTEST_FORECASTS}) GROUP BY hour_ts
"""

COMPARE_MODEL_VERSIONS = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
versions AS (SELECT runs.* FROM runs JOIN saved_models USING (model_path) WHERE {HAS_VALID_WEIGHTS}),
wanted AS (
    SELECT run_id, monitors, model_path, minute_ts, class AS label
    FROM versions JOIN minutes ON monitor_id = target_id
), {FEATURE_VECTORS_CTE}, {SCORED_CTE},
scores AS (
    SELECT run_id, target_id, count(label) AS n_samples,
           count(*) FILTER (prediction = label) AS n_correct, trained_at
    FROM versions LEFT JOIN scored USING (run_id) GROUP BY ALL
)
SELECT * EXCLUDE (trained_at),
       row_number() OVER (target ORDER BY trained_at DESC, run_id DESC) = 1 AS is_newest,
       row_number() OVER (target ORDER BY n_correct DESC, trained_at DESC, run_id DESC) = 1
           AS is_best
FROM scores WINDOW target AS (PARTITION BY target_id)
"""

MONITOR_FAILURE_IMPACT = f"""
WITH {STORED_MINUTES_CTE}, {MODEL_RUNS_CTE},
serving AS (
    SELECT current_runs.* FROM current_runs JOIN saved_models USING (model_path) WHERE {HAS_VALID_WEIGHTS}
),
listed AS (SELECT DISTINCT target_id, unnest(monitors) AS silent, run_id FROM serving),
measured AS (
    WITH wanted AS (
        SELECT target_id, monitors, model_path, minute_ts, speed < 30 AS is_jam
        FROM serving JOIN minutes ON monitor_id = target_id
    ), {FEATURE_VECTORS_CTE}, {SCORED_CTE}
    SELECT * EXCLUDE (margins, prediction, verdict), prediction < 3 AS is_alarm FROM scored
),
vectors AS (
    SELECT measured.* REPLACE (
               list_transform(measured.features, lambda x, i:
                   if(monitors[(i - 1) % len(monitors) + 1] = silent, 60, x)) AS features),
           silent
    FROM measured JOIN listed USING (target_id)
), {SCORED_CTE}
SELECT target_id, silent AS monitor_id, run_id, count(prediction) AS n_forecasts,
       count(*) FILTER (is_alarm != (prediction < 3)) AS n_flipped,
       count(*) FILTER (is_alarm AND is_jam) AS n_hits,
       count(*) FILTER (is_alarm AND is_jam AND prediction >= 3) AS n_hits_lost
FROM listed LEFT JOIN scored USING (target_id, silent) GROUP BY ALL
"""
