"""DuckDB SQL equivalents of the model registry queries."""

from roadcast.plans.common_sql import (
    NEIGHBOUR_LISTS_CTE,
    MODEL_RUNS_CTE,
    HAS_VALID_WEIGHTS,
)

REGISTER_MODELS = f"""
WITH {MODEL_RUNS_CTE}
SELECT run_id, target_id, model_path, accuracy, trained_at AS valid_from,
       lead(trained_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
       coalesce(accuracy < lag(accuracy) OVER in_order, false) AS got_worse
FROM runs WINDOW in_order AS (PARTITION BY target_id ORDER BY trained_at, run_id)
"""

AUDIT_MODEL_STORE = f"""
WITH {MODEL_RUNS_CTE},
served AS (
    SELECT model_path FROM current_runs
    UNION SELECT hash_value FROM hash_rows WHERE hash_key = 'model'
),
named AS (SELECT model_path, list(3 * len(monitors)) AS widths FROM runs GROUP BY model_path),
paths AS (
    SELECT model_path FROM saved_models UNION SELECT model_path FROM runs UNION FROM served
)
SELECT paths.model_path,
       CASE WHEN paths.model_path IN (FROM served) THEN 'current'
            WHEN widths IS NOT NULL THEN 'superseded'
            ELSE 'orphan' END AS model_use,
       CASE WHEN saved.model_path IS NULL THEN 'missing'
            WHEN weights IS NULL THEN 'unreadable'
            WHEN len(weights) != 7 OR len(weights[1]) = 0 OR len(weights[1]) % 3 != 0
              OR list_unique(list_concat([len(w) FOR w IN weights], widths)) > 1 THEN 'bad_shape'
            WHEN list_bool_and([w = 0 FOR w IN flatten(weights)]) THEN 'all_zero'
            ELSE 'ok' END AS health
FROM paths LEFT JOIN saved_models saved USING (model_path) LEFT JOIN named USING (model_path)
WHERE paths.model_path IS NOT NULL
"""

NEIGHBOUR_LIST_DRIFT = f"""
WITH {NEIGHBOUR_LISTS_CTE}, {MODEL_RUNS_CTE}
SELECT target_id, run_id,
       CASE WHEN run_id IS NULL THEN 'no_model'
            WHEN l.monitors = r.monitors THEN 'same'
            WHEN len(l.monitors) != len(r.monitors) THEN 'resized'
            WHEN list_sort(l.monitors) = list_sort(r.monitors) THEN 'reordered'
            ELSE 'changed' END AS drift,
       CASE WHEN run_id IS NOT NULL THEN len(list_filter(list_zip(l.monitors, r.monitors),
            lambda pair: pair[1] IS DISTINCT FROM pair[2]))::INTEGER END AS n_changed
FROM lists l LEFT JOIN current_runs r USING (target_id)
"""

# The full output of the model store migration, excluding the new paths.
MIGRATED_MODELS = f"""
WITH {MODEL_RUNS_CTE}, {NEIGHBOUR_LISTS_CTE},
entries AS (
    SELECT target_id, trained_at, run_id, model_path, monitors FROM runs
    UNION ALL
    SELECT hash_field, NULL, NULL, hash_value, monitors
    FROM hash_rows LEFT JOIN lists ON target_id = hash_field WHERE hash_key = 'model'
),
judged AS (
    SELECT *, coalesce({HAS_VALID_WEIGHTS}, false) AS copied
    FROM entries LEFT JOIN saved_models USING (model_path)
)
SELECT target_id, row_number() OVER (target ORDER BY trained_at NULLS FIRST, run_id) AS version,
       version = count(*) OVER target AS is_current, run_id, model_path AS old_path,
       CASE WHEN weights IS NULL THEN 'missing' WHEN copied THEN 'copied' ELSE 'bad_shape' END
           AS outcome,
       if(copied, monitors, NULL) AS monitors, if(copied, 3, NULL) AS n_lags,
       if(copied, 60, NULL) AS fill_speed, if(copied, weights, NULL) AS weights
FROM judged WINDOW target AS (PARTITION BY target_id)
"""
