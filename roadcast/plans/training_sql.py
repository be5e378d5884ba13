"""DuckDB SQL for the training inputs. A fitted model can only be validated by its loss."""

from roadcast.plans.common_sql import (
    ARRIVAL_MINUTES_CTE,
    HASH_DUMP_MINUTES_CTE,
    NEIGHBOUR_LISTS_CTE,
    MODEL_RUNS_CTE,
    SAMPLES_CTE,
    STORED_MINUTES_CTE,
    FEATURE_VECTORS_CTE,
)

_ALL_SAMPLES = (
    f"{SAMPLES_CTE} SELECT target_id, minute_ts, features, label FROM vectors"
)

STORED_SAMPLES = f"WITH {STORED_MINUTES_CTE}, {_ALL_SAMPLES}"
DUMPED_SAMPLES = f"WITH {HASH_DUMP_MINUTES_CTE}, {_ALL_SAMPLES}"
ARRIVAL_SAMPLES = f"WITH {ARRIVAL_MINUTES_CTE}, {_ALL_SAMPLES}"

STALENESS = f"""
WITH {NEIGHBOUR_LISTS_CTE}, {MODEL_RUNS_CTE},
serving AS (
    SELECT * FROM runs WHERE trained_at <= '2025-03-13 00:20:00'
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY trained_at DESC, run_id DESC) = 1
)
SELECT target_id, run_id AS old_run_id,
       CASE WHEN run_id IS NULL THEN 'no_model'
            WHEN lists.monitors != serving.monitors THEN 'list_changed'
            WHEN trained_at < '2025-03-12 23:20:00' THEN 'stale'
            ELSE 'fresh' END AS reason
FROM lists LEFT JOIN serving USING (target_id) WHERE n_self = 1
"""

# Features and actual class for the minute that the end-to-end pipeline forecasts.
NEXT_FEED_MINUTE = f"""
WITH {ARRIVAL_MINUTES_CTE}, {NEIGHBOUR_LISTS_CTE},
wanted AS (SELECT *, TIMESTAMP '2025-03-13 00:51:00' AS minute_ts FROM lists), {FEATURE_VECTORS_CTE}
SELECT target_id, features, class AS actual_class
FROM vectors v LEFT JOIN minutes m ON monitor_id = target_id AND m.minute_ts = v.minute_ts
"""
