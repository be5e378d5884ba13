"""DuckDB SQL equivalents of the neighbour list and sample queries."""

from roadcast.plans.common_sql import (
    NEIGHBOUR_LISTS_CTE,
    SAMPLES_CTE,
    STORED_MINUTES_CTE,
)

VALIDATE_NEIGHBOURS = f"""
WITH {NEIGHBOUR_LISTS_CTE},
silent AS (
    SELECT target_id, list(DISTINCT monitor_id ORDER BY monitor_id) AS ids
    FROM neighbours ANTI JOIN minute_writes USING (monitor_id) GROUP BY target_id
)
SELECT target_id, monitors, n_self::INTEGER AS n_self,
       (len(monitors) - len(list_distinct(monitors)))::INTEGER AS n_repeats,
       coalesce(ids, []) AS silent_monitors, n_self = 1 AS trainable
FROM lists LEFT JOIN silent USING (target_id)
"""

NEIGHBOUR_LAG_CORRELATION = f"""
WITH {STORED_MINUTES_CTE},
lagged AS (SELECT target_id, pos, unnest([1, 2, 3]) AS lag_minutes, monitor_id FROM neighbours),
measured AS (
    SELECT target_id, pos, lag_minutes, count(*) AS n,
           CASE WHEN count(DISTINCT own.speed) > 1 AND count(DISTINCT other.speed) > 1
                THEN corr(own.speed, other.speed) END AS correlation
    FROM lagged
    JOIN minutes own ON own.monitor_id = target_id
    JOIN minutes other ON other.monitor_id = lagged.monitor_id
                      AND other.minute_ts = own.minute_ts - to_minutes(lag_minutes)
    GROUP BY ALL
)
SELECT lagged.*, coalesce(n, 0) AS n_pairs, correlation
FROM lagged LEFT JOIN measured USING (target_id, pos, lag_minutes)
"""

BUILD_SAMPLES = f"""
WITH {STORED_MINUTES_CTE}, {SAMPLES_CTE}
SELECT target_id, minute_ts, features, label
FROM vectors WHERE minute_ts BETWEEN '2025-03-12 23:23:00' AND '2025-03-13 00:20:00'
"""

SPLIT_SAMPLES = f"""
WITH {STORED_MINUTES_CTE}, {SAMPLES_CTE}
SELECT target_id, minute_ts, label,
       ('0x' || md5(concat_ws('|', 11, target_id, epoch(minute_ts)::BIGINT))[:8])::BIGINT
           / 2 ** 32 < 0.6 AS is_train
FROM wanted
"""

SAMPLE_QUALITY = f"""
WITH {STORED_MINUTES_CTE}, {SAMPLES_CTE}
SELECT target_id, minute_ts::DATE AS stat_date, count(*) AS n_samples,
       [{", ".join(f"count(*) FILTER (label = {label})" for label in range(7))}] AS label_counts,
       sum(n_filled) / sum(len(features)) AS filled_share,
       count(*) FILTER (n_filled = len(features)) AS n_blind
FROM vectors GROUP BY target_id, stat_date
"""

CLASS_TRANSITIONS = f"""
WITH {STORED_MINUTES_CTE},
counts AS (
    SELECT a.monitor_id, a.class AS from_class, b.class AS to_class, count(*) AS n_transitions
    FROM minutes a JOIN minutes b
      ON b.monitor_id = a.monitor_id AND b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
    GROUP BY ALL
)
SELECT *, n_transitions / sum(n_transitions) OVER origin AS probability,
       row_number() OVER (origin ORDER BY n_transitions DESC, to_class) = 1 AS is_likeliest
FROM counts WINDOW origin AS (PARTITION BY monitor_id, from_class)
"""

# The report contents, excluding the text lines because their numeric precision varies by engine.
REPORTED_SAMPLES = f"""
WITH {STORED_MINUTES_CTE}, {SAMPLES_CTE},
last_runs AS (
    SELECT target_id, first(accuracy ORDER BY trained_at DESC, run_id DESC) AS accuracy
    FROM model_runs GROUP BY target_id
)
SELECT target_id, minute_ts, label, features, accuracy
FROM vectors LEFT JOIN last_runs USING (target_id)
"""
