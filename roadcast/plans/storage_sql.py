"""DuckDB SQL equivalents of the storage job outputs."""

from roadcast.plans.common_sql import (
    DECODED_MESSAGES_CTE,
    HASH_DUMP_CTE,
    READING_MINUTES_CTE,
    MINUTE_STORE_CTE,
    STORED_MINUTES_CTE,
)

DECODE_MESSAGES = f"WITH {DECODED_MESSAGES_CTE} SELECT message_id, status, monitor_id, speed FROM decoded"

SCAN_MINUTE_STORE = f"""
WITH {STORED_MINUTES_CTE}
SELECT monitor_id, minute_ts, speed_sum, vehicle_count, speed AS avg_speed
FROM minutes SEMI JOIN neighbours USING (monitor_id)
WHERE minute_ts BETWEEN '2025-03-12 23:20:00' AND '2025-03-13 00:20:00'
"""

COMPACT_MINUTE_STORE = f"""
WITH {MINUTE_STORE_CTE}
SELECT monitor_id, minute_ts, minute_ts::DATE AS stat_date, write_id, speed_sum, vehicle_count,
       n_writes
FROM stored
"""

BACKFILL_MINUTE_STORE = f"""
WITH {MINUTE_STORE_CTE}, {READING_MINUTES_CTE}
SELECT monitor_id, minute_ts, coalesce(r.speed_sum, s.speed_sum) AS speed_sum,
       coalesce(r.vehicle_count, s.vehicle_count) AS vehicle_count,
       CASE WHEN r.speed_sum IS NULL THEN 'kept' WHEN s.speed_sum IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM stored s FULL JOIN minutes r USING (monitor_id, minute_ts)
"""

APPLY_LATE_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE}, {STORED_MINUTES_CTE},
late AS (
    SELECT monitor_id, date_trunc('minute', ts) AS minute_ts, count(*) AS n_late,
           sum(speed) AS late_sum
    FROM valid WHERE arrived_at > ts + INTERVAL 120 SECOND GROUP BY ALL
),
corrected AS (
    SELECT monitor_id, minute_ts, n_late, (late_sum + coalesce(speed_sum, 0))::BIGINT AS speed_sum,
           n_late + coalesce(vehicle_count, 0) AS vehicle_count, verdict AS old_verdict
    FROM late LEFT JOIN minutes USING (monitor_id, minute_ts)
)
SELECT *, CASE WHEN speed_sum / vehicle_count < 30 THEN 'congested' ELSE 'free' END AS new_verdict
FROM corrected
"""

EXPORT_HASH_ROWS = f"""
WITH {MINUTE_STORE_CTE}
SELECT strftime(minute_ts, '%Y%m%d_') || monitor_id AS hash_key,
       strftime(minute_ts, '%H%M') AS hash_field, speed_sum || '_' || vehicle_count AS hash_value
FROM stored
"""

IMPORT_HASH_ROWS = (
    f"WITH {HASH_DUMP_CTE} SELECT *, speed_sum / vehicle_count AS avg_speed FROM dumped"
)

MIGRATE_HASH_STORE = f"""
WITH {STORED_MINUTES_CTE}, {HASH_DUMP_CTE}
SELECT monitor_id, minute_ts, coalesce(s.speed_sum, d.speed_sum) AS speed_sum,
       coalesce(s.vehicle_count, d.vehicle_count) AS vehicle_count,
       CASE WHEN d.speed_sum IS NULL THEN 'store' WHEN s.speed_sum IS NULL THEN 'hash'
            ELSE 'both' END AS origin,
       CASE WHEN origin = 'both'
            THEN class != least(6, greatest(0, floor(d.speed_sum / d.vehicle_count / 10)))
       END AS class_differs
FROM minutes s FULL JOIN dumped d USING (monitor_id, minute_ts)
"""

# Shanghai has been eight hours ahead of UTC all year since 1992.
REZONE_HASH_STORE = f"""
WITH {HASH_DUMP_CTE},
moved AS (
    SELECT monitor_id, minute_ts - INTERVAL 481 MINUTES AS start,
           strftime(minute_ts, '%Y%m%d_') || monitor_id AS old_key,
           strftime(minute_ts, '%H%M') AS old_field
    FROM dumped
)
SELECT strftime(start, '%Y%m%d_') || monitor_id AS hash_key, strftime(start, '%H%M') AS hash_field,
       hash_value, old_key, old_field
FROM moved JOIN hash_rows h ON h.hash_key = old_key AND h.hash_field = old_field
UNION ALL
SELECT *, hash_key, hash_field FROM hash_rows WHERE hash_key = 'model'
"""
