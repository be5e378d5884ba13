"""DuckDB reference SQL for the congestion queries."""

from roadcast.plans.common_sql import READING_MINUTES_CTE, STORED_MINUTES_CTE

CONGESTION_BY_MINUTE = f"""
WITH {READING_MINUTES_CTE}
SELECT monitor_id, minute_ts, speed_sum, vehicle_count, speed AS avg_speed, class AS speed_class,
       verdict
FROM minutes
"""

CONGESTION_EPISODES = f"""
WITH {STORED_MINUTES_CTE},
numbered AS (
    SELECT *, minute_ts - to_minutes(row_number() OVER in_order) AS episode
    FROM minutes WHERE speed < 30
    WINDOW in_order AS (PARTITION BY monitor_id ORDER BY minute_ts)
),
episodes AS (
    SELECT monitor_id, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute,
           count(*) AS n_minutes, sum(vehicle_count)::BIGINT AS vehicle_count,
           sum(speed_sum) / sum(vehicle_count) AS avg_speed, min(speed) AS min_speed
    FROM numbered GROUP BY monitor_id, episode
)
SELECT e.*, m.speed IS NOT NULL AS cleared
FROM episodes e LEFT JOIN minutes m
  ON m.monitor_id = e.monitor_id AND m.minute_ts = e.last_minute + INTERVAL 1 MINUTE
"""

SPEED_ROLLUPS = f"""
WITH {STORED_MINUTES_CTE},
grains AS (
    SELECT *, unnest(['quarter_hour', 'hour', 'day']) AS grain, unnest([15, 60, 1440]) AS length
    FROM minutes
)
SELECT monitor_id, grain, time_bucket(to_minutes(length), minute_ts) AS period_start,
       count(*) AS n_minutes, count(*) FILTER (speed < 30) AS n_congested,
       sum(speed_sum)::BIGINT AS speed_sum, sum(vehicle_count)::BIGINT AS vehicle_count,
       sum(speed_sum) / sum(vehicle_count) AS avg_speed
FROM grains GROUP BY ALL
"""

WORST_MONITORS_PER_DAY = f"""
WITH {STORED_MINUTES_CTE},
days AS (
    SELECT minute_ts::DATE AS stat_date, monitor_id, count(*) FILTER (speed < 30) AS n_congested,
           (sum(vehicle_count) FILTER (speed < 30))::BIGINT AS vehicles_held,
           n_congested / count(*) AS congested_share
    FROM minutes GROUP BY stat_date, monitor_id
)
SELECT stat_date, (row_number() OVER worst)::INTEGER AS day_rank, * EXCLUDE (stat_date)
FROM days WHERE n_congested > 0
WINDOW worst AS (PARTITION BY stat_date ORDER BY n_congested DESC, vehicles_held DESC, monitor_id)
QUALIFY day_rank <= 10
"""

TIME_OF_DAY_PROFILE = f"""
WITH {STORED_MINUTES_CTE}
SELECT monitor_id, (hour(minute_ts) * 4 + minute(minute_ts) // 15)::INTEGER AS slot,
       count(DISTINCT minute_ts::DATE) AS n_days,
       count(DISTINCT minute_ts::DATE) FILTER (speed < 30) AS n_jam_days,
       sum(speed_sum) / sum(vehicle_count) AS avg_speed,
       avg((speed < 30)::INTEGER) AS congested_share
FROM minutes GROUP BY ALL
"""

UNUSUAL_SLOWDOWNS = f"""
WITH {STORED_MINUTES_CTE},
hours AS (SELECT *, date_trunc('hour', minute_ts) AS hour_ts FROM minutes),
baselines AS (
    SELECT now.monitor_id, now.hour_ts, count(*) AS n_baseline,
           list(speed ORDER BY speed)[(count(*) + 1) // 2] AS usual_speed
    FROM (SELECT DISTINCT monitor_id, hour_ts FROM hours) now JOIN hours earlier
      ON earlier.monitor_id = now.monitor_id AND hour(earlier.hour_ts) = hour(now.hour_ts)
     AND earlier.hour_ts < now.hour_ts
    GROUP BY now.monitor_id, now.hour_ts
)
SELECT monitor_id, minute_ts, speed AS avg_speed, usual_speed, n_baseline
FROM hours JOIN baselines USING (monitor_id, hour_ts) WHERE speed < usual_speed / 2
"""

CORRIDOR_CONGESTION = f"""
WITH {STORED_MINUTES_CTE},
members AS (
    SELECT *, (count(*) OVER (PARTITION BY target_id))::INTEGER AS n_monitors
    FROM (SELECT DISTINCT target_id, monitor_id FROM neighbours)
)
SELECT target_id, minute_ts, n_monitors, count(*)::INTEGER AS n_reporting,
       (count(*) FILTER (speed < 30))::INTEGER AS n_congested,
       sum(speed_sum) / sum(vehicle_count) AS avg_speed,
       first(monitor_id ORDER BY speed, monitor_id) AS slowest_id
FROM members JOIN minutes USING (monitor_id) GROUP BY ALL
"""

NETWORK_CONGESTION = f"""
WITH {STORED_MINUTES_CTE}
SELECT minute_ts, count(*) AS n_reporting,
       [{", ".join(f"count(*) FILTER (class = {speed_class})" for speed_class in range(7))}] AS class_counts,
       avg((class < 3)::INTEGER) AS congested_share, sum(vehicle_count)::BIGINT AS vehicle_count,
       sum(speed_sum) / sum(vehicle_count) AS avg_speed
FROM minutes GROUP BY minute_ts
"""

ROAD_GROUPS = """
WITH RECURSIVE links(a, b) AS (
    SELECT target_id, monitor_id FROM neighbours UNION SELECT monitor_id, target_id FROM neighbours
),
reach(a, b) AS (
    SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS monitor_id, min(b) AS group_id, count(*) AS n_monitors,
       count(*) FILTER (b IN (SELECT target_id FROM neighbours)) AS n_targets
FROM reach GROUP BY a
"""

JAM_CLUSTERS = f"""
WITH RECURSIVE {STORED_MINUTES_CTE},
cells AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY minute_ts, monitor_id) AS cell
    FROM minutes WHERE speed < 30
),
links(a, b) AS (
    SELECT * FROM (
        SELECT target_id, monitor_id FROM neighbours
        UNION SELECT monitor_id, target_id FROM neighbours
        UNION SELECT monitor_id, monitor_id FROM cells
    )
),
near AS (
    SELECT cell, b AS monitor_id, minute_ts + to_minutes(unnest([-1, 0, 1])) AS minute_ts
    FROM cells JOIN links ON a = monitor_id
),
touches AS MATERIALIZED (
    SELECT near.cell AS a, cells.cell AS b FROM near JOIN cells USING (monitor_id, minute_ts)
),
reach(jam, cell) AS (
    SELECT a, a FROM touches GROUP BY a HAVING a = min(b)
    UNION SELECT jam, b FROM reach JOIN touches ON a = cell
)
SELECT arg_min(monitor_id, cell) AS origin_id, min(minute_ts) AS first_minute,
       max(minute_ts) AS last_minute, count(*) AS n_cells,
       count(DISTINCT monitor_id) AS n_monitors, sum(vehicle_count)::BIGINT AS vehicle_count
FROM cells JOIN (SELECT cell, min(jam) AS jam FROM reach GROUP BY cell) USING (cell)
GROUP BY jam
"""

JAM_PROPAGATION = f"""
WITH {STORED_MINUTES_CTE},
onsets AS (
    SELECT b.monitor_id, b.minute_ts
    FROM minutes a JOIN minutes b
      ON b.monitor_id = a.monitor_id AND b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
    WHERE a.speed >= 30 AND b.speed < 30
),
links AS (SELECT DISTINCT target_id, monitor_id FROM neighbours WHERE target_id != monitor_id),
leads AS (
    SELECT links.*, own.minute_ts, max(date_diff('minute', other.minute_ts, own.minute_ts)) AS lead
    FROM links JOIN onsets own ON own.monitor_id = target_id
    LEFT JOIN onsets other ON other.monitor_id = links.monitor_id
         AND date_diff('minute', other.minute_ts, own.minute_ts) BETWEEN 1 AND 3
    GROUP BY ALL
)
SELECT target_id, monitor_id, count(*) AS n_onsets, count(lead) AS n_warned,
       n_warned / n_onsets AS warned_share, avg(lead) AS lead_minutes
FROM leads GROUP BY target_id, monitor_id
"""

# The exact set of qualifying pairs. Neighbour discovery is approximate and may miss a few.
ALL_SIMILAR_PAIRS = f"""
WITH {STORED_MINUTES_CTE},
jams AS (
    SELECT monitor_id, minute_ts, count(*) OVER (PARTITION BY monitor_id) AS n
    FROM minutes WHERE speed < 30
),
pairs AS (
    SELECT f.monitor_id AS follower_id, l.monitor_id AS leader_id,
           count(*) / (f.n + l.n - count(*)) AS similarity
    FROM jams f JOIN jams l
      ON f.minute_ts = l.minute_ts + INTERVAL 1 MINUTE AND f.monitor_id != l.monitor_id
    GROUP BY f.monitor_id, l.monitor_id, f.n, l.n
)
SELECT *, (follower_id, leader_id) IN (SELECT (target_id, monitor_id) FROM neighbours) AS listed
FROM pairs WHERE similarity >= 0.6
"""
