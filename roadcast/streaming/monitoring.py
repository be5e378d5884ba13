"""Live views of the feed: smoothed speeds, alerts, silent monitors, a status board and feed health.

Messages are always pre-aggregated per monitor and minute before the shuffle, so a high-volume
monitor does not cause skew. All state is kept in Spark's state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadcast.defaults import LAGS
from roadcast.functions.clock import MINUTE
from roadcast.functions.speed import speed_verdict
from roadcast.functions.sql import aggregate
from roadcast.operators.messages import is_ahead, is_late
from roadcast.operators.minutes import MINUTE_KEY, average_speed
from roadcast.schemas import MINUTE_STATS
from roadcast.sources.tables import UpsertTable
from roadcast.streaming import monitor_state
from roadcast.streaming.heartbeats import IS_HEARTBEAT
from roadcast.streaming.runner import Run
from roadcast.streaming.windows import aggregate_monitor_windows, compute_window_speeds
from roadcast.workspace import settings

_VERDICT_EXPR = f"{speed_verdict('avg_speed')} AS verdict"

# Spark defaults to radix sort for numeric keys such as `monitor_group`, which uses more memory.
_LOW_MEMORY_SORT_CONF = {"spark.sql.sort.enableRadixSort": False}


def sliding_speed_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `sliding_speed`."""
    schema = (
        "monitor_id STRING, window_start TIMESTAMP, vehicle_count BIGINT,"
        " avg_speed DOUBLE, verdict STRING"
    )
    return UpsertTable(
        spark, path, schema, ["monitor_id", "window_start"], dated_by="window_start"
    )


def sliding_speed(
    messages: DataFrame, speeds: UpsertTable, run: Run, n_minutes: int = LAGS
) -> StreamingQuery:
    """Upsert each monitor's mean speed and verdict in `n_minutes` windows sliding by one minute."""
    windows = compute_window_speeds(messages, n_minutes).selectExpr("*", _VERDICT_EXPR)
    return run.upsert_into(windows, speeds, "update")


def feed_health_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `feed_health`."""
    schema = (
        "minute_ts TIMESTAMP, n_messages BIGINT, n_invalid BIGINT, n_monitors BIGINT,"
        " n_untimed BIGINT, n_late BIGINT, n_ahead BIGINT"
    )
    return UpsertTable(spark, path, schema, ["minute_ts"], dated_by="minute_ts")


def feed_health(messages: DataFrame, health: UpsertTable, run: Run) -> StreamingQuery:
    """Count messages, invalid payloads, monitors and timestamp anomalies as each minute closes.

    Aggregating per monitor first gives an exact distinct count without keeping a growing set.
    """
    predicates = {
        "n_messages": f"NOT {IS_HEARTBEAT}",
        "n_invalid": f"status != 'ok' AND NOT {IS_HEARTBEAT}",
        "n_untimed": "ts IS NULL",
        "n_late": is_late(),
        "n_ahead": is_ahead(),
    }
    per_monitor = aggregate_monitor_windows(
        messages,
        1,
        *(f"count_if({predicate}) AS {name}" for name, predicate in predicates.items()),
    )
    per_minute = aggregate(
        per_monitor,
        ["window"],
        "count(monitor_id) AS n_monitors",
        *(f"sum({name}) AS {name}" for name in predicates),
    ).where("n_messages > 0")
    return run.upsert_into(
        per_minute.selectExpr("*", "window.start AS minute_ts"), health, "append"
    )


def alerts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `congestion_alerts`."""
    schema = (
        "monitor_id STRING, minute_ts TIMESTAMP, verdict STRING, avg_speed DOUBLE,"
        " previous_change TIMESTAMP"
    )
    return UpsertTable(spark, path, schema, MINUTE_KEY, dated_by="minute_ts")


def congestion_alerts(
    messages: DataFrame, alerts: UpsertTable, run: Run
) -> StreamingQuery:
    """Record monitor transitions between congestion and free flow as each minute closes.

    A monitor starts in free flow and keeps its verdict through minutes without readings.
    """
    spark = messages.sparkSession
    changes = monitor_state.detect_verdict_changes(messages, run.state_tasks(spark))
    with settings(spark, _LOW_MEMORY_SORT_CONF):
        return run.upsert_into(changes.selectExpr("*", _VERDICT_EXPR), alerts, "append")


def silences_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `silent_monitors`."""
    schema = "monitor_id STRING, last_seen TIMESTAMP, resumed_at TIMESTAMP"
    return UpsertTable(
        spark, path, schema, ["monitor_id", "last_seen"], dated_by="last_seen"
    )


def silent_monitors(
    messages: DataFrame,
    silences: UpsertTable,
    run: Run,
    silent_seconds: int = LAGS * MINUTE,
) -> StreamingQuery:
    """Record a warning when a monitor sends no valid messages for more than `silent_seconds`.

    The timeout is measured against the feed's latest arrival time, so it fires without waiting for
    the monitor to resume. When the monitor resumes, the warning is updated with `resumed_at`.
    """
    spark = messages.sparkSession
    gaps = monitor_state.silences(messages, silent_seconds, run.state_tasks(spark))
    with settings(spark, _LOW_MEMORY_SORT_CONF):
        return run.upsert_into(gaps, silences, "append")


def board_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `latest_state`, with one row per monitor."""
    return UpsertTable(
        spark, path, f"{MINUTE_STATS}, avg_speed DOUBLE, verdict STRING", ["monitor_id"]
    )


def latest_state(messages: DataFrame, board: UpsertTable, run: Run) -> StreamingQuery:
    """Upsert each monitor's latest event-time minute, regardless of message order.

    Arrival time is used when the event time is missing or later than the arrival time.
    """
    speeds = average_speed(monitor_state.track_latest_minutes(messages))
    return run.upsert_into(speeds.selectExpr("*", _VERDICT_EXPR), board, "update")
