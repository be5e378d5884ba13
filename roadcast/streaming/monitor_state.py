"""Per-monitor state for the live views, kept in Spark's state store.

Each view transforms a message stream into a stream of output rows. A micro-batch only accesses
state for monitors, or monitor groups (see `monitor_group_key`), that have new rows or an expired
timeout. Timestamps are passed to Python as epoch microseconds.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadcast.defaults import CLASS_WIDTH, MIN_FREE_FLOW_CLASS
from roadcast.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    truncate_to_minute,
    period_number,
)
from roadcast.functions.sql import Sql
from roadcast.operators.messages import decode_messages, valid_readings
from roadcast.streaming.windows import ARRIVAL_SLACK_SECONDS, preaggregate_partitions

Frames = Iterator[pd.DataFrame]
# Maps each monitor id to its `[minute, speed_sum, vehicle_count]` entries, oldest first.
MinuteTotalsByMonitor = dict[str, list[list[int]]]

# Large enough that Python processes only a small fraction of a task's rows at a time.
GROUPS_PER_TASK = 32

_MINUTE_MICROS = MINUTE * MICROS_PER_SECOND
_READING_TOTALS_EXPRS = (
    "coalesce(bigint(speed), 0) AS speed_sum",
    "bigint(speed IS NOT NULL) AS vehicle_count",
)


def monitor_group_key(spark: SparkSession, n_tasks: int) -> Sql:
    """Build the `monitor_group` expression, which buckets monitors into shared state keys.

    Each key adds milliseconds of pandas overhead per batch, far more than processing one monitor.
    Group ids are chosen to hash to the same partition as their monitors, keeping tasks balanced.
    """
    ids_by_partition = [[] for _ in range(n_tasks)]
    candidates = spark.range(4 * GROUPS_PER_TASK * n_tasks, numPartitions=1)
    for group_id, partition in candidates.selectExpr(
        "id", f"pmod(hash(id), {n_tasks})"
    ).collect():
        ids_by_partition[partition].append(group_id)
    groups = [f"{ids[i]}L" for i in range(GROUPS_PER_TASK) for ids in ids_by_partition]
    return f"array({', '.join(groups)})[pmod(hash(monitor_id), {len(groups)})] AS monitor_group"


def detect_verdict_changes(messages: DataFrame, n_tasks: int) -> DataFrame:
    """Emit each closed minute in which a monitor's verdict changed, with its `previous_change`.

    Invalid messages are grouped under an empty id. They add no vehicles but advance the watermark.
    """
    minute_expr = f"unix_micros({truncate_to_minute('arrived_at')}) AS minute"
    readings = decode_messages(messages).selectExpr(
        "monitor_id", "arrived_at", minute_expr, *_READING_TOTALS_EXPRS
    )
    minute_totals = preaggregate_partitions(
        readings,
        ["monitor_id", "minute"],
        speed_sum="sum",
        vehicle_count="sum",
        arrived_at="max",
    )
    watermarked = minute_totals.withWatermark(
        "arrived_at", f"{ARRIVAL_SLACK_SECONDS} seconds"
    )
    # `arrival` also identifies the minute. Copying the metadata marks it as the watermark column.
    keyed = watermarked.where("arrived_at IS NOT NULL").selectExpr(
        monitor_group_key(messages.sparkSession, n_tasks),
        "coalesce(monitor_id, '') AS monitor_id",
        "unix_micros(arrived_at) AS arrival",
        "speed_sum",
        "vehicle_count",
    )
    changes = (
        keyed.withMetadata("arrival", watermarked.schema["arrived_at"].metadata)
        .groupBy("monitor_group")
        .applyInPandasWithState(
            _emit_verdict_changes,
            "monitor_id STRING, minute BIGINT, avg_speed DOUBLE, previous BIGINT",
            "open MAP<STRING, ARRAY<ARRAY<BIGINT>>>, is_congested MAP<STRING, BOOLEAN>,"
            " last_change MAP<STRING, BIGINT>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return changes.selectExpr(
        "monitor_id",
        "timestamp_micros(minute) AS minute_ts",
        "avg_speed",
        "timestamp_micros(previous) AS previous_change",
    )


def silences(messages: DataFrame, silent_seconds: int, n_tasks: int) -> DataFrame:
    """Emit a row when a monitor is silent for over `silent_seconds`, and again with `resumed_at`.

    Timeouts use a watermark driven only by separate `clock` rows, so no data is dropped as late.
    Watermarks have millisecond precision, so `clock` is scaled by 1000 to preserve microseconds.
    """
    # A gap within one period cannot exceed the threshold, so its first and last arrivals suffice.
    arrivals = decode_messages(messages).selectExpr(
        "monitor_id",
        f"{period_number('arrived_at', silent_seconds)} AS period",
        "unix_micros(arrived_at) AS first_seen",
        "unix_micros(arrived_at) AS last_seen",
    )
    intervals = preaggregate_partitions(
        arrivals, ["monitor_id", "period"], first_seen="min", last_seen="max"
    )
    gaps = (
        intervals.selectExpr(
            "*", "explode(array(timestamp_millis(last_seen), NULL)) AS clock"
        )
        .withWatermark("clock", "0 seconds")
        .where(
            "if(clock IS NULL, monitor_id, NULL) IS NOT NULL AND last_seen IS NOT NULL"
        )
        .selectExpr(
            "* EXCEPT (period)", monitor_group_key(messages.sparkSession, n_tasks)
        )
        .groupBy("monitor_group")
        .applyInPandasWithState(
            partial(_detect_silent_periods, longest=silent_seconds * MICROS_PER_SECOND),
            "monitor_id STRING, last_seen BIGINT, resumed_at BIGINT",
            "last_seen MAP<STRING, BIGINT>, deadline MAP<STRING, BIGINT>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    ts_exprs = (
        f"timestamp_micros({name}) AS {name}" for name in ("last_seen", "resumed_at")
    )
    return gaps.selectExpr("monitor_id", *ts_exprs)


def track_latest_minutes(messages: DataFrame) -> DataFrame:
    """Emit the totals for each monitor's latest event-time minute whenever they change."""
    minute_expr = (
        f"unix_micros({truncate_to_minute('least(ts, arrived_at)')}) AS minute"
    )
    readings = valid_readings(messages).selectExpr(
        "monitor_id", minute_expr, *_READING_TOTALS_EXPRS
    )
    minute_totals = preaggregate_partitions(
        readings, ["monitor_id", "minute"], speed_sum="sum", vehicle_count="sum"
    )
    state_schema = "minute BIGINT, speed_sum BIGINT, vehicle_count BIGINT"
    latest = minute_totals.groupBy("monitor_id").applyInPandasWithState(
        _update_latest_minute,
        f"monitor_id STRING, {state_schema}",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return latest.selectExpr(
        "* EXCEPT (minute)", "timestamp_micros(minute) AS minute_ts"
    )


def _emit_verdict_changes(_: tuple, frames: Frames, state: GroupState) -> Frames:
    stored_totals, is_congested, last_change = state.getOption or ({}, {}, {})
    closed_cutoff = state.getCurrentWatermarkMs() * 1000 - _MINUTE_MICROS
    open_minutes, changes = {}, []
    for monitor_id, minutes in _merge_minute_totals(
        stored_totals, frames, "arrival"
    ).items():
        for minute, speed_sum, vehicle_count in minutes:
            avg_speed = speed_sum / vehicle_count
            was_congested = is_congested.get(monitor_id, False)
            if (
                minute <= closed_cutoff
                and (avg_speed < MIN_FREE_FLOW_CLASS * CLASS_WIDTH) != was_congested
            ):
                changes.append(
                    (monitor_id, minute, avg_speed, last_change.get(monitor_id))
                )
                is_congested[monitor_id], last_change[monitor_id] = (
                    not was_congested,
                    minute,
                )
        if minutes[-1][0] > closed_cutoff:
            open_minutes[monitor_id] = [
                totals for totals in minutes if totals[0] > closed_cutoff
            ]
    state.update((open_minutes, is_congested, last_change))
    if open_minutes:
        first_open_minute = min(minutes[0][0] for minutes in open_minutes.values())
        state.setTimeoutTimestamp((first_open_minute + _MINUTE_MICROS) // 1000 - 1)
    if changes:
        yield _to_object_frame(changes, "minute", "avg_speed", "previous")


def _detect_silent_periods(
    _: tuple, frames: Frames, state: GroupState, longest: int
) -> Frames:
    last_seen, deadlines = state.getOption or ({}, {})
    watermark = state.getCurrentWatermarkMs()
    gaps = []
    for monitor_id, intervals in _merge_activity_intervals(frames, longest).items():
        prev_end = last_seen.get(monitor_id)
        for start, end in sorted(intervals):
            if prev_end is not None and start - prev_end > longest:
                gaps.append((monitor_id, prev_end, start))
            prev_end = end if prev_end is None else max(prev_end, end)
        last_seen[monitor_id], deadlines[monitor_id] = prev_end, max(
            prev_end + longest, watermark
        )
    gaps += [
        (id_, last_seen[id_], None)
        for id_, deadline in deadlines.items()
        if deadline < watermark
    ]
    deadlines = {
        id_: deadline for id_, deadline in deadlines.items() if deadline >= watermark
    }
    state.update((last_seen, deadlines))
    if deadlines:
        state.setTimeoutTimestamp(min(deadlines.values()))
    if gaps:
        yield _to_object_frame(gaps, "last_seen", "resumed_at")


def _update_latest_minute(key: tuple, frames: Frames, state: GroupState) -> Frames:
    stored_totals = {key[0]: [list(state.get)]} if state.exists else {}
    *_, latest = _merge_minute_totals(stored_totals, frames, "minute")[key[0]]
    if tuple(latest) != state.getOption:
        state.update(tuple(latest))
        yield _to_object_frame(
            [(*key, *latest)], "minute", "speed_sum", "vehicle_count"
        )


def _merge_minute_totals(
    stored_totals: MinuteTotalsByMonitor, frames: Frames, time_col: str
) -> MinuteTotalsByMonitor:
    """Merge rows into `stored_totals` by the minute of `time_col`, skipping zero vehicle counts."""
    by_monitor = defaultdict(dict)
    for monitor_id, minutes in stored_totals.items():
        by_monitor[monitor_id] = {totals[0]: totals for totals in minutes}
    new_rows = _iter_rows(frames, "monitor_id", time_col, "speed_sum", "vehicle_count")
    for monitor_id, micros, speed_sum, vehicle_count in new_rows:
        if vehicle_count:
            minute = micros - micros % _MINUTE_MICROS
            totals = by_monitor[monitor_id].setdefault(minute, [minute, 0, 0])
            totals[1] += speed_sum
            totals[2] += vehicle_count
    return {
        monitor_id: sorted(minutes.values())
        for monitor_id, minutes in by_monitor.items()
    }


def _merge_activity_intervals(
    frames: Frames, longest: int
) -> dict[str, list[list[int]]]:
    """Return each monitor's `[first_seen, last_seen]` intervals.

    Nearby intervals are merged incrementally to limit memory use when processing a backlog.
    """
    by_monitor = defaultdict(list)
    for monitor_id, start, end in _iter_rows(
        frames, "monitor_id", "first_seen", "last_seen"
    ):
        intervals = by_monitor[monitor_id]
        if intervals and intervals[-1][0] <= start <= intervals[-1][1] + longest:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return by_monitor


def _iter_rows(frames: Frames, *columns: str) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*(frame[name].dropna().tolist() for name in columns))


def _to_object_frame(rows: list[tuple], *columns: str) -> pd.DataFrame:
    """Build an object-dtype DataFrame so integer columns with nulls are not cast to float."""
    return pd.DataFrame(rows, columns=["monitor_id", *columns], dtype=object)
