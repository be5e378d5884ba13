"""Health checks for monitors and the feed: outages, stuck sensors, delays and coverage."""

from pyspark.sql import DataFrame

from roadcast.defaults import LAGS
from roadcast.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    QUARTER_HOUR,
    add_minutes,
    micros_between,
    truncate_to_minute,
    minutes_between,
    period_number,
    period_start,
    periods,
)
from roadcast.functions.speed import is_congested, mean_speed
from roadcast.functions.sql import aggregate, compute_once
from roadcast.operators.joins import join_lookup
from roadcast.operators.messages import valid_readings
from roadcast.operators.minutes import filter_complete_readings
from roadcast.operators.sequences import merge_consecutive_runs, with_adjacent_rows

# Readings above this speed (km/h) are treated as sensor fault codes.
MAX_PLAUSIBLE_SPEED = 250

# Sketch sizes: rank errors of 1/2,000 and 1/20,000, and 2^14 registers for an error of about 0.8%.
SPEED_ACCURACY = 2_000
DELAY_ACCURACY = 20_000
COVERAGE_LOG_REGISTERS = 14

READINGS_PER_TASK = 1_000_000
_SLICE_SECONDS = 5 * MINUTE
_SLICE_MICROS = _SLICE_SECONDS * MICROS_PER_SECOND


def monitor_outages(stats: DataFrame, min_minutes: int = LAGS) -> DataFrame:
    """Find gaps of at least `min_minutes` in a monitor's data, which forecasts treat as free flow.

    `n_feed_minutes` counts the gap's minutes in which other monitors reported: it is 0 for a
    feed-wide outage, and `n_minutes` if only this monitor was down.
    """
    gap_minutes = f"{minutes_between('previous.minute_ts', 'minute_ts')} - 1"
    # Both uses of `speeds` share one scan and shuffle only if nothing is pushed down into either.
    derived_columns = compute_once(
        speed=mean_speed(), day=period_number("minute_ts", DAY)
    )
    speeds = stats.selectExpr("monitor_id", "minute_ts", derived_columns)
    gaps = with_adjacent_rows(
        speeds,
        key="monitor_id",
        order=["minute_ts"],
        carry=["minute_ts", "speed"],
        slice_seconds=DAY,
        keep=f"{gap_minutes} >= {min_minutes:d}",
    )
    outages = gaps.selectExpr(
        "monitor_id",
        "previous.minute_ts AS last_seen",
        "minute_ts AS seen_again",
        "previous.speed AS speed_before",
        "speed AS speed_after",
    )
    return _with_feed_minutes(outages, speeds).selectExpr(
        "monitor_id",
        f"{add_minutes('last_seen', 1)} AS first_missing",
        f"{add_minutes('seen_again', -1)} AS last_missing",
        f"{minutes_between('last_seen', 'seen_again')} - 1 AS n_minutes",
        "n_feed_minutes",
        "speed_before",
        "speed_after",
    )


def _with_feed_minutes(outages: DataFrame, reported_minutes: DataFrame) -> DataFrame:
    """Count the reported minutes strictly between `last_seen` and `seen_again`, day by day.

    Both endpoints are reported minutes, so their positions in the sorted daily arrays give the count.
    """
    days = aggregate(
        reported_minutes, ["day"], "sort_array(collect_set(minute_ts)) AS minutes"
    )
    first_day = period_number("last_seen", DAY)
    last_day = period_number("seen_again", DAY)
    per_day = outages.selectExpr(
        "*", f"explode(sequence({first_day}, {last_day})) AS day"
    )
    end_position = (
        f"if(day = {last_day}, array_position(minutes, seen_again) - 1, size(minutes))"
    )
    return aggregate(
        join_lookup(per_day, days, "day"),
        outages.columns,
        f"sum({end_position} - array_position(minutes, last_seen)) AS n_feed_minutes",
    )


def stuck_monitors(
    readings: DataFrame,
    min_readings: int = 10,
    readings_per_task: int = READINGS_PER_TASK,
) -> DataFrame:
    """Find runs of at least `min_readings` consecutive deduplicated readings with the same speed.

    Each monitor's readings are sorted in five-minute slices. Skewed slices are split further into
    partitions of about `readings_per_task` rows.
    """
    sliced = filter_complete_readings(readings).selectExpr(
        "monitor_id", "ts", "speed", f"{period_number('ts', _SLICE_SECONDS)} AS period"
    )
    n_parts = f"ceil(count(*) / {readings_per_task:d}) AS n_parts"
    skewed_slices = aggregate(sliced, ["monitor_id", "period"], n_parts).where(
        "n_parts > 1"
    )
    slice_fraction = f"pmod(unix_micros(ts), {_SLICE_MICROS}) / {_SLICE_MICROS}"
    deduplicated = join_lookup(
        sliced.distinct(), skewed_slices, ["monitor_id", "period"], "left"
    )
    initial_runs = deduplicated.selectExpr(
        "monitor_id",
        "ts AS first_ts",
        "ts AS last_ts",
        "speed",
        "1L AS n_readings",
        f"period * {_SLICE_MICROS} + floor({slice_fraction} * coalesce(n_parts, 1)) AS part",
    )
    runs = merge_consecutive_runs(
        initial_runs,
        key="monitor_id",
        order=["first_ts", "speed"],
        head="speed",
        tail="speed",
        measures=[
            "min(first_ts) AS first_ts",
            "max(last_ts) AS last_ts",
            "min(speed) AS speed",
            "sum(n_readings) AS n_readings",
            "min(part) AS part",
        ],
        slices=["part", period_number("first_ts", DAY)],
        keep=f"n_readings >= {min_readings:d}",
    )
    return runs.drop("part")


def fault_code_impact(
    readings: DataFrame, max_speed: int = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Compare affected minutes' mean speeds with and without readings outside 0 to `max_speed`.

    Ingestion has no range check, so a single fault code can make a congested minute look free-flowing.
    """
    is_plausible = f"speed BETWEEN 0 AND {max_speed:d}"
    minute_stats = aggregate(
        filter_complete_readings(readings),
        ["monitor_id", f"{truncate_to_minute('ts')} AS minute_ts"],
        "count(*) AS n_readings",
        f"count_if(NOT {is_plausible}) AS n_faults",
        "avg(speed) AS avg_speed",
        f"avg(speed) FILTER (WHERE {is_plausible}) AS clean_speed",
    )
    is_flipped = f"{is_congested('avg_speed')} != {is_congested('clean_speed')} AS verdict_flipped"
    return minute_stats.where("n_faults > 0").selectExpr("*", is_flipped)


def speed_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate each monitor's 15th, 50th and 85th percentile vehicle speed per hour."""
    hourly_stats = aggregate(
        filter_complete_readings(readings),
        ["monitor_id", f"{period_start('ts', HOUR)} AS hour_ts"],
        "count(*) AS n_readings",
        f"percentile_approx(speed, array(0.15, 0.5, 0.85), {SPEED_ACCURACY}) AS p",
    )
    return hourly_stats.selectExpr(
        "* EXCEPT (p)", "p[0] AS p15", "p[1] AS p50", "p[2] AS p85"
    )


def delivery_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate delivery latency percentiles in milliseconds for each 15-minute arrival window."""
    delay_ms = f"{micros_between('ts', 'arrived_at')} div 1000"
    windows = aggregate(
        messages.where("ts <= arrived_at"),
        [f"{period_start('arrived_at', QUARTER_HOUR)} AS window_start"],
        "count(*) AS n_messages",
        f"percentile_approx({delay_ms}, array(0.5, 0.95, 0.99), {DELAY_ACCURACY}) AS p",
        f"max({delay_ms}) AS max_ms",
    )
    return windows.selectExpr(
        "window_start",
        "n_messages",
        "p[0] AS p50_ms",
        "p[1] AS p95_ms",
        "p[2] AS p99_ms",
        "max_ms",
    )


def compare_arrival_and_event_time(messages: DataFrame) -> DataFrame:
    """Compare each monitor's minute stats by event and arrival time, flagging differing verdicts."""
    unpivot = f"stack(2, 'event', {truncate_to_minute('ts')}, 'arrival', {truncate_to_minute('arrived_at')})"
    readings = valid_readings(messages.where("ts IS NOT NULL"))
    minute_stats = aggregate(
        readings.selectExpr("monitor_id", "speed", f"{unpivot} AS (clock, minute_ts)"),
        ["monitor_id", "minute_ts"],
        "count_if(clock = 'event') AS event_count",
        "count_if(clock = 'arrival') AS arrival_count",
        "avg(speed) FILTER (WHERE clock = 'event') AS event_speed",
        "avg(speed) FILTER (WHERE clock = 'arrival') AS arrival_speed",
    )
    verdict_differs = (
        f"{is_congested('event_speed')} != {is_congested('arrival_speed')}"
    )
    return minute_stats.selectExpr("*", f"{verdict_differs} AS verdict_differs")


def active_monitors(readings: DataFrame) -> DataFrame:
    """Estimate distinct monitors per minute, hour and day by merging per-minute HLL sketches."""
    # Hash the IDs because the sketch ignores empty strings.
    minute_sketches = aggregate(
        filter_complete_readings(readings),
        [f"{truncate_to_minute('ts')} AS minute_ts"],
        "count(*) AS n_readings",
        f"hll_sketch_agg(xxhash64(monitor_id), {COVERAGE_LOG_REGISTERS}) AS monitors",
    )
    return aggregate(
        minute_sketches.selectExpr(
            "*", periods("minute_ts", minute=MINUTE, hour=HOUR, day=DAY)
        ),
        ["grain", "period_start"],
        "sum(n_readings) AS n_readings",
        "hll_sketch_estimate(hll_union_agg(monitors)) AS n_monitors",
    )
