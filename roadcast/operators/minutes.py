"""Minute stats: the speed sum and vehicle count per monitor and minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadcast.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    period_start,
    periods,
)
from roadcast.functions.speed import (
    congestion_verdict,
    is_congested,
    mean_speed,
    overall_speed,
    speed_class,
)
from roadcast.functions.sql import aggregate

MINUTE_KEY = ("monitor_id", "minute_ts")
READING_AGGREGATES = ("sum(speed) AS speed_sum", "count(*) AS vehicle_count")
MINUTE_AGGREGATES = (
    "sum(speed_sum) AS speed_sum",
    "sum(vehicle_count) AS vehicle_count",
)


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings with a non-null monitor, speed and timestamp."""
    return readings.where(
        "monitor_id IS NOT NULL AND speed IS NOT NULL AND ts IS NOT NULL"
    )


def minute_stats(
    readings: DataFrame, window_seconds: int = MINUTE, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate readings by monitor and window start. Readings are not deduplicated."""
    group_keys = [
        "monitor_id",
        f"{period_start('ts', window_seconds)} AS minute_ts",
        *keys,
    ]
    return aggregate(
        filter_complete_readings(readings), group_keys, *READING_AGGREGATES
    )


def drop_empty_windows(stats: DataFrame) -> DataFrame:
    """Keep the minutes with a positive vehicle count. A count of zero or less marks one invalid."""
    return stats.where("vehicle_count > 0")


def average_speed(stats: DataFrame) -> DataFrame:
    """Add `avg_speed`, the mean speed per vehicle."""
    return stats.selectExpr("*", f"{mean_speed()} AS avg_speed")


def classify_minutes(stats: DataFrame) -> DataFrame:
    """Add `avg_speed`, its `speed_class` and the congestion `verdict`."""
    classified = average_speed(stats).selectExpr(
        "*", f"{speed_class('avg_speed')} AS speed_class"
    )
    return classified.selectExpr("*", f"{congestion_verdict('speed_class')} AS verdict")


def period_totals(stats: DataFrame, period_seconds: int) -> DataFrame:
    """Count observed and congested minutes and sum the stats per monitor and period."""
    return aggregate(
        stats,
        ["monitor_id", f"{period_start('minute_ts', period_seconds)} AS period_start"],
        "count(*) AS n_minutes",
        f"count_if({is_congested(mean_speed())}) AS n_congested",
        *MINUTE_AGGREGATES,
    )


def speed_rollups(stats: DataFrame) -> DataFrame:
    """Roll up stats per monitor by quarter hour, hour and day, aggregating minute rows once."""
    quarter_hours = period_totals(stats, QUARTER_HOUR).withColumnRenamed(
        "period_start", "quarter"
    )
    grains = periods("quarter", quarter_hour=QUARTER_HOUR, hour=HOUR, day=DAY)
    return aggregate(
        quarter_hours.selectExpr("*", grains),
        ["monitor_id", "grain", "period_start"],
        "sum(n_minutes) AS n_minutes",
        "sum(n_congested) AS n_congested",
        *MINUTE_AGGREGATES,
        f"{overall_speed()} AS avg_speed",
    )
