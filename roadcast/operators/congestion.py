"""Road congestion metrics computed from per-minute stats. Missing minutes are never imputed."""

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadcast.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    add_minutes,
    to_utc_date,
    period_number,
    period_of_day,
)
from roadcast.functions.speed import (
    class_counts,
    is_congested,
    is_congested_class,
    mean_speed,
    overall_speed,
)
from roadcast.functions.sql import aggregate, fraction_where
from roadcast.operators.joins import join_lookup
from roadcast.operators.minutes import (
    MINUTE_AGGREGATES,
    average_speed,
    classify_minutes,
    period_totals,
)
from roadcast.operators.sequences import merge_consecutive_runs

_CONGESTED = is_congested(mean_speed())


def congestion_episodes(stats: DataFrame) -> DataFrame:
    """Return each monitor's maximal runs of consecutive congested minutes.

    An episode is `cleared` if it is immediately followed by an uncongested minute rather than
    missing data. That minute is merged as the run's last segment but adds nothing to the totals.
    """
    segments = average_speed(stats).selectExpr(
        "monitor_id",
        "minute_ts AS first_minute",
        f"bigint({_CONGESTED}) AS n_minutes",
        f"if({_CONGESTED}, speed_sum, 0) AS speed_sum",
        f"if({_CONGESTED}, vehicle_count, 0) AS vehicle_count",
        "avg_speed AS min_speed",
        f"NOT {_CONGESTED} AS cleared",
    )
    episodes = merge_consecutive_runs(
        segments,
        key="monitor_id",
        order=["first_minute"],
        head="first_minute",
        tail=add_minutes("first_minute", "n_minutes"),
        measures=[
            "min(first_minute) AS first_minute",
            "sum(n_minutes) AS n_minutes",
            *MINUTE_AGGREGATES,
            "min(min_speed) AS min_speed",
            "bool_or(cleared) AS cleared",
        ],
        slices=[period_number("first_minute", DAY)],
        keep="n_minutes > 0",
    )
    return episodes.selectExpr(
        "monitor_id",
        "first_minute",
        f"{add_minutes('first_minute', 'n_minutes - 1')} AS last_minute",
        "n_minutes",
        "vehicle_count",
        f"{mean_speed()} AS avg_speed",
        "min_speed",
        "cleared",
    )


def worst_monitors_per_day(stats: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's `top` monitors by congested minutes, then delayed vehicles, then ID."""
    daily_stats = aggregate(
        stats,
        [f"{to_utc_date('minute_ts')} AS stat_date", "monitor_id"],
        f"count_if({_CONGESTED}) AS n_congested",
        f"sum(vehicle_count) FILTER (WHERE {_CONGESTED}) AS vehicles_held",
        f"{fraction_where(_CONGESTED)} AS congested_share",
    )
    order_by = "ORDER BY n_congested DESC, vehicles_held DESC, monitor_id"
    ranked = daily_stats.where("n_congested > 0").selectExpr(
        "stat_date",
        f"row_number() OVER (PARTITION BY stat_date {order_by}) AS day_rank",
        "* EXCEPT (stat_date)",
    )
    return ranked.where(f"day_rank <= {top:d}")


def time_of_day_profile(stats: DataFrame) -> DataFrame:
    """Return each monitor's average speed and congestion rate per 15-minute `slot` of the day."""
    return aggregate(
        period_totals(stats, QUARTER_HOUR),
        ["monitor_id", f"{period_of_day('period_start', QUARTER_HOUR)} AS slot"],
        "count(*) AS n_days",
        "count_if(n_congested > 0) AS n_jam_days",
        f"{overall_speed()} AS avg_speed",
        "sum(n_congested) / sum(n_minutes) AS congested_share",
    )


def unusual_slowdowns(stats: DataFrame, threshold_ratio: float = 0.5) -> DataFrame:
    """Return minutes with a speed below `threshold_ratio` times the monitor's baseline.

    The baseline is the exact lower median for the same hour across all earlier days. Each monitor
    and hour of day is processed in one ordered pass over at most 60 speeds per day.
    """
    minutes = stats.selectExpr(
        "monitor_id",
        "minute_ts",
        f"{mean_speed()} AS avg_speed",
        f"{period_of_day('minute_ts', HOUR)} AS hour",
        f"{period_number('minute_ts', DAY)} AS day",
    )
    return minutes.groupBy("monitor_id", "hour").applyInArrow(
        lambda history: _filter_slow_minutes(history.sort_by("day"), threshold_ratio),
        "monitor_id STRING, minute_ts TIMESTAMP, avg_speed DOUBLE, usual_speed DOUBLE,"
        " n_baseline BIGINT",
    )


def _filter_slow_minutes(history: pa.Table, threshold_ratio: float) -> pa.Table:
    speeds = history["avg_speed"].to_numpy()
    days = history["day"].to_numpy()
    n_baseline = np.searchsorted(days, days)
    baseline_speeds = np.array(_running_medians(speeds[: n_baseline[-1]].tolist()))[
        n_baseline
    ]
    with_baseline = pa.table(
        {
            "monitor_id": history["monitor_id"],
            "minute_ts": history["minute_ts"].cast(pa.timestamp("us", "UTC")),
            "avg_speed": speeds,
            "usual_speed": baseline_speeds,
            "n_baseline": n_baseline,
        }
    )
    return with_baseline.filter(speeds < baseline_speeds * threshold_ratio)


def _running_medians(values: list[float]) -> list[float]:
    """Return the lower median of every prefix using two heaps, with NaN for the empty prefix."""
    negated_lower, upper, medians = [], [], [np.nan]
    for value in values:
        if len(negated_lower) == len(upper):
            heappush(negated_lower, -heappushpop(upper, value))
        else:
            heappush(upper, -heappushpop(negated_lower, -value))
        medians.append(-negated_lower[0])
    return medians


def corridor_congestion(stats: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Summarize congestion across each target's distinct monitors per minute, with the slowest."""
    members = neighbours.select("target_id", "monitor_id").distinct()
    monitor_counts = aggregate(members, ["target_id"], "int(count(*)) AS n_monitors")
    return aggregate(
        stats.join(join_lookup(members, monitor_counts, "target_id"), "monitor_id"),
        ["target_id", "minute_ts", "n_monitors"],
        "int(count(*)) AS n_reporting",
        f"int(count_if({_CONGESTED})) AS n_congested",
        f"{overall_speed()} AS avg_speed",
        f"min(struct({mean_speed()}, monitor_id)).monitor_id AS slowest_id",
    )


def network_congestion(stats: DataFrame) -> DataFrame:
    """Return the network-wide distribution of reporting monitors by speed class for each minute."""
    return aggregate(
        classify_minutes(stats),
        ["minute_ts"],
        "count(*) AS n_reporting",
        f"{class_counts('speed_class')} AS class_counts",
        f"{fraction_where(is_congested_class('speed_class'))} AS congested_share",
        "sum(vehicle_count) AS vehicle_count",
        f"{overall_speed()} AS avg_speed",
    )
