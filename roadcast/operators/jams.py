"""Track how traffic jams propagate across neighbouring monitors over time."""

from pyspark.sql import DataFrame

from roadcast.defaults import LAGS
from roadcast.functions.clock import DAY, MINUTE, add_minutes, period_number
from roadcast.functions.speed import is_congested, mean_speed
from roadcast.functions.sql import aggregate
from roadcast.operators.components import connected_components
from roadcast.operators.features import consecutive_speeds
from roadcast.workspace import materialize


def jam_clusters(stats: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return one row per jam, with its origin, duration and extent.

    A jam is a connected component of congested monitor-minutes. Two are connected if they are at
    most a minute apart, at the same or at neighbouring monitors. The origin is the smallest id
    among the monitors congested in the jam's first minute.
    """
    intervals = materialize(_congested_stretches(stats))
    components = connected_components(_find_adjacent_stretches(intervals, neighbours))
    per_monitor = aggregate(
        intervals.join(components, "node", "left"),
        ["coalesce(component, node) AS jam", "monitor_id"],
        "min(first) AS first",
        "max(last) AS last",
        "sum(last - first + 1) AS n_cells",
        "sum(vehicle_count) AS vehicle_count",
    )
    return aggregate(
        per_monitor,
        ["jam"],
        "min(struct(first, monitor_id)).monitor_id AS origin_id",
        f"timestamp_seconds(min(first) * {MINUTE}) AS first_minute",
        f"timestamp_seconds(max(last) * {MINUTE}) AS last_minute",
        "sum(n_cells) AS n_cells",
        "count(*) AS n_monitors",
        "sum(vehicle_count) AS vehicle_count",
    ).drop("jam")


def jam_propagation(
    stats: DataFrame, neighbours: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Count, per target and neighbour, the target's jam onsets preceded by one at the neighbour.

    An onset is a congested minute directly after an observed free-flow minute. It counts as warned
    if the neighbour had an onset one to `lags` minutes earlier; `lead_minutes` averages the longest
    lead time per onset. A high `warned_share` indicates the direction that jams come from.
    """
    onsets = materialize(
        consecutive_speeds(stats)
        .where(f"{is_congested('later')} AND NOT {is_congested('earlier')}")
        .select("monitor_id", "minute_ts")
    )
    edge_keys = ["target_id", "monitor_id"]
    edges = neighbours.where("target_id != monitor_id").select(*edge_keys).distinct()
    target_onsets = onsets.withColumnRenamed("monitor_id", "target_id")
    shifted_onsets = onsets.selectExpr(
        "*", f"explode(sequence(1, {lags})) AS lead"
    ).selectExpr(
        "monitor_id", f"{add_minutes('minute_ts', 'lead')} AS minute_ts", "lead"
    )
    per_onset = aggregate(
        target_onsets.join(edges, "target_id").join(
            shifted_onsets, ["monitor_id", "minute_ts"], "left"
        ),
        [*edge_keys, "minute_ts"],
        "max(lead) AS lead",
    )
    return aggregate(
        per_onset,
        edge_keys,
        "count(*) AS n_onsets",
        "count(lead) AS n_warned",
        "count(lead) / count(*) AS warned_share",
        "avg(lead) AS lead_minutes",
    )


def _congested_stretches(stats: DataFrame) -> DataFrame:
    """Merge a monitor's consecutive congested minutes within a day into one interval (graph node).

    `first` and `last` are in minutes since the epoch.
    """
    congested = stats.where(is_congested(mean_speed())).selectExpr(
        "monitor_id",
        f"{period_number('minute_ts', DAY)} AS day",
        f"{period_number('minute_ts', MINUTE)} AS minute",
        "vehicle_count",
    )
    island_id = "minute - row_number() OVER (PARTITION BY monitor_id, day ORDER BY minute) AS stretch"
    return aggregate(
        congested.selectExpr("*", island_id),
        ["monitor_id", "day", "stretch"],
        "concat(monitor_id, '@', string(min(minute))) AS node",
        "min(minute) AS first",
        "max(minute) AS last",
        "sum(vehicle_count) AS vehicle_count",
    ).drop("day", "stretch")


def _find_adjacent_stretches(intervals: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return edges between intervals where one starts during the other or in the minute after."""
    edges = neighbours.where("target_id != monitor_id").selectExpr(
        "stack(2, target_id, monitor_id, monitor_id, target_id) AS (monitor_id, near_id)"
    )
    starts = intervals.selectExpr("node AS src", "monitor_id", "first AS minute")
    neighbour_starts = starts.join(edges.distinct(), "monitor_id").select(
        "src", "near_id", "minute"
    )
    midnight_starts = starts.where(f"minute % {DAY // MINUTE} = 0")
    interval_minutes = intervals.selectExpr(
        "node AS dst", "monitor_id", "explode(sequence(first, last + 1)) AS minute"
    )
    adjacent = midnight_starts.union(neighbour_starts).join(
        interval_minutes, ["monitor_id", "minute"]
    )
    return adjacent.where("src != dst")
