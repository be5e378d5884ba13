"""Neighbour lists: the ordered monitors whose recent speeds predict a target's next minute."""

from pyspark.sql import DataFrame

from roadcast.functions.sql import aggregate
from roadcast.operators.components import connected_components
from roadcast.operators.joins import join_lookup

_ORDERED_LIST = "sort_array(collect_list(struct(pos, monitor_id))).monitor_id"
_TIMES_SELF_LISTED = "count_if(monitor_id = target_id)"


def build_neighbour_lists(neighbours: DataFrame) -> DataFrame:
    """Return one row per target with its ordered `monitors`, preserving duplicates."""
    return aggregate(neighbours, ["target_id"], f"{_ORDERED_LIST} AS monitors")


def build_lists_with_trainable_flag(neighbours: DataFrame) -> DataFrame:
    """Build neighbour lists, flagged `trainable` if the target appears exactly once in its list."""
    return aggregate(
        neighbours,
        ["target_id"],
        f"{_ORDERED_LIST} AS monitors",
        f"{_TIMES_SELF_LISTED} = 1 AS trainable",
    )


def build_trainable_lists(neighbours: DataFrame) -> DataFrame:
    """Build neighbour lists for the trainable targets only."""
    return (
        build_lists_with_trainable_flag(neighbours).where("trainable").drop("trainable")
    )


def validate_neighbours(neighbours: DataFrame, writes: DataFrame) -> DataFrame:
    """Check each list for a missing or repeated target, duplicates and monitors with no data."""
    observed_monitors = aggregate(writes, ["monitor_id"], "true AS heard")
    neighbour_lists = aggregate(
        join_lookup(neighbours, observed_monitors, "monitor_id", "left"),
        ["target_id"],
        f"{_ORDERED_LIST} AS monitors",
        f"int({_TIMES_SELF_LISTED}) AS n_self",
        "sort_array(collect_set(monitor_id) FILTER (WHERE heard IS NULL)) AS silent_monitors",
    )
    return neighbour_lists.selectExpr(
        "target_id",
        "monitors",
        "n_self",
        "size(monitors) - size(array_distinct(monitors)) AS n_repeats",
        "silent_monitors",
        "n_self = 1 AS trainable",
    )


def neighbour_list_drift(neighbours: DataFrame, current_runs: DataFrame) -> DataFrame:
    """Compare each target's configured list with the one that its current model was trained on."""
    trained_lists = current_runs.selectExpr(
        "target_id", "run_id", "monitors AS trained"
    )
    differences = (
        "zip_with(monitors, trained, (now, before) -> now IS DISTINCT FROM before)"
    )
    return (
        build_neighbour_lists(neighbours)
        .join(trained_lists, "target_id", "left")
        .selectExpr(
            "target_id",
            "run_id",
            """CASE WHEN run_id IS NULL THEN 'no_model'
                    WHEN monitors = trained THEN 'same'
                    WHEN size(monitors) != size(trained) THEN 'resized'
                    WHEN sort_array(monitors) = sort_array(trained) THEN 'reordered'
                    ELSE 'changed' END AS drift""",
            f"array_size(array_remove({differences}, false)) AS n_changed",
        )
    )


def find_road_groups(neighbours: DataFrame) -> DataFrame:
    """Group monitors into roads, the connected components of the neighbour graph.

    The `group_id` is the smallest monitor id in the group.
    """
    components = connected_components(
        neighbours.selectExpr("target_id AS src", "monitor_id AS dst")
    )
    targets = aggregate(neighbours, ["target_id AS node"], "true AS is_target")
    members = components.join(targets, "node", "left")
    groups = aggregate(
        members,
        ["component"],
        "min(node) AS group_id",
        "count(*) AS n_monitors",
        "count(is_target) AS n_targets",
    )
    return join_lookup(members, groups, "component").selectExpr(
        "node AS monitor_id", "group_id", "n_monitors", "n_targets"
    )
