"""Test road, monitor and neighbour reports against hand-computed results. Minute 0 is midnight."""

import json
import math
from datetime import date

from roadcast import schemas
from roadcast.operators import (
    congestion,
    evaluation,
    health,
    jams,
    minutes,
    neighbours,
    samples,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    minute,
    make_neighbours_df,
    make_monitor_stats_df,
)

EVE, DAY = date(2025, 3, 11), date(2025, 3, 12)
MINUTES_PER_DAY = 1440


def make_stats_df_from_totals(spark, *totals):
    """Build minute stats from `(monitor, minute, speed_sum, vehicle_count)` tuples."""
    return make_df(
        spark,
        schemas.MINUTE_STATS,
        [(id_, minute(n), *rest) for id_, n, *rest in totals],
    )


def test_rollups_weight_by_vehicle_count_and_split_at_midnight(spark):
    stats_df = make_stats_df_from_totals(
        spark, ("a", -1, 30, 1), ("a", 0, 10, 1), ("a", 14, 150, 3), ("a", 15, 29, 1)
    )
    assert_rows_equal(
        minutes.speed_rollups(stats_df),
        [
            ("a", "quarter_hour", minute(-15), 1, 0, 30, 1, 30.0),
            ("a", "quarter_hour", minute(0), 2, 1, 160, 4, 40.0),
            ("a", "quarter_hour", minute(15), 1, 1, 29, 1, 29.0),
            ("a", "hour", minute(-60), 1, 0, 30, 1, 30.0),
            ("a", "hour", minute(0), 3, 2, 189, 5, 37.8),
            ("a", "day", minute(-MINUTES_PER_DAY), 1, 0, 30, 1, 30.0),
            ("a", "day", minute(0), 3, 2, 189, 5, 37.8),
        ],
    )


def test_worst_monitors_breaks_ties_by_vehicle_count_then_id(spark):
    stats_df = make_stats_df_from_totals(
        spark,
        *[("long", n, 5, 1) for n in (-1, 0, 1)],
        ("busy", 0, 50, 9),
        ("a", 0, 5, 1),
        ("Z", 0, 5, 1),
        ("Z", 1, 30, 1),
        ("free", -1, 30, 1),
    )
    assert_rows_equal(
        congestion.worst_monitors_per_day(stats_df, top=3),
        [
            (EVE, 1, "long", 1, 1, 1.0),
            (DAY, 1, "long", 2, 2, 1.0),
            (DAY, 2, "busy", 1, 9, 1.0),
            (DAY, 3, "Z", 1, 1, 0.5),
        ],
    )


def test_time_of_day_profile_counts_days_without_filling_gaps(spark):
    stats_df = make_stats_df_from_totals(
        spark,
        ("a", 0, 10, 1),
        ("a", 14, 20, 1),
        ("a", MINUTES_PER_DAY + 7, 170, 3),
        ("a", -1, 60, 1),
    )
    expected = [("a", 0, 2, 1, 40.0, 2 / 3), ("a", 95, 1, 0, 60.0, 0.0)]
    assert_rows_equal(congestion.time_of_day_profile(stats_df), expected)


def test_slowdowns_are_below_half_the_lower_median_of_earlier_days(spark):
    baseline = {0: 80, 1: 40, 2: 60, 59: 10, -1: 1}
    second_day = {
        MINUTES_PER_DAY: 20,
        MINUTES_PER_DAY + 1: 19.5,
        MINUTES_PER_DAY + 60: 1,
    }
    fourth_day = {3 * MINUTES_PER_DAY + 5: 9.5, 3 * MINUTES_PER_DAY + 6: 10}
    assert_rows_equal(
        congestion.unusual_slowdowns(
            make_monitor_stats_df(
                spark, a=baseline | second_day | fourth_day, b={MINUTES_PER_DAY: 1}
            )
        ),
        [
            ("a", minute(MINUTES_PER_DAY + 1), 19.5, 40.0, 4),
            ("a", minute(3 * MINUTES_PER_DAY + 5), 9.5, 20.0, 6),
        ],
    )


def test_corridor_congestion_aggregates_distinct_listed_monitors(spark):
    stats_df = make_stats_df_from_totals(
        spark,
        ("a", 0, 20, 1),
        ("B", 0, 40, 2),
        ("c", 0, 60, 1),
        ("t", 0, 1, 1),
        ("c", -1, 30, 1),
    )
    neighbours_df = make_neighbours_df(spark, {"t": ["a", "B", "a", "c", "mute"]})
    assert_rows_equal(
        congestion.corridor_congestion(stats_df, neighbours_df),
        [("t", minute(0), 4, 3, 2, 30.0, "B"), ("t", minute(-1), 4, 1, 0, 30.0, "c")],
    )


def test_network_congestion_clamps_classes_and_skips_empty_minutes(spark):
    before_midnight = [
        ("a", -1, -5, 1),
        ("b", -1, 59, 2),
        ("c", -1, 30, 1),
        ("d", -1, 916, 1),
    ]
    stats_df = make_stats_df_from_totals(spark, *before_midnight, ("a", 1, 60, 1))
    assert_rows_equal(
        congestion.network_congestion(stats_df),
        [
            (minute(-1), 4, [1, 0, 1, 1, 0, 0, 1], 0.5, 5, 200.0),
            (minute(1), 1, [0, 0, 0, 0, 0, 0, 1], 0.0, 1, 60.0),
        ],
    )


def test_jam_clusters_span_neighbours_and_midnight_but_split_at_gaps(spark):
    stats_df = make_monitor_stats_df(
        spark,
        b={-1: 5, 0: 5, 1: 30, 3: 5},
        a={-1: 5},
        c={1: 5},
        d={2: 5},
        far={-1: 5, 0: 5},
    )
    neighbours_df = make_neighbours_df(spark, {"b": ["a", "b", "c"], "d": ["c"]})
    assert_rows_equal(
        jams.jam_clusters(stats_df, neighbours_df),
        [
            ("a", minute(-1), minute(2), 5, 4, 10),
            ("b", minute(3), minute(3), 1, 1, 2),
            ("far", minute(-1), minute(0), 2, 1, 4),
        ],
    )


def test_jam_propagation_uses_earliest_neighbour_onset_in_three_minute_lookback(spark):
    stats_df = make_monitor_stats_df(
        spark,
        t={0: 50, 1: 5, 19: 50, 20: 5, 30: 5},
        up={-3: 50, -2: 5, -1: 50, 0: 5, 15: 50, 16: 5},
        down={0: 50, 1: 5, 19: 5},
    )
    assert_rows_equal(
        jams.jam_propagation(
            stats_df, make_neighbours_df(spark, {"t": ["up", "up", "t", "down"]})
        ),
        [("t", "up", 2, 1, 0.5, 3.0), ("t", "down", 2, 0, 0.0, None)],
    )


def test_outage_requires_three_minute_gap_and_counts_minutes_with_other_monitors_active(
    spark,
):
    stats_df = make_monitor_stats_df(
        spark, a={-5: 1, -2: 2, 2: 3, 2 * MINUTES_PER_DAY: 4}, b={-1: 5, 1: 6, 2: 7}
    )
    assert_rows_equal(
        health.monitor_outages(stats_df),
        [
            ("a", minute(-1), minute(1), 3, 2, 2.0, 3.0),
            (
                "a",
                minute(3),
                minute(2 * MINUTES_PER_DAY - 1),
                2 * MINUTES_PER_DAY - 3,
                0,
                3.0,
                4.0,
            ),
        ],
    )


def test_fault_codes_flip_verdict_only_when_valid_speeds_disagree(spark):
    speeds_by_minute = {-1: [10, 20, 999], 0: [250, 0], 1: [-1, 91], 2: [251, None]}
    readings = [
        ("a", speed, minute(n + 0.5))
        for n, speeds in speeds_by_minute.items()
        for speed in speeds
    ]
    assert_rows_equal(
        health.fault_code_impact(make_df(spark, schemas.READINGS, readings)),
        [
            ("a", minute(-1), 3, 1, 343.0, 15.0, True),
            ("a", minute(1), 2, 1, 45.0, 91.0, False),
            ("a", minute(2), 1, 1, 251.0, None, None),
        ],
    )


def test_message_delayed_past_midnight_changes_verdict(spark):
    events = [
        (10, minute(-0.1), minute(0)),
        (40, minute(0), minute(0.5)),
        (99, None, minute(0)),
    ]
    # Synthetic messages.
    messages = [
        (speed, json.dumps({"monitor_id": "a", "speed": speed}), *times)
        for speed, *times in events
    ]
    assert_rows_equal(
        health.compare_arrival_and_event_time(
            make_df(spark, schemas.MESSAGES, messages)
        ),
        [
            ("a", minute(-1), 1, 0, 10.0, None, None),
            ("a", minute(0), 1, 2, 40.0, 25.0, True),
        ],
    )


def test_neighbour_list_is_trainable_if_target_appears_exactly_once(spark):
    neighbour_lists = {"a": ["z", "a", "Z", "z"], "b": ["b", "b"], "c": ["a"]}
    writes_df = make_stats_df_from_totals(spark, ("a", 0, 5, 1), ("b", 0, 0, 0))
    assert_rows_equal(
        neighbours.validate_neighbours(
            make_neighbours_df(spark, neighbour_lists), writes_df
        ),
        [
            ("a", neighbour_lists["a"], 1, 1, ["Z", "z"], True),
            ("b", neighbour_lists["b"], 2, 1, [], False),
            ("c", neighbour_lists["c"], 0, 0, [], False),
        ],
    )


def test_lag_correlation_joins_on_exact_minutes_only(spark):
    stats_df = make_monitor_stats_df(
        spark,
        t={0: 10, 1: 20, 2: 30},
        up={-2: 50, -1: 40, 0: 40, 1: 70},
        flat={0: 9, 1: 9},
    )
    assert_rows_equal(
        samples.neighbour_lag_correlation(
            make_neighbours_df(spark, {"t": ["up", "flat"]}), stats_df
        ),
        [
            ("t", 0, 1, "up", 3, math.sqrt(3) / 2),
            ("t", 0, 2, "up", 3, -math.sqrt(3) / 2),
            ("t", 0, 3, "up", 2, -1.0),
            ("t", 1, 1, "flat", 2, None),
            ("t", 1, 2, "flat", 1, None),
            ("t", 1, 3, "flat", 0, None),
        ],
    )


def test_sample_quality_counts_duplicate_monitor_twice(spark):
    stats_df = make_monitor_stats_df(spark, t={-1: 5, 0: 65, 9: 69}, up={-3: 60})
    trainable_df = neighbours.build_trainable_lists(
        make_neighbours_df(spark, {"t": ["up", "up", "t"], "up": ["t"]})
    )
    assert_rows_equal(
        samples.sample_quality(trainable_df, stats_df),
        [
            ("t", EVE, 1, [1, 0, 0, 0, 0, 0, 0], 7 / 9, 0),
            ("t", DAY, 2, [0, 0, 0, 0, 0, 0, 2], 15 / 18, 1),
        ],
    )


def test_class_transitions_span_midnight_exclude_gaps_and_break_ties_by_lower_class(
    spark,
):
    stats_df = make_monitor_stats_df(
        spark, a={-2: 35, -1: 65, 0: 35, 1: 5, 3: 65, 4: 65, 5: 70}
    )
    assert_rows_equal(
        evaluation.class_transitions(stats_df),
        [
            ("a", 3, 0, 1, 0.5, True),
            ("a", 3, 6, 1, 0.5, False),
            ("a", 6, 3, 1, 1 / 3, False),
            ("a", 6, 6, 2, 2 / 3, True),
        ],
    )
