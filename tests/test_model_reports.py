"""Test forecasts and model reports against hand-computed results. Minute 0 is midnight."""

import pytest

from roadcast import schemas
from roadcast.operators import evaluation, forecasting, neighbours, registry
from tests.support import (
    assert_rows_equal,
    make_df,
    minute,
    make_neighbours_df,
    make_monitor_stats_df,
)

BACKTEST_SCHEMA = (
    "target_id STRING, minute_ts TIMESTAMP, run_id BIGINT, prediction INT, label INT,"
    " previous_class INT"
)


def make_constant_model(speed_class: int, n_monitors: int = 1) -> list[list[int]]:
    """Return model weights that predict `speed_class` for any positive speeds."""
    return [[int(label == speed_class)] * 3 * n_monitors for label in range(7)]


def make_feature_comparison_model(
    left_index: int, right_index: int, n_monitors: int
) -> list[list[int]]:
    """Return model weights that predict class 6 if the left feature exceeds the right, else 0."""
    weights = [(i == left_index) - (i == right_index) for i in range(3 * n_monitors)]
    return [[0] * len(weights)] * 6 + [weights]


def make_runs_df(spark, *runs):
    """Build model runs from `(run_id, target, training minute, accuracy, path, monitors)`."""
    records = [(run_id, target, minute(n), *rest) for run_id, target, n, *rest in runs]
    return make_df(spark, schemas.MODEL_RUNS, records)


def make_saved_models_df(spark, **models):
    return make_df(spark, schemas.SAVED_MODELS, models.items())


def test_multi_step_forecast_uses_own_and_neighbour_predictions_as_features(spark):
    # `a` is predicted free if it was slower than `still` at lag 1, and `b` if `a` at lag 3 exceeded
    # the default speed for missing data. Predicted speeds are 65 (free) and 5 (congested).
    runs_df = make_runs_df(
        spark,
        (1, "a", -9, 0.5, "swings", ["a", "still"]),
        (2, "b", -2, 0.5, "follows", ["a", "mute"]),
        (3, "b", -1, 0.9, "too_new", ["b"]),
        (4, "still", -9, 0.5, "unsaved", ["still"]),
    )
    models_df = make_saved_models_df(
        spark,
        swings=make_feature_comparison_model(5, 4, 2),
        follows=make_feature_comparison_model(0, 1, 2),
        too_new=make_constant_model(3),
    )
    stats_df = make_monitor_stats_df(
        spark, a={-4: 70, -2: 50, -1: 1}, still={-3: 99, -2: 40, 0: 99}
    )
    expected = {"a": [0, 6, 0, 6, 0], "b": [6, 0, 0, 0, 6]}
    assert_rows_equal(
        forecasting.multi_step_forecast(
            stats_df, runs_df, models_df, as_of=minute(-2), steps=5
        ),
        [
            (
                target,
                step,
                minute(step - 2),
                speed_class,
                "free" if speed_class else "congested",
            )
            for target, classes in expected.items()
            for step, speed_class in enumerate(classes, 1)
        ],
    )


def test_backtest_uses_point_in_time_model_without_fallback(spark):
    runs_df = make_runs_df(
        spark,
        (5, "a", -2, 0.5, "rising", ["a"]),
        (4, "a", -2, 0.9, "three", ["a"]),
        (6, "a", 0, 0.0, "three", ["a"]),
        (2, "a", 2.5, 0.5, "three", ["a", "too many"]),
        (1, "a", 4, 0.1, "three", ["a"]),
    )
    models_df = make_saved_models_df(
        spark,
        rising=make_feature_comparison_model(2, 1, 1),
        three=make_constant_model(3),
    )
    stats_df = make_monitor_stats_df(
        spark, a={-3: 70, -2: 10, -1: 20, 0: 65, 2: 5, 3: 5, 4: 35, 200: 45}
    )
    assert_rows_equal(
        forecasting.backtest_forecasts(stats_df, runs_df, models_df),
        [
            ("a", minute(-2), 5, 6, 1, 6),
            ("a", minute(-1), 5, 0, 2, 1),
            ("a", minute(0), 5, 6, 6, 2),
            ("a", minute(2), 5, 0, 0, None),
            ("a", minute(4), 1, 3, 3, 0),
            ("a", minute(200), 1, 3, 4, None),
        ],
    )


@pytest.fixture
def backtest(spark):
    records = [
        (-1, 1, 3, 6, None),
        (0, 1, 2, 2, 6),
        (1, 1, 0, 2, 2),
        (2, 1, 2, 3, 2),
        (3, 2, 3, 2, 3),
    ]
    records += [(59, 2, 2, 2, None)]
    return make_df(
        spark, BACKTEST_SCHEMA, [("a", minute(n), *rest) for n, *rest in records]
    )


def test_live_accuracy_is_compared_with_persistence_baseline(spark, backtest):
    runs_df = make_runs_df(
        spark, *[(n, "a", -9, n / 10, "path", ["a"]) for n in (1, 2, 3)]
    )
    assert_rows_equal(
        evaluation.live_model_accuracy(backtest, runs_df),
        [(1, "a", 0.1, 4, 0.25, 0.75, 0.5), (2, "a", 0.2, 2, 0.5, 0.5, 0.0)],
    )


def test_confusion_matrix_aggregates_all_models_per_target(backtest):
    assert_rows_equal(
        evaluation.confusion_matrix(backtest),
        [
            ("a", 2, 0, 1, 0.25, 1.0),
            ("a", 2, 2, 2, 0.5, 2 / 3),
            ("a", 2, 3, 1, 0.25, 0.5),
            ("a", 3, 2, 1, 1.0, 1 / 3),
            ("a", 6, 3, 1, 1.0, 0.5),
        ],
    )


def test_congestion_onset_requires_observed_free_flow_in_previous_minute(backtest):
    assert_rows_equal(
        evaluation.verdict_quality_by_hour(backtest),
        [
            (minute(-60), 1, 0, 0, 0, None, None, 0, 0),
            (minute(0), 5, 4, 4, 3, 0.75, 0.75, 2, 1),
        ],
    )


def test_version_comparison_breaks_ties_by_latest_version(spark):
    runs_df = make_runs_df(
        spark,
        (9, "a", -5, 0.5, "one", ["a"]),
        (2, "a", 5, 0.5, "one", ["other"]),
        (3, "a", 5, 0.5, "six", ["a"]),
        (4, "a", 6, 0.5, "unsaved", ["a"]),
        (5, "a", 7, None, "one", ["a"]),
        (6, "mute", 0, 0.5, "one", ["a"]),
    )
    models_df = make_saved_models_df(
        spark, one=make_constant_model(1), six=make_constant_model(6)
    )
    assert_rows_equal(
        evaluation.compare_model_versions(
            make_monitor_stats_df(spark, a={-1: 10, 0: 19, 90: 60}), runs_df, models_df
        ),
        [
            (9, "a", 3, 2, False, False),
            (2, "a", 3, 2, False, True),
            (3, "a", 3, 1, True, False),
            (6, "mute", 0, 0, True, True),
        ],
    )


def test_monitor_failure_masks_every_occurrence_of_the_monitor(spark):
    # `t` is predicted free if the second occurrence of `up` was faster than `t` at lag 1.
    runs_df = make_runs_df(
        spark,
        (1, "t", 0, 0.5, "m", ["up", "t", "up"]),
        (2, "mute", 0, 0.5, "one", ["t"]),
    )
    models_df = make_saved_models_df(
        spark, m=make_feature_comparison_model(8, 7, 3), one=make_constant_model(1)
    )
    stats_df = make_monitor_stats_df(
        spark, t={-1: 40, 0: 20, 1: 70, 2: 5}, up={-1: 10, 0: 10, 1: 65}
    )
    assert_rows_equal(
        evaluation.monitor_failure_impact(stats_df, runs_df, models_df),
        [
            ("t", "up", 1, 4, 2, 2, 1),
            ("t", "t", 1, 4, 1, 2, 1),
            ("mute", "t", 2, 0, 0, 0, 0),
        ],
    )


def test_model_audit_reports_usage_and_first_failed_check(spark):
    runs_df = make_runs_df(
        spark,
        (1, "a", 0, 0.5, "zeros", ["a"]),
        (2, "a", 0, 0.5, "good", ["a"]),
        (3, "a", 1, 0.0, "rejected", ["a"]),
        (4, "b", 0, 0.5, "shared", ["a"]),
        (5, "b", 1, 0.5, "shared", ["a", "b"]),
        (6, "b", 2, 0.5, None, ["b"]),
    )
    models_df = make_saved_models_df(
        spark,
        good=make_constant_model(1),
        zeros=[[0] * 3] * 7,
        shared=make_constant_model(1),
        rejected=make_constant_model(1, 2),
        blank=None,
        short=make_constant_model(1)[:6],
        odd=[[1] * 4] * 7,
    )
    pointers_df = make_df(
        spark, "target_id STRING, model_path STRING", [("c", "gone"), ("d", "blank")]
    )
    assert_rows_equal(
        registry.audit_model_store(models_df, runs_df, pointers_df),
        [
            ("good", "current", "ok"),
            ("zeros", "superseded", "all_zero"),
            ("shared", "superseded", "bad_shape"),
            ("rejected", "orphan", "ok"),
            ("blank", "current", "unreadable"),
            ("short", "orphan", "bad_shape"),
            ("odd", "orphan", "bad_shape"),
            ("gone", "current", "missing"),
        ],
    )


def test_drift_compares_neighbour_lists_by_position(spark):
    trained_lists = {
        "same": "aab",
        "resized": "ab",
        "reordered": "aba",
        "changed": "abb",
    }
    runs = [
        (n, name, 0, 0.5, "path", list(ids))
        for n, (name, ids) in enumerate(trained_lists.items())
    ]
    runs += [
        (-1, "same", 0, 0.9, "path", ["x"]),
        (9, "no_model", 0, 0.0, None, list("aab")),
    ]
    neighbours_df = make_neighbours_df(
        spark, dict.fromkeys([*trained_lists, "no_model"], list("aab"))
    )
    assert_rows_equal(
        neighbours.neighbour_list_drift(
            neighbours_df, registry.current_runs(make_runs_df(spark, *runs))
        ),
        [
            ("same", 0, "same", 0),
            ("resized", 1, "resized", 2),
            ("reordered", 2, "reordered", 2),
            ("changed", 3, "changed", 1),
            ("no_model", None, "no_model", None),
        ],
    )
