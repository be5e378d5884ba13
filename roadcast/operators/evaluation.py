"""Forecast evaluation metrics. Most of these aggregate the output of `backtest_forecasts`."""

from pyspark.sql import DataFrame

from roadcast.defaults import FILL_SPEED
from roadcast.functions.clock import HOUR, period_start
from roadcast.functions.speed import is_congested_class, speed_class
from roadcast.functions.sql import aggregate, fraction_where
from roadcast.operators import features, registry
from roadcast.operators.forecasting import block_predictions, score_history
from roadcast.operators.joins import join_lookup
from roadcast.workspace import materialize

IS_JAM = is_congested_class("label")
IS_ALARM = is_congested_class("prediction")

_PRECISION_AND_RECALL = (
    "try_divide(n_hits, n_alarms) AS jam_precision",
    "try_divide(n_hits, n_jams) AS jam_recall",
)


def model_accuracy(scored: DataFrame) -> DataFrame:
    """Return the number of scored rows and the prediction accuracy for each target."""
    return aggregate(
        scored,
        ["target_id"],
        "count(*) AS n_test",
        f"{fraction_where('prediction = label')} AS accuracy",
    )


def live_model_accuracy(backtest: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each model's live accuracy with its test accuracy and a persistence baseline."""
    baseline_prediction = f"coalesce(previous_class, {speed_class(str(FILL_SPEED))})"
    live_metrics = aggregate(
        backtest,
        ["run_id", "target_id"],
        "count(*) AS n_forecasts",
        f"{fraction_where('prediction = label')} AS live_accuracy",
        f"{fraction_where(f'{IS_ALARM} = {IS_JAM}')} AS verdict_accuracy",
        f"{fraction_where(f'{baseline_prediction} = label')} AS baseline_accuracy",
    )
    recorded_metrics = runs.selectExpr(
        "run_id", "target_id", "accuracy AS recorded_accuracy"
    )
    return recorded_metrics.join(live_metrics, ["run_id", "target_id"])


def confusion_matrix(backtest: DataFrame) -> DataFrame:
    """Build a confusion matrix per target. The shares on the diagonal are recall and precision."""
    cells = aggregate(
        backtest, ["target_id", "label", "prediction"], "count(*) AS n_forecasts"
    )
    share_exprs = (
        f"n_forecasts / sum(n_forecasts) OVER (PARTITION BY target_id, {axis}) AS share_of_{axis}"
        for axis in ("label", "prediction")
    )
    # A target has at most 49 cells, so repartition by target to share one shuffle for both windows.
    return cells.repartition("target_id").selectExpr("*", *share_exprs)


def verdict_quality_by_hour(backtest: DataFrame) -> DataFrame:
    """Compute hourly congestion precision and recall, and count correctly predicted jam onsets."""
    is_true_positive = f"{IS_JAM} AND {IS_ALARM}"
    is_onset = f"{IS_JAM} AND NOT {is_congested_class('previous_class')}"
    return aggregate(
        backtest,
        [f"{period_start('minute_ts', HOUR)} AS hour_ts"],
        "count(*) AS n_forecasts",
        f"count_if({IS_JAM}) AS n_jams",
        f"count_if({IS_ALARM}) AS n_alarms",
        f"count_if({is_true_positive}) AS n_hits",
        *_PRECISION_AND_RECALL,
        f"count_if({is_onset}) AS n_onsets",
        f"count_if({is_onset} AND {IS_ALARM}) AS n_onsets_caught",
    )


def alarm_levels(probabilities: DataFrame, n_levels: int = 20) -> DataFrame:
    """Compute alarm precision and recall at each `probability` threshold (`level`).

    Rows are first binned by probability. Each bin then counts towards all thresholds at or below it.
    """
    bins = aggregate(
        probabilities,
        [f"int(least(floor(probability * {n_levels}), {n_levels - 1})) AS step"],
        "count(*) AS n_rows",
        "count_if(congested) AS n_jams",
    )
    threshold_counts = aggregate(
        bins.selectExpr("*", f"explode(sequence(0, {n_levels - 1})) AS lowest"),
        [f"lowest / {n_levels} AS level"],
        "sum(n_jams) AS n_jams",
        "sum(if(step >= lowest, n_rows, 0)) AS n_alarms",
        "sum(if(step >= lowest, n_jams, 0)) AS n_hits",
    )
    return threshold_counts.selectExpr("*", *_PRECISION_AND_RECALL)


def compare_model_versions(
    stats: DataFrame, runs: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Score every usable version of a target's model on all of the target's minutes."""
    run_keys = ["run_id", "target_id"]
    versions = registry.load_models(registry.filter_accepted_runs(runs), saved_models)
    neighbour_lists = versions.selectExpr(*run_keys, "monitors")
    scores = aggregate(
        score_history(neighbour_lists, features.speed_series(stats), versions),
        run_keys,
        "count(*) AS n_samples",
        "count_if(prediction = label) AS n_correct",
    )
    scored_versions = materialize(
        versions.join(scores, run_keys, "left").selectExpr(
            *run_keys,
            "coalesce(n_samples, 0) AS n_samples",
            "coalesce(n_correct, 0) AS n_correct",
            "trained_at",
        )
    )
    newest_and_best = aggregate(
        scored_versions,
        ["target_id"],
        "max(struct(trained_at, run_id)).run_id AS newest",
        "max(struct(n_correct, trained_at, run_id)).run_id AS best",
    )
    return join_lookup(scored_versions, newest_and_best, "target_id").selectExpr(
        *run_keys,
        "n_samples",
        "n_correct",
        "run_id = newest AS is_newest",
        "run_id = best AS is_best",
    )


def monitor_failure_impact(
    stats: DataFrame, runs: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Measure how an outage of each single input monitor would affect a target's current model.

    Every observed minute of the target is forecast with and without the monitor. `n_flipped` counts
    changed verdicts, and `n_hits_lost` counts the true positives (`n_hits`) that would be missed.
    """
    models = materialize(
        registry.load_models(registry.current_runs(runs), saved_models)
    )
    panels = features.lagged_speeds(
        models.select("target_id", "monitors"), features.speed_series(stats)
    )
    explode_monitors = "explode(array_distinct(monitors)) AS monitor_id"
    is_masked = "monitors[slot % width] = monitor_id"
    masked_speeds = (
        f"transform(speeds, (speed, slot) -> if({is_masked}, {FILL_SPEED}D, speed))"
    )
    blocks = (
        features.fill_missing_speed(panels.where("own_speeds IS NOT NULL"))
        .join(models.select("target_id", "monitors", "weights"), "target_id")
        .withColumn("predictions", block_predictions("speeds"))
        .selectExpr("*", explode_monitors)
        .withColumn("if_silent", block_predictions(masked_speeds))
    )
    is_flipped = f"{IS_ALARM} != {is_congested_class('if_silent[place]')}"
    conditions = {
        "n_forecasts": "true",
        "n_flipped": is_flipped,
        "n_hits": f"{IS_JAM} AND {IS_ALARM}",
        "n_hits_lost": f"{IS_JAM} AND {IS_ALARM} AND {is_flipped}",
    }
    keys = ["target_id", "monitor_id"]
    impact_counts = aggregate(
        features.attach_label(blocks).selectExpr(
            "*", "predictions[place] AS prediction"
        ),
        keys,
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items()),
    )
    model_monitors = models.selectExpr("target_id", explode_monitors, "run_id")
    return model_monitors.join(impact_counts, keys, "left").selectExpr(
        *model_monitors.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in conditions),
    )


def class_transitions(stats: DataFrame) -> DataFrame:
    """Count each monitor's speed class transitions between consecutive minutes.

    The most likely next class is a baseline forecast that a model should outperform.
    """
    counts = aggregate(
        features.consecutive_speeds(stats),
        [
            "monitor_id",
            f"{speed_class('earlier')} AS from_class",
            f"{speed_class('later')} AS to_class",
        ],
        "count(*) AS n_transitions",
    )
    window = "PARTITION BY monitor_id, from_class"
    return counts.selectExpr(
        "*",
        f"n_transitions / sum(n_transitions) OVER ({window}) AS probability",
        f"row_number() OVER ({window} ORDER BY n_transitions DESC, to_class) = 1 AS is_likeliest",
    )
