"""Model inference. Each forecast uses only speeds from before the predicted minute."""

from datetime import datetime, timedelta

import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, flatten

from roadcast.defaults import CLASSES, LAGS
from roadcast.functions.clock import MINUTE, add_minutes, timestamp_literal
from roadcast.functions.linear import has_shape, predicted_class
from roadcast.functions.speed import (
    class_midpoint_speed,
    congestion_verdict,
    mean_speed,
    speed_class,
)
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators import features, registry, softmax
from roadcast.operators.joins import join_lookup
from roadcast.operators.samples import history_range, minute_between
from roadcast.workspace import repartition_if_large, materialize


def score_features(vectors: DataFrame, models: DataFrame, on: list[str]) -> DataFrame:
    """Add `prediction` and `verdict` to rows with `features`; null without a compatible model."""
    with_weights = vectors.join(models.selectExpr(*on, "weights"), on, "left")
    valid_weights = f"if({has_shape('weights', 'size(features)')}, weights, NULL)"
    prediction = f"{predicted_class(valid_weights, 'features')} AS prediction"
    scored = with_weights.selectExpr("* EXCEPT (weights)", prediction)
    return scored.selectExpr("*", f"{congestion_verdict('prediction')} AS verdict")


def forecast(
    blocks: DataFrame, saved_models: DataFrame, stats: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Forecast the packed minutes of each `target_id` using its `monitors` and `model_path`.

    No model may look back more than `lags` minutes. If the path is null, missing or points to an
    incompatible model, the target keeps its rows and features with a null prediction.
    """
    return score_features(
        features.build_block_features(blocks, stats, lags), saved_models, ["model_path"]
    )


def answer_requests(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add `status`, `prediction` and `verdict` to requests with a `minute_ts` and a `run_id`.

    The status is `bad_time`, `no_model`, `bad_model` or `ok`. `forecasts` has one row per run and
    minute, regardless of how many users request it.
    """
    return requests.join(
        forecasts, ["target_id", "run_id", "minute_ts"], "left"
    ).selectExpr(
        *requests.columns,
        """CASE WHEN minute_ts IS NULL THEN 'bad_time'
                WHEN run_id IS NULL THEN 'no_model'
                WHEN prediction IS NULL THEN 'bad_model'
                ELSE 'ok' END AS status""",
        "prediction",
        "verdict",
    )


def backtest_forecasts(
    stats: DataFrame, runs: DataFrame, saved_models: DataFrame
) -> DataFrame:
    """Forecast every observed minute with the model active at that time, and add the actual label.

    Minutes whose model is unusable are dropped; there is no fallback to an older model.
    """
    members = features.expand_neighbours(registry.filter_accepted_runs(runs))
    monitors = members.select("monitor_id").distinct()
    series = materialize(
        join_lookup(features.speed_series(stats), monitors, "monitor_id", "left_semi")
    )
    blocks = series.selectExpr("monitor_id AS target_id", "block_start")
    periods = registry.get_validity_periods_by_block(
        blocks, runs, features.BLOCK_MINUTES * MINUTE
    )
    scored = score_history(periods, series, registry.load_models(runs, saved_models))
    return scored.where(registry.is_valid_at("minute_ts")).selectExpr(
        "target_id",
        "minute_ts",
        "run_id",
        "prediction",
        "label",
        f"{speed_class('previous_speed')} AS previous_class",
    )


def score_history(
    neighbour_lists: DataFrame, series: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the `prediction` and `label` of every observed minute, for runs that have a model.

    Every minute of a block is needed, so all 60 predictions for a panel are batched in NumPy. This
    is several times faster than evaluating `predicted_class` for each minute.
    """
    run_keys = ["target_id", "run_id"]
    panels = repartition_if_large(
        features.lagged_speeds(neighbour_lists, series), *run_keys
    )
    joined = features.fill_missing_speed(panels).join(
        models.selectExpr(*run_keys, "weights"), run_keys
    )
    scored = joined.withColumn("predictions", block_predictions("speeds"))
    return features.attach_label(scored).selectExpr(
        "*", "predictions[place] AS prediction"
    )


def block_predictions(speeds: Sql) -> Column:
    """Predict a class for each minute of an imputed panel using the row's `weights`."""
    return arrow_udf(_predict_blocks, "ARRAY<INT>")(
        expr(speeds), "width", flatten("weights")
    )


def _predict_blocks(panels: pa.Array, widths: pa.Array, models: pa.Array) -> pa.Array:
    predictions = []
    for speeds, width, model in zip(panels, widths.to_numpy(), models):
        weights = model.values.to_numpy().reshape(CLASSES, -1)
        vectors = sliding_window_view(speeds.values.to_numpy(), weights.shape[1])[
            ::width
        ]
        predictions.append(
            softmax.compute_logits(weights, vectors).argmax(axis=1).astype("int32")
        )
    return pa.array(predictions, pa.list_(pa.int32()))


def multi_step_forecast(
    stats: DataFrame,
    runs: DataFrame,
    saved_models: DataFrame,
    as_of: datetime,
    steps: int,
) -> DataFrame:
    """Forecast `steps` minutes past `as_of` by feeding predicted speeds back into all models.

    Each predicted class is mapped to its midpoint speed. Monitors without a forecast carry forward
    their speed at `as_of`. Each step references the previous one once, so the plan grows linearly.
    """
    _, as_of = history_range(as_of)
    models = registry.load_models(registry.current_runs(runs, as_of), saved_models)
    model_monitors = features.expand_neighbours(
        models.select("target_id", "monitors", "weights")
    )
    members = materialize(
        join_lookup(
            model_monitors, _get_recent_speeds(stats, as_of), "monitor_id", "left"
        ).selectExpr("* EXCEPT (weights)", "if(pos = width, weights, NULL) AS weights")
    )
    predictions = members.limit(0).selectExpr(
        "monitor_id", "CAST(array() AS ARRAY<INT>) AS predictions"
    )
    for step in range(steps):
        predictions = _forecast_next_step(
            join_lookup(members, predictions, "monitor_id", "left"), step
        )
    forecasts = predictions.selectExpr(
        "monitor_id", "posexplode(predictions) AS (done, prediction)"
    )
    return forecasts.selectExpr(
        "monitor_id AS target_id",
        "done + 1 AS step",
        f"{add_minutes(timestamp_literal(as_of), 'done + 1')} AS minute_ts",
        "prediction",
        f"{congestion_verdict('prediction')} AS verdict",
    )


def _get_recent_speeds(stats: DataFrame, as_of: datetime) -> DataFrame:
    """Collect each monitor's speeds in the `LAGS` minutes up to `as_of` as `known`, oldest first."""
    minutes = [as_of - timedelta(minutes=lag) for lag in reversed(range(LAGS))]
    speeds = (
        f"max(if(minute_ts = {timestamp_literal(ts)}, {mean_speed()}, NULL))"
        for ts in minutes
    )
    recent_stats = stats.where(minute_between(minutes[0], as_of))
    return aggregate(
        recent_stats, ["monitor_id"], f"array({', '.join(speeds)}) AS known"
    )


def _forecast_next_step(members: DataFrame, completed_steps: int) -> DataFrame:
    """Append the next step's prediction to each target's `predictions`.

    The model uses the last `LAGS` values of each member's `known` speeds followed by its
    `predictions`. The target's own row, at `pos = width`, supplies its weights and predictions.
    """
    speeds = [
        (
            f"known[{index}]"
            if index < LAGS
            else f"coalesce({class_midpoint_speed(f'predictions[{index - LAGS}]')}, known[{LAGS - 1}])"
        )
        for index in range(completed_steps, completed_steps + LAGS)
    ]
    speeds_struct = f"struct(pos, array({', '.join(speeds)}) AS speeds)"
    grouped = aggregate(
        members,
        ["target_id"],
        f"sort_array(collect_list({speeds_struct}) FILTER (WHERE pos < width)).speeds AS series",
        "first(weights, true) AS weights",
        "first(predictions, true) FILTER (WHERE pos = width) AS predictions",
    )
    by_lag = ", ".join(
        f"transform(series, speeds -> speeds[{lag}])" for lag in range(LAGS)
    )
    vectors = features.fill_missing_speed(
        grouped.selectExpr("*", f"concat({by_lag}) AS speeds")
    )
    prediction = predicted_class("weights", "speeds")
    return vectors.selectExpr(
        "target_id AS monitor_id",
        f"array_append(coalesce(predictions, array()), {prediction}) AS predictions",
    )
