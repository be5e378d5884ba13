"""Train models and deploy them for serving.

A model is always saved before anything references it, so a failure between the two steps leaves the
previous model serving. A rejected model is not saved, and its target keeps its current model.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from roadcast.defaults import HOURS, MIN_ACCURACY
from roadcast.functions.clock import timestamp_literal
from roadcast.functions.sql import aggregate
from roadcast.operators.hash_layout import (
    from_hash_rows,
    to_pointer_rows,
    unreadable_hash_rows,
)
from roadcast.operators.neighbours import (
    build_lists_with_trainable_flag,
    build_trainable_lists,
)
from roadcast.operators.registry import (
    MAX_AGE_MINUTES,
    filter_accepted_runs,
    is_accepted,
    classify_staleness,
    with_default_settings,
)
from roadcast.operators.samples import (
    build_samples,
    generate_history_minutes,
    history_range,
    split_samples,
)
from roadcast.operators.training import train_targets, tune_lags_and_hours
from roadcast.sources.hash_store import HashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelStore, with_model_path
from roadcast.sources.training_report import TrainingReport
from roadcast.workspace import materialize

# The low bits of a run id hold a revision counter for runs with the same target and timestamp.
_REVISION_BITS = 10


def train_and_publish(
    store: HashStore,
    neighbours: DataFrame,
    model_store: ModelStore,
    report: TrainingReport,
    as_of: datetime,
    hours: int = HOURS,
    min_accuracy: float = MIN_ACCURACY,
    trained_at: datetime | None = None,
) -> DataFrame:
    """Train every target on the key-value store and update the pointers of accepted models.

    Training uses `hours` of history up to `as_of`. `trained_at` identifies the new version and
    defaults to the current second. The report lists every sample, each target's accuracy, whether
    its neighbour list is trainable, and the unreadable rows.

    Returns one row per target: `n_samples`, `test_minutes`, `weights`, `accuracy`, `published`.
    """
    history_df = store.history(
        neighbours, generate_history_minutes(neighbours.sparkSession, as_of, hours)
    )
    samples_df = build_samples(
        build_trainable_lists(neighbours), from_hash_rows(history_df), as_of, hours
    )
    split_df = materialize(split_samples(samples_df))
    trained_df = train_targets(
        build_lists_with_trainable_flag(neighbours).drop("monitors"), split_df
    )
    results_df = materialize(
        trained_df.selectExpr("*", f"{is_accepted(min_accuracy)} AS published")
    )
    report.write(
        split_df,
        results_df.drop("test_minutes", "weights"),
        unreadable=unreadable_hash_rows(history_df),
    )

    trained_at_expr = (
        f"{timestamp_literal(trained_at or datetime.now(timezone.utc))} AS trained_at"
    )
    published_df = with_model_path(
        results_df.where("published").selectExpr("*", trained_at_expr), model_store.root
    )
    model_store.save(published_df)
    store.upsert(to_pointer_rows(published_df))
    return results_df.drop("trainable")


def train_and_register(
    store: MinuteStore,
    targets: DataFrame,
    model_store: ModelStore,
    registry: ModelRegistry,
    as_of: datetime,
    hours: int = HOURS,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Train the `targets` flagged as `trainable` on the minute store, and register the results.

    Returns all of `targets` with `n_samples`, `test_minutes`, `weights` and `accuracy`.
    """
    neighbour_lists_df = targets.where("trainable").select("target_id", "monitors")
    stats_df = store.read_between(*history_range(as_of, hours))
    samples_df = split_samples(
        build_samples(neighbour_lists_df, stats_df, as_of, hours)
    )
    results_df = materialize(train_targets(targets, samples_df))
    runs_df = results_df.selectExpr(
        "*", f"{timestamp_literal(as_of)} AS trained_at", f"{hours:d} AS n_hours"
    )
    save_and_register(runs_df, model_store, registry, min_accuracy)
    return results_df


def retrain_stale(
    store: MinuteStore,
    neighbours: DataFrame,
    model_store: ModelStore,
    registry: ModelRegistry,
    as_of: datetime,
    hours: int = HOURS,
    max_age_minutes: int = MAX_AGE_MINUTES,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Retrain the targets whose model is missing, too old or built on a different neighbour list.

    Returns every trainable target with its `old_run_id`, the `reason`, the training results (null
    where the model was `fresh`), and whether the model was `replaced`.
    """
    staleness_df = classify_staleness(
        build_trainable_lists(neighbours), registry.read(), as_of, max_age_minutes
    )
    targets_df = staleness_df.selectExpr("*", "reason != 'fresh' AS trainable")
    return train_and_register(
        store, targets_df, model_store, registry, as_of, hours, min_accuracy
    ).selectExpr(
        "target_id",
        "old_run_id",
        "reason",
        "if(trainable, n_samples, NULL) AS n_samples",
        "if(trainable, test_minutes, NULL) AS test_minutes",
        "weights",
        "accuracy",
        f"{is_accepted(min_accuracy)} AS replaced",
    )


def tune_and_register(
    store: MinuteStore,
    neighbours: DataFrame,
    model_store: ModelStore,
    registry: ModelRegistry,
    as_of: datetime,
    lags: Sequence[int],
    hours: Sequence[int],
    min_accuracy: float = MIN_ACCURACY,
) -> None:
    """Tune hyperparameters and register each target's best model, scored on data after `as_of`."""
    neighbour_lists_df = build_trainable_lists(neighbours)
    best_df = tune_lags_and_hours(
        neighbour_lists_df, store.read(), as_of, lags, hours
    ).where("chosen")
    runs_df = best_df.join(neighbour_lists_df, "target_id").selectExpr(
        "*", f"{timestamp_literal(as_of)} AS trained_at"
    )
    save_and_register(materialize(runs_df), model_store, registry, min_accuracy)


def save_and_register(
    results: DataFrame,
    model_store: ModelStore,
    registry: ModelRegistry,
    min_accuracy: float = MIN_ACCURACY,
) -> None:
    """Save the accepted models and register them for serving.

    A model's path ends in a digest of its content. If the target's latest run with the same
    `trained_at` already has that path, this is a rerun and a no-op. Otherwise the model gets the
    next run id and becomes the serving model. These ids are higher than any sequential id starting
    at zero, so they also take precedence over those in a legacy log.
    """
    digest = (
        "left(md5(to_json(struct(monitors, n_lags, n_hours, fill_speed, weights))), 16)"
    )
    accepted_df = with_default_settings(filter_accepted_runs(results, min_accuracy))
    key_hash = (
        f"shiftrightunsigned(xxhash64(target_id, trained_at), {2 + _REVISION_BITS})"
    )
    base_run_id = f"{2**62}L + shiftleft({key_hash}, {_REVISION_BITS})"
    join_keys = ["target_id", "trained_at"]
    latest_runs_df = aggregate(
        registry.read(), join_keys, "max(struct(run_id, model_path)) AS earlier"
    )
    new_runs_df = materialize(
        with_model_path(accepted_df, model_store.root, digest)
        .join(latest_runs_df, join_keys, "left")
        .where("model_path IS DISTINCT FROM earlier.model_path")
        .selectExpr("*", f"greatest({base_run_id}, earlier.run_id + 1) AS run_id")
    )
    model_store.save(new_runs_df)
    registry.register(new_runs_df)
