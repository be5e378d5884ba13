"""Train and evaluate one speed-class model per target, for all targets in one Spark job.

Each model is a multinomial logistic regression without intercept or regularization.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, flatten
from pyspark.sql.pandas.types import from_arrow_schema

from roadcast import schemas
from roadcast.defaults import CLASSES
from roadcast.functions.clock import (
    HOUR,
    add_minutes,
    to_utc_date,
    timestamp_literal,
    period_start,
)
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators import softmax
from roadcast.operators.samples import (
    history_range,
    build_labelled_samples,
    training_cutoffs_for_sample,
    training_range,
)
from roadcast.workspace import get_parallelism, get_num_tasks

_WEIGHTS_TYPE = pa.list_(pa.list_(pa.float64()))
_HISTORY_FIT_SCHEMA = pa.schema(
    {
        "target_id": pa.string(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "weights": _WEIGHTS_TYPE,
        "train_loss": pa.float64(),
        "accuracy": pa.float64(),
    }
)


def collect_sample_sets(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group samples by `keys` and collect them into time-ordered `train` and `test` arrays.

    A target has at most one sample per minute, so a bounded time range bounds the array size.
    Use `fit_full_history` for unbounded ranges.
    """
    collect_expr = "collect_list(struct(minute_ts, label, features))"
    return aggregate(
        samples.repartition(get_parallelism(samples.sparkSession), *keys),
        keys,
        f"sort_array({collect_expr} FILTER (WHERE is_train)) AS train",
        f"sort_array({collect_expr} FILTER (WHERE NOT is_train)) AS test",
    )


def train_models(sample_sets: DataFrame) -> DataFrame:
    """Fit a model on each row's `train` samples and evaluate it on the `test` samples.

    Replaces the arrays with `n_train`, `n_test`, `test_minutes`, `weights` (null without training
    samples) and `accuracy`, the multiclass accuracy on the test samples.
    """
    fit_udf = arrow_udf(_fit_and_test, f"weights {schemas.WEIGHTS}, n_correct BIGINT")
    return sample_sets.withColumn(
        "model", fit_udf(*_flatten_samples("train"), *_flatten_samples("test"))
    ).selectExpr(
        "* EXCEPT (train, test, model)",
        "bigint(size(train)) AS n_train",
        "bigint(size(test)) AS n_test",
        "test.minute_ts AS test_minutes",
        "model.weights",
        "try_divide(model.n_correct, size(test)) AS accuracy",
    )


def train_and_test(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Train and evaluate one model per group. Groups without test samples get null weights."""
    models = train_models(collect_sample_sets(samples, keys))
    return models.withColumn("weights", expr("if(n_test > 0, weights, NULL)"))


def train_targets(targets: DataFrame, samples: DataFrame) -> DataFrame:
    """Add `n_samples`, `test_minutes`, `weights` and `accuracy` to every target."""
    return targets.join(
        train_and_test(samples, ["target_id"]), "target_id", "left"
    ).selectExpr(
        *targets.columns,
        "coalesce(n_train + n_test, 0) AS n_samples",
        "coalesce(test_minutes, array()) AS test_minutes",
        "weights",
        "accuracy",
    )


def walk_forward_validate(neighbour_lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Backtest hourly retraining: train on the hour up to each `as_of`, test on the next."""
    serving_hour = period_start(add_minutes("minute_ts", -1), HOUR)
    fold_assignments = f"""array_append(
        transform({training_cutoffs_for_sample(HOUR)}, hour -> struct(hour AS as_of, true AS is_train)),
        struct({serving_hour} AS as_of, false AS is_train))"""
    samples = build_labelled_samples(neighbour_lists, stats).selectExpr(
        "*", f"inline({fold_assignments})"
    )
    sample_sets = collect_sample_sets(samples, ["target_id", "as_of"]).where(
        "size(train) > 0 AND size(test) > 0"
    )
    return train_models(sample_sets).drop("test_minutes")


def tune_lags_and_hours(
    neighbour_lists: DataFrame,
    stats: DataFrame,
    as_of: datetime,
    lags: Sequence[int],
    hours: Sequence[int],
) -> DataFrame:
    """Grid search over lag counts and training window lengths, testing on all minutes after `as_of`.

    `chosen` marks each target's most accurate setting; ties go to fewer lags, then fewer hours.
    Samples are built and shuffled once with the maximum lag count, since the features for a smaller
    lag count are a suffix of that feature vector.
    """
    max_lags = max(lags)
    start, end = history_range(as_of, max(hours))
    samples = build_labelled_samples(
        neighbour_lists,
        stats.where(f"minute_ts >= {timestamp_literal(start)}"),
        max_lags,
    )
    # The test range is unbounded, so collect its samples per day to limit the array size.
    samples = samples.selectExpr(
        "*", f"minute_ts <= {timestamp_literal(end)} AS is_train"
    ).selectExpr("*", f"if(is_train, NULL, {to_utc_date('minute_ts')}) AS test_day")
    grid_expr = _hyperparameter_grid(as_of, lags, hours)
    keys = ["target_id", "n_lags", "n_hours"]

    def truncate_features(samples: Sql) -> Sql:
        length = f"int(size(each.features) div {max_lags} * n_lags)"
        features = f"slice(each.features, -{length}, {length}) AS features"
        return f"transform({samples}, each -> struct(each.minute_ts, each.label, {features}))"

    sample_sets = (
        collect_sample_sets(samples, ["target_id", "test_day"])
        .selectExpr("*", grid_expr)
        .selectExpr(
            *keys,
            "size(test) > 0 AS is_test",
            f"{truncate_features('filter(train, each -> each.minute_ts >= first_minute)')} AS train",
            f"{truncate_features('test')} AS test",
        )
    )
    models = train_models(sample_sets.where("NOT is_test")).selectExpr(
        *keys, "n_train", "weights"
    )
    grid = neighbour_lists.selectExpr("target_id", grid_expr).join(models, keys, "left")
    results = aggregate(
        _with_n_correct(grid.join(sample_sets.where("is_test"), keys, "left")),
        keys,
        "coalesce(first(n_train), 0) AS n_train",
        "coalesce(sum(array_size(test)), 0) AS n_test",
        "first(weights) FILTER (WHERE is_test) AS weights",
        "sum(n_correct) / sum(array_size(test)) AS accuracy",
    )
    rank = "row_number() OVER (PARTITION BY target_id ORDER BY accuracy DESC, n_lags, n_hours)"
    return results.selectExpr("*", f"{rank} = 1 AND accuracy IS NOT NULL AS chosen")


def _hyperparameter_grid(
    as_of: datetime, lags: Sequence[int], hours: Sequence[int]
) -> Sql:
    """Generator: `n_lags`, `n_hours` and the `first_minute` that such a model trains on."""
    param_structs = (
        f"struct({n_lags:d} AS n_lags, {n_hours:d} AS n_hours,"
        f" {timestamp_literal(training_range(as_of, n_hours, n_lags)[0])} AS first_minute)"
        for n_lags, n_hours in product(sorted(set(lags)), sorted(set(hours)))
    )
    return f"inline(array({', '.join(param_structs)}))"


def fit_full_history(
    neighbour_lists: DataFrame, stats: DataFrame, test_from: datetime
) -> DataFrame:
    """Fit each target's model on all samples before `test_from`, and evaluate it on the rest.

    Runs one exact fit per target, regardless of history length. A target has at most one sample per
    minute, regardless of traffic volume, which is about 63 MB per year for five neighbours.
    """
    is_train = f"minute_ts < {timestamp_literal(test_from)} AS is_train"
    return (
        build_labelled_samples(neighbour_lists, stats)
        .selectExpr("target_id", "minute_ts", "label", "features", is_train)
        .repartition(get_num_tasks(stats), "target_id")
        .groupBy("target_id")
        .applyInArrow(_fit_history, from_arrow_schema(_HISTORY_FIT_SCHEMA))
    )


def _fit_history(samples: pa.Table) -> pa.Table:
    samples = samples.sort_by("minute_ts")
    features = (
        samples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(samples), -1)
    )
    labels = samples["label"].to_numpy()
    is_train = samples["is_train"].to_numpy()
    train, test = ((features[mask], labels[mask]) for mask in (is_train, ~is_train))
    n_train, n_test = len(train[1]), len(test[1])
    result = {
        "target_id": samples["target_id"][0].as_py(),
        "n_train": n_train,
        "n_test": n_test,
    }
    if n_train:
        [weights] = softmax.fit_all([train])
        result["weights"] = list(weights)
        result["train_loss"] = softmax.total_log_loss(weights, *train) / n_train
        result["accuracy"] = _n_correct(weights, test) / n_test if n_test else None
    return pa.Table.from_pylist([result], _HISTORY_FIT_SCHEMA)


def _with_n_correct(sample_sets: DataFrame) -> DataFrame:
    """Add `n_correct`, the number of correctly classified `test` samples; null without `weights`."""
    count_udf = arrow_udf(_count_correct, "BIGINT")
    return sample_sets.withColumn(
        "n_correct", count_udf(flatten("weights"), *_flatten_samples("test"))
    )


def _flatten_samples(samples: str) -> tuple[Column, Column]:
    """Split an array of samples into flat feature and label arrays for zero-copy NumPy conversion."""
    return expr(f"flatten({samples}.features)"), expr(f"{samples}.label")


def _unflatten_samples(
    features: pa.Array, labels: pa.Array
) -> list[softmax.Samples | None]:
    return [
        (
            (
                row_features.values.to_numpy().reshape(len(row_labels), -1),
                row_labels.values.to_numpy(),
            )
            if row_labels.is_valid and len(row_labels)
            else None
        )
        for row_features, row_labels in zip(features, labels)
    ]


def _n_correct(weights: np.ndarray, samples: softmax.Samples | None) -> int:
    if samples is None:
        return 0
    features, labels = samples
    return np.count_nonzero(
        softmax.compute_logits(weights, features).argmax(axis=1) == labels
    )


def _fit_and_test(
    train_features: pa.Array,
    train_labels: pa.Array,
    test_features: pa.Array,
    test_labels: pa.Array,
) -> pa.Array:
    train_sets = _unflatten_samples(train_features, train_labels)
    test_sets = _unflatten_samples(test_features, test_labels)
    trainable_indices = [i for i, train in enumerate(train_sets) if train is not None]
    models = [(None, None)] * len(train_sets)
    for i, weights in zip(
        trainable_indices, softmax.fit_all([train_sets[i] for i in trainable_indices])
    ):
        models[i] = list(weights), _n_correct(weights, test_sets[i])
    return pa.array(
        models, pa.struct({"weights": _WEIGHTS_TYPE, "n_correct": pa.int64()})
    )


def _count_correct(models: pa.Array, features: pa.Array, labels: pa.Array) -> pa.Array:
    counts = [
        (
            _n_correct(model.values.to_numpy().reshape(CLASSES, -1), test)
            if model.is_valid
            else None
        )
        for model, test in zip(models, _unflatten_samples(features, labels))
    ]
    return pa.array(counts, pa.int64())
