"""Test models by comparing their loss with an exact solver's and scoring held-out samples."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from roadcast.functions.clock import timestamp_literal
from roadcast.functions.linear import predicted_class
from roadcast.operators import pooled, softmax
from roadcast.operators.neighbours import build_trainable_lists
from roadcast.operators.training import fit_full_history, walk_forward_validate
from roadcast.plans import AS_OF, TEST_FROM, stages, streams, training, training_sql
from tests.support import (
    assert_rows_equal,
    make_df,
    make_neighbours_df,
    collect_records,
    rows,
    make_stats_df,
)

MAX_EXCESS_LOSS = 0.1
MINUTE = timedelta(minutes=1)


def query_samples_by_target(duck, query) -> dict[str, list[dict]]:
    samples = defaultdict(list)
    for sample in collect_records(duck.sql(query)):
        samples[sample["target_id"]].append(sample)
    return samples


def between(samples, start_ts, end_ts) -> list[dict]:
    return [s for s in samples if start_ts <= s["minute_ts"] <= end_ts]


def to_features_and_labels(samples) -> tuple[np.ndarray, np.ndarray]:
    return np.array([s["features"] for s in samples]), np.array(
        [s["label"] for s in samples]
    )


def compute_mean_loss(weights, features, labels) -> float:
    logits = features @ np.transpose(weights)
    return np.mean(
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    )


def compute_optimal_loss(features, labels) -> float:
    """Return the minimum loss found by a damped Newton solver independent of the library's."""
    basis = np.linalg.svd(features, full_matrices=False)[0][
        :, : np.linalg.matrix_rank(features)
    ]
    weights, loss = np.zeros((7, basis.shape[1])), np.log(7)
    for _ in range(60):
        logits = basis @ weights.T
        probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        jacobian = probs[:, :, None] * (np.eye(7) - probs[:, None, :])
        outer_products = basis[:, :, None] * basis[:, None, :]
        hessian = (
            np.tensordot(jacobian, outer_products, (0, 0))
            .swapaxes(1, 2)
            .reshape(weights.size, -1)
        )
        gradient = ((probs - np.eye(7)[labels]).T @ basis).ravel()
        step = np.linalg.solve(
            hessian + 1e-12 * np.eye(weights.size), gradient
        ).reshape(7, -1)
        candidates = (weights - step / 2**n for n in range(30))
        next_weights = next(
            (
                w
                for w in candidates
                if compute_mean_loss(w, basis, labels) < loss - 1e-5
            ),
            None,
        )
        if next_weights is None:
            break
        weights, loss = next_weights, compute_mean_loss(next_weights, basis, labels)
    return loss


def predict(weights, features) -> int:
    logits = [sum(w * x for w, x in zip(row, features, strict=True)) for row in weights]
    return logits.index(max(logits))


def accuracy(weights, samples) -> float:
    return np.mean([predict(weights, s["features"]) == s["label"] for s in samples])


def assert_well_fitted(cases: list[tuple[dict, list, list]]) -> None:
    """Check accuracy and mean excess loss for (result row, train samples, test samples) cases."""
    excess_losses = []
    for row, train, test in cases:
        if train and test:
            assert row["accuracy"] == pytest.approx(accuracy(row["weights"], test))
            excess_losses.append(
                compute_mean_loss(row["weights"], *to_features_and_labels(train))
                - compute_optimal_loss(*to_features_and_labels(train))
            )
        else:
            assert (row["weights"], row["accuracy"]) == (None, None)
    assert np.mean(excess_losses) < MAX_EXCESS_LOSS


def assert_trained_on_last_hour(results: list[dict], samples: dict, as_of) -> None:
    cases = []
    for row in results:
        hour_samples = between(samples[row["target_id"]], as_of - 57 * MINUTE, as_of)
        test = [s for s in hour_samples if s["minute_ts"] in row["test_minutes"]]
        assert (row["n_samples"], len(row["test_minutes"])) == (
            len(hour_samples),
            len(test),
        )
        cases.append((row, [s for s in hour_samples if s not in test], test))
    assert_well_fitted(cases)


def test_train_and_publish_models(spark, data_dir, duck):
    results = collect_records(training.train_and_publish_models(spark, data_dir))
    assert len(results) == len(duck.sql("SELECT DISTINCT target_id FROM neighbours"))
    assert all(row["published"] == bool(row["accuracy"]) for row in results)
    samples = query_samples_by_target(duck, training_sql.DUMPED_SAMPLES)
    assert_trained_on_last_hour(results, samples, AS_OF)


def test_run_training(spark, data_dir, duck):
    results = collect_records(stages.run_training(spark, data_dir))
    samples = query_samples_by_target(duck, training_sql.STORED_SAMPLES)
    assert_trained_on_last_hour(results, samples, AS_OF)


def test_retrain_stale_models(spark, data_dir, duck):
    result_df = training.retrain_stale_models(spark, data_dir)
    reasons_df = result_df.select("target_id", "old_run_id", "reason")
    assert_rows_equal(reasons_df, duck.sql(training_sql.STALENESS))
    fresh_df = result_df.where("reason = 'fresh'").drop(
        "target_id", "old_run_id", "reason"
    )
    assert set(rows(fresh_df)) == {(None, None, None, None, False)}
    retrained = collect_records(result_df.where("reason != 'fresh'"))
    assert all(row["replaced"] == bool(row["accuracy"]) for row in retrained)
    samples = query_samples_by_target(duck, training_sql.STORED_SAMPLES)
    assert_trained_on_last_hour(retrained, samples, AS_OF)


def test_messages_to_forecasts(spark, data_dir, duck):
    results = collect_records(streams.messages_to_forecasts(spark, data_dir))
    samples = query_samples_by_target(duck, training_sql.ARRIVAL_SAMPLES)
    assert_trained_on_last_hour(results, samples, streams.FEED_AS_OF)
    inputs = [
        (row["target_id"], row["features"], row["actual_class"]) for row in results
    ]
    assert_rows_equal(inputs, duck.sql(training_sql.NEXT_FEED_MINUTE))
    for row in results:
        expected = predict(row["weights"], row["features"]) if row["accuracy"] else None
        assert row["prediction"] == expected


def test_walk_forward_training(spark, data_dir, duck):
    results = collect_records(training.walk_forward_training(spark, data_dir))
    results_by_key = {(row["target_id"], row["as_of"]): row for row in results}
    cases = []
    for target_id, samples in query_samples_by_target(
        duck, training_sql.STORED_SAMPLES
    ).items():
        for as_of in {(s["minute_ts"] - MINUTE).replace(minute=0) for s in samples}:
            train = between(samples, as_of - 57 * MINUTE, as_of)
            test = between(samples, as_of + MINUTE, as_of + 60 * MINUTE)
            if train:
                row = results_by_key[target_id, as_of]
                assert (row["n_train"], row["n_test"]) == (len(train), len(test))
                cases.append((row, train, test))
    assert len(cases) == len(results)
    assert_well_fitted(cases)


def test_tune_lags_and_hours(spark, data_dir, duck):
    results = collect_records(training.tune_lags_and_hours(spark, data_dir))
    samples_by_lags = {
        n_lags: query_samples_by_target(
            duck,
            training_sql.STORED_SAMPLES.replace("[3, 2, 1]", f"range({n_lags}, 0, -1)"),
        )
        for n_lags in training.TUNING_LAGS
    }
    as_of = training.TUNING_AS_OF
    cases = []
    candidates_by_target = defaultdict(list)
    for row in results:
        samples = samples_by_lags[row["n_lags"]][row["target_id"]]
        train = between(
            samples, as_of - (60 * row["n_hours"] - row["n_lags"]) * MINUTE, as_of
        )
        test = [s for s in samples if s["minute_ts"] > as_of]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        cases.append((row, train, test))
        candidates_by_target[row["target_id"]].append(row)
    assert_well_fitted(cases)

    assert len(candidates_by_target) == len(duck.sql(training_sql.STALENESS))
    for candidates in candidates_by_target.values():
        evaluated = [row for row in candidates if row["accuracy"] is not None]
        evaluated.sort(
            key=lambda row: (-row["accuracy"], row["n_lags"], row["n_hours"])
        )
        assert (
            len(candidates) == 6
            and [row for row in candidates if row["chosen"]] == evaluated[:1]
        )


def assert_fitted_on_history(results: list[dict], samples: dict) -> None:
    assert {row["target_id"] for row in results} == set(samples)
    excess_losses = []
    for row in results:
        train = [s for s in samples[row["target_id"]] if s["minute_ts"] < TEST_FROM]
        test = [s for s in samples[row["target_id"]] if s["minute_ts"] >= TEST_FROM]
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        expected_accuracy = (
            pytest.approx(accuracy(row["weights"], test)) if train and test else None
        )
        assert row["accuracy"] == expected_accuracy
        if train:
            assert row["train_loss"] == pytest.approx(
                compute_mean_loss(row["weights"], *to_features_and_labels(train))
            )
            excess_losses.append(
                row["train_loss"] - compute_optimal_loss(*to_features_and_labels(train))
            )
        else:
            assert (row["weights"], row["train_loss"]) == (None, None)
    assert max(excess_losses) < MAX_EXCESS_LOSS


def test_served_models_match_tuned_models(spark, data_dir, duck):
    tuned_df = training.tune_lags_and_hours(spark, data_dir).where(
        "chosen AND accuracy > 0"
    )
    served_df = training.serve_tuned_models(spark, data_dir)
    model_cols = ["target_id", "n_lags", "n_hours", "accuracy", "weights"]
    assert_rows_equal(
        served_df.where("published").select(*model_cols), tuned_df.select(*model_cols)
    )
    expected_targets = duck.sql(
        """SELECT DISTINCT target_id, target_id IN (SELECT target_id FROM neighbours)
           FROM (FROM neighbours UNION BY NAME FROM forecast_requests)
           WHERE target_id IS NOT NULL"""
    )
    assert_rows_equal(served_df.select("target_id", "is_known"), expected_targets)
    for row in collect_records(served_df.where("published")):
        assert row["prediction"] == predict(row["weights"], row["features"])


def test_fit_full_history_models(spark, data_dir, duck):
    results = collect_records(training.fit_full_history_models(spark, data_dir))
    assert_fitted_on_history(
        results, query_samples_by_target(duck, training_sql.STORED_SAMPLES)
    )


def test_sparse_test_data_does_not_affect_fit(spark):
    rng = np.random.default_rng(5)
    train_speeds = {
        ("1", TEST_FROM - n * MINUTE): rng.integers(5, 70) for n in range(1, 110)
    }
    test_speeds = {("1", TEST_FROM + 60 * n * MINUTE): 40 for n in range(2000)}
    neighbour_lists_df = build_trainable_lists(make_neighbours_df(spark, {"1": ["1"]}))
    [train_only], [combined], [test_only] = (
        collect_records(
            fit_full_history(
                neighbour_lists_df, make_stats_df(spark, speeds), TEST_FROM
            )
        )
        for speeds in (train_speeds, train_speeds | test_speeds, test_speeds)
    )
    assert (combined["weights"], combined["train_loss"]) == (
        train_only["weights"],
        train_only["train_loss"],
    )
    assert (combined["n_train"], combined["n_test"], train_only["accuracy"]) == (
        109,
        2000,
        None,
    )
    assert tuple(test_only.values()) == ("1", 0, 2000, None, None, None)


def test_train_models_uses_no_holdout_set(spark, data_dir, duck):
    samples = query_samples_by_target(duck, training_sql.STORED_SAMPLES)
    excess_losses = []
    for row in collect_records(stages.train_models(spark, data_dir)):
        training_set = to_features_and_labels(
            between(samples[row["target_id"]], AS_OF - 57 * MINUTE, AS_OF)
        )
        assert row["n_train"] == len(training_set[1])
        excess_losses.append(
            compute_mean_loss(row["weights"], *training_set)
            - compute_optimal_loss(*training_set)
        )
    assert np.mean(excess_losses) < MAX_EXCESS_LOSS


def test_pooled_model_outperforms_majority_class_and_base_rate(spark, data_dir, duck):
    samples = collect_records(duck.sql(training_sql.STORED_SAMPLES))
    train_labels = [s["label"] for s in samples if s["minute_ts"] < TEST_FROM]
    test_rows = [
        (s["target_id"], s["minute_ts"], s["label"])
        for s in samples
        if s["minute_ts"] >= TEST_FROM
    ]
    predictions = rows(training.pooled_model(spark, data_dir))
    assert_rows_equal([row[:3] for row in predictions], test_rows)
    ((majority_class, _),) = Counter(train_labels).most_common(1)
    assert sum(row[2] == row[3] for row in predictions) > sum(
        row[2] == majority_class for row in predictions
    )

    probability_rows = rows(training.congestion_probability(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in probability_rows],
        [(*key, label < 3) for *key, label in test_rows],
    )
    jam_labels, probabilities = np.array([row[2:] for row in probability_rows]).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    base_rate = np.mean(np.array(train_labels) < 3)
    assert np.mean((probabilities - jam_labels) ** 2) < 0.9 * np.mean(
        (base_rate - jam_labels) ** 2
    )

    threshold_metrics = collect_records(training.alarm_levels(spark, data_dir))
    assert len(threshold_metrics) == 20
    for row in threshold_metrics:
        flagged_labels = jam_labels[probabilities >= row["level"]]
        assert (row["n_alarms"], row["n_hits"]) == (
            len(flagged_labels),
            flagged_labels.sum(),
        )
        assert row["jam_recall"] == pytest.approx(
            flagged_labels.sum() / jam_labels.sum()
        )


def test_future_speeds_do_not_leak_into_weights_or_features(archive):
    cutoff = timestamp_literal(AS_OF.replace(minute=0))
    neighbour_lists_df = build_trainable_lists(archive.read("neighbours"))
    stats_df = archive.minute_stats()

    def zero_out_speeds(time_condition: str):
        speed_sum_expr = f"if(minute_ts {time_condition}, 0, speed_sum) AS speed_sum"
        return stats_df.selectExpr("* EXCEPT (speed_sum)", speed_sum_expr).repartition(
            5
        )

    def collect_weights(df) -> list[tuple]:
        return rows(
            walk_forward_validate(neighbour_lists_df, df)
            .where(f"as_of <= {cutoff}")
            .drop("accuracy")
        )

    def collect_features(df) -> list[tuple]:
        samples_df = pooled.build_pooled_samples(neighbour_lists_df, df).where(
            f"minute_ts <= {cutoff}"
        )
        return rows(samples_df.drop("speed", "label"))

    assert collect_weights(zero_out_speeds(f"> {cutoff}")) == collect_weights(stats_df)
    assert collect_features(zero_out_speeds(f">= {cutoff}")) == collect_features(
        stats_df
    )


def test_pooled_model_predicts_with_empty_training_set(spark):
    model = pooled.fit_pooled_model(make_df(spark, "cell INT, label INT", []))
    scored_df = pooled.apply_pooled_model(make_df(spark, "cell INT", [(17,)]), model)
    assert_rows_equal(scored_df, [(17, 0, 3 / 7)])


def generate_noisy_samples(seed: int, n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = rng.uniform(5, 80, (n_samples, 1)) + rng.normal(0, 12, (n_samples, 6))
    labels = np.clip((features[:, -1] + rng.normal(0, 8, n_samples)) // 10, 0, 6)
    return features, labels.astype(int)


def test_fit_agrees_with_spark_ml(spark):
    features, labels = generate_noisy_samples(seed=1, n_samples=600)
    samples_df = make_df(
        spark, "x ARRAY<DOUBLE>, label INT", zip(features.tolist(), labels.tolist())
    )
    estimator = LogisticRegression(family="multinomial", fitIntercept=False)
    spark_model = estimator.fit(
        samples_df.coalesce(1).withColumn("features", array_to_vector("x"))
    )
    spark_weights = spark_model.coefficientMatrix.toArray()
    (weights,) = softmax.fit_all([(features, labels)])
    assert (
        compute_mean_loss(weights, features, labels)
        < compute_mean_loss(spark_weights, features, labels) + 0.005
    )
    assert (
        np.mean([predict(weights, x) == predict(spark_weights, x) for x in features])
        > 0.9
    )


def test_batched_fit_matches_individual_fits():
    training_sets = [
        generate_noisy_samples(seed, n)
        for seed, n in enumerate([1, 2, 33, 35, 40, 48, 300])
    ]
    for training_set, batched_weights in zip(
        training_sets, softmax.fit_all(training_sets)
    ):
        assert np.array_equal(softmax.fit_all([training_set])[0], batched_weights)


def test_fit_handles_high_dimensional_features():
    rng = np.random.default_rng(4)
    features = rng.uniform(5, 80, (250, 1)) + rng.normal(0, 3, (250, 300))
    labels = rng.integers(0, 7, 250)
    (weights,) = softmax.fit_all([(features, labels)])
    # With more features than samples, any labels can be fitted perfectly.
    assert compute_mean_loss(weights, features, labels) < MAX_EXCESS_LOSS


def test_fit_is_robust_to_constant_features_and_fault_codes():
    features, labels = generate_noisy_samples(seed=2, n_samples=50)
    features[:, 0], features[:, 1], features[7, 2] = 60, 0, 2**31 - 1
    zero_feature_set = np.zeros((3, 3)), np.array([1, 1, 2])
    weights, zero_feature_weights = softmax.fit_all(
        [(features, labels), zero_feature_set]
    )
    assert compute_mean_loss(weights, features, labels) < compute_optimal_loss(
        features[:, 3:], labels
    )
    assert not zero_feature_weights.any()


def test_numpy_and_sql_scorers_break_ties_by_lowest_class(spark):
    features, _ = generate_noisy_samples(seed=3, n_samples=40)
    weights = np.repeat(np.random.default_rng(3).normal(size=(3, 6)), [2, 2, 3], axis=0)
    weights -= weights.mean(axis=1, keepdims=True)
    expected = [predict(weights, x) for x in features]
    assert set(expected) == {0, 2, 4}
    assert softmax.compute_logits(weights, features).argmax(axis=1).tolist() == expected
    input_rows = [(n, x, weights.tolist()) for n, x in enumerate(features.tolist())]
    vectors_df = make_df(
        spark, "n INT, x ARRAY<DOUBLE>, w ARRAY<ARRAY<DOUBLE>>", input_rows
    )
    assert_rows_equal(
        vectors_df.selectExpr("n", predicted_class("w", "x")), list(enumerate(expected))
    )
