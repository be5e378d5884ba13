"""Production training jobs and experiments with alternative training strategies."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from roadcast.defaults import TUNING_HOURS, TUNING_LAGS
from roadcast.functions.clock import timestamp_literal
from roadcast.functions.speed import is_congested
from roadcast.jobs.forecasting import Forecaster
from roadcast.jobs.training import retrain_stale, train_and_publish, tune_and_register
from roadcast.operators import evaluation, pooled, training
from roadcast.operators.neighbours import build_trainable_lists
from roadcast.plans import AS_OF, TEST_FROM
from roadcast.sources.archive import Archive
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.model_store import (
    ModelFolders,
    ModelRegistry,
    ModelTable,
    with_model_path,
)
from roadcast.sources.snapshots import SnapshotTable
from roadcast.sources.training_report import TrainingReport
from roadcast.workspace import materialize, new_shared_path

# The last training minute used for tuning, and the first minute after the archived history.
TUNING_AS_OF = datetime(2025, 3, 12, 23, 59, tzinfo=timezone.utc)
NEXT_MINUTE = datetime(2025, 3, 13, 0, 30, tzinfo=timezone.utc)


def train_and_publish_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit, evaluate and publish one model per target using the last hour in the key-value store."""
    archive = Archive(spark, data_dir)
    work_dir = new_shared_path(spark, "training")
    return train_and_publish(
        TableHashStore(spark, f"{work_dir}/store", dump=archive.read("hash_rows")),
        archive.read("neighbours"),
        ModelFolders(spark, f"{work_dir}/models"),
        TrainingReport(spark, f"{work_dir}/report"),
        as_of,
    )


def retrain_stale_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Retrain missing, stale and outdated models, and add them to a copy of the registry."""
    archive = Archive(spark, data_dir)
    work_dir = new_shared_path(spark, "retraining")
    registry = ModelRegistry(spark, f"{work_dir}/registry")
    registry.register(archive.read("model_runs"))
    store = archive.minute_store()
    models = ModelTable(spark, f"{work_dir}/models")
    return retrain_stale(store, archive.read("neighbours"), models, registry, as_of)


def fit_full_history_models(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit and save each target's model on all history before `test_from`; evaluate on the rest."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    results = materialize(
        training.fit_full_history(neighbour_lists, archive.minute_stats(), test_from)
    )
    models = ModelTable(spark, new_shared_path(spark, "models"))
    versioned = results.selectExpr("*", f"{timestamp_literal(test_from)} AS trained_at")
    models.save(with_model_path(versioned.where("weights IS NOT NULL"), models.root))
    return results


def walk_forward_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly retraining over the full history, evaluating each model on the next hour."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    return training.walk_forward_validate(neighbour_lists, archive.minute_stats())


def tune_lags_and_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = TUNING_AS_OF
) -> DataFrame:
    """Tune the number of lags and the training window length for each target."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    return training.tune_lags_and_hours(
        neighbour_lists, archive.minute_stats(), as_of, TUNING_LAGS, TUNING_HOURS
    )


def serve_tuned_models(
    spark: SparkSession, data_dir: str, minute: datetime = NEXT_MINUTE
) -> DataFrame:
    """Publish tuned models, then use the saved models to forecast all listed or requested targets."""
    archive = Archive(spark, data_dir)
    work_dir = new_shared_path(spark, "tuned")
    store = archive.minute_store()
    neighbours = archive.read("neighbours")
    models = ModelTable(spark, f"{work_dir}/models")
    registry = ModelRegistry(spark, f"{work_dir}/runs")
    tune_and_register(
        store, neighbours, models, registry, TUNING_AS_OF, TUNING_LAGS, TUNING_HOURS
    )
    targets = neighbours.select("target_id").union(
        archive.read("forecast_requests").select("target_id")
    )
    return Forecaster(store, registry, models).explain_minute(
        targets, neighbours, minute
    )


def pooled_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict classes for the held-out samples with a single model trained on all targets."""
    scored = _score_with_pooled_model(spark, data_dir, test_from)
    return scored.selectExpr("target_id", "minute_ts", "label", "prediction")


def congestion_probability(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return each held-out minute's congestion probability, so users can set an alarm threshold."""
    return _score_with_pooled_model(spark, data_dir, test_from).selectExpr(
        "target_id", "minute_ts", f"{is_congested('speed')} AS congested", "probability"
    )


def alarm_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute congestion recall and precision for each alarm threshold from 0 to 95%."""
    return evaluation.alarm_levels(congestion_probability(spark, data_dir))


def _score_with_pooled_model(
    spark: SparkSession, data_dir: str, test_from: datetime
) -> DataFrame:
    """Fit on the training split, save the model, then reload it to score the test split."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    samples = materialize(
        pooled.build_pooled_samples(neighbour_lists, archive.minute_stats())
    )
    test_filter = f"minute_ts >= {timestamp_literal(test_from)}"
    model_table = SnapshotTable(
        spark, new_shared_path(spark, "pooled-model"), pooled.SCHEMA
    )
    model_table.write(pooled.fit_pooled_model(samples.where(f"NOT {test_filter}")))
    return pooled.apply_pooled_model(samples.where(test_filter), model_table.read())
