"""Queries that generate and evaluate forecasts from saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs import forecasting as jobs
from roadcast.operators import evaluation, forecasting
from roadcast.plans import AS_OF
from roadcast.sources.archive import Archive
from roadcast.sources.hash_store import TableHashStore
from roadcast.workspace import new_shared_path

FORECAST_STEPS = 5


def forecast_from_hash_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast congestion for every target at every requested minute, using the key-value store."""
    archive = Archive(spark, data_dir)
    output_dir = new_shared_path(spark, "forecast")
    return jobs.forecast_targets(
        archive.read("forecast_times"),
        archive.read("neighbours"),
        TableHashStore(spark, f"{output_dir}/store", dump=archive.read("hash_rows")),
        archive.models(),
        jobs.bad_times_table(spark, f"{output_dir}/bad_times"),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector for every requested target and minute."""
    archive = Archive(spark, data_dir)
    return jobs.prepare_requests(
        archive.read("forecast_requests"),
        archive.read("neighbours"),
        archive.minute_store(),
        jobs.bad_requests_table(spark, new_shared_path(spark, "bad-requests")),
    )


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the logged forecast requests with each target's current model."""
    archive = Archive(spark, data_dir)
    answers = jobs.answers_table(spark, new_shared_path(spark, "answers"))
    forecaster = jobs.Forecaster(
        archive.minute_store(), archive.registry(), archive.models()
    )
    forecaster.answer(archive.read("forecast_requests"), answers)
    return answers.read().drop("asked_at")


def multi_step_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recursively forecast the five minutes after `as_of`, using earlier predictions as inputs."""
    archive = Archive(spark, data_dir)
    runs = archive.read("model_runs")
    saved_models = archive.read("saved_models")
    return forecasting.multi_step_forecast(
        archive.minute_stats(), runs, saved_models, as_of, FORECAST_STEPS
    )


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past minute's actual class and its forecast by the model serving at the time."""
    archive = Archive(spark, data_dir)
    runs = archive.read("model_runs")
    saved_models = archive.read("saved_models")
    return forecasting.backtest_forecasts(archive.minute_stats(), runs, saved_models)


def live_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's live accuracy with its test accuracy and a persistence baseline."""
    runs = Archive(spark, data_dir).read("model_runs")
    return evaluation.live_model_accuracy(backtest_forecasts(spark, data_dir), runs)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed-class confusion matrix of the served models for each target."""
    return evaluation.confusion_matrix(backtest_forecasts(spark, data_dir))


def verdict_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly precision and recall of jam forecasts, and count correctly predicted onsets."""
    return evaluation.verdict_quality_by_hour(backtest_forecasts(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each target's models on the same minutes to check whether the newest is the best."""
    archive = Archive(spark, data_dir)
    runs = archive.read("model_runs")
    saved_models = archive.read("saved_models")
    return evaluation.compare_model_versions(archive.minute_stats(), runs, saved_models)


def monitor_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flipped verdicts and missed jams that an outage of each monitor would cause."""
    archive = Archive(spark, data_dir)
    runs = archive.read("model_runs")
    saved_models = archive.read("saved_models")
    return evaluation.monitor_failure_impact(archive.minute_stats(), runs, saved_models)
