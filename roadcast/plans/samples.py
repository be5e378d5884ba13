"""Training data queries: neighbour lists and labelled samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import evaluation, neighbours, samples
from roadcast.operators.neighbours import build_trainable_lists
from roadcast.operators.registry import get_latest_runs
from roadcast.plans import AS_OF
from roadcast.sources.archive import Archive
from roadcast.sources.training_report import TrainingReport
from roadcast.workspace import new_shared_path


def validate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each target's neighbour list and flag whether it is usable for training."""
    archive = Archive(spark, data_dir)
    return neighbours.validate_neighbours(
        archive.read("neighbours"), archive.read("minute_writes")
    )


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each target's speed with its neighbours' speeds lagged by one to three minutes."""
    archive = Archive(spark, data_dir)
    return samples.neighbour_lag_correlation(
        archive.read("neighbours"), archive.minute_stats()
    )


def build_samples(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build labelled samples for each trainable target over the hour ending at `as_of`."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    labelled_samples = samples.build_samples(
        neighbour_lists, archive.minute_stats(), as_of
    )
    return labelled_samples.selectExpr("target_id", "minute_ts", "features", "label")


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all historical samples to a deterministic 60/40 train/test split."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    return samples.split_samples(
        samples.get_sample_labels(neighbour_lists, archive.minute_stats())
    )


def sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and fraction of imputed features per target and day."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    return samples.sample_quality(neighbour_lists, archive.minute_stats())


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's speed class transitions between consecutive minutes."""
    return evaluation.class_transitions(Archive(spark, data_dir).minute_stats())


def export_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all samples as text with each target's latest accuracy, and read them back."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    report = TrainingReport(spark, new_shared_path(spark, "report"))
    report.write(
        samples.build_labelled_samples(neighbour_lists, archive.minute_stats()),
        get_latest_runs(archive.read("model_runs")).select("target_id", "accuracy"),
    )
    return report.read()
