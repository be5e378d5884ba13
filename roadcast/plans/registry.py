"""Model registry queries: registration, auditing, neighbour list drift and migration."""

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs.migration import migrate_models
from roadcast.operators import neighbours, registry
from roadcast.operators.hash_layout import from_pointer_rows
from roadcast.sources.archive import Archive
from roadcast.sources.model_store import ModelRegistry, ModelTable
from roadcast.workspace import new_shared_path


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the accepted runs and return the validity period in which each served its target."""
    model_registry = ModelRegistry(spark, new_shared_path(spark, "registry"))
    model_registry.register(Archive(spark, data_dir).read("model_runs"))
    return registry.build_validity_periods(model_registry.read()).selectExpr(
        "run_id",
        "target_id",
        "model_path",
        "accuracy",
        "valid_from",
        "valid_to",
        "is_current",
        "got_worse",
    )


def audit_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile saved files, the registry and pointers to find missing, invalid and unused models."""
    archive = Archive(spark, data_dir)
    return registry.audit_model_store(
        archive.read("saved_models"),
        archive.read("model_runs"),
        from_pointer_rows(archive.read("hash_rows")),
    )


def neighbour_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each target's current model was trained on its current neighbour list."""
    archive = Archive(spark, data_dir)
    current_runs = registry.current_runs(archive.read("model_runs"))
    return neighbours.neighbour_list_drift(archive.read("neighbours"), current_runs)


def migrate_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate models referenced by the registry or key-value pointers into one versioned store."""
    archive = Archive(spark, data_dir)
    output_dir = new_shared_path(spark, "model-store")
    return migrate_models(
        archive.read("model_runs"),
        from_pointer_rows(archive.read("hash_rows")),
        archive.read("neighbours"),
        archive.models(),
        ModelTable(spark, f"{output_dir}/models"),
        ModelRegistry(spark, f"{output_dir}/registry"),
    )
