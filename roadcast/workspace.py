"""Spark session utilities for shared scratch space, checkpointing and parallelism."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roadcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SPLITS_SETTING = "spark.sql.files.minPartitionNum"
COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"

# Fewer than two million minute rows or readings, which take about 200 MB of memory to sort.
INPUT_BYTES_PER_TASK = 8 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only local sessions may leave it unset. They get a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path. Paths are grouped by application so they can expire together."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_dir(spark)}/roadcast/{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [pool.submit(wrap_target(action)) for action in actions]:
            future.result()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work Spark cannot size by bytes: model fitting and stream state.

    Uses `spark.sql.shuffle.partitions` if explicitly set, otherwise derives it from the core count.
    """
    if configured_partitions := spark.conf.get(PARTITIONS_SETTING, None):
        return int(configured_partitions)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_local(spark)
        else max(n_cores, int(spark.conf.get(PARTITIONS_SETTING)))
    )


def num_tasks_for_bytes(spark: SparkSession, n_bytes: int) -> int | None:
    """Return the task count for `n_bytes` of Parquet, or None if one task per core is enough."""
    n_tasks = math.ceil(n_bytes / INPUT_BYTES_PER_TASK)
    return n_tasks if n_tasks > spark.sparkContext.defaultParallelism else None


def get_num_tasks(rows: DataFrame) -> int:
    """Return the larger of `get_parallelism` and the task count required by the input file size."""
    return max(get_parallelism(rows.sparkSession), _num_tasks_for_input(rows) or 1)


def repartition_if_large(
    rows: DataFrame, *keys: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by the next operation's `keys` to bound partition size.

    Small inputs are returned unchanged so AQE can coalesce their partitions. Before a join, pass
    the other side as `sized_by` to derive the partition count from its size.
    """
    n_tasks = _num_tasks_for_input(rows if sized_by is None else sized_by)
    return rows.repartition(n_tasks, *keys) if n_tasks else rows


def get_partition_settings(rows: DataFrame) -> dict[str, int | bool]:
    """Return the session settings that bound scan and shuffle partition sizes for `rows`."""
    if n_tasks := _num_tasks_for_input(rows):
        return {
            SPLITS_SETTING: n_tasks,
            PARTITIONS_SETTING: n_tasks,
            COALESCE_SETTING: False,
        }
    return {}


def clone_session(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> SparkSession:
    """Create a session with the SQL and file system settings of `spark`, overridden by `values`."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_conf, **values}.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def repartition_distinct(rows: DataFrame, column: str) -> DataFrame:
    """Spread distinct non-null values across tasks: each is small but needs a slow remote call."""
    distinct_df = rows.select(column).dropna().distinct()
    return distinct_df.repartition(get_parallelism(rows.sparkSession))


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _num_tasks_for_input(rows: DataFrame) -> int | None:
    return (
        None
        if rows.isStreaming
        else num_tasks_for_bytes(rows.sparkSession, files.estimate_input_bytes(rows))
    )
