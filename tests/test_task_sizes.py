"""Task count scales with input size while task size stays bounded and results are unchanged."""

import math
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadcast import workspace
from roadcast.jobs import minute_store as jobs
from roadcast.plans import catalog
from roadcast.sources import files
from roadcast.sources.archive import Archive
from roadcast.sources.minute_store import MinuteStore
from tests.support import assert_rows_equal, minute, rows

N_TASKS = 10
N_MONITORS = 300
N_MINUTES = 100
N_ROWS = N_MONITORS * N_MINUTES
MONITOR_ID_EXPR = f"string(id % {N_MONITORS})"
TIMESTAMP_EXPR = (
    f"timestamp_seconds({minute(0).timestamp():.0f} + id div {N_MONITORS} * 60)"
)


def n_bytes(path: Path) -> int:
    return sum(file.stat().st_size for file in list(path.rglob("*.parquet")) or [path])


@contextmanager
def small_tasks(spark, path: Path):
    """Lower the bytes per task so the Parquet data at `path` splits into `N_TASKS` tasks."""
    bytes_per_task = math.ceil(n_bytes(path) / (N_TASKS - 0.5))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "INPUT_BYTES_PER_TASK", bytes_per_task, raising=False)
        with workspace.settings(spark, {"spark.sql.files.openCostInBytes": 1}):
            yield


def get_max_task_share(df) -> float:
    partition_ids_df = df.selectExpr("spark_partition_id() AS task")
    row_counts = [count for _, count in rows(partition_ids_df.groupBy("task").count())]
    return max(row_counts) / sum(row_counts)


def make_writes_df(spark, n_partitions: int):
    return spark.range(N_ROWS, numPartitions=n_partitions).selectExpr(
        f"{MONITOR_ID_EXPR} AS monitor_id",
        f"{TIMESTAMP_EXPR} AS minute_ts",
        "id % 97 AS speed_sum",
        "1L AS vehicle_count",
        "id AS write_id",
    )


@pytest.fixture
def history(spark, tmp_path):
    """Return an archive containing only a write log, at a path that requires URI escaping."""
    archive = Archive(spark, f"{tmp_path}/100% full")
    archive.minute_store().upsert(make_writes_df(spark, 4 * N_TASKS))
    return archive


def test_estimate_input_bytes_counts_only_input_files(spark, history):
    log_dir = Path(history.path("minute_writes"))
    file = next(log_dir.rglob("*.parquet"))
    assert files.estimate_input_bytes(history.minute_stats()) == n_bytes(log_dir)
    assert files.estimate_input_bytes(spark.read.parquet(str(file))) == n_bytes(file)
    assert files.estimate_input_bytes(spark.range(3)) == 0


def test_large_log_read_uses_small_splits_and_preserves_caller_session(spark, history):
    store = history.minute_store()
    expected_df = store.log()
    with small_tasks(spark, Path(store.path)):
        original_conf = spark.conf.getAll
        log_df = store.log()
        assert spark.conf.getAll == original_conf
    assert get_max_task_share(log_df) < 2 / N_TASKS
    assert log_df.sparkSession is spark and log_df.schema == expected_df.schema
    assert rows(log_df) == rows(expected_df)


def test_large_log_read_respects_caller_config(spark, history):
    log_dir = Path(history.path("minute_writes"))
    (next(log_dir.glob("stat_date=*")) / "bad.parquet").write_text(
        "made-up damage for this test"
    )
    with small_tasks(spark, log_dir):
        with workspace.settings(spark, {"spark.sql.files.ignoreCorruptFiles": True}):
            assert history.minute_stats().count() == N_ROWS


def test_large_write_is_split_into_row_groups_for_parallel_reads(
    spark, history, tmp_path
):
    with small_tasks(spark, Path(history.path("minute_writes"))):
        MinuteStore(spark, f"{tmp_path}/store").upsert(make_writes_df(spark, 1))
    [output_file] = (tmp_path / "store").rglob("*.parquet")
    assert pq.read_metadata(output_file).num_row_groups >= N_TASKS / 2


def test_backfill_partition_count_scales_with_input_size(spark, tmp_path):
    readings_df = make_writes_df(spark, 1).selectExpr(
        "monitor_id", "50 AS speed", "minute_ts AS ts"
    )
    readings_df.union(readings_df).write.parquet(f"{tmp_path}/readings")
    store = MinuteStore(spark, f"{tmp_path}/store")
    original_conf = spark.conf.getAll
    with small_tasks(spark, tmp_path / "readings"):
        result_df = jobs.backfill(store, spark.read.parquet(f"{tmp_path}/readings"))
    outcomes_df = result_df.groupBy("outcome", "speed_sum", "vehicle_count").count()
    assert rows(outcomes_df) == [("inserted", 100, 2, N_ROWS)]
    row_counts = [
        pq.read_metadata(path).num_rows for path in Path(store.path).rglob("*.parquet")
    ]
    assert max(row_counts) < 2 * N_ROWS / N_TASKS
    assert spark.conf.getAll == original_conf


# Stages per query that process the full history: the scan, series, panels and downstream stages.
LARGE_STEPS = {
    "alarm_levels": 3,
    "attach_label": 3,
    "average_speed": 1,
    "class_transitions": 2,
    "compare_model_versions": 4,
    "congestion_probability": 3,
    "congestion_verdict": 1,
    "export_training_report": 5,
    "fill_missing_speed": 3,
    "fit_full_history_models": 4,
    "lagged_speeds": 3,
    "model_accuracy": 4,
    "monitor_outages": 2,
    "pooled_model": 3,
    "sample_quality": 3,
}


@pytest.mark.parametrize("name", LARGE_STEPS)
def test_large_stage_task_count_scales_with_log_size(spark, data_dir, name):
    query = catalog.queries()[name]
    sc = spark.sparkContext
    expected = rows(query(spark, data_dir))
    with small_tasks(spark, Path(data_dir) / "minute_writes.parquet"):
        sc.setLocalProperty("spark.jobGroup.id", name)
        try:
            assert_rows_equal(query(spark, data_dir), expected)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = map(
        tracker.getStageInfo,
        {stage_id for job in job_infos for stage_id in job.stageIds},
    )
    task_counts = [
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    ]
    assert expected
    assert sum(count >= N_TASKS for count in task_counts) >= LARGE_STEPS[name]


@pytest.mark.parametrize("name", ["compare_model_versions", "lagged_speeds"])
def test_neighbour_list_join_uses_small_tasks_without_broadcast(spark, data_dir, name):
    query = catalog.queries()[name]
    sc = spark.sparkContext
    job_group = f"shuffled {name}"
    expected = rows(query(spark, data_dir))
    with small_tasks(spark, Path(data_dir) / "minute_writes.parquet"):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with workspace.settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
            ):
                assert_rows_equal(query(spark, data_dir), expected)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo,
        {stage_id for job in job_infos for stage_id in job.stageIds},
    )
    task_counts = [
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    ]
    assert expected
    # With broadcasting disabled, the shuffle join adds one more large stage.
    assert sum(count >= N_TASKS for count in task_counts) >= LARGE_STEPS[name] + 1
