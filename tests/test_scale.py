"""Tests for query plan and session properties that matter at cluster scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from roadcast import schemas, workspace
from roadcast.functions.sql import aggregate
from roadcast.jobs import forecasting
from roadcast.operators.features import pack_minutes
from roadcast.operators.hash_layout import to_hash_rows, to_pointer_rows
from roadcast.operators.joins import join_lookup
from roadcast.operators.messages import valid_readings
from roadcast.operators.requests import forecast_requests
from roadcast.plans import catalog
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelTable, with_model_path
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_neighbours_df,
    rows,
    make_stats_df,
)

QUERIES = catalog.queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "backtest_forecasts",
        "corridor_congestion",
        "forecast_from_hash_store",
        "monitor_outages",
        "request_features",
        "walk_forward_training",
    ],
)
def test_joins_do_not_require_broadcast(spark, data_dir, plan_of, name):
    with workspace.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", plan)


def test_join_lookup_splits_skewed_key_across_tasks(spark):
    ids_df = spark.range(0, 90_000, numPartitions=12)
    events_df = ids_df.selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "md5(string(id)) AS body"
    )
    totals_df = aggregate(events_df, ["key"], "count(*) AS n")
    skew_conf = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with workspace.settings(spark, skew_conf):
        joined_df = join_lookup(events_df, totals_df, "key").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        task_stats = rows(
            aggregate(
                joined_df, ["task"], "count(*)", "count_if(n = 30000)", "max(body)"
            )
        )
    _, row_counts, hot_key_counts, _ = zip(*task_stats)
    assert (sum(row_counts), sum(hot_key_counts)) == (90_000, 30_000)
    assert max(hot_key_counts) <= 3_000


@pytest.mark.parametrize(
    "name", ["assemble_features", "build_samples", "scan_minute_store"]
)
def test_time_range_filter_is_pushed_down(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(minute_ts", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(minute_ts", plan)


def test_reads_prune_date_partitions(spark, tmp_path):
    store = MinuteStore(spark, str(tmp_path))
    daily_rows = [("a", at(f"2025-03-{day} 23:59"), 1, 1, 1) for day in (10, 11, 12)]
    store.upsert(make_df(spark, store.schema, daily_rows))
    for path in (tmp_path / "stat_date=2025-03-11").glob("*.parquet"):
        path.write_text("made-up damage that fails any reader of this file")
    assert_rows_equal(
        store.read_between(at("2025-03-12"), at("2025-03-13")), daily_rows[2:]
    )
    minutes_df = make_df(
        spark, "minute_ts TIMESTAMP", [(at("2025-03-10 23:59"),), (at("2025-03-13"),)]
    )
    blocks_df = pack_minutes(minutes_df).selectExpr("*", "array('a') AS monitors")
    assert_rows_equal(store.read_before(blocks_df), daily_rows[::2])


def test_forecast_requests_are_evenly_partitioned(spark):
    targets_df = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id) AS target_id"
    )
    times_df = spark.range(1440, numPartitions=1).selectExpr(
        "timestamp_seconds(60 * id) AS minute_ts"
    )
    with workspace.settings(spark, {workspace.PARTITIONS_SETTING: 16}):
        partition_ids_df = forecast_requests(times_df, targets_df).selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in rows(partition_ids_df.groupBy("task").count())
        ]
    assert (
        sum(partition_sizes) == 20_000 * 1440
        and max(partition_sizes) < 1.1 * sum(partition_sizes) / 16
    )


def test_speed_and_model_partitions_are_pruned_with_thousands_of_request_dates(
    spark, tmp_path
):
    required_ts = at("2025-03-12 11:59")
    pruned_ts = at("2025-03-13 11:59")
    stats_df = make_stats_df(spark, {("1", required_ts): 5, ("1", pruned_ts): 5})
    store = MinuteStore(spark, f"{tmp_path}/s")
    hash_store = TableHashStore(spark, f"{tmp_path}/h")
    models = ModelTable(spark, f"{tmp_path}/m")
    registry = ModelRegistry(spark, f"{tmp_path}/r")
    # Predict class 1 if the speed has just dropped, otherwise class 0.
    weights = [[0, 0, 0], [0, 1, -1], *[[0, 0, 0]] * 5]
    versions = [
        (n, "1", trained_at, 1.0, None, ["1"], weights)
        for n, trained_at in enumerate([pruned_ts, at("2025-04-01")])
    ]
    schema = f"{schemas.MODEL_RUNS}, weights {schemas.WEIGHTS}"
    runs_df = with_model_path(make_df(spark, schema, versions), models.root)
    store.upsert(stats_df)
    hash_store.upsert(
        to_hash_rows(stats_df).union(to_pointer_rows(runs_df.where("run_id = 1")))
    )
    models.save(runs_df)
    registry.register(runs_df)
    corrupt_paths = list(tmp_path.glob("*/stat_date=2025-03-13/*.parquet"))
    assert {path.parts[-3] for path in corrupt_paths} == {"s", "h", "m"}
    for path in corrupt_paths:
        path.write_text("made-up damage that fails any reader of this file")

    times = [f"{at('2025-03-12 12:00', -1440 * n):%Y-%m-%d %H:%M}" for n in range(3000)]
    requests_df = make_df(
        spark,
        schemas.FORECAST_REQUESTS,
        [(n, "1", t, required_ts) for n, t in enumerate(times)],
    )
    pruned_store = store.around(
        requests_df.selectExpr("timestamp(time_text) AS minute_ts")
    )
    assert pruned_store.dates == ["2025-03-12"]
    answers = forecasting.answers_table(spark, f"{tmp_path}/answers")
    forecasting.Forecaster(store, registry, models).answer(requests_df, answers)
    neighbours_df = make_neighbours_df(spark, {"1": ["1"]})
    bad_times = forecasting.bad_times_table(spark, f"{tmp_path}/bad")
    target_forecasts_df = forecasting.forecast_targets(
        requests_df.select("time_text"), neighbours_df, hash_store, models, bad_times
    )
    for forecasts_df in (answers.read(), target_forecasts_df):
        assert rows(forecasts_df.groupBy("prediction").count()) == [(0, 2999), (1, 1)]


def test_payload_is_parsed_once(archive, plan_of):
    low_speed_df = valid_readings(archive.read("monitor_messages")).where("speed < 30")
    assert plan_of(low_speed_df).count("from_json") == 1


def test_ranking_applies_partial_top_n_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["worst_monitors_per_day"](spark, data_dir))
    assert "row_number(), 10, Partial" in plan


def test_shared_paths_use_configured_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            sparkContext=context, conf={workspace.CHECKPOINT_SETTING: checkpoint_dir}
        )

    assert workspace.new_shared_path(make_cluster_session("/shared/"), "x").startswith(
        "/shared/roadcast/app/x-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_shared_path(make_cluster_session(None), "x")


def test_streaming_jobs_leave_session_conf_unchanged(spark, data_dir):
    original_conf = spark.conf.getAll
    QUERIES["stream_latest_state"](spark, data_dir)
    assert spark.conf.getAll == original_conf
