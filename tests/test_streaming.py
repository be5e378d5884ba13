"""Check that streaming jobs match single-batch results across micro-batches, crashes and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadcast import schemas
from roadcast.functions.clock import truncate_to_minute
from roadcast.functions.sql import aggregate
from roadcast.jobs.forecasting import Forecaster, answers_table
from roadcast.operators.minutes import MINUTE_AGGREGATES
from roadcast.plans import stages, stages_sql, streams, streams_sql
from roadcast.sources.feed import FolderFeed, read_parquet_stream
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelTable
from roadcast.sources.tables import new_write_id
from roadcast.streaming import forecasts, ingest, monitor_state, monitoring, windows
from roadcast.streaming.heartbeats import Heartbeats, follow_feed
from roadcast.streaming.publish import publish_stream
from roadcast.streaming.runner import Run, await_queries
from roadcast.workspace import PARTITIONS_SETTING, settings
from tests.support import Stopped, assert_rows_equal, at, make_df, minute, rows

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


def split_into_files(source_path: str, output_dir: Path, order: str | None) -> None:
    """Split a table into three Parquet files at row offsets unrelated to minute boundaries."""
    table = pq.read_table(source_path)
    table = table if order is None else table.sort_by(order)
    output_dir.mkdir()
    offsets = [int(len(table) * fraction) for fraction in (0, 0.31, 0.77, 1)]
    for index, (start, end) in enumerate(pairwise(offsets)):
        pq.write_table(table[start:end], output_dir / f"{index}.parquet")
        os.utime(output_dir / f"{index}.parquet", (0, 10**9 + index))


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/checkpoint", trigger=None)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def quarantine(spark, tmp_path):
    return ingest.quarantine_table(spark, f"{tmp_path}/quarantine")


@pytest.fixture
def heartbeats(spark, tmp_path):
    return Heartbeats(spark, f"{tmp_path}/heartbeats")


@pytest.fixture
def messages(spark, archive, heartbeats, tmp_path):
    split_into_files(archive.path("monitor_messages"), tmp_path / "feed", "arrived_at")
    return heartbeats.merge(
        FolderFeed(f"{tmp_path}/feed", ONE_FILE_PER_TRIGGER).read_messages(spark)
    )


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Crash a job after its second batch is written but before it is committed, then restart it."""
    original_for_each_batch = Run.for_each_batch
    batch_counter = count()

    def failing_for_each_batch(self, stream, handler, *args):
        def handle_then_crash(batch_df):
            handler(batch_df)
            if next(batch_counter) == 1:
                raise Stopped

        return original_for_each_batch(self, stream, handle_then_crash, *args)

    def run_with_restart(start_query):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            await_queries(start_query())
        await_queries(start_query())

    monkeypatch.setattr(Run, "for_each_batch", failing_for_each_batch)
    return run_with_restart


def assert_equal_on_expected_columns(actual, expected):
    assert_rows_equal(actual.select(*expected.columns), expected)


def total(table, column: str) -> int:
    return table.read().selectExpr(f"sum({column})").first()[0]


def test_ingest_to_hash_store(
    spark, duck, messages, output, quarantine, run, crash_and_resume
):
    store = TableHashStore(spark, output)
    crash_and_resume(
        lambda: ingest.ingest_to_hash_store(messages, store, quarantine, run)
    )
    assert_rows_equal(store.read(), duck.sql(streams_sql.INGEST_TO_HASH_STORE))
    valid_readings = duck.sql(stages_sql.PROJECT_READINGS)
    invalid_messages = duck.sql(stages_sql.READ_MESSAGES).join(
        valid_readings, "message_id", "anti"
    )
    assert_equal_on_expected_columns(quarantine.read(), invalid_messages)


def test_ingest_event_minutes(
    spark, duck, messages, output, quarantine, run, crash_and_resume
):
    store = MinuteStore(spark, output)
    time_quarantine = ingest.quarantine_table(spark, f"{output}-side")
    crash_and_resume(
        lambda: ingest.ingest_event_minutes(
            messages, store, quarantine, time_quarantine, run
        )
    )
    expected = duck.sql(streams_sql.INGEST_EVENT_MINUTES).select(
        "* EXCLUDE (stat_date)"
    )
    assert_equal_on_expected_columns(store.read(), expected)
    assert rows(time_quarantine.read().select("reason").distinct()) == [
        ("ahead",),
        ("late",),
    ]
    n_quarantined = total(quarantine, "n_copies") + total(time_quarantine, "n_copies")
    assert total(store, "vehicle_count") + n_quarantined == len(
        duck.view("monitor_messages")
    )


def test_ingest_on_wall_clock(
    spark, duck, messages, output, quarantine, run, crash_and_resume
):
    store = MinuteStore(spark, output)
    payloads_df = messages.select("payload")
    crash_and_resume(
        lambda: ingest.ingest_on_wall_clock(payloads_df, store, quarantine, run)
    )
    totals_df = aggregate(store.read(), ["monitor_id"], *MINUTE_AGGREGATES)
    assert_rows_equal(totals_df, duck.sql(streams_sql.MONITOR_TOTALS))
    n_messages = len(duck.view("monitor_messages"))
    assert total(store, "vehicle_count") + total(quarantine, "n_copies") == n_messages


def test_wall_clock_queries_use_processing_time(spark, data_dir, duck):
    start_minute = truncate_to_minute(f"timestamp_micros({new_write_id()})")
    totals_df = streams.ingest_on_wall_clock(spark, data_dir)
    timestamped_df = stages.stamp_time(spark, data_dir)
    range_predicate = f"BETWEEN {start_minute} AND timestamp_micros({new_write_id()})"
    in_range_df = totals_df.where(
        f"first_minute {range_predicate} AND last_minute {range_predicate}"
    )
    assert_equal_on_expected_columns(in_range_df, duck.sql(streams_sql.MONITOR_TOTALS))
    assert_equal_on_expected_columns(
        timestamped_df.where(f"arrived_at {range_predicate}"),
        duck.view("monitor_messages")["payload"],
    )


def test_published_readings_are_ingested_in_any_order(
    spark, duck, archive, tmp_path, output, quarantine, run, crash_and_resume
):
    split_into_files(archive.path("speed_readings"), tmp_path / "readings", order=None)
    readings_df = read_parquet_stream(
        spark, f"{tmp_path}/readings", schemas.READINGS, ONE_FILE_PER_TRIGGER
    )
    feed = FolderFeed(f"{tmp_path}/feed", ONE_FILE_PER_TRIGGER)
    store = MinuteStore(spark, output)
    await_queries(publish_stream(readings_df, feed, run.part("publish")))
    published_df = feed.read_messages(spark)
    crash_and_resume(
        lambda: ingest.ingest_archive(
            published_df, store, quarantine, run.part("ingest")
        )
    )
    assert_equal_on_expected_columns(
        store.read(), duck.sql(streams_sql.REPLAY_ARCHIVE_THROUGH_INGEST)
    )
    null_ts_readings = duck.sql(streams_sql.PUBLISH_READINGS).filter("ts IS NULL")
    assert total(quarantine, "n_copies") == len(null_ts_readings)


def test_archive_ingest_caches_only_rejected_payloads(
    spark, tmp_path, output, quarantine, run, monkeypatch
):
    # Synthetic messages: two valid, one with a null timestamp and one with malformed JSON.
    valid_json = '{"monitor_id":"0001","speed":"050"}'
    input_rows = [
        (valid_json, minute(0.25)),
        (valid_json, minute(0.75)),
        (valid_json, None),
        ("oops", minute(0.5)),
    ]
    feed = FolderFeed(f"{tmp_path}/feed")
    store = MinuteStore(spark, output)
    feed.writer(make_df(spark, "payload STRING, ts TIMESTAMP", input_rows)).save()
    original_cached, cached_rows = ingest.cached, []

    def spy_on_cached(batch_df):
        cached_rows.extend(batch_df.toJSON().collect())
        return original_cached(batch_df)

    monkeypatch.setattr(ingest, "cached", spy_on_cached)
    await_queries(
        ingest.ingest_archive(feed.read_messages(spark), store, quarantine, run)
    )
    assert sum("payload" in row for row in cached_rows) == 2
    assert_rows_equal(store.read().drop("write_id"), [("0001", minute(0), 100, 2)])
    rejected_rows = [
        (valid_json, None, "untimed", 1),
        ("oops", minute(0.5), "malformed", 1),
    ]
    assert_rows_equal(
        quarantine.read().select("payload", "ts", "reason", "n_copies"), rejected_rows
    )


def test_sliding_speed(spark, duck, messages, output, run, crash_and_resume):
    speeds = monitoring.sliding_speed_table(spark, output)
    crash_and_resume(lambda: monitoring.sliding_speed(messages, speeds, run))
    assert_equal_on_expected_columns(
        speeds.read(), duck.sql(streams_sql.STREAM_SLIDING_SPEED)
    )


def test_uses_rocksdb_state_store_on_cluster(
    spark, duck, messages, output, run, monkeypatch
):
    monkeypatch.setattr("roadcast.streaming.runner.is_local", lambda _: False)
    speeds = monitoring.sliding_speed_table(spark, output)
    query = monitoring.sliding_speed(messages, speeds, run)
    await_queries(query)
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert_equal_on_expected_columns(
        speeds.read(), duck.sql(streams_sql.STREAM_SLIDING_SPEED)
    )


def test_silent_monitors(spark, duck, messages, output, run, crash_and_resume):
    silences = monitoring.silences_table(spark, output)
    crash_and_resume(lambda: monitoring.silent_monitors(messages, silences, run))
    assert_equal_on_expected_columns(
        silences.read(), duck.sql(streams_sql.STREAM_SILENT_MONITORS)
    )


def test_latest_state(spark, duck, messages, output, run, crash_and_resume):
    state_table = monitoring.board_table(spark, output)
    crash_and_resume(lambda: monitoring.latest_state(messages, state_table, run))
    assert_equal_on_expected_columns(
        state_table.read(), duck.sql(streams_sql.STREAM_LATEST_STATE)
    )


@pytest.fixture
def crash_resume_and_end(crash_and_resume, heartbeats):
    def run_and_flush(start_query):
        crash_and_resume(start_query)
        heartbeats.send(at("2100-01-01"))
        await_queries(start_query())

    return run_and_flush


def test_feed_health(spark, duck, messages, output, run, crash_resume_and_end):
    health = monitoring.feed_health_table(spark, output)
    crash_resume_and_end(lambda: monitoring.feed_health(messages, health, run))
    assert_equal_on_expected_columns(
        health.read(), duck.sql(streams_sql.STREAM_FEED_HEALTH)
    )


def test_congestion_alerts(spark, duck, messages, output, run, crash_resume_and_end):
    alerts = monitoring.alerts_table(spark, output)
    crash_resume_and_end(lambda: monitoring.congestion_alerts(messages, alerts, run))
    assert_equal_on_expected_columns(
        alerts.read(), duck.sql(streams_sql.STREAM_CONGESTION_ALERTS)
    )


def test_live_forecasts(
    spark, duck, archive, messages, output, run, crash_resume_and_end
):
    table = forecasts.forecasts_table(spark, output)
    registry = archive.registry()
    models = archive.models()
    crash_resume_and_end(
        lambda: forecasts.start_live_forecasts(messages, registry, models, table, run)
    )
    assert_equal_on_expected_columns(
        table.read(), duck.sql(streams_sql.STREAM_FORECASTS)
    )


def test_live_accuracy(
    spark, duck, archive, messages, output, run, crash_resume_and_end
):
    table = forecasts.accuracy_table(spark, output)
    registry = archive.registry()
    models = archive.models()
    crash_resume_and_end(
        lambda: forecasts.live_accuracy(messages, registry, models, table, run)
    )
    assert_rows_equal(
        forecasts.read_accuracy(table), duck.sql(streams_sql.STREAM_FORECAST_ACCURACY)
    )


def test_retried_requests_are_deduplicated_across_batches(
    spark, duck, archive, tmp_path, output, run, crash_and_resume
):
    split_into_files(archive.path("forecast_requests"), tmp_path / "log", order=None)
    requests_df = read_parquet_stream(
        spark, f"{tmp_path}/log", schemas.FORECAST_REQUESTS, ONE_FILE_PER_TRIGGER
    )
    forecaster = Forecaster(
        archive.minute_store(), archive.registry(), archive.models()
    )
    answers = answers_table(spark, output)
    crash_and_resume(
        lambda: forecasts.answer_request_stream(requests_df, forecaster, answers, run)
    )
    assert_equal_on_expected_columns(
        answers.read(), duck.sql(streams_sql.STREAM_ANSWER_REQUESTS)
    )


def send(spark, feed: FolderFeed, *readings: tuple) -> None:
    """Append one file of synthetic `(monitor_id, speed, seconds after midnight)` readings."""
    messages = [
        (
            None,
            json.dumps({"monitor_id": id_, "speed": speed}),
            None,
            at("2025-03-12", 0, seconds),
        )
        for id_, speed, seconds in readings
    ]
    make_df(spark, schemas.MESSAGES, messages).coalesce(1).write.mode("append").parquet(
        feed.path
    )


@pytest.fixture
def feed(tmp_path):
    return FolderFeed(f"{tmp_path}/feed", ONE_FILE_PER_TRIGGER)


def test_ingest_quarantines_late_messages_and_keeps_only_aggregates_in_state(
    spark, feed, output, quarantine, run
):
    send(spark, feed, ("1", 5, 1800), *[("1", f"bad {n}", 1800) for n in range(50)])
    send(spark, feed, ("1", 6, 1860))
    send(spark, feed, ("1", 7, 0))
    send(spark, feed, ("2", 8, 1), ("2", 9, 1801))
    store = MinuteStore(spark, output)
    query = ingest.ingest_arrival_minutes(
        feed.read_messages(spark), store, quarantine, run
    )
    await_queries(query)
    assert rows(store.read().select("speed_sum")) == [(5,), (6,), (9,)]
    reason_counts_df = quarantine.read().groupBy("reason").count()
    assert rows(reason_counts_df) == [("bad_speed", 50), ("out_of_order", 2)]
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        <= 3
    )


def test_ingest_caches_only_quarantine_candidates(
    spark, feed, output, quarantine, run, monkeypatch
):
    store = MinuteStore(spark, output)
    time_quarantine = ingest.quarantine_table(spark, f"{output}-side")
    original_cached, cached_ids = windows.cached, []

    @contextmanager
    def spy_on_cached(batch_df):
        with original_cached(batch_df):
            yield batch_df
            cached_ids.extend(
                rows(batch_df.where("origin IS NOT NULL").select("origin.message_id"))
            )

    def publish_and_ingest(*messages):
        feed.writer(make_df(spark, schemas.MESSAGES, messages).coalesce(1)).save()
        stream_df = feed.read_messages(spark)
        await_queries(
            ingest.ingest_event_minutes(
                stream_df, store, quarantine, time_quarantine, run
            )
        )

    monkeypatch.setattr(windows, "cached", spy_on_cached)
    # Synthetic messages: duplicate, null timestamp, malformed, late, future-dated, then out of order.
    valid_json = '{"monitor_id":"0001","speed":"050"}'
    publish_and_ingest(
        *[(1, valid_json, minute(30), minute(30)), (2, None, None, minute(30))] * 2,
        (3, valid_json, None, minute(30.5)),
        (4, "", minute(30), minute(30.5)),
        (5, valid_json, minute(20), minute(30.5)),
        (6, valid_json, minute(90), minute(30.5)),
    )
    publish_and_ingest()
    publish_and_ingest(
        (7, valid_json, minute(27.99), minute(28)),
        (8, valid_json, minute(28), minute(28)),
        (9, valid_json, minute(30), minute(31)),
    )
    expected_totals = [("0001", minute(28), 50, 1), ("0001", minute(30), 200, 4)]
    assert_rows_equal(store.read().drop("write_id"), expected_totals)
    columns = "message_id", "reason", "n_copies"
    rejected_rows = [(2, "malformed", 2), (4, "malformed", 1), (7, "out_of_order", 1)]
    assert rows(quarantine.read().select(*columns)) == rejected_rows
    assert rows(time_quarantine.read().select(*columns)) == [
        (5, "late", 1),
        (6, "ahead", 1),
    ]
    assert sorted(cached_ids) == [(2,), (2,), (4,), (5,), (6,), (7,), (8,)]


def test_live_view_fails_fast_on_out_of_order_feed(spark, feed, tmp_path, output):
    for seconds in (1800, 1860, 0):
        send(spark, feed, ("1", 5, seconds))
    live_run = Run(f"{tmp_path}/checkpoint", trigger="200 milliseconds")
    alerts = monitoring.alerts_table(spark, output)
    with pytest.raises(RuntimeError, match="out of order"):
        await_queries(
            monitoring.congestion_alerts(feed.read_messages(spark), alerts, live_run)
        )


def test_heartbeats_close_last_window_of_idle_feed(spark, feed, tmp_path, output):
    send(spark, feed, ("1", 5, 30))
    live_run = Run(f"{tmp_path}/checkpoint", trigger="200 milliseconds")
    health = monitoring.feed_health_table(spark, output)
    queries = []

    def start_queries(messages):
        queries.append(monitoring.feed_health(messages, health, live_run))
        return queries

    with ThreadPoolExecutor() as pool:
        future = pool.submit(follow_feed, spark, feed, start_queries, live_run)
        deadline = time.monotonic() + 90
        while (
            health.read().isEmpty()
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        queries[0].stop()
        future.result()
    assert rows(health.read().drop("write_id")) == [
        (at("2025-03-12"), 1, 0, 1, 1, 0, 0)
    ]


def test_new_model_with_longer_lookback_is_served_without_restart(
    spark, feed, tmp_path
):
    registry = ModelRegistry(spark, f"{tmp_path}/r")
    models = ModelTable(spark, f"{tmp_path}/m")
    table = forecasts.forecasts_table(spark, f"{tmp_path}/forecasts")
    live_run = Run(f"{tmp_path}/checkpoint", trigger="200 milliseconds")
    send(spark, feed, ("1", 5, 30))
    query = forecasts.start_live_forecasts(
        feed.read_messages(spark), registry, models, table, live_run, 5
    )
    try:
        for run_id, lags in [(1, 3), (2, 5)]:
            # Each model always predicts the class equal to its number of lags.
            weights = [[int(label == lags)] * lags for label in range(7)]
            models.save(make_df(spark, schemas.SAVED_MODELS, [(str(lags), weights)]))
            model_run = (
                run_id,
                "1",
                at("2025-03-11"),
                1.0,
                str(lags),
                ["1"],
                lags,
                1,
                60.0,
            )
            registry.register(make_df(spark, schemas.REGISTERED_RUNS, [model_run]))
            send(spark, feed, ("1", 5, 60 * run_id + 30))
            query.processAllAvailable()
    finally:
        query.stop()
    predictions = rows(table.read().select("minute_ts", "prediction"))
    assert predictions == [(at("2025-03-12", 1), 3), (at("2025-03-12", 2), 5)]


def test_silence_alert_uses_exact_timeout_and_fires_before_monitor_recovers(
    spark, feed, output, run
):
    send(
        spark, feed, ("early", 5, 0.0004), ("just in time", 5, 0.000401), ("tied", 5, 0)
    )
    send(spark, feed, ("other", 5, 100))
    send(spark, feed, ("other", 5, 100))
    send(spark, feed, ("tied", 5, 100), ("other", "bad", 180.000401))
    silences = monitoring.silences_table(spark, output)
    await_queries(monitoring.silent_monitors(feed.read_messages(spark), silences, run))
    expected_alert = ("early", at("2025-03-12", 0, 0.0004))
    assert rows(silences.read().drop("write_id")) == [(*expected_alert, None)]

    send(spark, feed, ("early", 5, 200), ("just in time", 5, 180.000401))
    await_queries(monitoring.silent_monitors(feed.read_messages(spark), silences, run))
    assert rows(silences.read().drop("write_id")) == [
        (*expected_alert, at("2025-03-12", 0, 200))
    ]


MANY_MONITORS = ["", " 1", "é", *map(str, range(1000))]


def get_max_state_rows(query) -> int:
    return max(
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    )


@pytest.mark.parametrize("n_tasks", [1, 7, 40])
def test_monitor_groups_scale_with_task_count_and_preserve_partitioning(spark, n_tasks):
    monitors_df = spark.range(30_000).selectExpr("string(id) AS monitor_id")
    grouped_df = (
        monitors_df.repartition(n_tasks, "monitor_id")
        .selectExpr(
            "spark_partition_id() AS task",
            monitor_state.monitor_group_key(spark, n_tasks),
        )
        .repartition(n_tasks, "monitor_group")
        .selectExpr("monitor_group", "task != spark_partition_id() AS moved")
    )
    counts_df = grouped_df.selectExpr(
        "count(DISTINCT monitor_group)", "count_if(moved)"
    )
    assert rows(counts_df) == [(n_tasks * monitor_state.GROUPS_PER_TASK, 0)]


def test_silence_alert_fires_once_per_monitor_with_shared_state(
    spark, feed, output, run
):
    silent_ids = MANY_MONITORS[::2]
    active_ids = MANY_MONITORS[1::2]
    send(spark, feed, *[(id_, 5, 0) for id_ in MANY_MONITORS * 2])
    send(spark, feed)
    send(
        spark,
        feed,
        *[(id_, 5, 120) for id_ in active_ids],
        (None, 5, 181),
        (silent_ids[0], None, 181),
    )
    send(spark, feed, *[(id_, 5, 240) for id_ in active_ids[:50]])
    silences = monitoring.silences_table(spark, output)
    query = monitoring.silent_monitors(feed.read_messages(spark), silences, run)
    await_queries(query)
    expected = [(id_, minute(0), None) for id_ in silent_ids]
    assert_rows_equal(silences.log().drop("write_id"), expected)

    send(spark, feed, *[(id_, 5, 360) for id_ in silent_ids[:100]])
    with settings(spark, {PARTITIONS_SETTING: 5}):
        await_queries(
            monitoring.silent_monitors(feed.read_messages(spark), silences, run)
        )
    expected += [(id_, minute(0), minute(6)) for id_ in silent_ids[:100]]
    expected += [(id_, minute(2), None) for id_ in active_ids[50:]]
    assert_rows_equal(silences.log().drop("write_id"), expected)
    assert get_max_state_rows(query) < len(MANY_MONITORS) / 10


def test_late_reading_triggers_silence_alert_after_stream_time_advances(
    spark, feed, output, run
):
    send(spark, feed, *[(id_, 5, 600) for id_ in MANY_MONITORS])
    send(spark, feed, ("straggler", 5, 0), ("1", 5, 0))
    silences = monitoring.silences_table(spark, output)
    await_queries(monitoring.silent_monitors(feed.read_messages(spark), silences, run))
    assert silences.log().isEmpty()

    send(spark, feed, (None, None, 601))
    await_queries(monitoring.silent_monitors(feed.read_messages(spark), silences, run))
    assert rows(silences.log().drop("write_id")) == [("straggler", minute(0), None)]


def test_congestion_is_tracked_per_monitor_with_shared_state(spark, feed, output, run):
    slow_ids = MANY_MONITORS[::2]
    fast_ids = MANY_MONITORS[1::2]
    invalid_readings = [(None, 90, 1), (slow_ids[0], None, 2), (slow_ids[1], "fast", 3)]
    send(
        spark,
        feed,
        *invalid_readings,
        *[(id_, 10, 5) for id_ in slow_ids * 2],
        *[(id_, -5, 5) for id_ in fast_ids],
    )
    send(spark, feed)
    send(
        spark,
        feed,
        *[(id_, 40, 59) for id_ in slow_ids],
        *[(id_, 65, 59) for id_ in fast_ids],
    )
    send(spark, feed, (None, None, 70), *[(id_, 20, 185) for id_ in slow_ids[:100]])
    alerts = monitoring.alerts_table(spark, output)
    query = monitoring.congestion_alerts(feed.read_messages(spark), alerts, run)
    await_queries(query)
    expected = [(id_, minute(0), "congested", 20.0, None) for id_ in slow_ids]
    assert_rows_equal(alerts.log().drop("write_id"), expected)

    send(
        spark,
        feed,
        *[(id_, 40, 190) for id_ in slow_ids[:50]],
        (fast_ids[0], 29, 200),
        (None, 5, 250),
    )
    with settings(spark, {PARTITIONS_SETTING: 5}):
        await_queries(
            monitoring.congestion_alerts(feed.read_messages(spark), alerts, run)
        )
    expected += [(id_, minute(3), "free", 30.0, minute(0)) for id_ in slow_ids[:50]]
    expected += [(fast_ids[0], minute(3), "congested", 29.0, None)]
    assert_rows_equal(alerts.log().drop("write_id"), expected)
    assert get_max_state_rows(query) < len(MANY_MONITORS) / 10
