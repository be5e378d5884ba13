"""Tests for running ingestion, retraining and serving concurrently."""

import json

from roadcast import schemas
from roadcast.plans import streams
from roadcast.sources.feed import FolderFeed, read_parquet_stream
from roadcast.streaming.runner import Run
from roadcast.streaming.service import ForecastService
from roadcast.streaming.windows import with_processing_time
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    make_neighbours_df,
    collect_records,
)

START = "2025-03-12 10:00"


def test_serving_picks_up_new_models_without_restart(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed")
    requests_path = f"{tmp_path}/requests"

    def write_readings(minutes: range, speed: int) -> None:
        # Synthetic traffic: one vehicle per minute, all at the same speed.
        payload = json.dumps({"monitor_id": "1", "speed": speed})
        messages = [(n, payload, None, at(START, n)) for n in minutes]
        make_df(spark, schemas.MESSAGES, messages).coalesce(1).write.mode(
            "append"
        ).parquet(feed.path)

    def write_request(minute: int) -> None:
        request = (
            minute,
            "1",
            f"{at(START, minute + 1):%Y-%m-%d %H:%M}",
            at(START, minute, 30),
        )
        make_df(spark, schemas.FORECAST_REQUESTS, [request]).write.mode(
            "append"
        ).parquet(requests_path)

    write_readings(range(1, 10), speed=65)
    write_request(9)
    service = ForecastService(
        spark, f"{tmp_path}/root", make_neighbours_df(spark, {"1": ["1"]}), 60
    )
    ingest_query, retraining_query, serving_query = queries = service.start(
        feed.read_messages(spark),
        read_parquet_stream(spark, requests_path, schemas.FORECAST_REQUESTS),
        Run(f"{tmp_path}/checkpoint", trigger="200 milliseconds"),
    )
    try:
        for minutes, speed in [(range(10, 62), 65), (range(62, 122), 5)]:
            write_readings(minutes, speed)
            ingest_query.processAllAvailable()
            retraining_query.processAllAvailable()
            write_request(minutes[-1])
            serving_query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()

    answers_df = service.answers.read().join(service.registry.read(), "run_id", "left")
    assert_rows_equal(
        answers_df.select("request_id", "status", "verdict", "trained_at"),
        [
            (9, "no_model", None, None),
            (61, "ok", "free", at(START, 61)),
            (121, "ok", "congested", at(START, 121)),
        ],
    )


def test_service_starts_when_feed_always_has_new_data(spark, tmp_path):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    # The same synthetic message is repeated in every micro-batch.
    payloads_df = rate_df.selectExpr("""'{"monitor_id":"1","speed":"5"}' AS payload""")
    (tmp_path / "requests").mkdir()
    service = ForecastService(
        spark, f"{tmp_path}/root", make_neighbours_df(spark, {"1": ["1"]})
    )
    queries = service.start(
        with_processing_time(payloads_df),
        read_parquet_stream(spark, f"{tmp_path}/requests", schemas.FORECAST_REQUESTS),
        Run(f"{tmp_path}/checkpoint", trigger="200 milliseconds"),
    )
    active_flags = [query.isActive for query in queries]
    for query in queries:
        query.stop()
    assert active_flags == [True] * 3


def test_service_ingests_entire_rate_limited_backlog_before_serving(spark, tmp_path):
    feed = FolderFeed(f"{tmp_path}/feed", {"maxFilesPerTrigger": "1"})
    for minute in range(6):
        # One synthetic message per file.
        message = (
            minute,
            '{"monitor_id":"1","speed":"5"}',
            None,
            at(START, minute + 1),
        )
        message_df = make_df(spark, schemas.MESSAGES, [message]).coalesce(1)
        message_df.write.mode("append").parquet(feed.path)
    (tmp_path / "requests").mkdir()
    service = ForecastService(
        spark, f"{tmp_path}/root", make_neighbours_df(spark, {"1": ["1"]})
    )
    queries = service.start(
        feed.read_messages(spark),
        read_parquet_stream(spark, f"{tmp_path}/requests", schemas.FORECAST_REQUESTS),
        Run(f"{tmp_path}/checkpoint", trigger="1 hour"),
    )
    for query in queries:
        query.stop()
    assert service.store.read().count() == 6
    assert_rows_equal(service.periods.log(), [(at(START, 1),)])


def test_service_answers_all_archived_requests_without_lookahead(spark, data_dir, duck):
    answers = collect_records(streams.continuous_retrain_and_serve(spark, data_dir))
    expected_ids = duck.sql("SELECT DISTINCT request_id FROM forecast_requests")
    assert_rows_equal([(row["request_id"],) for row in answers], expected_ids)
    ok_answers = [row for row in answers if row["status"] == "ok"]
    assert {row["retrained"] for row in ok_answers} == {True, False}
    assert all(row["trained_at"] <= row["asked_at"] for row in ok_answers)
