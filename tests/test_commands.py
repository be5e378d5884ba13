"""End-to-end CLI tests, from publishing readings to forecasting."""

import re

import pytest

from roadcast import commands, schemas
from roadcast.__main__ import main
from roadcast.plans import registry_sql, stages_sql, storage_sql, streams_sql
from roadcast.sources.feed import KafkaFeed
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry
from roadcast.streaming import forecasts
from tests.support import assert_rows_equal, at, make_df, make_neighbours_df, rows

START = "2025-03-12 23:30"


@pytest.fixture
def roadcast(spark, tmp_path, data_dir):
    """Return a CLI runner that expands `@` to `tmp_path` and `~name` to an archived table path."""
    readings = [("0005", 15, at(START, n)) for n in range(60)]
    make_df(spark, schemas.READINGS, readings).write.parquet(f"{tmp_path}/readings")
    neighbour_lists = {"0005": ["0005", "0002"], "0002": ["0002"]}
    make_neighbours_df(spark, neighbour_lists).write.parquet(f"{tmp_path}/neighbours")

    def run(line: str, *extra_args: str) -> None:
        line = re.sub(r"~(\w+)", rf"{data_dir}/\1.parquet", line)
        main([*line.replace("@", f"{tmp_path}/").split(), *extra_args])

    return run


def test_pipeline_from_readings_to_forecasts(spark, roadcast, tmp_path, caplog):
    roadcast("publish --readings @readings --feed @feed")
    roadcast(
        "ingest-minutes --feed @feed --store @minutes --set-aside @aside --checkpoint @checkpoint"
        " --clock archive --catch-up"
    )
    roadcast("export-hashes --store @minutes --into @hashes")
    common_args = "--store @hashes --neighbours @neighbours --model-root @models"
    roadcast(f"train {common_args} --report @report --as-of 2025-03-13T00:20")
    forecast_command = f"forecast {common_args} --bad-times @bad --output @out"
    roadcast(f"{forecast_command} --targets 0005 nowhere --times", "2025-03-13 00:21")
    verdicts_df = spark.read.parquet(f"{tmp_path}/out").drop("model_path")
    assert rows(verdicts_df) == [("0005", at("2025-03-13 00:21"), 1, "congested")]
    assert "unknown target 'nowhere'" in caplog.text


def test_pipeline_from_backfill_to_forecast_responses(spark, roadcast, tmp_path):
    roadcast("backfill --store @minutes --readings @readings")
    roadcast(
        "scan --store @minutes --monitors 0005 0005 9 --output @scanned"
        " --start 2025-03-12T23:59 --end 2025-03-13T00:00"
    )
    expected = [("0005", at(START, n), 15, 1, 15.0) for n in (29, 30)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/scanned"), expected)

    request = (1, "0005", "2025-03-13 00:21", at("2025-03-13 00:20"))
    make_df(spark, schemas.FORECAST_REQUESTS, [request]).write.parquet(
        f"{tmp_path}/requests"
    )
    common_args = "--store @minutes --registry @registry --model-root table:@models"
    roadcast(f"retrain {common_args} --as-of 2025-03-13T00:20 --min-accuracy 1")
    assert ModelRegistry(spark, f"{tmp_path}/registry").read().isEmpty()
    roadcast(f"retrain {common_args} --as-of 2025-03-13T00:20 --min-accuracy 0.9")
    roadcast(f"answer {common_args} --requests @requests --answers @answers")
    assert rows(spark.read.parquet(f"{tmp_path}/answers").select("verdict")) == [
        ("congested",)
    ]


def test_published_messages_use_consume_time_as_arrival_time(spark, roadcast, tmp_path):
    roadcast("publish --readings @readings --feed @feed --checkpoint @sent --catch-up")
    roadcast(
        "ingest-hashes --feed @feed --store @hashes --quarantine @bad --checkpoint @seen --catch-up"
    )
    stored_df = TableHashStore(spark, f"{tmp_path}/hashes").read()
    assert rows(stored_df.select("hash_value")) == [("900_60",)]


def test_apply_late_adds_late_messages_idempotently(spark, roadcast, tmp_path):
    for _ in range(2):
        roadcast("publish --readings @readings --feed @feed")
    roadcast(
        "ingest-minutes --feed @feed --store @minutes --set-aside @aside --checkpoint @checkpoint"
        " --catch-up"
    )
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    assert store.read().isEmpty()
    for _ in range(2):
        roadcast(
            "apply-late --store @minutes --messages @aside/off_time --ledger @ledger"
        )
    assert_rows_equal(
        store.read().drop("write_id"),
        [("0005", at(START, n), 30, 2) for n in range(60)],
    )


def test_ingest_preserves_late_correction_to_open_window(spark, roadcast, tmp_path):
    def ingest_and_apply_late(*messages: tuple) -> None:
        # Synthetic messages as (speed, sent, arrived), with times in seconds after START.
        records = [
            (
                speed,
                f'{{"monitor_id":"1","speed":{speed}}}',
                at(START, 0, sent_seconds),
                at(START, 0, arrival_seconds),
            )
            for speed, sent_seconds, arrival_seconds in messages
        ]
        make_df(spark, schemas.MESSAGES, records).write.mode("append").parquet(
            f"{tmp_path}/feed"
        )
        roadcast(
            "ingest-minutes --feed @feed --store @minutes --set-aside @aside --checkpoint @c"
            " --catch-up"
        )
        for _ in range(2):
            roadcast(
                "apply-late --store @minutes --messages @aside/off_time --ledger @ledger"
            )

    ingest_and_apply_late((1, 50, 55), (10, 0, 121))
    ingest_and_apply_late((100, 59, 125))
    stored_df = MinuteStore(spark, f"{tmp_path}/minutes").read().drop("write_id")
    assert rows(stored_df) == [("1", at(START), 111, 3)]


WATCH_COMMAND = (
    "watch --feed ~monitor_messages --table @out --checkpoint @c --end-of-feed --view"
)
EXPECTED_SQL_BY_COMMAND = {
    "decode --messages ~monitor_messages --readings @out --quarantine @bad": (
        stages_sql.PROJECT_READINGS
    ),
    "compact --store ~minute_writes --into @out": (
        f"SELECT * EXCLUDE (stat_date) FROM ({storage_sql.COMPACT_MINUTE_STORE})"
    ),
    "import-hashes --dump ~hash_rows --store @out --quarantine @bad": stages_sql.FROM_HASH_ROWS,
    "migrate --dump ~hash_rows --store @out --quarantine @bad": stages_sql.FROM_HASH_ROWS,
    "rezone-hashes --dump ~hash_rows --into @out --quarantine @bad"
    " --from-zone Asia/Shanghai --from-label end": (
        f"SELECT * EXCLUDE (old_key, old_field) FROM ({storage_sql.REZONE_HASH_STORE})"
    ),
    "migrate-models --registry ~model_runs --dump ~hash_rows --neighbours ~neighbours"
    " --model-root table:~saved_models --into @new --output @out": (
        f"SELECT * EXCLUDE (weights) FROM ({registry_sql.MIGRATED_MODELS})"
    ),
    f"{WATCH_COMMAND} board": streams_sql.STREAM_LATEST_STATE,
    f"{WATCH_COMMAND} health": streams_sql.STREAM_FEED_HEALTH,
    f"{WATCH_COMMAND} alerts": streams_sql.STREAM_CONGESTION_ALERTS,
    f"{WATCH_COMMAND} silences": streams_sql.STREAM_SILENT_MONITORS,
}


@pytest.mark.parametrize(
    "line",
    EXPECTED_SQL_BY_COMMAND,
    ids=lambda line: line.removeprefix(WATCH_COMMAND).split()[0],
)
def test_command_output_matches_reference_sql(spark, roadcast, duck, tmp_path, line):
    roadcast(line)
    expected = duck.sql(EXPECTED_SQL_BY_COMMAND[line])
    output_df = spark.read.parquet(f"{tmp_path}/out", recursiveFileLookup=True)
    assert_rows_equal(output_df.select(*expected.columns), expected)


def test_forecast_live_runs_to_end_of_feed(spark, roadcast, duck, tmp_path):
    roadcast(
        "forecast-live --feed ~monitor_messages --registry ~model_runs --tables @out"
        " --model-root table:~saved_models --checkpoint @c --end-of-feed"
    )
    predictions_df = forecasts.forecasts_table(
        spark, f"{tmp_path}/out/forecasts"
    ).read()
    assert_rows_equal(
        predictions_df.drop("write_id"), duck.sql(streams_sql.STREAM_FORECASTS)
    )
    accuracy_df = forecasts.read_accuracy(
        forecasts.accuracy_table(spark, f"{tmp_path}/out/accuracy")
    )
    assert_rows_equal(accuracy_df, duck.sql(streams_sql.STREAM_FORECAST_ACCURACY))


def test_serve_registers_only_models_above_min_accuracy(spark, roadcast, tmp_path):
    roadcast(
        "serve --feed ~monitor_messages --requests ~forecast_requests --neighbours ~neighbours"
        " --root @out --checkpoint @c --min-accuracy 0.6 --catch-up"
    )
    runs_df = ModelRegistry(spark, f"{tmp_path}/out/registry").read()
    assert runs_df.selectExpr("min(accuracy)").first()[0] > 0.6


def test_tune_reports_unknown_targets_and_serves_known_targets(
    spark, roadcast, tmp_path
):
    roadcast("backfill --store @minutes --readings @readings")
    roadcast(
        "tune --store @minutes --neighbours @neighbours --model-root @models --registry @registry"
        " --minute 2025-03-13T00:30 --targets 0005 0002 nowhere --output @out"
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(
        output_df.select("target_id", "is_known", "published", "features", "verdict")
    ) == [
        ("0002", True, False, None, None),
        ("0005", True, True, [15, 60], "congested"),
        ("nowhere", False, False, None, None),
    ]


def test_feed_options_are_passed_to_kafka_feed(roadcast, monkeypatch):
    feeds = []
    monkeypatch.setattr(commands, "publish_table", lambda _, feed: feeds.append(feed))
    roadcast(
        "publish --readings @readings --feed kafka://broker:9092"
        " --feed-options kafka.client.id=a=b arrival=broker"
    )
    assert feeds == [
        KafkaFeed("broker:9092", "traffic", {"kafka.client.id": "a=b"}, "broker")
    ]


def test_query_runs_by_name(roadcast, data_dir, capsys):
    roadcast("query --name neighbour_list_drift --data-dir", data_dir)
    assert "n_changed" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown query"):
        roadcast("query --name nonsense --data-dir", data_dir)
