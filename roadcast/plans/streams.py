"""Streaming jobs that process all archived data, then stop and return their output table."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from roadcast.defaults import LAGS
from roadcast.functions.clock import to_utc_date
from roadcast.functions.sql import aggregate
from roadcast.jobs.forecasting import Forecaster, answers_table
from roadcast.jobs.training import train_and_register
from roadcast.operators.joins import join_lookup
from roadcast.operators.minutes import MINUTE_KEY, MINUTE_AGGREGATES, classify_minutes
from roadcast.operators.neighbours import build_lists_with_trainable_flag
from roadcast.sources.archive import Archive
from roadcast.sources.feed import FolderFeed
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelTable
from roadcast.streaming import forecasts, ingest, monitoring
from roadcast.streaming.heartbeats import Heartbeats
from roadcast.streaming.publish import publish_table
from roadcast.streaming.runner import Run, await_queries
from roadcast.streaming.service import ForecastService
from roadcast.workspace import new_shared_path

# The last minute of the archived feed that the end-to-end pipeline uses for training.
FEED_AS_OF = datetime(2025, 3, 13, 0, 50, tzinfo=timezone.utc)


class Replay:
    """Context for streaming the archive to a new directory, stopping once all data is processed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.archive = Archive(spark, data_dir)
        self.folder = new_shared_path(spark, "stream")
        self.output = f"{self.folder}/output"
        self.quarantine = ingest.quarantine_table(spark, f"{self.folder}/quarantine")
        self.run = Run(f"{self.folder}/checkpoint", trigger=None)

    def messages(self) -> DataFrame:
        """Return the archived messages as a stream."""
        return self.archive.stream("monitor_messages")

    def ended_messages(self) -> DataFrame:
        """Return the message stream with a final heartbeat so that pending minute windows close."""
        heartbeats = Heartbeats(self.spark, f"{self.folder}/heartbeats")
        feed = FolderFeed(self.archive.path("monitor_messages"))
        heartbeats.close(feed.last_arrival(self.spark), window_minutes=LAGS + 1)
        return heartbeats.merge(self.messages())


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived readings to an empty feed and return its contents."""
    feed = FolderFeed(new_shared_path(spark, "feed"))
    publish_table(Archive(spark, data_dir).read("speed_readings"), feed)
    return spark.read.schema("payload STRING, ts TIMESTAMP").parquet(feed.path)


def replay_archive_through_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a minute store by publishing the readings and ingesting them by event time."""
    replay = Replay(spark, data_dir)
    feed = FolderFeed(f"{replay.folder}/feed")
    store = MinuteStore(spark, replay.output)
    publish_table(replay.archive.read("speed_readings"), feed)
    await_queries(
        ingest.ingest_archive(
            feed.read_messages(spark), store, replay.quarantine, replay.run
        )
    )
    return store.read().drop("write_id")


def ingest_to_hash_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages by arrival time into an empty key-value store."""
    replay = Replay(spark, data_dir)
    store = TableHashStore(spark, replay.output)
    await_queries(
        ingest.ingest_to_hash_store(
            replay.messages(), store, replay.quarantine, replay.run
        )
    )
    return store.read()


def ingest_event_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest on-time messages by event time into an empty minute store."""
    replay = Replay(spark, data_dir)
    store = MinuteStore(spark, replay.output)
    timing_quarantine = ingest.quarantine_table(spark, f"{replay.folder}/off_time")
    messages = replay.messages()
    await_queries(
        ingest.ingest_event_minutes(
            messages, store, replay.quarantine, timing_quarantine, replay.run
        )
    )
    return store.read().selectExpr(
        *MINUTE_KEY,
        f"{to_utc_date('minute_ts')} AS stat_date",
        "speed_sum",
        "vehicle_count",
    )


def ingest_on_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw payloads by processing time and aggregate the stored minute stats per monitor."""
    replay = Replay(spark, data_dir)
    store = MinuteStore(spark, replay.output)
    payloads = replay.messages().select("payload")
    await_queries(
        ingest.ingest_on_wall_clock(payloads, store, replay.quarantine, replay.run)
    )
    return aggregate(
        store.read(),
        ["monitor_id"],
        *MINUTE_AGGREGATES,
        "min(minute_ts) AS first_minute",
        "max(minute_ts) AS last_minute",
    )


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitor's speed and verdict over a three-minute window sliding every minute."""
    replay = Replay(spark, data_dir)
    speeds = monitoring.sliding_speed_table(spark, replay.output)
    await_queries(monitoring.sliding_speed(replay.messages(), speeds, replay.run))
    return speeds.read().drop("write_id")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume, invalid payloads, late messages and clock skew per minute."""
    replay = Replay(spark, data_dir)
    health = monitoring.feed_health_table(spark, replay.output)
    await_queries(monitoring.feed_health(replay.ended_messages(), health, replay.run))
    return health.read().drop("write_id")


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever congestion starts or clears at a monitor."""
    replay = Replay(spark, data_dir)
    alerts = monitoring.alerts_table(spark, replay.output)
    await_queries(
        monitoring.congestion_alerts(replay.ended_messages(), alerts, replay.run)
    )
    return alerts.read().drop("write_id")


def stream_silent_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn when a monitor is inactive long enough for forecasts to impute the free-flow speed."""
    replay = Replay(spark, data_dir)
    inactivity_alerts = monitoring.silences_table(spark, replay.output)
    await_queries(
        monitoring.silent_monitors(replay.messages(), inactivity_alerts, replay.run)
    )
    return inactivity_alerts.read().drop("write_id")


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each monitor's latest minute by event time."""
    replay = Replay(spark, data_dir)
    state_table = monitoring.board_table(spark, replay.output)
    await_queries(monitoring.latest_state(replay.messages(), state_table, replay.run))
    return state_table.read().drop("speed_sum", "write_id")


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously forecast each target's next minute from the feed using its current model."""
    replay = Replay(spark, data_dir)
    registry = replay.archive.registry()
    models = replay.archive.models()
    table = forecasts.forecasts_table(spark, replay.output)
    await_queries(
        forecasts.start_live_forecasts(
            replay.ended_messages(), registry, models, table, replay.run
        )
    )
    return table.read().drop("write_id")


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming forecast accuracy against actuals per 15-minute window."""
    replay = Replay(spark, data_dir)
    registry = replay.archive.registry()
    models = replay.archive.models()
    counts = forecasts.accuracy_table(spark, replay.output)
    await_queries(
        forecasts.live_accuracy(
            replay.ended_messages(), registry, models, counts, replay.run
        )
    )
    return forecasts.read_accuracy(counts)


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each streamed request once, using the model that was current at request time."""
    replay = Replay(spark, data_dir)
    archive = replay.archive
    responses = answers_table(spark, replay.output)
    forecaster = Forecaster(
        archive.minute_store(), archive.registry(), archive.models()
    )
    requests = archive.stream("forecast_requests")
    await_queries(
        forecasts.answer_request_stream(requests, forecaster, responses, replay.run)
    )
    return responses.read().drop("asked_at")


def messages_to_forecasts(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Run end to end: ingest, train and register at `as_of`, then forecast the next minute.

    Stages exchange data only through persisted tables, so each can be rerun independently.
    """
    replay = Replay(spark, data_dir)
    store = MinuteStore(spark, replay.output)
    registry = ModelRegistry(spark, f"{replay.folder}/registry")
    models = ModelTable(spark, f"{replay.folder}/models")
    next_minute = as_of + timedelta(minutes=1)

    await_queries(
        ingest.ingest_arrival_minutes(
            replay.messages(), store, replay.quarantine, replay.run
        )
    )
    neighbour_lists = build_lists_with_trainable_flag(replay.archive.read("neighbours"))
    training_results = train_and_register(
        store, neighbour_lists, models, registry, as_of
    )
    forecast = Forecaster(store, registry, models).forecast_minute(
        neighbour_lists, next_minute
    )

    actuals = classify_minutes(store.read_between(next_minute, next_minute)).selectExpr(
        "monitor_id AS target_id", "speed_class AS actual_class"
    )
    return (
        training_results.drop("monitors", "trainable")
        .join(
            forecast.selectExpr("target_id", "features", "prediction", "verdict"),
            "target_id",
        )
        .join(actuals, "target_id", "left")
    )


def continuous_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service seeded with the archived models and report which model served each request.

    `retrained` flags responses from models trained by the service itself.
    """
    replay = Replay(spark, data_dir)
    archive = replay.archive
    service = ForecastService(spark, replay.output, archive.read("neighbours"))
    service.models.save(archive.read("saved_models"))
    service.registry.register(archive.read("model_runs"))
    service.serve(replay.messages(), archive.stream("forecast_requests"), replay.run)

    join_keys = ["target_id", "run_id"]
    archived_runs = archive.read("model_runs").selectExpr(
        *join_keys, "false AS retrained"
    )
    runs = service.registry.read().join(archived_runs, join_keys, "left")
    run_metadata = runs.selectExpr(
        *join_keys, "trained_at", "coalesce(retrained, true) AS retrained"
    )
    responses = join_lookup(service.answers.read(), run_metadata, join_keys, "left")
    return responses.selectExpr(*service.answers.columns, "trained_at", "retrained")
