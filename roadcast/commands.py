"""Subcommands of `python -m roadcast`. Each keyword argument is a command-line option.

A feed is a directory or `kafka://host:port/topic`. Feed options are `NAME=VALUE` pairs for Spark's
file or Kafka source, such as credentials, starting offsets or a rate limit; `arrival=broker` uses
the Kafka record timestamp as the arrival time. A key-value store is a directory or a `redis://`
URL. A model root is a directory with one subdirectory per model, or `table:<directory>` for a
single table of models. Training runs as of the last complete minute by default.
"""

import logging
from datetime import datetime, timedelta, timezone
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from roadcast import schemas
from roadcast.defaults import (
    HOURS,
    LAGS,
    MIN_ACCURACY,
    NEIGHBOURS,
    TOPIC,
    TRIGGER,
    TUNING_HOURS,
    TUNING_LAGS,
)
from roadcast.jobs import forecasting, migration, minute_store, training
from roadcast.jobs.messages import bad_messages_table, decode_archive, readings_table
from roadcast.operators.hash_layout import (
    KeyTimeConvention,
    from_pointer_rows,
    to_hash_rows,
)
from roadcast.operators.registry import MAX_AGE_MINUTES
from roadcast.plans import catalog
from roadcast.sources.feed import Feed, FolderFeed, KafkaFeed, read_parquet_stream
from roadcast.sources.hash_store import HashStore, RedisHashStore, TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import (
    ModelFolders,
    ModelRegistry,
    ModelStore,
    ModelTable,
)
from roadcast.sources.snapshots import SnapshotStore
from roadcast.sources.training_report import TrainingReport
from roadcast.streaming import forecasts, monitoring
from roadcast.streaming import ingest as ingestion
from roadcast.streaming.heartbeats import follow_feed
from roadcast.streaming.publish import publish_stream, publish_table
from roadcast.streaming.runner import Run, await_queries
from roadcast.streaming.service import RETRAIN_EVERY_MINUTES, ForecastService

# View name -> (streaming job, table factory, length in minutes of the windows it waits to close).
_VIEWS = {
    "speeds": (monitoring.sliding_speed, monitoring.sliding_speed_table, 0),
    "alerts": (monitoring.congestion_alerts, monitoring.alerts_table, 1),
    "silences": (monitoring.silent_monitors, monitoring.silences_table, 0),
    "board": (monitoring.latest_state, monitoring.board_table, 0),
    "health": (monitoring.feed_health, monitoring.feed_health_table, 1),
}
# Length of the tuning test window before the forecast minute, used when `as_of` is not given.
_TUNING_TEST = timedelta(minutes=31)


def publish(
    spark: SparkSession,
    *,
    readings: str,
    feed: str,
    feed_options: tuple[str, ...] = (),
    checkpoint: str = "",
    catch_up: bool = False,
) -> None:
    """Publish a table of readings to the feed. Runs as a stream if a checkpoint is given."""
    if checkpoint:
        stream = read_parquet_stream(spark, readings, schemas.READINGS)
        await_queries(
            publish_stream(
                stream,
                _create_feed(feed, feed_options),
                _build_run_config(checkpoint, catch_up),
            )
        )
    else:
        publish_table(
            _read(spark, readings, schemas.READINGS), _create_feed(feed, feed_options)
        )


def ingest_hashes(
    spark: SparkSession,
    *,
    feed: str,
    feed_options: tuple[str, ...] = (),
    store: str,
    quarantine: str,
    checkpoint: str,
    catch_up: bool = False,
) -> None:
    """Stream the feed into per-minute totals in the key-value store."""
    messages = _create_feed(feed, feed_options).read_messages(spark)
    run_config = _build_run_config(checkpoint, catch_up)
    quarantine_table = ingestion.quarantine_table(spark, quarantine)
    await_queries(
        ingestion.ingest_to_hash_store(
            messages, _create_hash_store(spark, store), quarantine_table, run_config
        )
    )


def train(
    spark: SparkSession,
    *,
    store: str,
    neighbours: str = "",
    model_root: str,
    report: str,
    as_of: datetime | None = None,
    hours: int = HOURS,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Train and publish one model per target from the key-value store."""
    return training.train_and_publish(
        _create_hash_store(spark, store),
        _load_neighbours(spark, neighbours),
        _models(spark, model_root),
        TrainingReport(spark, report),
        as_of or _last_complete_minute(),
        hours,
        min_accuracy,
    ).drop("test_minutes", "weights")


def forecast(
    spark: SparkSession,
    *,
    store: str,
    neighbours: str = "",
    model_root: str,
    bad_times: str,
    times: tuple[str, ...],
    targets: tuple[str, ...] = (),
) -> DataFrame:
    """Forecast the given targets (default: all) at the given times from the key-value store."""
    neighbours_df = _load_neighbours(spark, neighbours)
    if targets:
        neighbours_df = neighbours_df.where(col("target_id").isin(*targets))
        known_targets = {
            target
            for [target] in neighbours_df.select("target_id").distinct().collect()
        }
        for target in sorted(set(targets) - known_targets):
            logging.getLogger(__name__).warning(
                "unknown target %r: it has no neighbours", target
            )
    return forecasting.forecast_targets(
        _single_column_df(spark, "time_text", times),
        neighbours_df,
        _create_hash_store(spark, store),
        _models(spark, model_root),
        forecasting.bad_times_table(spark, bad_times),
    )


def ingest_minutes(
    spark: SparkSession,
    *,
    feed: str,
    feed_options: tuple[str, ...] = (),
    store: str,
    set_aside: str,
    checkpoint: str,
    clock: Literal["sender", "arrival", "wall", "archive"] = "sender",
    catch_up: bool = False,
) -> None:
    """Stream the feed into the minute store, using the time semantics selected by `clock`."""
    messages = _create_feed(feed, feed_options).read_messages(spark)
    run_config = _build_run_config(checkpoint, catch_up)
    stats_store = MinuteStore(spark, store)
    quarantine_table = ingestion.quarantine_table(spark, f"{set_aside}/quarantine")
    if clock == "sender":
        off_time_table = ingestion.quarantine_table(spark, f"{set_aside}/off_time")
        await_queries(
            ingestion.ingest_event_minutes(
                messages, stats_store, quarantine_table, off_time_table, run_config
            )
        )
    else:
        jobs = {
            "arrival": ingestion.ingest_arrival_minutes,
            "wall": ingestion.ingest_on_wall_clock,
            "archive": ingestion.ingest_archive,
        }
        await_queries(jobs[clock](messages, stats_store, quarantine_table, run_config))


def retrain(
    spark: SparkSession,
    *,
    store: str,
    neighbours: str = "",
    model_root: str,
    registry: str,
    as_of: datetime | None = None,
    hours: int = HOURS,
    max_age_minutes: int = MAX_AGE_MINUTES,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Train and register missing, expired and outdated models from the minute store."""
    return training.retrain_stale(
        MinuteStore(spark, store),
        _load_neighbours(spark, neighbours),
        _models(spark, model_root),
        ModelRegistry(spark, registry),
        as_of or _last_complete_minute(),
        hours,
        max_age_minutes,
        min_accuracy,
    ).drop("test_minutes", "weights")


def tune(
    spark: SparkSession,
    *,
    store: str,
    neighbours: str = "",
    model_root: str,
    registry: str,
    minute: datetime,
    as_of: datetime | None = None,
    targets: tuple[str, ...] = (),
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Tune and publish the best model for each given target (default: all), then forecast `minute`."""
    neighbours_df = _load_neighbours(spark, neighbours)
    targets_df = (
        _single_column_df(spark, "target_id", targets) if targets else neighbours_df
    )
    stats_store = MinuteStore(spark, store)
    model_registry = ModelRegistry(spark, registry)
    model_store = _models(spark, model_root)
    training.tune_and_register(
        stats_store,
        (
            neighbours_df.where(col("target_id").isin(*targets))
            if targets
            else neighbours_df
        ),
        model_store,
        model_registry,
        as_of or minute - _TUNING_TEST,
        TUNING_LAGS,
        TUNING_HOURS,
        min_accuracy,
    )
    return forecasting.Forecaster(
        stats_store, model_registry, model_store
    ).explain_minute(targets_df, neighbours_df, minute)


def answer(
    spark: SparkSession,
    *,
    requests: str,
    store: str,
    registry: str,
    model_root: str,
    answers: str,
    checkpoint: str = "",
    catch_up: bool = False,
) -> None:
    """Answer a table of forecast requests. Runs as a stream if a checkpoint is given."""
    forecaster = forecasting.Forecaster(
        MinuteStore(spark, store),
        ModelRegistry(spark, registry),
        _models(spark, model_root),
    )
    answers_table = forecasting.answers_table(spark, answers)
    if checkpoint:
        stream = read_parquet_stream(spark, requests, schemas.FORECAST_REQUESTS)
        run_config = _build_run_config(checkpoint, catch_up)
        await_queries(
            forecasts.answer_request_stream(
                stream, forecaster, answers_table, run_config
            )
        )
    else:
        forecaster.answer(
            _read(spark, requests, schemas.FORECAST_REQUESTS), answers_table
        )


def watch(
    spark: SparkSession,
    *,
    view: Literal["speeds", "alerts", "silences", "board", "health"],
    feed: str,
    feed_options: tuple[str, ...] = (),
    table: str,
    checkpoint: str,
    catch_up: bool = False,
    end_of_feed: bool = False,
) -> None:
    """Maintain a live view of the feed. `end_of_feed` drains the backlog and closes the last window."""
    job, table_factory, window_minutes = _VIEWS[view]
    run_config = _build_run_config(checkpoint, catch_up or end_of_feed)

    def start_queries(messages: DataFrame) -> list[StreamingQuery]:
        return [job(messages, table_factory(spark, table), run_config)]

    follow_feed(
        spark,
        _create_feed(feed, feed_options),
        start_queries,
        run_config,
        window_minutes if end_of_feed else 0,
    )


def forecast_live(
    spark: SparkSession,
    *,
    feed: str,
    feed_options: tuple[str, ...] = (),
    registry: str,
    model_root: str,
    tables: str,
    checkpoint: str,
    lags: int = LAGS,
    catch_up: bool = False,
    end_of_feed: bool = False,
) -> None:
    """Stream one-minute-ahead forecasts from the feed and track their accuracy."""
    run_config = _build_run_config(checkpoint, catch_up or end_of_feed)
    registry_and_models = ModelRegistry(spark, registry), _models(spark, model_root)
    forecasts_table = forecasts.forecasts_table(spark, f"{tables}/forecasts")
    accuracy_table = forecasts.accuracy_table(spark, f"{tables}/accuracy")

    def start_queries(messages: DataFrame) -> list[StreamingQuery]:
        return [
            forecasts.start_live_forecasts(
                messages,
                *registry_and_models,
                forecasts_table,
                run_config.part("forecasts"),
                lags,
            ),
            forecasts.live_accuracy(
                messages,
                *registry_and_models,
                accuracy_table,
                run_config.part("accuracy"),
                lags,
            ),
        ]

    follow_feed(
        spark,
        _create_feed(feed, feed_options),
        start_queries,
        run_config,
        lags + 1 if end_of_feed else 0,
    )


def serve(
    spark: SparkSession,
    *,
    feed: str,
    feed_options: tuple[str, ...] = (),
    requests: str,
    neighbours: str = "",
    root: str,
    checkpoint: str,
    retrain_minutes: int = RETRAIN_EVERY_MINUTES,
    min_accuracy: float = MIN_ACCURACY,
    catch_up: bool = False,
) -> None:
    """Run ingestion, periodic retraining and request serving together."""
    neighbours_df = _load_neighbours(spark, neighbours)
    service = ForecastService(
        spark, root, neighbours_df, retrain_minutes, min_accuracy=min_accuracy
    )
    request_stream = read_parquet_stream(spark, requests, schemas.FORECAST_REQUESTS)
    service.serve(
        _create_feed(feed, feed_options).read_messages(spark),
        request_stream,
        _build_run_config(checkpoint, catch_up),
    )


def decode(
    spark: SparkSession,
    *,
    messages: str,
    readings: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Decode archived messages into a table of readings."""
    decode_archive(
        _read(spark, messages, schemas.MESSAGES),
        readings_table(spark, readings),
        bad_messages_table(spark, quarantine),
        strict,
    )


def scan(
    spark: SparkSession,
    *,
    store: str,
    monitors: tuple[str, ...],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Read the history of the given monitors from the minute store."""
    return MinuteStore(spark, store).scan(
        _single_column_df(spark, "monitor_id", monitors), start, end
    )


def compact(spark: SparkSession, *, store: str, into: str) -> None:
    """Write a compacted snapshot of the minute store and print its path."""
    print(minute_store.compact(MinuteStore(spark, store), SnapshotStore(spark, into)))


def backfill(spark: SparkSession, *, store: str, readings: str) -> DataFrame:
    """Overwrite stored per-minute totals with totals recomputed from archived readings."""
    readings_df = _read(spark, readings, schemas.READINGS)
    return minute_store.backfill(MinuteStore(spark, store), readings_df)


def apply_late(
    spark: SparkSession, *, store: str, messages: str, ledger: str
) -> DataFrame:
    """Merge late messages, such as those quarantined at ingestion, into the per-minute totals."""
    return minute_store.apply_late_messages(
        _read(spark, messages, schemas.MESSAGES),
        MinuteStore(spark, store),
        minute_store.late_ledger(spark, ledger),
    )


def import_hashes(
    spark: SparkSession, *, dump: str, store: str, quarantine: str
) -> None:
    """Import a dump of the key-value store into the minute store."""
    minute_store.import_hash_rows(
        _read(spark, dump, schemas.HASH_ROWS),
        MinuteStore(spark, store),
        minute_store.unreadable_rows_table(spark, quarantine),
    )


def migrate(
    spark: SparkSession, *, dump: str, store: str, quarantine: str
) -> DataFrame:
    """Insert missing rows into the minute store from a dump of the key-value store."""
    return minute_store.migrate_hash_rows(
        _read(spark, dump, schemas.HASH_ROWS),
        MinuteStore(spark, store),
        minute_store.unreadable_rows_table(spark, quarantine),
    )


def rezone_hashes(
    spark: SparkSession,
    *,
    dump: str,
    into: str,
    quarantine: str,
    from_zone: str = "UTC",
    from_label: Literal["start", "end"] = "start",
    to_zone: str = "UTC",
    to_label: Literal["start", "end"] = "start",
) -> None:
    """Copy a dump into a key-value store, converting its time zone and start/end minute labels."""
    migration.rezone_hash_store(
        _read(spark, dump, schemas.HASH_ROWS),
        _create_hash_store(spark, into),
        minute_store.unreadable_rows_table(spark, quarantine),
        KeyTimeConvention(from_zone, from_label),
        KeyTimeConvention(to_zone, to_label),
    )


def migrate_models(
    spark: SparkSession,
    *,
    registry: str,
    dump: str,
    neighbours: str = "",
    model_root: str,
    into: str,
) -> DataFrame:
    """Copy the models from a registry and a dump to `models` and `registry` in a new directory."""
    return migration.migrate_models(
        ModelRegistry(spark, registry).read(),
        from_pointer_rows(_read(spark, dump, schemas.HASH_ROWS)),
        _load_neighbours(spark, neighbours),
        _models(spark, model_root),
        ModelTable(spark, f"{into}/models"),
        ModelRegistry(spark, f"{into}/registry"),
    ).drop("weights")


def export_hashes(spark: SparkSession, *, store: str, into: str) -> None:
    """Upsert the contents of the minute store into a key-value store."""
    _create_hash_store(spark, into).upsert(
        to_hash_rows(MinuteStore(spark, store).read())
    )


def query(spark: SparkSession, *, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query over an archive."""
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _load_neighbours(spark: SparkSession, path: str) -> DataFrame:
    if path:
        return _read(spark, path, schemas.NEIGHBOURS)
    rows = [
        (target, *entry)
        for target, ids in NEIGHBOURS.items()
        for entry in enumerate(ids)
    ]
    return spark.createDataFrame(rows, schemas.NEIGHBOURS)


def _last_complete_minute() -> datetime:
    return datetime.now(timezone.utc).replace(second=0, microsecond=0) - timedelta(
        minutes=1
    )


def _single_column_df(
    spark: SparkSession, name: str, values: tuple[str, ...]
) -> DataFrame:
    return spark.range(1).select(explode(lit(list(values))).alias(name))


def _build_run_config(checkpoint: str, catch_up: bool) -> Run:
    return Run(checkpoint, None if catch_up else TRIGGER)


def _create_feed(address: str, option_pairs: tuple[str, ...]) -> Feed:
    if not all("=" in pair for pair in option_pairs):
        raise SystemExit("feed options have the form NAME=VALUE")
    options = dict(pair.split("=", 1) for pair in option_pairs)
    if not address.startswith("kafka://"):
        return FolderFeed(address, options)
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    arrival_source = options.pop("arrival", "consumer")
    return KafkaFeed(servers, topic or TOPIC, options, arrival_source)


def _create_hash_store(spark: SparkSession, address: str) -> HashStore:
    if address.startswith(("redis://", "rediss://")):
        return RedisHashStore.at(address)
    return TableHashStore(spark, address)


def _models(spark: SparkSession, root: str) -> ModelStore:
    if root.startswith("table:"):
        return ModelTable(spark, root.removeprefix("table:"))
    return ModelFolders(spark, root)
