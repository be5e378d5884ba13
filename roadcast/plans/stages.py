"""Individual pipeline stages from message to forecast, each as a query over the archive.

These expose a job's intermediate results, which helps when debugging an unexpected forecast.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.defaults import LATE_AFTER_SECONDS
from roadcast.jobs.forecasting import Forecaster
from roadcast.jobs.training import train_and_register
from roadcast.operators import (
    evaluation,
    features,
    forecasting,
    hash_layout,
    messages,
    minutes,
    registry,
    requests,
    samples,
    training,
)
from roadcast.operators.neighbours import (
    build_lists_with_trainable_flag,
    build_neighbour_lists,
    build_trainable_lists,
)
from roadcast.plans import AS_OF
from roadcast.plans.streams import Replay
from roadcast.sources.archive import Archive
from roadcast.sources.feed import FolderFeed
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import (
    ModelFolders,
    ModelRegistry,
    ModelTable,
    with_model_path,
)
from roadcast.streaming import ingest, windows
from roadcast.streaming.runner import await_queries
from roadcast.workspace import materialize, new_shared_path


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the readings in the wire format."""
    return messages.encode_readings(Archive(spark, data_dir).read("speed_readings"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into a landing table and return its contents."""
    replay = Replay(spark, data_dir)
    feed = FolderFeed(replay.archive.path("monitor_messages"))
    return _materialize_message_stream(replay, feed.read_messages(spark))


def stamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payloads with their processing-time timestamps."""
    replay = Replay(spark, data_dir)
    return _materialize_message_stream(
        replay, windows.with_processing_time(replay.messages())
    ).select("payload", "arrived_at")


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid messages into typed readings."""
    return messages.valid_readings(Archive(spark, data_dir).read("monitor_messages"))


def minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into a speed sum and vehicle count per monitor and minute."""
    return minutes.minute_stats(Archive(spark, data_dir).read("speed_readings"))


def stream_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute stats with a stateful window, routing late readings to a separate store."""
    replay = Replay(spark, data_dir)
    store = MinuteStore(spark, replay.output)
    late_store = MinuteStore(spark, f"{replay.folder}/missed")
    readings = minutes.filter_complete_readings(replay.archive.stream("speed_readings"))
    await_queries(
        windows.aggregate_or_quarantine(
            readings.selectExpr("*", "string(NULL) AS reason", "struct(*) AS origin"),
            LATE_AFTER_SECONDS,
            store.upsert_on_time,
            lambda df: late_store.accumulate(
                minutes.minute_stats(df, keys=["write_id"])
            ),
            replay.run,
        )
    )
    return store.read().drop("write_id")


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages by arrival time into an empty minute store and return its contents."""
    replay = Replay(spark, data_dir)
    store = MinuteStore(spark, replay.output)
    await_queries(
        ingest.ingest_arrival_minutes(
            replay.messages(), store, replay.quarantine, replay.run
        )
    )
    return store.read().drop("write_id")


def drop_empty_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the write log to records with at least one vehicle."""
    return minutes.drop_empty_windows(Archive(spark, data_dir).read("minute_writes"))


def upsert_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full write log into an empty minute store and return its contents."""
    store = MinuteStore(spark, new_shared_path(spark, "minutes"))
    store.upsert(Archive(spark, data_dir).read("minute_writes"))
    return store.read()


def to_hash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the readings' minute stats to the key-value layout."""
    return hash_layout.to_hash_rows(minute_stats(spark, data_dir))


def from_hash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid rows of the key-value dump into minute stats."""
    return hash_layout.from_hash_rows(Archive(spark, data_dir).read("hash_rows"))


def scan_minute_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Scan the key-value store for neighbour list monitors over the hour ending at `as_of`."""
    archive = Archive(spark, data_dir)
    store = TableHashStore(
        spark, new_shared_path(spark, "store"), dump=archive.read("hash_rows")
    )
    neighbours = archive.read("neighbours")
    stats = hash_layout.from_hash_rows(
        store.history(neighbours, samples.generate_history_minutes(spark, as_of))
    )
    return stats.join(neighbours, "monitor_id", "left_semi")


def average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored minute stats with their average speed."""
    return minutes.average_speed(Archive(spark, data_dir).minute_stats())


def speed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed class of each stored minute."""
    classified = minutes.classify_minutes(Archive(spark, data_dir).minute_stats())
    return classified.select(*minutes.MINUTE_KEY, "avg_speed", "speed_class")


def congestion_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored minute as free-flowing or congested."""
    classified = minutes.classify_minutes(Archive(spark, data_dir).minute_stats())
    return classified.select(*minutes.MINUTE_KEY, "speed_class", "verdict")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a request for each target at every valid minute of the forecast schedule."""
    archive = Archive(spark, data_dir)
    times = requests.parse_times(archive.read("forecast_times"))
    return requests.forecast_requests(
        times, build_neighbour_lists(archive.read("neighbours"))
    )


def expand_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input monitors of each target's current model with their positions."""
    current_runs = registry.current_runs(Archive(spark, data_dir).read("model_runs"))
    input_monitors = features.expand_neighbours(current_runs).where("pos < width")
    return input_monitors.select("target_id", "run_id", "pos", "monitor_id")


def lagged_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect neighbour speeds per target and hour with a three-minute lookback; gaps are null."""
    archive = Archive(spark, data_dir)
    series = features.speed_series(archive.minute_stats())
    blocks = features.lagged_speeds(
        build_neighbour_lists(archive.read("neighbours")), series
    )
    return blocks.select("target_id", "block_start", "speeds")


def fill_missing_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lagged speeds with the free-flow speed, as done for model input."""
    return features.fill_missing_speed(lagged_speeds(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each target at every minute of the forecast schedule."""
    archive = Archive(spark, data_dir)
    times = requests.parse_times(archive.read("forecast_times"))
    blocks = materialize(
        requests.build_hourly_request_blocks(
            times, build_neighbour_lists(archive.read("neighbours"))
        )
    )
    return features.build_block_features(
        blocks, archive.minute_store().read_before(blocks)
    )


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical feature vectors that have a ground-truth label."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    labelled_samples = samples.build_labelled_samples(
        neighbour_lists, archive.minute_stats()
    )
    return labelled_samples.select("target_id", "minute_ts", "features", "label")


def training_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the minutes and labels in the training window ending at `as_of`."""
    archive = Archive(spark, data_dir)
    stats = archive.minute_store().read_between(*samples.training_range(as_of))
    return samples.get_sample_labels(
        build_trainable_lists(archive.read("neighbours")), stats
    )


def train_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit each target's weights on the hour ending at `as_of`, with no holdout set."""
    archive = Archive(spark, data_dir)
    neighbour_lists = build_trainable_lists(archive.read("neighbours"))
    train_samples = samples.build_samples(
        neighbour_lists, archive.minute_stats(), as_of
    )
    sample_sets = training.collect_sample_sets(
        train_samples.selectExpr("*", "true AS is_train"), ["target_id"]
    )
    return training.train_models(sample_sets).select("target_id", "n_train", "weights")


def run_training(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a model per target from the minute store and add accepted models to a new registry."""
    archive = Archive(spark, data_dir)
    output_dir = new_shared_path(spark, "training")
    return train_and_register(
        archive.minute_store(),
        build_lists_with_trainable_flag(archive.read("neighbours")),
        ModelTable(spark, f"{output_dir}/models"),
        ModelRegistry(spark, f"{output_dir}/registry"),
        as_of,
    )


def accept_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training runs that pass the accuracy threshold for serving."""
    return registry.filter_accepted_runs(Archive(spark, data_dir).read("model_runs"))


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each target's current run and weights, excluding runs without valid weights."""
    archive = Archive(spark, data_dir)
    current_runs = registry.current_runs(archive.read("model_runs"))
    loaded_models = registry.load_models(current_runs, archive.read("saved_models"))
    return loaded_models.select(
        "target_id", "run_id", "trained_at", "monitors", "weights"
    )


def save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each current model to its own directory and return the reloaded models."""
    model_store = ModelFolders(spark, new_shared_path(spark, "models"))
    models = with_model_path(load_models(spark, data_dir), model_store.root)
    model_store.save(models)
    loaded_models = model_store.load(models)
    return loaded_models.selectExpr(
        "substring_index(model_path, '/', -1) AS name", "weights"
    )


def resolve_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current model run for each logged request."""
    archive = Archive(spark, data_dir)
    request_keys = (
        archive.read("forecast_requests").select("request_id", "target_id").distinct()
    )
    return registry.resolve_models(request_keys, archive.read("model_runs"))


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's prediction and the true label per target and observed minute."""
    models = load_models(spark, data_dir)
    series = features.speed_series(Archive(spark, data_dir).minute_stats())
    scored = forecasting.score_history(
        models.drop("trained_at", "weights"), series, models
    )
    return scored.select("target_id", "minute_ts", "prediction", "label")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-target accuracy of the predictions from `score_features`."""
    return evaluation.model_accuracy(score_features(spark, data_dir))


def forecast(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Forecast the minute after `as_of` for each target using the minute store and registry."""
    archive = Archive(spark, data_dir)
    forecaster = Forecaster(
        archive.minute_store(), archive.registry(), archive.models()
    )
    neighbour_lists = build_neighbour_lists(archive.read("neighbours"))
    forecasts = forecaster.forecast_minute(
        neighbour_lists, as_of + timedelta(minutes=1)
    )
    return forecasts.select(
        "target_id", "minute_ts", "n_filled", "prediction", "verdict"
    )


def _materialize_message_stream(replay: Replay, stream: DataFrame) -> DataFrame:
    await_queries(ingest.land_messages(stream, replay.output, replay.run))
    return replay.spark.read.schema(schemas.MESSAGES).parquet(replay.output)
