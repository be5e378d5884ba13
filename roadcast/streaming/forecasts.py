"""Streaming forecasts driven by feed messages and user requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadcast.defaults import LAGS
from roadcast.functions.clock import (
    QUARTER_HOUR,
    add_minutes,
    minutes_between,
    period_start,
)
from roadcast.functions.speed import speed_class
from roadcast.functions.sql import aggregate
from roadcast.jobs.forecasting import Forecaster
from roadcast.operators import features
from roadcast.operators.evaluation import IS_ALARM, IS_JAM
from roadcast.operators.forecasting import score_features
from roadcast.operators.registry import current_runs, load_models
from roadcast.sources.model_store import ModelRegistry, ModelStore
from roadcast.sources.tables import Table, UpsertTable
from roadcast.streaming.runner import Run, process_batch_if_nonempty
from roadcast.streaming.windows import aggregate_monitor_windows
from roadcast.workspace import cached, materialize


def forecasts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `start_live_forecasts`."""
    schema = "target_id STRING, minute_ts TIMESTAMP, run_id BIGINT, prediction INT, verdict STRING"
    return UpsertTable(
        spark, path, schema, ["target_id", "minute_ts"], dated_by="minute_ts"
    )


def start_live_forecasts(
    messages: DataFrame,
    registry: ModelRegistry,
    model_store: ModelStore,
    forecasts: UpsertTable,
    run: Run,
    lags: int = LAGS,
) -> StreamingQuery:
    """As each minute closes, forecast the next minute for every target whose monitors reported.

    Streaming state holds only speeds, so a newly registered model is served from the next minute.
    State covers `lags` minutes; models that need a longer lookback are not served.
    """
    model_cache = _ServingModelCache(registry, model_store, lags)

    def write_forecasts(series: DataFrame, write_id: int) -> None:
        scored = _forecast(series, lags, lags, model_cache.current())
        forecasts.upsert(scored.selectExpr("*", f"{write_id}L AS write_id"))

    return run.for_each_batch(
        _build_speed_series(messages, lags, lags),
        lambda batch: process_batch_if_nonempty(batch, write_forecasts),
    )


def accuracy_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the output table for `live_accuracy`; see `read_accuracy`."""
    schema = (
        "target_id STRING, window_start TIMESTAMP, n_forecasts BIGINT, n_scored BIGINT,"
        " n_correct BIGINT, n_missed_jams BIGINT"
    )
    return UpsertTable(
        spark, path, schema, ["target_id", "window_start"], dated_by="window_start"
    )


def read_accuracy(counts: UpsertTable) -> DataFrame:
    """Return counts per target and 15-minute window, with the `accuracy` of scored forecasts."""
    accuracy_expr = "try_divide(n_correct, n_scored) AS accuracy"
    return counts.read().selectExpr("* EXCEPT (write_id)", accuracy_expr)


def live_accuracy(
    messages: DataFrame,
    registry: ModelRegistry,
    model_store: ModelStore,
    counts: UpsertTable,
    run: Run,
    lags: int = LAGS,
) -> StreamingQuery:
    """As each minute closes, evaluate its forecasts and update the counts per 15-minute window.

    Each speed window includes the predicted minute and its inputs, avoiding a stream-stream join.
    """
    model_cache = _ServingModelCache(registry, model_store, lags)

    def accumulate_counts(series: DataFrame, write_id: int) -> None:
        deltas = aggregate(
            _forecast(series, lags, lags + 1, model_cache.current()),
            ["target_id", f"{period_start('minute_ts', QUARTER_HOUR)} AS window_start"],
            "count(*) AS n_forecasts",
            "count(label) AS n_scored",
            "count_if(prediction = label) AS n_correct",
            f"count_if({IS_JAM} AND NOT {IS_ALARM}) AS n_missed_jams",
            f"{write_id}L AS write_id",
        )
        with cached(deltas):
            counts.accumulate(deltas)

    windows = _build_speed_series(messages, lags, lags + 1)
    return run.for_each_batch(
        windows, lambda batch: process_batch_if_nonempty(batch, accumulate_counts)
    )


def answer_request_stream(
    requests: DataFrame, forecaster: Forecaster, answers: Table, run: Run
) -> StreamingQuery:
    """Answer each request once, using the model that was active at request time.

    Requests are deduplicated against the `answers` table, so retries are detected however late
    they arrive, without accumulating streaming state.
    """

    def answer_batch(batch: DataFrame) -> None:
        forecaster.answer(batch.drop("write_id"), answers, as_asked=True)

    return run.for_each_batch(requests, answer_batch)


class _ServingModelCache:
    """Cache of each target's current run and weights, reloaded only when the registry changes."""

    def __init__(self, registry: ModelRegistry, model_store: ModelStore, max_lags: int):
        self._registry = registry
        self._models = model_store
        self._max_lags = max_lags
        self._files = self._usable = None

    def current(self) -> DataFrame:
        log = self._registry.read()
        if (input_files := set(log.inputFiles())) != self._files:
            runs = materialize(current_runs(log).where(f"n_lags <= {self._max_lags:d}"))
            self._usable = materialize(
                load_models(runs, self._models.load(runs), "n_lags")
            )
            self._files = input_files
        return self._usable


def _build_speed_series(messages: DataFrame, lags: int, n_minutes: int) -> DataFrame:
    """Build a series per monitor and predicted minute: lagged speeds and an optional actual."""
    minute_offset = minutes_between("window.start", "arrived_at")
    speeds = ", ".join(
        f"avg(if({minute_offset} = {i}, speed, NULL))" for i in range(n_minutes)
    )
    return aggregate_monitor_windows(
        messages, n_minutes, f"array({speeds}) AS speeds"
    ).selectExpr(
        "monitor_id", f"{add_minutes('window.start', lags)} AS block_start", "speeds"
    )


def _forecast(
    series: DataFrame, lags: int, n_minutes: int, models: DataFrame
) -> DataFrame:
    feature_specs = models.selectExpr(
        "target_id", "run_id", "monitors", "n_lags", "fill_speed"
    )
    last_minute_speeds = f"slice(speeds, {lags - 1} * width + 1, width)"
    lagged = features.lagged_speeds(feature_specs, series.drop("write_id"), n_minutes)
    eligible = lagged.where(
        f"{features.count_missing(last_minute_speeds)} < width"
    ).selectExpr(
        "*",
        "0 AS place",
        "block_start AS minute_ts",
        f"{speed_class(f'get(own_speeds, {lags})')} AS label",
    )
    vectors = features.prepare_model_input(
        features.assemble_features(eligible, lags), lags
    )
    return score_features(vectors, models, ["target_id"])
