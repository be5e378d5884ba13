"""Forecast from stored speeds and saved models."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.defaults import LAGS
from roadcast.functions.clock import add_minutes, timestamp_literal, truncate_to_minute
from roadcast.operators.features import pack_minutes
from roadcast.operators.forecasting import answer_requests, forecast
from roadcast.operators.hash_layout import from_hash_rows
from roadcast.operators.joins import join_lookup
from roadcast.operators.neighbours import build_neighbour_lists
from roadcast.operators.registry import (
    current_runs,
    resolve_models,
    with_default_settings,
)
from roadcast.operators.requests import (
    validate_requests,
    deduplicate_requests,
    parse_times,
    request_features,
    build_hourly_request_blocks,
)
from roadcast.sources.hash_store import HashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelStore
from roadcast.sources.tables import Table
from roadcast.workspace import materialize

_MODEL_COLUMNS = ("model_path", "n_lags", "fill_speed")


def bad_times_table(spark: SparkSession, path: str) -> Table:
    """Return the table of invalid forecast times. A null time is stored as an empty string."""
    return Table(spark, path, schemas.FORECAST_TIMES, ["time_text"])


def bad_requests_table(spark: SparkSession, path: str) -> Table:
    """Return the table of invalid requests and their `reason`, partitioned by request date."""
    schema = f"{schemas.FORECAST_REQUESTS}, reason STRING"
    return Table(spark, path, schema, ["request_id"], dated_by="asked_at")


def answers_table(spark: SparkSession, path: str) -> Table:
    """Return the table of answers, one per request.

    A retry has the same `asked_at`, so only that date partition is scanned for an existing answer.
    """
    schema = (
        "request_id BIGINT, target_id STRING, minute_ts TIMESTAMP, run_id BIGINT,"
        " status STRING, prediction INT, verdict STRING, asked_at TIMESTAMP"
    )
    return Table(spark, path, schema, ["request_id"], dated_by="asked_at")


def forecast_targets(
    times: DataFrame,
    neighbours: DataFrame,
    store: HashStore,
    models: ModelStore,
    bad_times: Table,
) -> DataFrame:
    """Forecast every target in `neighbours` at every valid time, from the key-value store.

    Each target uses the model its pointer references. Targets without a usable model get null.
    """
    parsed_times = materialize(parse_times(times.fillna("").distinct()))
    bad_times.insert_missing(parsed_times.where("minute_ts IS NULL"))
    times_with_lags = parsed_times.selectExpr(
        "minute_ts", f"explode(sequence(1, {LAGS})) AS lag"
    )
    input_minutes = times_with_lags.selectExpr(
        f"{add_minutes('minute_ts', '-lag')} AS minute_ts"
    )
    stats = from_hash_rows(store.history(neighbours, input_minutes))

    neighbour_lists = materialize(
        build_neighbour_lists(neighbours).join(
            store.pointers(neighbours), "target_id", "left"
        )
    )
    forecasts = forecast(
        build_hourly_request_blocks(parsed_times, neighbour_lists),
        models.load(neighbour_lists),
        stats,
    )
    return forecasts.selectExpr(
        "target_id", "minute_ts", "model_path", "prediction", "verdict"
    )


def prepare_requests(
    requests: DataFrame, neighbours: DataFrame, store: MinuteStore, bad_requests: Table
) -> DataFrame:
    """Build features for valid requests and write invalid ones to `bad_requests`."""
    neighbour_lists = build_neighbour_lists(neighbours)
    validation_results = materialize(validate_requests(requests, neighbour_lists))
    bad_requests.insert_missing(validation_results.where("reason IS NOT NULL"))
    valid_requests = validation_results.where("reason IS NULL")
    blocks = materialize(
        pack_minutes(valid_requests, ["target_id"]).join(neighbour_lists, "target_id")
    )
    return request_features(valid_requests, blocks, store.read_before(blocks))


@dataclass(frozen=True)
class Forecaster:
    """Forecasts from the state of the minute store and the model registry at the time of each call.

    Each model uses the monitors, lag count and fill value it was trained with, even if its target's
    neighbour list has since changed. Speeds and models are both read only for the dates that a
    call needs.
    """

    store: MinuteStore
    registry: ModelRegistry
    models: ModelStore

    def forecast_minute(
        self, neighbour_lists: DataFrame, minute: datetime
    ) -> DataFrame:
        """Forecast one minute for each target in `neighbour_lists`, using its current model if any."""
        serving_runs = current_runs(self.registry.read()).withColumnRenamed(
            "monitors", "trained"
        )
        targets = with_default_settings(
            neighbour_lists.join(serving_runs, "target_id", "left")
        ).selectExpr(
            "target_id", "coalesce(trained, monitors) AS monitors", *_MODEL_COLUMNS
        )
        return self._forecast(_request_blocks_at_minute(targets, minute))

    def explain_minute(
        self, targets: DataFrame, neighbours: DataFrame, minute: datetime
    ) -> DataFrame:
        """Forecast one minute for each `target_id`, including the model, settings and features used.

        `is_known` is false for targets missing from `neighbours`, and `published` is false for
        targets without a model. Both still appear in the output.
        """
        known_targets = build_neighbour_lists(neighbours).selectExpr(
            "target_id", "true AS is_known"
        )
        requested_targets = (
            targets.select("target_id")
            .dropna()
            .distinct()
            .join(known_targets, "target_id", "left")
        )
        runs = join_lookup(
            self.registry.read(),
            requested_targets.where("is_known"),
            "target_id",
            "left_semi",
        )
        serving_runs = materialize(current_runs(runs))
        forecasts = self._forecast(_request_blocks_at_minute(serving_runs, minute))
        forecasts_with_weights = forecasts.join(
            self.models.load(serving_runs), "model_path", "left"
        )
        return requested_targets.join(
            forecasts_with_weights, "target_id", "left"
        ).selectExpr(
            "target_id",
            "is_known IS NOT NULL AS is_known",
            "run_id IS NOT NULL AS published",
            *("n_lags", "n_hours", "fill_speed", "accuracy", "weights"),
            *("features", "prediction", "verdict"),
        )

    def answer(
        self, requests: DataFrame, answers: Table, as_asked: bool = False
    ) -> None:
        """Append an answer for each unanswered request.

        Uses the target's current model or, with `as_asked`, the model that was active at the
        request's `asked_at` time.
        """
        requested_targets = requests.select("target_id").distinct()
        runs = join_lookup(
            self.registry.read(), requested_targets, "target_id", "left_semi"
        )
        pending_requests = answers.missing(deduplicate_requests(requests))
        resolved_requests = materialize(
            resolve_models(pending_requests, runs, "asked_at" if as_asked else None)
        )
        join_keys = ["target_id", "run_id"]
        blocks = pack_minutes(resolved_requests, join_keys).join(
            runs.select(*join_keys, "monitors", *_MODEL_COLUMNS), join_keys
        )
        answers.append(answer_requests(resolved_requests, self._forecast(blocks)))

    def _forecast(self, blocks: DataFrame) -> DataFrame:
        blocks = materialize(blocks)
        [max_lags] = blocks.selectExpr(f"coalesce(max(n_lags), {LAGS})").first()
        return forecast(
            blocks,
            self.models.load(blocks),
            self.store.read_before(blocks, max_lags),
            max_lags,
        )


def _request_blocks_at_minute(targets: DataFrame, minute: datetime) -> DataFrame:
    requests = targets.selectExpr(
        "*", f"{truncate_to_minute(timestamp_literal(minute))} AS minute_ts"
    )
    return pack_minutes(requests, targets.columns)
