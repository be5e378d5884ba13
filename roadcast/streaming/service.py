"""Long-running service for concurrent ingestion, periodic retraining and serving on one store."""

from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadcast.defaults import HOURS, MIN_ACCURACY
from roadcast.functions.clock import (
    MINUTE,
    add_minutes,
    from_seconds,
    timestamp_literal,
    period_start,
)
from roadcast.functions.sql import aggregate
from roadcast.jobs.forecasting import Forecaster, answers_table
from roadcast.jobs.training import save_and_register
from roadcast.operators.neighbours import build_trainable_lists
from roadcast.operators.samples import (
    history_range,
    build_labelled_samples,
    split_samples,
    training_cutoffs_for_sample,
)
from roadcast.operators.training import train_and_test
from roadcast.sources import files
from roadcast.sources.feed import read_parquet_stream
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelTable
from roadcast.sources.tables import Table
from roadcast.streaming.forecasts import answer_request_stream
from roadcast.streaming.ingest import ingest_arrival_minutes, quarantine_table
from roadcast.streaming.runner import Run, await_queries
from roadcast.workspace import materialize

RETRAIN_EVERY_MINUTES = 15


class ForecastService:
    """Runs three streaming queries that share only the tables under `root`.

    Ingestion writes to the minute store and records each new `retrain_minutes` period in a table
    with one row per period. Retraining streams from that table rather than the store, and registers
    new models as each period ends. Serving reloads the registry for each micro-batch, so it picks
    up new models without a restart. Training never blocks the other two queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        neighbours: DataFrame,
        retrain_minutes: int = RETRAIN_EVERY_MINUTES,
        hours: int = HOURS,
        min_accuracy: float = MIN_ACCURACY,
    ):
        self.spark = spark
        self.lists = build_trainable_lists(neighbours)
        self.retrain_seconds = retrain_minutes * MINUTE
        self.hours = hours
        self.min_accuracy = min_accuracy
        self.store = MinuteStore(spark, f"{root}/minutes")
        self.periods = Table(
            spark,
            f"{root}/periods",
            "minute_ts TIMESTAMP",
            ["minute_ts"],
            dated_by="minute_ts",
        )
        self.quarantine = quarantine_table(spark, f"{root}/quarantine")
        self.registry = ModelRegistry(spark, f"{root}/registry")
        self.models = ModelTable(spark, f"{root}/models")
        self.answers = answers_table(spark, f"{root}/answers")

    def start(
        self, messages: DataFrame, requests: DataFrame, run: Run
    ) -> list[StreamingQuery]:
        """Start the queries in order, each after the previous one has processed its backlog.

        This avoids serving requests queued during downtime from stale speeds or models.
        """
        forecaster = Forecaster(self.store, self.registry, self.models)
        with ExitStack() as on_failure:
            ingest_query = run.part("ingest").caught_up(
                partial(self._start_ingest, messages)
            )
            on_failure.callback(ingest_query.stop)
            retraining_query = run.part("retrain").caught_up(self._start_retraining)
            on_failure.callback(retraining_query.stop)
            serving_query = answer_request_stream(
                requests, forecaster, self.answers, run.part("answer")
            )
            on_failure.pop_all()
        return [ingest_query, retraining_query, serving_query]

    def serve(self, messages: DataFrame, requests: DataFrame, run: Run) -> None:
        """Start the queries and block until they stop."""
        await_queries(*self.start(messages, requests, run))

    def _start_ingest(self, messages: DataFrame, run: Run) -> StreamingQuery:
        # Periods are offset by a minute, so that each one ends with an `as_of` minute.
        first_minute = add_minutes(
            period_start(add_minutes("minute_ts", -1), self.retrain_seconds), 1
        )

        def record_periods(totals_df: DataFrame) -> None:
            self.periods.insert_missing(
                totals_df.selectExpr(f"{first_minute} AS minute_ts").distinct()
            )

        return ingest_arrival_minutes(
            messages, self.store, self.quarantine, run, record_periods
        )

    def _start_retraining(self, run: Run) -> StreamingQuery:
        # A late row that opens a period out of order should not trigger retraining.
        return replace(run, any_order=True).for_each_batch(
            self._due_minutes(), self._retrain
        )

    def _due_minutes(self) -> DataFrame:
        """Stream the periodic `as_of` cutoffs, emitting each once a later minute is stored."""
        files.make_folder(self.spark, self.periods.path)
        periods_df = read_parquet_stream(
            self.spark,
            self.periods.path,
            self.periods.schema,
            {"recursiveFileLookup": "true"},
        )
        duration = f"'{self.retrain_seconds} seconds'"
        windows_df = aggregate(
            periods_df.withWatermark("minute_ts", "0 seconds"),
            [
                f"window(minute_ts, {duration}, {duration}, '{MINUTE % self.retrain_seconds} seconds')"
            ],
            "count(*)",
        )
        return windows_df.selectExpr(f"{add_minutes('window.end', -1)} AS as_of")

    def _retrain(self, cutoffs_df: DataFrame) -> None:
        """Train all cutoffs in one job. Each model serves from the end of its `as_of` minute."""
        bounds = cutoffs_df.selectExpr(
            "unix_seconds(min(as_of))", "unix_seconds(max(as_of))"
        ).first()
        if bounds[0] is None:
            return
        min_as_of, max_as_of = map(from_seconds, bounds)
        stats_df = self.store.read_between(
            history_range(min_as_of, self.hours)[0], max_as_of
        )
        as_of_expr = f"explode({training_cutoffs_for_sample(self.retrain_seconds, self.hours)}) AS as_of"
        samples_df = (
            split_samples(build_labelled_samples(self.lists, stats_df))
            .selectExpr("*", as_of_expr)
            .where(
                f"as_of BETWEEN {timestamp_literal(min_as_of)} AND {timestamp_literal(max_as_of)}"
            )
        )
        results_df = train_and_test(samples_df, ["target_id", "as_of"]).join(
            self.lists, "target_id"
        )
        models_df = materialize(results_df).selectExpr(
            "*",
            f"{add_minutes('as_of', 1)} AS trained_at",
            f"{self.hours:d} AS n_hours",
        )
        save_and_register(models_df, self.models, self.registry, self.min_accuracy)
