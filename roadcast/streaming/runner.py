"""Helpers for starting, triggering and stopping streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadcast.defaults import TRIGGER
from roadcast.sources import files
from roadcast.sources.tables import UpsertTable
from roadcast.workspace import (
    PARTITIONS_SETTING,
    cached,
    is_local,
    get_parallelism,
    settings,
)

_POLL_SECONDS = 5
_UNORDERED_MARKER = "in any order"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_AQE_CACHED_PLAN_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job: checkpoint location and trigger interval.

    With `trigger=None`, the job processes all available data and then stops. Jobs that handle late
    rows themselves set `any_order`, so rows behind the watermark do not raise an error. Their
    batches then include a `watermark` column, in microseconds.
    """

    checkpoint: str
    trigger: str | None = TRIGGER
    any_order: bool = False

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def state_tasks(self, spark: SparkSession) -> int:
        """Return the number of state partitions, which is fixed when the query first starts."""
        marker_dir = f"{self.checkpoint}/state_tasks"
        if not files.has_glob_match(spark, f"{marker_dir}/[0-9]*"):
            files.touch(spark, f"{marker_dir}/{get_parallelism(spark)}")
        return int(next(files.list_names_descending(spark, marker_dir, "[0-9]*")))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query from a writer whose sink is already configured."""
        trigger_kwargs = (
            {"availableNow": True}
            if self.trigger is None
            else {"processingTime": self.trigger}
        )
        if self.any_order:
            writer = writer.queryName(f"{self.checkpoint} {_UNORDERED_MARKER}")
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`, adding a `write_id` column.

        The ID is the batch timestamp, which Spark records in the checkpoint. It is stable across
        replays and, unlike the batch ID, keeps increasing under a new checkpoint.
        """
        spark = stream_df.sparkSession
        aqe_conf = {
            _AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY),
            _AQE_CACHED_PLAN_KEY: True,
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.any_order:
                batch_df = batch_df.selectExpr(
                    "*", f"{self._watermark(spark, batch_id)}L AS watermark"
                )
            # Spark disables AQE for stateful queries, but `handler` runs ordinary batch work
            # that needs it to split skewed partitions and avoid small files.
            with settings(batch_df.sparkSession, aqe_conf):
                handler(batch_df)

        with_write_id_df = stream_df.selectExpr(
            "*", "unix_micros(current_timestamp()) AS write_id"
        )
        with settings(spark, _get_stream_conf(spark, mode)):
            return self.start(
                with_write_id_df.writeStream.outputMode(mode).foreachBatch(
                    process_batch
                )
            )

    def upsert_into(
        self, stream_df: DataFrame, table: UpsertTable, mode: str
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch, rebalancing it to avoid small files."""
        return self.for_each_batch(
            stream_df, lambda batch_df: table.upsert(batch_df.hint("rebalance")), mode
        )

    def caught_up(
        self, start_query: Callable[["Run"], StreamingQuery]
    ) -> StreamingQuery:
        """Start a query and return it once it has processed the source's initial backlog.

        An `availableNow` run stops at the offsets available at startup, regardless of rate limits
        or newly arriving data. The live run then resumes from its checkpoint.
        """
        backlog_query = start_query(replace(self, trigger=None))
        await_queries(backlog_query)
        return backlog_query if self.trigger is None else start_query(self)

    def _watermark(self, spark: SparkSession, batch_id: int) -> int:
        """Read a batch's watermark from the offset log, since Spark only reports it afterwards."""
        lines = files.read_text(
            spark, f"{self.checkpoint}/offsets/{batch_id}"
        ).splitlines()
        return json.loads(lines[1])["batchWatermarkMs"] * 1000


def process_batch_if_nonempty(
    batch_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> None:
    """Cache a micro-batch and, if it is not empty, pass it to `handler` with its write ID.

    Every partition is computed either way, which a stateful query needs to commit its state.
    """
    with cached(batch_df):
        (write_id,) = batch_df.selectExpr("max(write_id)").first()
        if write_id is not None:
            handler(batch_df, write_id)


def await_queries(
    *queries: StreamingQuery, when_idle: Callable[[], None] = lambda: None
) -> None:
    """Block until all queries have stopped. If one fails, stop the others and raise its error.

    Also raises within seconds if the watermark drops late rows, unless the query uses `any_order`.
    `when_idle` is called periodically while all queries are waiting for data.
    """
    try:
        running = True
        while running:
            running = not all(
                [query.awaitTermination(_POLL_SECONDS) for query in queries]
            )
            if any(map(_has_dropped_rows, queries)):
                raise RuntimeError(
                    "rows came after their window had closed: the feed is out of order"
                )
            if running and all(map(_is_idle, queries)):
                when_idle()
    finally:
        for query in queries:
            query.stop()


def _has_dropped_rows(query: StreamingQuery) -> bool:
    if (query.name or "").endswith(_UNORDERED_MARKER):
        return False
    operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    return any(op.numRowsDroppedByWatermark for op in operators)


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]


def _get_stream_conf(spark: SparkSession, mode: str) -> dict[str, str | int | bool]:
    """Return the session settings a streaming query should inherit at startup."""
    # No-data micro-batches can only produce output in append mode.
    conf = {
        _NO_DATA_BATCHES_KEY: mode == "append",
        PARTITIONS_SETTING: get_parallelism(spark),
    }
    if not is_local(spark):
        # Processing a backlog opens more minute windows than the default on-heap store can hold.
        conf[_STATE_STORE_PROVIDER_KEY] = (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
        )
    return conf
