"""Ingest raw messages into per-minute totals. The jobs differ in which timestamp they use.

Every message is either aggregated or quarantined with a reason. Both happen in the same
micro-batch of one query, which keeps the two outputs consistent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from roadcast import schemas
from roadcast.defaults import LATE_AFTER_SECONDS
from roadcast.functions.clock import add_minutes, truncate_to_minute
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators.hash_layout import to_hash_rows
from roadcast.operators.messages import decode_messages, is_ahead, is_late
from roadcast.operators.minutes import minute_stats
from roadcast.sources.hash_store import HashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.tables import UpsertTable
from roadcast.streaming.runner import Run
from roadcast.streaming.windows import (
    ARRIVAL_SLACK_SECONDS,
    Sink,
    aggregate_or_quarantine,
    with_processing_time,
)
from roadcast.workspace import cached


def quarantine_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of rejected messages. `n_copies` counts duplicates that have no id."""
    schema = f"{schemas.MESSAGES}, reason STRING, n_copies BIGINT"
    key = ["message_id", "payload", "ts", "arrived_at", "reason"]
    return UpsertTable(spark, path, schema, key, dated_by="arrived_at")


def land_messages(messages: DataFrame, output_dir: str, run: Run) -> StreamingQuery:
    """Archive every raw message exactly once, to keep it beyond the broker's retention period."""
    return run.start(messages.writeStream.format("parquet").option("path", output_dir))


def ingest_arrival_minutes(
    messages: DataFrame,
    store: MinuteStore,
    quarantine: UpsertTable,
    run: Run,
    once_stored: Sink = lambda _: None,
) -> StreamingQuery:
    """Aggregate messages by arrival minute, calling `once_stored` with newly written totals."""

    def write_totals(totals: DataFrame) -> None:
        store.upsert_on_time(totals)
        once_stored(totals)

    return _ingest(
        _route_messages(messages, "arrived_at"), write_totals, quarantine.upsert, run
    )


def ingest_on_wall_clock(
    payloads: DataFrame, store: MinuteStore, quarantine: UpsertTable, run: Run
) -> StreamingQuery:
    """Aggregate payloads from a feed without timestamps by processing-time minute."""
    return ingest_arrival_minutes(
        with_processing_time(payloads), store, quarantine, run
    )


def ingest_to_hash_store(
    messages: DataFrame, store: HashStore, quarantine: UpsertTable, run: Run
) -> StreamingQuery:
    """Aggregate by arrival minute into the key-value store, whose readers key on window end."""

    def write_totals(totals: DataFrame) -> None:
        by_window_end = totals.withColumn(
            "minute_ts", expr(add_minutes("minute_ts", 1))
        )
        store.upsert(to_hash_rows(by_window_end, "write_id"))

    return _ingest(
        _route_messages(messages, "arrived_at"), write_totals, quarantine.upsert, run
    )


def ingest_event_minutes(
    messages: DataFrame,
    store: MinuteStore,
    quarantine: UpsertTable,
    off_time_table: UpsertTable,
    run: Run,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> StreamingQuery:
    """Aggregate messages per minute by event time, falling back to arrival time if it is missing.

    Late and future-dated messages go to `off_time_table`. Lateness is based on each message's event
    and arrival times rather than the watermark, so it is independent of micro-batch boundaries, and
    sender clock skew cannot close windows early.
    """
    off_time_reason = f"""CASE WHEN {is_late(late_after_seconds)} THEN 'late'
                        WHEN {is_ahead()} THEN 'ahead' END"""

    def write_rejected(rejected: DataFrame) -> None:
        off_time_table.upsert(rejected.where("reason IN ('late', 'ahead')"))
        quarantine.upsert(rejected.where("reason NOT IN ('late', 'ahead')"))

    routed = _route_messages(messages, "coalesce(ts, arrived_at)", off_time_reason)
    return _ingest(
        routed, store.upsert_on_time, write_rejected, run, late_after_seconds
    )


def ingest_archive(
    messages: DataFrame, store: MinuteStore, quarantine: UpsertTable, run: Run
) -> StreamingQuery:
    """Aggregate messages per minute by event time, however far out of order they arrive.

    Windows never close, so totals are accumulated in the store rather than in streaming state.
    A batch can be an entire archive, so raw fields are cached only for rejected messages.
    """
    rejection_expr = "if(reason IS NULL, NULL, struct(origin.*, reason)) AS refusal"

    def process_batch(batch: DataFrame) -> None:
        projected = batch.selectExpr(
            "monitor_id",
            "speed",
            f"{truncate_to_minute('ts')} AS ts",
            rejection_expr,
            "write_id",
        )
        with cached(projected):
            store.accumulate(
                minute_stats(projected.where("refusal IS NULL"), keys=["write_id"])
            )
            rejected = projected.where("refusal IS NOT NULL").select(
                "refusal.*", "write_id"
            )
            quarantine.upsert(_deduplicate_with_counts(rejected))

    return run.for_each_batch(
        _route_messages(messages, "ts", "if(ts IS NULL, 'untimed', NULL)"),
        process_batch,
    )


def _route_messages(
    messages: DataFrame, ts_expr: Sql, rejection_reason: Sql = "NULL"
) -> DataFrame:
    """Decode messages into readings timestamped by `ts_expr`.

    `reason` is the decode status for invalid messages, and `rejection_reason` otherwise.
    """
    reason_expr = f"if(status = 'ok', {rejection_reason}, status) AS reason"
    origin_expr = "struct(message_id, payload, ts, arrived_at) AS origin"
    return decode_messages(messages).selectExpr(
        "monitor_id", "speed", f"{ts_expr} AS ts", reason_expr, origin_expr
    )


def _ingest(
    routed: DataFrame,
    write_totals: Sink,
    set_aside: Sink,
    run: Run,
    late_after_seconds: int = 0,
) -> StreamingQuery:
    delay_seconds = late_after_seconds + ARRIVAL_SLACK_SECONDS
    return aggregate_or_quarantine(
        routed,
        delay_seconds,
        write_totals,
        lambda df: set_aside(_deduplicate_with_counts(df)),
        run,
    )


def _deduplicate_with_counts(rejected: DataFrame) -> DataFrame:
    return aggregate(rejected, rejected.columns, "count(*) AS n_copies")
