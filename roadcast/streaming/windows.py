"""Stateful per-monitor window aggregations over a stream of messages."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions.sql import Sql, aggregate
from roadcast.operators.messages import decode_messages
from roadcast.operators.minutes import READING_AGGREGATES
from roadcast.streaming.runner import Run
from roadcast.workspace import cached

Sink = Callable[[DataFrame], None]

# Watermark delay for feeds that are only approximately ordered by arrival time.
ARRIVAL_SLACK_SECONDS = 10


def with_processing_time(messages: DataFrame) -> DataFrame:
    """Use processing time as each payload's only timestamp. It is stable across batch replays."""
    return messages.selectExpr(
        "bigint(NULL) AS message_id",
        "payload",
        "timestamp_micros(NULL) AS ts",
        "current_timestamp() AS arrived_at",
    )


def stream_minute_stats(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Compute running totals per monitor and minute of `ts`, with a `delay_seconds` watermark."""
    watermarked_df = readings.withWatermark("ts", f"{delay_seconds} seconds")
    totals_df = aggregate(
        watermarked_df, ["monitor_id", "window(ts, '1 minute')"], *READING_AGGREGATES
    )
    return totals_df.selectExpr("* EXCEPT (window)", "window.start AS minute_ts")


def aggregate_or_quarantine(
    readings: DataFrame,
    delay_seconds: int,
    write_totals: Sink,
    set_aside: Sink,
    run: Run,
) -> StreamingQuery:
    """Aggregate valid readings (null `reason`) with `stream_minute_stats` and quarantine the rest.

    Each batch's updated totals go to `write_totals`. Invalid and late readings go to `set_aside`
    as their `origin` fields plus `reason`. The reason is `out_of_order` if the minute window had
    already closed, detected by the absence of an updated total. Raw readings bypass the window
    aggregation, so its state holds only totals.
    """
    totals_df = stream_minute_stats(readings.where("reason IS NULL"), delay_seconds)
    passthrough_df = readings.selectExpr(
        "unix_micros(ts) AS micros", "reason", "origin"
    )

    def route_batch(df: DataFrame) -> None:
        # Valid readings at or after the watermark are already aggregated, so skip caching them.
        batch_df = df.where(
            "origin IS NULL OR reason IS NOT NULL OR micros < watermark"
        )
        with cached(batch_df):
            first_open_micros, min_event_micros, n_invalid = batch_df.selectExpr(
                f"coalesce(unix_micros(min(minute_ts)), {2**63 - 1}L)",
                "min(micros)",
                "count(reason)",
            ).first()
            updated_totals_df = batch_df.where("origin IS NULL").select(
                *totals_df.columns, "write_id"
            )
            write_totals(updated_totals_df.hint("rebalance"))
            if n_invalid or (
                min_event_micros is not None and min_event_micros < first_open_micros
            ):
                rejected_df = batch_df.where(
                    f"reason IS NOT NULL OR micros < {first_open_micros}L"
                )
                reason_expr = "coalesce(reason, 'out_of_order') AS reason"
                set_aside(rejected_df.selectExpr("origin.*", reason_expr, "write_id"))

    combined_df = totals_df.unionByName(passthrough_df, allowMissingColumns=True)
    return replace(run, any_order=True).for_each_batch(
        combined_df, route_batch, "update"
    )


def preaggregate_partitions(
    df: DataFrame, keys: Sequence[str], **agg_functions: str
) -> DataFrame:
    """Partially aggregate by `keys` before the shuffle, using `sum`, `min` or `max` per column.

    Spark does this automatically for built-in aggregations, but not for custom stateful operators.
    Without it, all messages from a high-volume monitor (a hot key) would go to one task.
    """
    selected_df = df.select(*keys, *agg_functions)
    column_names = selected_df.columns
    measures = list(agg_functions.items())

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(keys), use_threads=False
            )
            yield from groups.aggregate(measures).rename_columns(
                column_names
            ).to_batches()

    return selected_df.mapInArrow(aggregate_batches, selected_df.schema.toNullable())


def aggregate_monitor_windows(
    messages: DataFrame, window_minutes: int, *measures: Sql
) -> DataFrame:
    """Aggregate decoded messages per monitor and arrival-time `window`, sliding by one minute.

    Invalid messages are grouped under a null `monitor_id`. They are not filtered out beforehand,
    because their arrival times also advance the watermark.
    """
    watermarked_df = messages.withWatermark(
        "arrived_at", f"{ARRIVAL_SLACK_SECONDS} seconds"
    )
    window_expr = f"window(arrived_at, '{window_minutes} minutes', '1 minute')"
    windowed_df = decode_messages(watermarked_df).selectExpr("*", window_expr)
    return aggregate(windowed_df, ["monitor_id", "window"], *measures)


def compute_window_speeds(messages: DataFrame, window_minutes: int) -> DataFrame:
    """Compute `vehicle_count` and `avg_speed` per monitor and `window_start`."""
    windows_df = aggregate_monitor_windows(
        messages,
        window_minutes,
        "count(speed) AS vehicle_count",
        "avg(speed) AS avg_speed",
    )
    return windows_df.where("vehicle_count > 0").selectExpr(
        "* EXCEPT (window)", "window.start AS window_start"
    )
