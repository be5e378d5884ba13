"""Minute store maintenance: compaction, backfills, late-data corrections and migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadcast import schemas
from roadcast.functions.clock import (
    QUARTER_HOUR,
    to_utc_date,
    truncate_to_minute,
    period_number,
)
from roadcast.functions.speed import mean_speed, speed_class, speed_verdict
from roadcast.functions.sql import aggregate
from roadcast.operators.hash_layout import from_hash_rows, unreadable_hash_rows
from roadcast.operators.messages import is_late, valid_readings
from roadcast.operators.minutes import (
    MINUTE_KEY,
    READING_AGGREGATES,
    drop_empty_windows,
    minute_stats,
)
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.snapshots import SnapshotStore
from roadcast.sources.tables import Table, new_write_id
from roadcast.workspace import (
    materialize,
    settings,
    get_partition_settings,
    run_concurrently,
)

COMPACT_SCHEMA = f"{schemas.MINUTE_WRITES}, n_writes BIGINT, stat_date DATE"

_STATS_COLUMNS = (*MINUTE_KEY, "speed_sum", "vehicle_count")


def unreadable_rows_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for key-value rows, with a rejection `reason` for each."""
    key_columns = ["hash_key", "hash_field", "hash_value"]
    return Table(spark, path, f"{schemas.HASH_ROWS}, reason STRING", key_columns)


def late_ledger(spark: SparkSession, path: str) -> Table:
    """Return the ledger of late messages, each with the `write_id` of the run that recorded it."""
    schema = "message_id BIGINT, monitor_id STRING, minute_ts TIMESTAMP, speed INT, write_id BIGINT"
    return Table(spark, path, schema, ["message_id"], dated_by="minute_ts")


def compact(store: MinuteStore, snapshot_store: SnapshotStore) -> str:
    """Write a snapshot with one row per minute and its `n_writes`, and return the snapshot path.

    The snapshot can be opened as a `MinuteStore`. The log is not modified, so an interrupted run
    loses no data. Rows are clustered by time and then by monitor, so readers can skip most row
    groups. Each task sorts a range of bounded size, however many monitors report in a quarter hour.
    """
    latest_df = store.marked.latest(store.marked.log(), "count(*) AS n_writes")
    minutes_df = drop_empty_windows(latest_df).selectExpr(
        "*",
        f"{to_utc_date('minute_ts')} AS stat_date",
        f"{period_number('minute_ts', QUARTER_HOUR)} AS quarter",
    )
    clustered_df = minutes_df.repartitionByRange(
        store.n_tasks(), "quarter", "monitor_id"
    )
    sorted_df = clustered_df.sortWithinPartitions(
        "stat_date", "quarter", *MINUTE_KEY
    ).drop("quarter")
    with snapshot_store.replace() as snapshot_path:
        sorted_df.write.partitionBy("stat_date").parquet(snapshot_path)
    return snapshot_path


def backfill(store: MinuteStore, readings: DataFrame) -> DataFrame:
    """Recompute minute statistics from archived readings and upsert them into the store.

    Returns the whole store with each minute's `outcome`: `replaced`, `inserted` or `kept`.
    """
    write_id = new_write_id()
    with settings(readings.sparkSession, get_partition_settings(readings)):
        store.upsert(minute_stats(readings).withColumn("write_id", lit(write_id)))
    old_count_expr = f"max_by(vehicle_count, write_id) FILTER (WHERE write_id < {write_id}) AS old_count"
    return store.latest(store.log(), old_count_expr).selectExpr(
        *_STATS_COLUMNS,
        f"""CASE WHEN write_id != {write_id} THEN 'kept'
                 WHEN old_count > 0 THEN 'replaced'
                 ELSE 'inserted' END AS outcome""",
    )


def import_hash_rows(
    hash_rows: DataFrame, store: MinuteStore, quarantine: Table
) -> None:
    """Upsert a key-value store dump into the minute store and quarantine unreadable rows."""
    run_concurrently(
        store.spark,
        lambda: store.upsert(from_hash_rows(hash_rows)),
        lambda: quarantine.insert_missing(unreadable_hash_rows(hash_rows)),
    )


def migrate_hash_rows(
    hash_rows: DataFrame, store: MinuteStore, quarantine: Table
) -> DataFrame:
    """Insert the minutes of a key-value store dump that are missing from the minute store.

    Returns the whole store with each minute's `origin` (`store`, `hash` or `both`) and, for `both`,
    whether the two sources disagree on the speed class.
    """
    write_id = new_write_id()
    dump_df = from_hash_rows(hash_rows)
    run_concurrently(
        store.spark,
        lambda: store.insert_missing(dump_df.withColumn("write_id", lit(write_id))),
        lambda: quarantine.insert_missing(unreadable_hash_rows(hash_rows)),
    )
    speed_class_expr = speed_class(mean_speed())
    dump_classes_df = dump_df.selectExpr(
        *MINUTE_KEY, f"{speed_class_expr} AS dumped_class"
    )
    return (
        store.read()
        .join(dump_classes_df, list(MINUTE_KEY), "left")
        .selectExpr(
            *_STATS_COLUMNS,
            f"""CASE WHEN write_id = {write_id} THEN 'hash'
                     WHEN dumped_class IS NULL THEN 'store'
                     ELSE 'both' END AS origin""",
            f"if(write_id = {write_id}, NULL, {speed_class_expr} != dumped_class) AS class_differs",
        )
    )


def apply_late_messages(
    messages: DataFrame, store: MinuteStore, ledger: Table
) -> DataFrame:
    """Merge messages that arrived too late for ingestion into their event-time minutes.

    Each message is first recorded in the ledger exactly once. Each stored minute tracks how much of
    the ledger it includes, so a rerun applies only the outstanding entries. This holds after a
    failure at any point, and after ingestion overwrites a corrected minute that was still open.

    Returns each corrected minute with `n_late`, its totals, and its verdicts before and after.
    """
    readings_df = materialize(valid_readings(messages.where(is_late())).distinct())
    late_df = readings_df.selectExpr(
        "coalesce(message_id, raise_error('a late message needs an id')) AS message_id",
        "monitor_id",
        f"{truncate_to_minute('ts')} AS minute_ts",
        "speed",
        f"{new_write_id()}L AS write_id",
    )
    ledger.insert_missing(late_df)
    ledger_df = ledger.read(ledger.around(late_df))
    store.add_late(
        aggregate(ledger_df, [*MINUTE_KEY, "write_id AS late_id"], *READING_AGGREGATES)
    )

    late_totals_df = aggregate(
        ledger_df, MINUTE_KEY, "count(*) AS n_late", "sum(speed) AS late_sum"
    )
    old_speed = mean_speed(
        "speed_sum - late_sum", "greatest(vehicle_count - n_late, 0)"
    )
    return late_totals_df.join(
        store.read(store.around(late_df)), list(MINUTE_KEY)
    ).selectExpr(
        *MINUTE_KEY,
        "n_late",
        "speed_sum",
        "vehicle_count",
        f"{speed_verdict(old_speed)} AS old_verdict",
        f"{speed_verdict(mean_speed())} AS new_verdict",
    )
