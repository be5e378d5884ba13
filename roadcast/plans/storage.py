"""Import, export and maintenance jobs for the minute store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadcast.jobs import migration
from roadcast.jobs import minute_store as jobs
from roadcast.jobs.messages import bad_messages_table, decode_archive, readings_table
from roadcast.operators.hash_layout import KeyTimeConvention, to_hash_rows
from roadcast.operators.minutes import average_speed
from roadcast.operators.samples import history_range
from roadcast.plans import AS_OF
from roadcast.sources.archive import Archive
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.snapshots import SnapshotStore
from roadcast.workspace import new_shared_path

# Key convention of a consumer that labelled each minute window by its end time in local time.
LOCAL_WRITER = KeyTimeConvention("Asia/Shanghai", "end")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into readings, quarantine invalid ones, and return each message's status."""
    output_dir = new_shared_path(spark, "decoded")
    readings = readings_table(spark, f"{output_dir}/readings")
    quarantine = bad_messages_table(spark, f"{output_dir}/quarantine")
    decode_archive(
        Archive(spark, data_dir).read("monitor_messages"), readings, quarantine
    )
    valid = readings.read().selectExpr(
        "message_id", "'ok' AS status", "monitor_id", "speed"
    )
    invalid = quarantine.read().selectExpr("message_id", "reason AS status")
    return valid.unionByName(invalid, allowMissingColumns=True)


def scan_minute_store(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Scan the minute store for neighbour list monitors over the hour ending at `as_of`."""
    archive = Archive(spark, data_dir)
    return archive.minute_store().scan(
        archive.read("neighbours"), *history_range(as_of)
    )


def compact_minute_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log into a table with one row per monitor and minute, and read it back."""
    snapshots = SnapshotStore(spark, new_shared_path(spark, "compact"))
    snapshot_dir = jobs.compact(Archive(spark, data_dir).minute_store(), snapshots)
    compacted = spark.read.schema(jobs.COMPACT_SCHEMA).parquet(snapshot_dir)
    return compacted.selectExpr(
        "monitor_id",
        "minute_ts",
        "stat_date",
        "write_id",
        "speed_sum",
        "vehicle_count",
        "n_writes",
    )


def backfill_minute_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store with stats recomputed from the archived readings."""
    archive = Archive(spark, data_dir)
    return jobs.backfill(_copy_of_store(archive), archive.read("speed_readings"))


def apply_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late messages into a copy of the store and return the old and new verdicts."""
    archive = Archive(spark, data_dir)
    ledger = jobs.late_ledger(spark, new_shared_path(spark, "late-ledger"))
    return jobs.apply_late_messages(
        archive.read("monitor_messages"), _copy_of_store(archive), ledger
    )


def export_hash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the minute store to a key-value store and return the exported rows."""
    store = TableHashStore(spark, new_shared_path(spark, "export"))
    store.upsert(to_hash_rows(Archive(spark, data_dir).minute_stats()))
    return store.read()


def import_hash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the key-value dump into an empty minute store and return the imported rows."""
    output_dir = new_shared_path(spark, "import")
    store = MinuteStore(spark, f"{output_dir}/minutes")
    quarantine = jobs.unreadable_rows_table(spark, f"{output_dir}/quarantine")
    jobs.import_hash_rows(Archive(spark, data_dir).read("hash_rows"), store, quarantine)
    return average_speed(store.read().drop("write_id"))


def migrate_hash_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing rows from the key-value dump into a copy of the store and flag conflicts."""
    archive = Archive(spark, data_dir)
    quarantine = jobs.unreadable_rows_table(spark, new_shared_path(spark, "quarantine"))
    return jobs.migrate_hash_rows(
        archive.read("hash_rows"), _copy_of_store(archive), quarantine
    )


def rezone_hash_store(
    spark: SparkSession, data_dir: str, writer: KeyTimeConvention = LOCAL_WRITER
) -> DataFrame:
    """Rekey the dump from the `writer` time convention to UTC and return the new store's rows."""
    output_dir = new_shared_path(spark, "rezone")
    store = TableHashStore(spark, f"{output_dir}/store")
    quarantine = jobs.unreadable_rows_table(spark, f"{output_dir}/quarantine")
    dump = Archive(spark, data_dir).read("hash_rows")
    key_mapping = migration.rezone_hash_store(dump, store, quarantine, old=writer).drop(
        "hash_value"
    )
    return store.read().join(key_mapping, ["hash_key", "hash_field"])


def _copy_of_store(archive: Archive) -> MinuteStore:
    """Create a writable, date-partitioned store seeded with the archive's minute stats."""
    store = MinuteStore(archive.spark, new_shared_path(archive.spark, "minutes"))
    store.upsert(archive.minute_stats())
    return store
