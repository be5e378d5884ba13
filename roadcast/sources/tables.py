"""Append-only keyed Parquet tables that support idempotent retries after an interruption.

A table supports any number of concurrent readers, but only one writer at a time.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadcast import workspace
from roadcast.functions.clock import to_utc_date, to_utc, timestamp_literal
from roadcast.functions.sql import Sql, aggregate
from roadcast.sources import files

# About 500,000 per-minute rows. A row takes 5 bytes in Parquet, but over 100 during aggregation.
STORED_BYTES_PER_TASK = 3 * 2**20

_DATE_PARTITION_PREFIX = "stat_date="


def new_write_id() -> int:
    """Return the current time in microseconds, so that later writes take precedence."""
    return time.time_ns() // 1000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def read_in_splits(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet with `schema`, in splits that fit in task memory or are single row groups.

    Before a shuffle to over 200 partitions, each task sorts its entire input, and a default split
    has tens of millions of per-minute rows. Split size depends on the session that created the
    scan, so large inputs are read with a cloned session. The union rebinds the result to `spark`.
    """
    n_bytes = sum(
        files.size(spark, path) for path in paths if files.exists(spark, path)
    )
    n_splits = workspace.num_tasks_for_bytes(spark, n_bytes)
    if n_splits is None:
        return spark.read.schema(schema).parquet(*paths).drop("stat_date")
    reader = workspace.clone_session(spark, {workspace.SPLITS_SETTING: n_splits}).read
    stored = reader.schema(schema).parquet(*paths).drop("stat_date")
    return empty_dataframe(spark, schema).unionByName(stored, allowMissingColumns=True)


@dataclass(frozen=True)
class ScanFilter:
    """The date partitions to scan (all if `dates` is None) and a row predicate."""

    dates: Sequence[str] | None = None
    where: Sql = "true"


class Table:
    """A Parquet table in which each key is written once.

    If `dated_by` is set to a timestamp determined by the key, the table is partitioned by its UTC
    date as `stat_date`, enabling partition pruning for time range reads. An unpartitioned table
    written by another tool stays unpartitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: Sql | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.dated_by = dated_by
        self.columns = StructType.fromDDL(schema).names

    def read(self, part: ScanFilter = ScanFilter()) -> DataFrame:
        """Return one row per key, optionally filtered. A nonexistent table reads as empty."""
        return self.log(part)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the rows between `start` and `end`, inclusive."""
        start_date, end_date = (to_utc(ts).date().isoformat() for ts in (start, end))
        stored_dates = self._dates()
        dates = stored_dates and [
            date for date in stored_dates if start_date <= date <= end_date
        ]
        return self.read(
            ScanFilter(
                dates, self._between(timestamp_literal(start), timestamp_literal(end))
            )
        )

    def around(self, df: DataFrame) -> ScanFilter:
        """Build a scan filter limited to the time range and date partitions of `df`.

        Only dates with an existing partition are collected, however many dates `df` contains.
        """
        stored_dates = self._dates()
        if stored_dates == [] or (
            stored_dates is None and self.dated_by not in self.columns
        ):
            return ScanFilter(stored_dates)
        date_expr = f"string({to_utc_date(self.dated_by)})" if stored_dates else "''"
        times = df.selectExpr(
            f"{date_expr} AS date", f"unix_micros({self.dated_by}) AS micros"
        )
        matched = (
            times.where(f"date IN ({', '.join(map(repr, stored_dates))})")
            if stored_dates
            else times
        )
        bounds = matched.selectExpr("collect_set(date)", "min(micros)", "max(micros)")
        dates, start, end = bounds.first()
        if start is None:
            return ScanFilter([])
        in_range = self._between(
            f"timestamp_micros({start})", f"timestamp_micros({end})"
        )
        return ScanFilter(stored_dates and dates, in_range)

    def log(self, part: ScanFilter = ScanFilter()) -> DataFrame:
        """Return the rows as written, without deduplication."""
        paths = self._folders(part)
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return read_in_splits(self.spark, self.schema, *paths).where(part.where)

    def n_tasks(self, part: ScanFilter = ScanFilter()) -> int:
        """Estimate the task count for a scan: one if it is small, else at least one per core."""
        n_bytes = sum(files.size(self.spark, path) for path in self._folders(part))
        min_tasks = math.ceil(n_bytes / STORED_BYTES_PER_TASK)
        return (
            max(min_tasks, self.spark.sparkContext.defaultParallelism)
            if min_tasks > 1
            else 1
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Keys with nulls never match."""
        return df.join(self.read(self.around(df)), self.key, "left_anti")

    def insert_missing(self, df: DataFrame) -> None:
        """Idempotently insert rows with new keys. `df` must have one row per key."""
        self.append(self.missing(df))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys.

        Spark ignores files next to partition directories, so an unpartitioned table stays that way.
        Row groups are kept small because readers cannot split one across tasks.
        """
        if files.is_file(self.spark, self.path):
            raise NotADirectoryError(
                f"{self.path} is a single file; put it into a folder to add to it"
            )
        if self._is_flat():
            writer = df.selectExpr(*self.columns).write
        else:
            with_date = df.selectExpr(
                *self.columns, f"{to_utc_date(self.dated_by)} AS stat_date"
            )
            writer = with_date.write.partitionBy("stat_date")
        writer = writer.option("parquet.block.size", workspace.INPUT_BYTES_PER_TASK)
        files.configure_isolated_append(writer).parquet(self.path)

    def _folders(self, part: ScanFilter) -> list[str]:
        if part.dates == [] or not files.exists(self.spark, self.path):
            return []
        return [
            f"{self.path}/{_DATE_PARTITION_PREFIX}{date}" for date in part.dates or []
        ] or [self.path]

    def _is_flat(self) -> bool:
        if self.dated_by is None or files.is_file(self.spark, self.path):
            return True
        has_content = files.has_glob_match(self.spark, f"{self.path}/[^_.]*")
        return has_content and not files.has_glob_match(
            self.spark, f"{self.path}/{_DATE_PARTITION_PREFIX}*"
        )

    def _dates(self) -> list[str] | None:
        """Return the partition dates, or None if the table is unpartitioned."""
        if self._is_flat():
            return None
        partition_dirs = files.list_names_descending(
            self.spark, self.path, f"{_DATE_PARTITION_PREFIX}*"
        )
        return [name.removeprefix(_DATE_PARTITION_PREFIX) for name in partition_dirs]

    def _between(self, start: Sql, end: Sql) -> Sql:
        """Build a range predicate only if `dated_by` is a stored column, as pushdown requires."""
        if self.dated_by not in self.columns:
            return "true"
        return f"{self.dated_by} BETWEEN {start} AND {end}"


class UpsertTable(Table):
    """A merge-on-read table: readers see the row with the highest `write_id` for each key.

    An upsert reads no existing data, so its cost is independent of table size. Replaying a batch
    is idempotent because it writes the same values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: Sql | None = None,
    ):
        super().__init__(spark, path, f"{schema}, write_id BIGINT", key, dated_by)
        self.values = [name for name in self.columns if name not in (*key, "write_id")]

    def read(self, part: ScanFilter = ScanFilter()) -> DataFrame:
        return self.latest(self.log(part), part=part)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows, assigning a new `write_id` if the column is absent."""
        if "write_id" not in df.columns:
            df = df.withColumn("write_id", lit(new_write_id()))
        self.append(df)

    def insert_missing(self, df: DataFrame) -> None:
        self.upsert(self.missing(df))

    def accumulate(self, deltas: DataFrame) -> None:
        """Add `deltas` to the stored values, exactly once.

        Each delta must have a `write_id` that is stable across retries. A stored row with an equal
        or higher id already includes or supersedes the delta.
        """
        stored = self.read(self.around(deltas)).selectExpr(
            *self.key, f"struct(write_id, {', '.join(self.values)}) AS stored"
        )
        pending = deltas.join(stored, self.key, "left").where(
            "stored IS NULL OR write_id > stored.write_id"
        )
        sums = (
            f"sum({name}) + coalesce(max(stored.{name}), 0) AS {name}"
            for name in self.values
        )
        self.upsert(aggregate(pending, self.key, *sums, "max(write_id) AS write_id"))

    def latest(
        self, log: DataFrame, *agg_exprs: Sql, part: ScanFilter = ScanFilter()
    ) -> DataFrame:
        """Return the latest row per key in `log`, with `agg_exprs` computed over all its versions.

        Most keys are written once, so map-side aggregation would hold an entire input split in
        memory without reducing the shuffle. Rows are repartitioned first, based on the size of the
        data selected by `part`.
        """
        if (n_tasks := self.n_tasks(part)) > 1:
            log = log.repartition(n_tasks, *self.key)
        latest_exprs = (f"max_by({name}, write_id) AS {name}" for name in self.values)
        return aggregate(
            log, self.key, *latest_exprs, "max(write_id) AS write_id", *agg_exprs
        )
