"""The key-value store, backed by Redis or a Parquet table. Rows follow `hash_layout`."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from roadcast import schemas
from roadcast.functions.clock import EPOCH
from roadcast.functions.sql import aggregate
from roadcast.operators.hash_layout import (
    KEY_DAY,
    POINTER_KEY,
    from_pointer_rows,
    minute_fields,
)
from roadcast.operators.joins import join_lookup, cross_join_schedule
from roadcast.sources.tables import UpsertTable
from roadcast.workspace import repartition_distinct

Batches = Iterator[pd.DataFrame]

# Default Redis database for the hashes, used unless the URL specifies one.
REDIS_DATABASE = 1
COMMANDS_PER_CALL = 500

_COLUMNS = ["hash_key", "hash_field", "hash_value"]


class HashStore(Protocol):
    """Key-value store interface used by jobs."""

    def upsert(self, df: DataFrame) -> None:
        """Set the hash field for each row, overwriting any existing value."""

    def history(self, monitors: DataFrame, minutes: DataFrame) -> DataFrame:
        """Return hash rows for at least the given `monitor_id`s at each given `minute_ts`."""

    def pointers(self, targets: DataFrame) -> DataFrame:
        """Return `(target_id, model_path)` for at least the given targets that have a model."""


class TableHashStore:
    """A key-value store in date-partitioned Parquet, with an optional read-only fallback dump."""

    def __init__(self, spark: SparkSession, path: str, dump: DataFrame | None = None):
        self._table = UpsertTable(
            spark, path, schemas.HASH_ROWS, _COLUMNS[:2], dated_by=KEY_DAY
        )
        self._dump = dump

    def upsert(self, df: DataFrame) -> None:
        self._table.upsert(df)

    def read(self) -> DataFrame:
        """Read all current rows in the store."""
        return self._resolved(self._table.read(), self._dump)

    def history(self, monitors: DataFrame, minutes: DataFrame) -> DataFrame:
        requested = minute_fields(minutes)

        def filter_requested(df: DataFrame) -> DataFrame:
            prefixed = df.selectExpr("*", "left(hash_key, 9) AS prefix")
            return join_lookup(
                prefixed, requested, requested.columns, "left_semi"
            ).select(*df.columns)

        scan_filter = self._table.around(requested.selectExpr("prefix AS hash_key"))
        latest = self._table.latest(
            filter_requested(self._table.log(scan_filter)), part=scan_filter
        )
        if self._dump is None:
            return self._resolved(latest, None)
        # The dump has no partitions to prune, but a key range filter can be pushed down.
        min_key, max_key = requested.selectExpr(
            "min(prefix)", "left(max(prefix), 8) || '~'"
        ).first()
        dump = self._dump.where(col("hash_key").between(min_key, max_key))
        return self._resolved(latest, filter_requested(dump))

    def pointers(self, targets: DataFrame) -> DataFrame:
        undated_rows = self._table.read_between(EPOCH, EPOCH)
        return from_pointer_rows(self._resolved(undated_rows, self._dump))

    def _resolved(self, latest: DataFrame, dump: DataFrame | None) -> DataFrame:
        table_rows = latest.drop("write_id")
        if dump is None:
            return table_rows
        return table_rows.unionByName(
            dump.join(table_rows, self._table.key, "left_anti")
        )


@dataclass(frozen=True)
class RedisHashStore:
    """A Redis-backed store, read and written by the executors with one connection per task.

    `connect` is serialized to the executors and must return a client that decodes responses to str.
    """

    connect: Callable[[], Any]

    @classmethod
    def at(cls, url: str) -> "RedisHashStore":
        """Create a store from a `redis://` URL. Requires the `redis` package on the executors."""
        return cls(partial(_connect, url))

    def upsert(self, df: DataFrame) -> None:
        df.select(*_COLUMNS).foreachPartition(self._set_fields)

    def history(self, monitors: DataFrame, minutes: DataFrame) -> DataFrame:
        fields_by_day = aggregate(
            minute_fields(minutes), ["prefix"], "collect_list(hash_field) AS fields"
        )
        monitor_days = cross_join_schedule(
            monitors.select("monitor_id").dropna().distinct(),
            "monitor_id",
            fields_by_day,
        )
        requested = monitor_days.selectExpr(
            "prefix || monitor_id AS hash_key", "fields"
        )
        return requested.mapInPandas(self._get_minutes, schemas.HASH_ROWS)

    def pointers(self, targets: DataFrame) -> DataFrame:
        schema = "target_id STRING, model_path STRING"
        return repartition_distinct(targets, "target_id").mapInPandas(
            self._get_pointers, schema
        )

    def _set_fields(self, rows: Iterator[Row]) -> None:
        with self.connect() as client:
            for _ in _execute_in_batches(client, "hset", rows):
                pass

    def _get_minutes(self, batches: Batches) -> Batches:
        lookups = (
            (key, list(fields)) for batch in batches for key, fields in batch.to_numpy()
        )
        with self.connect() as client:
            for replies in _execute_in_batches(client, "hmget", lookups):
                rows = [
                    (key, field, value)
                    for (key, fields), values in replies
                    for field, value in zip(fields, values)
                    if value is not None
                ]
                yield pd.DataFrame(rows, columns=_COLUMNS)

    def _get_pointers(self, batches: Batches) -> Batches:
        with self.connect() as client:
            lookups = (
                (POINTER_KEY, target)
                for batch in batches
                for target in batch["target_id"]
            )
            for replies in _execute_in_batches(client, "hget", lookups):
                rows = [
                    (target, path) for (_, target), path in replies if path is not None
                ]
                yield pd.DataFrame(rows, columns=["target_id", "model_path"])


def _execute_in_batches(
    client: Any, command: str, calls: Iterator[tuple]
) -> Iterator[list[tuple]]:
    """Execute commands in pipelined batches, and yield each batch's (arguments, reply) pairs."""
    while batch := list(islice(calls, COMMANDS_PER_CALL)):
        pipeline = client.pipeline(transaction=False)
        for args in batch:
            getattr(pipeline, command)(*args)
        yield list(zip(batch, pipeline.execute()))


def _connect(url: str) -> Any:
    try:
        import redis
    except ImportError as error:
        raise RuntimeError(
            "a Redis store needs the `redis` package on every executor"
        ) from error
    return redis.Redis.from_url(url, db=REDIS_DATABASE, decode_responses=True)
