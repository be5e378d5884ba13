"""Snapshots for outputs that are replaced in full: reports, compacted tables, the pooled model."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadcast.sources import files
from roadcast.sources.tables import new_write_id, empty_dataframe

_COMMIT_MARKER = "_COMPLETE"


class SnapshotStore:
    """A directory of versioned snapshots. Readers see the latest committed version.

    Each attempt writes to its own directory and adds the commit marker last. Older snapshots are
    not read again, so their cleanup can be left to storage lifecycle policies.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a new snapshot path, and commit it if the block exits without an error."""
        snapshot_dir = f"{self.path}/{new_write_id():020d}-{uuid.uuid4().hex[:8]}"
        yield snapshot_dir
        files.touch(self.spark, f"{snapshot_dir}/{_COMMIT_MARKER}")

    def latest(self) -> str | None:
        """Return the path of the latest committed snapshot, or None if there is none."""
        for name in files.list_names_descending(self.spark, self.path, "[0-9]*"):
            if files.exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                return f"{self.path}/{name}"
        return None


class SnapshotTable(SnapshotStore):
    """A snapshot store in which each version is one Parquet table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def write(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a new snapshot."""
        with self.replace() as snapshot_dir:
            df.write.parquet(snapshot_dir)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        snapshot_dir = self.latest()
        if snapshot_dir is None:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(snapshot_dir)
