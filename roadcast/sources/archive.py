"""A directory of archived tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.sources.feed import read_parquet_stream
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelRegistry, ModelTable
from roadcast.sources.tables import read_in_splits

TABLES = {
    "speed_readings": schemas.READINGS,
    "monitor_messages": schemas.MESSAGES,
    "minute_writes": schemas.MINUTE_WRITES,
    "hash_rows": schemas.HASH_ROWS,
    "neighbours": schemas.NEIGHBOURS,
    "model_runs": schemas.MODEL_RUNS,
    "saved_models": schemas.SAVED_MODELS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
    "forecast_times": schemas.FORECAST_TIMES,
}


@dataclass(frozen=True)
class Archive:
    """Read-only access to the `TABLES` in one directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream. It arrives in one micro-batch, so row order does not matter."""
        return read_parquet_stream(self.spark, self.path(table), TABLES[table])

    def minute_store(self) -> MinuteStore:
        """Return the minute store backed by the `minute_writes` log."""
        return MinuteStore(self.spark, self.path("minute_writes"))

    def minute_stats(self) -> DataFrame:
        """Return the latest stats for each monitor and minute in the minute store."""
        write_log = read_in_splits(
            self.spark, schemas.MINUTE_WRITES, self.path("minute_writes")
        )
        return self.minute_store().latest(write_log).drop("write_id")

    def registry(self) -> ModelRegistry:
        """Return the model registry backed by the `model_runs` log."""
        return ModelRegistry(self.spark, self.path("model_runs"))

    def models(self) -> ModelTable:
        """Return the model store backed by `saved_models`."""
        return ModelTable(self.spark, self.path("saved_models"))
