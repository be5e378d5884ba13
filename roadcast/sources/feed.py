"""The message feed, backed by a Kafka topic or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Literal, Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadcast import schemas
from roadcast.defaults import TOPIC
from roadcast.functions.clock import from_seconds
from roadcast.sources import files

ArrivalTimeSource = Literal["consumer", "broker"]

_ARRIVAL_TIME_EXPRS = {"consumer": "current_timestamp()", "broker": "timestamp"}


class Feed(Protocol):
    """Interface for publishing and consuming messages."""

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a stream with the `MESSAGES` schema."""

    def last_arrival(self, spark: SparkSession) -> datetime:
        """Return an upper bound on the arrival times of all messages currently in the feed."""

    def writer(self, messages: DataFrame) -> DataFrameWriter | DataStreamWriter:
        """Return a batch or streaming writer that appends `(payload, ts)` rows to the feed."""


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by Parquet files.

    A missing `message_id` is derived from the file path and row index, and a missing `arrived_at`
    defaults to processing time. Files are consumed oldest first; if `options` limits the batch
    size, file order must match message arrival order.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_messages(self, spark: SparkSession) -> DataFrame:
        fallback_id = "xxhash64(_metadata.file_path, _metadata.row_index)"
        return read_parquet_stream(
            spark, self.path, schemas.MESSAGES, self.options
        ).selectExpr(
            f"coalesce(message_id, {fallback_id}) AS message_id",
            "payload",
            "ts",
            "coalesce(arrived_at, current_timestamp()) AS arrived_at",
        )

    def last_arrival(self, spark: SparkSession) -> datetime:
        messages = (
            spark.read.schema(schemas.MESSAGES)
            .options(**self.options)
            .parquet(self.path)
        )
        max_arrival = "unix_seconds(max(coalesce(arrived_at, current_timestamp())))"
        return from_seconds(
            messages.selectExpr(f"coalesce({max_arrival}, 0) + 1").first()[0]
        )

    def writer(self, messages: DataFrame) -> DataFrameWriter | DataStreamWriter:
        return _get_append_writer(messages).format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaFeed:
    """A feed of unkeyed messages in a Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    `options` (credentials, offsets, rate limits) are passed to Spark's Kafka source and sink. A
    query with a new checkpoint starts from the earliest offsets unless `options` overrides this.

    Arrival time defaults to processing time, so the backlog from an outage falls into one minute.
    `arrival="broker"` uses the record timestamp instead, ideally the topic's `LogAppendTime`.
    """

    servers: str
    topic: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    arrival: ArrivalTimeSource = "consumer"

    def read_messages(self, spark: SparkSession) -> DataFrame:
        defaults = {"includeHeaders": True, "startingOffsets": "earliest"}
        options = {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}
        reader = spark.readStream.format("kafka").options(
            subscribe=self.topic, **options
        )
        return from_kafka_records(reader.load(), self.arrival)

    def last_arrival(self, spark: SparkSession) -> datetime:
        return datetime.now(timezone.utc)

    def writer(self, messages: DataFrame) -> DataFrameWriter | DataStreamWriter:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        records = to_kafka_records(messages)
        return (
            _get_append_writer(records)
            .format("kafka")
            .options(topic=self.topic, **options)
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with event time in the `ts` header in microseconds."""
    header = (
        "struct('ts' AS key, binary(coalesce(string(unix_micros(ts)), '')) AS value)"
    )
    return messages.selectExpr(
        "binary(payload) AS value", f"array({header}) AS headers"
    )


def from_kafka_records(
    records: DataFrame, arrival: ArrivalTimeSource = "consumer"
) -> DataFrame:
    """Convert Kafka records to messages. Without a `ts` header, event time is the record time."""
    header = "string(get(filter(headers, header -> header.key = 'ts'), 0).value)"
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "string(value) AS payload",
        f"if({header} IS NULL, timestamp, timestamp_micros(try_cast({header} AS BIGINT))) AS ts",
        f"{_ARRIVAL_TIME_EXPRS[arrival]} AS arrived_at",
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so turn the file name into a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)


def _get_append_writer(df: DataFrame) -> DataFrameWriter | DataStreamWriter:
    return (
        df.writeStream if df.isStreaming else files.configure_isolated_append(df.write)
    )
