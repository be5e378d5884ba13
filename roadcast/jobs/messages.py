"""Decode an archive of raw messages into a readings table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from roadcast import schemas
from roadcast.operators.messages import bad_messages, decode_messages, project_readings
from roadcast.sources.tables import Table
from roadcast.workspace import run_concurrently


def readings_table(spark: SparkSession, path: str) -> Table:
    """Return the table of readings with event and arrival times, partitioned by arrival date."""
    schema = f"message_id BIGINT, {schemas.READINGS}, arrived_at TIMESTAMP"
    return Table(spark, path, schema, ["message_id"], dated_by="arrived_at")


def bad_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the table of malformed messages with payload and `reason`, partitioned by arrival date."""
    schema = f"{schemas.MESSAGES}, reason STRING"
    return Table(spark, path, schema, ["message_id"], dated_by="arrived_at")


def decode_archive(
    messages: DataFrame, readings: Table, quarantine: Table, strict: bool = False
) -> None:
    """Route messages to `readings` or `quarantine`. With `strict`, a malformed one fails both writes."""
    decoded = decode_messages(messages, strict)
    run_concurrently(
        messages.sparkSession,
        lambda: readings.insert_missing(project_readings(decoded)),
        lambda: quarantine.insert_missing(bad_messages(decoded)),
    )
