"""Conversion between feed messages and typed vehicle readings."""

from pyspark.sql import DataFrame

from roadcast.defaults import LATE_AFTER_SECONDS
from roadcast.functions.clock import exceeds_duration
from roadcast.functions.payload import encode_payload, parse_speed, parse_payload
from roadcast.functions.sql import Sql, compute_once


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode each reading that has a monitor and a speed as a `(payload, ts)` message."""
    complete = readings.where("monitor_id IS NOT NULL AND speed IS NOT NULL")
    return complete.selectExpr(
        f"{encode_payload('monitor_id', 'speed')} AS payload", "ts"
    )


def decode_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Add each message's `status` and, where that is `ok`, its `monitor_id` and `speed`.

    The other statuses are `malformed`, `no_monitor`, `no_speed` and `bad_speed`. Speeds are not
    range-checked. With `strict`, the first invalid message fails the job.
    """
    status = """CASE WHEN fields IS NULL OR fields.corrupt IS NOT NULL THEN 'malformed'
                     WHEN fields.monitor_id IS NULL THEN 'no_monitor'
                     WHEN fields.speed IS NULL THEN 'no_speed'
                     WHEN number IS NULL THEN 'bad_speed'
                     ELSE 'ok' END"""
    if strict:
        error_message = f"concat_ws(': ', 'bad message', {status}, payload)"
        status = f"if({status} = 'ok', 'ok', raise_error({error_message}))"
    parsed = messages.selectExpr("*", f"{parse_payload('payload')} AS fields")
    parsed = parsed.selectExpr("*", f"{parse_speed('fields.speed')} AS number")
    validation_expr = compute_once(
        status=status, id_text="fields.monitor_id", speed_value="number"
    )
    return parsed.selectExpr(*messages.columns, validation_expr).selectExpr(
        *messages.columns,
        "status",
        "if(status = 'ok', id_text, NULL) AS monitor_id",
        "if(status = 'ok', speed_value, NULL) AS speed",
    )


def project_readings(decoded: DataFrame) -> DataFrame:
    """Return the valid messages as readings, preserving any timestamp and id columns."""
    return decoded.where("status = 'ok'").drop("payload", "status")


def bad_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages, with `status` renamed to `reason`."""
    invalid = decoded.where("status != 'ok'").drop("monitor_id", "speed")
    return invalid.withColumnRenamed("status", "reason")


def valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and drop the invalid ones."""
    return project_readings(decode_messages(messages))


def is_late(late_after_seconds: int = LATE_AFTER_SECONDS) -> Sql:
    """Check whether a message's arrival delay exceeds the threshold; null without an event time."""
    return exceeds_duration("ts", "arrived_at", late_after_seconds)


def is_ahead() -> Sql:
    """Check whether a message's event time is after its arrival; null without an event time."""
    return "(ts > arrived_at)"
