"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadcast import schemas


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    raise Stopped


def at(iso_string: str, minutes: float = 0, seconds: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC and add an optional offset."""
    timestamp = datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)
    return timestamp + timedelta(minutes=minutes, seconds=seconds)


def minute(offset: float) -> datetime:
    """Return the timestamp `offset` minutes after 2025-03-12 00:00 UTC."""
    return at("2025-03-12", offset)


def make_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def make_stats_df(
    spark: SparkSession, speeds: dict[tuple[str, datetime], float]
) -> DataFrame:
    """Create a minute stats DataFrame with the given mean speeds and two vehicles per row."""
    values = [(*key, int(speed * 2), 2) for key, speed in speeds.items()]
    return make_df(spark, schemas.MINUTE_STATS, values)


def make_monitor_stats_df(
    spark: SparkSession, **monitors: dict[int, float]
) -> DataFrame:
    """Create a minute stats DataFrame from each monitor's mean speeds, keyed by `minute` offset."""
    speeds = {
        (monitor_id, minute(offset)): series[offset]
        for monitor_id, series in monitors.items()
        for offset in series
    }
    return make_stats_df(spark, speeds)


def make_neighbours_df(
    spark: SparkSession, neighbours_by_target: dict[str, list[str]]
) -> DataFrame:
    """Create a neighbours DataFrame from each target's ordered list of monitor IDs."""
    values = [
        (target, *entry)
        for target, ids in neighbours_by_target.items()
        for entry in enumerate(ids)
    ]
    return make_df(spark, schemas.NEIGHBOURS, values)


def collect_records(result) -> list[dict]:
    """Collect a Spark or DuckDB result as dictionaries, with timestamps normalized to UTC."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(result) -> list[tuple]:
    """Return sorted row tuples. The sort key omits floats and lists so rounding cannot affect order."""
    values = (
        result
        if isinstance(result, list)
        else [tuple(r.values()) for r in collect_records(result)]
    )
    return sorted(
        values,
        key=lambda row: [repr(v) for v in row if not isinstance(v, float | list)],
    )


def assert_rows_equal(actual, expected) -> None:
    """Assert that both results contain the same rows, ignoring order and floating-point error."""
    actual, expected = rows(actual), rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc) if value.tzinfo else at(value.isoformat())
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
