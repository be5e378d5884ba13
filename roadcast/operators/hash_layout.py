"""The key-value layout of minute stats and model pointers.

Each monitor has one hash per day: key `yyyyMMdd_<monitor>`, field `HHmm`, value `<sum>_<count>`.
The `model` hash maps each target to the path of its serving model.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from roadcast.functions.clock import (
    add_minutes,
    date_digits,
    extract_day_start,
    timestamp_literal,
    local_to_utc,
    parse_minute_digits,
    time_digits,
    utc_to_local,
)
from roadcast.functions.sql import compute_once, full_match

POINTER_KEY = "model"
# The day parsed from a hash key. Defaults to the epoch for pointers and unrecognised keys.
KEY_DAY = extract_day_start("hash_key", "^([0-9]{8})_")


@dataclass(frozen=True)
class KeyTimeConvention:
    """The time zone of a store's keys, and whether minutes are labelled by their start or end."""

    zone: str = "UTC"
    label: Literal["start", "end"] = "start"


def minute_fields(minutes: DataFrame) -> DataFrame:
    """Return the key `prefix` and `hash_field` for each distinct `minute_ts`."""
    prefix = f"concat({date_digits('minute_ts')}, '_') AS prefix"
    field = f"{time_digits('minute_ts')} AS hash_field"
    return minutes.selectExpr(prefix, field).dropna().distinct()


def to_hash_rows(stats: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert minute stats to the key-value layout, passing through `extra_columns`."""
    return stats.selectExpr(
        f"concat({date_digits('minute_ts')}, '_', monitor_id) AS hash_key",
        f"{time_digits('minute_ts')} AS hash_field",
        "concat(string(speed_sum), '_', string(vehicle_count)) AS hash_value",
        *extra_columns,
    )


def from_hash_rows(hash_rows: DataFrame) -> DataFrame:
    """Parse hash rows into minute stats, skipping pointers and invalid entries."""
    valid_rows = _parse_hash_rows(hash_rows).where("reason IS NULL")
    return valid_rows.selectExpr(
        "monitor_id", "minute_ts", "speed_sum", "vehicle_count"
    )


def unreadable_hash_rows(hash_rows: DataFrame) -> DataFrame:
    """Return the rows that are neither valid minute stats nor pointers, each with a `reason`."""
    invalid_rows = _parse_hash_rows(hash_rows).where("reason IS NOT NULL")
    return invalid_rows.selectExpr("hash_key", "hash_field", "hash_value", "reason")


def to_pointer_rows(models: DataFrame) -> DataFrame:
    """Convert `(target_id, model_path)` pairs to the key-value layout."""
    return models.selectExpr(
        f"'{POINTER_KEY}' AS hash_key",
        "target_id AS hash_field",
        "model_path AS hash_value",
    )


def from_pointer_rows(hash_rows: DataFrame) -> DataFrame:
    """Extract the `(target_id, model_path)` pairs from hash rows."""
    pointers = hash_rows.where(f"hash_key = '{POINTER_KEY}'")
    return pointers.selectExpr("hash_field AS target_id", "hash_value AS model_path")


def rezone_hash_rows(
    hash_rows: DataFrame, old: KeyTimeConvention, new: KeyTimeConvention
) -> DataFrame:
    """Convert keys and fields to the `new` time convention, retaining `old_key` and `old_field`.

    Pointers and all values are unchanged. Ambiguous local times resolve to the later instant. Rows
    that cannot be converted get a `reason`: they are invalid, their local time does not exist (as
    in a DST gap), or their timestamp does not round-trip through the new convention.
    """
    shift = (new.label == "end") - (old.label == "end")
    in_range = f"BETWEEN {timestamp_literal(datetime.min)} AND {timestamp_literal(datetime.max)}"
    is_representable = f"wall {in_range} AND {local_to_utc('wall', new.zone)} = moment"
    reason = f"""CASE WHEN reason IS NOT NULL THEN reason
                      WHEN moment IS NULL THEN 'skipped_time'
                      WHEN NOT ({is_representable}) THEN 'unnameable_time' END"""
    utc_ts = add_minutes(local_to_utc("minute_ts", old.zone), shift)
    source_columns = "hash_key AS old_key", "hash_field AS old_field"
    converted = (
        _parse_hash_rows(hash_rows)
        .selectExpr("*", compute_once(moment=utc_ts))
        .selectExpr("*", f"{utc_to_local('moment', new.zone)} AS wall")
        .selectExpr(
            f"concat({date_digits('wall')}, '_', monitor_id) AS hash_key",
            f"{time_digits('wall')} AS hash_field",
            "hash_value",
            *source_columns,
            f"{reason} AS reason",
        )
    )
    pointers = hash_rows.where(f"hash_key = '{POINTER_KEY}'")
    return converted.union(
        pointers.selectExpr(
            "hash_key", "hash_field", "hash_value", *source_columns, "NULL"
        )
    )


def _parse_hash_rows(hash_rows: DataFrame) -> DataFrame:
    format_error = f"""CASE WHEN NOT {full_match("hash_key", "(?s)[0-9]{8}_.*")} THEN 'bad_key'
                    WHEN NOT {full_match("hash_field", "[0-9]{4}")} THEN 'bad_field'
                    WHEN NOT {full_match("hash_value", "-?[0-9]+_[0-9]+")} THEN 'bad_value' END"""
    fields = {
        "monitor_id": "substr(hash_key, 10)",
        "minute_ts": parse_minute_digits("hash_key", "hash_field"),
        "speed_sum": "try_cast(substring_index(hash_value, '_', 1) AS BIGINT)",
        "vehicle_count": "try_cast(substring_index(hash_value, '_', -1) AS BIGINT)",
    }
    reason = """CASE WHEN flaw IS NOT NULL THEN flaw
                     WHEN minute_ts IS NULL THEN 'impossible_time'
                     WHEN speed_sum IS NULL OR vehicle_count IS NULL THEN 'value_too_large'
                     WHEN vehicle_count = 0 THEN 'no_vehicles' END"""
    # A failed cast is about 100x slower than a successful one, so only cast well-formed rows.
    parsed = compute_once(
        **{name: f"if(flaw IS NULL, {sql}, NULL)" for name, sql in fields.items()}
    )
    return (
        hash_rows.where(f"hash_key != '{POINTER_KEY}'")
        .selectExpr("*", f"{format_error} AS flaw")
        .selectExpr("*", parsed)
        .selectExpr("*", f"{reason} AS reason")
    )
