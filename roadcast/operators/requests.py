"""Parse, validate and generate forecast requests, each for one target and minute."""

from pyspark.sql import DataFrame

from roadcast.functions.clock import parse_minute
from roadcast.functions.sql import aggregate, compute_once
from roadcast.operators.features import (
    build_block_features,
    pack_minutes,
    unpack_minutes,
)
from roadcast.operators.joins import join_lookup, cross_join_schedule


def parse_times(df: DataFrame) -> DataFrame:
    """Parse `time_text` into `minute_ts`; null unless it is a valid `yyyy-MM-dd HH:mm`."""
    return df.selectExpr("*", compute_once(minute_ts=parse_minute("time_text")))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and parse their times. Retries are exact duplicate rows."""
    return parse_times(requests.distinct())


def validate_requests(requests: DataFrame, neighbour_lists: DataFrame) -> DataFrame:
    """Deduplicate requests and add a `reason`: `bad_time`, `unknown_target`, or null if valid."""
    known_targets = neighbour_lists.selectExpr("target_id", "true AS known")
    reason = """CASE WHEN minute_ts IS NULL THEN 'bad_time'
                     WHEN known IS NULL THEN 'unknown_target' END"""
    joined = join_lookup(
        deduplicate_requests(requests), known_targets, "target_id", "left"
    )
    return joined.selectExpr("* EXCEPT (known)", f"{reason} AS reason")


def request_features(
    valid_requests: DataFrame, blocks: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the request count and features per target and minute.

    `blocks` holds the same requests packed into time blocks.
    """
    keys = ["target_id", "minute_ts"]
    request_counts = aggregate(valid_requests, keys, "count(*) AS n_requests")
    return request_counts.join(build_block_features(blocks, stats).hint("merge"), keys)


def build_hourly_request_blocks(times: DataFrame, targets: DataFrame) -> DataFrame:
    """Cross join targets with all valid `minute_ts` of `times`, packed into one row per hour."""
    return cross_join_schedule(targets, "target_id", pack_minutes(times))


def forecast_requests(times: DataFrame, targets: DataFrame) -> DataFrame:
    """Generate one `(target_id, minute_ts)` request per target and distinct valid `minute_ts`."""
    return unpack_minutes(build_hourly_request_blocks(times, targets)).select(
        "target_id", "minute_ts"
    )
