"""Lag features: the speeds of a target's neighbours in the minutes before the predicted minute.

Training, backtests, requests and live forecasts all build their feature vectors here. Joining on
every (neighbour, lag) of every minute would shuffle each speed once per neighbour list and lag, so
speeds are packed into hourly blocks instead:

* A *series* `(monitor_id, block_start, speeds)` holds one monitor's speed for every minute starting
  `lags` minutes before `block_start`, with nulls for missing measurements.
* A *panel* `(<list keys>, block_start, width, speeds, own_speeds)` interleaves the series of a list
  of `width` monitors: oldest minute first, then list order. `own_speeds` is the target's series.
* *Packed minutes* `(<keys>, block_start, places)` store the requested minutes as a bitmask.

The feature vector for any minute in the block is then a contiguous slice of the panel. Row and
group sizes are independent of the length of the history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadcast.defaults import FILL_SPEED, LAGS
from roadcast.functions.clock import MINUTE, add_minutes, period_number, period_start
from roadcast.functions.speed import mean_speed, speed_class
from roadcast.functions.sql import Sql, aggregate, let
from roadcast.operators.joins import join_lookup
from roadcast.workspace import repartition_if_large, get_num_tasks

# Must be at most 63 so that a block's minute bitmask fits in a BIGINT.
BLOCK_MINUTES = 60

# The earliest and latest minutes set in a row's `places` bitmask.
FIRST_REQUESTED_MINUTE = add_minutes("block_start", "bit_count((places & -places) - 1)")
LAST_REQUESTED_MINUTE = add_minutes("block_start", "length(bin(places)) - 1")

_PANEL_COLUMNS = ("block_start", "width", "speeds", "own_speeds", "place")


def speed_series(stats: DataFrame, lags: int = LAGS) -> DataFrame:
    """Pack minute stats into one series per monitor and block, overlapping by `lags` minutes."""
    minutes = stats.selectExpr(
        "monitor_id",
        f"{period_number('minute_ts', MINUTE)} AS minute",
        f"{mean_speed()} AS speed",
    )
    first, last = (
        f"floor((minute + {offset}) / {BLOCK_MINUTES})" for offset in (0, lags)
    )
    indexed = minutes.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS block"
    ).selectExpr(
        "monitor_id",
        f"timestamp_seconds(block * {BLOCK_MINUTES * MINUTE}) AS block_start",
        f"int(minute - block * {BLOCK_MINUTES} + {lags}) AS slot",
        "speed",
    )
    keys = ["monitor_id", "block_start"]
    # Map-side aggregation would not help: groups are small and collecting does not reduce the data.
    return aggregate(
        repartition_if_large(indexed.repartition(*keys), *keys),
        keys,
        f"{_collect_by_index('slot', 'speed', lags + BLOCK_MINUTES)} AS speeds",
    )


def consecutive_speeds(stats: DataFrame) -> DataFrame:
    """Pair each speed (`later`) with the previous minute's speed (`earlier`) where both exist."""
    pairs = f"arrays_zip(slice(speeds, 1, {BLOCK_MINUTES}), slice(speeds, 2, {BLOCK_MINUTES}))"
    minutes = speed_series(stats, lags=1).selectExpr(
        "*", f"posexplode({pairs}) AS (place, pair)"
    )
    return minutes.selectExpr(
        "monitor_id",
        f"{add_minutes('block_start', 'place')} AS minute_ts",
        "pair['0'] AS earlier",
        "pair['1'] AS later",
    ).where("earlier IS NOT NULL AND later IS NOT NULL")


def expand_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    """Explode `monitors` into `(width, pos, monitor_id)` rows, preserving order and duplicates.

    The target is appended at `pos = width` to supply the labels, even if it is already listed.
    """
    explode_expr = "posexplode(array_append(monitors, target_id)) AS (pos, monitor_id)"
    return neighbour_lists.selectExpr(
        "*", "size(monitors) AS width", explode_expr
    ).drop("monitors")


def lagged_speeds(
    neighbour_lists: DataFrame, series: DataFrame, n_minutes: int = LAGS + BLOCK_MINUTES
) -> DataFrame:
    """Build panels by joining neighbour lists to series of `n_minutes` speeds.

    `neighbour_lists` has `target_id`, `monitors` and any extra key columns. If it has `block_start`,
    exactly those panels are built; otherwise one is built for each block where a member has data.
    """
    members = expand_neighbours(neighbour_lists)
    if "block_start" in neighbour_lists.columns:
        joined = join_lookup(members, series, ["monitor_id", "block_start"], "left")
    else:
        # Each series fans out to every list that references it, which AQE cannot anticipate when it
        # coalesces partitions. Repartitioning only the members still lets small lists be broadcast.
        joined = repartition_if_large(members, "monitor_id", sized_by=series).join(
            series, "monitor_id"
        )
    keys = [
        name for name in joined.columns if name not in ("monitor_id", "pos", "speeds")
    ]
    # Panels are small but expensive to process downstream, so repartition them across all tasks.
    grouped = aggregate(
        joined.repartition(get_num_tasks(series), *keys),
        keys,
        f"{_collect_by_index('pos', 'speeds', 'width + 1')} AS members",
    )
    by_minute = f"transform(sequence(0, {n_minutes - 1}), n -> transform(listed, each -> each[n]))"
    interleaved = let("listed", "slice(members, 1, width)", f"flatten({by_minute})")
    return grouped.selectExpr(
        *keys, f"{interleaved} AS speeds", "members[width] AS own_speeds"
    )


def fill_missing_speed(
    df: DataFrame, column: str = "speeds", fill: Sql | float = FILL_SPEED
) -> DataFrame:
    """Replace nulls in an array of speeds with `fill`, which defaults to the free-flow speed."""
    fill_expr = (
        f"transform({column}, speed -> coalesce(speed, double({fill}))) AS {column}"
    )
    return df.selectExpr(
        *(fill_expr if name == column else name for name in df.columns)
    )


def attach_label(panels: DataFrame, lags: int = LAGS) -> DataFrame:
    """Explode each panel into one row per `minute_ts` in which the target has a measured speed.

    Adds the minute's offset in the block (`place`), the `speed`, its class as `label`, and the
    target's `previous_speed`. These speeds are never imputed.
    """
    explode_expr = (
        f"posexplode(slice(own_speeds, {lags + 1}, {BLOCK_MINUTES})) AS (place, speed)"
    )
    per_minute = panels.where("own_speeds IS NOT NULL").selectExpr("*", explode_expr)
    return per_minute.where("speed IS NOT NULL").selectExpr(
        "*",
        f"{add_minutes('block_start', 'place')} AS minute_ts",
        f"{speed_class('speed')} AS label",
        f"own_speeds[place + {lags - 1}] AS previous_speed",
    )


def assemble_features(df: DataFrame, lags: int = LAGS) -> DataFrame:
    """Replace the panel columns with the `features` vector for the minute at offset `place`."""
    features_expr = f"slice(speeds, place * width + 1, {lags} * width) AS features"
    return df.selectExpr(f"* EXCEPT ({', '.join(_PANEL_COLUMNS)})", features_expr)


def count_missing(speeds: Sql) -> Sql:
    """Return an expression that counts the nulls in an array of speeds."""
    return f"size(filter({speeds}, speed -> speed IS NULL))"


def pack_minutes(requests: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pack `minute_ts` values into a bitmask per key and block, dropping duplicates and nulls."""
    offset = f"int(pmod({period_number('minute_ts', MINUTE)}, {BLOCK_MINUTES}))"
    return aggregate(
        requests.where("minute_ts IS NOT NULL"),
        [*keys, f"{period_start('minute_ts', BLOCK_MINUTES * MINUTE)} AS block_start"],
        f"bit_or(shiftleft(1L, {offset})) AS places",
    )


def unpack_minutes(blocks: DataFrame) -> DataFrame:
    """Expand each bitmask into one row per set bit, with its offset (`place`) and `minute_ts`."""
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {BLOCK_MINUTES - 1})) AS place")
        .where("getbit(places, place) = 1")
        .selectExpr(
            "* EXCEPT (places)", f"{add_minutes('block_start', 'place')} AS minute_ts"
        )
    )


def build_minute_features(
    requests: DataFrame,
    neighbour_lists: DataFrame,
    stats: DataFrame,
    on: list[str],
    lags: int = LAGS,
) -> DataFrame:
    """Build `features` and `n_filled` for each requested `minute_ts` and its neighbour list.

    `on` gives the join keys. Requests are deduplicated, so each vector is built only once.
    """
    return build_block_features(
        pack_minutes(requests, on).join(neighbour_lists, on), stats, lags
    )


def build_block_features(
    blocks: DataFrame, stats: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Build the model input for each packed minute of a `target_id` and its `monitors`."""
    panels = lagged_speeds(blocks, speed_series(stats, lags), lags + BLOCK_MINUTES)
    return prepare_model_input(assemble_features(unpack_minutes(panels), lags), lags)


def prepare_model_input(vectors: DataFrame, lags: int = LAGS) -> DataFrame:
    """Impute nulls in `features` vectors spanning `lags` minutes, and count them as `n_filled`.

    Rows with their model's `n_lags` and `fill_speed` are truncated and imputed to match training.
    """
    fill = FILL_SPEED
    if "n_lags" in vectors.columns:
        length = f"int(size(features) div {lags} * n_lags)"
        latest_lags = f"slice(features, -{length}, {length}) AS features"
        vectors = vectors.selectExpr("* EXCEPT (features)", latest_lags)
        fill = "fill_speed"
    with_null_counts = vectors.selectExpr(
        "*", f"{count_missing('features')} AS n_filled"
    )
    return fill_missing_speed(with_null_counts, "features", fill)


def _collect_by_index(index: Sql, value: Sql, length: Sql | int) -> Sql:
    """Return an aggregate expression that collects values into an array by index, null if absent."""
    return let(
        "known",
        f"map_from_entries(collect_list(struct({index}, {value})))",
        f"transform(sequence(0, {length} - 1), index -> try_element_at(known, index))",
    )
