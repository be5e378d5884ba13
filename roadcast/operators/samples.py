"""Labelled samples: feature vectors paired with the target's observed speed class."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadcast.defaults import FILL_SPEED, HOURS, LAGS, SEED, TRAIN_FRACTION
from roadcast.functions.clock import (
    MINUTE,
    TimeRange,
    add_minutes,
    to_utc_date,
    to_utc,
    timestamp_literal,
)
from roadcast.functions.speed import class_counts, mean_speed, speed_class
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators import features


def training_range(as_of: datetime, hours: int = HOURS, lags: int = LAGS) -> TimeRange:
    """Return the first and last minute predictable from only the `hours` up to `as_of`."""
    start, end = history_range(as_of, hours)
    return start + timedelta(minutes=lags), end


def history_range(as_of: datetime, hours: int = HOURS) -> TimeRange:
    """Return the first and last minute of the training lookback window."""
    end = to_utc(as_of).replace(second=0, microsecond=0)
    return end - timedelta(hours=hours), end


def generate_history_minutes(
    spark: SparkSession, as_of: datetime, hours: int = HOURS
) -> DataFrame:
    """Generate one row for every `minute_ts` in the `history_range`."""
    start, _ = history_range(as_of, hours)
    offsets = spark.range(60 * hours + 1, numPartitions=1)
    return offsets.selectExpr(
        f"{add_minutes(timestamp_literal(start), 'id')} AS minute_ts"
    )


def build_labelled_samples(
    neighbour_lists: DataFrame,
    stats: DataFrame,
    lags: int = LAGS,
    fill: float | None = FILL_SPEED,
) -> DataFrame:
    """Build one sample per neighbour list and minute in which its target has a speed.

    The columns are the keys of `neighbour_lists`, `minute_ts`, `features`, `label`, `speed` and
    `previous_speed`. With `fill=None`, missing features stay null.
    """
    series = features.speed_series(stats, lags)
    lagged = features.lagged_speeds(
        neighbour_lists, series, lags + features.BLOCK_MINUTES
    )
    if fill is not None:
        lagged = features.fill_missing_speed(lagged, fill=fill)
    return features.assemble_features(features.attach_label(lagged, lags), lags)


def build_samples(
    neighbour_lists: DataFrame,
    stats: DataFrame,
    as_of: datetime,
    hours: int = HOURS,
    lags: int = LAGS,
) -> DataFrame:
    """Build samples for the `hours` up to `as_of`: by default, at most 58 per target."""
    recent_stats = stats.where(minute_between(*history_range(as_of, hours)))
    samples = build_labelled_samples(neighbour_lists, recent_stats, lags)
    return samples.where(minute_between(*training_range(as_of, hours, lags)))


def get_sample_labels(neighbour_lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Return `(target_id, minute_ts, label)` for every sample, without computing its features."""
    labels = stats.selectExpr(
        "monitor_id AS target_id", "minute_ts", f"{speed_class(mean_speed())} AS label"
    )
    return labels.join(neighbour_lists, "target_id", "left_semi")


def split_samples(
    samples: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `is_train`, derived from a hash of the sample's key.

    Unlike a random split, this is deterministic across task retries and repartitioning. Adjacent
    samples overlap in time, so accuracy on such a split is optimistic.
    """
    key = f"concat_ws('|', '{seed:d}', target_id, string(unix_seconds(minute_ts)))"
    hash_fraction = f"bigint(conv(left(md5({key}), 8), 16, 10)) / {2**32}"
    return samples.selectExpr(
        "*", f"{hash_fraction} < {float(train_fraction)}D AS is_train"
    )


def training_cutoffs_for_sample(
    interval_seconds: int, hours: int = HOURS, lags: int = LAGS
) -> Sql:
    """Build an array of periodic cutoffs whose training range contains a sample's `minute_ts`."""
    range_seconds = (60 * hours - lags) * MINUTE
    first = f"ceil(unix_seconds(minute_ts) / {interval_seconds})"
    last = f"floor((unix_seconds(minute_ts) + {range_seconds}) / {interval_seconds})"
    # Guard against an empty range, for which `sequence` would count down.
    cutoff_indexes = f"if({first} <= {last}, sequence({first}, {last}), array())"
    return (
        f"transform({cutoff_indexes}, n -> timestamp_seconds(n * {interval_seconds}))"
    )


def minute_between(start: datetime, end: datetime) -> Sql:
    """Check whether `minute_ts` is between `start` and `end`, inclusive."""
    return f"(minute_ts >= {timestamp_literal(start)} AND minute_ts <= {timestamp_literal(end)})"


def sample_quality(neighbour_lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Report the class balance and the fraction of imputed features per target and day."""
    samples = build_labelled_samples(neighbour_lists, stats, fill=None).selectExpr(
        "target_id",
        f"{to_utc_date('minute_ts')} AS stat_date",
        "label",
        "size(features) AS n_features",
        f"{features.count_missing('features')} AS n_filled",
    )
    return aggregate(
        samples,
        ["target_id", "stat_date"],
        "count(*) AS n_samples",
        f"{class_counts('label')} AS label_counts",
        "sum(n_filled) / sum(n_features) AS filled_share",
        "count_if(n_filled = n_features) AS n_blind",
    )


def neighbour_lag_correlation(
    neighbours: DataFrame, stats: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Compute the correlation between the target's speed and each neighbour's speed at each lag.

    Only minutes with both speeds observed count. The correlation is null if either is constant.
    """
    entries = aggregate(
        neighbours,
        ["target_id"],
        "sort_array(collect_list(struct(pos, monitor_id))) AS entries",
    )
    neighbour_lists = entries.selectExpr("target_id", "entries.monitor_id AS monitors")
    pairs = (
        build_labelled_samples(neighbour_lists, stats, lags, fill=None)
        .selectExpr("target_id", "speed", "posexplode(features) AS (slot, earlier)")
        .where("earlier IS NOT NULL")
    )
    correlations = aggregate(
        pairs,
        ["target_id", "slot"],
        "count(*) AS n_pairs",
        """CASE WHEN min(speed) < max(speed) AND min(earlier) < max(earlier)
                THEN try_divide(covar_pop(speed, earlier), stddev_pop(speed) * stddev_pop(earlier))
           END AS correlation""",
    )
    feature_slots = entries.selectExpr(
        "target_id",
        "size(entries) AS width",
        f"posexplode(flatten(array_repeat(entries, {lags}))) AS (slot, entry)",
    )
    return feature_slots.join(correlations, ["target_id", "slot"], "left").selectExpr(
        "target_id",
        "entry.pos",
        f"int({lags} - slot div width) AS lag_minutes",
        "entry.monitor_id",
        "coalesce(n_pairs, 0) AS n_pairs",
        "correlation",
    )
