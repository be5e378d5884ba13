"""Model registry: accept training runs and resolve which one serves a target at a given time.

A target is served by its latest accepted run, by `trained_at` and then `run_id`, even if an earlier
one was more accurate: road conditions drift, and the latest model is trained on the latest traffic.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadcast.defaults import FILL_SPEED, LAGS, MIN_ACCURACY
from roadcast.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_literal,
    exceeds_duration,
    period_start,
)
from roadcast.functions.linear import has_shape
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators.joins import join_lookup
from roadcast.operators.sequences import with_adjacent_rows

MAX_AGE_MINUTES = 60


def is_accepted(min_accuracy: float = MIN_ACCURACY) -> Sql:
    """Check whether a row's `accuracy` is strictly above the threshold. Never null."""
    return f"(accuracy IS NOT NULL AND accuracy > {float(min_accuracy)}D)"


def filter_accepted_runs(
    runs: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Keep the runs whose accuracy exceeds the threshold for serving."""
    return runs.where(is_accepted(min_accuracy))


def with_default_settings(runs: DataFrame) -> DataFrame:
    """Fill missing or null run settings, such as `n_lags` and `fill_speed`, with the defaults."""
    defaults = {
        "n_lags": f"{LAGS}",
        "n_hours": "int(NULL)",
        "fill_speed": f"{FILL_SPEED}D",
    }
    settings = [
        f"coalesce({name if name in runs.columns else 'NULL'}, {default}) AS {name}"
        for name, default in defaults.items()
    ]
    return runs.selectExpr(
        *(name for name in runs.columns if name not in defaults), *settings
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each target's latest run, accepted or not."""
    other_cols = [
        name
        for name in runs.columns
        if name not in ("target_id", "trained_at", "run_id")
    ]
    run = f"struct({', '.join(['trained_at', 'run_id', *other_cols])})"
    return aggregate(runs, ["target_id"], f"max({run}) AS run").selectExpr(
        "target_id", "run.*"
    )


def current_runs(runs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each target's latest accepted run, optionally at the point in time `as_of`."""
    candidates = (
        runs
        if as_of is None
        else runs.where(f"trained_at <= {timestamp_literal(as_of)}")
    )
    return get_latest_runs(filter_accepted_runs(candidates))


def build_validity_periods(runs: DataFrame) -> DataFrame:
    """Return the accepted runs with `valid_from`, `valid_to`, `is_current` and `got_worse`."""
    with_adjacent = with_adjacent_rows(
        filter_accepted_runs(runs),
        "target_id",
        ["trained_at", "run_id"],
        ["trained_at", "accuracy"],
        HOUR,
    )
    return with_adjacent.selectExpr(
        *runs.columns,
        "trained_at AS valid_from",
        "next.trained_at AS valid_to",
        "next IS NULL AS is_current",
        "coalesce(accuracy < previous.accuracy, false) AS got_worse",
    )


def is_valid_at(ts: Sql) -> Sql:
    """Check whether `ts` falls in a row's validity period."""
    return f"(valid_from <= {ts} AND (valid_to IS NULL OR {ts} < valid_to))"


def get_validity_periods_by_block(
    blocks: DataFrame, runs: DataFrame, block_seconds: int
) -> DataFrame:
    """Return the validity periods that can overlap each `(target_id, block_start)` of `blocks`.

    These are the ones that begin inside the block, and the last one that began before it. An as-of
    join then becomes an equi-join on the block, instead of a range join with all earlier runs.
    """
    period = "struct(valid_from, run_id, valid_to, monitors) AS period"
    new_periods = build_validity_periods(runs).selectExpr(
        "target_id",
        f"{period_start('valid_from', block_seconds)} AS block_start",
        period,
    )
    timeline = aggregate(
        new_periods.unionByName(
            blocks.select("target_id", "block_start"), allowMissingColumns=True
        ),
        ["target_id", "block_start"],
        "max(period) AS period",
        "bool_or(period IS NULL) AS wanted",
    )
    preceding_frame = (
        "ORDER BY block_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    forward_filled = timeline.selectExpr(
        "target_id",
        "block_start",
        f"last(period, true) OVER (PARTITION BY target_id {preceding_frame}) AS period",
        "wanted",
    )
    periods = new_periods.union(
        forward_filled.where("wanted AND period IS NOT NULL").drop("wanted")
    )
    return periods.selectExpr("target_id", "block_start", "period.*")


def resolve_models(
    requests: DataFrame, runs: DataFrame, as_of_col: str | None = None
) -> DataFrame:
    """Add the `run_id`, if any, that serves each row's target now or at the time in `as_of_col`."""
    if as_of_col is None:
        serving_runs = current_runs(runs).select("target_id", "run_id")
        return join_lookup(requests, serving_runs, "target_id", "left")
    bucketed = requests.selectExpr(
        "*", f"{period_start(as_of_col, HOUR)} AS block_start"
    )
    periods = get_validity_periods_by_block(bucketed, runs, HOUR).selectExpr(
        "target_id AS served_id",
        "block_start AS served_hour",
        "run_id",
        "valid_from",
        "valid_to",
    )
    join_condition = f"target_id = served_id AND block_start = served_hour AND {is_valid_at(as_of_col)}"
    return bucketed.join(periods, expr(join_condition), "left").selectExpr(
        *requests.columns, "run_id"
    )


def load_models(
    runs: DataFrame, saved_models: DataFrame, lags: Sql | int = LAGS
) -> DataFrame:
    """Join runs to their saved `weights`, keeping those whose shape matches their `monitors`."""
    shape_matches = has_shape("weights", f"{lags} * size(monitors)")
    return runs.join(saved_models.select("model_path", "weights"), "model_path").where(
        shape_matches
    )


def classify_staleness(
    neighbour_lists: DataFrame,
    runs: DataFrame,
    as_of: datetime,
    max_age_minutes: int = MAX_AGE_MINUTES,
) -> DataFrame:
    """Add `old_run_id` and a `reason`: `no_model`, `list_changed`, `stale` or `fresh`."""
    serving_runs = current_runs(runs, as_of).selectExpr(
        "target_id", "run_id AS old_run_id", "trained_at", "monitors AS trained"
    )
    is_stale = exceeds_duration(
        "trained_at", timestamp_literal(as_of), max_age_minutes * MINUTE
    )
    return neighbour_lists.join(serving_runs, "target_id", "left").selectExpr(
        *neighbour_lists.columns,
        "old_run_id",
        f"""CASE WHEN old_run_id IS NULL THEN 'no_model'
                 WHEN monitors != trained THEN 'list_changed'
                 WHEN {is_stale} THEN 'stale'
                 ELSE 'fresh' END AS reason""",
    )


def audit_model_store(
    saved_models: DataFrame, runs: DataFrame, pointers: DataFrame, lags: int = LAGS
) -> DataFrame:
    """Report the usage and health of every saved or referenced model path."""
    accepted = filter_accepted_runs(runs).selectExpr(
        "model_path", f"{lags} * size(monitors) AS needed"
    )
    serving_paths = (
        current_runs(runs).select("model_path").union(pointers.select("model_path"))
    )
    references = accepted.unionByName(
        serving_paths.selectExpr("*", "true AS served"), allowMissingColumns=True
    )
    referenced_models = aggregate(
        references.where("model_path IS NOT NULL"),
        ["model_path"],
        "if(bool_or(served), 'current', 'superseded') AS model_use",
        "min(needed) AS fewest",
        "max(needed) AS most",
    )
    width = "size(get(weights, 0))"
    model_health = saved_models.selectExpr(
        "model_path",
        f"{width} AS width",
        f"""CASE WHEN weights IS NULL THEN 'unreadable'
                 WHEN NOT {has_shape("weights", width)} THEN 'bad_shape'
                 WHEN {width} = 0 OR {width} % {lags} != 0 THEN 'bad_shape'
                 WHEN forall(flatten(weights), weight -> weight = 0) THEN 'all_zero'
                 ELSE 'ok' END AS health""",
    )
    return model_health.join(referenced_models, "model_path", "full").selectExpr(
        "model_path",
        "coalesce(model_use, 'orphan') AS model_use",
        """CASE WHEN health IS NULL THEN 'missing'
                WHEN health != 'unreadable' AND (fewest != width OR most != width) THEN 'bad_shape'
                ELSE health END AS health""",
    )
