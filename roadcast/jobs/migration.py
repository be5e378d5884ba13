"""Migrate legacy stores to the current layout. Jobs are idempotent and never modify the source."""

from pyspark.sql import DataFrame

from roadcast.functions.clock import DAY, period_number
from roadcast.functions.linear import has_shape
from roadcast.functions.sql import aggregate
from roadcast.operators.hash_layout import KeyTimeConvention, rezone_hash_rows
from roadcast.operators.joins import join_lookup
from roadcast.operators.neighbours import build_neighbour_lists
from roadcast.operators.registry import filter_accepted_runs, with_default_settings
from roadcast.sources.hash_store import HashStore
from roadcast.sources.model_store import ModelRegistry, ModelStore, with_model_path
from roadcast.sources.tables import Table
from roadcast.workspace import materialize, run_concurrently


def rezone_hash_store(
    hash_rows: DataFrame,
    store: HashStore,
    quarantine: Table,
    old: KeyTimeConvention = KeyTimeConvention(),
    new: KeyTimeConvention = KeyTimeConvention(),
) -> DataFrame:
    """Upsert a dump into `store`, converting its keys from the `old` time convention to `new`.

    Returns the converted rows with their `old_key` and `old_field`. Rows that cannot be converted
    are quarantined.
    """
    rezoned_df = materialize(rezone_hash_rows(hash_rows, old, new))
    valid_df = rezoned_df.where("reason IS NULL").drop("reason")
    invalid_df = rezoned_df.where("reason IS NOT NULL").selectExpr(
        "old_key AS hash_key", "old_field AS hash_field", "hash_value", "reason"
    )
    run_concurrently(
        quarantine.spark,
        lambda: store.upsert(valid_df),
        lambda: quarantine.insert_missing(invalid_df),
    )
    return valid_df


def migrate_models(
    runs: DataFrame,
    pointers: DataFrame,
    neighbours: DataFrame,
    old_model_store: ModelStore,
    new_model_store: ModelStore,
    registry: ModelRegistry,
) -> DataFrame:
    """Copy and register the models referenced by accepted runs and key-value pointers.

    A pointer's model takes its inputs from the target's `neighbours`. Its training time and
    accuracy were never recorded, so it is registered at the Unix epoch with a negative run id and
    an accuracy of NaN, which passes any accuracy threshold.

    Returns one row per run and pointer with its `version`, an `is_current` flag and the `outcome`:
    `missing`, `bad_shape` or `copied`. Columns of copied models are read back from the new store.
    """
    pointer_runs_df = pointers.join(
        build_neighbour_lists(neighbours), "target_id", "left"
    ).selectExpr(
        "*",
        f"{-(2**62)}L - shiftrightunsigned(xxhash64(target_id), 2) AS run_id",
        "timestamp_seconds(0) AS trained_at",
        "double('NaN') AS accuracy",
        "false AS is_run",
    )
    accepted_df = filter_accepted_runs(runs).selectExpr("*", "true AS is_run")
    entries_df = materialize(
        with_default_settings(
            accepted_df.unionByName(pointer_runs_df, allowMissingColumns=True)
        )
    )
    has_valid_shape = (
        f"size(monitors) > 0 AND {has_shape('weights', 'n_lags * size(monitors)')}"
    )
    outcome_expr = f"""CASE WHEN weights IS NULL THEN 'missing'
                       WHEN {has_valid_shape} THEN 'copied'
                       ELSE 'bad_shape' END"""
    outcomes_df = materialize(
        _add_sequence_numbers(entries_df)
        .join(old_model_store.load(entries_df), "model_path", "left")
        .selectExpr("*", "model_path AS old_path", f"{outcome_expr} AS outcome")
    )
    copies_df = with_model_path(
        outcomes_df.where("outcome = 'copied'"), new_model_store.root, "hex(run_id)"
    )
    new_model_store.save(copies_df)
    registry.register(copies_df)

    join_keys = ["target_id", "run_id"]
    registered_df = registry.read()
    stored_df = registered_df.join(new_model_store.load(registered_df), "model_path")
    report_df = outcomes_df.select(
        *join_keys, "is_run", "version", "is_current", "old_path", "outcome"
    )
    return report_df.join(stored_df, join_keys, "left").selectExpr(
        *("target_id", "version", "is_current", "if(is_run, run_id, NULL) AS run_id"),
        *("old_path", "outcome", "model_path AS new_path"),
        *("monitors", "n_lags", "fill_speed", "weights"),
    )


def _add_sequence_numbers(entries: DataFrame) -> DataFrame:
    """Number each target's entries from 1, pointer first. The sort is partitioned by day."""
    with_day_df = entries.selectExpr(
        "*", f"struct(is_run, {period_number('trained_at', DAY)}) AS day"
    )
    day_offsets_df = aggregate(
        with_day_df, ["target_id", "day"], "count(*) AS n"
    ).selectExpr(
        "target_id",
        "day",
        "sum(n) OVER (PARTITION BY target_id ORDER BY day) - n AS n_before",
        "sum(n) OVER (PARTITION BY target_id) AS n_versions",
    )
    row_number_in_day = (
        "row_number() OVER (PARTITION BY target_id, day ORDER BY trained_at, run_id)"
    )
    return (
        join_lookup(with_day_df, day_offsets_df, ["target_id", "day"])
        .selectExpr("*", f"int(n_before + {row_number_in_day}) AS version")
        .selectExpr(*entries.columns, "version", "version = n_versions AS is_current")
    )
