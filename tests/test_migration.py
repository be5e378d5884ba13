"""Test time zone conversion of key-value rows and model migration between stores."""

import pytest

from roadcast import schemas
from roadcast.jobs import migration
from roadcast.jobs.minute_store import unreadable_rows_table
from roadcast.operators.hash_layout import KeyTimeConvention, rezone_hash_rows
from roadcast.operators.registry import current_runs
from roadcast.plans import registry as registry_queries
from roadcast.plans import registry_sql
from roadcast.sources.hash_store import TableHashStore
from roadcast.sources.model_store import ModelRegistry, ModelTable
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    make_df,
    make_neighbours_df,
    rows,
    stop,
)

BERLIN_CLOCK = KeyTimeConvention("Europe/Berlin", "end")


def test_rezoning_is_reversible_across_midnight_and_dst_transitions(spark, tmp_path):
    expected_keys = {
        ("20250101_a_b", "0100", "007_1"): ("20241231_a_b", "2359"),
        ("20250330_a", "0300", "1_1"): ("20250330_a", "0059"),
        ("20251026_a", "0230", "-1_1"): ("20251026_a", "0129"),
        ("model", "a", "/path"): ("model", "a"),
    }
    invalid_rows = {
        ("20250330_a", "0230", "1_1"): "skipped_time",
        ("20250330_a", "0100", "1_0"): "no_vehicles",
    }
    store = TableHashStore(spark, f"{tmp_path}/store")
    quarantine = unreadable_rows_table(spark, f"{tmp_path}/quarantine")
    for _ in range(2):
        dump_df = make_df(spark, schemas.HASH_ROWS, [*expected_keys, *invalid_rows])
        migration.rezone_hash_store(dump_df, store, quarantine, old=BERLIN_CLOCK)
    assert_rows_equal(
        store.read(), [(*key, value) for (*_, value), key in expected_keys.items()]
    )
    assert_rows_equal(
        quarantine.read(), [(*row, reason) for row, reason in invalid_rows.items()]
    )
    restored_df = rezone_hash_rows(
        store.read(), KeyTimeConvention(), BERLIN_CLOCK
    ).where("reason IS NULL")
    assert_rows_equal(restored_df.select(*dump_df.columns), list(expected_keys))


def test_rezoning_prevents_field_collisions_during_dst_overlap(spark):
    dump_df = make_df(
        spark,
        schemas.HASH_ROWS,
        [("20251026_a", field, "1_1") for field in ("0029", "0129")],
    )
    rezoned_df = rezone_hash_rows(dump_df, KeyTimeConvention(), BERLIN_CLOCK)
    assert rows(rezoned_df.select("old_field", "hash_field", "reason")) == [
        ("0029", "0230", "unnameable_time"),
        ("0129", "0230", None),
    ]


def test_interrupted_model_migration_completes_on_rerun(spark, tmp_path, monkeypatch):
    weights = [[0.5] * 3] * 7
    midnight = at("2025-03-12")
    source_store = ModelTable(spark, f"{tmp_path}/old")
    source_store.save(
        make_df(spark, schemas.SAVED_MODELS, [("good", weights), ("blank", None)])
    )
    runs = [
        (9, "1", at("2025-03-11 23:59"), 0.5, "good", ["2"]),
        (3, "1", midnight, 0.5, "good", ["3"]),
        (2, "1", midnight, 0.5, "good", ["1", "2"]),
        (4, "1", midnight, 0.0, "good", ["1"]),
        (5, "3", midnight, 0.5, "blank", ["3"]),
    ]
    pointers = [("1", "good"), ("2", "good"), ("unlisted", "good")]
    dest_store = ModelTable(spark, f"{tmp_path}/m")
    registry = ModelRegistry(spark, f"{tmp_path}/r")

    def migrate():
        return migration.migrate_models(
            make_df(spark, schemas.MODEL_RUNS, runs),
            make_df(spark, "target_id STRING, model_path STRING", pointers),
            make_neighbours_df(spark, {"1": ["1"], "2": ["2"]}),
            source_store,
            dest_store,
            registry,
        )

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(registry, "register", stop)
        migrate()
    migrate()
    report_df = migrate().select(
        "target_id", "version", "is_current", "run_id", "outcome", "monitors"
    )
    assert rows(report_df) == [
        ("1", 1, False, None, "copied", ["1"]),
        ("1", 2, False, 9, "copied", ["2"]),
        ("1", 3, False, 2, "bad_shape", None),
        ("1", 4, True, 3, "copied", ["3"]),
        ("2", 1, True, None, "copied", ["2"]),
        ("3", 1, True, 5, "missing", None),
        ("unlisted", 1, True, None, "bad_shape", None),
    ]
    assert registry.log().count() == spark.read.parquet(dest_store.root).count() == 4
    current_runs_df = current_runs(registry.read()).select("target_id", "monitors")
    assert rows(current_runs_df) == [("1", ["3"]), ("2", ["2"])]


def test_archived_model_migration_matches_reference_sql(spark, data_dir, duck):
    report_df = registry_queries.migrate_model_store(spark, data_dir)
    assert_rows_equal(
        report_df.drop("new_path"), duck.sql(registry_sql.MIGRATED_MODELS)
    )
    [(n_paths, n_copied)] = rows(
        report_df.selectExpr("count(DISTINCT new_path)", "count(weights)")
    )
    assert n_paths == n_copied > 0
