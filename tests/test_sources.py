"""Tests for tables, snapshots, key-value stores, model stores and the training report."""

import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.mllib.classification import LogisticRegressionModel
from pyspark.mllib.linalg import Vectors

from roadcast import schemas
from roadcast.functions.linear import predicted_class
from roadcast.plans import samples, samples_sql, stages, stages_sql
from roadcast.sources.hash_store import (
    COMMANDS_PER_CALL,
    RedisHashStore,
    TableHashStore,
)
from roadcast.sources.minute_store import MinuteStore
from roadcast.sources.model_store import ModelFolders, ModelTable, with_model_path
from roadcast.sources.snapshots import SnapshotTable
from roadcast.sources.tables import Table
from roadcast.sources.training_report import TrainingReport
from tests.support import Stopped, assert_rows_equal, at, make_df, rows

NOON = at("2020-05-12 12:00")


def make_file_backed_redis_store(root_dir: Path) -> RedisHashStore:
    """Create a store whose fake Redis client writes each field to a file, so tasks share state."""

    def read_field(key, field):
        path = root_dir / key / field
        return path.read_text() if path.exists() else None

    class FakeRedisClient:
        def __enter__(self):
            return self

        def __exit__(self, *_):
            return None

        def pipeline(self, transaction):
            self.replies = []
            return self

        def execute(self):
            return self.replies

        def hset(self, key, field, value):
            (root_dir / key).mkdir(exist_ok=True)
            self.replies.append((root_dir / key / field).write_text(value))

        def hmget(self, key, fields):
            self.replies.append([read_field(key, field) for field in fields])

        def hget(self, key, field):
            self.replies.append(read_field(key, field))

    return RedisHashStore(FakeRedisClient)


def test_insert_missing_adds_only_new_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key STRING, value INT", ["key"])
    table.insert_missing(make_df(spark, table.schema, [("a", 1), ("", 2)]))
    table.insert_missing(make_df(spark, table.schema, [("a", 9), ("", 9), ("b", 3)]))
    assert_rows_equal(spark.read.parquet(table.path), [("a", 1), ("", 2), ("b", 3)])


def test_temporary_files_from_aborted_write_are_not_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key STRING", ["key"])
    df = make_df(spark, table.schema, [("a",)])
    df.write.parquet(f"{tmp_path}/_temporary/0/task_of_the_killed_job")
    table.insert_missing(df)
    assert rows(table.read()) == [("a",)]


def test_upsert_replaces_minute_and_treats_zero_count_as_delete(spark, tmp_path):
    store = MinuteStore(spark, f"{tmp_path}/minutes")
    assert store.read().isEmpty()
    store.upsert(
        make_df(spark, schemas.MINUTE_STATS, [(id_, NOON, 1356, 30) for id_ in "abc"])
    )
    store.upsert(
        make_df(spark, schemas.MINUTE_STATS, [("a", NOON, 93, 2), ("b", NOON, 0, 0)])
    )
    assert_rows_equal(
        store.read().drop("write_id"), [("a", NOON, 93, 2), ("c", NOON, 1356, 30)]
    )
    assert (tmp_path / "minutes" / "stat_date=2020-05-12").is_dir()


def test_accumulate_is_idempotent_for_replayed_deltas(spark, tmp_path):
    store = MinuteStore(spark, str(tmp_path))
    deltas = [("a", NOON, 10, 1, 1), ("a", NOON, 20, 1, 2), ("a", NOON, 40, 1, 3)]
    for batch in (deltas[:1], deltas, deltas[1:]):
        store.accumulate(make_df(spark, schemas.MINUTE_WRITES, batch))
    assert rows(store.read()) == [("a", NOON, 70, 3, 3)]


def test_readers_see_only_complete_snapshots(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/table", "n INT")
    assert rows(table.read()) == []
    for version in (9, 10):
        table.write(make_df(spark, table.schema, [(version,)]))
    with pytest.raises(Stopped), table.replace() as snapshot_dir:
        make_df(spark, table.schema, [(11,)]).write.parquet(snapshot_dir)
        raise Stopped
    assert rows(table.read()) == [(10,)]


@pytest.mark.parametrize("kind", ["table", "redis"])
def test_hash_store_backends_behave_consistently(spark, tmp_path, kind):
    store = (
        TableHashStore(spark, str(tmp_path))
        if kind == "table"
        else make_file_backed_redis_store(tmp_path)
    )
    minutes = [at("2020-05-12 23:00", n) for n in range(COMMANDS_PER_CALL + 1)]
    history_rows = [
        (f"{minute:%Y%m%d}_a", f"{minute:%H%M}", "93_2") for minute in minutes
    ]
    other_rows = [("20200512_a", "2259", "1_1"), ("20200513_a", "2300", "1_1")]
    other_rows.append(("model", "a", "/models/a"))
    store.upsert(
        make_df(spark, schemas.HASH_ROWS, history_rows + other_rows).coalesce(1)
    )
    history_rows[0] = ("20200512_a", "2300", "1356_30")
    store.upsert(make_df(spark, schemas.HASH_ROWS, history_rows[:2]))

    ids_df = make_df(
        spark,
        "monitor_id STRING, target_id STRING",
        [("a", "a"), ("a", "a"), ("b", "b")],
    )
    minutes_df = make_df(
        spark, "minute_ts TIMESTAMP", zip([*minutes, *minutes[5:10], None])
    )
    assert_rows_equal(store.history(ids_df, minutes_df), history_rows)
    assert_rows_equal(store.history(ids_df, minutes_df.limit(0)), [])
    assert_rows_equal(store.pointers(ids_df), [("a", "/models/a")])


def test_upserts_take_precedence_over_dump(spark, tmp_path):
    dump_df = make_df(
        spark, schemas.HASH_ROWS, [("model", "a", "old"), ("model", "b", "old")]
    )
    store = TableHashStore(spark, str(tmp_path), dump_df)
    store.upsert(make_df(spark, schemas.HASH_ROWS, [("model", "a", "new")]))
    assert_rows_equal(store.read(), [("model", "a", "new"), ("model", "b", "old")])


@pytest.mark.parametrize("kind", [ModelTable, ModelFolders])
def test_saved_models_round_trip_exactly_and_are_immutable(spark, tmp_path, kind):
    store = kind(spark, f"{tmp_path}/model root")
    schema = f"target_id STRING, trained_at TIMESTAMP, weights {schemas.WEIGHTS}"
    model_names = {"0005": "0005_20200512201030", "../up": "..%2Fup_20200512201030"}
    model_names["x" * 300] = f"{sha256(b'x' * 300).hexdigest()}_20200512201030"
    original_weights = [[0.1 + 0.2, -1e-300], [1e300, 0.0]]
    for weights in (original_weights, [[1.0]]):
        models_df = make_df(
            spark,
            schema,
            [(id_, at("2020-05-12 20:10:30"), weights) for id_ in model_names],
        )
        store.save(with_model_path(models_df, store.root))

    paths = [f"{store.root}/{name}" for name in model_names.values()]
    paths_df = make_df(
        spark, "model_path STRING", [(path,) for path in [*paths, "/gone", "", None]]
    )
    assert rows(store.load(paths_df)) == rows(
        [(path, original_weights) for path in paths]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["model root"]


@pytest.mark.parametrize("kind", [ModelTable, ModelFolders])
def test_model_store_supports_configured_hadoop_file_systems(spark, tmp_path, kind):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{kind.__name__}.link./mounted", tmp_path.as_uri()
    )
    store = kind(spark, f"viewfs://{kind.__name__}/mounted/models")
    schema = f"target_id STRING, trained_at TIMESTAMP, weights {schemas.WEIGHTS}"
    runs = [
        (target_id, NOON, [[float(n)]])
        for n, target_id in enumerate(["a b+", "_a", ".a", "*"])
    ]
    models_df = with_model_path(make_df(spark, schema, runs), store.root)
    store.save(models_df)
    assert_rows_equal(store.load(models_df), models_df.select("model_path", "weights"))


@pytest.mark.parametrize("kind", [ModelTable, ModelFolders])
def test_invalid_model_root_raises(spark, tmp_path, kind):
    models_df = make_df(spark, schemas.SAVED_MODELS, [(f"{tmp_path}/file/a", [[1.0]])])
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError, match="No FileSystem"):
        kind(spark, "unknown://host/models").load(models_df)
    with pytest.raises(FileNotFoundError):
        kind(spark, f"{tmp_path}/mistyped").load(models_df)
    with pytest.raises((OSError, Py4JJavaError)):
        kind(spark, f"{tmp_path}/file").save(models_df)


def test_corrupt_or_unreachable_model_does_not_affect_other_models(
    spark, tmp_path, caplog
):
    # One valid model and two deliberately corrupt ones.
    contents = {
        "good/weights.json": "[[1.0]]",
        "cut/weights.json": "[[1.",
        "junk/data/part-0": "?",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text)
    paths = [f"{tmp_path}/{name}" for name in ("good", "cut", "junk", "gone")]
    paths.append("unknown://host/a")
    loaded_df = ModelFolders(spark, str(tmp_path)).load(
        make_df(spark, "model_path STRING", zip(paths))
    )
    assert rows(loaded_df.where("weights IS NOT NULL")) == [(paths[0], [[1.0]])]
    assert "unknown://host" in caplog.text


def test_loaded_mllib_model_matches_mllib_predictions(spark, tmp_path):
    rng = np.random.default_rng(6)
    model = LogisticRegressionModel(Vectors.dense(rng.normal(size=6 * 15)), 0.0, 15, 7)
    model.save(spark.sparkContext, f"{tmp_path}/old")
    cases = [
        (f"{tmp_path}/old", x.tolist(), model.predict(x))
        for x in rng.normal(size=(300, 15))
    ]
    assert {expected for *_, expected in cases} == set(range(7))

    vectors_df = make_df(
        spark, "model_path STRING, x ARRAY<DOUBLE>, expected INT", cases
    )
    joined_df = vectors_df.join(
        ModelFolders(spark, str(tmp_path)).load(vectors_df), "model_path"
    )
    assert joined_df.where(
        f"{predicted_class('weights', 'x')} = expected"
    ).count() == len(cases)


def test_saving_archived_models_preserves_weights(spark, data_dir, duck):
    saved_df = stages.save_models(spark, data_dir).select("weights")
    assert sorted(rows(saved_df)) == sorted(
        rows(duck.sql(stages_sql.LOAD_MODELS).select("weights"))
    )


def test_report_write_overwrites_previous_report(spark, tmp_path):
    report = TrainingReport(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        report.read()
    schema = "target_id STRING, minute_ts TIMESTAMP, label INT, features ARRAY<DOUBLE>"
    for target_id in ("old", "new"):
        report.write(
            make_df(spark, schema, [(target_id, NOON, 3, [41.25, 60.0, 7.0])]),
            make_df(spark, "target_id STRING, accuracy DOUBLE", [(target_id, 0.5)]),
        )
    assert rows(report.read()) == [
        ("new", NOON, "(3.0,[41.25,60.0,7.0])", 3, [41.25, 60, 7], 0.5)
    ]


def test_report_contains_all_archive_samples(spark, data_dir, duck):
    report_df = samples.export_training_report(spark, data_dir)
    assert_rows_equal(report_df.drop("line"), duck.sql(samples_sql.REPORTED_SAMPLES))
    float_pattern = r"-?\d+\.\d+"
    line_pattern = re.compile(
        rf"\({float_pattern},\[{float_pattern}(,{float_pattern})*\]\)"
    )
    assert all(
        line_pattern.fullmatch(line) for (line,) in rows(report_df.select("line"))
    )
