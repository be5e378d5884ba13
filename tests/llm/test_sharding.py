"""Test that shards are balanced, slots are contiguous, and neither depends on partitioning."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyarrow import parquet

from roadcast.llm import queries
from roadcast.llm.sharding import assign_shards, write_shards
from roadcast.workspace import PARTITIONS_SETTING, settings
from tests.llm.support import TEXT_SCHEMA, make_documents_df
from tests.support import make_df, collect_records, rows


def sum_bytes_by_shard(records: list[dict]) -> dict[int, int]:
    rows_by_shard = defaultdict(list)
    for row in records:
        rows_by_shard[row["shard"]].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    distinct_texts = [f"{i} " + "é" * rng.randrange(20) for i in range(10_000)]
    return make_documents_df(
        spark, distinct_texts * 2 + ["one text in a third of the rows"] * 10_000
    )


@pytest.mark.parametrize("n_shards", [1, 7])
def test_shard_boundaries_meet_tolerance_even_within_duplicate_groups(docs, n_shards):
    records = collect_records(
        assign_shards(docs, n_shards, tolerance=0.0005, group_tolerance=0)
    )
    sizes = sum_bytes_by_shard(records)
    target_size = sum(sizes.values()) / n_shards
    assert len(records) == 30_000 and sorted(sizes) == list(range(n_shards))
    for boundary in range(n_shards):
        assert (
            abs(sum(sizes[shard] for shard in range(boundary)) - boundary * target_size)
            <= 0.0005 * target_size
        )
    n_group_splits = len({(row["text"], row["shard"]) for row in records}) - 10_001
    assert n_group_splits <= n_shards - 1


def test_splits_only_groups_exceeding_group_tolerance(spark):
    texts = [f"{i:03d}" for i in range(200)] * 10 + ["hot"] * 1000
    records = collect_records(assign_shards(make_documents_df(spark, texts), 7))
    assert all(
        abs(size * 7 / 12_000 - 1) <= 0.04
        for size in sum_bytes_by_shard(records).values()
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in records}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        "hot"
    ]


def test_assignments_are_independent_of_partitioning_and_partitions_are_balanced(
    spark, docs
):
    expected = rows(assign_shards(docs, 2))
    with settings(spark, {PARTITIONS_SETTING: 16}):
        sharded_df = assign_shards(docs.repartition(5), 2).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        assert rows(sharded_df.drop("task")) == expected
        partition_sizes = [
            size for _, size in rows(sharded_df.groupBy("task").sum("size"))
        ]
    assert (
        len(partition_sizes) == 16
        and max(partition_sizes) <= 1.5 * sum(partition_sizes) / 16
    )


def test_hot_key_is_distributed_across_shards_and_partitions(spark):
    values = [(n, f"{n:08d}") if n % 3 else (None, "repeated") for n in range(12_000)]
    docs = make_df(spark, TEXT_SCHEMA, values)
    records = collect_records(assign_shards(docs, 8))
    assert Counter((row["doc_id"], row["text"]) for row in records) == Counter(values)
    assert sum_bytes_by_shard(records) == pytest.approx(
        dict.fromkeys(range(8), 13_500), rel=0.04
    )
    with settings(spark, {PARTITIONS_SETTING: 24}):
        sharded_df = assign_shards(docs.repartition(5), 8).selectExpr(
            "*", "spark_partition_id() task"
        )
        rows_with_partition_id = rows(sharded_df)
    assert [row[:-1] for row in rows_with_partition_id] == rows(
        [tuple(row.values()) for row in records]
    )
    assert (
        max(Counter(row[-1] for row in rows_with_partition_id).values())
        <= 1.5 * 12_000 / 24
    )


def test_all_null_input_is_sharded_evenly(spark):
    records = collect_records(
        assign_shards(make_df(spark, TEXT_SCHEMA, [(None, None)] * 80), 8)
    )
    assert sum_bytes_by_shard(records) == dict.fromkeys(range(8), 10)


def test_assigns_all_rows_when_shards_cannot_be_balanced(spark):
    values = [
        (1, "x" * 100_000),
        *[(2, "twin")] * 3,
        (None, None),
        (None, ""),
        (3, "é"),
    ]
    with settings(spark, {PARTITIONS_SETTING: 24}):
        records = collect_records(assign_shards(make_df(spark, TEXT_SCHEMA, values), 8))
    assert sorted(row["size"] for row in records) == [1, 1, 3, 5, 5, 5, 100_001]
    assert set(sum_bytes_by_shard(records)) <= set(range(8))
    assert len({row["shard"] for row in records if row["doc_id"] == 2}) == 1


def test_documents_are_shuffled_once_and_written_in_slot_order(docs, tmp_path):
    sharded_df = assign_shards(docs, 2)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    n_rows = 0
    for shard in range(2):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        n_rows += len(slots)
    assert n_rows == 30_000


def test_shard_query_reports_size_and_checksum_for_every_document(
    spark, corpus_dir, corpus
):
    records = collect_records(queries.shard_places(spark, corpus_dir))
    texts = corpus.sql(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    ).fetchall()
    metadata_by_id = {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in records
    }
    assert metadata_by_id == {
        doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts
    }
    assert sorted(sum_bytes_by_shard(records)) == list(range(8))
