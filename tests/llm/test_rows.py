"""Test sparse lookup joins and duplicate ordinals, including lookups too large to broadcast."""

import pytest

from roadcast.llm.rows import KEY, join_sparse_lookup, add_duplicate_ordinals
from roadcast.workspace import settings
from tests.support import rows

N_TASKS = 5


@pytest.fixture
def keyed(spark):
    docs = spark.range(3000, numPartitions=N_TASKS).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "if(id % 3 = 0, NULL, string(id)) AS text",
    )
    return docs.selectExpr(KEY, "id")


@pytest.fixture
def low_broadcast_bound(spark, monkeypatch):
    monkeypatch.setattr("roadcast.llm.rows.MAX_BROADCAST_BYTES", 512)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_regular_join(keyed, low_broadcast_bound, how):
    lookup_df = (
        keyed.where("id < 500").selectExpr("key", "key.doc_id * 2 AS found").distinct()
    )
    assert rows(join_sparse_lookup(keyed, lookup_df, how)) == rows(
        keyed.join(lookup_df, "key", how)
    )


def test_unmatched_rows_are_not_shuffled(keyed, low_broadcast_bound):
    unmatched_df = join_sparse_lookup(
        keyed, keyed.where("id % 30 = 1").select("key"), "left_anti"
    )
    partition_counts_df = (
        unmatched_df.selectExpr("id", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    unshuffled_counts = [
        count for _, count in sorted(rows(partition_counts_df))[-N_TASKS:]
    ]
    assert unshuffled_counts == pytest.approx([580] * N_TASKS, abs=5)


def test_duplicate_ordinals_are_contiguous_across_partitions(
    keyed, low_broadcast_bound
):
    numbered_df = add_duplicate_ordinals(keyed, keyed.where("id < 2").select("key"))
    ordinals = rows(numbered_df.selectExpr("key.doc_id IS NULL", "ordinal"))
    assert sorted(ordinals) == [(False, 0)] * 2000 + [
        (True, ordinal) for ordinal in range(1000)
    ]
