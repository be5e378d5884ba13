"""Test source mixing: targets against hand-computed values and SQL, copy counts against rates."""

from collections import Counter

import pytest

from roadcast.llm import queries, queries_sql
from roadcast.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from roadcast.workspace import PARTITIONS_SETTING, settings
from tests.llm.support import TEXT_SCHEMA
from tests.support import assert_rows_equal, make_df, collect_records, rows

TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source STRING"


def make_weights_df(spark, *weights):
    return make_df(spark, "source STRING, weight DOUBLE", weights)


def make_one_word_documents_df(spark, counts: dict):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_df(
        spark,
        TEXT_WITH_SOURCE_SCHEMA,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_one_word_documents_df(
        spark, {"tiny": 10, "small": 100, "large": 490, None: 400}
    )
    weights_df = make_weights_df(
        spark, ("tiny", 6), ("small", 2), ("large", 1), (None, 1)
    )
    targets_df = (
        plan_mix(docs, weights_df).select("source", "source_size", "target").distinct()
    )
    assert_rows_equal(
        targets_df,
        [
            ("tiny", 10, 30.0),
            ("small", 100, 300.0),
            ("large", 490, 335.0),
            (None, 400, 335.0),
        ],
    )


def test_copy_counts_depend_on_rate_and_seed_but_not_partitioning(spark):
    docs = make_one_word_documents_df(spark, {"up": 4000, "down": 8000})
    weights_df = make_weights_df(spark, ("up", 5), ("down", 1))
    mixed_rows = rows(mix_sources(docs, weights_df))
    assert mixed_rows == rows(mix_sources(docs.repartition(7), weights_df))
    assert mixed_rows != rows(mix_sources(docs, weights_df, seed=1))
    copy_histogram = Counter(
        (source, count) for (_, _, source), count in Counter(mixed_rows).items()
    )
    assert copy_histogram == pytest.approx(
        {("up", 2): 2000, ("up", 3): 2000, ("down", 1): 2000}, rel=0.07
    )


def test_duplicate_rows_are_sampled_independently_to_meet_source_target(spark):
    docs = make_df(
        spark,
        TEXT_WITH_SOURCE_SCHEMA,
        [(None, "word", "up")] * 4000 + [(7, "word", None)] * 8000,
    )
    weights_df = make_weights_df(spark, ("up", 5), (None, 1))
    mixed_rows = rows(mix_sources(docs, weights_df))
    assert mixed_rows == rows(mix_sources(docs.repartition(7), weights_df))
    counts_by_source = Counter(source for _, _, source in mixed_rows)
    assert counts_by_source == pytest.approx({"up": 10_000, None: 2000}, rel=0.05)


def test_sources_without_words_or_positive_weight_get_zero_copies(spark):
    values = [
        (1, None, "blank"),
        (2, "a b", "unweighted"),
        (3, "a b", "negative"),
        *[(None, "a", "twice")] * 2,
        (4, None, "twice"),
    ]
    weights_df = make_weights_df(
        spark, ("blank", 9), ("negative", -1), ("twice", 1), ("twice", 1), ("x", 1)
    )
    mix_plan_df = plan_mix(
        make_df(spark, TEXT_WITH_SOURCE_SCHEMA, values), weights_df, share=10
    )
    assert rows(mix_plan_df.select("doc_id", "size", "target", "copies")) == [
        (1, 0, 0, 0),
        (2, 2, 0, 0),
        (3, 2, 0, 0),
        (4, 0, 6, 3),
        *[(None, 1, 6, 3)] * 2,
    ]


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    sources = sorted(
        ["", "Z", "a", "é", "\U0001f600", "ｚ", *(f"s{n}" for n in range(200))]
    ) + [None]
    docs = make_one_word_documents_df(spark, dict.fromkeys(reversed(sources), 2))
    no_coalesce_conf = {
        PARTITIONS_SETTING: 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, no_coalesce_conf):
        weights = dict(rows(assign_round_robin_weights(docs, (5, 2, 1))))
    assert weights == {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}


def test_source_mix_query_matches_sql_and_samples_whole_copies_near_rate(
    spark, corpus_dir, corpus
):
    mix_df = queries.source_mix(spark, corpus_dir)
    assert_rows_equal(mix_df.drop("taken"), corpus.sql(queries_sql.SOURCE_TARGETS))
    for row in collect_records(mix_df.where("size > 0")):
        copies, remainder = divmod(row["taken"], row["size"])
        assert (
            remainder == 0
            and copies <= 3
            and abs(copies - row["target"] / row["source_size"]) < 1
        )
