"""Test all operators on column name collisions, edge-case rows, empty inputs and large lookups."""

import pytest
from pyspark.sql.functions import expr, lit

from roadcast.llm import rows as carrying
from roadcast.llm.decontamination import drop_contaminated, find_contamination
from roadcast.llm.language import identify_languages, filter_by_language
from roadcast.llm.language_model import fit_language_model
from roadcast.llm.licence_catalogue import common_licences
from roadcast.llm.licences import scan_licences
from roadcast.llm.line_dedup import drop_shared_lines
from roadcast.llm.mixing import assign_round_robin_weights, plan_mix
from roadcast.llm.quality import score_quality
from roadcast.llm.sharding import assign_shards
from roadcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from roadcast.llm.token_counts import count_tokens
from roadcast.llm.url_filter import Rule, filter_urls
from roadcast.workspace import settings
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, rows


def make_benchmark_df(docs):
    return make_df(docs.sparkSession, BENCHMARK_SCHEMA, [(1, generate_text(1, 20))])


# Operators that return one output row per input row.
REPORTS = {
    "quality": lambda docs: score_quality(docs, docs.where("lang = 'en'")),
    "urls": lambda docs: filter_urls(
        docs, docs.where("doc_id = 1"), [Rule("block", "net")]
    ),
    "contamination": lambda docs: find_contamination(docs, make_benchmark_df(docs)),
    "lines": drop_shared_lines,
    "near_duplicates": near_duplicate_groups,
    "licences": lambda docs: scan_licences(docs, common_licences(docs.sparkSession)),
    "shards": lambda docs: assign_shards(docs, 3),
    "mix": lambda docs: plan_mix(docs, assign_round_robin_weights(docs, [2, 1])),
    "tokens": lambda docs: count_tokens(docs, [b" ", b"t", b"h"]),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
}
FILTERS = {
    "contamination": lambda docs: drop_contaminated(docs, make_benchmark_df(docs)),
    "near_duplicates": drop_near_duplicates,
    "languages": lambda docs: filter_by_language(docs, fit_language_model(docs)),
}
JVM_ONLY_STEPS = ["quality", "urls", "lines", "licences", "shards", "mix"]

INTERNAL_COLUMN_NAMES = """given key words tokens bucket weight block word_0 seed item line place parts part
    leader component canonical digest draw rate name counts bytes vote declared a.b""".split()
OUTPUT_COLUMN_NAMES = """n_words Score KEPT host path rule verdict listed contaminated item_id n_lines
    fingerprint component_id licence size shard slot target copies n_tokens language""".split()


@pytest.fixture(scope="module")
def docs(spark):
    values = [
        (100 + i, text, None, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    values += [
        *[(1, generate_text(1), "en", "a", "http://a.org/1")] * 2,
        (
            1,
            generate_text(2, language="de"),
            "de",
            "b",
            "http://b.net/" + "long/" * 200_000,
        ),
        (3, "\r" * 1_000_000, "en", "a", "://" + "@" * 1_000_000),
        (2, generate_text(3, 30_000), "en", "a", "http://a.org/2"),
        (None, generate_text(4), "en", None, None),
        (None, None, None, None, None),
    ]
    return make_df(spark, f"{DOCUMENT_SCHEMA}, url STRING", values)


@pytest.mark.parametrize("name", REPORTS)
def test_row_count_is_preserved_and_extra_columns_do_not_affect_results(docs, name):
    extra_columns = INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    baseline_df = REPORTS[name](docs)
    wide_df = REPORTS[name](
        docs.select("*", *(lit("mine").alias(column) for column in extra_columns))
    )
    passthrough_columns = [
        column for column in wide_df.columns if column not in baseline_df.columns
    ]
    results = rows(
        wide_df.select(
            *baseline_df.columns, *(f"`{column}`" for column in passthrough_columns)
        )
    )
    assert_rows_equal(
        results,
        [(*row, *["mine"] * len(passthrough_columns)) for row in rows(baseline_df)],
    )
    assert len(results) == docs.count()
    if "source" in baseline_df.columns:
        assert passthrough_columns == [
            column
            for column in extra_columns
            if column.lower() not in baseline_df.columns
        ]


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_returns_empty_result(spark, name):
    assert (
        rows(REPORTS[name](make_df(spark, f"{DOCUMENT_SCHEMA}, url STRING", []))) == []
    )


@pytest.mark.parametrize("name", REPORTS)
def test_tolerates_invalid_utf8(docs, name):
    # Simulate corruption by appending invalid UTF-8 bytes.
    corrupt_columns = {
        column: expr(f"{column} || string(unhex('FFC3'))") for column in ("text", "url")
    }
    assert (
        len(
            REPORTS[name](
                docs.where("doc_id = 1").withColumns(corrupt_columns)
            ).toArrow()
        )
        == 3
    )


@pytest.mark.parametrize("name", FILTERS)
def test_lookups_too_large_to_broadcast_give_the_same_rows(
    spark, docs, monkeypatch, name
):
    expected = rows(FILTERS[name](docs))
    monkeypatch.setattr(carrying, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffled_df = FILTERS[name](docs)
        assert (
            "Broadcast"
            not in shuffled_df._jdf.queryExecution().executedPlan().toString()
        )
        assert rows(shuffled_df) == expected
    assert 0 < len(expected) < docs.count()


@pytest.mark.parametrize("name", JVM_ONLY_STEPS)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(docs, name):
    plan = REPORTS[name](docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
