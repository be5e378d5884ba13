"""Test that each pipeline stage takes effect and preserves clean documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import BENCHMARK_SCHEMA, DOCUMENT_SCHEMA, generate_text
from tests.support import make_df, collect_records, rows

BENCHMARK_TEXT = generate_text(1000, 30)
LONG_TEXT = generate_text(1001, 20_000)
LANGUAGES = ["en", "de", "fr"]
SOURCES = ["a"] * 1 + ["b"] * 4 + [None] * 5
CLEAN_DOCS = [
    (
        doc_id,
        generate_text(doc_id, 200, LANGUAGES[doc_id % 3]),
        LANGUAGES[doc_id % 3],
        SOURCES[doc_id % 10],
    )
    for doc_id in range(90)
] + [(90, LONG_TEXT, "en", "b"), (None, generate_text(1002), None, None)]
BAD_DOCS_BY_STAGE = {
    "language_id": [
        (100, None, "en", "a"),
        (101, "", None, "a"),
        (102, "1 2 3", "en", None),
    ],
    "near_dedup": [
        (110, CLEAN_DOCS[0][1], "en", "b"),
        (111, f"{LONG_TEXT} shing", "en", "a"),
        CLEAN_DOCS[1],
    ],
    "decontamination": [
        (
            120,
            f"{generate_text(1003, 300)} {BENCHMARK_TEXT} {generate_text(1004)}",
            "en",
            "a",
        )
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("planted")
    make_df(
        spark, DOCUMENT_SCHEMA, sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)
    ).write.parquet(f"{path}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize("name", BAD_DOCS_BY_STAGE)
def test_filter_stage_drops_only_its_bad_documents(spark, folder, name):
    docs = make_df(spark, DOCUMENT_SCHEMA, CLEAN_DOCS + BAD_DOCS_BY_STAGE[name])
    assert rows(dict(corpus_pipeline.STAGES)[name](spark, docs, folder)) == rows(
        CLEAN_DOCS
    )


def test_language_filter_preserves_unlabelled_corpus(spark, folder):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(1, generate_text(1), None, "a")])
    assert rows(corpus_pipeline.filter_languages(spark, docs, folder)) == rows(docs)


def test_pipeline_mixes_and_shards_only_clean_documents(spark, folder):
    records = collect_records(corpus_pipeline.run(spark, folder))
    copy_counts = Counter(
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in records
    )
    assert set(copy_counts) <= set(CLEAN_DOCS)
    assert {copy_counts[doc] for doc in CLEAN_DOCS if doc[3] == "a"} == {3}
    assert len({(row["shard"], row["slot"]) for row in records}) == len(records)


def test_cli_writes_pipeline_output_partitioned_by_shard(spark, folder, tmp_path):
    corpus_pipeline.main([folder, f"{tmp_path}/shards"])
    expected_df = corpus_pipeline.run(spark, folder)
    assert rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*expected_df.columns)
    ) == rows(expected_df)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input_and_preserves_extra_columns(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    extra_columns = {
        column: lit("mine")
        for column in ("key", "given", "kept", "copies", "fingerprint")
    }
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [*CLEAN_DOCS[:5] * 2, (None,) * 4]
    ).withColumns(extra_columns)
    result_df = stage(spark, docs, folder)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert set(rows(result_df.select(*extra_columns))) == {
        ("mine",) * len(extra_columns)
    }
    assert rows(stage(spark, docs.limit(0), folder)) == []
