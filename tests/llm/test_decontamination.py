"""Tests for greedy tiling and contamination detection against a brute-force reference."""

import random
from itertools import batched, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadcast.llm import decontamination, queries
from roadcast.llm.decontamination import drop_contaminated, find_contamination
from roadcast.llm.tiling import IndexedDocument, greedy_tiles
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    TEXT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import make_df, rows

TOKEN_LISTS = st.lists(st.integers(0, 3), max_size=30)


def reference_greedy_tiling(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_tile = (0, 0, 0)
        for item_start, doc_start in product(range(len(item)), range(len(doc))):
            length = 0
            for item_token, doc_token in zip(item[item_start:], doc[doc_start:]):
                if item_token is None or item_token != doc_token:
                    break
                length += 1
            longest_tile = max(
                longest_tile, (item_start, doc_start, length), key=lambda tile: tile[2]
            )
        item_start, doc_start, length = longest_tile
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = doc[doc_start : doc_start + length] = [
            None
        ] * length
        tiles.append(longest_tile)


@settings(max_examples=300, deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_match):
    expected = reference_greedy_tiling(item, doc, min_match)
    item = np.array(item, np.uint64)
    doc = np.array(doc, np.uint64)
    assert greedy_tiles(item, doc, min_match) == expected
    assert IndexedDocument(doc, min_match).tiles(item) == expected


def test_contamination_matches_hand_computed_results(spark):
    words = generate_text(1, 30).split()
    chunks = [" ".join(chunk) for chunk in batched(words, 5)]
    benchmark_rows = [
        (7, " ".join(words)),
        (3, " ".join(words)),
        (4, "too short"),
        (5, None),
        (6, ""),
    ]
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_text(2, 20_000)} {', '.join(words).upper()}!",
            " filler ".join(reversed(chunks)),
            " ".join(words[:15]),
            " ".join(words[:14]),
            f"{chunks[0]} and again " * 20,
            " filler ".join(" ".join(chunk) for chunk in batched(words, 4)),
            "too short",
            None,
        ],
    )
    result_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, benchmark_rows)
    )
    actual = collect_sorted_by_id(
        result_df, "contaminated", "n_items", "item_id", "coverage", "tiles"
    )
    clean_row = (False, 0, None, None)
    assert [row[:4] for row in actual] == [(True, 1, 3, 1.0)] * 2 + [
        (True, 1, 3, 0.5)
    ] + [clean_row] * 5
    assert actual[0][4] == [{"item_start": 0, "doc_start": 20_000, "length": 30}]
    assert [tile["doc_start"] for tile in actual[1][4]] == [30, 24, 18, 12, 6, 0]


@pytest.mark.parametrize("min_coverage", [0.35, 0.7])
def test_finds_all_matches_when_items_share_phrases(spark, min_coverage):
    rng = random.Random(5)
    phrases = [generate_text(seed, rng.randint(1, 7)).split() for seed in range(25)]
    weights = [1 / rank for rank in range(1, 26)]
    items = [
        sum(rng.choices(phrases, weights, k=rng.randint(2, 5)), []) for _ in range(30)
    ]
    docs = [sum(rng.choices(phrases, k=rng.randint(1, 5)), []) for _ in range(60)]

    def compute_coverage(item, doc):
        return sum(tile[2] for tile in reference_greedy_tiling(item, doc, 3)) / len(
            item
        )

    distinct_items = set(map(tuple, items))
    expected = [
        sum(compute_coverage(item, doc) >= min_coverage for item in distinct_items)
        for doc in docs
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    result_df = find_contamination(
        make_documents_df(spark, map(" ".join, docs)), benchmark_df, 3, min_coverage
    )
    assert collect_sorted_by_id(result_df, "n_items") == expected
    assert 0 in expected and max(expected) > 1


def test_document_containing_whole_benchmark_matches_every_item(spark):
    items = [generate_text(seed, 20) for seed in range(12_000)]
    docs_df = make_documents_df(spark, [" and ".join(reversed(items)), items[5]])
    result_df = find_contamination(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    assert collect_sorted_by_id(result_df, "n_items", "item_id") == [
        (12_000, 0),
        (1, 5),
    ]


def test_shared_template_does_not_cause_join_explosion(spark):
    template = "which of the following statements is true"
    items = [
        (item_id, f"{template} {generate_text(item_id, 20)}") for item_id in range(50)
    ]
    seeds_df = decontamination._select_distinctive_seeds(
        make_df(spark, "item INT, item_text STRING", items), 5, 0.5
    )
    assert rows(seeds_df.groupBy("seed").count().selectExpr("max(count) < 5")) == [
        (True,)
    ]


def test_drop_contaminated_keeps_clean_rows_with_same_id(spark):
    leaked_text = "今天天气很好我们去公园"
    clean_text = generate_text(2)
    docs_df = make_df(
        spark,
        TEXT_SCHEMA,
        [
            (1, f"他说{leaked_text}吧"),
            (1, clean_text),
            (None, leaked_text),
            *[(None, clean_text)] * 2,
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, [(None, leaked_text)])
    )
    assert rows(clean_df) == [(1, clean_text), (None, clean_text), (None, clean_text)]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = make_documents_df(spark, [generate_text(1), None])
    assert rows(
        drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, []))
    ) == rows(docs_df)


def test_finds_all_verbatim_items_in_sample_corpus(spark, corpus_dir, corpus):
    result_df = (
        queries.benchmark_leaks(spark, corpus_dir)
        .where("coverage = 1")
        .select("doc_id")
    )
    expected = corpus.sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert rows(result_df) == rows(expected) != []
