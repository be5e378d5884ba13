"""Test quality metrics against known values and SQL, scores against brute force and held-out labels."""

import math
import re
import struct
from collections import Counter
from itertools import zip_longest

import pytest
from xxhash import xxh64_intdigest

from roadcast.llm import queries, queries_sql
from roadcast.llm.quality import MAX_BUCKETS, score_quality
from tests.llm.support import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, collect_records, rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_hash_buckets(text: str, n_buckets: int) -> list[int]:
    """Return unigram and bigram hash buckets. As in Spark, each value's hash seeds the next."""
    tokens = [token.encode() for token in re.findall(r"\w+|[^\w\s]+", text)]
    hashes = []
    for token, next_token in zip_longest(tokens, tokens[1:]):
        unigram_hash = xxh64_intdigest(token, 42)
        bigram_hash = xxh64_intdigest(struct.pack("<i", 0), unigram_hash)
        bigram_hash = (
            xxh64_intdigest(next_token, bigram_hash) if next_token else bigram_hash
        )
        hashes += [unigram_hash, 0 if token == next_token else bigram_hash]
    return [(value - (value >> 63 << 64)) % n_buckets for value in hashes]


def test_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    docs = make_documents_df(
        spark,
        [
            None,
            " \n ",
            "é\U0001f600 <b>\nx\n\nx\n x\n\nx",
            f"{eight_words} between {eight_words} after",
            "ho " * 8,
            "ho " * 9,
            f"{eight_words} i {generate_text(1, 42)} {eight_words} i",
            f"{eight_words} i {generate_text(1, 41)} {eight_words} i",
        ],
    )
    metrics = collect_sorted_by_id(score_quality(docs, docs), *METRIC_COLUMNS)
    assert metrics[:6] == [
        (0, 0, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
        (6, 9, 2, 2, 0, True),
        (18, 28, 0, 0, 16, True),
        (8, 16, 0, 0, 0, True),
        (9, 18, 0, 0, 9, True),
    ]
    at_threshold, above_threshold = [(row[0], *row[4:]) for row in metrics[6:]]
    assert (at_threshold, above_threshold) == ((60, 18, False), (59, 18, True))


def test_metrics_match_sql(spark, corpus_dir, corpus):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    assert_rows_equal(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        corpus.sql(queries_sql.QUALITY_MEASURES),
    )


def test_scores_match_brute_force_regardless_of_partitioning(spark):
    trusted_texts = [generate_text(seed) for seed in range(30)]
    texts = trusted_texts + [
        generate_text(seed).upper().replace(" ", "!! ") for seed in range(30, 40)
    ]
    raw_counts, trusted_counts = (
        Counter(b for t in dataset for b in reference_hash_buckets(t, 97))
        for dataset in (texts, trusted_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    ratios = [
        [
            (trusted_counts[b] + 4) / (raw_counts[b] * scale + 4)
            for b in reference_hash_buckets(t, 97)
        ]
        for t in texts
    ]
    expected = [
        sum(map(math.log, doc_ratios)) / len(doc_ratios) for doc_ratios in ratios
    ]

    docs = make_documents_df(spark, texts)
    baseline, repartitioned = (
        collect_sorted_by_id(
            score_quality(df, make_documents_df(spark, trusted_texts), buckets=97),
            "score",
            "kept",
        )
        for df in (docs, docs.repartition(7))
    )
    assert baseline == repartitioned
    assert [score for score, _ in baseline] == pytest.approx(expected, abs=1e-6)
    assert [kept for _, kept in baseline] == [True] * 30 + [False] * 10


def test_scoring_does_not_shuffle_or_join_documents(spark):
    docs = make_documents_df(spark, [generate_text(1), generate_text(2), None])
    filtered_df = score_quality(docs, docs).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert collect_sorted_by_id(filtered_df, "text") == [
        generate_text(1),
        generate_text(2),
    ]


@pytest.mark.parametrize("buckets", [0, MAX_BUCKETS + 1])
def test_rejects_out_of_range_bucket_count(spark, buckets):
    docs = make_documents_df(spark, [generate_text(1)])
    with pytest.raises(ValueError, match="buckets"):
        score_quality(docs, docs, buckets=buckets)


def test_consecutive_repeated_words_pass_base_rules_but_fail_on_score(spark):
    trusted_texts = [generate_text(seed) for seed in range(200)]
    repetitive_texts = [
        " ".join(word for word in text.split()[:9] for _ in range(7))
        for text in trusted_texts[:5]
    ]
    scored_df = score_quality(
        make_documents_df(spark, trusted_texts + repetitive_texts),
        make_documents_df(spark, trusted_texts),
    )
    results = collect_sorted_by_id(scored_df, "base_failed", "kept")
    assert results == [(False, True)] * 200 + [(False, False)] * 5


def test_predicts_held_out_labels(spark, samples_dir):
    docs, labels_df = (
        queries.read_table(spark, f"{samples_dir}/sf0.01", name)
        for name in ("documents", "labels")
    )
    trusted_df = docs.join(
        labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    held_out_df = score_quality(docs, trusted_df).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(held_out_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[1, True] > 100
    )
    assert (
        confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_falls_back_to_base_rules_without_trusted_text(spark):
    docs = make_df(
        spark,
        TEXT_SCHEMA,
        [(None, generate_text(1)), (None, "short"), (1, None), (1, generate_text(2))],
    )
    records = collect_records(score_quality(docs, docs.limit(0)))
    assert {row["text"]: (row["score"], row["kept"]) for row in records} == {
        generate_text(1): (0, True),
        "short": (0, False),
        None: (None, False),
        generate_text(2): (0, True),
    }
