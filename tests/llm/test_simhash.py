"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from roadcast.llm import hamming, queries
from roadcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_text
from tests.support import make_df, rows


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_brute_force():
    for text in [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        generate_text(1),
        generate_text(2, 40_000),
    ]:
        assert fingerprint(text and text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", range(6))
def test_spanning_edges_yield_same_components_as_all_pairs_within_radius(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(hamming, "VARIANTS_PER_BUCKET", 20_000)
    rng = random.Random(radius)
    fingerprints = set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        for n_flips in (0, rng.choice([radius, radius + 1])):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            )
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(50, 64), 5)) for _ in range(40)
    }
    signed_fingerprints = sorted(value - (value >> 63 << 64) for value in fingerprints)

    fingerprints_df = make_df(spark, "fingerprint BIGINT", zip(signed_fingerprints * 2))
    edges = rows(hamming.find_spanning_edges(fingerprints_df, radius))
    close_pairs = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert len(edges) == len(set(edges)) and set(edges) <= set(close_pairs)
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, close_pairs)


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir, corpus):
    texts = corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, close_pairs
        ).items()
    ]
    actual_df = queries.near_duplicates(spark, corpus_dir).drop("component_size")
    assert rows(actual_df) == rows(expected) and close_pairs


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    unique_text = generate_text(2)
    duplicate_text = generate_text(3)
    null_id_text = generate_text(4)
    values = [
        (5, long_text, "a"),
        (4, f"{long_text} postscript", "b"),
        (None, long_text.upper(), "c"),
        *[(100 + i, long_text, "d") for i in range(500)],
        (5, unique_text, "e"),
        *[(6, duplicate_text, "f")] * 3,
        *[(None, null_id_text, "g")] * 2,
        (8, None, "h"),
        (7, " ", "i"),
    ]
    docs = make_df(spark, f"{TEXT_SCHEMA}, note STRING", values)
    assert rows(drop_near_duplicates(docs).select("note")) == list(zip("befgi"))
    groups_df = (
        near_duplicate_groups(docs).groupBy("component_id", "component_size").count()
    )
    assert rows(groups_df) == [
        (4, 503, 503),
        (5, 1, 1),
        (6, 3, 3),
        (7, 2, 2),
        (None, 2, 2),
    ]
