"""SimHash near-duplicate detection: texts sharing most shingles differ in few fingerprint bits."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from roadcast.functions.sql import aggregate
from roadcast.llm.hamming import find_spanning_edges
from roadcast.llm.rows import KEY, join_sparse_lookup, pack_columns, unpack_columns
from roadcast.llm.text import make_arrow_udf, limit_arrow_batch_size
from roadcast.operators.components import connected_components
from roadcast.operators.joins import join_lookup
from roadcast.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_HASHES_PER_STEP = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `component_size` for every row.

    Fingerprints within Hamming distance `max_distance` are linked into connected components. A
    component's ID is its smallest `doc_id`, and is null only if all of its IDs are null.

    Texts with no words, including nulls, have fingerprint 0 and so are duplicates of each other.
    Each distinct fingerprint is searched once, so exact duplicates add no search cost. Duplicate
    input rows are preserved in the output.
    """
    return _cluster_documents(docs, shingle_words, max_distance).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest ID.

    Ties on ID are broken by row content, so the result is deterministic.
    """
    clustered = materialize(
        _cluster_documents(docs, shingle_words, max_distance).where(
            "component_size > 1"
        )
    )
    keys_to_drop = clustered.where("key != leader").select("key")
    leader_counts = aggregate(
        clustered.where("key = leader"), ["key"], "count(*) AS n_rows"
    )
    tied_keys = leader_counts.where("n_rows > 1").select("key")

    rows = pack_columns(docs, KEY)
    unique_rows = join_sparse_lookup(
        rows, keys_to_drop.union(tied_keys).distinct(), "left_anti"
    )
    deduplicated_ties = aggregate(
        join_sparse_lookup(rows, tied_keys, "left_semi"),
        ["key"],
        "min_by(given, xxhash64(to_json(given))) AS given",
    )
    return unpack_columns(unique_rows.unionByName(deduplicated_ties))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64 hashes.

    Tied bits are 0. ASCII letters are lowercased, and every occurrence of a shingle counts. A text
    with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = (text or b"").lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `component_size` and representative (`leader`)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_arrow_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    with limit_arrow_batch_size(docs.sparkSession):
        fingerprints = materialize(
            docs.select(
                expr(KEY),
                fingerprint_udf(col("text").cast("binary")).alias("fingerprint"),
            )
        )
    node_components = materialize(
        connected_components(find_spanning_edges(fingerprints, max_distance))
    )
    members = join_lookup(
        fingerprints, node_components, expr("fingerprint = node"), "left"
    ).selectExpr("key", "fingerprint", "coalesce(component, fingerprint) AS component")
    components = aggregate(
        members,
        ["component"],
        "min(struct(key.doc_id IS NULL, key)).key AS leader",
        "count(*) AS component_size",
    )
    return join_lookup(members, components, "component")
