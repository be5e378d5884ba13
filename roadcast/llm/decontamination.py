"""Find documents that contain a benchmark item, even if it is fragmented or reordered.

Documents and items are joined on seeds, the hashes of `min_match` consecutive tokens. Pairs that
share enough seeds go through string tiling, and an item counts as leaked if tiles cover enough of
it. The steps before tiling only prune pairs that cannot reach the coverage threshold.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from roadcast.functions.sql import aggregate, compute_once
from roadcast.llm.bloom import BlockedBloomFilter
from roadcast.llm.rows import KEY, join_sparse_lookup, pack_columns, unpack_columns
from roadcast.llm.text import to_valid_utf8, make_arrow_udf, limit_arrow_batch_size
from roadcast.llm.tiling import IndexedDocument, RollingHashes, Tile
from roadcast.operators.joins import join_lookup
from roadcast.workspace import materialize, get_parallelism

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Kana and Han are written without spaces, so each such character is a token.
_CJK_RANGES = r"\u3040-\u30FF\u3400-\u9FFF"
_TOKEN_PATTERN = re.compile(rf"[^\W{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag whether each row of `docs` contains a benchmark item `(item_id, text)`.

    Tokens are lowercased runs of letters and digits. A document is `contaminated` if tiles of at
    least `min_match` tokens cover `min_coverage` or more of some item's tokens. `n_items` counts
    such items. `item_id`, `coverage` and `tiles` describe the item with the highest coverage, with
    ties broken by lowest id, and are null for a clean document.

    Null and empty texts are clean, and items with fewer than `min_match` tokens never match. Items
    are deduplicated by text, keeping the lowest id. Duplicate rows get the same result.
    """
    leaks_df = aggregate(
        _find_contaminated_pairs(docs, benchmark, min_match, min_coverage),
        ["key"],
        "count(*) AS n_items",
        "min(struct(-coverage AS rank, item_id, coverage, tiles)) AS best",
    )
    return unpack_columns(
        join_sparse_lookup(pack_columns(docs, KEY), leaks_df, "left"),
        contaminated="best IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        item_id="best.item_id",
        coverage="best.coverage",
        tiles="best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, unchanged."""
    contaminated_keys_df = (
        _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
        .select("key")
        .distinct()
    )
    return unpack_columns(
        join_sparse_lookup(pack_columns(docs, KEY), contaminated_keys_df, "left_anti")
    )


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each pair of document `key` and `item_id` whose `tiles` reach `min_coverage`."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    items_df = materialize(
        aggregate(
            benchmark, ["text AS item_text"], "min(item_id) AS item_id"
        ).withColumn("item", monotonically_increasing_id())
    )
    texts_df = docs.selectExpr(KEY, "text")
    with limit_arrow_batch_size(docs.sparkSession):
        pairs_df = materialize(
            _find_candidate_pairs(texts_df, items_df, min_match, min_coverage)
        )
    candidate_docs_df = join_sparse_lookup(
        texts_df, pairs_df.select("key").distinct(), "left_semi"
    )
    candidate_items_df = join_lookup(pairs_df, items_df, "item").withColumnRenamed(
        "item_text", "text"
    )
    # Sort each document directly before its candidate items, so its text is sent only once, even if
    # it contains the whole benchmark.
    interleaved_df = (
        candidate_docs_df.distinct()
        .unionByName(candidate_items_df, allowMissingColumns=True)
        .withColumn("text", to_valid_utf8("text"))
        .repartition(get_parallelism(docs.sparkSession), "key")
        .sortWithinPartitions("key", asc_nulls_first("item"))
    )
    output_schema = interleaved_df.drop("text").schema.add(
        "tiles", from_arrow_type(_TILES_TYPE)
    )
    n_covered_tokens = "aggregate(tiles, 0, (total, tile) -> total + tile.length)"
    return (
        interleaved_df.mapInArrow(
            partial(_compute_tile_batches, min_match=min_match), output_schema
        )
        .selectExpr(
            "key",
            "item_id",
            "tiles",
            compute_once(coverage=f"{n_covered_tokens} / n_tokens"),
        )
        .where(f"coverage >= {min_coverage}D")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return pairs that could reach `min_coverage`, given at most `min_match` tokens per seed."""
    item_seeds_df = materialize(
        _select_distinctive_seeds(items, min_match, min_coverage)
    )
    doc_seeds_df = texts.select(
        "key", _seeds("text", min_match, distinct=True).alias("seeds")
    )
    bloom_hits_df = (
        BlockedBloomFilter.of(item_seeds_df, "seed")
        .probe(doc_seeds_df.selectExpr("key", "explode_outer(seeds) AS seed"), "seed")
        .where("possible_hit")
    )
    overlap_df = aggregate(
        join_lookup(bloom_hits_df, item_seeds_df, "seed"),
        ["key", "item", "n_tokens", "n_granted"],
        "count(*) AS n_seeds",
    )
    can_reach_coverage = (
        f"(n_granted + {min_match} * n_seeds) / n_tokens >= {min_coverage}D"
    )
    return overlap_df.where(can_reach_coverage).select("key", "item", "n_tokens")


def _select_distinctive_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds, excluding boilerplate such as "which of the following is true".

    Joining on boilerplate would pair every item with every document that uses the phrase. An item's
    most frequent seeds are therefore dropped, provided they cannot reach `min_coverage` alone. Any
    leak still shares a remaining seed, and the `n_granted` tokens covered by the dropped seeds are
    assumed to match.
    """
    seeds_df = materialize(
        items.select(
            "item", posexplode(_seeds("item_text", min_match)).alias("start", "seed")
        )
    )
    seed_counts_df = join_lookup(
        seeds_df, aggregate(seeds_df, ["seed"], "count(*) AS uses"), "seed"
    )
    per_item_df = aggregate(
        seed_counts_df,
        ["item"],
        "sort_array(collect_list(struct(start, seed, uses))) AS seeds",
    ).selectExpr("*", f"size(seeds) + {min_match - 1} AS n_tokens")

    covering_seeds = (
        f"slice(seeds, greatest(token - {min_match - 1}, 1), least(token, {min_match}))"
    )
    token_uses = (
        f"transform(sequence(1, n_tokens), token -> array_max({covering_seeds}.uses))"
    )
    n_required_tokens = f"greatest(int(floor({min_coverage}D * n_tokens)), 1)"
    return (
        per_item_df.selectExpr(
            "*", compute_once(token_uses=f"sort_array({token_uses}, false)")
        )
        .selectExpr("*", f"element_at(token_uses, {n_required_tokens}) AS max_uses")
        .selectExpr("*", "array_position(token_uses, max_uses) - 1 AS n_granted")
        .selectExpr(
            "item",
            "n_tokens",
            "n_granted",
            "explode(filter(seeds, each -> each.uses <= max_uses).seed) AS seed",
        )
    )


def _seeds(text_column: str, min_match: int, distinct: bool = False) -> Column:
    def compute_seeds(text: str | None) -> np.ndarray:
        seeds = RollingHashes(_tokens(text)).windows(min_match).view(np.int64)
        return np.unique(seeds) if distinct else seeds

    return make_arrow_udf(compute_seeds, pa.list_(pa.int64()))(
        to_valid_utf8(text_column)
    )


def _compute_tile_batches(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with each item's `tiles` in the preceding document (null for document rows)."""
    for batch in batches:
        tiles = []
        for text, item in zip(batch["text"], batch["item"]):
            tokens = _tokens(text.as_py())
            if not item.is_valid:
                doc = IndexedDocument(tokens, min_match)
            tiles.append(sorted(doc.tiles(tokens)) if item.is_valid else None)
        yield batch.drop_columns("text").append_column(
            "tiles", pa.array(tiles, _TILES_TYPE)
        )


def _tokens(text: str | None) -> np.ndarray:
    tokens = _TOKEN_PATTERN.findall((text or "").lower())
    return np.fromiter(
        map(xxh64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    )
