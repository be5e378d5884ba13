"""Helpers for passing input columns through an operator and joining results back to the input."""

import json
from collections.abc import Iterable, Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, from_json, inline, lit

from roadcast.functions.sql import Sql, aggregate
from roadcast.llm.bloom import BLOCK_BYTES, BlockedBloomFilter
from roadcast.operators.joins import clear_partitioning
from roadcast.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# Null-safe document join key: unlike a bare id, the struct equals itself when the id is null.
KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text)) AS key"


def pack_columns(df: DataFrame, *extra_exprs: Sql) -> DataFrame:
    """Pack the input columns into a `given` struct to avoid name collisions with `extra_exprs`."""
    return df.selectExpr("struct(*) AS given", *extra_exprs)


def unpack_columns(df: DataFrame, **results: Sql) -> DataFrame:
    """Unpack the `given` struct and append `results`, replacing any columns of the same name."""
    names = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in results
    ]
    input_columns = [col("given")[name].alias(name) for name in names]
    return df.select(
        *input_columns, *(F.expr(expr).alias(name) for name, expr in results.items())
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if small enough, to avoid shuffling the texts.

    Tables larger than `MAX_BROADCAST_BYTES` fall back to a shuffle join, in which adaptive query
    execution can split hot keys.
    """
    table = materialize(table)
    return broadcast(table) if _is_broadcastable(table) else clear_partitioning(table)


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, how: Literal["left", "left_semi", "left_anti"]
) -> DataFrame:
    """Join on `key` to a lookup table that matches only some rows, avoiding a shuffle of the rest.

    If the table is too large to broadcast, a Bloom filter within the same size limit is used
    instead, and only possible matches are shuffled. The result does not depend on the limit.
    """
    lookup = materialize(lookup)
    if _is_broadcastable(lookup):
        return df.join(broadcast(lookup), "key", how)
    max_blocks = MAX_BROADCAST_BYTES // BLOCK_BYTES
    if not max_blocks:
        return df.join(clear_partitioning(lookup), "key", how)
    probed = BlockedBloomFilter.of(lookup, "key", max_blocks).probe(df, "key")
    joined = probed.where("possible_hit").join(clear_partitioning(lookup), "key", how)
    if how != "left_semi":
        joined = joined.unionByName(
            probed.where("NOT possible_hit"), allowMissingColumns=True
        )
    return joined.drop("possible_hit")


def add_duplicate_ordinals(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add `ordinal`: a zero-based row number per `key` in `duplicate_keys`, and 0 for other rows.

    Rows are numbered within each partition and offset by the counts of earlier partitions, which
    tolerates any key skew. They are checkpointed so the numbering is stable across task retries.
    """
    duplicate_keys = materialize(duplicate_keys)
    if duplicate_keys.isEmpty():
        return df.selectExpr("*", "0L AS ordinal")
    duplicates = materialize(
        join_sparse_lookup(df, duplicate_keys, "left_semi")
        .sortWithinPartitions("key")
        .selectExpr(
            "*",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS serial",
        )
    )
    counts = aggregate(
        duplicates, ["key", "task"], "count(*) AS n", "min(serial) AS lowest"
    )
    offsets = counts.selectExpr(
        "key",
        "task",
        "sum(n) OVER (PARTITION BY key ORDER BY task) - n - lowest AS shift",
    )
    return (
        duplicates.join(broadcast_if_small(offsets), ["key", "task"])
        .selectExpr(*df.columns, "serial + shift AS ordinal")
        .unionByName(
            join_sparse_lookup(df, duplicate_keys, "left_anti").selectExpr(
                "*", "0L AS ordinal"
            )
        )
    )


def literal_table(
    spark: SparkSession, schema: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a small DataFrame embedded in the query plan, so reading it starts no Python worker."""
    values = from_json(lit(json.dumps(list(records))), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(values))


def literal_array(values: Iterable[str | int], element_type: str) -> Sql:
    """Build an array expression that is parsed as a single literal, regardless of its length.

    Values must not contain commas or quotes.
    """
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def _is_broadcastable(table: DataFrame) -> bool:
    [size_bytes] = table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES
