"""Split a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Splitters are computed from exact byte counts rather than a sample. Counting only needs a small
table of keys and sizes, so the texts themselves are shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadcast.functions.sql import Sql, aggregate, compute_once
from roadcast.llm.rows import (
    literal_array,
    literal_table,
    add_duplicate_ordinals,
    pack_columns,
    unpack_columns,
)
from roadcast.workspace import materialize, get_parallelism

TOLERANCE = 0.001
GROUP_TOLERANCE = 0.02

# Text length in bytes, plus one for a separator.
_SIZE_EXPR = "coalesce(bigint(octet_length(text)), 0) + 1 AS size"
# Keys are hex strings. The first pass probes 4,096 boundaries, later passes 16 per unresolved
# splitter.
_INITIAL_PREFIX_DIGITS = 3
_HASH_DIGITS = 16
# Splitters within a shard only balance work across tasks, so they get a looser tolerance.
_PART_TOLERANCE = 0.25


class _Splitter(NamedTuple):
    """A partition boundary with the cumulative byte and row counts of all smaller keys."""

    key: str
    bytes_below: int
    rows_below: int


class _Bin(NamedTuple):
    """A histogram bin from `low` to `high`, covering every key with their common prefix."""

    low: str
    high: str
    bytes_below: int = 0
    rows_below: int = 0
    n_bytes: int = 0
    n_rows: int = 0

    def edge_nearest(self, target: int) -> _Splitter:
        if 2 * (target - self.bytes_below) <= self.n_bytes:
            return _Splitter(self.low, self.bytes_below, self.rows_below)
        upper_bound = self.high + "+"
        return _Splitter(
            upper_bound, self.bytes_below + self.n_bytes, self.rows_below + self.n_rows
        )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    by: Sequence[str] = ("text", "doc_id"),
    tolerance: float = TOLERANCE,
    group_tolerance: float = GROUP_TOLERANCE,
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 1), `shard` and `slot` (zero-based position within the shard).

    Rows are ordered by the hashes of the `by` columns, which mixes sources well. Each boundary is
    within `tolerance` times the shard size of its ideal offset, or as close as whole rows allow.
    Rows with the same value in the first column (the text, by default) form a group. A boundary
    shifts by up to `group_tolerance` to keep a group in one shard; larger groups are split.

    Each shard is sorted in multiple partitions to maintain parallelism when there are few shards;
    this does not affect the result. A null text has size 1. Rows that match on all `by` columns are
    adjacent, and are split like any other group if there are too many. If there are too few rows,
    some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = " || ".join(_to_padded_hex(f"xxhash64(`{name}`)") for name in by)
    parts_per_shard = math.ceil(get_parallelism(docs.sparkSession) / n_shards)
    rows = pack_columns(docs, _SIZE_EXPR, compute_once(key=key))
    splitters, tied_keys = _find_splitters(
        rows, n_shards, parts_per_shard, tolerance, group_tolerance
    )
    if tied_keys:
        rows = _salt_tied_keys(rows, tied_keys)
        splitters, _ = _find_splitters(
            rows, n_shards, parts_per_shard, tolerance, group_tolerance
        )
    slot_offsets = [
        splitter.rows_below - splitters[part - part % parts_per_shard].rows_below
        for part, splitter in enumerate(splitters)
    ]
    part_expr = _floor_index([splitter.key for splitter in splitters], "key")
    partitioned = rows.selectExpr("*", f"{part_expr} AS part").repartitionById(
        len(splitters), "part"
    )
    index_in_part = "row_number() OVER (PARTITION BY part ORDER BY key) - 1"
    return unpack_columns(
        partitioned,
        size="size",
        shard=f"int(part DIV {parts_per_shard})",
        slot=f"{literal_array(slot_offsets, 'BIGINT')}[part] + {index_in_part}",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory without another shuffle.

    Each `shard=<n>` directory holds Parquet files that are in slot order when sorted by file name.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_splitters(
    rows: DataFrame,
    n_shards: int,
    parts_per_shard: int,
    tolerance: float,
    group_tolerance: float,
) -> tuple[list[_Splitter], set[str]]:
    """Return each partition's lower bound, and the duplicate keys that prevented a balanced split.

    Each pass refines the bins around the splitters that are still out of tolerance.
    """
    n_parts = n_shards * parts_per_shard
    sizes = materialize(rows.select("key", "size"))
    bins = _compute_histogram(sizes, [_Bin("", "G")], _INITIAL_PREFIX_DIGITS)
    if not bins:
        return [_Splitter("", 0, 0)] * n_parts, set()
    total_bytes = sum(bin_.n_bytes for bin_ in bins)

    def get_max_deviation(part: int, target_bin: _Bin) -> float:
        if part % parts_per_shard:
            return _PART_TOLERANCE * total_bytes / n_parts
        is_single_group = (
            target_bin.low[:_HASH_DIGITS] == target_bin.high[:_HASH_DIGITS]
        )
        return (
            max(tolerance, group_tolerance * is_single_group) * total_bytes / n_shards
        )

    splitters = {0: _Splitter("", 0, 0)}
    tied_keys = set()
    while bins:
        bins_to_refine = set()
        for part in set(range(n_parts)) - set(splitters):
            target = total_bytes * part // n_parts
            target_bin = bins[
                bisect_right(bins, target, key=lambda bin_: bin_.bytes_below) - 1
            ]
            edge = target_bin.edge_nearest(target)
            if (
                abs(edge.bytes_below - target) <= get_max_deviation(part, target_bin)
                or target_bin.n_rows == 1
            ):
                splitters[part] = edge
            elif target_bin.low == target_bin.high:
                splitters[part] = edge
                tied_keys.add(target_bin.low)
            else:
                bins_to_refine.add(target_bin)
        bins = (
            _compute_histogram(sizes, sorted(bins_to_refine), digits=1)
            if bins_to_refine
            else []
        )
    return (
        _clamp_to_shard_bounds(
            [splitters[part] for part in range(n_parts)], parts_per_shard
        ),
        tied_keys,
    )


def _salt_tied_keys(rows: DataFrame, tied_keys: set[str]) -> DataFrame:
    """Append an ordinal to every key so that rows sharing one of `tied_keys` get unique keys."""
    keys = literal_table(
        rows.sparkSession, "key STRING", ({"key": key} for key in tied_keys)
    )
    salted_key = f"key || {_to_padded_hex('ordinal')} AS key"
    return add_duplicate_ordinals(rows, keys).selectExpr("given", "size", salted_key)


def _clamp_to_shard_bounds(
    splitters: list[_Splitter], parts_per_shard: int
) -> list[_Splitter]:
    """Clamp splitters to their shard's bounds, which may shift by more than a partition's width."""
    bounds = [*splitters[::parts_per_shard], max(splitters)]
    return [
        min(
            max(splitter, bounds[part // parts_per_shard]),
            bounds[part // parts_per_shard + 1],
        )
        for part, splitter in enumerate(splitters)
    ]


def _compute_histogram(
    sizes: DataFrame, parents: list[_Bin], digits: int
) -> list[_Bin]:
    """Count bytes and rows in each parent bin, grouped by the digits after its common prefix."""
    lows = [bin_.low for bin_ in parents]
    highs = [bin_.high for bin_ in parents]
    prefix_lengths = [len(commonprefix(bounds)) + digits for bounds in zip(lows, highs)]
    in_range = sizes.selectExpr(
        "*", compute_once(parent=_floor_index(lows, "key"))
    ).where(f"key <= get({literal_array(highs, 'STRING')}, parent)")
    counts = aggregate(
        in_range,
        [
            "parent",
            f"left(key, {literal_array(prefix_lengths, 'INT')}[parent]) AS prefix",
        ],
        "min(key) AS low",
        "max(key) AS high",
        "sum(size) AS n_bytes",
        "count(*) AS n_rows",
    )
    offsets = [(bin_.bytes_below, bin_.rows_below) for bin_ in parents]
    bins = []
    for parent, _, low, high, n_bytes, n_rows in sorted(counts.collect()):
        bins.append(_Bin(low, high, *offsets[parent], n_bytes, n_rows))
        offsets[parent] = (bins[-1].bytes_below + n_bytes, bins[-1].rows_below + n_rows)
    return bins


def _floor_index(bounds: list[str], key: Sql) -> Sql:
    """Build a SQL binary search for the index of the last sorted bound <= `key`, or -1 if none."""
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]
    can_advance = f"get({literal_array(bounds, 'STRING')}, found + step) <= {key}"
    advance = f"(found, step) -> if({can_advance}, found + step, found)"
    return f"aggregate({literal_array(steps, 'INT')}, -1, {advance})"


def _to_padded_hex(number: Sql) -> Sql:
    return f"lpad(hex({number}), {_HASH_DIGITS}, '0')"
