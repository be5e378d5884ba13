"""A blocked Bloom filter stored with one row per block, built and probed entirely in Spark."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from roadcast.functions.sql import Sql, aggregate
from roadcast.workspace import materialize

# A block is one cache line. At 32 values per block, the false positive rate is about 0.1%.
WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
VALUES_PER_BLOCK = 32
MAX_BLOCKS = 2**20

_WORD_COLUMNS = [f"word_{i}" for i in range(WORDS_PER_BLOCK)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter in which a value sets one bit per word of one block, so a probe is one lookup."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from a column's values. The input is scanned twice.

        The filter has at most `max_blocks` rows of 64 bytes, so it is safe to broadcast. Exceeding
        its capacity raises the false positive rate but never causes false negatives.
        """
        n_blocks = min(max_blocks, max(1, math.ceil(df.count() / VALUES_PER_BLOCK)))
        word_exprs = [
            f"bit_or({mask}) AS {word}"
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
        ]
        blocks_df = aggregate(
            df, [f"{_block_index(column, n_blocks)} AS block"], *word_exprs
        )
        return cls(materialize(blocks_df), n_blocks)

    def probe(self, df: DataFrame, column: str) -> DataFrame:
        """Add `possible_hit`, which is false only for values definitely not in the filter."""
        join_condition = expr(f"block = {_block_index(column, self.n_blocks)}")
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0"
            for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
        )
        return df.join(broadcast(self.blocks), join_condition, "left").selectExpr(
            *df.columns, f"coalesce({all_bits_set}, false) AS possible_hit"
        )


def _block_index(value: Sql, n_blocks: int) -> Sql:
    return f"pmod(xxhash64({value}), {n_blocks})"


def _bit_masks(value: Sql) -> list[Sql]:
    """Return a single-bit mask per word, selected by successive 6-bit slices of a second hash."""
    return [
        f"shiftleft(1L, int(shiftright(xxhash64(1, {value}), {6 * i}) & 63))"
        for i in range(WORDS_PER_BLOCK)
    ]
