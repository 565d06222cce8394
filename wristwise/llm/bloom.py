"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a small table, built and probed by Spark expressions.

Each key hashes to one block of eight 64-bit words and to one bit in each word, so a probe is a single lookup.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from wristwise.session import materialize

WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
BLOCK_BITS = 64 * len(WORD_COLUMNS)
BLOCK_COLUMN = "_bloom_block"


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, key_col: str, bits_per_key: float, max_blocks: int
    ) -> BlockedBloomFilter:
        """Build a filter sized for ``keys``, up to ``max_blocks`` 64-byte blocks. Undersizing only adds false positives."""
        n_blocks = min(
            max(math.ceil(keys.count() * bits_per_key / BLOCK_BITS), 1), max_blocks
        )
        words = [
            bit_or(mask).alias(word)
            for word, mask in zip(WORD_COLUMNS, _bit_masks(key_col))
        ]
        return cls(
            materialize(
                keys.groupBy(_block(key_col, n_blocks).alias(BLOCK_COLUMN)).agg(*words)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true for every key in the filter, and for occasional false positives."""
        joined_df = df.withColumn(BLOCK_COLUMN, _block(key_col, self.n_blocks)).join(
            broadcast(self.blocks), BLOCK_COLUMN, "left"
        )
        bit_checks = (
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(WORD_COLUMNS, _bit_masks(key_col))
        )
        return joined_df.withColumn(
            output_col, coalesce(reduce(and_, bit_checks), lit(False))
        ).drop(BLOCK_COLUMN, *WORD_COLUMNS)


def _block(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(n_blocks))


def _bit_masks(key_col: str) -> list[Column]:
    """Return one single-bit mask per word, derived from successive six-bit fields of a second hash."""
    second_hash = xxhash64(lit(1), key_col)
    bit_positions = (
        shiftrightunsigned(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(WORD_COLUMNS))
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
