"""A Bloom filter on join keys, built and probed using only column expressions.

This is a split-block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): each key hashes
to one block, stored as a row of a small table, and sets one bit in each of the block's words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.session import BROADCAST_BYTES
from loadbay.staging import stage, unique_name

_WORDS_PER_BLOCK = 8
_BIT_INDEX_WIDTH = 6
_BROADCAST_BLOCK_BYTES = 96

# These loads give false positive rates of about 1 in 1,000 and 1 in 3, respectively.
_WANTED_KEYS_PER_BLOCK = 32
_MOST_KEYS_PER_BLOCK = 128


@dataclass(frozen=True)
class BloomFilter:
    """A filter of `block_count` blocks over the 64-bit `key_hash`. Only non-empty `blocks` are materialized."""

    blocks: DataFrame
    block_count: int
    key_hash: Column

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, key_count: int) -> BloomFilter | None:
        """Build a filter within the session's broadcast limit, or return None if `key_count` keys would saturate it."""
        max_blocks = BROADCAST_BYTES.of(df.sparkSession) // _BROADCAST_BLOCK_BYTES
        block_count = min(
            max_blocks, math.ceil((key_count + 1) / _WANTED_KEYS_PER_BLOCK)
        )
        if key_count >= block_count * _MOST_KEYS_PER_BLOCK:
            return None
        prefix = unique_name("bloom")
        one = F.lit(1).cast("bigint")
        words = [
            F.bit_or(
                F.call_function("shiftleft", one, _position(key_hash, word_idx))
            ).alias(f"{prefix}_{word_idx}")
            for word_idx in range(_WORDS_PER_BLOCK)
        ]
        return cls(
            stage(df.groupBy(_block(key_hash, block_count).alias(prefix)).agg(*words)),
            block_count,
            key_hash,
        )

    def marked(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` that is false only if the row's key is not in the filter. Requires no shuffle."""
        block_col, *word_cols = self.blocks.columns
        bit_checks = [
            F.getbit(word, _position(self.key_hash, index)) == 1
            for index, word in enumerate(word_cols)
        ]
        return (
            df.join(
                F.broadcast(self.blocks),
                _block(self.key_hash, self.block_count) == F.col(block_col),
                "left",
            )
            .withColumn(
                flag_col, F.col(block_col).isNotNull() & reduce(and_, bit_checks)
            )
            .drop(block_col, *word_cols)
        )


def _block(key_hash: Column, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_hash), F.lit(block_count))


def _position(key_hash: Column, word_idx: int) -> Column:
    return (
        F.shiftright(key_hash, word_idx * _BIT_INDEX_WIDTH)
        .bitwiseAND(2**_BIT_INDEX_WIDTH - 1)
        .cast("int")
    )
