"""Blocked Bloom filters built and probed using only Spark's built-in functions.

Each key sets a few bits within a single 4 KiB block, so a probe costs one lookup in a broadcast table of blocks.
A filter is sized by its number of set bits, up to a fixed limit. Beyond that limit the false positive rate
increases, but there are never false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
)

from claimloom.runtime import IterationCheckpointer

# The size of the bitmaps that ``bitmap_construct_agg`` builds.
BLOCK_BITS = 32_768
BITS_PER_KEY = 3
# Allocating eight bits per set bit gives a false positive rate of about 0.2%.
FILTER_BITS_PER_SET_BIT = 8
# The counting filter is stored sparsely, so it can be large enough to make counter collisions very rare.
COUNTING_BLOCKS = 1 << 32
# Holds 180 million keys at a 0.2% false positive rate, or 700 million at 6%.
MAX_FILTER_BYTES = 512 << 20


def _bit_positions(key_hash: Column) -> list[Column]:
    """Return a key's bit positions within its block, each in a separate segment so that they never collide."""
    segment_bits = BLOCK_BITS // BITS_PER_KEY
    return [
        pmod(F.hash(key_hash, lit(i)), lit(segment_bits)) + i * segment_bits
        for i in range(BITS_PER_KEY)
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes. ``blocks`` is the block count; ``bitmaps`` has one row per non-empty block."""

    bitmaps: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_hash: Column,
        min_count: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> Self:
        """Build a filter of the hashes that occur in at least ``min_count`` rows.

        Each row increments its counters in a distributed counting filter; only the counters are shuffled.
        Counters that reach ``min_count`` become set bits, and the filter is folded into as few blocks as they need.
        """
        checkpointer = IterationCheckpointer()
        block_offset = pmod(key_hash, lit(COUNTING_BLOCKS)) * BLOCK_BITS
        counters = explode(
            array(*(block_offset + pos for pos in _bit_positions(key_hash)))
        ).alias("counter")
        counts = df.select(counters).groupBy("counter").count()
        set_bits = checkpointer.materialize(
            counts.filter(col("count") >= min_count).select("counter")
        )

        # Both block counts are powers of two, so a key's folded block is its hash modulo the number of blocks.
        target_blocks = (
            1 << (set_bits.count() * FILTER_BITS_PER_SET_BIT // BLOCK_BITS).bit_length()
        )
        max_blocks = 1 << max((8 * max_bytes // BLOCK_BITS).bit_length() - 1, 0)
        num_blocks = min(target_blocks, max_blocks)
        # Repartition by block first; otherwise every task would shuffle a nearly empty copy of every bitmap.
        bits_with_block = set_bits.selectExpr(
            "counter", f"(counter div {BLOCK_BITS}) % {num_blocks} AS _block"
        )
        by_block = bits_with_block.repartition("_block").groupBy("_block")
        bitmaps = by_block.agg(
            bitmap_construct_agg(col("counter") % BLOCK_BITS).alias("_bitmap")
        )
        return cls(checkpointer.materialize(bitmaps), num_blocks)

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without shuffling either."""
        bitmaps = broadcast(self.bitmaps)
        in_block = pmod(key_hash, lit(self.blocks)) == col("_block")
        might_contain = reduce(
            and_, map(_is_bit_set, _bit_positions(key_hash)), in_block
        )
        return df.join(bitmaps, might_contain, "left_semi"), df.join(
            bitmaps, might_contain, "left_anti"
        )


def _is_bit_set(place: Column) -> Column:
    byte = substring(col("_bitmap"), shiftright(place, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), place % 8) == 1
