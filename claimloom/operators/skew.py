"""Skew-aware joins that keep tasks balanced and bounded at any scale, even with hot keys like a placeholder patient."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.runtime import materialize_unscoped

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 50_000
# Hot keys are tracked by hash bucket, which caps the broadcast table at this many rows however many keys are hot.
HOT_KEY_BUCKETS = 1 << 20
SKEW_STATS_BUCKETS = 1 << 12
WORDS_PER_BLOCK, KEYS_PER_BLOCK = 8, 32
# Caps a broadcast Bloom filter at 512 MiB, reached at 270 million keys. At 700 million, the false positive rate is 10%.
MAX_BLOOM_FILTER_BLOCKS = 1 << 23


@dataclass(frozen=True)
class SkewAwareJoin:
    """Joins a large DataFrame to a lookup without sending all rows of a hot key to one task.

    ``lookup_rows`` is a measured upper bound on the lookup's row count. If it is small, the lookup is broadcast
    to avoid a shuffle. Otherwise the join is salted: each hot key is split across several salt values, and its
    lookup rows are replicated for each of them.

    Key frequencies are counted from ``tally`` once for all joins, or read from its ``weight`` column if it has one
    row per key. They affect only partitioning, never the join result, so a cheap proxy for the joined rows is
    enough, such as their raw source table. ``tally`` can be None if the join key cannot be skewed.
    """

    key: Sequence[str]
    tally: DataFrame | None
    lookup_rows: int | None = None
    rows_per_slice: int = ROWS_PER_SALT
    weight: str | None = None

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
        max_lookup_rows: int | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Join on the key. ``salt_by`` is hashed to salt hot keys and must be deterministic across task retries.

        ``max_lookup_rows`` is a measured bound on this lookup, if tighter than ``lookup_rows``. ``tasks`` sets the
        partition count of a shuffle join; Spark sizes partitions by input alone, even when the join fans out.
        """

        def shuffle_join(
            left: DataFrame, right: DataFrame, key: Sequence[str]
        ) -> DataFrame:
            return sort_merge_join(
                *(
                    side.repartition(tasks, *key) if tasks else side
                    for side in (left, right)
                ),
                key,
                how,
            )

        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A balanced join cannot keep unmatched rows of the lookup: {how}."
            )
        if any(
            bound is not None and bound <= MAX_BROADCAST_ROWS
            for bound in (self.lookup_rows, max_lookup_rows)
        ):
            return df.join(broadcast(lookup), list(self.key), how)
        if self.tally is None or self._hot_cells is None:
            return shuffle_join(df, lookup, self.key)
        num_salts = coalesce("_slices", lit(1))
        salted_df = self._salted(df, pmod(F.hash(salt_by), num_salts))
        replicated_lookup = self._salted(
            lookup, explode(sequence(lit(0), num_salts - 1))
        )
        return shuffle_join(salted_df, replicated_lookup, [*self.key, "_salt"]).drop(
            "_salt"
        )

    @cached_property
    def _hot_cells(self) -> DataFrame | None:
        """The salt count for each hash bucket containing a hot key, sized for its most frequent key."""
        hashed = self.tally.withColumn("_hashed", xxhash64(*self.key))
        if self.weight:
            hot_keys = hashed.selectExpr("_hashed", f"{self.weight} AS count").filter(
                col("count") > self.rows_per_slice
            )
        else:
            hot_keys = materialize_unscoped(
                hashed.groupBy("_hashed")
                .count()
                .filter(col("count") > self.rows_per_slice)
            )
        num_salts = (
            ceil(F.max("count") / self.rows_per_slice).cast("int").alias("_slices")
        )
        return (
            None
            if hot_keys.isEmpty()
            else hot_keys.groupBy(
                pmod("_hashed", lit(HOT_KEY_BUCKETS)).alias("_cell")
            ).agg(num_salts)
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn(
            "_cell", pmod(xxhash64(*self.key), lit(HOT_KEY_BUCKETS))
        )
        with_salt_counts = bucketed.join(broadcast(self._hot_cells), "_cell", "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))


class KeySkewStats(NamedTuple):
    """A table's total row count and the row count of its largest key hash bucket."""

    rows: int = 0
    fullest_cell: int = 0


def tally_keys(tables: Sequence[DataFrame], key: Sequence[str]) -> list[KeySkewStats]:
    """Compute key skew statistics for each table in a single pass over all of them."""
    bucket = pmod(xxhash64(*key), lit(SKEW_STATS_BUCKETS)).alias("cell")
    bucketed = union_all(
        df.select(lit(table_index).alias("place"), bucket)
        for table_index, df in enumerate(tables)
    )
    totals = (
        bucketed.groupBy("place", "cell")
        .count()
        .groupBy("place")
        .agg(F.sum("count"), F.max("count"))
    )
    stats_by_table = {
        table_index: KeySkewStats(*counts) for table_index, *counts in totals.collect()
    }
    return [
        stats_by_table.get(table_index, KeySkewStats())
        for table_index in range(len(tables))
    ]


def spreads_evenly(
    df: DataFrame, key: Sequence[str], tasks: int, stats: KeySkewStats | None = None
) -> bool:
    """Return whether no key would double a task's load, given ``tasks`` tasks. ``stats`` is computed if omitted."""
    stats = tally_keys([df], key)[0] if stats is None else stats
    excess_rows = stats.fullest_cell - stats.rows // SKEW_STATS_BUCKETS
    return excess_rows <= max(ROWS_PER_SALT, stats.rows // max(tasks, 2))


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    key_count: int | None = None,
    how: str = "left_semi",
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    The keys are broadcast as a split-block Bloom filter: each key sets one bit in every word of one block. The filter
    is sized from ``key_count``, which is computed if omitted, for a false positive rate of about 0.1%. Null keys
    compare equal. With ``how`` set to ``left_anti``, the result is exactly the rows that the filter rejects.
    """
    key_count = keys_df.count() if key_count is None else key_count
    num_blocks = min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOOM_FILTER_BLOCKS)
    key_sql = ", ".join(key)
    hash_exprs = [
        f"pmod(xxhash64({key_sql}), {num_blocks}) AS _block",
        f"xxhash64(1, {key_sql}) AS _bits",
    ]
    bit_masks = {
        f"_word{i}": f"(1L << int(_bits >> {6 * i} & 63))"
        for i in range(WORDS_PER_BLOCK)
    }
    word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items())
    bloom_filter = (
        keys_df.selectExpr(*hash_exprs)
        .groupBy(col("_block").alias("_filled_block"))
        .agg(*word_aggs)
    )
    might_contain = " AND ".join(
        [
            "_block = _filled_block",
            *(f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()),
        ]
    )
    return (
        df.selectExpr("*", *hash_exprs)
        .join(broadcast(bloom_filter), expr(might_contain), how)
        .drop("_block", "_bits")
    )
