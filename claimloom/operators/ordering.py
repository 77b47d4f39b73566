"""Row numbers, running totals and medians over a few groups that are each too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize

ROWS_PER_BLOCK = 100_000


def number_sorted_rows(
    df: DataFrame, segment_id: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based ``position`` within each group, and the ``group_size``, to rows that are already sorted.

    Rows of a group that share a ``segment_id``, such as a file split, must be contiguous within one partition.
    Each segment is numbered locally and offset by the sizes of the preceding segments, so no row is shuffled
    as long as the offsets are small enough to broadcast.
    """
    segment_keys = {"_group": struct(*group) if group else lit(0), "_run": segment_id}
    indexed = materialize(
        df.withColumns({**segment_keys, "_ordinal": monotonically_increasing_id()})
    )
    segments = indexed.groupBy(*segment_keys).agg(
        count("*").alias("size"), F.max("_ordinal").alias("last_ordinal")
    )
    group_window = Window.partitionBy("_group")
    offsets = segments.select(
        *segment_keys,
        (F.sum("size").over(group_window.orderBy("_run")) - col("last_ordinal")).alias(
            "_shift"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    with_offsets = SkewAwareJoin(
        list(segment_keys), segments, segments.count(), weight="size"
    ).join(indexed, offsets, "_ordinal")
    return with_offsets.withColumn("position", col("_ordinal") + col("_shift")).drop(
        *segment_keys, "_ordinal", "_shift"
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, sorted by ``order_by``, and the ``group_size``.

    Rows are range-partitioned into sorted partitions of similar size. The partition boundaries do not affect the
    result as long as ``order_by`` has no ties.
    """
    sorted_df = df.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    return number_sorted_rows(sorted_df, spark_partition_id(), group)


def with_running_total(
    df: DataFrame,
    amount_col: str,
    group: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the ``running_total`` of an amount by ``position``, and its ``group_total``. Group keys must not be null.

    Each block of positions is summed independently and offset by the totals of the preceding blocks.
    """
    block_key = [*group, "_block"]
    blocks = df.withColumn("_block", floor(col("position") / rows_per_block))
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*block_key)
        .agg(F.sum(amount_col).alias("_sum"))
        .withColumns(
            {
                "_shift": F.sum("_sum").over(preceding_window),
                "group_total": F.sum("_sum").over(group_window),
            }
        )
    )
    running_total = coalesce("_shift", lit(0)) + F.sum(amount_col).over(
        Window.partitionBy(*block_key).orderBy("position")
    )
    return blocks.join(offsets, block_key).select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )


def median_from_positions(
    value_col: str, first_position: Column, last_position: Column, group_size: Column
) -> Column:
    """Return an aggregate for the exact median, where each value spans ``first_position`` to ``last_position``."""
    spans_median = (2 * first_position <= group_size + 2) & (
        2 * last_position >= group_size
    )
    return avg(when(spans_median, col(value_col))).cast("double")


def discrete_median(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group of a low-cardinality column, such as a number of days."""
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*group, value_col).count()
    group_window = Window.partitionBy(*group)
    cumulative = histogram.withColumns(
        {
            "_last": F.sum("count").over(group_window.orderBy(value_col)),
            "_size": F.sum("count").over(group_window),
        }
    )
    first_position = col("_last") - col("count") + 1
    return cumulative.groupBy(*group).agg(
        median_from_positions(
            value_col, first_position, col("_last"), col("_size")
        ).alias("median")
    )
