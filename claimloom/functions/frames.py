"""Helpers for creating, combining, repartitioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnan, spark_partition_id, when
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from claimloom.functions.values import nested_literal

WRITE_TASKS_PER_PARTITION = 4
FEWEST_ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 250_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records (e.g. one per release) inlined in the plan; missing fields are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(records), ArrayType(struct)))
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str] | Column, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with claim volume, so that neither is broadcast.

    Claim keys compress so well that the planner mistakes millions of them for a small table. Both sides are usually
    already sorted by the join key after deduplicating resent records, so sort-merge is also the cheapest strategy.
    """
    return left.join(
        right.hint("merge"), on if isinstance(on, Column) else list(on), how
    )


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to increase parallelism before a fan-out, since Spark sizes tasks only by their input."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, key)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count that lets each task sort in memory and uses all cores if there are enough rows.

    Spark sizes tasks by compressed bytes, and keys compress so well that it assigns millions of them to one task.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // FEWEST_ROWS_PER_TASK
    )
    return max(parallelism, 2 + row_count // MOST_ROWS_PER_TASK)


def repartition_for_write(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by output partition to avoid small files, salting to avoid a single-task bottleneck.

    An output partition fed by several tasks spans a few salt buckets, and Spark splits any that is still too large.
    """
    salted_df = df.withColumn(
        "_slice", spark_partition_id() % WRITE_TASKS_PER_PARTITION
    )
    return salted_df.hint("rebalance", *partition_columns, "_slice").drop("_slice")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform to ``schema`` by column name: drop extra columns, fill missing ones with null and convert NaN to null."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_cols}
    ).to(schema.toNullable())
