"""Skew-aware operators that split hot keys and large groups must match their standard Spark equivalents."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, median, row_number, spark_partition_id

from claimloom.operators.ordering import (
    discrete_median,
    with_row_numbers,
    with_running_total,
)
from claimloom.operators.records import split_by_key_uniqueness
from claimloom.operators.skew import (
    MAX_BROADCAST_ROWS,
    SkewAwareJoin,
    apply_bloom_filter,
    spreads_evenly,
    tally_keys,
)
from claimloom.runtime import materialize
from tests.support.results import assert_same_rows, values


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0, some keys are null, and amounts repeat."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 40 END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "id * 7919 % 101 - 50 AS amount"
    )


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session with partition coalescing and auto-broadcast disabled, so groups span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("lookup_rows", [None, 40], ids=["salted", "broadcast"])
def test_skew_aware_join_matches_standard_join(spark, rows, how, lookup_rows):
    lookup_df = spark.range(40).selectExpr("nullif(id % 30, 7) AS key", "id AS value")
    joined_df = SkewAwareJoin(["key"], rows, lookup_rows, rows_per_slice=40).join(
        rows, lookup_df, "id", how
    )
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(many_tasks, rows):
    rows = materialize(rows, many_tasks)
    lookup_df = many_tasks.range(40).toDF("key")
    joined_df = SkewAwareJoin(
        ["key"], rows, MAX_BROADCAST_ROWS + 1, rows_per_slice=20
    ).join(rows, lookup_df, "id")
    key_partitions = values(
        joined_df.withColumn("task", spark_partition_id()), "key", "task"
    )
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        < 1000 / 3
    )


def test_skew_aware_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full"):
        SkewAwareJoin(["key"], rows).join(rows, rows, "id", "full")


@pytest.mark.parametrize(
    ("sized_for", "most"), [(None, 310), (1, 3000)], ids=["roomy", "full"]
)
def test_bloom_filter_has_no_false_negatives(rows, sized_for, most):
    matched_ids = values(
        apply_bloom_filter(rows, rows.filter("id % 10 = 0"), ["id", "key"], sized_for),
        "id",
    )
    assert set(range(0, 3000, 10)) <= set(matched_ids)
    assert len(set(matched_ids)) == len(matched_ids) <= most


@pytest.mark.parametrize("keys", [1000, 1_000_000])
def test_bloom_filter_false_positive_rate_stays_low_as_key_count_grows(spark, keys):
    assert (
        apply_bloom_filter(spark.range(-100_000, 0), spark.range(keys), ["id"]).count()
        < 300
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers_match_window_function(many_tasks, rows, group):
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*group)
    expected_columns = {
        "position": row_number().over(window.orderBy(*order_by)),
        "group_size": count("*").over(window),
    }
    assert_same_rows(
        with_row_numbers(materialize(rows, many_tasks), order_by, group),
        rows.withColumns(expected_columns),
    )


def test_running_totals_match_window_function(rows):
    ranked_df = with_row_numbers(rows.dropna(), ["id"], ["key"])
    window = Window.partitionBy("key")
    expected_columns = {
        "running_total": F.sum("amount").over(window.orderBy("id")),
        "group_total": F.sum("amount").over(window),
    }
    assert_same_rows(
        with_running_total(ranked_df, "amount", ["key"], rows_per_block=16),
        ranked_df.withColumns(expected_columns),
    )


def test_discrete_median_matches_exact_median(rows):
    expected_df = rows.groupBy("key").agg(median("amount").alias("median"))
    assert_same_rows(discrete_median(rows, ["key"], "amount"), expected_df)


def test_duplicate_or_requested_keys_are_never_classified_as_unique(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id >= 10 THEN id WHEN id >= 2 THEN id div 2 END AS key"
    )
    unique_ids, remaining_ids = (
        values(split_df, "id")
        for split_df in split_by_key_uniqueness(df, df.filter("id >= 2900"), ["key"])
    )
    assert sorted(unique_ids + remaining_ids) == list(range(3000))
    assert set(unique_ids) <= set(range(10, 2900)) and len(unique_ids) > 2850


def test_spreads_evenly_detects_skewed_key(spark):
    df = spark.range(400_000).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    assert spreads_evenly(df, ["id"], 8) and spreads_evenly(df.limit(0), ["key"], 8)
    assert not spreads_evenly(df, ["key"], 8)


def test_tally_keys_handles_nulls_duplicates_and_empty_tables(spark):
    df = spark.range(10).selectExpr("nullif(id < 7, true) AS key")
    assert tally_keys([df, df.limit(0), df.dropna()], ["key"]) == [
        (10, 7),
        (0, 0),
        (3, 3),
    ]
