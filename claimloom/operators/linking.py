"""Link every raw detail row and adjustment, live or not, to its claim header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from claimloom.functions.frames import (
    sort_merge_join,
    alias_columns,
    estimate_num_partitions,
    union_all,
)
from claimloom.functions.money import total
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.settlement import is_accepted, with_accepted_status
from claimloom.operators.skew import SkewAwareJoin
from claimloom.schema.catalog import raw_table
from claimloom.schema.layouts import ACCEPTED_KEY, CLAIM_KEY, MAIN_CLAIMS, Layout


def link_to_claims(records: DataFrame, claims: DataFrame) -> DataFrame:
    """Left join each record to its accepted claim. The claim's release becomes ``claim_release``."""
    return sort_merge_join(
        records,
        claims.withColumnRenamed("release_num", "claim_release"),
        ACCEPTED_KEY,
        "left",
    )


def _claim_keys(layout: Layout, df: DataFrame) -> DataFrame:
    with_status = (
        df if "rejection_status_cd" in layout.names else with_accepted_status(df)
    )
    return with_status.select(
        lit(raw_table(layout).name).alias("table_name"), *CLAIM_KEY, "release_num"
    )


def _linked_counts(tables: Mapping[Layout, DataFrame], headers: DataFrame) -> DataFrame:
    """Count rows by claim key and release, one column per table, and join the header's ``pk`` and ``header_release``.

    Pre-aggregating reduces hot keys to a few rows and allows a single join for all tables. Keys with a null date
    never match, but their other four fields still distribute them across partitions.
    """
    keys = union_all(_claim_keys(layout, df) for layout, df in tables.items())
    count_aggs = (
        count_if(col("table_name") == name).alias(name)
        for name in _raw_table_names(tables)
    )
    counts = keys.groupBy(*CLAIM_KEY, "release_num").agg(*count_aggs)
    unique_headers = deduplicate_raw_records(headers, MAIN_CLAIMS).select(
        *CLAIM_KEY, "pk", col("release_num").alias("header_release")
    )
    num_partitions = estimate_num_partitions(
        headers.sparkSession, max(keys.count(), headers.count())
    )
    return sort_merge_join(
        counts.repartition(num_partitions, *CLAIM_KEY),
        unique_headers.repartition(num_partitions, *CLAIM_KEY),
        CLAIM_KEY,
        "left",
    )


def _raw_table_names(tables: Mapping[Layout, DataFrame]) -> list[str]:
    return [raw_table(layout).name for layout in tables]


def _totals_per_table(
    tables: Mapping[Layout, DataFrame],
    headers: DataFrame,
    group_by: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Sum linked counts per table and group as ``all_rows`` and ``marked_rows`` (rows matching ``condition``).

    Tables with no rows in a group are omitted.
    """
    totals = (
        struct(
            *alias_columns(
                {
                    "table_name": lit(name),
                    "all_rows": total(name),
                    "marked_rows": total(name, condition),
                }
            )
        )
        for name in _raw_table_names(tables)
    )
    grouped = (
        _linked_counts(tables, headers)
        .groupBy(*group_by)
        .agg(array(*totals).alias("totals"))
    )
    exploded = grouped.select(*group_by, inline("totals")).filter("all_rows > 0")
    return exploded.select("table_name", *group_by, "all_rows", "marked_rows")


def build_link_report(
    tables: Mapping[Layout, DataFrame], headers: DataFrame
) -> DataFrame:
    """Report the matching header (of any status), row count and late-arriving row count per table and claim key."""
    is_late = col("release_num") > col("header_release")
    totals = _totals_per_table(
        tables, headers, [*CLAIM_KEY, "pk", "header_release"], is_late
    )
    return totals.withColumnsRenamed(
        {"all_rows": "row_count", "marked_rows": "late_rows"}
    )


def count_unlinked(tables: Mapping[Layout, DataFrame], headers: DataFrame) -> DataFrame:
    """Count ``input_rows`` and ``unlinked_rows`` (rows with no header of any status) per table and release."""
    totals = _totals_per_table(tables, headers, ["release_num"], col("pk").isNull())
    return totals.withColumnsRenamed(
        {"all_rows": "input_rows", "marked_rows": "unlinked_rows"}
    )


def filter_details_by_claims(
    details: DataFrame, claims: DataFrame, claim_count: int | None = None
) -> DataFrame:
    """Return all stored detail rows for the given accepted claims, including duplicates and late-arriving rows.

    Each row gets its claim's ``pk``. Duplicate rows are identical, so the input partition ID is the only value
    available to salt the join.
    """
    accepted = details.drop("pk").filter(is_accepted())
    claim_join = SkewAwareJoin(ACCEPTED_KEY, accepted, claim_count)
    return claim_join.join(
        accepted, claims.select(*ACCEPTED_KEY, "pk"), spark_partition_id()
    ).select("pk", *accepted.columns)
