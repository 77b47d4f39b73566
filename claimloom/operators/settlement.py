"""Determine which claims and fills are active and compute their adjusted prices.

A claim is *active* if it was accepted, has an adjudication date and was never voided. A fill is active if it
was never voided. Resent records are deduplicated, keeping the first occurrence.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from claimloom.functions.frames import sort_merge_join
from claimloom.functions.money import PRICE
from claimloom.operators.records import deduplicate_raw_records
from claimloom.schema.layouts import (
    ACCEPTED_KEY,
    ACCEPTED_STATUS,
    ADJUSTMENTS,
    MAIN_CLAIMS,
    PHARMACY,
)

# Recognized void_ind values; any other value has no effect.
VOID_INDICATOR = "Y"
CORRECTION_INDICATOR = ""
# Immunization claims can carry these placeholder encounter prices, which were never paid.
PLACEHOLDER_PRICES = (Decimal("9999.99"), Decimal("99999.99"))
IMMUNIZATION_SERVICES = ("30", "030")
# Non-key columns that :func:`settle` reads from a claim or fill.
PRICE_INPUT_COLUMNS = ("catg_of_service_cd", "net_liability_amt", "encounter_price_amt")


def is_accepted() -> Column:
    """Return whether a header or detail row has the accepted status."""
    return col("rejection_status_cd") == ACCEPTED_STATUS


def filter_accepted(df: DataFrame) -> DataFrame:
    """Keep accepted header or detail rows that have an adjudication date, and drop the now constant status column.

    Dropping the status lets claims, details and adjustments share the same partitioning.
    """
    return (
        df.filter(is_accepted())
        .filter("adjudicated_dt IS NOT NULL")
        .drop("rejection_status_cd")
    )


def with_accepted_status(df: DataFrame) -> DataFrame:
    """Restore the status column dropped by :func:`filter_accepted`."""
    return df.withColumn("rejection_status_cd", lit(ACCEPTED_STATUS))


def get_accepted_claims(headers: DataFrame) -> DataFrame:
    """Return deduplicated accepted claims that have an adjudication date, including voided claims."""
    return deduplicate_raw_records(filter_accepted(headers), MAIN_CLAIMS)


def get_voided_keys(
    adjustments: DataFrame, key: Sequence[str] = ACCEPTED_KEY
) -> DataFrame:
    """Return the key of each voided claim or fill, with the ``void_release`` that first voided it."""
    return (
        adjustments.filter(col("void_ind") == VOID_INDICATOR)
        .groupBy(*key)
        .agg(F.min("release_num").alias("void_release"))
    )


def summarize_adjustments(adjustments: DataFrame) -> DataFrame:
    """Return the first ``void_release``, latest ``correction`` and ``adjustments`` count per claim or fill.

    A resent correction keeps its original release. Ties within a release go to the largest amount.
    """
    void_ind = col("void_ind")
    correction = struct(
        "release_num", col("corrected_net_liability_amt").alias("amount")
    )
    return (
        deduplicate_raw_records(adjustments, ADJUSTMENTS)
        .groupBy(*ACCEPTED_KEY)
        .agg(
            F.min(when(void_ind == VOID_INDICATOR, col("release_num"))).alias(
                "void_release"
            ),
            F.max(when(void_ind == CORRECTION_INDICATOR, correction)).alias(
                "correction"
            ),
            count("*").alias("adjustments"),
        )
    )


def has_placeholder_price() -> Column:
    """Return whether a medical claim is an immunization with a placeholder price."""
    is_immunization = col("catg_of_service_cd").isin(*IMMUNIZATION_SERVICES)
    return is_immunization & col("encounter_price_amt").isin(*PLACEHOLDER_PRICES)


def billed_price(is_placeholder: Column) -> Column:
    """The price before any correction: 0 for a placeholder, else the larger amount, unknown if either is."""
    net_liability = col("net_liability_amt")
    encounter_price = col("encounter_price_amt")
    return (
        when(is_placeholder, 0)
        .when(net_liability >= encounter_price, net_liability)
        .when(net_liability < encounter_price, encounter_price)
        .cast(PRICE)
    )


def settle(records: DataFrame, adjustments: DataFrame, *, medical: bool) -> DataFrame:
    """Give each claim or fill its ``adjusted_price_amt``, ``price_rule``, ``void_release`` and ``adjustments``.

    A correction beats every other rule, even if its amount is null. Only ``medical`` claims have
    placeholder prices. Records that were priced before are priced afresh.
    """
    is_corrected = col("correction").isNotNull()
    is_placeholder = has_placeholder_price() if medical else lit(False)
    settlement_cols = {
        "adjusted_price_amt": when(is_corrected, col("correction.amount")).otherwise(
            billed_price(is_placeholder)
        ),
        "price_rule": when(is_corrected, "correction")
        .when(is_placeholder, "placeholder")
        .otherwise("base"),
        "adjustments": coalesce("adjustments", lit(0)),
    }
    joined = sort_merge_join(
        records, summarize_adjustments(adjustments), ACCEPTED_KEY, "left"
    )
    return joined.withColumns(settlement_cols).drop("correction")


def drop_voided(settled: DataFrame) -> DataFrame:
    """Return the settled records that were never voided."""
    return settled.filter("void_release IS NULL").drop("void_release", "adjustments")


def get_active_headers(headers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return deduplicated active medical claims without pricing them, so only void adjustments need to be read."""
    return sort_merge_join(
        get_accepted_claims(headers),
        get_voided_keys(adjustments),
        ACCEPTED_KEY,
        "left_anti",
    )


def get_active_claims(headers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return deduplicated active medical claims with all header columns and the settled price."""
    return with_accepted_status(
        drop_voided(settle(get_accepted_claims(headers), adjustments, medical=True))
    )


def get_active_fills(fills: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return deduplicated, priced active fills with all feed columns. Undated fills match no adjustment."""
    return drop_voided(
        settle(deduplicate_raw_records(fills, PHARMACY), adjustments, medical=False)
    )
