"""Claim-level streaming jobs: settlement, matching headers to revenue lines, and weekly volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.dates import week_start
from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.functions.money import sum_cost, total
from claimloom.operators import settlement
from claimloom.operators.categories import TOTAL_REVENUE_CODE, is_facility_claim
from claimloom.operators.records import deduplicate_raw_records
from claimloom.schema.catalog import Table
from claimloom.schema.layouts import (
    ACCEPTED_KEY,
    ADJUSTMENTS,
    CLAIM_KEY,
    MAIN_CLAIMS,
    REVENUE,
)
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.keyed import KeyedTable, recompute_affected_claims
from claimloom.streaming.runner import deduplicate_stream, start_job

LEDGER = KeyedTable("claim_ledger", ACCEPTED_KEY)
MATCHES = KeyedTable("claim_matches", CLAIM_KEY)
WEEKLY_VOLUME = Table("weekly_claim_volume")


def settle_ledger(headers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Return each accepted claim with its state, adjusted price (null if voided) and adjustment count."""
    is_live = col("void_release").isNull()
    return settlement.settle(
        settlement.get_accepted_claims(headers), adjustments, medical=True
    ).select(
        *ACCEPTED_KEY,
        "pk",
        "release_num",
        when(is_live, "live").otherwise("voided").alias("claim_state"),
        when(is_live, col("adjusted_price_amt")).alias("adjusted_price_amt"),
        "adjustments",
    )


def start_ledger(
    headers: DataFrame,
    adjustments: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :data:`LEDGER` from headers, voids and corrections arriving in any order."""
    pricing_cols = ["encounter_price_amt", "net_liability_amt", "catg_of_service_cd"]
    accepted_df = headers.filter(settlement.is_accepted()).select(
        "pk", *CLAIM_KEY, *pricing_cols, "release_num"
    )
    streams = {MAIN_CLAIMS: accepted_df, ADJUSTMENTS: adjustments}
    return recompute_affected_claims(
        streams, settle_ledger, LEDGER, warehouse, trigger_interval
    )


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Read the current ledger, with claims identified by claim number."""
    columns = [
        "pk",
        "recipient_id",
        "release_num",
        "claim_state",
        "adjusted_price_amt",
        "adjustments",
    ]
    return LEDGER.read(warehouse).select(*columns)


def match_revenue_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the match state, line counts and charges for each claim key with revenue lines or a facility header.

    ``match_state`` is null for a key with no lines if only a resent header marked it as a facility claim.
    """
    key = list(CLAIM_KEY)
    is_facility = is_facility_claim()
    first_header = F.min(struct("release_num", "pk", is_facility.alias("is_facility")))
    claims = headers.groupBy(*key).agg(
        first_header.alias("header"), bool_or(is_facility).alias("was_facility")
    )
    charges = sum_cost(
        "revenue_total_charge_amt", col("revenue_cd") != TOTAL_REVENUE_CODE
    )
    match_state = (
        when(col("pk").isNull(), "lines_only")
        .when(col("line_count") > 0, "matched")
        .when(col("is_facility"), "header_only")
    )
    return (
        sort_merge_join(
            claims,
            deduplicate_raw_records(lines, REVENUE, ["revenue_total_charge_amt"]),
            key,
            "full",
        )
        .filter("revenue_cd IS NOT NULL OR was_facility")
        .groupBy(*key, "header.pk", "header.is_facility")
        .agg(
            count("revenue_cd").alias("line_count"),
            count_if(col("release_num") > col("header.release_num")).alias(
                "late_lines"
            ),
            charges.alias("charges"),
        )
        .select(
            *key,
            match_state.alias("match_state"),
            "pk",
            "line_count",
            "late_lines",
            "charges",
        )
    )


def start_assembly(
    headers: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :data:`MATCHES` from headers and revenue lines arriving in any order."""
    streams = {
        MAIN_CLAIMS: headers.select("pk", *CLAIM_KEY, "record_id_cd", "release_num"),
        REVENUE: lines,
    }
    has_state = col("match_state").isNotNull()
    return recompute_affected_claims(
        streams,
        match_revenue_lines,
        MATCHES,
        warehouse,
        trigger_interval,
        keep=has_state,
    )


def start_weekly_volume(
    headers: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :data:`WEEKLY_VOLUME`, revising past weeks for late-arriving claims.

    Releases are expected in order. The state store tracks the claim keys already seen, so each micro-batch
    adds only new claims to the stored totals.
    """
    group_cols = ["week_start", "record_id_cd"]
    with_week_df = headers.withColumn("week_start", week_start(col("service_from_dt")))
    projected_df = with_week_df.select(
        *CLAIM_KEY, "release_num", "pk", *group_cols, "net_liability_amt"
    )
    is_accepted = settlement.is_accepted()

    def update_totals(batch_df: DataFrame) -> None:
        increments_df = batch_df.select(
            *group_cols,
            lit(1).alias("claims"),
            (~is_accepted).cast("int").alias("rejected"),
            when(is_accepted, col("net_liability_amt")).alias("accepted_net_amt"),
            col("release_num").alias("last_release"),
        )
        existing_dfs = (
            [warehouse.read(WEEKLY_VOLUME)] if warehouse.has(WEEKLY_VOLUME) else []
        )
        grouped = union_all([increments_df, *existing_dfs]).groupBy(*group_cols)
        agg_exprs = [
            total("claims").alias("claims"),
            total("rejected").alias("rejected"),
            sum_cost("accepted_net_amt").alias("accepted_net_amt"),
            F.max("last_release").alias("last_release"),
        ]
        warehouse.replace(WEEKLY_VOLUME, grouped.agg(*agg_exprs))

    new_claims = deduplicate_stream(projected_df, CLAIM_KEY, ["release_num", "pk"])
    return start_job(
        WEEKLY_VOLUME.name, new_claims, warehouse, update_totals, trigger_interval
    )


def read_weekly_volume(warehouse: Warehouse) -> DataFrame:
    """Read the claim totals by service week and record type."""
    return warehouse.read(WEEKLY_VOLUME)
