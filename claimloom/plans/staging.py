"""Queries that stage claims and reconcile the staging results."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.frames import union_all
from claimloom.jobs.extract import append_submitted, read_submitted
from claimloom.jobs.prune import prune_detail_tables, get_live_roster_claims
from claimloom.jobs.stage import stage_releases, build_staging_report
from claimloom.operators import linking
from claimloom.operators.settlement import with_accepted_status
from claimloom.reports import quality, reconciliation
from claimloom.runtime import distinct_values
from claimloom.schema import catalog
from claimloom.schema.layouts import (
    ADJUSTMENTS,
    CLAIM_LAYOUTS,
    DETAIL_LAYOUTS,
    DIAGNOSIS,
    MAIN_CLAIMS,
    PHARMACY,
    PROCEDURE,
    REVENUE,
    Layout,
)
from claimloom.sources.tables import SourceTables, open_tables
from claimloom.sources.warehouse import Warehouse
from claimloom.views import open_views

_LINE_COLUMNS = [
    "dcn",
    "service_line_nbr",
    "recipient_id",
    "adjudicated_dt",
    "service_from_dt",
]
_PRICE_COLUMNS = ["release_num", "adjusted_price_amt", "price_rule"]


def _releases_with(tables: SourceTables, *layouts: Layout) -> list[int]:
    return distinct_values(
        union_all(tables.raw(layout).select("release_num") for layout in layouts),
        "release_num",
    )


def _billing_tables(tables: SourceTables) -> list[DataFrame]:
    return [tables.raw(layout) for layout in (MAIN_CLAIMS, PHARMACY, ADJUSTMENTS)]


def stage_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-table insert and delete counts from staging each release that has headers or adjustments."""
    tables = open_tables(spark, folder)
    reported_releases = _releases_with(tables, MAIN_CLAIMS, ADJUSTMENTS)
    counts = stage_releases(
        tables,
        Warehouse.scratch(spark),
        [*reported_releases, *_releases_with(tables, PHARMACY)],
    )
    return counts.filter(counts["release_num"].isin(reported_releases)).drop(
        "load_date"
    )


def stage_newest_release(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest release incrementally on top of earlier ones and report added, repriced and voided records."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    latest_release = tables.current_release().number
    releases = (
        []
        if latest_release is None
        else _releases_with(
            tables.up_to(latest_release), MAIN_CLAIMS, PHARMACY, ADJUSTMENTS
        )
    )
    for batch in (releases[:-1], releases[-1:]):
        stage_releases(tables, warehouse, batch)
    return build_staging_report(warehouse, latest_release)


def stage_medical_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Stage accepted, non-voided, deduplicated medical claims with their final adjusted price."""
    staged = Warehouse.scratch(spark).replace(
        catalog.STAGED_CLAIMS, open_views(spark, folder).claims
    )
    return staged.select(
        "pk",
        *_LINE_COLUMNS,
        "service_thru_dt",
        "record_id_cd",
        "provider_id",
        *_PRICE_COLUMNS
    )


def stage_pharmacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Stage non-voided, deduplicated pharmacy claims with their final adjusted price."""
    staged = Warehouse.scratch(spark).replace(
        catalog.STAGED_FILLS, open_views(spark, folder).fills
    )
    return staged.select(
        "id",
        *_LINE_COLUMNS,
        "national_drug_cd",
        "drug_days_supply_nbr",
        *_PRICE_COLUMNS
    )


def stage_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Stage diagnoses linked to their claims, enriched with the diagnosis group and chronic indicator."""
    diagnoses = with_accepted_status(
        open_views(spark, folder).grouped_diagnoses(*DIAGNOSIS.names)
    )
    staged = Warehouse.scratch(spark).replace(catalog.STAGED_DIAGNOSES, diagnoses)
    code_columns = ["diag_cd", "diag_prefix_cd", "icd_version"]
    group_columns = ["ccs_category", "chronic_indicator"]
    return staged.select(
        "pk",
        *code_columns,
        "recipient_id",
        "primary_diag_ind",
        "release_num",
        *group_columns
    )


def link_claim_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match detail and adjustment claim keys to their headers, identifying orphaned and late-arriving records."""
    tables = open_tables(spark, folder)
    raw_tables = {
        layout: tables.raw(layout) for layout in (*DETAIL_LAYOUTS, ADJUSTMENTS)
    }
    return linking.build_link_report(raw_tables, tables.raw(MAIN_CLAIMS))


def prune_orphan_details(spark: SparkSession, folder: str) -> DataFrame:
    """Prune the detail tables to the live claims of roster patients and report retained and dropped rows."""
    views = open_views(spark, folder)
    return prune_detail_tables(
        views.tables, Warehouse.scratch(spark), get_live_roster_claims(views)
    )


def append_and_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append all claims and fills as submitted, including resends and rejections, to one table and read it back."""
    tables = open_tables(spark, folder)
    warehouse = Warehouse.scratch(spark)
    sources = [tables.raw(MAIN_CLAIMS), tables.raw(PHARMACY)]
    append_submitted(warehouse, *sources)
    return read_submitted(
        warehouse,
        *union_all(sources).selectExpr("min(release_num)", "max(release_num)").first()
    )


def raw_to_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all raw claim rows and amounts against the fact table."""
    views = open_views(spark, folder)
    return reconciliation.reconcile_raw_to_facts(
        *_billing_tables(views.tables), views.timelines
    )


def claim_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each medical claim's price history, with the effective release range of each price."""
    tables = open_tables(spark, folder)
    return reconciliation.price_history(
        tables.raw(MAIN_CLAIMS), tables.raw(ADJUSTMENTS)
    )


def release_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report cost changes per service month from the latest release's new claims, voids and corrections."""
    tables = open_tables(spark, folder)
    return reconciliation.restatement(
        *_billing_tables(tables), tables.current_release().number
    )


def adjustment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each release's adjustments by outcome: voided, repriced, or no effect (with the reason)."""
    return reconciliation.adjustment_outcomes(
        *_billing_tables(open_tables(spark, folder))
    )


def changed_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Report fields where resent records differ from their first version, the only one that deduplication keeps."""
    tables = open_tables(spark, folder)
    return quality.changed_resends(
        {layout: tables.raw(layout) for layout in CLAIM_LAYOUTS}
    )


def revenue_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find institutional claims whose total line does not match the sum of their service lines."""
    views = open_views(spark, folder)
    return quality.revenue_total_mismatches(views.headers, views.details(REVENUE))


def duplicate_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Find services billed under multiple document control numbers for the same patient, provider, day and procedure."""
    views = open_views(spark, folder)
    return quality.duplicate_billing(views.claims, views.details(PROCEDURE))
