"""Patient-level streaming jobs: chronic-condition cohorts and current risk tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.dates import in_lookback
from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.functions.money import total
from claimloom.operators import cohorts, risk, settlement
from claimloom.operators.categories import (
    ServiceDetails,
    classify_facility_care,
    is_facility_claim,
)
from claimloom.operators.details import RawDetailTable, join_to_claims
from claimloom.operators.records import deduplicate_raw_records, upsert
from claimloom.runtime import materialize
from claimloom.schema.code_maps import PRIMARY_RULES
from claimloom.schema.layouts import ACCEPTED_KEY, DIAGNOSIS
from claimloom.schema.releases import Release
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.keyed import CompactingTable, KeyedTable, AffectedKeys
from claimloom.streaming.runner import start_job
from claimloom.views import ClaimViews

COUNTED_DIAGNOSES = CompactingTable("cohort_registry_diagnoses", ACCEPTED_KEY)
EVIDENCE = KeyedTable("cohort_registry_evidence", ("recipient_id", "group_name"))
REGISTRY = KeyedTable("cohort_registry", ("recipient_id", "group_name"))
ACUTE_CLAIMS = KeyedTable("acute_claims", ACCEPTED_KEY)
CURRENT_RISK = KeyedTable("current_risk", ("recipient_id",))


def start_cohort_registry(
    diagnoses: DataFrame,
    views: ClaimViews,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :data:`REGISTRY` from diagnoses arriving in any order.

    ``views`` provides the claims, roster and rules. A diagnosis is live once any copy has a release no later
    than its claim's. Each micro-batch adds live, previously uncounted diagnoses that match a rule to the running
    totals in :data:`EVIDENCE`, then re-evaluates the affected patients, so members can also be removed.
    """
    rules = views.tables.code_maps.rules(PRIMARY_RULES)
    ages = views.tables.roster.select("recipient_id", "program_age")
    claims = views.headers.select(*ACCEPTED_KEY, "release_num")
    dedup_key = [*ACCEPTED_KEY, *cohorts.CODE_COLUMNS]
    exceeds_age_limit = (
        col("group_name") == "Prematurity"
    ) & cohorts.exceeds_prematurity_age()
    agg_exprs = [total(name).alias(name) for name in ("inclusions", "exclusions")]

    def update_members(batch_df: DataFrame) -> None:
        deduped_df = materialize(
            deduplicate_raw_records(batch_df, DIAGNOSIS, values=()), warehouse.spark
        )
        claim_keys = AffectedKeys(deduped_df, ACCEPTED_KEY)
        has_history = EVIDENCE.exists(warehouse)
        live_df = join_to_claims(deduped_df, claim_keys.among(claims)).select(
            *dedup_key
        )
        if has_history:
            live_df = sort_merge_join(
                live_df,
                COUNTED_DIAGNOSES.read(warehouse, claim_keys),
                dedup_key,
                "left_anti",
            )
        new_df = COUNTED_DIAGNOSES.append(warehouse, live_df)
        patient_keys = AffectedKeys(new_df, ["recipient_id"])
        counts = [
            cohorts.count_evidence(new_df, rules),
            *([EVIDENCE.read(warehouse, patient_keys)] if has_history else []),
        ]
        evidence = EVIDENCE.upsert(
            warehouse, union_all(counts).groupBy(*EVIDENCE.key).agg(*agg_exprs)
        )
        roster_evidence = evidence.join(patient_keys.among(ages), "recipient_id")
        REGISTRY.upsert(
            warehouse,
            roster_evidence,
            keep=views.criteria.is_met() & ~exceeds_age_limit,
        )

    matched_diagnoses = settlement.filter_accepted(diagnoses).join(
        rules, "diag_cd", "left_semi"
    )
    return start_job(
        REGISTRY.name, matched_diagnoses, warehouse, update_members, trigger_interval
    )


def read_registry(warehouse: Warehouse) -> DataFrame:
    """Read the current members of each cohort, with their inclusion and exclusion counts."""
    return REGISTRY.read(warehouse).select(
        "recipient_id", "group_name", "inclusions", "exclusions"
    )


def _aggregate_claim_states(
    headers: DataFrame, adjustments: DataFrame, is_candidate: Column
) -> DataFrame:
    """Aggregate fixed-size state per claim key: earliest header, void flag, and whether any copy was a candidate."""
    header = struct(
        "release_num", "pk", "record_id_cd", "service_from_dt", "service_thru_dt"
    ).alias("header")
    voids = adjustments.filter(
        (col("void_ind") == settlement.VOID_INDICATOR)
        & col("adjudicated_dt").isNotNull()
    )
    streams = [
        settlement.filter_accepted(headers).select(
            *ACCEPTED_KEY, header, is_candidate.alias("is_candidate")
        ),
        voids.select(*ACCEPTED_KEY),
    ]
    return (
        union_all(streams)
        .groupBy(*ACCEPTED_KEY)
        .agg(
            F.min("header").alias("first_header"),
            bool_or(col("header").isNull()).alias("is_voided"),
            bool_or("is_candidate").alias("was_candidate"),
        )
        .select(*ACCEPTED_KEY, "first_header.*", "is_voided", "was_candidate")
    )


def _filter_acute_claims(claims: DataFrame, tables: SourceTables) -> DataFrame:
    """Filter live claims to emergency and inpatient claims, classified using only their own detail rows."""
    filter_to_keys = AffectedKeys(claims, ACCEPTED_KEY).among
    details = ServiceDetails.read_with(
        lambda layout: RawDetailTable(
            filter_to_keys(tables.raw(layout)), layout, claims
        )
    )
    acute_df = classify_facility_care(claims, details, tables.code_maps).filter(
        risk.event_type().isNotNull()
    )
    return acute_df.select(
        *ACCEPTED_KEY,
        "pk",
        "service_from_dt",
        "service_thru_dt",
        "category1",
        "report_category",
    )


def _compute_risk_tiers(
    patients: DataFrame, acute_claims: DataFrame, as_of: Release
) -> DataFrame:
    has_as_of_date = as_of.date_column.isNotNull()
    return (
        patients.join(risk.get_acute_events(acute_claims), "recipient_id", "left")
        .groupBy("recipient_id")
        .agg(*risk.count_acute_days())
        .withColumns(
            {name: when(has_as_of_date, col(name)) for name in ("ed_days", "ip_days")}
        )
        .withColumn("current_risk", risk.risk_tier())
    )


def start_current_risk(
    headers: DataFrame,
    adjustments: DataFrame,
    tables: SourceTables,
    as_of: Release,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :data:`CURRENT_RISK` with the risk tiers as of the given release's date.

    Claims and voids may arrive in any order. ``tables`` provides the details, roster and code maps. Each
    micro-batch updates :data:`ACUTE_CLAIMS` for the affected claims, then recomputes the counts for patients
    whose acute claims changed, so counts can also decrease.
    """
    as_of_key = f"{CURRENT_RISK.name}.anchor"
    if (stored_date := warehouse.note(as_of_key, str(as_of.date))) != str(as_of.date):
        raise ValueError(
            f"{warehouse.root} keeps the tiers at {stored_date}; another date needs another warehouse."
        )
    warehouse.set_note(as_of_key, stored_date)
    is_candidate = is_facility_claim() & in_lookback(
        col("service_from_dt"), as_of.date_column
    )

    def update_tiers(batch_df: DataFrame) -> None:
        is_first_batch = not ACUTE_CLAIMS.exists(warehouse)
        candidates = materialize(batch_df.filter("was_candidate"), warehouse.spark)
        changes = _filter_acute_claims(
            candidates.filter(is_candidate & ~col("is_voided")), tables
        )
        if not is_first_batch:
            existing_df = ACUTE_CLAIMS.read(
                warehouse, AffectedKeys(candidates, ACCEPTED_KEY)
            )
            changes = upsert(existing_df.select(*ACCEPTED_KEY), changes, ACCEPTED_KEY)
        upserted_df = ACUTE_CLAIMS.upsert(
            warehouse, changes, keep=col("pk").isNotNull()
        )
        patient_keys = (
            None if is_first_batch else AffectedKeys(upserted_df, ["recipient_id"])
        )
        patients = patient_keys.among(tables.roster) if patient_keys else tables.roster
        CURRENT_RISK.upsert(
            warehouse,
            _compute_risk_tiers(
                patients, ACUTE_CLAIMS.read(warehouse, patient_keys), as_of
            ),
        )

    claim_states = _aggregate_claim_states(headers, adjustments, is_candidate)
    return start_job(
        CURRENT_RISK.name, claim_states, warehouse, update_tiers, trigger_interval
    )
