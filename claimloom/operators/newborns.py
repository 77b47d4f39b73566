"""Backfill newborn flags for a history of monthly runs in a single pass, without rerunning each month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, lead, lit, struct

from claimloom.functions.frames import sort_merge_join
from claimloom.operators import settlement
from claimloom.operators.cohorts import (
    CohortCriteria,
    count_evidence,
    exceeds_prematurity_age,
)
from claimloom.operators.details import join_to_claims
from claimloom.operators.facts import NEWBORN_DAYS
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.skew import SkewAwareJoin, apply_bloom_filter
from claimloom.runtime import materialize
from claimloom.schema.layouts import ACCEPTED_KEY, DIAGNOSIS

_PATIENT_KEY = ["recipient_id"]


def replay_newborn_flags(
    headers: DataFrame,
    adjustments: DataFrame,
    diagnoses: DataFrame,
    roster: DataFrame,
    rules: DataFrame,
    run_releases: Sequence[int],
    criteria: CohortCriteria,
) -> DataFrame:
    """Return the active claims flagged as newborn care by any run, where each run sees raw rows up to its release.

    ``flagged_release`` is the first run to flag the claim; ``still_premature`` is the patient's status in the last run.
    """
    rules = rules.filter("group_name = 'Prematurity'")
    matched_diagnoses = deduplicate_raw_records(
        settlement.filter_accepted(diagnoses).join(rules, "diag_cd", "left_semi"),
        DIAGNOSIS,
        values=(),
    )
    matched_diagnoses = materialize(matched_diagnoses)
    headers, adjustments = (
        apply_bloom_filter(df, matched_diagnoses, _PATIENT_KEY)
        for df in (headers, adjustments)
    )

    claim_keys = settlement.get_accepted_claims(headers).select(
        *ACCEPTED_KEY, "release_num"
    )
    staged = join_to_claims(
        matched_diagnoses,
        sort_merge_join(
            claim_keys, settlement.get_voided_keys(adjustments), ACCEPTED_KEY, "left"
        ),
    )
    intervals = _membership_intervals(
        count_evidence(staged, rules, ["claim_release", "void_release"]),
        run_releases,
        criteria,
    )
    patients = materialize(
        intervals.join(
            roster.filter(~exceeds_prematurity_age()).select(*_PATIENT_KEY, "dob"),
            _PATIENT_KEY,
        )
    )

    claims = settlement.get_active_claims(headers, adjustments)
    first_interval_start = "array_min(filter(spells, spell -> spell.until IS NULL OR spell.until > release_num).since)"
    return (
        SkewAwareJoin(_PATIENT_KEY, headers, patients.count())
        .join(claims, patients, "pk")
        .filter(
            f"service_from_dt <= date_add(dob, {NEWBORN_DAYS}) AND {first_interval_start} IS NOT NULL"
        )
        .selectExpr(
            "pk",
            "recipient_id",
            "service_from_dt",
            "release_num",
            f"greatest(release_num, {first_interval_start}) AS flagged_release",
            "exists(spells, spell -> spell.until IS NULL) AS still_premature",
            "adjusted_price_amt",
        )
    )


def _membership_intervals(
    evidence: DataFrame, run_releases: Sequence[int], criteria: CohortCriteria
) -> DataFrame:
    """Return each patient's cohort membership intervals as ``spells``, from run ``since`` to ``until`` (exclusive).

    Evidence counts from its claim's release until the first run that sees the claim's void.
    """
    voided_in = array_min(
        F.filter(
            lit(list(run_releases)).cast("array<bigint>"),
            lambda run: run >= col("void_release"),
        )
    )
    deltas = (
        evidence.filter("void_release IS NULL OR void_release > claim_release")
        .withColumn("voided_in", voided_in)
        .selectExpr("*", "stack(2, claim_release, 1, voided_in, -1) AS (since, sign)")
        .filter("since IS NOT NULL")
    )
    count_cols = ("inclusions", "exclusions")
    group_cols = [*_PATIENT_KEY, "group_name"]
    running_window = Window.partitionBy(*group_cols).orderBy("since")
    return (
        deltas.groupBy(*group_cols, "since")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in count_cols))
        .withColumns(
            {
                "until": lead("since").over(running_window),
                **{name: F.sum(name).over(running_window) for name in count_cols},
            }
        )
        .filter(criteria.is_met())
        .groupBy(*_PATIENT_KEY)
        .agg(collect_list(struct("since", "until")).alias("spells"))
    )
