"""Queries for patient diagnoses and diagnosis-based cohorts."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import profile
from claimloom.operators import cohorts
from claimloom.reports import care, patterns
from claimloom.schema.code_maps import (
    MENTAL_HEALTH_RULES,
    PREGNANCY_RULES,
    PRIMARY_RULES,
    RULE_MAPS,
)
from claimloom.schema.layouts import DIAGNOSIS
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews, open_views


def diagnosis_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged diagnoses by patient, code and ICD version across all dates."""
    return cohorts.diagnosis_counts(open_views(spark, folder).details(DIAGNOSIS).live())


def cohort_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inclusion and exclusion counts that determine cohort membership, for all three rule tables."""
    views = open_views(spark, folder)
    return cohorts.cohort_evidence(
        views.details(DIAGNOSIS), views.tables.code_maps.rules(*RULE_MAPS)
    )


def _store_cohort_table(views: ClaimViews, rule_map: str) -> DataFrame:
    return profile.diagnose(views, Warehouse.scratch(views.tables.spark), [rule_map])[
        rule_map
    ]


def diagnose_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return six chronic condition flags and a condition label for each roster patient."""
    return _store_cohort_table(open_views(spark, folder), PRIMARY_RULES)


def pregnancy_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return pregnancy-related diagnosis flags for each roster patient."""
    return _store_cohort_table(open_views(spark, folder), PREGNANCY_RULES)


def mental_health_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flag per roster patient and mental health group defined in the rule table."""
    views = open_views(spark, folder)
    return cohorts.unpivot_flags(
        _store_cohort_table(views, MENTAL_HEALTH_RULES), views.mental_health_columns
    )


def cohort_entry_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first qualifying date and number of exits due to exclusion codes, per patient and chronic condition."""
    views = open_views(spark, folder)
    rules = views.tables.code_maps.rules(PRIMARY_RULES)
    return care.cohort_entry_dates(views.headers, views.details(DIAGNOSIS), rules)


def comorbidity_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets of chronic diagnosis groups across patients."""
    return patterns.comorbidity_sets(open_views(spark, folder).grouped_diagnoses())


def frequent_diagnosis_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the diagnosis code pairs most often billed together, as candidates for new cohort rules."""
    return patterns.frequent_pairs(open_views(spark, folder).details(DIAGNOSIS))


def similar_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Match each roster patient to a comparison patient with similar diagnosis groups."""
    views = open_views(spark, folder)
    return patterns.similar_patients(
        views.tables.roster, views.grouped_diagnoses(), views.tables.code_maps
    )
