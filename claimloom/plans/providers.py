"""Queries for provider metrics and networks."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.reports import providers
from claimloom.schema.layouts import (
    ADJUSTMENTS,
    INSTITUTIONAL,
    MAIN_CLAIMS,
    PHARMACY,
    PROFESSIONAL,
)
from claimloom.sources.tables import open_tables
from claimloom.views import open_views


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize rejections, voids, corrections, patients, cost and time to adjudication per provider."""
    tables = open_tables(spark, folder)
    return providers.scorecard(tables.raw(MAIN_CLAIMS), tables.raw(ADJUSTMENTS))


def approx_patients_served(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient counts by provider type and service month, with subtotals for each and a grand total."""
    views = open_views(spark, folder)
    return providers.patients_served(views.claims, views.fills)


def provider_billing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve provider IDs into billing organizations using shared payees and National Provider Identifiers (NPIs)."""
    tables = open_tables(spark, folder)
    return providers.billing_groups(tables.raw(MAIN_CLAIMS), tables.raw(PHARMACY))


def provider_referral_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score providers by their centrality in the patient referral network."""
    views = open_views(spark, folder)
    return providers.referral_rank(views.headers, views.details(PROFESSIONAL))


def hospital_case_mix_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hospital's inpatient days and cost with those of all other hospitals, adjusted for case mix."""
    views = open_views(spark, folder)
    return providers.case_mix_comparison(views.claims, views.details(INSTITUTIONAL))
