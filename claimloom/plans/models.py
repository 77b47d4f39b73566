"""Queries that fit statistical and machine learning models to claims data."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.models import (
    billing_outliers,
    forecasts,
    program_effect,
    rejections,
    segments,
)
from claimloom.schema.layouts import MAIN_CLAIMS
from claimloom.sources.tables import open_tables
from claimloom.views import open_views


def predict_acute_use(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each patient's probability of an emergency or inpatient event in the next year."""
    return forecasts.forecast_acute_use(open_views(spark, folder))


def predict_annual_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each patient's medical and pharmacy cost for the next year."""
    return forecasts.forecast_annual_cost(open_views(spark, folder))


def predict_claim_rejection(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the rejection probability of each claim line in the latest six releases, training on earlier releases."""
    return rejections.score_rejections(open_tables(spark, folder).raw(MAIN_CLAIMS))


def patient_use_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Six segments of patients with similar use of inpatient, outpatient, professional and pharmacy services."""
    views = open_views(spark, folder)
    return segments.segment_patients(views.tables.roster, views.claims, views.fills)


def matched_program_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of engagement on cost and acute care, using matched non-engaged patients as controls."""
    views = open_views(spark, folder)
    outcomes = program_effect.compute_patient_outcomes(
        views.patients, views.cost_facts, views.events, views.release
    )
    return program_effect.estimate_matched_effect(outcomes)


def unusual_billing_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank providers by deviation from their peers in price, service mix and volume."""
    return billing_outliers.rank_provider_outliers(
        open_views(spark, folder).categorized
    )
