"""Queries for acute care, risk tiers and the patient snapshot."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import profile
from claimloom.operators import risk
from claimloom.reports import care, tiers
from claimloom.sources.warehouse import Warehouse
from claimloom.views import open_views


def acute_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return emergency and inpatient events, deduplicated to one per patient and day."""
    return open_views(spark, folder).events


def lookback_events(spark: SparkSession, folder: str) -> DataFrame:
    """Join each anchor date to the patient's events in the one-year lookback window that determines the risk tier."""
    views = open_views(spark, folder)
    return risk.join_lookback_events(
        risk.get_patient_anchors(views.tables.roster, views.release), views.events
    )


def utilization_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each patient's emergency and inpatient days in the 12 months before each anchor date."""
    views = open_views(spark, folder)
    return risk.count_utilization(
        risk.get_patient_anchors(views.tables.roster, views.release), views.events
    )


def risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each roster patient a risk tier at each of five anchor dates, based on acute care in the preceding year."""
    return profile.assess_risk(open_views(spark, folder), Warehouse.scratch(spark))


def risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each roster patient's risk tier as of each release date."""
    return profile.rebuild_risk_history(
        open_views(spark, folder), Warehouse.scratch(spark)
    )


def risk_history_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk history in wide format: one row per roster patient and one risk tier column per release date."""
    views = open_views(spark, folder)
    releases = views.tables.releases
    return risk.build_wide_risk_history(
        risk.count_utilization_by_release(views.tables.roster, views.events, releases),
        releases,
    )


def risk_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize patient risk tier transitions between consecutive loaded releases."""
    views = open_views(spark, folder)
    current_num = views.release.number
    loaded_releases = [
        release
        for release in views.tables.releases
        if current_num is not None and release.number <= current_num
    ]
    return tiers.risk_transitions(views.tables.roster, views.events, loaded_releases)


def program_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients by condition, risk tier at the program date, and alternative tier if High took precedence."""
    views = open_views(spark, folder)
    return tiers.program_risk_distribution(views.patients, views.events)


def patient_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current patient snapshot: roster data with conditions, label, pregnancy flag and five risk tiers."""
    views = open_views(spark, folder)
    warehouse = Warehouse.scratch(spark)
    profile.profile_patients(views, warehouse, profile.SNAPSHOT_RULES)
    return profile.rebuild_snapshot(views, warehouse)


def inpatient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge inpatient claims into stays and flag those followed by a readmission within 30 days."""
    return care.inpatient_stays(open_views(spark, folder).claims)


def acute_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first outpatient visit after each emergency or inpatient event."""
    return care.acute_follow_up(open_views(spark, folder).categorized)


def acute_care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's acute events into 30-day episodes and sum the medical cost per episode."""
    views = open_views(spark, folder)
    return care.acute_episodes(views.events, views.claims)


def continuity_of_care(spark: SparkSession, folder: str) -> DataFrame:
    """Measure provider continuity across outpatient visits, per patient and year."""
    return care.continuity_of_care(open_views(spark, folder).categorized)


def medication_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of days covered (PDC) per patient and drug class."""
    return care.medication_coverage(open_views(spark, folder).fills)
