"""Queries for the claims fact table and cost of care."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import facts, research
from claimloom.reports import costs, tiers
from claimloom.runtime import scratch_folder
from claimloom.schema.layouts import DIAGNOSIS
from claimloom.sources.warehouse import Warehouse
from claimloom.views import open_views

# For previews only: this value is public and provides no security.
PREVIEW_SECRET = "demo-secret"


def total_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Build the combined medical and pharmacy fact table, with time measured from each patient's program date."""
    return facts.rebuild_facts(open_views(spark, folder), Warehouse.scratch(spark))


def backfill_newborn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill newborn care flags as if the job ran after every release, recording the first run to flag each claim."""
    return facts.backfill_newborn_flags(
        open_views(spark, folder), Warehouse.scratch(spark)
    )


def fact_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims excluded from the fact table: newborn care for premature patients and claims past retention."""
    views = open_views(spark, folder)
    return views.timelines.exclusions(views.claims, views.fills)


def export_research_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the research extract. The ``export`` command writes the real extract using a caller-supplied secret."""
    return research.export_extract(
        open_views(spark, folder), PREVIEW_SECRET, scratch_folder(spark, "extract")
    )


def claim_lag_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lag triangle of cost by service month and release, to show how complete recent months are."""
    views = open_views(spark, folder)
    return costs.lag_triangle(views.claims, views.tables.calendar)


def patient_window_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled series of cost and utilization per patient, in 30-day windows around the program date."""
    views = open_views(spark, folder)
    return costs.patient_window_costs(views.facts, views.tables.roster)


def program_pre_post_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cost in the year before and after the program date, by condition, risk tier and engagement."""
    views = open_views(spark, folder)
    return costs.pre_post_costs(
        tiers.with_program_risk(views.patients, views.events),
        views.cost_facts,
        views.release,
    )


def category_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up cost, claims, patients and visits at every level of the service category hierarchy."""
    return costs.category_rollup(open_views(spark, folder).facts)


def member_month_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per member per month (PMPM) cost by calendar month and condition label."""
    views = open_views(spark, folder)
    return costs.member_month_costs(views.patients, views.cost_facts, views.release)


def high_cost_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5% of patients by cost in each year, with their share of total spending."""
    views = open_views(spark, folder)
    return costs.high_cost_patients(views.patients, views.cost_facts)


def diagnosis_group_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate medical cost by the diagnosis group of each claim's principal diagnosis."""
    views = open_views(spark, folder)
    return costs.diagnosis_group_costs(
        views.claims, views.details(DIAGNOSIS), views.tables.code_maps
    )


def top_drugs_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten drugs by cost for each condition label."""
    views = open_views(spark, folder)
    return costs.top_drugs(views.patients, views.fills)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and upper price quantiles by claim type and service category, as outlier benchmarks."""
    return costs.price_quantiles(open_views(spark, folder).claims)
