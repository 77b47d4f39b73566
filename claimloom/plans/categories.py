"""Queries that categorize claims by service and report uncategorized claims and unmapped codes."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.categorize import categorize_staged_claims
from claimloom.operators import categories
from claimloom.reports import quality
from claimloom.schema.catalog import STAGED_CLAIMS
from claimloom.schema.layouts import DIAGNOSIS, PROCEDURE, REVENUE
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews, open_views


def categorize_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staged claim with its three-level service category, report category and utilization counts."""
    views = open_views(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(STAGED_CLAIMS, views.claims)
    categorize_staged_claims(views, warehouse)
    columns = [
        "pk",
        "recipient_id",
        "service_from_dt",
        *categories.CATEGORY_TYPES,
        "encounter",
    ]
    return warehouse.read(STAGED_CLAIMS).select(*columns)


def categorize_professional(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize professional claims by procedure code and place of service."""
    views = open_views(spark, folder)
    return categories.categorize_professional(
        views.headers, views.services, views.tables.code_maps
    )


def categorize_outpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize outpatient facility claims by their highest-priority revenue line and count their services."""
    views = open_views(spark, folder)
    return categories.categorize_outpatient(
        views.headers, views.services, views.tables.code_maps
    )


def categorize_inpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize inpatient claims by facility and emergency origin, with service, procedure and day counts."""
    views = open_views(spark, folder)
    return categories.categorize_inpatient(
        views.headers, views.services, views.tables.code_maps
    )


def outpatient_line_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize every outpatient revenue line so that charges can be split by service."""
    views = open_views(spark, folder)
    return categories.categorize_outpatient_lines(
        views.headers, views.services, views.tables.code_maps
    )


def uncategorized_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return uncategorized staged claims, with the missing detail and whether it arrived late."""
    views = open_views(spark, folder)
    return quality.uncategorized_claims(views.claims, ClaimViews(views.tables).services)


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the procedure, revenue and diagnosis codes that appear in the data but not in the lookups."""
    views = open_views(spark, folder)
    return quality.unmapped_codes(
        *map(views.details, (PROCEDURE, REVENUE, DIAGNOSIS)), views.tables.code_maps
    )
