"""Queries that validate, parse and load incoming feed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.functions.frames import union_all
from claimloom.jobs.review import quarantine_invalid_lines
from claimloom.operators.intake import (
    DELIVERY_ORDER,
    deduplicate_parsed_records,
    get_max_surrogate_key,
    number_records,
    parse_lines,
)
from claimloom.reports import care, feeds, quality
from claimloom.runtime import run_concurrently, scratch_folder
from claimloom.schema import layouts
from claimloom.schema.catalog import raw_table
from claimloom.schema.layouts import Layout
from claimloom.sources.tables import open_tables
from claimloom.sources.warehouse import Warehouse


def validate_release_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Check each delivered release for completeness and report missing or unexpected feeds."""
    tables = open_tables(spark, folder)
    return feeds.release_manifest(tables.feed_lines, tables.calendar)


def feed_line_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed lines that fail layout validation, with the failure reasons."""
    invalid_lines = quarantine_invalid_lines(
        open_tables(spark, folder).feed_lines,
        f"{scratch_folder(spark, 'review')}/lines",
    )
    return invalid_lines.select(
        "line_id", "release_num", "feed", "line_length", "shape", "bad_fields"
    )


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed field per release to detect misaligned layouts and corrupt extracts."""
    return feeds.field_profile(open_tables(spark, folder).feed_lines)


def _parse_feed(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    return parse_lines(open_tables(spark, folder).feed_lines, layout)


def parse_main_claims_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse claim header lines into typed rows."""
    return _parse_feed(spark, folder, layouts.MAIN_CLAIMS)


def parse_pharmacy_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse pharmacy claim lines into typed rows."""
    return _parse_feed(spark, folder, layouts.PHARMACY)


def parse_adjustments_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse void and price correction lines into typed rows."""
    return _parse_feed(spark, folder, layouts.ADJUSTMENTS)


def parse_diagnosis_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse diagnosis lines into typed rows."""
    return _parse_feed(spark, folder, layouts.DIAGNOSIS)


def parse_institutional_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse institutional detail lines into typed rows."""
    return _parse_feed(spark, folder, layouts.INSTITUTIONAL)


def parse_professional_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The professional detail lines as typed rows."""
    return _parse_feed(spark, folder, layouts.PROFESSIONAL)


def parse_procedure_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse procedure lines into typed rows."""
    return _parse_feed(spark, folder, layouts.PROCEDURE)


def parse_revenue_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse institutional revenue lines into typed rows."""
    return _parse_feed(spark, folder, layouts.REVENUE)


def _build_raw_table(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    return Warehouse.scratch(spark).append(
        raw_table(layout),
        deduplicate_parsed_records(_parse_feed(spark, folder, layout), layout),
    )


def load_compound_drug_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated compound drug ingredients into a raw table, keeping the first line per record."""
    return _build_raw_table(spark, folder, layouts.COMPOUND_DRUGS)


def load_immunization_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated vaccine doses into a raw table, keeping the first line per record."""
    return _build_raw_table(spark, folder, layouts.IMMUNIZATION)


def load_lead_test_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated blood lead tests into a raw table, keeping the first line per record."""
    return _build_raw_table(spark, folder, layouts.LEAD_TESTS)


def load_recipient_flag_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load deduplicated recipient flags into a raw table, keeping the first line per record."""
    return _build_raw_table(spark, folder, layouts.RECIPIENT_FLAGS)


def number_new_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the surrogate keys that a load would assign to new claim headers and fills."""
    tables = open_tables(spark, folder)

    def assign_surrogate_keys(layout: Layout) -> DataFrame:
        existing = tables.raw(layout)
        keys = parse_lines(tables.feed_lines, layout).select(
            *DELIVERY_ORDER, *layout.record_key
        )
        return number_records(
            deduplicate_parsed_records(keys, layout, existing),
            layout,
            get_max_surrogate_key(existing, layout),
        ).select(
            "line_id",
            lit(layout.feed).alias("feed"),
            "release_num",
            "dcn",
            "recipient_id",
            col(layout.number).alias("new_number"),
        )

    return union_all(
        run_concurrently(
            spark,
            partial(assign_surrogate_keys, layouts.MAIN_CLAIMS),
            partial(assign_surrogate_keys, layouts.PHARMACY),
        )
    )


def compound_fill_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Return each compound drug claim's ingredients and whether a matching pharmacy claim was delivered."""
    tables = open_tables(spark, folder)
    return quality.compound_fills(
        tables.delivered(layouts.PHARMACY), tables.delivered(layouts.COMPOUND_DRUGS)
    )


def screening_status(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize vaccine doses, lead tests and recipient flags for each roster patient."""
    tables = open_tables(spark, folder)
    patient_feeds = (layouts.IMMUNIZATION, layouts.LEAD_TESTS, layouts.RECIPIENT_FLAGS)
    return care.screening_status(tables.roster, *map(tables.delivered, patient_feeds))
