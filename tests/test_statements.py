"""Tests that every query with a reference SQL statement matches the result of running it in DuckDB."""

from importlib.resources import files

import pytest

from claimloom.plans.index import all_queries
from claimloom.statements import statement
from tests.support.results import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    **{
        name: name
        for name in QUERIES
        if (files("claimloom.plans") / "sql" / f"{name}.sql").is_file()
    },
    "changed_resends": "changed_resends",
    "parse_main_claims_feed": "parsed_main_claims",
    "parse_pharmacy_feed": "parsed_pharmacy",
    "parse_adjustments_feed": "parsed_adjustments",
    "parse_diagnosis_feed": "parsed_diagnosis",
    "parse_institutional_feed": "parsed_institutional",
    "parse_professional_feed": "parsed_nips",
    "parse_procedure_feed": "parsed_procedure",
    "parse_revenue_feed": "parsed_revenue_codes",
    "load_compound_drug_feed": "first_compound_drugs_lines",
    "load_immunization_feed": "first_immunization_lines",
    "load_lead_test_feed": "first_lead_tests_lines",
    "load_recipient_flag_feed": "first_recipient_flags_lines",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_messy_data(spark, messy_folder, name):
    row_count = assert_matches_sql(
        QUERIES[name](spark, messy_folder), messy_folder, statement(STATEMENTS[name])
    )
    assert row_count > 0


@pytest.mark.parametrize(
    "name", ["feed_field_profile", "stage_release", "patient_snapshot", "total_claims"]
)
def test_final_outputs_match_sql_on_sample_data(spark, sample_folder, name):
    data_dir = sample_folder("sf0.01")
    assert (
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, statement(name))
        > 0
    )
