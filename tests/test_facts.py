"""Fact table exclusion rules and the assignment of claims to time windows."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from claimloom.jobs.facts import rebuild_facts
from claimloom.schema.catalog import FACTS, STAGED_CLAIMS
from claimloom.schema.code_maps import PRIMARY_RULES
from claimloom.sources.warehouse import Warehouse
from claimloom.views import open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import assert_same_rows, collect_by_key, values


@pytest.fixture(scope="module")
def claims():
    claims = ClaimSet()
    claims.release(1, "2019-06-01")
    claims.entry(PRIMARY_RULES, "EARLY", group_name="Prematurity", incl_excl="I")

    claims.patient("premature", program_age=0, dob="2019-01-01")
    claims.diagnosed("premature", "EARLY", day="2019-04-02")
    claims.claim("premature", "2018-12-31")
    claims.claim("premature", "2019-04-01")
    claims.fill("premature", "2019-01-02")

    claims.patient("retained", initial_release=1)
    for service_date in ("2017-05-31", "2017-06-01", None):
        claims.claim("retained", service_date)
    claims.fill("retained", "2017-05-31")

    claims.patient("timed", program_date="2019-03-01", initial_release=99)
    for offset in (-5000, -31, -30, -1, 0, 29, 30):
        claims.claim("timed", date(2019, 3, 1) + timedelta(offset), release_num=2)
    claims.claim("off the roster", None)
    return claims


@pytest.fixture(scope="module")
def warehouse(spark, store, claims):
    warehouse = Warehouse.scratch(spark)
    rebuild_facts(open_views(spark, store(claims)), warehouse)
    return warehouse


def read_patient_facts(warehouse, patient_id, *columns):
    return values(
        warehouse.read(FACTS).filter(col("recipient_id") == patient_id), *columns
    )


def test_excludes_newborn_claims_but_keeps_newborn_fills(warehouse):
    assert read_patient_facts(warehouse, "premature", "service_from_dt") == [
        date(2019, 1, 2),
        date(2019, 4, 2),
    ]


def test_excludes_history_more_than_two_years_before_initial_release(warehouse):
    facts = read_patient_facts(warehouse, "retained", "service_from_dt", "month_window")
    assert facts == [(None, None), (date(2017, 6, 1), None)]


def test_month_window_floors_to_thirty_day_buckets(warehouse):
    assert read_patient_facts(warehouse, "timed", "month_window") == [
        -167,
        -2,
        -1,
        -1,
        0,
        0,
        1,
    ]
    assert read_patient_facts(warehouse, "off the roster", "month_window") == [0]


def test_fill_maps_to_single_day_pharmacy_fact(warehouse):
    fill = collect_by_key(warehouse.read(FACTS), "pk")[-1]
    assert {fill.category1, fill.category2, fill.category3, fill.report_category} == {
        "PHARMACY"
    }
    assert {
        fill.visit,
        fill.encounter,
        fill.service_count,
        fill.procedure_count,
        fill.visit_inpatient_days,
    } == {0}
    assert fill.service_thru_dt == fill.service_from_dt


def test_newborn_flag_persists_after_cohort_rules_are_removed(spark, store, claims):
    warehouse = Warehouse.scratch(spark)
    original_facts_df = rebuild_facts(open_views(spark, store(claims)), warehouse)
    staged_locations = warehouse.locations(STAGED_CLAIMS)
    claims_without_rules = ClaimSet()
    claims_without_rules.tables |= claims.tables | {"code_maps": []}

    assert_same_rows(
        rebuild_facts(open_views(spark, store(claims_without_rules)), warehouse),
        original_facts_df,
    )
    assert warehouse.read(STAGED_CLAIMS).filter("prematurity_flag = 1").count() == 2
    assert warehouse.locations(STAGED_CLAIMS) == staged_locations
