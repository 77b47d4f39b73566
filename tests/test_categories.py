"""Tests for the service categories and utilization counts of each claim type."""

import pytest
from pyspark.sql.functions import col, when

from claimloom.jobs.categorize import categorize_staged_claims
from claimloom.operators.categories import CATEGORY_TYPES, categorize_outpatient
from claimloom.schema.catalog import STAGED_CLAIMS
from claimloom.schema.layouts import INSTITUTIONAL, PROCEDURE
from claimloom.sources.warehouse import Warehouse
from claimloom.views import open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import collect_by_key, values

# (place of service, {procedure code: sequence number}, expected category3)
PROFESSIONAL_CASES = [
    ("A", {"VISIT": "1"}, "OFFICE_VISIT"),
    ("C", {"VISIT": "1"}, "HOSPITAL_OUTPATIENT_VISIT"),
    ("F", {"VISIT": "1"}, "RURAL_HEALTH_CLINIC_VISIT"),
    ("K", {"VISIT": "1"}, "HOME_VISIT"),
    ("a", {"VISIT": "1"}, "OTHER_OUTPATIENT_VISIT"),
    ("A", {"99441": "1"}, "TELEPHONE_VISIT"),
    ("K", {"G0427": "1"}, "TELEPHONE_VISIT"),
    ("A", {"99449": "1"}, "OTHER_PROF"),
    ("A", {"CONSULT": "1"}, "OFFICE_CONSULT"),
    ("B", {"CONSULT": "1"}, "INPATIENT_CONSULT"),
    ("C", {"CONSULT": "1"}, "OUTPATIENT_CONSULT"),
    ("", {"CONSULT": "1"}, "OTHER_CONSULT"),
    ("A", {"H1": "1"}, "COMMUNITY_HEALTH_PROF"),
    ("A", {"M1": "1"}, "MENTAL_HEALTH_PROF"),
    ("A", {"LAB": "1"}, "LABORATORY_PROF"),
    ("A", {"TOOTH": "1"}, "DENTAL_PROCEDURES"),
    ("A", {"LAB": "10", "TOOTH": "2"}, "DENTAL_PROCEDURES"),
    ("A", {"LAB": "", "H1": "-1", "TOOTH": "99"}, "DENTAL_PROCEDURES"),
    ("A", {"TOOTH": "01", "LAB": "1"}, "LABORATORY_PROF"),
]
# (bill type, revenue codes, expected (category2, category3, service_count))
INPATIENT_CASES = [
    ("111", ["0001", "0120", "0250"], ("INPATIENT", "INPATIENT_IP", 2)),
    ("129", [], ("INPATIENT", "INPATIENT_IP", 0)),
    ("120", [""], ("OTHER", "OTHER_IP", 1)),
    ("211", ["450"], ("SNF", "SNF_IP", 1)),
    ("829", [], ("HOSPICE", "HOSPICE_IP", 0)),
    ("", [], ("OTHER", "OTHER_IP", 0)),
    ("11X", [], ("OTHER", "OTHER_IP", 0)),
    ("111", ["0450"], ("INPATIENT", "EMERGENCY_IP", 1)),
    ("211", ["0981"], ("SNF", "EMERGENCY_IP", 1)),
]
# (revenue lines, expected (category3, report_category, service_count))
OUTPATIENT_CASES = [
    (["0001", "0300", "0450"], ("EMERGENCY_OP", "ED", 2)),
    (["0300"], ("LABORATORY_OP", None, 1)),
    (["0001", "0999"], ("UNCLASSIFIED", "OTHER", 1)),
    ([], ("UNCLASSIFIED", "OTHER", -1)),
    (["0450/RIDE"], ("AMBULANCE_OP", None, 1)),
    (["0450/RIDE", "0300"], ("LABORATORY_OP", None, 1)),
    (["0300/CLINIC", "0300"], ("OUTPATIENT_OP", None, 1)),
    (["0450/BOTH"], ("DME_OP", None, 1)),
    (["0450/ODD"], ("EMERGENCY_OP", "ED", 1)),
]
PROCEDURE_SERVICES = {
    "OUTPATIENT_VISIT": ["VISIT", "99441", "G0427"],
    "CONSULTATION": ["CONSULT"],
    "MENTAL_COMMUNITY_HEALTH": ["H1", "M1"],
    "LABORATORY": ["LAB", "VISIT"],
    "DENTAL_PROCEDURES": ["TOOTH"],
}


@pytest.fixture(scope="module")
def views(spark, store):
    claims = ClaimSet()
    for service, codes in PROCEDURE_SERVICES.items():
        for code in codes:
            claims.entry("procedure", code, category2=service)
    claims.revenue_entry("0450", "EMERGENCY", 1)
    claims.revenue_entry("0300", "LABORATORY", 7)
    code_sets = {
        "AMBULANCE_OP": ["RIDE"],
        "OUTPATIENT_OP": ["CLINIC", "BOTH"],
        "DME_OP": ["BOTH"],
        "OTHER_OP": ["ODD"],
    }
    for category, codes in code_sets.items():
        for code in codes:
            claims.entry("hcpcs", code, category3=category)
    claims.report_entry("OUTPATIENT/EMERGENCY/EMERGENCY_OP", "ED")
    claims.report_entry("OUTPATIENT/UNCLASSIFIED/UNCLASSIFIED", "OTHER")

    for number, (place_of_service, procedures, _) in enumerate(PROFESSIONAL_CASES):
        claims.professional_claim(
            place_of_service, procedures, dcn=f"professional {number}"
        )
    for number, (bill_type, lines, _) in enumerate(INPATIENT_CASES):
        claims.facility_claim(
            "I", *lines, bill_type=bill_type, dcn=f"inpatient {number}"
        )
    for number, (lines, _) in enumerate(OUTPATIENT_CASES):
        claims.facility_claim("O", *lines, dcn=f"outpatient {number}")

    stay = claims.facility_claim(
        "I", dcn="stay", day="2016-02-27", service_thru_dt="2016-03-01"
    )
    for code in ("A", "B", "", "B"):
        claims.detail(PROCEDURE, stay, proc_cd=code)
    claims.facility_claim("I", dcn="open stay", service_thru_dt=None)
    claims.detail(
        INSTITUTIONAL,
        claims.professional_claim(
            "A", {"LAB": "1"}, dcn="both kinds", record_id_cd="I"
        ),
    )
    claims.professional_claim("A", {}, dcn="no procedure")
    claims.detail(
        INSTITUTIONAL, claims.claim(dcn="late detail", record_id_cd="O"), release_num=2
    )
    return open_views(spark, store(claims))


@pytest.fixture(scope="module")
def categorized(views):
    return collect_by_key(views.categorized, "dcn")


@pytest.mark.parametrize("number", range(len(PROFESSIONAL_CASES)))
def test_categorizes_professional_claims(categorized, number):
    claim = categorized[f"professional {number}"]
    assert (claim.category1, claim.category3) == (
        "NIPS",
        PROFESSIONAL_CASES[number][-1],
    )
    assert (
        claim.service_count,
        claim.procedure_count,
        claim.visit_inpatient_days,
        claim.encounter,
    ) == (0, 0, 0, 1)


@pytest.mark.parametrize("number", range(len(INPATIENT_CASES)))
def test_categorizes_inpatient_claims(categorized, number):
    claim = categorized[f"inpatient {number}"]
    assert (claim.category2, claim.category3, claim.service_count) == INPATIENT_CASES[
        number
    ][-1]
    assert (claim.category1, claim.visit_inpatient_days) == ("INPATIENT", 1)


@pytest.mark.parametrize("number", range(len(OUTPATIENT_CASES)))
def test_categorizes_outpatient_claims(categorized, number):
    claim = categorized[f"outpatient {number}"]
    assert (
        claim.category3,
        claim.report_category,
        claim.service_count,
    ) == OUTPATIENT_CASES[number][-1]


def test_counts_inpatient_days_and_procedures(categorized):
    assert (
        categorized["stay"].visit_inpatient_days,
        categorized["stay"].procedure_count,
    ) == (4, 3)
    assert categorized["open stay"].visit_inpatient_days is None


def test_professional_detail_takes_precedence(categorized):
    assert categorized["both kinds"].category1 == "NIPS"


@pytest.mark.parametrize("name", ["no procedure", "late detail"])
def test_claim_without_required_details_stays_uncategorized(categorized, name):
    assert {categorized[name][column] for column in CATEGORY_TYPES} == {None}


def test_floor_at_zero_prevents_negative_service_count(views):
    claims_df = categorize_outpatient(
        views.headers, views.services, views.tables.code_maps, floor_at_zero=True
    )
    assert min(values(claims_df, "service_count")) == 0


def test_skips_already_categorized_claims(spark, views):
    warehouse = Warehouse.scratch(spark)
    manual_category = when(col("dcn") != "stay", "BY_HAND")
    warehouse.replace(
        STAGED_CLAIMS, views.claims.withColumn("category1", manual_category)
    )
    categorize_staged_claims(views, warehouse)
    changed_df = warehouse.read(STAGED_CLAIMS).filter(
        "category1 <> 'BY_HAND' OR category2 IS NOT NULL"
    )
    assert values(changed_df, "dcn", "category1") == [("stay", "INPATIENT")]

    locations_before_rerun = warehouse.locations(STAGED_CLAIMS)
    categorize_staged_claims(views, warehouse)
    assert warehouse.locations(STAGED_CLAIMS) == locations_before_rerun
