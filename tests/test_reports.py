"""Tests for the cost, cohort, risk tier and provider reports, using small datasets with hand-computed results."""

import hashlib

import pytest
from pytest import approx

from claimloom.jobs.research import export_extract
from claimloom.schema.code_maps import PRIMARY_RULES
from claimloom.schema.layouts import DIAGNOSIS, INSTITUTIONAL
from claimloom.views import open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import collect_normalized_rows


@pytest.fixture(scope="module")
def program():
    """Build a claim set where P1 has exactly twelve windows of follow-up, P2 one day less, and P3 has no claims."""
    claims = ClaimSet()
    claims.release(1, "2016-06-30")
    claims.release(2, "2016-12-31")
    engaged = {"engagement_date": "2016-02-01", "gender": "female", "program_age": 14}
    claims.patient(
        "P1",
        program_date="2016-01-07",
        initial_enrollment_date="2016-10-31",
        initial_release=1,
        **engaged,
    )
    claims.patient(
        "P2", program_date="2016-01-08", initial_enrollment_date="2016-12-01"
    )
    claims.patient("P3", program_date="2015-01-01", **engaged)
    claims.claim("P1", "2014-06-29", 1)
    claims.claim("P1", "2016-01-06", 40)
    claims.facility_claim(
        "I", day="2016-03-07", service_thru_dt="2016-03-09", price=500
    )
    late = claims.claim("P1", "2016-03-31", release_num=2)
    asthma = claims.claim("P2", "2016-12-05", 655, release_num=2)
    for claim, code, primary_ind in [
        (late, "B", "N"),
        (late, "Z", "Y"),
        (asthma, "J", ""),
        (asthma, "Z", ""),
    ]:
        claims.detail(
            DIAGNOSIS,
            claim,
            diag_cd=code,
            icd_version="10",
            primary_diag_ind=primary_ind,
        )
    claims.fill("P1", "2016-10-01", 10, national_drug_cd="Y")
    claims.fill("P1", "2016-12-02", 5, national_drug_cd="X")
    claims.report_entry("INPATIENT/INPATIENT/INPATIENT_IP", "STAYS")
    claims.entry(PRIMARY_RULES, "J", group_name="Asthma", incl_excl="I")
    for code, group in [("J", "lungs"), ("B", "bones")]:
        claims.entry(
            "grouper", code, icd_version="10", ccs_category=group, chronic_indicator=1
        )
    return claims


@pytest.fixture(scope="module")
def costs(answers, program):
    return answers(program)


def test_retention_cutoff_is_two_years_before_initial_release(costs):
    assert costs("fact_exclusions") == [
        (1, "P1", "2014-06-29", 1, "retention", "2014-06-30")
    ]


def test_lag_triangle_accumulates_monthly_cost_by_lag(costs):
    assert costs("claim_lag_triangle") == [
        ("2014-06-01", 24, 1, 1, 1, 1),
        ("2016-01-01", 5, 1, 40, 40, 1),
        ("2016-03-01", 3, 1, 500, 500, approx(5 / 6)),
        ("2016-03-01", 9, 1, 100, 600, 1),
        ("2016-12-01", 0, 1, 655, 655, 1),
    ]


def test_cost_windows_are_contiguous_with_twelve_window_rolling_total(costs):
    windows = {
        row[1]: row[2:] for row in costs("patient_window_costs") if row[0] == "P1"
    }
    assert list(windows) == list(range(-1, 12))
    assert [windows[window_num] for window_num in (-1, 2, 10, 11)] == [
        (40, 0, 0, 0, 40),
        (600, 0, 1, 3, 640),
        (0, 0, 0, 0, 650),
        (0, 5, 0, 0, 615),
    ]


def test_pre_post_costs_require_full_year_of_follow_up(costs):
    assert costs("program_pre_post_costs") == [
        ("NA", "Low", True, 1, 0, 0, 0, 0),
        ("Other", "Low", True, 1, 40, 615, 575, 575),
    ]


def test_rollup_counts_distinct_patients_at_each_level(costs):
    rows = costs("category_cost_rollup")
    assert len(rows) == 10
    assert rows[:4] == [
        (0, "ALL", "ALL", "ALL", 6, 2, 1310, 1, 3),
        (1, "INPATIENT", "ALL", "ALL", 1, 1, 500, 1, 3),
        (1, "PHARMACY", "ALL", "ALL", 2, 1, 15, 0, 0),
        (1, "UNCATEGORIZED", "ALL", "ALL", 3, 2, 795, 0, 0),
    ]


def test_enrollment_month_counts_as_full_member_month(costs):
    assert costs("member_month_costs") == [
        ("Asthma", "2016-12-01", 1, 1, 655, 655),
        ("Other", "2016-10-01", 1, 1, 10, 10),
        ("Other", "2016-11-01", 1, 0, 0, 0),
        ("Other", "2016-12-01", 1, 1, 5, 5),
    ]


def test_top_five_percent_rounds_up_and_breaks_ties_by_lowest_patient_id(costs):
    assert costs("high_cost_patients") == [(2016, "P1", "Other", 655, 1, 0.5)]


def test_diagnosis_group_prefers_primary_diagnosis_then_lowest_code(costs):
    assert costs("diagnosis_group_costs") == [
        ("NONE", 3, 1, 541, 0),
        ("UNMAPPED", 1, 1, 100, 0),
        ("lungs", 1, 1, 655, 655),
    ]


def test_cost_share_denominator_includes_drugs_outside_top_ten(answers):
    claims = ClaimSet()
    claims.patient("P1")
    for drug in ["", *"KJIHGFEDCBA", "K"]:
        claims.fill(national_drug_cd=drug)
    ranked = answers(claims)(
        "top_drugs_by_condition", "cost_rank", "national_drug_cd", "fills", "cost_share"
    )
    assert ranked[0] == (1, "K", 2, approx(2 / 12))
    assert ranked[1:] == [
        (rank, drug, 1, approx(1 / 12)) for rank, drug in enumerate("ABCDEFGHI", 2)
    ]


def test_extract_masks_small_groups_and_does_not_leak_secret(
    spark, store, program, tmp_path
):
    views = open_views(spark, store(program))
    secret = "a secret made up for the test"
    study_id = hashlib.sha256(f"{secret}:P1".encode()).hexdigest()
    unmasked_df = export_extract(views, secret, str(tmp_path), min_group_size=1).filter(
        "service_day IN (-1, 60)"
    )
    assert collect_normalized_rows(unmasked_df) == [
        (
            study_id,
            "Other",
            "Unknown",
            10,
            False,
            "Low",
            True,
            -1,
            None,
            40,
            None,
            None,
        ),
        (study_id, "Other", "Unknown", 10, False, "Low", True, 60, "STAYS", 500, 1, 3),
    ]
    masked_df = export_extract(views, secret, str(tmp_path), min_group_size=2)
    assert (
        collect_normalized_rows(
            masked_df, "diagnosis_category", "gender", "age_band", "masked"
        )
        == [(None, None, None, True)] * 6
    )
    assert not any(
        secret.encode() in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_patient_exits_and_reenters_cohort_at_75_percent_threshold(answers):
    claims = ClaimSet()
    claims.entry(PRIMARY_RULES, "S", group_name="SCD", incl_excl="I")
    claims.entry(PRIMARY_RULES, "T", group_name="SCD", incl_excl="E")
    for day, codes in enumerate(["S", "T", "SS", "T"], 1):
        claims.diagnosed("P1", *codes, day=f"2016-01-0{day}")
    claims.diagnosed("never", "S", "T")
    assert answers(claims)("cohort_entry_dates") == [
        ("P1", "SCD", "2016-01-01", 2, "2016-01-04", False)
    ]


def test_comorbidity_sets_require_five_patients_and_diagnosis_pairs_skip_blank_codes(
    answers,
):
    claims = ClaimSet()
    for patient_num, codes in enumerate(["ABC", "ABC", "ABC", "ABC", "AB", "A", ""]):
        claim = claims.claim(f"P{patient_num}")
        for code in ["", *codes]:
            claims.detail(DIAGNOSIS, claim, diag_cd=code, icd_version="10")
    for code in "ABC":
        claims.entry(
            "grouper",
            code,
            icd_version="10",
            ccs_category=code.lower(),
            chronic_indicator=1,
        )
    run_query = answers(claims)
    assert run_query("comorbidity_sets") == [("a,b", 2, 5, approx(5 / 6))]
    assert run_query("frequent_diagnosis_pairs") == [
        ("A", "B", 5, 6),
        ("A", "C", 4, 6),
        ("B", "C", 4, 6),
    ]


def test_single_inpatient_stay_lowers_high_risk_tier_to_medium(answers):
    claims = ClaimSet()
    for release_num, day in enumerate(["2016-06-30", "2016-07-31", "2016-08-31"], 1):
        claims.release(release_num, day)
    for patient in ("busy", "new", "well", "fine"):
        claims.patient(patient, program_date="2016-07-31")
    claims.revenue_entry("0450", "EMERGENCY", 1)
    claims.report_entry("OUTPATIENT/EMERGENCY/EMERGENCY_OP", "ED")
    for day in range(1, 5):
        claims.facility_claim("O", "0450", patient="busy", day=f"2016-06-0{day}")
    for patient in ("busy", "new"):
        claims.facility_claim("I", patient=patient, day="2016-07-31", release_num=2)
    run_query = answers(claims)
    assert run_query("risk_transitions") == [
        (2, "High", "Medium", 1, 1),
        (2, "Low", "Low", 2, approx(2 / 3)),
        (2, "Low", "Medium", 1, approx(1 / 3)),
    ]
    assert run_query("program_risk_distribution") == [
        ("NA", "Low", "Low", 2, 0.5),
        ("NA", "Medium", "High", 1, 0.25),
        ("NA", "Medium", "Medium", 1, 0.25),
    ]


def test_billing_groups_link_providers_transitively_without_matching_payee_to_npi(
    answers,
):
    claims = ClaimSet()
    for provider, payee, npi in [
        ("H1", "E", ""),
        ("H2", "E", "N"),
        ("H4", "N", ""),
        ("", "N", "N"),
        ("H4", "", ""),
    ]:
        claims.claim(provider_id=provider, payee_id=payee, provider_npi=npi)
    claims.fill(provider_id="H3", provider_npi="N")
    groups = answers(claims)("provider_billing_groups")
    assert groups == [
        ("H1", "H1", 3, 3),
        ("H2", "H1", 3, 3),
        ("H3", "H1", 3, 3),
        ("H4", "H4", 1, 2),
    ]


def test_case_mix_baseline_excludes_cases_from_same_hospital(answers):
    claims = ClaimSet()
    stays = [
        ("H1", "1", 2, 100),
        ("H1", "1", 4, 300),
        ("H2", "1", 6, 50),
        ("H2", "", 9, 999),
        ("H3", "2", 1, 1),
    ]
    for provider, severity, days, price in [*stays, ("H3", "1", 9, None)]:
        stay = claims.claim(
            price=price,
            record_id_cd="I",
            provider_id=provider,
            service_thru_dt=f"2016-06-0{days}",
        )
        claims.detail(INSTITUTIONAL, stay, drg_group_cd="001", soi_cd=severity)
    assert answers(claims)("hospital_case_mix_comparison") == [
        ("H1", 2, 2, 6, 12, 0.5, 400, 100, 4),
        ("H2", 2, 1, 6, 3, 2, 50, 200, 0.25),
        ("H3", 1, 0, 0, 0, None, 0, 0, None),
    ]
