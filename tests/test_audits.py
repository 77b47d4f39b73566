"""Tests for the feed and staging audits, using small datasets with hand-computed expected results."""

import pytest

from claimloom.schema import layouts
from claimloom.schema.layouts import (
    ADJUSTMENTS,
    DIAGNOSIS,
    EXPECTED_FEEDS,
    MAIN_CLAIMS,
    PROCEDURE,
    REVENUE,
)
from claimloom.sources.tables import SourceTables
from claimloom.streaming.claims import match_revenue_lines, settle_ledger
from tests.support.claim_set import ClaimSet, format_fixed_width
from tests.support.results import collect_normalized_rows


def test_manifest_requires_eleven_feeds_with_exact_names(answers):
    claims = ClaimSet()
    claims.release(7, "2017-01-31")
    for release, changed in {
        7: [],
        8: ["nips", "lead_tests", "Nips"],
        9: ["nips", "lead_tests", "pharmacy"],
    }.items():
        for feed in set(EXPECTED_FEEDS).symmetric_difference(changed):
            claims.line(release, feed, "")
    assert answers(claims)("validate_release_manifest") == [
        (7, "2017-01-31", 13, "", "", 13, "complete"),
        (8, None, 11, "lead_tests,nips", "Nips", 12, "usable"),
        (9, None, 10, "lead_tests,nips,pharmacy", "", 10, "incomplete"),
    ]


@pytest.fixture(scope="module")
def delivered(answers):
    claims = ClaimSet()
    claims.patient("P1")
    claims.patient("P2")
    for dose in [
        *["2016-01-05MMR Measles"] * 2,
        "2016-1-5  MMR again",
        "2016-02-30FLU",
        "2016-03-01FLU",
    ]:
        claims.line(7, "immunization", f"P1       {dose}")
    claims.line(7, "immunization", "")
    for lab, result, confirmed in [
        ("L1", "012", "NA"),
        ("L1", "40", "7"),
        ("", "<99", ""),
    ]:
        lead_test = {
            "recipient_id": "P1",
            "lab_number": lab,
            "test_result": result,
            "confirm_level": confirmed,
        }
        claims.line(7, "lead_tests", format_fixed_width(layouts.LEAD_TESTS, lead_test))
    for flag in ("b", "AB", "", "b"):
        claims.line(7, "recipient_flags", f"P1       {flag}")
    fill = claims.fill(dcn="mixed")
    for dcn, drug, quantity in [
        ("mixed", "X", 1.5),
        ("mixed", "X", 1.5),
        ("mixed", "Y", 2),
        ("lost", "X", None),
    ]:
        ingredient = fill | {
            "dcn": dcn,
            "national_drug_cd": drug,
            "ingr_quan": quantity,
        }
        claims.line(
            7, "compound_drugs", format_fixed_width(layouts.COMPOUND_DRUGS, ingredient)
        )
    return answers(claims)


def test_field_profile_uses_raw_text_before_casting(delivered):
    assert [
        row[2:] for row in delivered("feed_field_profile") if row[1] == "immunization"
    ] == [
        ("immn_dt", 6, 1, 1, 4, "2016-01-05", "2016-1-5"),
        ("immn_typ", 6, 1, 0, 2, "FLU", "MMR"),
        ("imunz_typ_desc", 6, 3, 0, 2, "Measles", "again"),
        ("recipient_id", 6, 1, 0, 1, "P1", "P1"),
    ]


def test_confirmed_lead_level_overrides_initial_result(delivered):
    assert delivered("screening_status") == [
        ("P1", 2, "2016-03-01", 1, 12, "AB,b"),
        ("P2", 0, None, 0, None, ""),
    ]


def test_resent_ingredients_are_deduplicated(delivered):
    actual = delivered(
        "compound_fill_ingredients", "dcn", "ingredients", "quantity", "has_fill"
    )
    assert actual == [("lost", 1, None, False), ("mixed", 2, 3.5, True)]


@pytest.fixture(scope="module")
def two_releases():
    """Build claims covering every disposition. Release 2 has a resend, a repricing, a void and a new claim."""
    claims = ClaimSet()
    claims.patient("P1")
    live = claims.claim(dcn="kept", provider_id="H1")
    claims.add(MAIN_CLAIMS, live, release_num=2, net_liability_amt=111)
    voided = claims.claim(dcn="voided", price=50, provider_id="H1")
    rejected = claims.claim(
        dcn="rejected", price=30, provider_id="H1", rejection_status_cd="Y"
    )
    undated = claims.claim(dcn="undated", price=20, adjudicated_dt=None)
    off_roster = claims.claim(
        "P2", "2016-07-09", 10, dcn="stranger", provider_id="H1", release_num=2
    )
    orphan = live | {"dcn": "nobody"}
    claims.correct(live, 1, 90)
    claims.correct(live, 2, 80)["delta_net_liability_amt"] = -10
    claims.correct(voided, 2, 5)
    claims.void(voided, 2)
    claims.void(orphan, 2)
    claims.detail(ADJUSTMENTS, claims.fill(dcn="fill", price=7), void_ind="N")
    for claim in (live, voided, rejected, undated, orphan):
        claims.detail(DIAGNOSIS, claim, diag_cd="A")
    for claim, code in [(live, "A"), (live, "late"), (off_roster, "a")]:
        claims.detail(DIAGNOSIS, claim, diag_cd=code, release_num=2)
    return claims


@pytest.fixture(scope="module")
def staged(answers, two_releases):
    return answers(two_releases)


def test_rows_link_to_rejected_and_voided_but_not_undated_headers(staged):
    assert staged(
        "link_claim_keys",
        "table_name",
        "dcn",
        "pk",
        "header_release",
        "row_count",
        "late_rows",
    ) == [
        ("raw_adjustments", "fill", None, None, 1, 0),
        ("raw_adjustments", "kept", 1, 1, 2, 1),
        ("raw_adjustments", "nobody", None, None, 1, 0),
        ("raw_adjustments", "voided", 3, 1, 2, 2),
        ("raw_diagnosis", "kept", 1, 1, 3, 2),
        ("raw_diagnosis", "nobody", None, None, 1, 0),
        ("raw_diagnosis", "rejected", 4, 1, 1, 0),
        ("raw_diagnosis", "stranger", 6, 2, 1, 0),
        ("raw_diagnosis", "undated", None, None, 1, 0),
        ("raw_diagnosis", "voided", 3, 1, 1, 0),
    ]


def test_orphan_pruning_keeps_resent_and_late_rows_of_matched_claims(staged):
    assert staged("prune_orphan_details") == [
        ("raw_diagnosis", 1, 1, 2, 2),
        ("raw_diagnosis", 2, 2, 0, 1),
    ]


def test_every_raw_row_has_one_disposition(staged):
    assert staged("raw_to_fact_reconciliation") == [
        ("medical", 1, "fact", 1, 100, 80),
        ("medical", 1, "rejected", 1, 30, 0),
        ("medical", 1, "undated", 1, 20, 0),
        ("medical", 1, "voided", 1, 50, 0),
        ("medical", 2, "fact", 1, 10, 10),
        ("medical", 2, "resent", 1, 111, 0),
        ("pharmacy", 1, "fact", 1, 7, 7),
    ]


def test_void_is_restated_at_previous_price(staged):
    assert staged("release_restatement") == [
        ("medical", "2016-06-01", 140, 0, 0, 1, 50, -10, 80),
        ("medical", "2016-07-01", 0, 1, 10, 0, 0, 0, 10),
        ("pharmacy", "2016-06-01", 7, 0, 0, 0, 0, 0, 7),
    ]


def test_staging_latest_release_reports_repriced_and_voided_claims(staged):
    report = staged("stage_newest_release")
    assert len(report) == 12 + 7 + 2
    assert [row for row in report if row[4]] == [
        ("stage_diagnosis", "Delete", None, 2, 1, None, None),
        ("stage_diagnosis", "Insert", None, 2, 1, None, None),
        ("stage_diagnosis", "Stored", None, 2, 2, None, None),
        ("stage_main_claims", "Delete", None, 2, 1, None, None),
        ("stage_main_claims", "Insert", None, 2, 1, None, None),
        ("stage_main_claims", "Repriced", 1, 1, 1, 90, 80),
        ("stage_main_claims", "Stored", None, 2, 2, None, None),
        ("stage_main_claims", "Voided", 3, 1, 1, 50, None),
        ("stage_pharmacy", "Stored", None, 2, 1, None, None),
    ]


def test_classifies_adjustment_outcomes(staged):
    assert staged("adjustment_outcomes") == [
        (1, "ignored", 1, 0),
        (1, "superseded", 1, 0),
        (2, "in force", 1, -10),
        (2, "moot", 1, 0),
        (2, "unmatched", 1, 0),
        (2, "void", 1, 0),
    ]


def test_resends_conflict_only_when_values_differ(staged):
    field_stats = staged("changed_resends")
    assert [row for row in field_stats if row[3]] == [
        ("raw_main_claims", "net_liability_amt", 1, 1)
    ]
    assert ("raw_diagnosis", "primary_diag_ind", 1, 0) in field_stats


def test_only_live_diagnoses_are_counted(staged):
    assert staged("diagnosis_counts") == [("P1", "A", "", 1), ("P2", "a", "", 1)]


def test_scorecard_counts_undated_claim_only_as_submitted(staged):
    assert staged("provider_scorecard") == [
        ("", 1, 0, 0, 0, 0, 0, 0, None),
        ("H1", 4, 1, 1, 2, 1, 2, 90, 164),
    ]


def test_ledger_applies_corrections_and_voids(spark, store, two_releases):
    ledger_df = settle_ledger(
        *map(SourceTables(spark, store(two_releases)).raw, (MAIN_CLAIMS, ADJUSTMENTS))
    )
    actual = collect_normalized_rows(
        ledger_df, "pk", "claim_state", "adjusted_price_amt", "adjustments"
    )
    assert actual == [(1, "live", 80, 2), (3, "voided", None, 2), (6, "live", 10, 0)]


def test_detects_total_mismatches_and_matches_revenue_lines_to_headers(
    spark, store, answers
):
    claims = ClaimSet()
    bills = [
        [("0001", 10.01), ("0450", 4), ("", 6)],
        [("0001", 4), ("0450", 4), ("0300", None)],
        [("0450", 4)],
        [],
    ]
    for lines in [*bills, [("0001", 3)]]:
        claim = claims.claim(record_id_cd="O", provider_id="H1")
        for code, charge in lines * 2:
            claims.detail(
                REVENUE, claim, revenue_cd=code, revenue_total_charge_amt=charge
            )
    claims.detail(
        REVENUE, claim, revenue_cd="0450", revenue_total_charge_amt=3, release_num=2
    )
    claims.detail(
        REVENUE, claims.claim() | {"dcn": "nobody"}, revenue_total_charge_amt=8
    )
    assert answers(claims)("revenue_total_mismatches") == [
        (1, "H1", 2, 10.01, 10, 0.01),
        (5, "H1", 0, 3, 0, 3),
    ]

    matches_df = match_revenue_lines(
        *map(SourceTables(spark, store(claims)).raw, (MAIN_CLAIMS, REVENUE))
    )
    assert collect_normalized_rows(
        matches_df, "pk", "match_state", "line_count", "late_lines", "charges"
    ) == [
        (None, "lines_only", 1, 0, 8),
        (1, "matched", 3, 0, 10),
        (2, "matched", 3, 0, 4),
        (3, "matched", 1, 0, 4),
        (4, "header_only", 0, 0, 0),
        (5, "matched", 2, 1, 3),
    ]


def test_same_document_lines_and_voided_claims_are_not_duplicate_billing(answers):
    claims = ClaimSet()
    for dcn, line, code, price in [
        ("B", "01", "X", 30),
        ("A", "01", "X", 1),
        ("A", "02", "X", 2),
        ("C", "01", "Y", 4),
    ]:
        claims.professional_claim(
            "A",
            {code: "1"},
            dcn=dcn,
            service_line_nbr=line,
            price=price,
            provider_id="H1",
        )
    claims.void(claims.professional_claim("A", {"Y": "1"}, provider_id="H1"), 1)
    assert answers(claims)("duplicate_billing") == [
        ("P1", "H1", "2016-06-01", "X", 2, 3, "A", 33, 30)
    ]


def test_reports_missing_details_and_unmapped_codes(answers):
    claims = ClaimSet()
    claims.detail(layouts.INSTITUTIONAL, claims.claim(record_id_cd="I"), release_num=3)
    claims.detail(PROCEDURE, claims.claim(), proc_cd="known")
    claims.professional_claim("A", {})
    claims.professional_claim("A", {"KNOWN": "1"})
    claims.facility_claim("O", "0001", "0450", "450")
    claims.facility_claim("O", "450", patient="P2", release_num=2)
    claims.detail(DIAGNOSIS, claims.facility_claim("I"), diag_cd="A", icd_version="9")
    claims.entry("procedure", "known")
    claims.entry("revenue", "0450")
    claims.entry("grouper", "A", icd_version="10")
    run_query = answers(claims)
    actual = run_query("uncategorized_claims", "pk", "missing_detail", "late_release")
    assert actual == [
        (1, "institutional", 3),
        (2, "nips", None),
        (3, "procedure", None),
    ]
    assert run_query("unmapped_codes") == [
        ("grouper", "A", "9", 1, 1, 1, 1),
        ("procedure", "KNOWN", "", 1, 1, 1, 1),
        ("revenue", "450", "", 2, 2, 1, 2),
    ]
