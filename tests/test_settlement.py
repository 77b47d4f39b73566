"""Tests for selecting live claims, fills and details, and for calculating adjusted prices."""

from decimal import Decimal

import pytest

from claimloom.operators.records import deduplicate_raw_records
from claimloom.reports.reconciliation import price_history
from claimloom.schema.layouts import (
    ADJUSTMENTS,
    DIAGNOSIS,
    INSTITUTIONAL,
    MAIN_CLAIMS,
    PHARMACY,
)
from claimloom.sources.tables import SourceTables
from claimloom.views import open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import values

# Each case holds the net price, encounter price, service category, adjustments as (release, void indicator, amount),
# and the expected (price, price rule), or None for a voided claim.
PRICE_CASES = {
    "larger amount": (10, 25, "001", [], (25, "base")),
    "one amount unknown": (10, None, "001", [], (None, "base")),
    "negative amounts": (-10, -25, "001", [], (-10, "base")),
    "placeholder": (5, "9999.99", "030", [], (0, "placeholder")),
    "unpadded placeholder": (None, "99999.99", "30", [], (0, "placeholder")),
    "no immunization": (5, "9999.99", "031", [], (Decimal("9999.99"), "base")),
    "corrected placeholder": (5, "9999.99", "030", [(2, "", 80)], (80, "correction")),
    "corrected to null": (
        5,
        6,
        "001",
        [(1, "", 80), (2, "", None)],
        (None, "correction"),
    ),
    "unknown indicator": (5, 6, "001", [(2, "N", 80)], (6, "base")),
    "latest correction": (5, 6, "001", [(2, "", 90), (3, "", 70)], (70, "correction")),
    "largest in a release": (
        5,
        6,
        "001",
        [(2, "", -1), (2, "", None), (2, "", -7)],
        (-1, "correction"),
    ),
    "resent correction": (
        5,
        6,
        "001",
        [(1, "", 90), (2, "", 70), (3, "", 90)],
        (70, "correction"),
    ),
    "void": (5, 6, "001", [(2, "Y", None), (3, "", 80)], None),
}


@pytest.fixture(scope="module")
def prices(spark, store):
    claims = ClaimSet()
    for name, (
        net_price,
        encounter_price,
        category,
        adjustments,
        _,
    ) in PRICE_CASES.items():
        claim = claims.claim(
            price=net_price,
            dcn=name,
            encounter_price_amt=encounter_price,
            catg_of_service_cd=category,
        )
        claims.add(PHARMACY, claim)
        for release, void_ind, amount in adjustments:
            claims.correct(claim, release, amount)["void_ind"] = void_ind
    views = open_views(spark, store(claims))
    return [
        {
            name: (price, rule)
            for name, price, rule in values(
                df, "dcn", "adjusted_price_amt", "price_rule"
            )
        }
        for df in (views.claims, views.fills)
    ]


@pytest.mark.parametrize("case", PRICE_CASES)
def test_claim_has_expected_price_and_rule(prices, case):
    assert prices[0].get(case) == PRICE_CASES[case][-1]


def test_fills_use_claim_pricing_without_placeholder_rule(prices):
    claim_prices, fill_prices = prices
    assert fill_prices == claim_prices | {
        "placeholder": (Decimal("9999.99"), "base"),
        "unpadded placeholder": (None, "base"),
    }


def test_keeps_first_accepted_record_and_drops_undated_claims(spark, store):
    claims = ClaimSet()
    resent = claims.claim(dcn="resent", price=1, release_num=2)
    claims.add(MAIN_CLAIMS, resent, net_liability_amt=2, release_num=1)
    claims.add(MAIN_CLAIMS, resent, net_liability_amt=3, release_num=1)
    rejected = claims.claim(dcn="accepted later", price=4, rejection_status_cd="Y")
    claims.add(
        MAIN_CLAIMS,
        rejected,
        net_liability_amt=5,
        rejection_status_cd="N",
        release_num=2,
    )
    claims.claim(dcn="blank status", rejection_status_cd="")
    claims.claim(dcn="undated", adjudicated_dt=None)
    undated_fill = claims.fill(dcn="undated fill", adjudicated_dt=None)
    claims.add(PHARMACY, undated_fill, release_num=2)
    claims.void(undated_fill, release=2)

    views = open_views(spark, store(claims))
    assert values(views.claims, "dcn", "adjusted_price_amt") == [
        ("accepted later", 5),
        ("resent", 2),
    ]
    assert values(views.headers, "dcn") == ["accepted later", "resent"]
    assert values(views.fills, "dcn", "release_num") == [("undated fill", 1)]


def test_live_details_require_live_claim_in_same_or_later_release(spark, store):
    claims = ClaimSet()
    claim = claims.claim(release_num=2)
    voided = claims.claim(release_num=2)
    claims.void(voided, release=9)
    for code, release in [
        ("early", 1),
        ("with", 2),
        ("with", 2),
        ("late", 3),
        ("early", 3),
    ]:
        claims.detail(DIAGNOSIS, claim, diag_cd=code, release_num=release)
    claims.detail(DIAGNOSIS, voided, diag_cd="voided")
    claims.detail(DIAGNOSIS, claim, diag_cd="orphan", dcn="no such claim")
    claims.detail(DIAGNOSIS, claim, diag_cd="rejected", rejection_status_cd="Y")

    live_df = open_views(spark, store(claims)).details(DIAGNOSIS).live()
    assert values(live_df, "diag_cd", "pk", "release_num") == [
        ("early", claim["pk"], 1),
        ("with", claim["pk"], 2),
    ]


def test_deduplication_breaks_ties_within_release_by_field_values_with_nulls_last(
    spark, store
):
    claims = ClaimSet()
    claim = claims.claim()
    claims.detail(INSTITUTIONAL, claim, admission_dt=None, ub_type_of_bill_cd="111")
    claims.detail(
        INSTITUTIONAL, claim, admission_dt="2016-01-02", ub_type_of_bill_cd="211"
    )
    claims.detail(
        INSTITUTIONAL, claim, admission_dt="2016-01-01", ub_type_of_bill_cd="811"
    )
    claims.detail(
        INSTITUTIONAL,
        claim,
        admission_dt="2015-01-01",
        ub_type_of_bill_cd="000",
        release_num=2,
    )

    raw_df = SourceTables(spark, store(claims)).raw(INSTITUTIONAL)
    for columns in (None, ["ub_type_of_bill_cd"]):
        assert values(
            deduplicate_raw_records(raw_df, INSTITUTIONAL, columns),
            "ub_type_of_bill_cd",
        ) == ["811"]


def test_price_history_collapses_consecutive_equal_prices(spark, store):
    claims = ClaimSet()
    claim = claims.claim(price=100, release_num=2)
    for release, amount in [(1, 90), (3, 90), (4, None), (6, 70)]:
        claims.correct(claim, release, amount)["delta_net_liability_amt"] = release
    claims.void(claim, release=6)
    claims.void(claims.claim(release_num=2), release=1)

    tables = SourceTables(spark, store(claims))
    history_df = price_history(tables.raw(MAIN_CLAIMS), tables.raw(ADJUSTMENTS))
    assert values(history_df, *history_df.columns) == [
        (1, 2, 4, 90, "repriced"),
        (1, 4, 6, None, "voided"),
    ]
