"""Tests for stays, follow-up visits, episodes, drug coverage and continuity of care, using hand-computed results."""

from datetime import date, timedelta

import pytest

from claimloom.plans import risk
from tests.support.claim_set import ClaimSet
from tests.support.results import values


def day(offset):
    return date(2016, 1, 1) + timedelta(offset)


@pytest.fixture(scope="module")
def folder(store):
    claims = ClaimSet()
    claims.entry("procedure", "VISIT", category2="OUTPATIENT_VISIT")
    for start_offset, end_offset in [(0, 10), (2, 3), (11, 5), (41, None), (72, 72)]:
        claims.facility_claim(
            "I", day=day(start_offset), service_thru_dt=end_offset and day(end_offset)
        )
    for offset, provider in [(10, "A"), (29, "A"), (29, "A"), (30, "A"), (72, "B")]:
        claims.professional_claim(
            "A", {"VISIT": "1"}, day=day(offset), price=1, provider_id=provider
        )
    for offset, days_supply in [(0, 30), (20, 30), (70, 10), (70, 5), (75, 0), (86, 4)]:
        claims.fill(
            day=day(offset),
            drug_days_supply_nbr=days_supply,
            drug_specific_therapeutic_class_cd="X",
        )
    return store(claims)


def test_nested_and_next_day_claims_merge_into_one_stay(spark, folder):
    stays_df = risk.inpatient_readmissions(spark, folder)
    assert values(
        stays_df, "admit_date", "discharge_date", "claims", "days_to_next", "readmitted"
    ) == [
        (day(0), day(11), 3, 30, True),
        (day(41), day(41), 1, 31, False),
        (day(72), day(72), 1, None, False),
    ]


def test_follow_up_is_strictly_after_event_end_date(spark, folder):
    follow_ups = values(
        risk.acute_follow_up(spark, folder), "service_from_dt", "days_to_visit"
    )
    assert follow_ups == [
        (day(0), 19),
        (day(2), 7),
        (day(11), 18),
        (day(41), 31),
        (day(72), None),
    ]


def test_events_inside_an_episode_do_not_extend_it(spark, folder):
    episodes = values(
        risk.acute_care_episodes(spark, folder),
        "episode_no",
        "start_date",
        "ip_days",
        "claims",
        "cost",
    )
    assert episodes == [
        (1, day(0), 3, 6, 303),
        (2, day(41), 1, 1, 100),
        (3, day(72), 1, 2, 101),
    ]


def test_early_refills_are_carried_forward(spark, folder):
    coverage_df = risk.medication_coverage(spark, folder)
    assert values(coverage_df, "fills", "span_days", "covered_days", "longest_gap") == [
        (5, 90, 79, 10)
    ]


def test_continuity_is_probability_that_two_visits_share_provider(spark, folder):
    continuity_df = risk.continuity_of_care(spark, folder)
    assert values(
        continuity_df, "visits", "usual_provider_id", "usual_share", "continuity"
    ) == [(4, "A", 0.75, 0.5)]
