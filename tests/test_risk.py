"""Tests for acute events, risk tiers and the patient snapshot."""

from datetime import date

import pytest

from claimloom.functions.frames import create_literal_df
from claimloom.jobs import profile
from claimloom.operators.risk import (
    join_lookback_events,
    get_patient_anchors,
    risk_tier,
)
from claimloom.plans.risk import risk_history_wide
from claimloom.schema.catalog import RISK_HISTORY_WIDE
from claimloom.schema.releases import Release
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews, open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import values

# Expected tiers by emergency days (rows) and inpatient days (columns), by default and when High takes precedence.
ED_DAYS, IP_DAYS = (0, 1, 3, 4), (0, 1, 2)
TIERS = [
    "Low Medium High",
    "Medium Medium Medium",
    "Medium Medium Medium",
    "High Medium High",
]
TIERS_IF_HIGH_WINS = [
    "Low Medium High",
    "Medium Medium High",
    "Medium Medium High",
    "High High High",
]


@pytest.fixture(scope="module")
def views(spark, store):
    claims = ClaimSet()
    claims.revenue_entry("0450", "EMERGENCY", 1)
    claims.entry("procedure", "ER", category2="EMERGENCY")
    for categories in (
        "OUTPATIENT/EMERGENCY/EMERGENCY_OP",
        "NIPS/EMERGENCY/EMERGENCY_PROF",
    ):
        claims.report_entry(categories, "ED")
    claims.release(1, "2020-02-29")
    claims.release(2, "2021-03-01")

    claims.patient("leap", program_date="2019-02-26", engagement_date="2019-02-27")
    for day in ("2019-02-27", "2019-02-28", "2020-02-29", "2020-03-01"):
        claims.facility_claim("I", patient="leap", day=day)
    claims.patient("same day", program_date="2020-01-01")
    for claim_type, end_date in [
        ("O", "2020-01-01"),
        ("I", "2020-01-05"),
        ("I", "2020-01-09"),
        ("O", "2020-01-01"),
    ]:
        claims.facility_claim(
            claim_type,
            "0450",
            patient="same day",
            day="2020-01-01",
            service_thru_dt=end_date,
        )
    claims.patient("no events", program_date="2020-01-01")
    claims.professional_claim(
        "A", {"ER": "1"}, patient="no events", day="2020-01-01", record_id_cd="O"
    )
    claims.facility_claim("O", "0300", patient="no events", day="2020-01-01")
    claims.facility_claim("I", patient="no events", day=None)
    claims.facility_claim("O", "0450", patient="off the roster", day="2020-01-01")
    return open_views(spark, store(claims))


@pytest.mark.parametrize(
    ("high_wins", "table"), [(False, TIERS), (True, TIERS_IF_HIGH_WINS)]
)
def test_risk_tier_for_each_combination_of_ed_and_ip_days(spark, high_wins, table):
    counts = [{"ed_days": ed, "ip_days": ip} for ed in ED_DAYS for ip in IP_DAYS]
    counts_df = create_literal_df(spark, [{}, *counts], "ed_days int, ip_days int")
    tiers = values(
        counts_df.withColumn("tier", risk_tier(high_wins=high_wins)),
        "ed_days",
        "ip_days",
        "tier",
    )
    assert [tier for _, _, tier in tiers] == [None, *" ".join(table).split()]


def test_events_are_deduplicated_per_day_preferring_inpatient_over_emergency(views):
    events_df = views.events.filter("recipient_id <> 'leap'")
    assert values(events_df, "recipient_id", "event_type", "service_thru_dt") == [
        ("off the roster", "ED", date(2020, 1, 1)),
        ("same day", "IP", date(2020, 1, 5)),
    ]


def test_lookback_has_inclusive_bounds_and_clamps_leap_day(views):
    anchors_df = get_patient_anchors(views.tables.roster, views.release).filter(
        "recipient_id = 'leap'"
    )
    assert values(
        join_lookback_events(anchors_df, views.events), "anchor", "service_from_dt"
    ) == [
        ("Current", date(2019, 2, 28)),
        ("Current", date(2020, 2, 29)),
        ("Engagement", date(2019, 2, 27)),
    ]


def test_null_anchor_date_gives_null_tier(views):
    columns = (
        "recipient_id",
        "current_risk",
        "program_risk",
        "engagement_risk",
        "enrollment_risk",
    )
    assert values(profile.assess_risk(views), *columns) == [
        ("leap", "High", "Low", "Medium", None),
        ("no events", "Low", "Low", None, None),
        ("same day", "Medium", "Medium", None, None),
    ]


def test_wide_risk_history_has_one_column_per_release(spark, views):
    warehouse = Warehouse.scratch(spark)
    profile.rebuild_risk_history(views, warehouse)
    expected = [
        ("leap", "High", "Medium"),
        ("no events", "Low", "Low"),
        ("same day", "Medium", "Low"),
    ]
    for wide_df in (
        warehouse.read(RISK_HISTORY_WIDE),
        risk_history_wide(spark, views.tables.folder),
    ):
        assert wide_df.columns == ["recipient_id", "risk_1", "risk_2"]
        assert values(wide_df, *wide_df.columns) == expected


def test_snapshot_history_lags_by_one_run_and_rerun_overwrites_its_release(
    spark, views
):
    warehouse = Warehouse.scratch(spark)
    for release_num, release_date in [
        (1, date(2020, 2, 29)),
        (1, date(2021, 3, 1)),
        (2, date(2030, 1, 1)),
    ]:
        release_views = ClaimViews(views.tables, Release(release_num, release_date))
        profile.profile_patients(release_views, warehouse, profile.SNAPSHOT_RULES)
        profile.rebuild_snapshot(release_views, warehouse)
    snapshots_df = profile.read_all_snapshots(warehouse).filter("recipient_id = 'leap'")
    expected = [(1, "history", "Medium"), (2, "snapshot", "Low")]
    assert values(snapshots_df, "release_num", "stored_in", "current_risk") == expected
