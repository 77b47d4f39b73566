"""Tests for the physical plan properties that let queries scale to very large tables."""

import re

import pytest

from claimloom.operators.lookups import (
    MAX_BROADCAST_BYTES,
    CodeMaps,
    add_diagnosis_groups,
)
from claimloom.operators.skew import MAX_BROADCAST_ROWS, SkewAwareJoin
from claimloom.schema.layouts import CLAIM_KEY, DIAGNOSIS
from claimloom.sources.tables import SourceTables
from claimloom.views import ClaimViews, open_views
from tests.support.results import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def views(spark, messy_folder):
    return open_views(spark, messy_folder)


def find_table_scans(plan, table_name):
    return re.findall(
        rf"Location: .*/{table_name}\.parquet\]\n((?:PushedFilters: .*\n)?ReadSchema: .*)",
        plan,
    )


@pytest.mark.parametrize("view", ["claims", "fills", "categorized", "events", "facts"])
def test_claim_views_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    views, plan_of, view
):
    assert not re.search(
        r"Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(getattr(views, view)),
    )


@pytest.mark.parametrize("view", ["categorized", "events"])
def test_categorization_scans_each_table_once_and_broadcasts_only_code_maps(
    views, plan_of, view
):
    plan = plan_of(getattr(views, view))
    for table in (
        "main_claims",
        "adjustments",
        "nips",
        "institutional",
        "procedure",
        "revenue_codes",
    ):
        assert len(find_table_scans(plan, f"raw_{table}")) == 1
    assert len(re.findall(r"^\(\d+\) BroadcastExchange", plan, re.MULTILINE)) == len(
        find_table_scans(plan, "code_maps")
    )


def test_claim_key_joins_reuse_deduplication_shuffle(views, plan_of):
    shuffle_pattern = r"hashpartitioning\(dcn#\d+, service_line_nbr#\d+, recipient_id#\d+, adjudicated_dt#\d+, \d+\)"
    plan = plan_of(views.categorized).replace("detail_", "")
    assert len(re.findall(shuffle_pattern, plan)) == len(
        ["headers", "adjustments", "nips", "institutional", "all lines"]
    )


def test_headers_are_partially_deduplicated_before_shuffle(views, plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(views.claims))


def test_scan_uses_predicate_pushdown_and_column_pruning(views, plan_of):
    (scan,) = find_table_scans(plan_of(views.events), "raw_institutional")
    assert "EqualTo(rejection_status_cd,N)" in scan
    assert re.findall(r"(\w+):", scan.partition("struct<")[2]) == [
        *CLAIM_KEY,
        "release_num",
    ]


def test_code_maps_of_unknown_or_large_size_are_not_broadcast(
    spark, messy_folder, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = SourceTables(session, messy_folder)
    for stored_bytes, is_broadcast in [
        (None, False),
        (MAX_BROADCAST_BYTES + 1, False),
        (MAX_BROADCAST_BYTES, True),
    ]:
        diagnoses_df = add_diagnosis_groups(
            tables.raw(DIAGNOSIS), CodeMaps(tables.code_maps.entries, stored_bytes)
        )
        assert ("Broadcast" in plan_of(diagnoses_df)) is is_broadcast


def test_salted_join_gives_same_facts_when_roster_exceeds_broadcast_limit(
    spark, views, plan_of
):
    salted_views = ClaimViews(views.tables)
    salted_views.by_patient = SkewAwareJoin(
        ["recipient_id"], views.by_patient.tally, MAX_BROADCAST_ROWS + 1, 20
    )
    assert "_salt" in plan_of(salted_views.facts)
    assert_same_rows(salted_views.facts, views.facts)
