"""End-to-end tests for the monthly run, from feed files to snapshot and facts, including resuming after a failure."""

import pytest

from claimloom.jobs import load, monthly, profile
from claimloom.plans.index import all_queries
from claimloom.schema.catalog import (
    FACTS,
    LOAD_AUDIT,
    MENTAL_HEALTH,
    SNAPSHOT,
    SNAPSHOT_HISTORY,
    STAGED_CLAIMS,
    raw_table,
)
from claimloom.schema.layouts import CLAIM_LAYOUTS, MAIN_CLAIMS
from claimloom.sources.tables import SourceTables
from claimloom.statements import statement
from claimloom.views import PublishedViews, open_views
from tests.support.claim_set import ClaimSet, format_fixed_width
from tests.support.messy import DELIVERED_RELEASES, LOADED_RELEASES
from tests.support.results import assert_matches_sql, open_duckdb, values


@pytest.fixture(scope="module")
def run(spark, messy, messy_folder, tmp_path_factory):
    feed_dir = messy.deliver(tmp_path_factory.mktemp("delivery"))
    output = str(tmp_path_factory.mktemp("warehouse"))
    return lambda releases: monthly.run_releases(
        SourceTables(spark, messy_folder), feed_dir, releases, output
    )


@pytest.fixture(scope="module")
def warehouse(run):
    run(DELIVERED_RELEASES[:1])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(profile, "patient_snapshot", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(None)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            load,
            "load_releases",
            lambda *_: pytest.fail("A finished step was repeated."),
        )
        return run(None)


@pytest.fixture(scope="module")
def enlarged(warehouse, messy_folder):
    """Open the source tables in DuckDB, replacing the raw tables with those loaded into the warehouse."""
    connection = open_duckdb(messy_folder)
    for table in map(raw_table, CLAIM_LAYOUTS):
        connection.execute(f"DROP VIEW {table.name}")
        connection.register(table.name, warehouse.read(table).toArrow())
    return connection


def test_snapshot_matches_sql_over_all_loaded_rows(warehouse, enlarged):
    assert_matches_sql(
        warehouse.read(SNAPSHOT), enlarged, statement("patient_snapshot")
    )
    assert [
        warehouse.releases(table)
        for table in (SNAPSHOT_HISTORY, SNAPSHOT, MENTAL_HEALTH)
    ] == [[7], [8], [7, 8]]


def test_facts_match_sql_excluding_claims_ever_flagged_for_prematurity(
    warehouse, enlarged
):
    flagged_pks = values(
        warehouse.read(STAGED_CLAIMS).filter("prematurity_flag = 1"), "pk"
    )
    expected_sql = (
        f"SELECT * FROM ({statement('total_claims')}) WHERE pk NOT IN {flagged_pks}"
    )
    assert (
        assert_matches_sql(warehouse.read(FACTS), enlarged, expected_sql)
        > len(flagged_pks)
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "acute_follow_up",
        "categorize_claims",
        "cohort_entry_dates",
        "diagnosis_group_costs",
        "duplicate_billing",
        "outpatient_line_categories",
        "program_risk_distribution",
        "revenue_total_mismatches",
        "stage_diagnoses",
        "uncategorized_claims",
        "unmapped_codes",
    ],
)
def test_query_on_published_tables_matches_sql(spark, warehouse, enlarged, name):
    assert isinstance(open_views(spark, warehouse.root), PublishedViews)
    assert_matches_sql(
        all_queries()[name](spark, warehouse.root), enlarged, statement(name)
    )


def test_each_release_is_loaded_once(warehouse):
    audit_df = warehouse.read(LOAD_AUDIT).filter("table_name = 'raw_main_claims'")
    assert values(audit_df, "release_num") == [*LOADED_RELEASES, *DELIVERED_RELEASES]


def test_rerun_is_idempotent(run, warehouse):
    assert run(None).locations(FACTS) == warehouse.locations(FACTS)


def test_snapshot_includes_every_patient_when_there_are_no_claims(
    spark, store, tmp_path
):
    claims = ClaimSet()
    claims.patient("P1")
    warehouse = monthly.run_releases(
        SourceTables(spark, store(claims)), str(tmp_path), None, str(tmp_path / "out")
    )
    assert values(
        warehouse.read(SNAPSHOT), "recipient_id", "release_num", "diagnosis_category"
    ) == [("P1", None, "NA")]
    assert warehouse.read(FACTS).isEmpty()


def test_resends_in_later_releases_take_effect_after_rollback(spark, store, tmp_path):
    claims, feed_claims = ClaimSet(), ClaimSet()
    resent, faulty = (
        format_fixed_width(MAIN_CLAIMS, feed_claims.claim(dcn=name))
        for name in ("resent", "faulty")
    )
    for release, line in [(1, resent), (1, faulty), (2, resent)]:
        claims.line(release, "main_claims", line)
    sources = SourceTables(spark, store(claims))
    feed_dir = claims.deliver(tmp_path / "delivery")
    load.rollback_release(
        monthly.run_releases(sources, feed_dir, None, str(tmp_path / "warehouse")), 1
    )

    (tmp_path / "delivery/1/main_claims").write_text("")
    warehouse = monthly.run_releases(
        sources, feed_dir, None, str(tmp_path / "warehouse")
    )
    assert values(warehouse.read(FACTS), "dcn", "release_num") == [("resent", 2)]
