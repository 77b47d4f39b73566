"""Tests that staging releases incrementally gives the same result as a single full load."""

from collections import Counter
from datetime import date

import pytest

from claimloom.jobs.load import import_raw_tables, rollback_release
from claimloom.jobs.stage import stage_loaded_releases, stage_releases
from claimloom.schema import layouts
from claimloom.schema.catalog import (
    LINKED_ADJUSTMENTS,
    STAGE_AUDIT,
    STAGED_CLAIMS,
    STAGED_DIAGNOSES,
    Table,
    amendment_table,
    stage_table,
)
from claimloom.sources.staged import STAGED_LAYOUTS, StageTables
from claimloom.sources.tables import SourceTables, WarehouseTables
from claimloom.sources.warehouse import Warehouse
from claimloom.statements import statement
from tests.support.claim_set import ClaimSet
from tests.support.messy import LOADED_RELEASES
from tests.support.plans import count_scanned_rows
from tests.support.results import assert_matches_sql, assert_same_rows, values


@pytest.fixture(scope="module")
def at_once(spark, messy_folder):
    warehouse = Warehouse.scratch(spark)
    stage_releases(
        SourceTables(spark, messy_folder), warehouse, LOADED_RELEASES, date(2017, 1, 1)
    )
    return warehouse


@pytest.fixture(scope="module")
def stepwise(spark, messy_folder):
    warehouse = Warehouse.scratch(spark)
    for releases in ([1], [2, 3], [5], [5, 6]):
        stage_releases(
            SourceTables(spark, messy_folder), warehouse, releases, date(2017, 1, 1)
        )
    return warehouse


@pytest.mark.parametrize(
    "table",
    [*map(stage_table, STAGED_LAYOUTS), STAGE_AUDIT],
    ids=lambda table: table.name,
)
def test_incremental_staging_matches_full_load(at_once, stepwise, table):
    assert_same_rows(StageTables(stepwise).read_table(table), at_once.read(table))


def test_full_load_shuffles_each_detail_table_once(
    spark, messy_folder, written_shuffles
):
    warehouse = Warehouse.scratch(spark)
    stage_releases(SourceTables(spark, messy_folder), warehouse, LOADED_RELEASES)
    for layout in layouts.DETAIL_LAYOUTS:
        (shuffle,) = written_shuffles[stage_table(layout).name]
        assert shuffle.startswith(f"hashpartitioning({', '.join(layouts.ACCEPTED_KEY)}")


def test_plan_for_skewed_claim_keys_produces_same_tables(
    spark, messy_folder, at_once, monkeypatch
):
    monkeypatch.setattr("claimloom.jobs.stage.spreads_evenly", lambda *_: False)
    warehouse = Warehouse.scratch(spark)
    stage_releases(
        SourceTables(spark, messy_folder), warehouse, LOADED_RELEASES, date(2017, 1, 1)
    )
    for table in (STAGED_DIAGNOSES, LINKED_ADJUSTMENTS, STAGE_AUDIT):
        assert_same_rows(warehouse.read(table), at_once.read(table))


def test_each_adjustment_is_linked_once(at_once, stepwise):
    assert_same_rows(
        stepwise.read(LINKED_ADJUSTMENTS),
        at_once.read(LINKED_ADJUSTMENTS).drop("staged_in"),
    )


def test_incremental_staging_writes_only_new_rows_and_amendments(spark, store):
    claims = ClaimSet()
    warehouse = Warehouse.scratch(spark)
    claims.diagnosed("P1", *["A"] * 100)
    voided, repriced, *_ = claims.tables["raw_main_claims"]
    claims.void(voided, 2)
    for release, amount in [(2, 5), (3, None), (4, 5)]:
        claims.correct(repriced, release, amount)
    claims.detail(layouts.DIAGNOSIS, claims.claim(release_num=3), release_num=1)
    source_tables = SourceTables(spark, store(claims))
    stage_tables = StageTables(warehouse)
    stage_releases(source_tables, warehouse, [1])
    initial_locations = [
        warehouse.locations(table) for table in (STAGED_CLAIMS, STAGED_DIAGNOSES)
    ]
    for releases in ([2], [3, 4]):
        stage_releases(source_tables, warehouse, releases)

    def assert_amendments_applied():
        changed_df = stage_tables.read(layouts.MAIN_CLAIMS).filter("pk IN (1, 2, 101)")
        assert values(changed_df, "pk", "adjusted_price_amt", "price_rule") == [
            (2, None, "correction"),
            (101, 100, "base"),
        ]
        assert values(stage_tables.read(layouts.DIAGNOSIS), "pk") == list(range(2, 102))

    assert_amendments_applied()
    assert [
        warehouse.locations(table)[:-1] for table in (STAGED_CLAIMS, STAGED_DIAGNOSES)
    ] == initial_locations
    assert values(
        warehouse.read(amendment_table(layouts.MAIN_CLAIMS)), "pk", "staged_in"
    ) == [(1, 2), (2, 2), (2, 4)]
    stage_tables.fold_amendments()
    assert warehouse.locations(amendment_table(layouts.MAIN_CLAIMS)) == []
    assert_amendments_applied()


def test_incremental_staging_scans_existing_headers_once(spark, store):
    claims = ClaimSet()
    warehouse = Warehouse.scratch(spark)
    num_claims = 2000
    for _ in range(num_claims):
        claims.correct(claim := claims.claim(), 1, 5)
    undated_fill = claims.fill(adjudicated_dt=None)
    claims.void(claim, 2)
    claims.void(undated_fill, 2)
    claims.add(layouts.MAIN_CLAIMS, claims.tables["raw_main_claims"][0], release_num=2)
    claims.add(layouts.PHARMACY, undated_fill, release_num=2)
    claims.claim(release_num=2)
    claims.fill(release_num=2)
    import_raw_tables(SourceTables(spark, store(claims)), warehouse)
    stage_releases(WarehouseTables(warehouse), warehouse, [1])

    # Expect one scan of the headers and two of the adjustments (one for claims, one for fills).
    assert (
        num_claims
        < count_scanned_rows(spark, lambda: stage_loaded_releases(warehouse))
        < 4 * num_claims
    )
    amendments_df = warehouse.read(amendment_table(layouts.MAIN_CLAIMS))
    assert values(amendments_df, "pk", "change_type", "old_price") == [
        (num_claims, "Voided", 5)
    ]
    assert values(StageTables(warehouse).read(layouts.MAIN_CLAIMS, [2]), "pk") == [
        num_claims + 2
    ]
    assert values(StageTables(warehouse).read(layouts.PHARMACY), "id") == [1, 3]


def test_stage_tables_contain_live_rows(stepwise, messy_folder):
    for layout in layouts.DETAIL_LAYOUTS:
        staged_df = (
            StageTables(stepwise).read(layout).select("pk", *layout.schema.names)
        )
        assert_matches_sql(staged_df, messy_folder, statement(f"live_{layout.feed}"))


def test_audit_inserts_minus_deletes_match_row_counts(stepwise):
    net_counts = Counter()
    for table_name, change_type, row_count in values(
        stepwise.read(STAGE_AUDIT), "table_name", "change_type", "nrows"
    ):
        net_counts[table_name] += row_count if change_type == "Insert" else -row_count
    assert net_counts == {
        name: StageTables(stepwise).read_table(Table(name)).count()
        for name in net_counts
    }


def test_rerun_does_not_rewrite_partitions(spark, messy_folder, at_once):
    initial_locations = [
        at_once.locations(stage_table(layout)) for layout in STAGED_LAYOUTS
    ]
    assert (
        stage_releases(SourceTables(spark, messy_folder), at_once, [5, 6]).count()
        == 2 * 6 * 2
    )
    assert [
        at_once.locations(stage_table(layout)) for layout in STAGED_LAYOUTS
    ] == initial_locations


def test_out_of_order_staging_matches_full_load(spark, messy_folder, at_once):
    warehouse = Warehouse.scratch(spark)
    for releases in ([1, 3, 5, 6], [2]):
        stage_releases(
            SourceTables(spark, messy_folder), warehouse, releases, date(2017, 1, 1)
        )
    for table in (STAGED_CLAIMS, STAGED_DIAGNOSES, STAGE_AUDIT):
        assert_same_rows(warehouse.read(table), at_once.read(table))


def test_later_runs_backfill_only_missing_diagnosis_groups_and_skip_unchanged_partitions(
    spark, store
):
    claims = ClaimSet()
    claims.diagnosed("P1", "KNOWN", "NEW")
    claims.claim(release_num=2)
    claims.entry("grouper", "KNOWN", icd_version="10", ccs_category="first")
    warehouse = Warehouse.scratch(spark)
    stage_releases(SourceTables(spark, store(claims)), warehouse, [1])
    (first_release_location,) = warehouse.locations(STAGED_CLAIMS)

    claims.tables["code_maps"].clear()
    for code in ("KNOWN", "NEW"):
        claims.entry("grouper", code, icd_version="10", ccs_category="second")
    stage_releases(SourceTables(spark, store(claims)), warehouse, [2])
    groups = values(warehouse.read(STAGED_DIAGNOSES), "diag_cd", "ccs_category")
    assert groups == [("KNOWN", "first"), ("NEW", "second")]
    assert first_release_location in warehouse.locations(STAGED_CLAIMS)


def test_staging_reverts_voids_and_corrections_of_rolled_back_release(spark, store):
    claims = ClaimSet()
    claims.void(claims.claim(dcn="voided"), release=2)
    claims.correct(claims.claim(dcn="corrected"), release=2, amount=1)
    claims.claim(dcn="faulty", release_num=2)
    warehouse = Warehouse.scratch(spark)
    import_raw_tables(SourceTables(spark, store(claims)), warehouse)

    def stage_and_collect_prices():
        stage_loaded_releases(warehouse)
        return values(warehouse.read(STAGED_CLAIMS), "dcn", "adjusted_price_amt")

    assert stage_and_collect_prices() == [("corrected", 1), ("faulty", 100)]
    assert values(warehouse.read(LINKED_ADJUSTMENTS), "pk", "void_ind") == [
        (1, "Y"),
        (2, ""),
    ]
    rollback_release(warehouse, 2)
    assert stage_and_collect_prices() == [("corrected", 100), ("voided", 100)]
