"""Retroactive warehouse changes: late-arriving files, rollbacks, corrected releases and flag backfills."""

from pyspark.sql.functions import expr

from claimloom.jobs import facts, load, monthly, reload, stage
from claimloom.schema.catalog import (
    FACTS,
    LOAD_AUDIT,
    STAGED_CLAIMS,
    raw_table,
    stage_table,
)
from claimloom.schema.code_maps import PRIMARY_RULES
from claimloom.schema.layouts import ADJUSTMENTS, DIAGNOSIS, MAIN_CLAIMS, PHARMACY
from claimloom.sources.staged import STAGED_LAYOUTS, StageTables
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import Warehouse
from claimloom.statements import statement
from claimloom.views import open_views
from tests.support.claim_set import ClaimSet, format_fixed_width
from tests.support.messy import LOADED_RELEASES
from tests.support.plans import count_scanned_rows
from tests.support.results import open_duckdb, collect_normalized_rows, values


def build_newborn_claims():
    claims = ClaimSet()
    claims.patient("P1", program_age=0, dob="2016-05-01")
    claims.entry(PRIMARY_RULES, "EARLY", group_name="Prematurity", incl_excl="I")
    claims.entry(PRIMARY_RULES, "ON TIME", group_name="Prematurity", incl_excl="E")
    return claims


def test_newborn_flag_survives_retroactive_changes(spark, store, tmp_path):
    claims = build_newborn_claims()
    incoming_claims = ClaimSet()
    claims.detail(DIAGNOSIS, claims.facility_claim("I", dcn="newborn"), diag_cd="EARLY")
    later_claim = incoming_claims.claim(day="2017-01-01", dcn="later")
    claims.line(2, "main_claims", format_fixed_width(MAIN_CLAIMS, later_claim))
    claims.line(
        2,
        "diagnosis",
        format_fixed_width(DIAGNOSIS, later_claim | {"diag_cd": "ON TIME"}),
    )
    claims.line(
        3, "main_claims", format_fixed_width(MAIN_CLAIMS, later_claim | {"dcn": "last"})
    )
    sources = SourceTables(spark, store(claims))
    delivery = claims.deliver(tmp_path / "delivery")

    def run_and_verify(releases):
        warehouse = monthly.run_releases(
            sources, delivery, releases, str(tmp_path / "warehouse"), restart=True
        )
        assert "newborn" not in values(warehouse.read(FACTS), "dcn")
        return warehouse

    def restage_and_verify():
        stage.stage_loaded_releases(warehouse)
        newborn_df = StageTables(warehouse).read(MAIN_CLAIMS, [1])
        assert values(newborn_df, "prematurity_flag", "category1") == [(1, "INPATIENT")]
        return [warehouse.locations(stage_table(layout)) for layout in STAGED_LAYOUTS]

    run_and_verify([])
    warehouse = run_and_verify([2, 3])
    staged_locations = restage_and_verify()
    (tmp_path / "delivery/3/recipient_flags").write_text("P1       AB\n")
    load.load_release(warehouse, 3, f"{delivery}/3")
    assert restage_and_verify() == staged_locations

    (tmp_path / "delivery/3/diagnosis").write_text(
        format_fixed_width(DIAGNOSIS, later_claim | {"dcn": "last"})
    )
    warehouse = run_and_verify([3])
    assert restage_and_verify() != staged_locations
    load.rollback_release(warehouse, 3)
    restage_and_verify()


def test_reload_replaces_faulty_release_with_corrected_release(spark, store, tmp_path):
    claims, corrected_claims = ClaimSet(), ClaimSet()
    claims.void(claims.claim(dcn="wrongly voided"), 2)
    claims.correct(fill := claims.fill(dcn="repriced"), 2, 1)
    unchanged_claim, _, resent_claim = (
        claims.claim(dcn=dcn, release_num=2)
        for dcn in ("same", "faulty", "resent later")
    )
    claims.add(MAIN_CLAIMS, resent_claim, release_num=3)
    early_claim = claims.claim(dcn="sent earlier", release_num=3)
    new_claim = corrected_claims.claim(dcn="new", price=7)
    lines_by_file = {
        "HEADERS.TXT": [
            format_fixed_width(MAIN_CLAIMS, row)
            for row in (
                unchanged_claim,
                early_claim,
                new_claim,
                new_claim | {"net_liability_amt": 1},
            )
        ],
        "DX.TXT": [format_fixed_width(DIAGNOSIS, new_claim)],
        "adjustments": [
            format_fixed_width(ADJUSTMENTS, fill | {"corrected_net_liability_amt": 2})
        ],
    }
    for filename, lines in lines_by_file.items():
        (tmp_path / filename).write_text("\n".join(lines))
    warehouse = Warehouse.scratch(spark)
    monthly.import_sources(SourceTables(spark, store(claims)), warehouse)
    stage.stage_loaded_releases(warehouse)
    other_release_files = warehouse.read(raw_table(MAIN_CLAIMS), [1, 3]).inputFiles()

    def reload_and_collect_changes():
        feed_by_file = {"HEADERS.TXT": "main_claims", "DX.TXT": "diagnosis"}
        changes_df = reload.reload_releases(warehouse, {2: str(tmp_path)}, feed_by_file)
        return collect_normalized_rows(
            changes_df.drop("service_line_nbr", "recipient_id", "adjudicated_dt")
        )

    assert reload_and_collect_changes() == [
        ("medical", "faulty", "removed", 2, None, 100, None, 0, None),
        ("medical", "new", "added", None, 2, None, 7, None, 1),
        ("medical", "resent later", "changed", 2, 3, 100, 100, 0, 0),
        ("medical", "sent earlier", "changed", 3, 2, 100, 100, 0, 0),
        ("medical", "wrongly voided", "restored", None, 1, None, 100, None, 0),
        ("pharmacy", "repriced", "changed", 1, 1, 1, 2, 0, 0),
    ]
    assert reload_and_collect_changes() == []
    expected_keys = [
        (1, "wrongly voided"),
        (2, "same"),
        (5, "resent later"),
        (7, "new"),
        (8, "sent earlier"),
    ]
    assert (
        values(StageTables(warehouse).read(MAIN_CLAIMS), "pk", "dcn") == expected_keys
    )
    assert values(StageTables(warehouse).read(PHARMACY), "adjusted_price_amt") == [2]
    assert sorted(
        warehouse.read(raw_table(MAIN_CLAIMS), [1, 3]).inputFiles()
    ) == sorted(other_release_files)
    audit_df = warehouse.read(LOAD_AUDIT).filter(
        "release_num = 2 AND table_name = 'raw_main_claims'"
    )
    assert values(audit_df, "lines_read", "inserted") == [(4, 3)]


def test_reload_limits_scans_of_historical_data(spark, store, tmp_path):
    claims = ClaimSet()
    warehouse = Warehouse.scratch(spark)
    history_size = 2000
    claims.diagnosed("P1", *["A"] * history_size)
    for release in (2, 3):
        claims.line(
            release,
            "main_claims",
            format_fixed_width(
                MAIN_CLAIMS, claims.claim(release_num=release) | {"dcn": release}
            ),
        )
    monthly.import_sources(SourceTables(spark, store(claims)), warehouse)
    stage.stage_loaded_releases(warehouse)
    delivery = claims.deliver(tmp_path / "delivery")
    change_types = []

    def reload_and_collect_changes():
        changes_df = reload.reload_releases(
            warehouse, {release: f"{delivery}/{release}" for release in (2, 3)}
        )
        change_types.extend(row.change_type for row in changes_df.collect())

    # Expected scans: one for the max pk, six for staging (four of headers, two of details), four for the change report.
    assert (
        history_size
        < count_scanned_rows(spark, reload_and_collect_changes)
        < 12 * history_size
    )
    assert sorted(change_types) == ["added", "added", "removed", "removed"]


def test_backfill_records_first_release_that_sets_each_flag(answers):
    claims = build_newborn_claims()
    claims.claim(day="2016-07-30")
    claims.claim(day="2016-07-31")
    for release, code in [(2, "EARLY"), (4, "ON TIME")]:
        claims.detail(
            DIAGNOSIS, claims.claim(day=None, release_num=release), diag_cd=code
        )
    claims.claim(release_num=4)
    assert answers(claims)("backfill_newborn_flags") == [
        (1, "P1", "2016-07-30", 1, 2, False, 100)
    ]

    claims.void(claims.tables["raw_main_claims"][3], release=5)
    claims.claim(release_num=6)
    flagged = answers(claims)(
        "backfill_newborn_flags", "pk", "flagged_release", "still_premature"
    )
    assert flagged == [(1, 2, True), (5, 6, True), (6, 6, True)]


def test_backfill_matches_incremental_runs_and_preserves_existing_flags(
    spark, messy_folder
):
    connection, first_release_by_pk = open_duckdb(messy_folder), {}
    for release in LOADED_RELEASES:
        for table in ("raw_main_claims", "raw_adjustments", "raw_diagnosis"):
            snapshot_sql = f"SELECT * FROM '{messy_folder}/{table}.parquet' WHERE release_num <= {release}"
            connection.execute(f"CREATE OR REPLACE VIEW {table} AS {snapshot_sql}")
        newborn_sql = (
            f"SELECT pk FROM ({statement('fact_exclusions')}) WHERE reason = 'newborn'"
        )
        first_release_by_pk = {
            pk: release for (pk,) in connection.execute(newborn_sql).fetchall()
        } | first_release_by_pk

    views = open_views(spark, messy_folder)
    warehouse = Warehouse.scratch(spark)
    active_pks = values(views.claims, "pk")
    expected = [
        (pk, first_release_by_pk[pk]) for pk in active_pks if pk in first_release_by_pk
    ]
    preflagged_pk = min({*active_pks} - {*first_release_by_pk})
    warehouse.replace(
        STAGED_CLAIMS,
        views.claims.withColumn("prematurity_flag", expr(f"int(pk = {preflagged_pk})")),
    )
    assert (
        values(facts.backfill_newborn_flags(views, warehouse), "pk", "flagged_release")
        == expected
        != []
    )
    flagged_pks = values(
        warehouse.read(STAGED_CLAIMS).filter("prematurity_flag = 1"), "pk"
    )
    assert flagged_pks == sorted([preflagged_pk, *dict(expected)])
