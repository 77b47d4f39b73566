"""Loading feed files into the raw tables, and rolling a release back."""

import re
from datetime import date

import pytest

from claimloom.jobs import load
from claimloom.schema.catalog import LOAD_AUDIT, raw_table
from claimloom.schema.layouts import MAIN_CLAIMS, RECIPIENT_FLAGS
from claimloom.sources.feeds import release_folders
from claimloom.sources.warehouse import Warehouse
from tests.support.claim_set import ClaimSet, format_fixed_width
from tests.support.results import values

# Expected (pk, release_num, dcn, net_liability_amt) of the claim headers after loading the two releases below.
HEADERS = [
    (1, 1, "", None),
    (2, 1, "A", 1),
    (3, 1, "B", 9),
    (4, 1, "undated", 1),
    (5, 2, "C", 1),
]


def format_header_line(dcn, amount=1, day="2017-01-01"):
    fields = {
        "dcn": dcn,
        "rejection_status_cd": "N",
        "adjudicated_dt": day,
        "net_liability_amt": amount,
    }
    return format_fixed_width(MAIN_CLAIMS, fields)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    claims = ClaimSet()
    for line in (
        format_header_line("B", 9),
        format_header_line("A"),
        format_header_line("B", 1),
        "",
        format_header_line("undated", day=None),
    ):
        claims.line(1, "main_claims", line)
    for line in (
        format_header_line("A", 5),
        format_header_line("C"),
        "",
        format_header_line("undated", day="0000-00-00"),
    ):
        claims.line(2, "main_claims", line)
    claims.line(2, "recipient_flags", "P1       AB")
    claims.line(2, "vaccine_registry", "never loaded")
    return release_folders(spark, claims.deliver(tmp_path_factory.mktemp("delivery")))


@pytest.fixture
def warehouse(spark, folders):
    warehouse = Warehouse.scratch(spark)
    load.load_releases(warehouse, folders, date(2017, 3, 1))
    return warehouse


def read_stored_headers(warehouse):
    return values(
        warehouse.read(raw_table(MAIN_CLAIMS)),
        "pk",
        "release_num",
        "dcn",
        "net_liability_amt",
    )


def test_load_deduplicates_to_first_occurrence_and_audits_all_lines(warehouse):
    assert read_stored_headers(warehouse) == HEADERS
    audit_df = warehouse.read(LOAD_AUDIT)
    assert values(audit_df, "load_date") == [date(2017, 3, 1)] * 24
    columns = ("release_num", "table_name", "lines_read", "inserted", "ignored")
    assert values(
        audit_df.filter("file_present OR lines_read + inserted + ignored > 0"), *columns
    ) == [
        (1, "raw_main_claims", 5, 4, 1),
        (2, "raw_main_claims", 4, 1, 3),
        (2, "raw_recipient_flags", 1, 1, 0),
    ]


def test_incremental_load_matches_batch_load_and_is_idempotent(spark, folders):
    warehouse = Warehouse.scratch(spark)
    inserted_counts = [
        sum(values(load.load_release(warehouse, r, folders[r]), "inserted"))
        for r in (1, 2, 1)
    ]
    assert inserted_counts == [4, 2, 0]
    assert read_stored_headers(warehouse) == HEADERS


def test_load_scans_text_once_and_filters_stored_keys_without_shuffle(
    warehouse, folders, monkeypatch, capsys
):
    dataframe_cls = type(warehouse.read(LOAD_AUDIT))
    original_write = dataframe_cls.write.fget
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or original_write(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: df.explain() or original_collect(df)
    )
    load.load_release(warehouse, 1, folders[1])
    plans = capsys.readouterr().out
    assert plans.count("FileScan text") == 1
    (semi_join_plan,) = re.findall(
        r"BroadcastHashJoin [^\n]*LeftSemi.*?FileScan parquet [^\n]*", plans, re.DOTALL
    )
    assert (
        "Exchange" not in semi_join_plan
        and "adjudicated_dt"
        in semi_join_plan.partition("PushedFilters")[2].partition("ReadSchema")[0]
    )


def test_failed_load_publishes_no_tables(spark, folders, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    monkeypatch.setattr(load, "number_records", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load.load_releases(warehouse, folders)
    assert Warehouse(spark, warehouse.root).table_names == []


def test_rollback_removes_one_release_and_its_pks_are_not_reused(warehouse, folders):
    for release in (2, 2, 99):
        load.rollback_release(warehouse, release)
    assert read_stored_headers(warehouse) == HEADERS[:4]
    assert warehouse.read(raw_table(RECIPIENT_FLAGS)).count() == 0
    assert set(values(warehouse.read(LOAD_AUDIT), "release_num")) == {1}

    load.load_release(warehouse, 2, folders[2])
    assert read_stored_headers(warehouse) == [*HEADERS[:4], (6, 2, "C", 1)]


def test_single_feed_rollback_preserves_other_feeds_and_audit(warehouse):
    load.rollback_release(warehouse, 2, only=RECIPIENT_FLAGS)
    assert warehouse.read(raw_table(RECIPIENT_FLAGS)).count() == 0
    assert read_stored_headers(warehouse) == HEADERS
    assert warehouse.read(LOAD_AUDIT).count() == 24
