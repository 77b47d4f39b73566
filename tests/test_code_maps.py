"""Tests for reading code maps from files and applying map revisions."""

import pytest

from claimloom.jobs.categorize import apply_map_revision, categorize_new_releases
from claimloom.jobs.monthly import import_sources
from claimloom.jobs.stage import stage_loaded_releases
from claimloom.operators.lookups import CodeMaps, mark_shadowed
from claimloom.schema.catalog import STAGED_CLAIMS
from claimloom.sources.map_files import MapFile, MapFileError, read_map_files
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import Warehouse
from claimloom.views import StagedViews
from tests.support.claim_set import ClaimSet, write_map_files
from tests.support.results import assert_same_rows, collect_normalized_rows, values

REVENUE_FILE = """entry_id,code,category1,category2,category3,category2_rank,category3_rank
3,0450,OUTPATIENT," a, ""b"" ","",7.00,
1,0450,,,,1.00,1.00
2,,,,,,
4,,,,,,
"""


def test_reads_codes_as_strings_and_distinguishes_null_from_empty(spark, tmp_path):
    (tmp_path / "revenue.csv").write_text(REVENUE_FILE)
    entries_df = mark_shadowed(read_map_files(spark, str(tmp_path), ["revenue"]))
    assert values(
        entries_df,
        "entry_id",
        "code",
        "category2",
        "category3",
        "category2_rank",
        "shadowed",
    ) == [
        (1, "0450", None, None, 1, False),
        (2, None, None, None, None, False),
        (3, "0450", ' a, "b" ', "", 7, True),
        (4, None, None, None, None, False),
    ]


def test_lookup_keeps_first_row_per_key_when_file_has_no_entry_id(spark, tmp_path):
    (tmp_path / "revenue.csv").write_text(REVENUE_FILE)
    (tmp_path / "procedure.csv").write_text(
        "code,category2\n007,SURGERY\n007,LABORATORY\n"
    )
    code_maps = CodeMaps(read_map_files(spark, str(tmp_path), required=[]))
    assert values(code_maps.lookup("procedure"), "code", "category2") == [
        ("007", "SURGERY")
    ]
    assert values(
        code_maps.lookup("revenue").dropna(subset="code"), "category2_rank"
    ) == [1]


def test_supports_custom_file_and_column_names(spark, tmp_path):
    (tmp_path / "ours.txt").write_text(
        "Kind of care,remark,proc.code\nSURGERY,ignored,007\n"
    )
    name_overrides = {
        "procedure": MapFile(
            "ours.txt", {"code": "proc.code", "category2": "Kind of care"}
        )
    }
    entries_df = read_map_files(spark, str(tmp_path), [], name_overrides)
    assert values(entries_df, "map_name", "code", "category2") == [
        ("procedure", "007", "SURGERY")
    ]


def test_error_lists_all_missing_files_and_columns(spark, tmp_path):
    (tmp_path / "revenue.csv").write_text(REVENUE_FILE)
    (tmp_path / "procedure.csv").write_text("entry_id,category,code\n1,SURGERY,007\n")
    with pytest.raises(
        MapFileError,
        match="procedure.csv lacks the column category2; .*hcpcs.csv.*; .*ours.txt",
    ):
        read_map_files(spark, str(tmp_path), names={"report": MapFile("ours.txt")})


def test_map_revision_updates_only_categories_and_is_idempotent(spark, store, tmp_path):
    claims = ClaimSet()
    warehouse = Warehouse.scratch(spark)
    claims.revenue_entry("0450", "OTHER", 5)
    claims.facility_claim("O", "0450")
    claims.facility_claim("O", "0300", release_num=2)
    claims.claim()
    import_sources(SourceTables(spark, store(claims)), warehouse)
    stage_loaded_releases(warehouse)
    categorize_new_releases(warehouse)
    before_df, (_, unchanged_location) = warehouse.read(
        STAGED_CLAIMS
    ), warehouse.locations(STAGED_CLAIMS)
    entries_df = read_map_files(spark, write_map_files(tmp_path))

    assert collect_normalized_rows(
        apply_map_revision(StagedViews(warehouse), warehouse, entries_df)
    ) == [
        (
            1,
            "P1",
            "OUTPATIENT",
            "OTHER",
            "EMERGENCY",
            "OTHER_OP",
            "EMERGENCY_OP",
            None,
            "ED",
            None,
            1,
            100,
        )
    ]
    after_df = warehouse.read(STAGED_CLAIMS)
    locations = warehouse.locations(STAGED_CLAIMS)
    assert values(after_df, "pk", "category2") == [
        (1, "EMERGENCY"),
        (2, "UNCLASSIFIED"),
        (3, None),
    ]
    assert_same_rows(
        after_df, before_df.drop("category2", "category3", "report_category", "visit")
    )
    assert apply_map_revision(StagedViews(warehouse), warehouse, entries_df).isEmpty()
    assert (
        unchanged_location in locations
        and warehouse.locations(STAGED_CLAIMS) == locations
    )
