"""Tests that the monthly run does not shuffle or sort whole tables just to partition them by release."""

import re
from collections import Counter

from claimloom.jobs import monthly
from claimloom.runtime import default_settings
from claimloom.schema.catalog import STAGED_CLAIMS, STAGED_DIAGNOSES, Table, raw_table
from claimloom.schema.layouts import DIAGNOSIS, MAIN_CLAIMS
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import UNSORTED_WRITE_SETTINGS, Warehouse
from tests.support.claim_set import ClaimSet, format_fixed_width
from tests.support.plans import get_last_write_plan
from tests.support.results import values


def test_raw_and_staged_writes_do_not_shuffle_or_sort_by_release(
    spark, store, tmp_path, written_shuffles
):
    claims = ClaimSet()
    claims.patient("P1")
    stay = claims.facility_claim("I")
    for release in (2, 3):
        claims.line(
            release,
            "diagnosis",
            format_fixed_width(DIAGNOSIS, stay | {"diag_cd": f"CODE{release}"}),
        )
    sources = SourceTables(spark, store(claims))
    feed_dir = claims.deliver(tmp_path / "delivery")
    warehouse = monthly.run_releases(
        sources, feed_dir, None, str(tmp_path / "warehouse")
    )

    assert values(warehouse.read(STAGED_CLAIMS), "category1") == ["INPATIENT"]
    assert warehouse.releases(raw_table(DIAGNOSIS)) == [2, 3]
    assert written_shuffles[raw_table(MAIN_CLAIMS).name] == []
    for table in (raw_table(DIAGNOSIS), STAGED_CLAIMS):
        assert not any(
            "release_num" in shuffle for shuffle in written_shuffles[table.name]
        )
    for table in (
        raw_table(MAIN_CLAIMS),
        raw_table(DIAGNOSIS),
        STAGED_DIAGNOSES,
        STAGED_CLAIMS,
    ):
        release_sort_pattern = (
            rf"\[{table.release_column}#\d+L ASC NULLS FIRST\], false"
        )
        assert not re.search(
            release_sort_pattern, get_last_write_plan(spark, table.name)
        )
    assert not UNSORTED_WRITE_SETTINGS.keys() & spark.conf.getAll.keys()


def test_unsorted_write_preserves_nulls_and_duplicates_with_more_partitions_than_writers(
    spark,
):
    warehouse = Warehouse.scratch(spark)
    table = Table("mixed", "release_num")
    df = spark.range(420, numPartitions=1).selectExpr(
        "nullif(id % 3, 0) AS value", "nullif(id % 70, 0) release_num"
    )
    with default_settings(spark, UNSORTED_WRITE_SETTINGS):
        stored_df = warehouse.replace(table, df, regroup=False)
    assert Counter(stored_df.collect()) == Counter(df.collect())


def test_default_settings_do_not_override_session_config(spark):
    session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.set(max_writers_key, "0")
    with default_settings(session, UNSORTED_WRITE_SETTINGS):
        assert session.conf.get(max_writers_key) == "0"
    assert session.conf.get(max_writers_key, None) == "0"
