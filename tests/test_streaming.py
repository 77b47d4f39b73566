"""Streaming results must match batch results, regardless of arrival order or a replayed micro-batch."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from claimloom.filesystem import HadoopFileSystem
from claimloom.operators.cohorts import CONDITIONS
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.risk import get_patient_anchors, risk_tier, count_utilization
from claimloom.schema.catalog import Table
from claimloom.schema.layouts import ADJUSTMENTS, MAIN_CLAIMS, REVENUE
from claimloom.schema.releases import Release
from claimloom.sources.warehouse import Warehouse
from claimloom.statements import statement
from claimloom.streaming.claims import match_revenue_lines, settle_ledger
from claimloom.streaming.keyed import KeyedTable
from claimloom.streaming.landing import STREAM_RESULTS, start_stream
from claimloom.streaming.runner import STATE_DEFAULTS, stream_settings
from claimloom.views import ClaimViews, open_views
from tests.support.claim_set import ClaimSet
from tests.support.results import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    values,
)

NUM_BATCHES = 3


def scattered(rows: pa.Table) -> list[pa.Table]:
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    return [
        rows.take(shuffled_indices[batch_idx::NUM_BATCHES])
        for batch_idx in range(NUM_BATCHES)
    ]


def by_release(rows: pa.Table) -> list[pa.Table]:
    releases = rows["release_num"].to_pylist()
    return [
        rows.filter([row_release == release for row_release in releases])
        for release in sorted(set(releases))
    ]


@pytest.fixture(scope="module")
def views(spark, messy_folder):
    return open_views(spark, messy_folder)


@pytest.fixture
def streamed(spark, views, messy_folder, tmp_path, monkeypatch):
    """Write input tables in batches and run a stream after each, failing once just after the second is published."""

    def run_stream(name, split_fn, *tables):
        root = str(tmp_path / "warehouse")
        create_text = HadoopFileSystem.create_text

        def process_available():
            start_stream(
                name, str(tmp_path), views, Warehouse(spark, root), partitions=2
            ).awaitTermination()

        batches = zip(
            *(
                split_fn(pq.read_table(f"{messy_folder}/{table}.parquet"))
                for table in tables
            ),
            strict=True,
        )
        for batch_idx, batch in enumerate(batches):
            for table, rows in zip(tables, batch, strict=True):
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(rows, tmp_path / table / f"{batch_idx}.parquet")
            if batch_idx == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="ZeroDivisionError"
                ):
                    patch.setattr(
                        HadoopFileSystem,
                        "create_text",
                        lambda *args: create_text(*args) or 1 / 0,
                    )
                    process_available()
            process_available()
        return STREAM_RESULTS[name](Warehouse(spark, root))

    return run_stream


def test_feed_load_deduplicates_records(streamed, messy_folder):
    select_list = "release_num, feed, count(*) AS lines_read, count(*) FILTER (is_first) AS stored_rows"
    expected_sql = (
        f"SELECT {select_list} FROM ({statement('keyed_lines')}) GROUP BY ALL"
    )
    assert_matches_sql(
        streamed("feed-load", by_release, "feed_lines"), messy_folder, expected_sql
    )


def test_claim_ledger_matches_batch_settlement(streamed, views):
    ledger_df = streamed(
        "claim-ledger", scattered, "raw_main_claims", "raw_adjustments"
    )
    assert_same_rows(
        settle_ledger(views.tables.raw(MAIN_CLAIMS), views.tables.raw(ADJUSTMENTS)),
        ledger_df,
    )
    assert_same_rows(
        ledger_df.filter("claim_state = 'live'"),
        views.claims.select("pk", "adjusted_price_amt"),
    )


def test_claim_assembly_matches_batch_join(streamed, views):
    actual_df = streamed(
        "claim-assembly", scattered, "raw_main_claims", "raw_revenue_codes"
    )
    batch_df = match_revenue_lines(
        views.tables.raw(MAIN_CLAIMS), views.tables.raw(REVENUE)
    )
    assert_same_rows(
        actual_df, batch_df.dropna(subset=["adjudicated_dt", "match_state"])
    )
    assert set(values(actual_df, "match_state")) == {
        "matched",
        "header_only",
        "lines_only",
    }


def test_weekly_volume_counts_first_occurrence_of_each_claim(streamed, views):
    expected = defaultdict(lambda: [0, 0, 0])
    for claim in deduplicate_raw_records(
        views.tables.raw(MAIN_CLAIMS), MAIN_CLAIMS
    ).collect():
        service_date = claim.service_from_dt
        is_rejected = claim.rejection_status_cd != "N"
        totals = expected[
            service_date and service_date - timedelta(service_date.weekday()),
            claim.record_id_cd,
        ]
        totals[0] += 1
        totals[1] += is_rejected
        totals[2] += 0 if is_rejected else claim.net_liability_amt or 0
    actual = collect_by_key(
        streamed("weekly-volume", by_release, "raw_main_claims"),
        "week_start",
        "record_id_cd",
    )
    assert {
        key: [row.claims, row.rejected, row.accepted_net_amt]
        for key, row in actual.items()
    } == expected


def test_cohort_registry_matches_patient_condition_flags(streamed, views):
    members = values(
        streamed("cohort-registry", scattered, "raw_diagnosis"),
        "recipient_id",
        "group_name",
    )
    patients = views.patients.collect()
    assert members == sorted(
        (p.recipient_id, group)
        for p in patients
        for group, flag in CONDITIONS.items()
        if p[flag]
    )


def test_current_risk_matches_batch_counts(spark, streamed, views, tmp_path):
    actual_df = streamed(
        "current-risk", scattered, "raw_main_claims", "raw_adjustments"
    )
    anchors_df = get_patient_anchors(views.tables.roster, views.release).filter(
        "anchor = 'Current'"
    )
    expected_df = count_utilization(anchors_df, views.events).withColumn(
        "current_risk", risk_tier()
    )
    assert_same_rows(expected_df, actual_df)

    other_date_views = ClaimViews(views.tables, Release(1, date(2015, 1, 31)))
    with pytest.raises(ValueError, match="another date"):
        start_stream(
            "current-risk",
            str(tmp_path),
            other_date_views,
            Warehouse(spark, str(tmp_path / "warehouse")),
        )


def test_stream_settings_restores_session_config(spark):
    settings = {"spark.sql.shuffle.partitions": "3", **STATE_DEFAULTS}
    original_conf = spark.conf.getAll
    with stream_settings(spark, settings):
        assert spark.conf.getAll == original_conf | settings
    assert spark.conf.getAll == original_conf


def test_keyed_table_compaction_keeps_latest_rows(spark):
    table = KeyedTable("numbers", ["recipient_id", "id"], max_changes=3)
    warehouse = Warehouse.scratch(spark)
    for version, (start, end) in enumerate([(0, 4), (1, 3), (2, 3), (4, 5)]):
        updates_df = spark.range(start, end).withColumns(
            {"recipient_id": lit("P1"), "version": lit(version)}
        )
        table.upsert(warehouse, updates_df, expr("version <> 2"))
    assert values(table.read(warehouse), "id", "version") == [
        (0, 0),
        (1, 1),
        (3, 0),
        (4, 3),
    ]
    assert len(warehouse.locations(Table("numbers"))) == 2


def test_voiding_old_claim_reads_only_affected_month_partitions(
    spark, views, store, tmp_path
):
    history = ClaimSet()
    updates = ClaimSet()
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    oldest_claim, *_ = (
        history.claim(adjudicated_dt=f"{year}-03-15") for year in range(2010, 2016)
    )
    updates.void(oldest_claim, release=2)
    updates.claim(dcn="new", pk=7, release_num=2)

    def ingest_batch(claims, filename):
        folder = store(claims)
        for table in ("raw_main_claims", "raw_adjustments"):
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                pq.read_table(f"{folder}/{table}.parquet"), tmp_path / table / filename
            )
        start_stream(
            "claim-ledger", str(tmp_path), views, warehouse, partitions=2
        ).awaitTermination()

    ingest_batch(history, "1.parquet")
    # Corrupt the unaffected month partitions while the batch runs, so that reading any of them would fail.
    backups = {
        path: path.read_bytes()
        for path in tmp_path.glob("warehouse/*/*/adjudicated_month=201[1-5]*/*.parquet")
    }
    assert len(backups) == 2 * 5
    for path in backups:
        path.write_bytes(b"unreadable")
    ingest_batch(updates, "2.parquet")
    for path, content in backups.items():
        path.write_bytes(content)
    states = values(STREAM_RESULTS["claim-ledger"](warehouse), "pk", "claim_state")
    assert states == [(1, "voided"), *((pk, "live") for pk in range(2, 8))]
