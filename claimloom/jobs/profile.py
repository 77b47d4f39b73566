"""Build a release's patient-level tables: three cohort tables, risk tiers, and the snapshot with its history.

The cohort and risk jobs process ``views.release``. Without a warehouse they only return the rows. With one they
overwrite that release in the stored table, preserve all other releases, and return the written rows.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimloom.functions.frames import union_all
from claimloom.operators import cohorts, risk
from claimloom.operators.records import upsert
from claimloom.operators.snapshot import patient_snapshot
from claimloom.runtime import materialize, run_concurrently, scratch_scope
from claimloom.schema import catalog
from claimloom.schema.catalog import Table
from claimloom.schema.code_maps import (
    MENTAL_HEALTH_RULES,
    PREGNANCY_RULES,
    PRIMARY_RULES,
    RULE_MAPS,
)
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews

COHORT_TABLES = {
    PRIMARY_RULES: catalog.CONDITIONS,
    PREGNANCY_RULES: catalog.PREGNANCY,
    MENTAL_HEALTH_RULES: catalog.MENTAL_HEALTH,
}
# The snapshot excludes the mental-health flags.
SNAPSHOT_RULES = (PRIMARY_RULES, PREGNANCY_RULES)


def diagnose(
    views: ClaimViews,
    warehouse: Warehouse | None = None,
    rule_maps: Sequence[str] = RULE_MAPS,
) -> dict[str, DataFrame]:
    """Build a cohort table for each rule map, with one row per roster patient, in a single pass over the diagnoses.

    The mental-health table has a 0/1 column for each group in its rules, so a new group adds a column.
    """
    patients = views.roster_with_cohorts(*rule_maps).select(
        *cohorts.PATIENT_COLUMNS, *rule_maps
    )
    if len(rule_maps) > 1:
        patients = materialize(patients)
    cohort_builders = {
        PRIMARY_RULES: cohorts.primary_conditions,
        PREGNANCY_RULES: cohorts.pregnancy_flags,
        MENTAL_HEALTH_RULES: lambda rows: cohorts.cohort_flags(
            rows, MENTAL_HEALTH_RULES, views.mental_health_columns
        ),
    }
    jobs = (
        partial(
            _maybe_write_release,
            cohort_builders[name](patients),
            views,
            warehouse,
            COHORT_TABLES[name],
        )
        for name in rule_maps
    )
    with warehouse.publishing() if warehouse else nullcontext():
        return dict(
            zip(rule_maps, run_concurrently(views.tables.spark, *jobs), strict=True)
        )


def assess_risk(
    views: ClaimViews, warehouse: Warehouse | None = None, high_wins: bool = False
) -> DataFrame:
    """Compute the five risk tiers for each roster patient, with the current tier as of the release date."""
    risk_profile = risk.risk_profile(
        views.tables.roster, views.events, views.release, high_wins
    )
    return _maybe_write_release(risk_profile, views, warehouse, catalog.RISK)


def profile_patients(
    views: ClaimViews,
    warehouse: Warehouse,
    rule_maps: Sequence[str] = RULE_MAPS,
    high_wins: bool = False,
) -> None:
    """Build a release's cohort and risk tables and publish them atomically."""
    jobs = [
        partial(assess_risk, views, warehouse, high_wins),
        partial(diagnose, views, warehouse, rule_maps),
    ]
    with warehouse.publishing(), scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, *jobs)


def rebuild_snapshot(views: ClaimViews, warehouse: Warehouse) -> DataFrame:
    """Archive the current snapshot to the history, then rebuild it from the release's stored cohort and risk rows.

    The history therefore lags by one run. It is upserted by patient and release, keeping the newer row. Both
    tables are published atomically, so a failure between the two steps loses no data.
    """
    profile_tables = (catalog.CONDITIONS, catalog.PREGNANCY, catalog.RISK)
    profile_dfs = [
        warehouse.read(table, [views.release.number]) for table in profile_tables
    ]
    snapshot = patient_snapshot(views.tables.roster, *profile_dfs, views.release)
    with warehouse.publishing():
        warehouse.create(catalog.SNAPSHOT_HISTORY, snapshot.schema)
        if releases_to_archive := warehouse.releases(catalog.SNAPSHOT):
            history = warehouse.read(catalog.SNAPSHOT_HISTORY, releases_to_archive)
            previous_snapshot = warehouse.read(catalog.SNAPSHOT)
            merged = upsert(history, previous_snapshot, ["recipient_id", "release_num"])
            warehouse.replace_releases(
                catalog.SNAPSHOT_HISTORY, merged, releases_to_archive
            )
        warehouse.drop_releases(catalog.SNAPSHOT, releases_to_archive)
        return warehouse.replace_releases(
            catalog.SNAPSHOT, snapshot, [views.release.number]
        )


def read_all_snapshots(warehouse: Warehouse) -> DataFrame:
    """Union the archived and current snapshots, with a ``stored_in`` column identifying each row's source."""
    tables = {"history": catalog.SNAPSHOT_HISTORY, "snapshot": catalog.SNAPSHOT}
    return union_all(
        warehouse.read(table).withColumn("stored_in", lit(name))
        for name, table in tables.items()
    )


def rebuild_risk_history(
    views: ClaimViews, warehouse: Warehouse, high_wins: bool = False
) -> DataFrame:
    """Write each patient's risk tier at each release date in long and wide format, and return the long table."""
    releases = views.tables.releases
    with warehouse.publishing(), scratch_scope(warehouse.spark):
        utilization = materialize(
            risk.count_utilization_by_release(
                views.tables.roster, views.events, releases
            )
        )
        history, _ = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace,
                catalog.RISK_HISTORY,
                risk.build_risk_history(utilization, releases, high_wins),
            ),
            partial(
                warehouse.replace,
                catalog.RISK_HISTORY_WIDE,
                risk.build_wide_risk_history(utilization, releases, high_wins),
            ),
        )
    return history


def _maybe_write_release(
    rows: DataFrame, views: ClaimViews, warehouse: Warehouse | None, table: Table
) -> DataFrame:
    rows = rows.withColumn("release_num", views.release.number_column)
    return (
        rows
        if warehouse is None
        else warehouse.replace_releases(table, rows, [views.release.number])
    )
