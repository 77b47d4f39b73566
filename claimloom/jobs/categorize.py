"""Assign categories and utilization counts to staged claims, initially or after a code map revision."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from claimloom.jobs.notes import UNCATEGORIZED_RELEASES
from claimloom.operators.categories import (
    CATEGORY_TYPES,
    categorize,
    categorize_uncategorized,
    is_uncategorized,
    recategorize,
)
from claimloom.runtime import distinct_values, materialize
from claimloom.schema.catalog import CODE_MAPS, STAGED_CLAIMS
from claimloom.schema.code_maps import CATEGORY_MAPS
from claimloom.schema.layouts import MAIN_CLAIMS
from claimloom.sources.staged import StageTables
from claimloom.sources.tables import WarehouseTables
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews, StagedViews

# Claim columns derived from the code maps.
MAPPED_COLUMNS = ["category2", "category3", "report_category", "visit"]


def categorize_staged_claims(
    views: ClaimViews,
    warehouse: Warehouse,
    releases: Collection[int] | None = None,
    floor_at_zero: bool = False,
) -> None:
    """Categorize pending staged claims in ``releases`` (default: all) using the details and code maps from ``views``.

    Claims that are already categorized or lack the required details are left unchanged. Releases with no pending
    claims are not rewritten.
    """
    pending_releases = distinct_values(
        warehouse.read(STAGED_CLAIMS, releases).filter(is_uncategorized()),
        "release_num",
    )
    if pending_releases:
        claims = warehouse.read(STAGED_CLAIMS, pending_releases)
        categorized = categorize_uncategorized(
            claims, views.services, views.tables.code_maps, floor_at_zero
        )
        warehouse.replace_releases(STAGED_CLAIMS, categorized, pending_releases)


def categorize_new_releases(warehouse: Warehouse, floor_at_zero: bool = False) -> None:
    """Categorize the releases staged since the last run, reading only their partitions.

    A staged claim never gains detail rows, so pending claims in earlier releases would remain pending. A restaged
    release may have different details, so all of its claims are recategorized.
    """
    releases = warehouse.note(UNCATEGORIZED_RELEASES, [])
    if releases:
        views = StagedViews(warehouse, only=releases)
        claims = warehouse.read(STAGED_CLAIMS, releases)
        categorized = recategorize(
            claims, views.services, views.tables.code_maps, floor_at_zero
        )
        with warehouse.publishing():
            warehouse.replace_releases(
                STAGED_CLAIMS, categorized, releases, regroup=False
            )
            warehouse.set_note(UNCATEGORIZED_RELEASES, [])


def apply_map_revision(
    views: ClaimViews, warehouse: Warehouse, entries: DataFrame
) -> DataFrame:
    """Store revised category maps, recategorize the staged claims, and return the claims that changed.

    ``entries`` holds all four maps, as returned by :func:`.read_map_files`, and ``views`` supplies the details. Each
    returned claim has the ``old_`` and ``new_`` values of :data:`MAPPED_COLUMNS`. No other columns are updated, and
    only releases with changed claims are rewritten, so applying a revision is idempotent.
    """
    stage_tables = StageTables(warehouse)
    is_revised = col("map_name").isin(*CATEGORY_MAPS)
    with warehouse.publishing():
        warehouse.replace(
            CODE_MAPS,
            views.tables.code_maps.entries.filter(~is_revised).union(
                entries.filter(is_revised)
            ),
        )
        claims = (
            stage_tables.read(MAIN_CLAIMS)
            .filter(~is_uncategorized())
            .withColumn("old", struct(*MAPPED_COLUMNS))
        )
        recategorized = categorize(
            claims.drop(*CATEGORY_TYPES),
            views.services,
            WarehouseTables(warehouse).code_maps,
        )
        change_cols = [
            "pk",
            "release_num",
            "recipient_id",
            "category1",
            "adjusted_price_amt",
            "old",
            *MAPPED_COLUMNS,
        ]
        changed_claims = materialize(
            recategorized.filter(col("old") != struct(*MAPPED_COLUMNS)).select(
                *change_cols
            )
        )
        stage_tables.update_claims(
            changed_claims.select("pk", "release_num", *MAPPED_COLUMNS)
        )
    diff_exprs = [
        expr
        for name in MAPPED_COLUMNS
        for expr in (f"old.{name} AS old_{name}", f"{name} AS new_{name}")
    ]
    return changed_claims.selectExpr(
        "pk", "recipient_id", "category1", *diff_exprs, "adjusted_price_amt"
    )
