"""Merge-on-read access to the seven staging tables, with later voids and price corrections applied.

Each release voids or reprices a few records in nearly every earlier release. Rewriting those partitions would cost
as much as restaging the full history, so changes are stored in two narrow amendment tables and joined at read time.
Amendments are compacted into the base tables only once they exceed a threshold fraction of the base row count.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from claimloom.operators.records import get_first_row_per_key
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import distinct_values, run_concurrently
from claimloom.schema.catalog import STAGED_CLAIMS, Table, amendment_table, stage_table
from claimloom.schema.layouts import DETAIL_LAYOUTS, MAIN_CLAIMS, PHARMACY, Layout
from claimloom.sources.warehouse import Warehouse

STAGED_LAYOUTS = (MAIN_CLAIMS, *DETAIL_LAYOUTS, PHARMACY)
VOIDED, REPRICED = "Voided", "Repriced"
MAX_AMENDED_SHARE = 0.05


class StageTables:
    """Reads and updates the staging tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._amendment_counts: dict[frozenset[str], int] = {}

    def read(
        self, layout: Layout, releases: Collection[int] | None = None
    ) -> DataFrame:
        """Read a feed's non-voided rows at current prices, optionally limited to claims or fills in ``releases``."""
        staged_df = self.warehouse.read(stage_table(layout), releases)
        table = amendment_table(layout)
        later_releases = [
            r
            for r in self.warehouse.releases(table)
            if releases is None or r > min(releases, default=r)
        ]
        if not later_releases:
            return staged_df
        amendments_df = self.warehouse.read(table, later_releases)
        join_key = layout.number or "pk"
        skew_join = SkewAwareJoin([join_key], None, self._count(amendments_df))
        amendments_df = amendments_df.withColumnRenamed("pk", join_key)
        if layout in DETAIL_LAYOUTS:
            return skew_join.join(
                staged_df,
                amendments_df.filter(col("change_type") == VOIDED),
                join_key,
                "left_anti",
            )

        latest_df = get_first_row_per_key(amendments_df, [join_key], ["staged_in DESC"])
        updates_df = latest_df.select(
            join_key, struct("change_type", "new_price", "price_rule").alias("news")
        )
        price_exprs = {
            "adjusted_price_amt": expr(
                "if(news IS NULL, adjusted_price_amt, news.new_price)"
            ),
            "price_rule": coalesce("news.price_rule", "price_rule"),
        }
        amended_df = skew_join.join(staged_df, updates_df, join_key, "left").filter(
            ~col("news.change_type").eqNullSafe(VOIDED)
        )
        return amended_df.withColumns(price_exprs).select(*staged_df.columns)

    def read_table(self, table: Table) -> DataFrame:
        """Read any warehouse table, applying amendments if it is a staging table."""
        layouts = {stage_table(layout).name: layout for layout in STAGED_LAYOUTS}
        return (
            self.read(layouts[table.name])
            if table.name in layouts
            else self.warehouse.read(table)
        )

    def update_claims(self, changes_df: DataFrame) -> None:
        """Update staged claims from the materialized ``changes_df``: ``pk``, ``release_num`` and the columns to set.

        Only the affected release partitions are rewritten.
        """
        if releases := distinct_values(changes_df, "release_num"):
            claims_df = self.warehouse.read(STAGED_CLAIMS, releases)
            update_cols = changes_df.drop("pk", "release_num").columns
            updates_df = changes_df.select("pk", struct(*update_cols).alias("news"))
            joined_df = SkewAwareJoin(["pk"], None, changes_df.count()).join(
                claims_df, updates_df, "pk", "left"
            )
            updated_df = joined_df.withColumns(
                {
                    name: expr(f"if(news IS NULL, {name}, news.{name})")
                    for name in update_cols
                }
            )
            self.warehouse.replace_releases(
                STAGED_CLAIMS,
                updated_df.select(*claims_df.columns),
                releases,
                regroup=False,
            )

    def fold_amendments(self, threshold: float = 0.0) -> None:
        """Compact amendments into the staging tables by rewriting the affected release partitions.

        Claims and fills are each compacted only if their ratio of amendments to staged rows exceeds ``threshold``.
        """
        warehouse = self.warehouse

        def rewrite(layout: Layout, releases: list[int]) -> None:
            warehouse.replace_releases(
                stage_table(layout), self.read(layout, releases), releases
            )

        for parent, *details in ((MAIN_CLAIMS, *DETAIL_LAYOUTS), (PHARMACY,)):
            if not warehouse.releases(table := amendment_table(parent)):
                continue
            if (
                amendments_df := warehouse.read(table)
            ).count() > threshold * warehouse.read(stage_table(parent)).count():
                releases = distinct_values(amendments_df, "release_num")
                with warehouse.publishing():
                    run_concurrently(
                        warehouse.spark,
                        *(
                            partial(rewrite, layout, releases)
                            for layout in (parent, *details)
                        ),
                    )
                    warehouse.drop_releases(table, warehouse.releases(table))

    def _count(self, amendments_df: DataFrame) -> int:
        """Return the row count, cached by input files since they are immutable and six tables share claim amendments."""
        input_files = frozenset(amendments_df.inputFiles())
        if input_files not in self._amendment_counts:
            self._amendment_counts[input_files] = amendments_df.count()
        return self._amendment_counts[input_files]
