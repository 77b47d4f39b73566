"""Filter the detail tables to a list of claims, for extracts and retention."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from claimloom.functions.frames import union_all
from claimloom.operators import linking
from claimloom.runtime import materialize, run_concurrently, scratch_scope
from claimloom.schema.catalog import pruned_table, raw_table
from claimloom.schema.layouts import ACCEPTED_KEY, DETAIL_LAYOUTS, MAIN_CLAIMS, Layout
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews


def get_live_roster_claims(views: ClaimViews) -> DataFrame:
    """Return the live claims of roster patients, the usual set to retain when pruning."""
    return views.by_patient.join(views.headers, views.tables.roster, "pk", "left_semi")


def prune_detail_tables(
    tables: SourceTables, warehouse: Warehouse, claims_to_keep: DataFrame
) -> DataFrame:
    """Write the rows of each raw detail table that belong to ``claims_to_keep``, with their claim's ``pk``.

    Returns row counts per table and release: rows kept, rows dropped because they have no header
    (unlinked), and rows dropped because their header is not in ``claims_to_keep`` (unlisted).
    """
    details = {layout: tables.raw(layout) for layout in DETAIL_LAYOUTS}

    def prune_table(layout: Layout, claims: DataFrame, claim_count: int) -> DataFrame:
        pruned = warehouse.replace(
            pruned_table(layout),
            linking.filter_details_by_claims(details[layout], claims, claim_count),
        )
        return pruned.select(
            lit(raw_table(layout).name).alias("table_name"), "release_num"
        )

    with warehouse.publishing(), scratch_scope(warehouse.spark):
        claim_keys = materialize(claims_to_keep.select(*ACCEPTED_KEY, "pk"))
        key_count = claim_keys.count()
        retained = union_all(
            run_concurrently(
                warehouse.spark,
                *(
                    partial(prune_table, layout, claim_keys, key_count)
                    for layout in details
                )
            )
        )

    unlisted_count = col("input_rows") - col("kept_rows") - col("unlinked_rows")
    return (
        linking.count_unlinked(details, tables.raw(MAIN_CLAIMS))
        .join(
            retained.groupBy(*retained.columns).agg(count("*").alias("kept_rows")),
            retained.columns,
            "left",
        )
        .fillna(0, "kept_rows")
        .select(
            *retained.columns,
            "kept_rows",
            "unlinked_rows",
            unlisted_count.alias("unlisted_rows")
        )
    )
