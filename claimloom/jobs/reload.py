"""Reload faulty, already staged releases from corrected files."""

import datetime
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from claimloom.functions.frames import sort_merge_join, union_all
from claimloom.jobs.load import replace_releases
from claimloom.jobs.notes import CHANGED_RELEASES, STAGED_RELEASES
from claimloom.jobs.stage import stage_loaded_releases, get_stageable_releases
from claimloom.operators import settlement
from claimloom.operators.skew import apply_bloom_filter
from claimloom.runtime import materialize
from claimloom.schema.layouts import (
    ACCEPTED_KEY,
    ADJUSTMENTS,
    CLAIM_LAYOUTS,
    DETAIL_LAYOUTS,
    MAIN_CLAIMS,
    PHARMACY,
    Layout,
)
from claimloom.sources.staged import STAGED_LAYOUTS, StageTables
from claimloom.sources.tables import WarehouseTables
from claimloom.sources.warehouse import Warehouse

_HASHED_KEY = f"xxhash64({', '.join(ACCEPTED_KEY)}) AS _key"


def reload_releases(
    warehouse: Warehouse,
    folders: Mapping[int, str],
    feed_names: Mapping[str, str] | None = None,
    load_date: datetime.date | None = None,
) -> DataFrame:
    """Overwrite each release from the files in its folder, restage, and return the resulting changes.

    The stage tables end up as if the faulty rows had never been loaded, including for earlier and later claims.
    The reload is atomic and idempotent: an interrupted run leaves the previous state, and a repeat changes nothing.

    The result has one row per claim or fill that was ``removed``, ``changed``, ``added`` or, if previously voided,
    ``restored``, with its release, price and detail row count before and after the reload.
    """
    before = _read_stage_tables(warehouse)
    old_keys = _get_hashed_keys(warehouse, folders)
    was_staging_current = _is_staging_current(warehouse)
    voided_keys = settlement.get_voided_keys(
        WarehouseTables(warehouse).raw(ADJUSTMENTS)
    )
    with warehouse.publishing():
        replace_releases(warehouse, folders, load_date, feed_names)
        stage_loaded_releases(warehouse, load_date)

    after = _read_stage_tables(warehouse)
    if was_staging_current:
        # A staged record depends only on raw rows with the same key, so limit the diff to the releases' old and new keys.
        affected_keys = materialize(
            old_keys.union(_get_hashed_keys(warehouse, folders)).distinct()
        )
        key_count = affected_keys.count()
        before = _filter_by_hashed_keys(before, affected_keys, key_count)
        after = _filter_by_hashed_keys(after, affected_keys, key_count)
    grouped = union_all(
        [_summarize_live_records(before, "old"), _summarize_live_records(after, "new")]
    ).groupBy("claim_type", *ACCEPTED_KEY)
    changes = grouped.agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(
        "NOT old <=> new"
    )
    change_type = (
        when(isnull("new"), "removed")
        .when(isnotnull("old"), "changed")
        .when(isnotnull("void_release"), "restored")
        .otherwise("added")
    )
    summary_fields = [
        f"{side}.{name}"
        for name in ("release", "price", "details")
        for side in ("old", "new")
    ]
    return sort_merge_join(changes, voided_keys, ACCEPTED_KEY, "left").select(
        "claim_type",
        *ACCEPTED_KEY,
        change_type.alias("change_type"),
        *(col(field).alias(field.replace(".", "_")) for field in summary_fields),
    )


def _is_staging_current(warehouse: Warehouse) -> bool:
    """Return whether the stage tables reflect every change to the raw tables."""
    return not warehouse.note(CHANGED_RELEASES) and warehouse.note(
        STAGED_RELEASES
    ) == get_stageable_releases(warehouse)


def _read_stage_tables(warehouse: Warehouse) -> dict[Layout, DataFrame]:
    return {layout: StageTables(warehouse).read(layout) for layout in STAGED_LAYOUTS}


def _get_hashed_keys(warehouse: Warehouse, releases: Collection[int]) -> DataFrame:
    """Return the hashed claim key of every raw row in the given releases."""
    tables = WarehouseTables(warehouse)
    release_filter = col("release_num").isin(list(releases))
    return union_all(
        tables.raw(layout).filter(release_filter).selectExpr(_HASHED_KEY)
        for layout in CLAIM_LAYOUTS
    )


def _filter_by_hashed_keys(
    stage_tables: Mapping[Layout, DataFrame], keys: DataFrame, key_count: int
) -> dict[Layout, DataFrame]:
    """Filter each table with a Bloom filter on the hashed keys. False positives are the same across tables."""
    hashed_tables = {
        layout: df.selectExpr("*", _HASHED_KEY) for layout, df in stage_tables.items()
    }
    return {
        layout: apply_bloom_filter(df, keys, ["_key"], key_count).drop("_key")
        for layout, df in hashed_tables.items()
    }


def _summarize_live_records(
    stage_tables: Mapping[Layout, DataFrame], side: str
) -> DataFrame:
    """Return each live claim and fill with its release, price and detail row count in a struct named by ``side``."""
    detail_counts = (
        union_all(stage_tables[layout].select("pk") for layout in DETAIL_LAYOUTS)
        .groupBy("pk")
        .count()
    )
    claims = sort_merge_join(
        stage_tables[MAIN_CLAIMS], detail_counts, ["pk"], "left"
    ).withColumn("claim_type", lit("medical"))
    fills = stage_tables[PHARMACY].withColumn("claim_type", lit("pharmacy"))
    summary_expr = f"struct(release_num AS release, adjusted_price_amt AS price, coalesce(count, 0) AS details) AS {side}"
    return union_all([claims, fills]).selectExpr(
        "claim_type", *ACCEPTED_KEY, summary_expr
    )
