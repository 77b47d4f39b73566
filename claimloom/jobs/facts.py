"""Flag newborn care on staged claims and rebuild the fact table."""

from pyspark.sql import DataFrame

from claimloom.operators.categories import categorize_uncategorized
from claimloom.operators.newborns import replay_newborn_flags
from claimloom.runtime import distinct_values, materialize, scratch_scope
from claimloom.schema.catalog import FACTS, STAGED_CLAIMS
from claimloom.schema.code_maps import PRIMARY_RULES
from claimloom.schema.layouts import ADJUSTMENTS, DIAGNOSIS, MAIN_CLAIMS
from claimloom.sources.staged import StageTables
from claimloom.sources.warehouse import Warehouse
from claimloom.views import ClaimViews

_FLAG_UPDATE = ["pk", "release_num", "1 AS prematurity_flag"]


def rebuild_facts(views: ClaimViews, warehouse: Warehouse) -> DataFrame:
    """Flag newborn care on the staged claims, fully overwrite the fact table, and return the stored table.

    The flag is persisted and never cleared, so a claim stays excluded from the facts even if its patient later leaves
    the prematurity cohort. Only releases with newly flagged claims are rewritten, and the full claim-to-patient join
    runs only once, to build the facts. A missing staged claims table is initialized from ``views``.
    """
    timelines = views.timelines
    stage_tables = StageTables(warehouse)
    with warehouse.publishing(), scratch_scope(warehouse.spark):
        timelines = timelines.materialized()
        if warehouse.has(STAGED_CLAIMS):
            newly_flagged = timelines.newborn_care(
                stage_tables.read(MAIN_CLAIMS).filter("prematurity_flag = 0")
            )
            stage_tables.update_claims(
                materialize(newly_flagged.selectExpr(*_FLAG_UPDATE))
            )
        else:
            claims = categorize_uncategorized(
                views.claims, views.services, views.tables.code_maps
            )
            warehouse.replace(STAGED_CLAIMS, timelines.flag_newborn_care(claims))
        return warehouse.replace(
            FACTS, timelines.facts(stage_tables.read(MAIN_CLAIMS), views.fills)
        )


def backfill_newborn_flags(views: ClaimViews, warehouse: Warehouse) -> DataFrame:
    """Backfill newborn flags as if the pipeline had run after every release, and return the claims those runs flag.

    A warehouse built from many releases in one batch only has flags for patients in the final prematurity cohort.
    Existing flags are never cleared. A missing staged claims table is initialized from ``views``.
    """
    releases = distinct_values(views.tables.raw(MAIN_CLAIMS), "release_num")
    tables = views.tables.up_to(releases[-1]) if releases else views.tables
    raw_dfs = map(tables.raw, (MAIN_CLAIMS, ADJUSTMENTS, DIAGNOSIS))
    rules = tables.code_maps.rules(PRIMARY_RULES)
    flagged_claims = materialize(
        replay_newborn_flags(*raw_dfs, tables.roster, rules, releases, views.criteria)
    )
    with warehouse.publishing():
        if not warehouse.has(STAGED_CLAIMS):
            warehouse.replace(STAGED_CLAIMS, views.claims)
        StageTables(warehouse).update_claims(flagged_claims.selectExpr(*_FLAG_UPDATE))
    return flagged_claims
