"""The claim model as a chain of lazily evaluated DataFrames.

:class:`ClaimViews` derives every view from the raw tables on demand. Its two subclasses expose the same interface
but read tables persisted by the monthly jobs, so the same job or report can run against any of them.
"""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.frames import union_all
from claimloom.operators import categories, cohorts, risk, settlement
from claimloom.operators.categories import ServiceDetails
from claimloom.operators.cohorts import DEFAULT_CRITERIA, CohortCriteria
from claimloom.operators.details import DetailTable, RawDetailTable, StagedDetailTable
from claimloom.operators.facts import PatientTimelines, get_patient_date_bounds
from claimloom.operators.lookups import add_diagnosis_groups
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import materialize
from claimloom.schema import catalog
from claimloom.schema.code_maps import MENTAL_HEALTH_RULES, PRIMARY_RULES
from claimloom.schema.layouts import (
    ADJUSTMENTS,
    DIAGNOSIS,
    MAIN_CLAIMS,
    PHARMACY,
    Layout,
)
from claimloom.schema.releases import Release
from claimloom.sources.staged import StageTables
from claimloom.sources.tables import SourceTables, WarehouseTables, open_tables
from claimloom.sources.warehouse import Warehouse

COST_FACT_COLUMNS = [
    "pk",
    "recipient_id",
    "month_window",
    "service_from_dt",
    "adjusted_price_amt",
]


class ClaimViews:
    """Views of active claims, categories, cohorts, risk and facts, derived from the source tables."""

    def __init__(
        self,
        tables: SourceTables,
        release: Release | None = None,
        criteria: CohortCriteria = DEFAULT_CRITERIA,
    ):
        """``release`` is the as-of release for reporting; it defaults to the latest release with claims."""
        self.tables, self.criteria = tables, criteria
        self._release = release

    @cached_property
    def release(self) -> Release:
        """The release used to tag results and set the as-of date."""
        return self._release or self.tables.current_release()

    @cached_property
    def headers(self) -> DataFrame:
        """Active medical claim headers, for queries that do not need prices."""
        return settlement.get_active_headers(
            self.tables.raw(MAIN_CLAIMS), self.tables.raw(ADJUSTMENTS)
        )

    @cached_property
    def claims(self) -> DataFrame:
        """Active medical claims with their settled prices."""
        active_claims = settlement.get_active_claims(
            self.tables.raw(MAIN_CLAIMS), self.tables.raw(ADJUSTMENTS)
        )
        return categories.add_staging_defaults(active_claims)

    @cached_property
    def fills(self) -> DataFrame:
        """Active pharmacy claims with their settled prices."""
        return settlement.get_active_fills(
            self.tables.raw(PHARMACY), self.tables.raw(ADJUSTMENTS)
        )

    def details(self, layout: Layout) -> DetailTable:
        """Return the detail table for one of the five detail layouts."""
        return RawDetailTable(self.tables.raw(layout), layout, self.headers)

    def grouped_diagnoses(self, *extra_columns: str) -> DataFrame:
        """Return active diagnoses with their diagnosis group, chronic indicator and any ``extra_columns``."""
        return add_diagnosis_groups(
            self.details(DIAGNOSIS).live(*extra_columns), self.tables.code_maps
        )

    @cached_property
    def services(self) -> ServiceDetails:
        """The four detail tables used to categorize claims."""
        return ServiceDetails.read_with(self.details)

    @cached_property
    def categorized(self) -> DataFrame:
        """Active medical claims with their categories and utilization counts."""
        return categories.categorize(self.claims, self.services, self.tables.code_maps)

    @cached_property
    def events(self) -> DataFrame:
        """Emergency and inpatient events, deduplicated by patient and day."""
        return risk.get_acute_events(
            categories.classify_facility_care(
                self.headers, self.services, self.tables.code_maps
            )
        )

    def roster_with_cohorts(self, *map_names: str) -> DataFrame:
        """Return the roster with cohorts assigned by the given rule tables; see :func:`.cohorts.with_cohorts`."""
        rules = self.tables.code_maps.rules(*map_names)
        # Only the primary condition label depends on whether a patient has any diagnosis at all.
        prepare_diagnoses = (
            cohorts.blur_other_codes
            if PRIMARY_RULES in map_names
            else cohorts.only_ruled_codes
        )
        return cohorts.with_cohorts(
            self.tables.roster,
            prepare_diagnoses(self.details(DIAGNOSIS), rules),
            rules,
            self.criteria,
        )

    @cached_property
    def mental_health_columns(self) -> dict[str, str]:
        """The flag column name for each group defined by the mental health rules."""
        return cohorts.build_flag_column_names(
            self.tables.code_maps.groups(MENTAL_HEALTH_RULES)
        )

    @cached_property
    def patients(self) -> DataFrame:
        """The roster with condition flags and label, materialized eagerly because reports reuse it."""
        return materialize(
            cohorts.primary_conditions(self.roster_with_cohorts(PRIMARY_RULES))
        )

    @cached_property
    def by_patient(self) -> SkewAwareJoin:
        """Skew-aware join of individual claims and fills to a table with one row per roster patient."""
        recipient_ids = union_all(
            self.tables.raw(layout).select("recipient_id")
            for layout in (MAIN_CLAIMS, PHARMACY)
        )
        return SkewAwareJoin(
            ["recipient_id"], recipient_ids, self.tables.roster.count()
        )

    @cached_property
    def timelines(self) -> PatientTimelines:
        """Per-patient date bounds and timelines for the facts, which need the prematurity flag but not the label."""
        rules = self.tables.code_maps.rules(PRIMARY_RULES).filter(
            "group_name = 'Prematurity'"
        )
        diagnoses = cohorts.only_ruled_codes(self.details(DIAGNOSIS), rules)
        patients = cohorts.with_cohorts(
            self.tables.roster, diagnoses, rules, self.criteria
        )
        return self._timelines_of(cohorts.condition_flags(patients))

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table of medical and pharmacy claims."""
        return self.timelines.facts(self.categorized, self.fills)

    @cached_property
    def cost_facts(self) -> DataFrame:
        """The patient, time and price columns of the facts, computed without categories or service details."""
        return (
            self._timelines_of(self.patients)
            .facts(self.claims, self.fills)
            .select(*COST_FACT_COLUMNS)
        )

    def _timelines_of(self, patients: DataFrame) -> PatientTimelines:
        return PatientTimelines(
            get_patient_date_bounds(patients, self.tables.calendar), self.by_patient
        )


class StagedViews(ClaimViews):
    """The claim model backed by a warehouse's staging tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        release: Release | None = None,
        criteria: CohortCriteria = DEFAULT_CRITERIA,
        only: Collection[int] | None = None,
    ):
        """``only`` restricts claims and their details to the given releases; other partitions are pruned."""
        super().__init__(WarehouseTables(warehouse), release, criteria)
        self.warehouse = warehouse
        self._staged = StageTables(warehouse)
        self._only = only

    @cached_property
    def claims(self) -> DataFrame:
        """The staged claims, which are stored with their prices and categories."""
        return self._staged.read(MAIN_CLAIMS, self._only)

    @cached_property
    def headers(self) -> DataFrame:
        """The staged claims."""
        return self.claims

    @cached_property
    def categorized(self) -> DataFrame:
        """The staged claims."""
        return self.claims

    @cached_property
    def fills(self) -> DataFrame:
        """The staged fills."""
        return self._staged.read(PHARMACY, self._only)

    def details(self, layout: Layout) -> DetailTable:
        """Return the staged detail table for one of the five detail layouts."""
        return StagedDetailTable(self._staged.read(layout, self._only), layout)

    @cached_property
    def events(self) -> DataFrame:
        """Acute events derived from the stored categories."""
        return risk.get_acute_events(self.claims)


class PublishedViews(StagedViews):
    """The claim model backed by published tables. The patient snapshot and, if used, the facts must be up to date."""

    @cached_property
    def patients(self) -> DataFrame:
        """The stored patient snapshot."""
        return self.warehouse.read(catalog.SNAPSHOT)

    @cached_property
    def timelines(self) -> PatientTimelines:
        """Per-patient date bounds and timelines derived from the stored snapshot."""
        return self._timelines_of(self.patients)

    @cached_property
    def facts(self) -> DataFrame:
        """The stored fact table."""
        return self.warehouse.read(catalog.FACTS)

    @cached_property
    def cost_facts(self) -> DataFrame:
        """The patient, time and price columns of the stored fact table."""
        return self.facts.select(*COST_FACT_COLUMNS)


def open_views(spark: SparkSession, data_dir: str) -> ClaimViews:
    """Open the claim model for a directory of source tables, or for a warehouse as of its last monthly run."""
    tables = open_tables(spark, data_dir)
    required_tables = (catalog.STAGED_FILLS, catalog.SNAPSHOT, catalog.FACTS)
    if isinstance(tables, WarehouseTables) and all(map(tables.has, required_tables)):
        return PublishedViews(tables.warehouse)
    return ClaimViews(tables)
