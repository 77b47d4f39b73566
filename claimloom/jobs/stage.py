"""Promote releases from the raw tables to the stage tables, which hold only active, priced records."""

import datetime
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimloom.functions.dates import date_or_current_date
from claimloom.functions.frames import (
    create_literal_df,
    sort_merge_join,
    estimate_num_partitions,
    union_all,
)
from claimloom.functions.money import total
from claimloom.jobs.notes import (
    CHANGED_RELEASES,
    STAGED_RELEASES,
    UNCATEGORIZED_RELEASES,
)
from claimloom.operators import settlement
from claimloom.operators.categories import CATEGORY_TYPES, add_staging_defaults
from claimloom.operators.linking import link_to_claims
from claimloom.operators.lookups import add_diagnosis_groups
from claimloom.operators.records import (
    deduplicate_raw_records,
    get_new_records,
    split_by_key_uniqueness,
)
from claimloom.operators.skew import (
    SkewAwareJoin,
    KeySkewStats,
    apply_bloom_filter,
    spreads_evenly,
    tally_keys,
)
from claimloom.runtime import (
    distinct_values,
    materialize,
    run_concurrently,
    scratch_scope,
)
from claimloom.schema.catalog import (
    AMENDMENT_SCHEMA,
    LINKED_ADJUSTMENTS,
    STAGE_AUDIT,
    STAGED_CLAIMS,
    STAGED_DIAGNOSES,
    Table,
    amendment_table,
    raw_table,
    stage_table,
    waiting_table,
)
from claimloom.schema.layouts import (
    ACCEPTED_KEY,
    ADJUSTMENTS,
    DETAIL_LAYOUTS,
    DIAGNOSIS,
    MAIN_CLAIMS,
    PHARMACY,
    Layout,
)
from claimloom.sources.staged import (
    MAX_AMENDED_SHARE,
    REPRICED,
    STAGED_LAYOUTS,
    VOIDED,
    StageTables,
)
from claimloom.sources.tables import SourceTables, WarehouseTables
from claimloom.sources.warehouse import Warehouse

AUDITED_LAYOUTS = (MAIN_CLAIMS, *DETAIL_LAYOUTS)
AUDIT_SCHEMA = "release_num bigint, table_name string, change_type string, nrows bigint, load_date date"
_PARENT_CLAIM_COLUMNS = [*ACCEPTED_KEY, "pk", "release_num"]


def stage_releases(
    tables: SourceTables,
    warehouse: Warehouse,
    releases: Iterable[int],
    load_date: datetime.date | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Stage releases and return each release's insert and delete counts for the six claim tables.

    Staging a release inserts its accepted claims, the details received so far, and its pharmacy fills. It then
    deletes voided records and reprices corrected records across all releases. Releases that are already
    staged are skipped.

    ``rebuild`` restages those too. A rollback or an out-of-order release triggers a rebuild automatically,
    because its voids, corrections and details can affect claims of any age.
    Retained claims keep their newborn flags, and keep their categories until they are recategorized.
    """
    releases = set(releases)
    staged = set(warehouse.note(STAGED_RELEASES, []))
    pending = (releases - staged).union(
        warehouse.note(CHANGED_RELEASES, []), staged if rebuild else []
    )
    retained = set() if staged and pending and min(pending) <= max(staged) else staged
    new = sorted((releases | staged) - retained)
    with warehouse.publishing(), scratch_scope(warehouse.spark):
        if new or not warehouse.has(STAGE_AUDIT):
            warehouse.create(STAGE_AUDIT, StructType.fromDDL(AUDIT_SCHEMA))
            counts = _StagingRun(tables, warehouse, new, sorted(retained)).run()
            existing = warehouse.read(STAGE_AUDIT).filter(~col("release_num").isin(new))
            warehouse.replace(
                STAGE_AUDIT,
                existing.unionByName(
                    counts.withColumn("load_date", date_or_current_date(load_date))
                ),
            )
            warehouse.add_to_note(STAGED_RELEASES, new)
            # Details never come from a later release than their claim, so claims before the first change keep theirs.
            warehouse.add_to_note(
                UNCATEGORIZED_RELEASES,
                [release for release in new if release >= min(pending)],
            )
            warehouse.set_note(CHANGED_RELEASES, [])
    return warehouse.read(STAGE_AUDIT).filter(col("release_num").isin(sorted(releases)))


def get_stageable_releases(warehouse: Warehouse) -> list[int]:
    """Return the releases that have claim headers, fills or adjustments in the raw tables."""
    tables = (raw_table(layout) for layout in (MAIN_CLAIMS, PHARMACY, ADJUSTMENTS))
    return sorted(
        {release for table in tables for release in warehouse.releases(table)}
    )


def stage_loaded_releases(
    warehouse: Warehouse, load_date: datetime.date | None = None
) -> DataFrame:
    """Stage every release returned by :func:`get_stageable_releases` from the warehouse's own raw tables."""
    return stage_releases(
        WarehouseTables(warehouse),
        warehouse,
        get_stageable_releases(warehouse),
        load_date,
    )


def build_staging_report(warehouse: Warehouse, release: int | None) -> DataFrame:
    """Report the changes from the release that was just staged incrementally. Empty if ``release`` is None.

    The report contains the audit counts, each table's current row count (``Stored``), and each earlier claim or fill
    that was ``Voided`` or ``Repriced``, with its original release, ``old_price`` and ``new_price``.
    """
    release_col = lit(release).cast("bigint")
    staged = StageTables(warehouse)
    parts = []
    for layout in STAGED_LAYOUTS:
        name_col = lit(stage_table(layout).name).alias("table_name")
        count_df = staged.read(layout).agg(count("*").alias("nrows"))
        parts.append(
            count_df.select(
                name_col,
                lit("Stored").alias("change_type"),
                release_col.alias("release_num"),
                "nrows",
            )
        )
        if layout.number:
            amendments = warehouse.read(amendment_table(layout), [release])
            changed = amendments.filter(
                f"change_type = '{VOIDED}' OR NOT old_price <=> new_price"
            )
            parts.append(changed.select(name_col, "*", expr("1L AS nrows")))
    report = union_all(
        [*parts, warehouse.read(STAGE_AUDIT).filter(col("release_num") == release_col)]
    )
    columns = [
        "table_name",
        "change_type",
        "pk",
        "release_num",
        "nrows",
        "old_price",
        "new_price",
    ]
    return report.filter(release_col.isNotNull()).select(*columns)


class _AffectedRecords(NamedTuple):
    """The claim headers or fills affected by a staging run, and their candidate ``adjustments`` from all releases.

    ``lone`` and ``others`` hold records that first occur in a new release. ``adjusted`` holds the keys and prices of
    earlier records (first occurrences only) that may have a new adjustment.
    """

    lone: DataFrame
    others: DataFrame
    adjusted: DataFrame
    adjustments: DataFrame


class _StagingRun:
    """Stages the ``new`` releases in one pass, with the same result as staging them sequentially.

    All new releases come after the ``earlier`` ones. From earlier releases, the run scans keys, prices and details not
    yet matched to a claim, and shuffles only the rows the new releases affect. It writes only new rows and amendments.
    """

    def __init__(
        self,
        tables: SourceTables,
        warehouse: Warehouse,
        new: Sequence[int],
        earlier: Sequence[int],
    ):
        self.tables = tables.up_to(new[-1]) if new else tables
        self.warehouse = warehouse
        self.new, self.earlier = list(new), list(earlier)
        self.is_unseen = col("release_num") > earlier[-1] if earlier else lit(bool(new))

    def run(self) -> DataFrame:
        """Update the seven stage tables and return the audit counts."""
        amendment_tables = [amendment_table(MAIN_CLAIMS), amendment_table(PHARMACY)]
        for table in amendment_tables:
            self.warehouse.create(table, StructType.fromDDL(AMENDMENT_SCHEMA))
        if self.earlier:
            StageTables(self.warehouse).fold_amendments(MAX_AMENDED_SHARE)
        else:
            for table in (
                *amendment_tables,
                LINKED_ADJUSTMENTS,
                *map(waiting_table, DETAIL_LAYOUTS),
            ):
                self.warehouse.drop_releases(table, self.warehouse.releases(table))
        counts, _ = run_concurrently(
            self.warehouse.spark, self._stage_medical_care, self._stage_fills
        )
        return counts

    def _stage_fills(self) -> None:
        fills = self._touched(self.tables.raw(PHARMACY), PHARMACY)
        self._store(PHARMACY, self._settled(PHARMACY, fills))
        self._amend(PHARMACY, fills)

    def _stage_medical_care(self) -> DataFrame:
        """Update the six claim tables and return the audit counts.

        The claim keys are repartitioned once and cached, so each join against them shuffles only the other side.
        """
        spark = self.warehouse.spark
        headers = settlement.filter_accepted(self.tables.raw(MAIN_CLAIMS))
        incoming_dfs = [
            self.tables.raw(layout).filter(self.is_unseen) for layout in AUDITED_LAYOUTS
        ]
        affected, skew_stats = run_concurrently(
            spark,
            partial(self._touched, headers, MAIN_CLAIMS),
            partial(tally_keys, incoming_dfs, ACCEPTED_KEY),
        )
        tasks = estimate_num_partitions(
            spark, sum(stats.rows for stats in skew_stats) // len(skew_stats)
        )
        stats_by_layout = dict(zip(AUDITED_LAYOUTS, skew_stats, strict=True))
        parent_claims = self._owners(
            headers, affected, tasks, stats_by_layout[MAIN_CLAIMS]
        ).persist()
        try:
            claim_count, amendments = run_concurrently(
                spark, parent_claims.count, partial(self._amend, MAIN_CLAIMS, affected)
            )
            voided_claims = amendments.filter(col("change_type") == VOIDED)
            stage_details = partial(
                self._stage_details,
                owners=parent_claims,
                claim_count=claim_count,
                tasks=tasks,
            )
            _, _, *detail_results = run_concurrently(
                spark,
                partial(self._stage_claims, affected),
                partial(self._link_adjustments, parent_claims, affected),
                *(
                    partial(stage_details, layout, stats_by_layout[layout])
                    for layout in DETAIL_LAYOUTS
                ),
            )
            staged_counts, voided_details = map(
                union_all, zip(*detail_results, strict=True)
            )
            if self.earlier:
                voided_details = voided_details.unionByName(
                    self._earlier_details_of(voided_claims)
                )
            claims = union_all([parent_claims, voided_claims]).select(
                "pk", "release_num", "void_release"
            )
            voided_per_claim = voided_details.groupBy("table_name", "pk").agg(
                count("*").alias("nrows")
            )
            deleted_counts = sort_merge_join(
                voided_per_claim, claims.filter("void_release IS NOT NULL"), ["pk"]
            )
            audit_rows = _select_insert_and_void_releases(
                union_all(
                    [
                        _with_table_name(MAIN_CLAIMS, claims),
                        staged_counts,
                        deleted_counts,
                    ]
                )
            )
            return materialize(self._count(audit_rows))
        finally:
            parent_claims.unpersist()

    def _owners(
        self,
        headers: DataFrame,
        affected: _AffectedRecords,
        tasks: int,
        stats: KeySkewStats,
    ) -> DataFrame:
        """Return each new claim's key, ``pk``, release and ``void_release``, hashed by key into ``tasks`` partitions.

        On a full load, the same shuffle is reused to deduplicate resent claims, unless a key is heavily skewed.
        """
        voids = settlement.get_voided_keys(affected.adjustments)
        if not self.earlier and spreads_evenly(headers, ACCEPTED_KEY, tasks, stats):
            partitioned = headers.select(*_PARENT_CLAIM_COLUMNS).repartition(
                tasks, *ACCEPTED_KEY
            )
            claims = deduplicate_raw_records(partitioned, MAIN_CLAIMS).filter(
                col("release_num").isin(self.new)
            )
            return sort_merge_join(
                claims, voids.repartition(tasks, *ACCEPTED_KEY), ACCEPTED_KEY, "left"
            )
        unique = affected.lone.select(*_PARENT_CLAIM_COLUMNS)
        others = affected.others.select(*_PARENT_CLAIM_COLUMNS)
        return union_all(
            [sort_merge_join(others, voids, ACCEPTED_KEY, "left"), unique]
        ).repartition(tasks, *ACCEPTED_KEY)

    def _touched(self, df: DataFrame, layout: Layout) -> _AffectedRecords:
        """Return the claim headers or fills that the new releases add or adjust.

        Most records are sent once and never adjusted. These (``lone``) are staged without a shuffle.
        Earlier records and adjustments are each scanned once, for all keys referenced by the new releases.
        """
        is_new = col("release_num").isin(self.new)
        adjustments = self.tables.raw(ADJUSTMENTS)
        if not self.earlier:
            unique, others = split_by_key_uniqueness(df, adjustments, ACCEPTED_KEY)
            return _AffectedRecords(
                unique.filter(is_new),
                deduplicate_raw_records(others, layout).filter(is_new),
                df.limit(0),
                adjustments,
            )
        incoming = df.filter(self.is_unseen)
        order_by = ["release_num", layout.number]
        keys = incoming.select(*ACCEPTED_KEY).union(
            adjustments.filter(self.is_unseen).select(*ACCEPTED_KEY)
        )
        key_count = keys.count()
        history = df.filter(~self.is_unseen).select(
            *ACCEPTED_KEY, *order_by, *settlement.PRICE_INPUT_COLUMNS
        )
        existing = materialize(
            deduplicate_raw_records(
                apply_bloom_filter(history, keys, ACCEPTED_KEY, key_count), layout
            )
        )
        new_records = materialize(
            get_new_records(
                incoming, existing, ACCEPTED_KEY, order_by, key_count
            ).filter(is_new)
        )
        adjustments = materialize(
            apply_bloom_filter(adjustments, keys, ACCEPTED_KEY, key_count)
        )
        return _AffectedRecords(
            new_records.limit(0),
            new_records,
            existing.filter(col("release_num").isin(self.earlier)),
            adjustments,
        )

    def _settled(self, layout: Layout, affected: _AffectedRecords) -> DataFrame:
        settle = partial(settlement.settle, medical=layout is MAIN_CLAIMS)
        adjustments = affected.adjustments
        settled = [
            settle(affected.others, adjustments),
            settle(affected.lone, adjustments.limit(0)),
        ]
        return settlement.drop_voided(union_all(settled))

    def _stage_claims(self, affected: _AffectedRecords) -> None:
        claims = add_staging_defaults(
            settlement.with_accepted_status(self._settled(MAIN_CLAIMS, affected))
        )
        if not self.earlier and self.warehouse.releases(STAGED_CLAIMS):
            label_columns = [*CATEGORY_TYPES, "prematurity_flag"]
            is_labeled = " OR ".join(
                [
                    *(f"{name} IS NOT NULL" for name in CATEGORY_TYPES),
                    "prematurity_flag <> 0",
                ]
            )
            stored = self.warehouse.read(STAGED_CLAIMS).filter(is_labeled)
            labels = stored.select(
                *ACCEPTED_KEY, struct(*label_columns).alias("stored")
            )
            if not labels.isEmpty():
                label_exprs = {
                    name: coalesce(f"stored.{name}", name) for name in label_columns
                }
                claims = (
                    sort_merge_join(claims, labels, ACCEPTED_KEY, "left")
                    .withColumns(label_exprs)
                    .drop("stored")
                )
        self._store(MAIN_CLAIMS, claims)

    def _store(self, layout: Layout, active_df: DataFrame) -> None:
        columns = dict.fromkeys(
            [
                *layout.schema.names,
                "adjusted_price_amt",
                "price_rule",
                *active_df.columns,
            ]
        )
        self.warehouse.replace_releases(
            stage_table(layout), active_df.select(*columns), self.new, regroup=False
        )

    def _amend(self, layout: Layout, affected: _AffectedRecords) -> DataFrame:
        """Write and return the amendments that new adjustments make to previously active claims or fills."""
        if not self.earlier:
            return self.warehouse.read(amendment_table(layout))
        settle = partial(settlement.settle, medical=layout is MAIN_CLAIMS)
        adjustments = affected.adjustments
        before = settlement.drop_voided(
            settle(affected.adjusted, adjustments.filter(~self.is_unseen))
        )
        before = before.withColumnsRenamed(
            {"adjusted_price_amt": "old_price", "price_rule": "old_rule"}
        )
        is_unchanged = "void_release IS NULL AND old_price <=> adjusted_price_amt AND old_rule = price_rule"
        amendments = (
            settle(before, adjustments)
            .filter(f"NOT ({is_unchanged})")
            .selectExpr(
                f"{layout.number} AS pk",
                "release_num",
                f"if(void_release IS NULL, '{REPRICED}', '{VOIDED}') AS change_type",
                "old_price",
                "if(void_release IS NULL, adjusted_price_amt, NULL) AS new_price",
                "price_rule",
                "void_release",
            )
        )
        return self._append(amendment_table(layout), amendments)

    def _append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table partitioned by staging run."""
        with_release = df.withColumn(
            table.release_column, lit(max(self.new, default=None)).cast("bigint")
        )
        return self.warehouse.append(table, with_release, in_release_order=True)

    def _link_adjustments(self, owners: DataFrame, affected: _AffectedRecords) -> None:
        """Link each adjustment to its claim's ``pk``, in the run that stages whichever of the two arrives later."""
        keys = union_all([owners, affected.adjusted]).select(*_PARENT_CLAIM_COLUMNS)
        candidates = affected.adjustments
        claims = keys.withColumnRenamed("release_num", "claim_release")
        adjustments = deduplicate_raw_records(candidates, ADJUSTMENTS)
        linked = SkewAwareJoin(ACCEPTED_KEY, candidates).join(
            adjustments, claims, struct(*adjustments.columns)
        )
        self._append(
            LINKED_ADJUSTMENTS,
            linked.filter(self.is_unseen | col("claim_release").isin(self.new)),
        )

    def _stage_details(
        self,
        layout: Layout,
        stats: KeySkewStats,
        owners: DataFrame,
        claim_count: int,
        tasks: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Stage the new claims' details. Return the row count per release and the ``pk`` of each voided detail.

        The same write sends unstaged rows to the null release partition, which is then dropped.
        On a full load, a single shuffle by claim key serves both deduplication and the join to claims. If a key is
        heavily skewed, deduplication uses a separate shuffle with map-side aggregation.
        """
        warehouse = self.warehouse
        table = stage_table(layout)
        candidates = self._candidates(layout, owners, claim_count)
        if not self.earlier and spreads_evenly(candidates, ACCEPTED_KEY, tasks, stats):
            candidates = candidates.repartition(tasks, *ACCEPTED_KEY)
        linked = link_to_claims(deduplicate_raw_records(candidates, layout), owners)
        details = settlement.with_accepted_status(
            linked.filter("pk IS NULL OR release_num <= claim_release")
        ).selectExpr(
            "pk",
            *layout.schema.names,
            "if(void_release IS NULL, claim_release, NULL) AS claim_release",
        )
        if layout is DIAGNOSIS:
            self._regroup_earlier_diagnoses()
            details = add_diagnosis_groups(details, self.tables.code_maps)
        releases = [*self.new, None]
        observation = Observation()
        metrics = (
            count_if(col("claim_release").eqNullSafe(release)).alias(str(release))
            for release in releases
        )
        warehouse.replace_releases(
            table, details.observe(observation, *metrics), releases, regroup=False
        )
        counts = [
            {"release_num": release, "nrows": observation.get[str(release)]}
            for release in self.new
        ]
        unstaged = warehouse.read(table, [None])
        warehouse.drop_releases(table, [None])
        self._append(
            waiting_table(layout),
            unstaged.filter("pk IS NULL").select(*layout.schema.names),
        )

        staged_counts = create_literal_df(
            warehouse.spark, counts, "release_num bigint, nrows bigint"
        )
        return _with_table_name(layout, staged_counts), _with_table_name(
            layout, unstaged.select("pk").dropna()
        )

    def _earlier_details_of(self, claims: DataFrame) -> DataFrame:
        """Return the ``pk`` and ``table_name`` of previously staged details that may belong to ``claims``."""
        stored = {
            layout: self.warehouse.read(stage_table(layout), self.earlier)
            for layout in DETAIL_LAYOUTS
        }
        details = union_all(
            _with_table_name(layout, df.select("pk")) for layout, df in stored.items()
        )
        return apply_bloom_filter(details, claims, ["pk"])

    def _candidates(
        self, layout: Layout, owners: DataFrame, claim_count: int
    ) -> DataFrame:
        """Return the new details and those that arrived before their claim.

        Each claim arrives only once, so no detail is staged twice.
        """
        dfs = [self.tables.raw(layout).filter(self.is_unseen)]
        if self.earlier:
            unmatched = self.warehouse.read(waiting_table(layout)).drop("staged_in")
            dfs.append(apply_bloom_filter(unmatched, owners, ACCEPTED_KEY, claim_count))
        return settlement.filter_accepted(union_all(dfs))

    def _regroup_earlier_diagnoses(self) -> None:
        """Backfill diagnosis groups by rewriting releases with ungrouped diagnoses that the code maps now cover."""
        if self.earlier:
            add_groups = partial(add_diagnosis_groups, code_maps=self.tables.code_maps)
            ungrouped = self.warehouse.read(STAGED_DIAGNOSES).filter(
                "ccs_category IS NULL"
            )
            releases = distinct_values(
                add_groups(ungrouped).dropna(subset="ccs_category"), "claim_release"
            )
            diagnoses = add_groups(self.warehouse.read(STAGED_DIAGNOSES, releases))
            self.warehouse.replace_releases(STAGED_DIAGNOSES, diagnoses, releases)

    def _count(self, audit_rows: DataFrame) -> DataFrame:
        """Count inserts and deletes per release and table.

        A row is inserted in its claim's release, and deleted in the first new release where both claim and void exist.
        """
        voided_from = greatest("claim_release", "void_release")
        deleted_in = array_min(
            F.filter(
                lit(self.new).cast("array<bigint>"),
                lambda release: release >= voided_from,
            )
        )
        release_by_change_type = {
            "Insert": when(col("claim_release").isin(self.new), col("claim_release")),
            "Delete": when(col("void_release").isNotNull(), deleted_in),
        }
        changes = (
            audit_rows.groupBy("table_name", "claim_release", "void_release")
            .agg(F.sum("nrows").alias("nrows"))
            .withColumns(release_by_change_type)
            .unpivot(
                ["table_name", "nrows"],
                list(release_by_change_type),
                "change_type",
                "release_num",
            )
            .dropna()
        )
        audit_keys = [
            {
                "release_num": release,
                "table_name": stage_table(layout).name,
                "change_type": change_type,
            }
            for release in self.new
            for layout in AUDITED_LAYOUTS
            for change_type in release_by_change_type
        ]
        return (
            union_all(
                [
                    create_literal_df(self.warehouse.spark, audit_keys, AUDIT_SCHEMA),
                    changes,
                ]
            )
            .groupBy("release_num", "table_name", "change_type")
            .agg(total("nrows").alias("nrows"))
        )


def _with_table_name(layout: Layout, df: DataFrame) -> DataFrame:
    return df.withColumn("table_name", lit(stage_table(layout).name))


def _select_insert_and_void_releases(df: DataFrame) -> DataFrame:
    """Select the table name, claim release, void release (if any) and ``nrows``, which defaults to 1."""
    return df.selectExpr(
        "table_name",
        "release_num AS claim_release",
        "void_release",
        "coalesce(nrows, 1L) AS nrows",
    )
