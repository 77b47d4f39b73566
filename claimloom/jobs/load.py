"""Load feed files into the raw tables and roll back releases."""

import datetime
import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, lit

from claimloom.functions.dates import (
    calendar_month,
    date_or_current_date,
    in_calendar_months,
)
from claimloom.functions.frames import create_literal_df, union_all
from claimloom.functions.money import total
from claimloom.jobs.notes import (
    CHANGED_RELEASES,
    HIGH_WATER_MARK,
    LOADED_RELEASES,
    MONTHLY_PROGRESS,
)
from claimloom.operators.intake import (
    DELIVERY_ORDER,
    get_max_surrogate_key,
    number_records,
    parse_lines,
    reassign_surrogate_keys,
)
from claimloom.operators.records import get_first_row_per_key, get_new_records
from claimloom.runtime import (
    collect_metadata,
    materialize,
    run_concurrently,
    scratch_scope,
)
from claimloom.schema.catalog import LOAD_AUDIT, raw_table
from claimloom.schema.layouts import CLAIM_LAYOUTS, LAYOUTS, Layout
from claimloom.sources.feeds import FeedFile, find_feed_files, read_lines
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Up to this many releases, writing one file per task per release is cheaper than shuffling by release.
FEW_RELEASES = 4


class Delivery(NamedTuple):
    """The parsed records of one feed, with line counts per release and the distinct adjudication months."""

    records: DataFrame
    lines_read: Counter[int]
    months: set[int | None]

    @classmethod
    def parse(cls, lines: DataFrame, layout: Layout) -> "Delivery":
        """Parse and materialize the lines once, so downstream steps read only the columns they need."""
        records = materialize(parse_lines(lines, layout))
        month = (
            calendar_month("adjudicated_dt")
            if "adjudicated_dt" in layout.names
            else lit(None)
        )
        lines_read, months = Counter(), set()
        for release, month, count in collect_metadata(
            records.groupBy("release_num", month).count(), "release months"
        ):
            lines_read[release] += count
            months.add(month)
        return cls(records, lines_read, months)


def load_releases(
    warehouse: Warehouse,
    folders: Mapping[int, str],
    load_date: datetime.date | None = None,
    feed_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the feed files in each release's folder and return the audit entries for this load.

    Each line is one record. Records are deduplicated by record key against stored rows and earlier lines, so
    stored rows never change and the load is idempotent. Missing files are reported and skipped.
    All tables and the audit are published atomically, so an interrupted load changes nothing and can be retried.
    ``feed_names`` maps nonstandard file names to their feeds.
    """
    feed_files = find_feed_files(warehouse.spark, folders, feed_names)
    return _load(
        warehouse,
        list(folders),
        feed_files,
        partial(append_new_records, warehouse),
        load_date,
    )


def load_release(
    warehouse: Warehouse,
    release: int,
    folder: str,
    load_date: datetime.date | None = None,
) -> DataFrame:
    """Load one release from its folder; see :func:`load_releases`."""
    return load_releases(warehouse, {release: folder}, load_date)


def replace_releases(
    warehouse: Warehouse,
    folders: Mapping[int, str],
    load_date: datetime.date | None = None,
    feed_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the releases' rows and audit entries from corrected files, and return the new entries.

    Each release is deleted from all eight claim tables and from any other table whose feed is redelivered. Records
    are deduplicated only within a release, since one that also appears in another release may now be the first
    occurrence. Headers and fills that were already in the release keep their surrogate keys.
    """
    feed_files, previous_rows = (
        find_feed_files(warehouse.spark, folders, feed_names),
        {},
    )
    # Deleting releases does not lower the high-water mark, so cache it to scan each table only once.
    get_high_water_mark = cache(partial(_get_high_water_mark, warehouse))

    def write_records(layout: Layout, delivery: Delivery) -> DataFrame:
        records = get_first_row_per_key(
            delivery.records, ["release_num", *layout.record_key], ["line_id"]
        )
        if layout.number:
            records = reassign_surrogate_keys(
                records, previous_rows[layout], layout, get_high_water_mark(layout)
            )
        return warehouse.append(
            raw_table(layout), records, len(delivery.lines_read) <= FEW_RELEASES
        )

    with warehouse.publishing():
        create_raw_tables(warehouse)
        previous_rows |= {
            layout: warehouse.read(raw_table(layout), folders)
            for layout in LAYOUTS
            if layout.number
        }
        for release in folders:
            feeds = {file.feed for file in feed_files if file.release_num == release}
            layouts = [
                layout
                for layout in LAYOUTS
                if layout in CLAIM_LAYOUTS or layout.feed in feeds
            ]
            _delete_release(warehouse, release, layouts, get_high_water_mark)
            _delete_audit_entries(warehouse, release, layouts)
        warehouse.add_to_note(CHANGED_RELEASES, folders)
        return _load(warehouse, list(folders), feed_files, write_records, load_date)


def _load(
    warehouse: Warehouse,
    releases: Sequence[int],
    found: Sequence[FeedFile],
    write_records: Callable[[Layout, Delivery], DataFrame],
    load_date: datetime.date | None,
) -> DataFrame:
    spark, audit_entries = warehouse.spark, []

    def load_feed(layout: Layout) -> list[DataFrame]:
        files = [file for file in found if file.feed == layout.feed]
        lines_read = Counter()
        insert_counters = []
        if files:
            with scratch_scope(spark):
                delivery = Delivery.parse(read_lines(spark, files), layout)
                lines_read, insert_counters = delivery.lines_read, [
                    _build_audit_counters(
                        write_records(layout, delivery), layout, "inserted"
                    )
                ]
        for release in releases:
            if not (file_present := any(file.release_num == release for file in files)):
                log.warning("Release %s has no %s file.", release, layout.feed)
            entry = {
                "release_num": release,
                "feed": layout.feed,
                "file_present": file_present,
            }
            audit_entries.append(entry | {"lines_read": lines_read[release]})
        return insert_counters

    with warehouse.publishing():
        create_raw_tables(warehouse)
        insert_counters = sum(
            run_concurrently(
                spark, *(partial(load_feed, layout) for layout in LAYOUTS)
            ),
            [],
        )
        warehouse.add_to_note(LOADED_RELEASES, releases)
        schema = "release_num bigint, feed string, file_present boolean, lines_read bigint, inserted int"
        return _append_audit(
            warehouse,
            [create_literal_df(spark, audit_entries, schema), *insert_counters],
            load_date,
        )


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create any of the twelve raw tables that do not exist yet."""
    with warehouse.publishing():
        for layout in LAYOUTS:
            warehouse.create(raw_table(layout), layout.schema)


def append_new_records(
    warehouse: Warehouse, layout: Layout, delivery: Delivery
) -> DataFrame:
    """Append new records to the feed's raw table, assigning surrogate keys if needed, and return the inserted rows.

    A resent record keeps its original adjudication date, so only stored keys in the delivered months are checked.
    """
    table = raw_table(layout)
    record_key = layout.record_key
    if previous_locations := warehouse.locations(table):
        existing = warehouse.read(table)
        if "adjudicated_dt" in record_key:
            existing = existing.filter(
                in_calendar_months("adjudicated_dt", delivery.months)
            )
        records = get_new_records(
            delivery.records,
            existing,
            record_key,
            DELIVERY_ORDER,
            delivery.lines_read.total(),
        )
    else:
        records = get_first_row_per_key(delivery.records, record_key, DELIVERY_ORDER)
    with warehouse.publishing(), scratch_scope(warehouse.spark):
        if layout.number:
            records = number_records(
                records, layout, _get_high_water_mark(warehouse, layout)
            )
        inserted = warehouse.append(
            table,
            records,
            len(delivery.lines_read) <= FEW_RELEASES or bool(layout.number),
        )
        if layout in CLAIM_LAYOUTS:
            warehouse.add_to_note(
                CHANGED_RELEASES, warehouse.releases(table, since=previous_locations)
            )
    return inserted


def import_raw_tables(
    tables: SourceTables,
    warehouse: Warehouse,
    layouts: Sequence[Layout] = CLAIM_LAYOUTS,
    load_date: datetime.date | None = None,
) -> None:
    """Bootstrap a warehouse from externally loaded raw tables, with one audit entry per table and release.

    Tables that already exist in the warehouse or are missing from the source are skipped.
    """

    def copy_table(layout: Layout) -> DataFrame:
        imported = warehouse.replace(
            raw_table(layout), tables.raw(layout), regroup=False
        )
        return _build_audit_counters(imported, layout, "lines_read", "inserted")

    missing_layouts = [
        layout
        for layout in layouts
        if not warehouse.has(raw_table(layout)) and tables.has(raw_table(layout))
    ]
    if missing_layouts:
        with warehouse.publishing():
            audit_counters = run_concurrently(
                warehouse.spark,
                *(partial(copy_table, layout) for layout in missing_layouts),
            )
            _append_audit(warehouse, audit_counters, load_date)


def rollback_release(
    warehouse: Warehouse, release: int, only: Layout | None = None
) -> None:
    """Delete a release from all raw tables and the load audit, or from the single raw table given by ``only``.

    Other releases are not rewritten, and the surrogate keys of deleted headers and fills are never reused.
    The stage tables keep their rows until the next staging run propagates the rollback.
    The next monthly run also reloads later releases, since records they resent were dropped as duplicates.
    """
    with warehouse.publishing():
        _delete_release(
            warehouse,
            release,
            [only] if only else LAYOUTS,
            partial(_get_high_water_mark, warehouse),
        )
        if only is None:
            _delete_audit_entries(warehouse, release, LAYOUTS)


def _delete_release(
    warehouse: Warehouse,
    release: int,
    layouts: Sequence[Layout],
    get_high_water_mark: Callable[[Layout], int],
) -> None:
    layouts = [
        layout for layout in layouts if release in warehouse.releases(raw_table(layout))
    ]
    for layout in layouts:
        if layout.number:
            warehouse.set_note(
                f"{HIGH_WATER_MARK}.{layout.feed}", get_high_water_mark(layout)
            )
        if layout in CLAIM_LAYOUTS:
            warehouse.add_to_note(CHANGED_RELEASES, [release])
        warehouse.drop_releases(raw_table(layout), [release])
    if layouts or release in warehouse.note(LOADED_RELEASES, []):
        warehouse.set_note(
            LOADED_RELEASES,
            [r for r in warehouse.note(LOADED_RELEASES, []) if r < release],
        )
        warehouse.set_note(MONTHLY_PROGRESS, None)


def _delete_audit_entries(
    warehouse: Warehouse, release: int, layouts: Sequence[Layout]
) -> None:
    if warehouse.has(LOAD_AUDIT):
        table_names = [raw_table(layout).name for layout in layouts]
        should_delete = (col("release_num") == release) & col("table_name").isin(
            table_names
        )
        warehouse.replace(LOAD_AUDIT, warehouse.read(LOAD_AUDIT).filter(~should_delete))


def _get_high_water_mark(warehouse: Warehouse, layout: Layout) -> int:
    max_stored_key = get_max_surrogate_key(warehouse.read(raw_table(layout)), layout)
    return max(max_stored_key, warehouse.note(f"{HIGH_WATER_MARK}.{layout.feed}", 0))


def _build_audit_counters(
    rows: DataFrame, layout: Layout, *counter_names: str
) -> DataFrame:
    """Map each feed row to an audit row with 1 in each named counter column, ready to be summed."""
    counter_exprs = (f"1 AS {name}" for name in counter_names)
    return rows.selectExpr(
        "release_num",
        f"'{layout.feed}' AS feed",
        "true AS file_present",
        *counter_exprs,
    )


def _append_audit(
    warehouse: Warehouse,
    audit_counters: Sequence[DataFrame],
    load_date: datetime.date | None,
) -> DataFrame:
    audit_entries = (
        union_all(audit_counters)
        .groupBy("release_num", concat(lit("raw_"), "feed").alias("table_name"))
        .agg(
            bool_or("file_present").alias("file_present"),
            total("lines_read").alias("lines_read"),
            total("inserted").alias("inserted"),
        )
        .withColumns(
            {
                "ignored": col("lines_read") - col("inserted"),
                "load_date": date_or_current_date(load_date),
            }
        )
    )
    return warehouse.append(LOAD_AUDIT, audit_entries)
