"""Run the monthly pipeline, from new feed files to the patient snapshot and the fact table."""

import datetime
import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from claimloom.jobs import categorize, facts, load, profile, stage
from claimloom.jobs.notes import LOADED_RELEASES, MONTHLY_PROGRESS
from claimloom.runtime import default_settings, run_concurrently
from claimloom.schema import catalog
from claimloom.schema.layouts import LAYOUTS
from claimloom.sources.feeds import release_folders
from claimloom.sources.tables import SourceTables
from claimloom.sources.warehouse import UNSORTED_WRITE_SETTINGS, Warehouse
from claimloom.views import PublishedViews, StagedViews

log = logging.getLogger(__name__)


def import_sources(
    sources: SourceTables,
    warehouse: Warehouse,
    load_date: datetime.date | None = None,
    code_maps: DataFrame | None = None,
) -> None:
    """Import the current roster, calendar and code maps, plus any raw tables missing from the warehouse.

    ``code_maps`` overrides the source table of the same name, for maps that are maintained externally.
    """
    code_map_entries = sources.code_maps.entries if code_maps is None else code_maps
    with warehouse.publishing():
        run_concurrently(
            warehouse.spark,
            partial(load.import_raw_tables, sources, warehouse, LAYOUTS, load_date),
            partial(warehouse.replace, catalog.ROSTER, sources.roster),
            partial(warehouse.replace, catalog.CALENDAR, sources.calendar),
            partial(warehouse.replace, catalog.CODE_MAPS, code_map_entries),
        )


def run_releases(
    sources: SourceTables,
    delivery: str,
    releases: Iterable[int] | None,
    output: str,
    load_date: datetime.date | None = None,
    restart: bool = False,
    code_maps: DataFrame | None = None,
    feed_names: Mapping[str, str] | None = None,
) -> Warehouse:
    """Update the warehouse at ``output`` with releases from the feed folder ``delivery``.

    ``sources`` supplies the roster, calendar and code maps, plus any raw history for a new warehouse.
    If ``releases`` is None, all delivered releases are processed. Releases already loaded are not reread. Each
    step is published atomically with its completion marker, so an interrupted run resumes at the first
    incomplete step. ``restart`` ignores the markers and rereads all the releases, for example after a roster
    change or a late-arriving file; rerunning a step never duplicates rows. ``feed_names`` maps nonstandard file
    names to their feeds.
    """
    warehouse = Warehouse(sources.spark, output)
    folders = release_folders(sources.spark, delivery, releases)
    loaded_releases = [] if restart else warehouse.note(LOADED_RELEASES, [])
    pending_folders = {
        release: folder
        for release, folder in folders.items()
        if release not in loaded_releases
    }
    steps: dict[str, Callable[[], object]] = {
        "sources": lambda: import_sources(sources, warehouse, load_date, code_maps),
        "load": lambda: load.load_releases(
            warehouse, pending_folders, load_date, feed_names
        ),
        "stage": lambda: stage.stage_loaded_releases(warehouse, load_date),
        "categorize": lambda: categorize.categorize_new_releases(warehouse),
        "profile": lambda: profile.profile_patients(StagedViews(warehouse), warehouse),
        "snapshot": lambda: profile.rebuild_snapshot(StagedViews(warehouse), warehouse),
        "facts": lambda: facts.rebuild_facts(PublishedViews(warehouse), warehouse),
    }
    progress = warehouse.note(MONTHLY_PROGRESS) or {}
    completed_steps = (
        progress["done"]
        if progress.get("releases") == list(folders) and not restart
        else []
    )
    for name, step in steps.items():
        if name in completed_steps:
            log.info("Step %s is already done.", name)
            continue
        log.info("Running step %s.", name)
        completed_steps = [*completed_steps, name]
        with warehouse.publishing(), default_settings(
            warehouse.spark, UNSORTED_WRITE_SETTINGS
        ):
            step()
            warehouse.set_note(
                MONTHLY_PROGRESS, {"releases": list(folders), "done": completed_steps}
            )
    return warehouse
