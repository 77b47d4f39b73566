"""Command-line interface with a subcommand for each job, plus subcommands to run queries and streams."""

import argparse
import datetime
import json
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs import (
    categorize,
    facts,
    load,
    monthly,
    profile,
    prune,
    reload,
    research,
    review,
    stage,
    unpack,
)
from claimloom.jobs.notes import LOADED_RELEASES, MONTHLY_PROGRESS, STAGED_RELEASES
from claimloom.plans.index import all_queries
from claimloom.reports.feeds import release_manifest
from claimloom.runtime import build_session
from claimloom.schema.layouts import EXPECTED_FEEDS, LAYOUTS
from claimloom.schema.releases import Release
from claimloom.sources.archives import DEFAULT_MEMBERS
from claimloom.sources.feeds import find_feed_files, read_lines, release_folders
from claimloom.sources.map_files import MapFile, read_map_files
from claimloom.sources.staged import StageTables
from claimloom.sources.tables import SourceTables, WarehouseTables, open_tables
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.landing import STREAM_RESULTS, start_stream
from claimloom.views import ClaimViews, PublishedViews, StagedViews, open_views

PASSWORD_VARIABLE = "CLAIMLOOM_ARCHIVE_PASSWORD"
SECRET_VARIABLE = "CLAIMLOOM_EXTRACT_SECRET"
_FEEDS = {layout.feed: layout for layout in LAYOUTS}


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# Argument definitions shared by the subcommands.
_ARGUMENTS = {
    "inbox": {"help": "folder with a subfolder per release that holds its archive"},
    "delivery": {
        "help": "folder with a subfolder per release that holds its feed files"
    },
    "sources": {"help": "folder of source tables as <name>.parquet, or a warehouse"},
    "warehouse": {"help": "folder of the warehouse"},
    "folder": {"help": "folder that holds the corrected feed files of the release"},
    "map_files": {"help": "folder of the revised map files"},
    "extract": {"help": "folder of the extract"},
    "landing": {
        "help": "folder with a subfolder per table in which Parquet files arrive"
    },
    "release": {"type": int, "help": "release number"},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAM_RESULTS)},
    "statement": {
        "help": "a query that names tables as {table} and parameters as :name"
    },
    "--suffix": {"default": ".zip", "help": "how the name of a release's archive ends"},
    "--members": {
        "type": _json_file,
        "help": "JSON file that maps member names to feeds; by default <feed>.out",
    },
    "--min-feeds": {
        "type": int,
        "default": len(EXPECTED_FEEDS),
        "help": "fail if a release has fewer feeds",
    },
    "--releases": {
        "type": int,
        "nargs": "+",
        "help": "the releases to take; by default all",
    },
    "--as-of": {
        "type": int,
        "metavar": "RELEASE",
        "help": "the release to report for; by default the newest",
    },
    "--date": {
        "type": datetime.date.fromisoformat,
        "help": "that release's date, in place of the calendar's",
    },
    "--review": {"help": "new folder to which faulty lines are written"},
    "--map-files": {
        "help": "folder of <map>.csv files to use in place of the code_maps table"
    },
    "--map-names": {
        "type": _json_file,
        "help": 'JSON file with each map\'s "file" and the headers of its "columns"',
    },
    "--feed-names": {
        "type": _json_file,
        "help": "JSON file that maps file names to feeds",
    },
    "--min-group": {
        "type": int,
        "default": research.MIN_GROUP_SIZE,
        "help": "mask the traits of fewer patients",
    },
    "--vacuum": {
        "action": "store_true",
        "help": "at the end, remove the folders that this run wrote and replaced",
    },
    "--feed": {
        "choices": list(_FEEDS),
        "help": "roll back only this feed, and keep the audit entries",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "also stage afresh the releases that are already staged",
    },
    "--restart": {
        "action": "store_true",
        "help": "repeat the steps that an earlier run finished",
    },
    "--floor-at-zero": {
        "action": "store_true",
        "help": "count 0 services, not -1, without any revenue line",
    },
    "--high-wins": {
        "action": "store_true",
        "help": "let a High count outweigh a Medium count of the other kind",
    },
    "--history": {
        "action": "store_true",
        "help": "also store the tiers at every release date",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop once caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files of a table to take in one micro-batch",
    },
    "--partitions": {
        "type": int,
        "help": "the stream's shuffle partitions, which are fixed by its first start",
    },
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "JSON object with the value of each parameter",
    },
    "--output": {
        "help": "new folder to write all rows to as Parquet, in place of showing some"
    },
    "--rows": {"type": int, "default": 100, "help": "how many rows to show"},
}


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _resolve_release(tables: SourceTables, args: Namespace) -> Release:
    release = (
        tables.current_release() if args.as_of is None else tables.release(args.as_of)
    )
    return Release(release.number, args.date or release.date)


def _read_map_entries(spark: SparkSession, args: Namespace) -> DataFrame | None:
    map_specs = {
        name: MapFile(**entry) for name, entry in (args.map_names or {}).items()
    }
    return (
        read_map_files(spark, args.map_files, names=map_specs)
        if args.map_files
        else None
    )


def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Unpack each release's archive into feed files. The password is read from CLAIMLOOM_ARCHIVE_PASSWORD."""
    members = args.members or DEFAULT_MEMBERS
    folders = release_folders(spark, args.inbox, args.releases)
    password = os.environ.get(PASSWORD_VARIABLE, "")
    releases = unpack.unpack_releases(
        spark, folders, args.delivery, args.suffix, password, members
    )
    for release in releases:
        print(
            f"Release {release.release_num}: {release.outcome}, {len(release.files)} feeds."
        )
    if incomplete := [
        release.release_num
        for release in releases
        if len(release.files) < args.min_feeds
    ]:
        raise SystemExit(
            f"Releases {incomplete} have fewer than {args.min_feeds} feeds."
        )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check each delivered release for completeness and optionally quarantine its invalid lines."""
    folders = release_folders(spark, args.delivery, args.releases)
    lines = read_lines(spark, find_feed_files(spark, folders, args.feed_names))
    _write_or_show(
        release_manifest(lines, open_tables(spark, args.sources).calendar).orderBy(
            "release_num"
        ),
        args,
    )
    if args.review:
        print(
            f"{review.quarantine_invalid_lines(lines, args.review).count()} faulty lines are in {args.review}."
        )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import the roster, calendar, code maps and any missing raw history into a warehouse."""
    sources = open_tables(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    monthly.import_sources(sources, warehouse, code_maps=_read_map_entries(spark, args))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load feed files into the raw tables."""
    folders = release_folders(spark, args.delivery, args.releases)
    audit = load.load_releases(
        Warehouse(spark, args.warehouse), folders, feed_names=args.feed_names
    )
    _write_or_show(audit.orderBy("release_num", "table_name"), args)


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back a bad release from the raw tables."""
    load.rollback_release(
        Warehouse(spark, args.warehouse), args.release, _FEEDS.get(args.feed)
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload a bad release from corrected files, restage, and report the claims and fills that changed."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        reload.reload_releases(warehouse, {args.release: args.folder}, args.feed_names),
        args,
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Promote loaded releases to the staging tables."""
    warehouse = Warehouse(spark, args.warehouse)
    releases = args.releases or stage.get_stageable_releases(warehouse)
    counts = stage.stage_releases(
        WarehouseTables(warehouse), warehouse, releases, rebuild=args.rebuild
    )
    _write_or_show(counts.orderBy("release_num", "table_name", "change_type"), args)


def _categorize(spark: SparkSession, args: Namespace) -> None:
    """Assign service categories and utilization counts to newly staged claims."""
    categorize.categorize_new_releases(
        Warehouse(spark, args.warehouse), args.floor_at_zero
    )


def _revise(spark: SparkSession, args: Namespace) -> None:
    """Recategorize the staged claims using revised map files, and report the claims that changed."""
    warehouse = Warehouse(spark, args.warehouse)
    entries = _read_map_entries(spark, args)
    _write_or_show(
        categorize.apply_map_revision(StagedViews(warehouse), warehouse, entries), args
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Store a release's cohorts and risk tiers, then archive and rebuild the patient snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    views = StagedViews(warehouse, _resolve_release(WarehouseTables(warehouse), args))
    with warehouse.publishing():
        profile.profile_patients(views, warehouse, high_wins=args.high_wins)
        profile.rebuild_snapshot(views, warehouse)
        if args.history:
            profile.rebuild_risk_history(views, warehouse, args.high_wins)


def _facts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table from the staging tables and the patient snapshot."""
    warehouse = Warehouse(spark, args.warehouse)
    facts.rebuild_facts(PublishedViews(warehouse), warehouse)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill newborn flags as if the pipeline had run after every release."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        facts.backfill_newborn_flags(StagedViews(warehouse), warehouse), args
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the research extract. The pseudonymization secret is read from CLAIMLOOM_EXTRACT_SECRET."""
    if not (secret := os.environ.get(SECRET_VARIABLE)):
        raise SystemExit(f"Set {SECRET_VARIABLE}.")
    research.export_extract(
        open_views(spark, args.sources), secret, args.extract, args.min_group
    )


def _fold(spark: SparkSession, args: Namespace) -> None:
    """Compact the staging tables by merging in the separately stored voids and corrections."""
    StageTables(Warehouse(spark, args.warehouse)).fold_amendments()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full monthly pipeline, from import to facts, resuming where a previous attempt stopped."""
    sources = open_tables(spark, args.sources)
    options = {
        "restart": args.restart,
        "code_maps": _read_map_entries(spark, args),
        "feed_names": args.feed_names,
    }
    warehouse = monthly.run_releases(
        sources, args.delivery, args.releases, args.warehouse, **options
    )
    if args.vacuum:
        print(f"Removed {len(warehouse.vacuum())} folders.")


def _prune(spark: SparkSession, args: Namespace) -> None:
    """Write copies of the raw detail tables, filtered to the live claims of roster patients."""
    warehouse = Warehouse(spark, args.warehouse)
    views = StagedViews(warehouse)
    _write_or_show(
        prune.prune_detail_tables(
            views.tables, warehouse, prune.get_live_roster_claims(views)
        ),
        args,
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print a warehouse's tables, job progress and unused directories as JSON."""
    warehouse = Warehouse(spark, args.warehouse)
    metadata = {
        name: warehouse.note(name)
        for name in (LOADED_RELEASES, STAGED_RELEASES, MONTHLY_PROGRESS)
    }
    print(
        json.dumps(
            {
                "tables": warehouse.table_names,
                **metadata,
                "unused": warehouse.unused_folders(),
            },
            indent=2,
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(all_queries()[args.query](spark, args.sources), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        warehouse.sql(
            args.statement, StageTables(warehouse).read_table, **args.parameters
        ),
        args,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming query, and output its result table when it terminates."""
    tables = open_tables(spark, args.sources)
    warehouse = Warehouse(spark, args.warehouse)
    views = ClaimViews(tables, _resolve_release(tables, args))
    query = start_stream(
        args.stream,
        args.landing,
        views,
        warehouse,
        args.every,
        args.files_per_batch,
        args.partitions,
    )
    query.awaitTermination()
    _write_or_show(STREAM_RESULTS[args.stream](warehouse), args)


# Maps each handler to its arguments. The handler's name and docstring supply the subcommand's name and help text.
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    _unpack: "inbox delivery --suffix --members --min-feeds --releases",
    _validate: "sources delivery --releases --feed-names --review --output --rows",
    _run: "sources delivery warehouse --releases --feed-names --map-files --map-names --restart --vacuum",
    _import: "sources warehouse --map-files --map-names",
    _load: "delivery warehouse --releases --feed-names --output --rows",
    _stage: "warehouse --releases --rebuild --output --rows",
    _categorize: "warehouse --floor-at-zero",
    _profile: "warehouse --as-of --date --high-wins --history",
    _facts: "warehouse",
    _rollback: "warehouse release --feed",
    _reload: "warehouse release folder --feed-names --output --rows",
    _revise: "warehouse map_files --map-names --output --rows",
    _backfill: "warehouse --output --rows",
    _export: "sources extract --min-group",
    _fold: "warehouse",
    _prune: "warehouse --output --rows",
    _status: "warehouse",
    _query: "query sources --output --rows",
    _sql: "warehouse statement --parameters --output --rows",
    _stream: "stream landing sources warehouse --as-of --date --every --files-per-batch --partitions --output --rows",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Health-insurance claims processing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    args.action(spark or build_session(), args)
