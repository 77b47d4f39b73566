"""A directory of plain Parquet tables with atomic, manifest-based commits.

Parquet does not support updates or deletes, and an interrupted in-place overwrite loses the table. Instead,
Spark writes every change to a new directory, and a small versioned JSON manifest lists the directories that
make up each table. Readers see all of a job's changes or none of them, which makes jobs restartable.
:meth:`Warehouse.unused_folders` lists unreferenced directories. :meth:`Warehouse.vacuum` deletes only those
written by the running job; nothing else is ever deleted.

A warehouse supports a single writer at a time.
"""

import copy
import json
import logging
import threading
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from string import Formatter
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from claimloom.filesystem import HadoopFileSystem
from claimloom.functions.frames import (
    conform_to_schema,
    create_empty_df,
    repartition_for_write,
)
from claimloom.runtime import scratch_folder
from claimloom.schema.catalog import Table

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
# For a partitioned write, Spark sorts all rows in a task, which takes many times their on-disk size. With these
# settings a task keeps one writer open per release, and only sorts the remaining rows if it hits the writer limit.
# Each open writer buffers a page and a dictionary per column, so both sizes are kept small.
UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "parquet.page.size": str(128 * 1024),
    "parquet.dictionary.page.size": str(128 * 1024),
}


def _parse_partition_release(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else int(value)


class Warehouse:
    """The latest committed snapshot of the tables under ``root``, plus this instance's own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._in_block = False
        self._note_lock = threading.Lock()
        self._version = 0
        self._state = {"tables": {}, "notes": {}}
        manifests = [
            entry
            for entry in self._files.entries(f"{self.root}/_published")
            if entry.name.endswith(".json")
        ]
        if manifests:
            self._version = int(manifests[-1].name.removesuffix(".json"))
            self._state = json.loads(self._files.read_text(manifests[-1].uri))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in a scratch directory."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    @property
    def table_names(self) -> list[str]:
        """The sorted names of all existing tables."""
        return sorted(self._state["tables"])

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._state["tables"]

    def schema(self, table: Table) -> StructType:
        """Return the table's schema."""
        if not self.has(table):
            raise LookupError(f"{self.root} has no table {table.name}.")
        return StructType.fromJson(self._state["tables"][table.name]["schema"])

    def releases(self, table: Table, since: Collection[str] = ()) -> list[int]:
        """Return a partitioned table's non-empty releases, ignoring the previously seen locations in ``since``."""
        return sorted(
            {
                _parse_partition_release(location)
                for location in self.locations(table)
                if location not in since
            }
        )

    def scattered_releases(self, table: Table, max_folders: int) -> list[int]:
        """Return the release partitions that appends have fragmented across more than ``max_folders`` directories."""
        folder_counts = Counter(map(_parse_partition_release, self._folders(table)))
        return sorted(
            release for release, count in folder_counts.items() if count > max_folders
        )

    def locations(self, table: Table) -> list[str]:
        """Return the directories that contain the table's Parquet files."""
        return [f"{self.root}/{table.name}/{folder}" for folder in self._folders(table)]

    def read(self, table: Table, releases: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given release partitions."""
        folders = [
            f
            for f in self._folders(table)
            if releases is None or _parse_partition_release(f) in releases
        ]
        return self._scan(table, folders, self.schema(table))

    def sql(
        self,
        statement: str,
        read: Callable[[Table], DataFrame] | None = None,
        /,
        **parameters: Any,
    ) -> DataFrame:
        """Run a query with ``{table}`` placeholders and ``:name`` bind parameters, loading tables with ``read``."""
        table_names, read = {
            name for _, name, _, _ in Formatter().parse(statement) if name
        }, read or self.read
        return self.spark.sql(
            statement,
            args=parameters,
            **{name: read(Table(name)) for name in table_names},
        )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed alongside the tables, such as a job's progress marker."""
        return self._state["notes"].get(name, default)

    @contextmanager
    def publishing(self) -> Iterator[None]:
        """Open a transaction that commits all changes atomically on exit, or rolls them back on error.

        Transactions can be nested, and threads started inside one may modify different tables. Changes made
        outside a transaction are committed immediately.
        """
        if self._in_block:
            yield
            return
        previous_state, self._in_block = copy.deepcopy(self._state), True
        try:
            yield
            if self._state != previous_state:
                manifest_path = f"{self.root}/_published/{self._version + 1:012d}.json"
                self._files.create_text(manifest_path, json.dumps(self._state))
                self._version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_block = False

    def set_note(self, name: str, value: Any) -> None:
        """Store a small JSON-serializable metadata value."""
        with self.publishing():
            self._state["notes"][name] = value

    def add_to_note(self, name: str, releases: Iterable[int]) -> None:
        """Merge releases into a metadata entry that holds a sorted list of distinct releases."""
        with self._note_lock:
            self.set_note(name, sorted({*self.note(name, []), *releases}))

    def create(self, table: Table, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._define(table, schema, [])

    def append(
        self, table: Table, rows: DataFrame, in_release_order: bool = False
    ) -> DataFrame:
        """Conform rows to the table's schema, append them, and return the written rows.

        Set ``in_release_order`` to skip repartitioning when rows are already ordered by release or span few releases.
        """
        rows = conform_to_schema(
            rows, self.schema(table) if self.has(table) else rows.schema
        )
        new_folders = self._write(table, rows, regroup=not in_release_order)
        self._define(table, rows.schema, self._folders(table) + new_folders)
        return self._scan(table, new_folders, rows.schema)

    def insert(self, table: Table, rows: DataFrame) -> int:
        """Append rows and return the number written, taken from the new files' Parquet footers."""
        row_count = self.append(table, rows).count()
        log.info("Appended %d rows to %s.", row_count, table.name)
        return row_count

    def replace(self, table: Table, rows: DataFrame, regroup: bool = True) -> DataFrame:
        """Overwrite the table and return its new contents. ``rows`` may be derived from the same table.

        With ``regroup=False`` there is no shuffle, and each task writes one file per release it contains.
        """
        self._define(table, rows.schema, self._write(table, rows, regroup))
        return self.read(table)

    def replace_releases(
        self,
        table: Table,
        rows: DataFrame,
        releases: Collection[int],
        regroup: bool = True,
    ) -> DataFrame:
        """Overwrite the given release partitions and return their new contents.

        A release with no data in ``rows`` is emptied. Other partitions are neither read nor rewritten. New
        columns are added to the schema and are null in other partitions. See :meth:`replace` for ``regroup``.
        """
        old_schema = self.schema(table) if self.has(table) else StructType()
        schema = StructType(
            [
                *old_schema,
                *(field for field in rows.schema if field.name not in old_schema.names),
            ]
        )
        is_replaced = coalesce(
            col(table.release_column).isin(list(releases)), lit(None in releases)
        )
        rows = conform_to_schema(rows.filter(is_replaced), schema)
        new_folders = (
            self._write(table, rows, regroup and len(releases) > 1) if releases else []
        )
        self._define(
            table, schema, self._folders_without(table, releases) + new_folders
        )
        return self.read(table, releases)

    def drop_releases(self, table: Table, releases: Collection[int]) -> None:
        """Drop release partitions from a table as a metadata-only operation."""
        if self.has(table):
            self._define(
                table, self.schema(table), self._folders_without(table, releases)
            )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or incomplete writes, for a retention policy to delete between runs."""
        unused = []
        for name, metadata in self._state["tables"].items():
            referenced = set(metadata["folders"])
            for write_dir in self._files.entries(f"{self.root}/{name}"):
                if write_dir.name not in referenced:
                    partitions = [
                        entry
                        for entry in self._files.entries(write_dir.uri)
                        if entry.is_folder
                    ]
                    stale = [
                        entry.uri
                        for entry in partitions
                        if f"{write_dir.name}/{entry.name}" not in referenced
                    ]
                    unused += (
                        [write_dir.uri] if len(stale) == len(partitions) else stale
                    )
        return unused

    def vacuum(self) -> list[str]:
        """Delete the unreferenced directories written by this instance and return their paths.

        DataFrames backed by these directories can no longer be read.
        """
        if self._in_block:
            raise RuntimeError(
                "Changes must be published before the folders that they replace are removed."
            )
        return [
            folder
            for folder in self.unused_folders()
            if self._files.remove_if_own(folder)
        ]

    def _folders(self, table: Table) -> list[str]:
        return self._state["tables"].get(table.name, {}).get("folders", [])

    def _folders_without(self, table: Table, releases: Collection[int]) -> list[str]:
        return [
            folder
            for folder in self._folders(table)
            if _parse_partition_release(folder) not in releases
        ]

    def _define(self, table: Table, schema: StructType, folders: list[str]) -> None:
        with self.publishing():
            self._state["tables"][table.name] = {
                "schema": schema.toNullable().jsonValue(),
                "folders": folders,
            }

    def _write(self, table: Table, rows: DataFrame, regroup: bool = True) -> list[str]:
        write_dir = self._files.new_folder_name("_write=w")
        location = f"{self.root}/{table.name}/{write_dir}"
        if not table.release_column:
            rows.write.parquet(location, compression=COMPRESSION)
            return [write_dir]
        output_df = (
            repartition_for_write(rows, table.release_column) if regroup else rows
        )
        output_df.write.partitionBy(table.release_column).parquet(
            location, compression=COMPRESSION
        )
        return [
            f"{write_dir}/{entry.name}"
            for entry in self._files.entries(location)
            if entry.is_folder
        ]

    def _scan(self, table: Table, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        base = f"{self.root}/{table.name}"
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*(f"{base}/{f}" for f in folders))
        )
        return df.to(schema.toNullable())
