"""Readers for the source tables: raw claims, pending feed lines, the roster, the release calendar and code maps."""

import copy
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimloom.filesystem import HadoopFileSystem
from claimloom.functions.frames import create_empty_df, union_all
from claimloom.operators.intake import parse_lines
from claimloom.operators.lookups import CodeMaps
from claimloom.runtime import collect_metadata
from claimloom.schema import catalog
from claimloom.schema.catalog import Table
from claimloom.schema.code_maps import CODE_MAP_SCHEMA
from claimloom.schema.layouts import MAIN_CLAIMS, Layout
from claimloom.schema.releases import Release
from claimloom.sources.warehouse import Warehouse


class SourceTables:
    """Reads source tables stored in a directory as ``<name>.parquet``, using explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._last_release: int | None = None
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def up_to(self, release: int) -> Self:
        """Return a view of these tables as of ``release``, excluding raw records from later releases."""
        as_of_view = copy.copy(self)
        as_of_view._last_release = release
        return as_of_view

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return HadoopFileSystem(self.spark).exists(self._locations(table)[0])

    def raw(self, layout: Layout) -> DataFrame:
        """Return a feed's loaded records, including resent duplicates."""
        df = self._read(catalog.raw_table(layout), layout.schema)
        return (
            df
            if self._last_release is None
            else df.filter(col("release_num") <= self._last_release)
        )

    def delivered(self, layout: Layout) -> DataFrame:
        """Return the union of a feed's loaded records and parsed pending lines, including resent duplicates."""
        loaded_dfs = [self.raw(layout)] if self.has(catalog.raw_table(layout)) else []
        return union_all([parse_lines(self.feed_lines, layout), *loaded_dfs])

    @property
    def feed_lines(self) -> DataFrame:
        """Lines from delivered feed files that have not been loaded yet."""
        return self._read(catalog.FEED_LINES, catalog.FEED_LINE_SCHEMA)

    @property
    def roster(self) -> DataFrame:
        """The care program roster, with one row per patient."""
        return self._read(catalog.ROSTER, catalog.ROSTER_SCHEMA)

    @property
    def calendar(self) -> DataFrame:
        """The date of every release, including those not yet loaded."""
        return self._read(catalog.CALENDAR, catalog.CALENDAR_SCHEMA)

    @cached_property
    def releases(self) -> list[Release]:
        """The calendar as a list sorted by release. Safe to collect, since it grows by one row per month."""
        return sorted(
            Release(*row) for row in collect_metadata(self.calendar, "releases")
        )

    @cached_property
    def code_maps(self) -> CodeMaps:
        """The code lookup and rule tables."""
        size_bytes = sum(
            map(HadoopFileSystem(self.spark).size, self._locations(catalog.CODE_MAPS))
        )
        return CodeMaps(self._read(catalog.CODE_MAPS, CODE_MAP_SCHEMA), size_bytes)

    def release(self, release_num: int | None) -> Release:
        """Return the given release with its date from the calendar."""
        return Release(release_num, dict(self.releases).get(release_num))

    def current_release(self) -> Release:
        """Return the latest release that has claim headers."""
        return self.release(self.raw(MAIN_CLAIMS).agg(F.max("release_num")).first()[0])

    def _locations(self, table: Table) -> list[str]:
        return [f"{self.folder}/{table.name}.parquet"]

    def _read(self, table: Table, schema: StructType | str) -> DataFrame:
        """Return the table's DataFrame, memoized by name and locations to avoid repeated file listing."""
        cache_key = (table.name, *self._locations(table))
        if cache_key not in self._opened:
            self._opened[cache_key] = self._open(table, schema)
        return self._opened[cache_key]

    def _open(self, table: Table, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._locations(table))


class WarehouseTables(SourceTables):
    """Source tables backed by a warehouse. A table that was never written reads as empty."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def has(self, table: Table) -> bool:
        """Return whether the table has been written."""
        return self.warehouse.has(table)

    def current_release(self) -> Release:
        """Return the latest release that has claim headers, without scanning the table."""
        loaded_releases = self.warehouse.releases(catalog.raw_table(MAIN_CLAIMS))
        visible_releases = [
            r
            for r in loaded_releases
            if self._last_release is None or r <= self._last_release
        ]
        return self.release(max(visible_releases, default=None))

    def _locations(self, table: Table) -> list[str]:
        return self.warehouse.locations(table)

    def _open(self, table: Table, schema: StructType | str) -> DataFrame:
        return (
            self.warehouse.read(table)
            if self.has(table)
            else create_empty_df(self.spark, schema)
        )


def open_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Open the source tables in ``folder``, which is either a warehouse or a directory of ``<name>.parquet`` tables."""
    warehouse = Warehouse(spark, folder)
    return (
        WarehouseTables(warehouse)
        if warehouse.table_names
        else SourceTables(spark, folder)
    )
