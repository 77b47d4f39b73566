"""Incrementally updated tables that read and write only the partitions affected by a micro-batch.

Claim tables are partitioned by adjudication month, which a claim shares with its late-arriving voids and details.
Patient tables are hash-partitioned by patient ID.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.dates import calendar_month, in_calendar_months
from claimloom.functions.frames import union_all
from claimloom.operators.records import deduplicate_raw_records, get_first_row_per_key
from claimloom.operators.skew import SkewAwareJoin
from claimloom.runtime import collect_metadata
from claimloom.schema.catalog import Table
from claimloom.schema.layouts import Layout
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.runner import start_job

MAX_APPENDS = 16
NUM_PATIENT_PARTITIONS = 16
_MONTH = "adjudicated_month"
_PATIENT_PART = "patient_part"


def _partition_column_name(key: Sequence[str]) -> str:
    return _MONTH if "adjudicated_dt" in key else _PATIENT_PART


def _partition_expr(key: Sequence[str]) -> Column:
    patient_bucket = pmod(xxhash64("recipient_id"), lit(NUM_PATIENT_PARTITIONS))
    return (
        calendar_month("adjudicated_dt")
        if _partition_column_name(key) == _MONTH
        else patient_bucket
    )


class AffectedKeys:
    """The claim or patient keys in a micro-batch, and their partitions. The batch must be materialized as a table."""

    def __init__(self, df: DataFrame, key: Sequence[str]):
        counts = dict(
            collect_metadata(df.groupBy(_partition_expr(key)).count(), "parts")
        )
        self.key = key
        self.parts = list(counts)
        self._count = sum(counts.values())
        self._keys = df.select(*key)

    def among(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the affected keys, avoiding a shuffle unless there are too many to broadcast.

        For claim keys, the scan skips data from unaffected months.
        """
        if _partition_column_name(self.key) == _MONTH:
            df = df.filter(in_calendar_months("adjudicated_dt", self.parts))
        skew_join = SkewAwareJoin(self.key, df, self._count)
        return skew_join.join(
            df, self._keys.distinct(), spark_partition_id(), "left_semi"
        )


@dataclass(frozen=True)
class CompactingTable:
    """An append-based table that compacts each partition once it reaches ``max_appends`` appends."""

    name: str
    key: Sequence[str]
    max_appends: int = MAX_APPENDS

    @property
    def table(self) -> Table:
        """The underlying warehouse table."""
        return Table(self.name, _partition_column_name(self.key))

    def append(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. Compaction applies ``compact``, or ``distinct()`` by default."""
        table = self.table
        with warehouse.publishing():
            written_df = warehouse.append(
                table, df.withColumn(table.release_column, _partition_expr(self.key))
            )
            if fragmented := warehouse.scattered_releases(table, self.max_appends - 1):
                stored_df = warehouse.read(table, fragmented)
                warehouse.replace_releases(
                    table,
                    compact(stored_df) if compact else stored_df.distinct(),
                    fragmented,
                )
        return written_df.drop(table.release_column)

    def read(self, warehouse: Warehouse, keys: AffectedKeys | None = None) -> DataFrame:
        """Read the table, optionally filtered to the ``keys`` affected by a micro-batch."""
        table = self.table
        partitions = (
            keys.parts
            if keys and _partition_column_name(keys.key) == table.release_column
            else None
        )
        df = warehouse.read(table, partitions).drop(table.release_column)
        return keys.among(df) if keys else df


class KeyedTable:
    """A merge-on-read table: upserts append new row versions, and reads return the latest version per key."""

    def __init__(self, name: str, key: Sequence[str], max_changes: int = MAX_APPENDS):
        self.name = name
        self.key = key
        self._versions = CompactingTable(name, key, max_changes)

    def upsert(
        self, warehouse: Warehouse, df: DataFrame, keep: Column | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and return the written rows. Rows that fail ``keep`` delete their key."""
        version_key = f"{self.name}.changes"
        version = warehouse.note(version_key, 0) + 1
        metadata_cols = {
            "_change": lit(version),
            "_kept": lit(True) if keep is None else keep,
        }
        with warehouse.publishing():
            warehouse.set_note(version_key, version)
            return self._versions.append(
                warehouse, df.withColumns(metadata_cols), self._newest
            ).drop(*metadata_cols)

    def exists(self, warehouse: Warehouse) -> bool:
        """Return whether the table exists in the warehouse."""
        return warehouse.has(self._versions.table)

    def read(self, warehouse: Warehouse, keys: AffectedKeys | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the ``keys`` affected by a micro-batch."""
        return self._newest(self._versions.read(warehouse, keys)).drop(
            "_change", "_kept"
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_first_row_per_key(versions, self.key, ["_change DESC"]).filter(
            "_kept"
        )


def recompute_affected_claims(
    streams: Mapping[Layout, DataFrame],
    transform: Callable[..., DataFrame],
    target: KeyedTable,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    keep: Column | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``target`` as ``transform`` applied to all input rows with an adjudication date.

    Rows may arrive in any order. They are stored in a history table, from which each micro-batch recomputes its
    affected claims. This suits rules that need all of a claim's rows, which would be a single unbounded value
    in the state store. An output row that fails ``keep`` deletes its claim from the target.
    """
    history = CompactingTable(f"{target.name}_inputs", target.key)

    def union_feeds(dfs_by_layout: Mapping[Layout, DataFrame]) -> DataFrame:
        return union_all(
            df.withColumn("feed", lit(layout.feed))
            for layout, df in dfs_by_layout.items()
        )

    def split_by_feed(df: DataFrame) -> dict[Layout, DataFrame]:
        return {
            layout: df.filter(col("feed") == layout.feed).to(streams[layout].schema)
            for layout in streams
        }

    def process_batch(batch_df: DataFrame) -> None:
        deduped_dfs = {
            layout: deduplicate_raw_records(df, layout)
            for layout, df in split_by_feed(batch_df).items()
        }
        affected_keys = AffectedKeys(
            history.append(warehouse, union_feeds(deduped_dfs)), target.key
        )
        target.upsert(
            warehouse,
            transform(*split_by_feed(history.read(warehouse, affected_keys)).values()),
            keep,
        )

    return start_job(
        target.name,
        union_feeds(streams).dropna(subset="adjudicated_dt"),
        warehouse,
        process_batch,
        trigger_interval,
    )
