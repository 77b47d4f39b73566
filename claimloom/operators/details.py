"""Select the live rows of detail tables and join them to claims.

A claim is staged once, with the details available at that time. A detail row is therefore *live* if it is the
first occurrence of its record, belongs to a live claim and did not arrive in a later release than that claim.

Rows are deduplicated before they are joined to claims. This bounds a claim's row count by its distinct line
numbers and codes, regardless of how often they were resent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimloom.functions.frames import sort_merge_join, alias_columns, union_all
from claimloom.operators.records import deduplicate_raw_records
from claimloom.operators.settlement import filter_accepted
from claimloom.schema.layouts import ACCEPTED_KEY, Layout


@dataclass(frozen=True)
class DetailTable(ABC):
    """Base class for raw and staged detail tables. In all methods, ``columns`` lists the required non-key columns."""

    rows: DataFrame
    layout: Layout
    # The join key between a detail row and its claim.
    key: ClassVar[list[str]]

    @abstractmethod
    def records(self, *columns: str) -> DataFrame:
        """Return the deduplicated candidate records, before they are checked against their claims."""

    @abstractmethod
    def live(self, *columns: str) -> DataFrame:
        """Return all live rows with their claim's ``pk`` and ``claim_release``."""

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy with ``func`` applied, to filter or recode rows by record key before any shuffle."""
        return replace(self, rows=func(self.rows))

    def of(self, claims: DataFrame, *columns: str) -> DataFrame:
        """Return the live rows for the given live claims, joined with the claim columns."""
        return join_to_claims(self.records(*columns), claims, self.key)

    def add_to(self, claims: DataFrame, *columns: str) -> DataFrame:
        """Left join columns from a table with one record per claim; ``has_<feed>`` is true if that record is live."""
        records = self.records(*columns).selectExpr(
            *self.key, *columns, f"release_num AS {self.layout.feed}_release"
        )
        return sort_merge_join(claims, records, self.key, "left").selectExpr(
            "*", _has_live_row_expr(self)
        )


@dataclass(frozen=True)
class RawDetailTable(DetailTable):
    """A raw detail table with duplicate, orphaned and late-arriving rows, plus the live ``claims`` to check against."""

    claims: DataFrame
    key = list(ACCEPTED_KEY)

    def records(self, *columns: str) -> DataFrame:
        """Deduplicate the accepted rows that have a date, keeping the first occurrence."""
        return deduplicate_raw_records(filter_accepted(self.rows), self.layout, columns)

    def live(self, *columns: str) -> DataFrame:
        """Return the records that arrived in the same release as their live claim or earlier."""
        return self.of(self.claims.select(*self.key, "pk", "release_num"), *columns)


@dataclass(frozen=True)
class StagedDetailTable(DetailTable):
    """A staged detail table. All rows are live and carry their claim's surrogate key, a much shorter join key."""

    key = ["pk"]

    def records(self, *columns: str) -> DataFrame:
        """Return the stored rows, relying on Spark to prune unused columns."""
        return self.rows.drop("claim_release")

    def live(self, *columns: str) -> DataFrame:
        """Return the stored rows."""
        return self.rows


def join_to_claims(
    records: DataFrame, claims: DataFrame, join_key: Sequence[str] = ACCEPTED_KEY
) -> DataFrame:
    """Join records to ``claims``, dropping late-arriving records. The claim's release becomes ``claim_release``."""
    parent_claims = claims.withColumnRenamed("release_num", "claim_release")
    claim_columns = [name for name in parent_claims.columns if name not in join_key]
    return sort_merge_join(
        parent_claims, records.drop(*claim_columns), join_key
    ).filter("release_num <= claim_release")


def aggregate_per_claim(
    claims: DataFrame,
    records: DataFrame,
    join_key: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over each claim's live records. Claims with none are aggregated over a single all-null record.

    The join output is partitioned and sorted by the join key, so grouping by that key alone needs no extra shuffle.
    The claim columns are passed through the aggregation, which avoids a second join to the claims.
    """
    renames = {
        name: f"detail_{name}" for name in records.columns if name in claims.columns
    }
    join_condition = " AND ".join(
        [
            *(f"{name} = detail_{name}" for name in join_key),
            "detail_release_num <= release_num",
        ]
    )
    claim_columns = (
        expr(f"first({name}) AS {name}")
        for name in claims.columns
        if name not in join_key
    )
    joined = sort_merge_join(
        claims, records.withColumnsRenamed(renames), expr(join_condition), "left"
    )
    return joined.groupBy(*join_key).agg(*claim_columns, *alias_columns(aggs))


def add_detail_flags(claims: DataFrame, *tables: DetailTable) -> DataFrame:
    """Add ``<feed>_release`` (release of the claim's earliest row) and ``has_<feed>`` (whether it is live) per table.

    This requires no deduplication and only one shuffle for all the tables.
    """
    join_key = tables[0].key
    feeds = {
        f"{table.layout.feed}_release": filter_accepted(table.rows) for table in tables
    }
    releases = union_all(
        df.selectExpr(*join_key, f"release_num AS {name}") for name, df in feeds.items()
    )
    first_releases = releases.groupBy(*join_key).agg(
        *(F.min(name).alias(name) for name in feeds)
    )
    return sort_merge_join(claims, first_releases, join_key, "left").selectExpr(
        "*", *map(_has_live_row_expr, tables)
    )


def _has_live_row_expr(table: DetailTable) -> str:
    return f"coalesce({table.layout.feed}_release <= release_num, false) AS has_{table.layout.feed}"
