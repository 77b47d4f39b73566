"""Parse delivered lines into typed records, deduplicate them against the raw table and assign surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from claimloom.functions.frames import sort_merge_join
from claimloom.functions.values import extract_field, parse_value
from claimloom.operators.ordering import with_row_numbers
from claimloom.operators.records import get_first_row_per_key, get_new_records
from claimloom.runtime import materialize
from claimloom.schema.layouts import Layout

DELIVERY_ORDER = ["release_num", "line_id"]


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each fixed-width line of the layout's feed into a typed record with its ``line_id`` and ``release_num``.

    No line is rejected: short lines yield blank fields, and malformed dates or numbers yield null.
    """
    line = col("line_text")
    raw_fields = [
        extract_field(line, start, field.width).alias(field.name)
        for field, start in layout.positions
    ]
    parsed = {
        field.name: parse_value(col(field.name), field.data_type)
        for field in layout.fields
        if field.is_typed
    }
    return (
        lines.filter(col("feed") == layout.feed)
        .select("line_id", "release_num", *raw_fields)
        .withColumns(parsed)
    )


def deduplicate_parsed_records(
    records: DataFrame, layout: Layout, existing: DataFrame | None = None
) -> DataFrame:
    """Keep the first delivered record per record key, dropping keys already present in ``existing``."""
    if existing is None:
        return get_first_row_per_key(records, layout.record_key, DELIVERY_ORDER)
    return get_new_records(records, existing, layout.record_key, DELIVERY_ORDER)


def number_records(records: DataFrame, layout: Layout, max_key: int) -> DataFrame:
    """Assign consecutive surrogate keys after ``max_key`` to new headers or fills, ordered by release and record key.

    The ordering depends only on the records, so the keys are deterministic regardless of input partitioning.
    """
    numbered = with_row_numbers(records, ["release_num", *layout.record_key])
    return numbered.select(
        (col("position") + max_key).alias(layout.number), *records.columns
    )


def reassign_surrogate_keys(
    records: DataFrame, replaced: DataFrame, layout: Layout, max_key: int
) -> DataFrame:
    """Assign surrogate keys to replacement headers or fills, reusing the old key where release and record key match."""
    join_key = struct("release_num", *layout.record_key).alias("_key")
    existing_keys = replaced.groupBy(join_key).agg(
        F.min(layout.number).alias(layout.number)
    )
    joined = materialize(
        sort_merge_join(
            records.select("*", join_key), existing_keys, ["_key"], "left"
        ).drop("_key")
    )
    unmatched = joined.filter(isnull(layout.number)).drop(layout.number)
    return joined.dropna(subset=layout.number).unionByName(
        number_records(unmatched, layout, max_key)
    )


def get_max_surrogate_key(existing: DataFrame, layout: Layout) -> int:
    """Return the maximum surrogate key among existing headers or fills, or 0 if there are none."""
    return existing.agg(F.max(layout.number)).first()[0] or 0
