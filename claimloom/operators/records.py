"""Record deduplication and upserts.

All operators deduplicate map-side, so each task shuffles one row per record regardless of the number of duplicates.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from claimloom.functions.frames import union_all
from claimloom.operators.skew import apply_bloom_filter
from claimloom.runtime import materialize
from claimloom.schema.layouts import Layout


def get_first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the given ORDER BY expressions. Null keys compare equal."""
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    )
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def deduplicate_raw_records(
    df: DataFrame, layout: Layout, values: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate a raw table, keeping each record's earliest release. Ties go to the smallest row, nulls last.

    Key columns that the caller has filtered to a constant may be omitted from ``df``. If the layout has no number
    column, duplicates are compared field by field. ``values`` then names the non-key fields the caller needs, so
    that any fields after the last of them are pruned from the scan.
    """
    key = [name for name in layout.record_key if name in df.columns]
    if layout.number:
        return get_first_row_per_key(df, key, ["release_num", layout.number])

    tiebreak_cols = [field.name for field in layout.value_fields]
    while tiebreak_cols and values is not None and tiebreak_cols[-1] not in values:
        tiebreak_cols.pop()
    if not tiebreak_cols:
        return df.groupBy(*key).agg(F.min("release_num").alias("release_num"))
    order_by = ["release_num", *(f"{name} NULLS LAST" for name in tiebreak_cols)]
    return get_first_row_per_key(
        df.selectExpr(*key, *tiebreak_cols, "release_num"), key, order_by
    )


def get_new_records(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    incoming_count: int | None = None,
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing``. Null keys compare equal.

    A Bloom filter reduces the existing keys to those that may be in ``incoming`` before the shuffle. These are
    unioned in with a null record, which sorts first, so a single shuffle drops both duplicates within
    ``incoming`` and resent existing rows. The ``order_by`` columns must not be null.
    """
    record_expr = f"struct({', '.join(name for name in incoming.columns if name not in key)}) AS _record"
    existing_keys = apply_bloom_filter(
        existing.selectExpr(*key), incoming, key, incoming_count
    )
    candidates = union_all([incoming.selectExpr(*key, record_expr), existing_keys])
    deduplicated = get_first_row_per_key(
        candidates, key, [f"_record.{name} NULLS FIRST" for name in order_by]
    )
    return (
        deduplicated.filter("_record IS NOT NULL")
        .selectExpr(*key, "_record.*")
        .selectExpr(*incoming.columns)
    )


def split_by_key_uniqueness(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed unique and absent from ``other_df``, and possible duplicates.

    Null keys compare equal. Only key hashes are shuffled, so hash collisions count as possible duplicates.
    """
    hashed = df.withColumn("_key", xxhash64(*key))
    duplicate_hashes = hashed.groupBy("_key").count().filter("count > 1").select("_key")
    conflict_hashes = materialize(
        duplicate_hashes.union(other_df.select(xxhash64(*key)))
    )
    hash_count = conflict_hashes.count()
    unique_rows, possible_duplicates = (
        apply_bloom_filter(hashed, conflict_hashes, ["_key"], hash_count, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.drop("_key"), possible_duplicates.drop("_key")


def upsert(existing: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``incoming`` into ``existing``, replacing rows with a matching key. Null keys compare equal."""
    combined = union_all([incoming, existing.withColumn("_stored", lit(True))])
    return get_first_row_per_key(combined, key, ["_stored NULLS FIRST"]).drop("_stored")
