"""Code map lookups prepared for joining to claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    forall,
    lit,
    struct,
    when,
)

from claimloom.runtime import distinct_values
from claimloom.schema.code_maps import MAP_COLUMNS, RULE_MAPS

MAX_BROADCAST_BYTES = 8 * 1024 * 1024


class CodeMaps:
    """Join-ready lookups over a table of map entries.

    Every lookup filters or aggregates ``entries``. Lookups are broadcast if ``stored_bytes``, the table's size on
    disk, is within the broadcast threshold; otherwise Spark chooses the join strategy from its own statistics.
    """

    def __init__(self, entries: DataFrame, stored_bytes: int | None = None):
        self.entries = entries
        self._is_small = (
            stored_bytes is not None and stored_bytes <= MAX_BROADCAST_BYTES
        )

    def keys(self, map_name: str, code_as: str) -> DataFrame:
        """Return a map's keys for use as a filter. The result may contain duplicates."""
        return self._for_join(
            self._of(map_name).select(*MAP_COLUMNS[map_name].key), code_as
        )

    def lookup(self, map_name: str, code_as: str = "code") -> DataFrame:
        """Return a map's keys and values, keeping the row with the lowest ``entry_id`` per key."""
        key_cols, value_cols = MAP_COLUMNS[map_name]
        first_entries = (
            self._of(map_name)
            .groupBy(*key_cols)
            .agg(F.min(struct("entry_id", *value_cols)).alias("first"))
        )
        return self._for_join(
            first_entries.select(*key_cols, "first.*").drop("entry_id"), code_as
        )

    def code_sets(self, map_name: str, set_rank: Column, code_as: str) -> DataFrame:
        """Return each code's highest ``set_rank`` among the sets that contain it, ignoring unranked sets."""
        return self._for_join(
            self._of(map_name).groupBy("code").agg(F.max(set_rank).alias("set_rank")),
            code_as,
        )

    def rules(self, *map_names: str) -> DataFrame:
        """Return the rules that include a ``diag_cd`` in a group or exclude it. Duplicate rules count separately."""
        valid_rules = self._of(*map_names).filter(
            "incl_excl IN ('I', 'E') AND group_name IS NOT NULL"
        )
        return self._for_join(
            valid_rules.select("code", "map_name", "group_name", "incl_excl"), "diag_cd"
        )

    def groups(self, map_name: str) -> list[str]:
        """Return the group names defined in a rule table."""
        return distinct_values(self._of(map_name), "group_name")

    def _of(self, *map_names: str) -> DataFrame:
        return self.entries.filter(col("map_name").isin(*map_names))

    def _for_join(self, lookup: DataFrame, code_as: str) -> DataFrame:
        lookup = lookup.withColumnRenamed("code", code_as)
        return broadcast(lookup) if self._is_small else lookup


def add_diagnosis_groups(diagnoses: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Look up ``ccs_category`` and ``chronic_indicator`` by code and ICD version for rows without a category."""
    grouper = code_maps.lookup("grouper", code_as="diag_cd")
    join_key = ["diag_cd", "icd_version"]
    value_cols = MAP_COLUMNS["grouper"].values
    if "ccs_category" not in diagnoses.columns:
        return diagnoses.join(grouper, join_key, "left").select(
            *diagnoses.columns, *value_cols
        )
    should_fill = col("ccs_category").isNull() & col("entry").isNotNull()
    return (
        diagnoses.join(
            grouper.select(*join_key, struct(*value_cols).alias("entry")),
            join_key,
            "left",
        )
        .withColumns(
            {
                name: when(should_fill, col(f"entry.{name}")).otherwise(col(name))
                for name in value_cols
            }
        )
        .select(*diagnoses.columns)
    )


def mark_shadowed(entries: DataFrame) -> DataFrame:
    """Add a ``shadowed`` flag for entries that never apply because an earlier entry in the map has the same key.

    Keys containing a null match nothing, and every entry in a rule table applies, so neither is ever shadowed.
    """
    key_exprs = (
        when(col("map_name") == name, array(*columns.key))
        for name, columns in MAP_COLUMNS.items()
        if name not in RULE_MAPS
    )
    keyed = entries.withColumn("key", coalesce(*key_exprs))
    non_null_keys = keyed.filter(forall("key", lambda part: part.isNotNull()))
    first_ids = non_null_keys.groupBy("map_name", "key").agg(
        F.min("entry_id").alias("first_id")
    )
    is_shadowed = coalesce(col("entry_id") > col("first_id"), lit(False))
    return keyed.join(first_ids, ["map_name", "key"], "left").select(
        *entries.columns, is_shadowed.alias("shadowed")
    )
