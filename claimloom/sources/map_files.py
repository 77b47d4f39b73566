"""Read code maps from CSV files with configurable file and column names."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType

from claimloom.filesystem import HadoopFileSystem
from claimloom.functions.frames import alias_columns, union_all
from claimloom.schema.code_maps import CATEGORY_MAPS, CODE_MAP_SCHEMA, MAP_COLUMNS

# The default nullValue is the empty string, which would also turn quoted empty strings into null.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    "nullValue": "\0",
}


class MapFileError(ValueError):
    """Raised when code map files or columns are missing."""


@dataclass(frozen=True)
class MapFile:
    """A code map's file name, and a mapping from column names to CSV headers where the two differ."""

    file: str
    columns: Mapping[str, str] = field(default_factory=dict)


def read_map_files(
    spark: SparkSession,
    maps_dir: str,
    required: Iterable[str] = CATEGORY_MAPS,
    names: Mapping[str, MapFile] | None = None,
) -> DataFrame:
    """Read all code map files in a directory into one DataFrame. File names default to ``<map>.csv``.

    Maps listed in ``required`` or ``names`` must exist; the error reports every missing file and column. Columns may
    appear in any order, and extra columns are ignored. If ``entry_id`` is missing, it is assigned in line order.
    Codes remain strings. An empty field is null and ``""`` is an empty string. Integers may be written as ``7.00``.
    """
    names, map_dfs, errors = names or {}, [], []
    errors += [f"there is no map {name}" for name in names if name not in MAP_COLUMNS]
    for map_name, (key_cols, value_cols) in MAP_COLUMNS.items():
        source = names.get(map_name, MapFile(f"{map_name}.csv"))
        if not HadoopFileSystem(spark).exists(path := f"{maps_dir}/{source.file}"):
            errors += (
                [f"the file {source.file} is absent"]
                if map_name in {*required, *names}
                else []
            )
            continue
        df = spark.read.options(mode="FAILFAST", **_CSV_OPTIONS).csv(path)
        id_cols = ["entry_id"] if "entry_id" in {*source.columns, *df.columns} else []
        headers = {
            name: source.columns.get(name, name)
            for name in [*id_cols, *key_cols, *value_cols]
        }
        if missing_headers := [
            header for header in headers.values() if header not in df.columns
        ]:
            errors += [
                f"{source.file} lacks the column {header}" for header in missing_headers
            ]
        else:
            map_dfs.append(_to_map_entries(df, map_name, headers))
    if errors or not map_dfs:
        raise MapFileError(
            f"Cannot read the code maps in {maps_dir}: {'; '.join(errors) or 'it holds none'}."
        )
    return union_all(map_dfs)


def _to_map_entries(
    df: DataFrame, map_name: str, headers: Mapping[str, str]
) -> DataFrame:
    columns = {"entry_id": monotonically_increasing_id() + 1, "map_name": lit(map_name)}
    for name, header in headers.items():
        raw_col = col(f"`{header.replace('`', '``')}`")
        data_type = CODE_MAP_SCHEMA[name].dataType
        columns[name] = (
            raw_col
            if isinstance(data_type, StringType)
            else raw_col.cast("decimal(21,2)").cast(data_type)
        )
    return df.select(*alias_columns(columns)).to(CODE_MAP_SCHEMA)
