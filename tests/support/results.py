"""Test helpers for collecting small DataFrames and comparing them with each other or with DuckDB results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def _assert_multisets_equal(
    actual: Counter, expected: Counter, columns: list[str]
) -> None:
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"columns {columns}\nunexpected {extra[:5]}\nmissing {missing[:5]}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, sorted with nulls first. Return scalars for a single column, otherwise tuples."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_normalized_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect multiple columns (default: all) in :func:`values` order, with dates as strings and decimals as floats."""
    converters = {date: date.isoformat, Decimal: float}
    rows = values(df, *(columns or df.columns))
    return [
        tuple(converters[type(v)](v) if type(v) in converters else v for v in row)
        for row in rows
    ]


def collect_by_key(df: DataFrame, *key_cols: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_cols} is not unique"
    return by_key


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match on the columns of ``expected``, ignoring row order."""
    _assert_multisets_equal(
        _to_multiset(actual.select(*expected.columns).collect()),
        _to_multiset(expected.collect()),
        expected.columns,
    )


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view named after each Parquet file in the directory."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
        )
    return connection


def assert_matches_sql(
    actual: DataFrame, source: str | duckdb.DuckDBPyConnection, query: str
) -> int:
    """Assert that a DataFrame matches a DuckDB query on a Parquet directory or connection, and return the row count."""
    result = (open_duckdb(source) if isinstance(source, str) else source).execute(query)
    columns = [description[0] for description in result.description]
    assert sorted(actual.columns) == sorted(columns)
    expected = _to_multiset(result.fetchall())
    _assert_multisets_equal(
        _to_multiset(actual.select(*columns).collect()), expected, columns
    )
    return expected.total()
