"""Compare results as unordered rows, with a tolerance for floating-point error."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickloom.plans import equivalent_sql
from tickloom.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the directory's input tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_duckdb_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the named query's equivalent SQL in DuckDB and return the rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(equivalent_sql(query_name)).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        collect_rows(df.select(*columns)),
        key=lambda row: [_value_sort_key(row[name]) for name in columns],
    )
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match regardless of order, failing on the first column or value mismatch."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  got      {actual_row}\n  expected {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _value_sort_key(value) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, datetime):
        return (1, value.timestamp())
    return (1, float(value) if isinstance(value, Decimal) else value)


def _row_sort_key(row: Mapping) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error does not change row order."""
    values = [row[name] for name in sorted(row)]
    exact_keys = [
        _value_sort_key(None if isinstance(value, float) else value) for value in values
    ]
    return exact_keys, [_value_sort_key(value) for value in values]
