"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loanbook.plans.sql import statement
from loanbook.sources.tables import TABLE_COLUMNS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        path = Path(data_dir, f"{table}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(table)
    return connection


def run_sql_query(data_dir: str, name: str) -> list[dict]:
    """Run the named library SQL statement against ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement(name)).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def group_rows(rows: Iterable, *key: str) -> dict[object, list]:
    """Group rows by the key columns; a single-column key is not wrapped in a tuple."""
    groups = {}
    for row in rows:
        groups.setdefault(itemgetter(*key)(row), []).append(row)
    return groups


def index_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict by key, asserting that the key is unique."""
    groups = group_rows(df.collect(), *key)
    assert all(len(rows) == 1 for rows in groups.values()), f"{key} is not unique"
    return {value: row for value, (row,) in groups.items()}


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns match in order and rows match in any order."""
    actual, expected = (
        collect_dicts(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    assert list(actual[0]) == columns
    left, right = (
        _sort_rows(list(row.values()) for row in rows) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not is_close(*pair)
        }
        assert (
            not mismatches
        ), f"[actual, expected] {mismatches} in {dict(zip(columns, expected_row))}"
