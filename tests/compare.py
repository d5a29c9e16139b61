"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from keyweave.sources.tables import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting arrays to lists, structs to tuples and timestamps to naive UTC."""
    return [
        tuple(map(_normalize_value, row))
        for row in zip(
            *[column.to_pylist() for column in _to_arrow_table(result).columns]
        )
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | Iterable[tuple],
    rel: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, rel
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame | pa.Table, tables_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the result of the SQL query."""
    actual_table = _to_arrow_table(actual)
    expected_table = run_sql(tables_dir, sql)
    assert actual_table.column_names == expected_table.column_names
    assert_rows_equal(actual_table, collect_rows(expected_table))


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that small floating-point differences do not reorder the rows."""
    floats = [
        math.inf if value != value else value
        for value in row
        if isinstance(value, float)
    ]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _values_match(actual, expected, rel: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=1e-12) or (
            actual != actual and expected != expected
        )
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_match(x, y, rel) for x, y in zip(actual, expected)
        )
    return False
