"""Helpers for comparing results and inspecting query plans and files."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC and register each Parquet file in `data_dir` as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, sorted deterministically with nulls first."""
    return sorted(map(_normalize_value, df.collect()), key=_sort_key)


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets, with a tolerance for float summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(directory: object, pattern: str = "*") -> dict[str, int]:
    """Return modification times of non-hidden files under a directory, keyed by relative path."""
    root = Path(str(directory))
    paths = (
        path for path in root.rglob(pattern) if path.is_file() and path.name[0] != "."
    )
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in paths}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, Row | tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _sort_key(value):
    if value is None:
        return ()
    if isinstance(value, tuple | list):
        return (tuple(map(_sort_key, value)),)
    return (float(f"{value:.9g}") if isinstance(value, float) else value,)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
