"""Helpers for order-independent result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``sql`` on the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(
            zip(expected.columns, expected_types)
        ), actual.dtypes
        assert_rows(actual, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [None if isinstance(value, float) else value for value in row]
    rounded_floats = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else None for value in row
    ]
    return repr(non_floats), repr(rounded_floats)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
