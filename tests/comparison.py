"""Helpers for comparing Spark results with DuckDB results on the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_values = [
        f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact_values, rounded_values


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows, ignoring order, with a tolerance for floats."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the schema and rows returned by running ``sql`` in DuckDB."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types)), (
        result.dtypes,
        expected_types,
    )
    assert_same_rows(result.collect(), expected.fetchall())
