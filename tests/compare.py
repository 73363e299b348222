"""Helpers for comparing Spark results with DuckDB's, including column types."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Return rows as sorted tuples, normalizing NaN values so they compare equal."""
    normalized = (
        tuple("NaN" if value != value else value for value in row) for row in rows
    )
    return sorted(
        normalized, key=lambda row: [(type(value).__name__, value) for value in row]
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_rows(df.select(column))]


def run_sql(query: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_same_rows(
    actual: Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
):
    """Assert rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert ``df`` matches the query's column names, types and rows. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        rows = df.collect()
        assert_same_rows(rows, expected.fetchall())
        return len(rows)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
