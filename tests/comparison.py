"""Helpers for comparing Spark results with expected rows or DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against ``data_dir`` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def snapshot_file_stats(folder: Path) -> dict[Path, tuple[int, int]]:
    """Return each file's size and modification time, so tests can check that nothing changed."""
    stats = {path: path.stat() for path in folder.rglob("*") if path.is_file()}
    return {path: (stat.st_size, stat.st_mtime_ns) for path, stat in stats.items()}


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors rarely affect the order."""
    exact = tuple("" if isinstance(value, float) else repr(value) for value in row)
    floats = (value for value in row if isinstance(value, float))
    rounded = (
        (True, 0.0) if math.isnan(x) else (False, float(f"{x:.9g}")) for x in floats
    )
    return exact, tuple(rounded)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        # Allow a 1 mm tolerance: math libraries differ in the last bit, and acos amplifies the error.
        is_close = math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-6)
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match a DuckDB query against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows_equal(actual, expected.fetchall())
