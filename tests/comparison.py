"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from __future__ import annotations

import io
import math
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)

_REDIRECT_LOCK = threading.Lock()
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return value.timestamp() if isinstance(value, datetime) else value

    return tuple(
        (value is None, 0 if value is None else normalize(value)) for value in row
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, with a tolerance for doubles. NaN never compares equal."""
    actual, expected = (
        sorted(
            _rows(rows.toArrow()) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``sql`` on the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in duckdb_schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with _REDIRECT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
