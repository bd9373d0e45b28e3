"""Test helpers for comparing Spark results with reference SQL and expected rows."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from booktally.queries import prepend_shared_ctes
from booktally.sources.inputs import TABLES


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(rows(df), expected.fetchall())


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, with floats within ``tolerance``. NaN never matches."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    return non_numeric, [
        float(f"{value:.6g}") for value in row if isinstance(value, (int, float))
    ]


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _close(left, right, tolerance) for left, right in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def read_data_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of all part files under a directory, keyed by relative path."""
    part_files = (path for path in folder.rglob("part-*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in part_files}


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under a directory, keyed by relative path."""
    relative_paths = (
        path.relative_to(folder) for path in folder.rglob("*") if path.is_file()
    )
    visible_paths = (
        path
        for path in relative_paths
        if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (folder / path).read_bytes() for path in visible_paths}


def read_csv_rows(file: Path) -> list[list[str]]:
    """Read a CSV file's header and records without Spark, as an external tool would."""
    with file.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs that ``action`` triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def select(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared CTEs, such as ``day_totals``."""
    with create_duckdb_connection(data_dir) as connection:
        return connection.sql(prepend_shared_ctes(sql)).df()
