"""Helpers for comparing a job's output with its reference SQL query, as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in a folder and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_matches_sql(df: DataFrame, folder: str | Path, statement: str) -> None:
    expected_columns, expected_rows = run_sql(folder, statement)
    assert df.columns == expected_columns
    assert_same_rows(collect_sorted_rows(df), expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance, all other values exactly."""
    for row, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
