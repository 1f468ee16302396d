"""Helpers for order-insensitive row comparison and for running plain SQL on DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from matchledger.plans.plain_sql import with_current_rows

INPUT_TABLES = (
    "saved_pages",
    "raw_matches",
    "raw_player_stats",
    "raw_advanced_stats",
    "stored_teams",
    "stored_players",
    "player_registrations",
)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_statement(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a complete SQL statement on the tables in ``data_dir``; return column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def run_select(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query that may use shared CTEs such as ``matches`` and ``sides``."""
    return run_statement(data_dir, with_current_rows(query))[1]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets. Only floats may differ, within ``tolerance``."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for left_row, right_row in zip(left, right):
        is_equal = len(left_row) == len(right_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(left_row, right_row)
        )
        assert (
            is_equal
        ), f"got {left_row}, expected {right_row} ({len(left)} and {len(right)} rows)"
    assert len(left) == len(
        right
    ), f"unpaired: {(left[len(right):] or right[len(left):])[:3]}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right and type(left) is type(right)
