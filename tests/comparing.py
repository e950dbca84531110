"""Helpers for comparing results regardless of row order, with a tolerance for floating-point columns only."""

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from tillframe.queries import get_query_catalogue

SOURCE_TABLES = ("invoice_lines", "line_feed", "sheet_rows", "workbooks")


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables in a folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_queries_concurrently(
    spark: SparkSession, folder: str, *query_names: str
) -> dict[str, list[Row]]:
    """Return the sorted rows of each named query. Queries run concurrently to save time."""

    def collect_query(name: str) -> list[Row]:
        return sorted(
            get_query_catalogue()[name](spark.newSession(), folder).collect(),
            key=_sort_key,
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(query_names, pool.map(collect_query, query_names)))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that floating-point error doesn't change the order."""
    exact_values = [
        (i, value)
        for i, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of the reference SQL."""
    expected_columns, expected_rows = run_sql(folder, sql)
    assert (
        actual_df.columns == expected_columns
    ), f"got {actual_df.columns}, expected {expected_columns}"
    assert_same_rows(actual_df, expected_rows)
