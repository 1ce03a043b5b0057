"""Helpers for locating test data and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from casetally.sources.tables import TABLE_NAMES


def get_data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.01'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def _collect_tuples(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(_collect_tuples(df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error can't change the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (i, value)
            for i, value in enumerate(row)
            if not isinstance(value, float | None)
        ]
        return non_floats, [
            (i, value) for i, value in enumerate(row) if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    actual_rows = _collect_tuples(actual)
    expected_rows = (
        _collect_tuples(expected)
        if isinstance(expected, DataFrame)
        else list(map(tuple, expected))
    )
    if Counter(actual_rows) == Counter(expected_rows):
        return
    for row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected_rows), strict=False
    ):
        matches = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_is_close, row, expected_row))
        )
        assert matches, f"{actual.columns}\nfound    {row}\nexpected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `actual` has the same columns and rows as DuckDB's result for `sql`."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in expected.description]
    assert_rows_equal(actual, expected.fetchall())


def collect_by_key(df: DataFrame, *key_cols: str) -> Mapping:
    """Collect rows into a dict by unique key; a single key column gives scalar keys."""
    rows = df.collect()
    rows_by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
