"""Helpers for comparing results regardless of row order and system time zone."""

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb


def collect_records(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_column(df, column):
    """Collect a column's values in ascending order, with nulls first."""
    return sorted((row[column] for row in collect_records(df)), key=_sort_key)


def collect_by_key(df, key, *columns):
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    rows = collect_records(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} is not unique"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[column] for column in columns) for row in rows}


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.read_parquet(str(file_glob)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    assert_same_tables(df.toArrow(), run_duckdb_query(sql, data_dir))


def assert_same_frames(actual, expected):
    assert_same_tables(actual.toArrow(), expected.toArrow())


def assert_same_tables(actual, expected):
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Only floats use a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _values_match(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _values_match(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, Decimal(f"{value:.8g}"))
    if isinstance(value, datetime):
        return (1, value.astimezone(timezone.utc))
    return (1, value)
