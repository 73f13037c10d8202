"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter

import duckdb

from lotledger.sources.inputs import INPUT_SCHEMAS, input_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_path(data_dir, name)}'"
        )
    return connection


def rows_of(result):
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    return [
        tuple(row)
        for row in (result.collect() if hasattr(result, "collect") else result)
    ]


def assert_same_rows(actual, expected):
    """Assert that both results have the same rows, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(rows_of(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    actual_counts = Counter(map(_row_sort_key, actual))
    expected_counts = Counter(map(_row_sort_key, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nlacking: {missing}"
    for row, expected_row in zip(actual, expected):
        for value, expected_value in zip(row, expected_row):
            if isinstance(value, float):
                assert math.isclose(value, expected_value, abs_tol=1e-12), (
                    row,
                    expected_row,
                )


def assert_matches_sql(actual_df, connection, sql):
    """Assert that a DataFrame has the same columns, types and rows as the SQL query result."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())


def _row_sort_key(row):
    return repr(["<float>" if isinstance(value, float) else value for value in row])
