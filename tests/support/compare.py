"""Order-insensitive comparison of Spark results with DuckDB results or plain Python rows."""

import math
from pathlib import Path

import duckdb

from tests.support.tables import TABLE_FIELDS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its ``(name, type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_FIELDS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing doubles with a small tolerance and all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    doubles = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
