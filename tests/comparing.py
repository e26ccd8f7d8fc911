"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import contextlib
import datetime as dt
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples, converting structs to tuples and timestamps to naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return (
        [_normalize_value(row) for row in result.to_pylist()]
        if isinstance(result, pa.Table)
        else result
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error doesn't affect row order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [x for x in row if isinstance(x, float)],
    )


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative `tolerance`."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as the result of the DuckDB statement."""
    expected = run_sql(statement, data_dir)
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert (
        df.schema.simpleString().replace("timestamp_ntz", "timestamp")
        == expected_schema
    ), expected_schema
    assert_same_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including the final adaptive plan if `df` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
