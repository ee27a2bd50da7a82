"""Test helpers for comparing results and inspecting query plans."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from labourtide.definitions import build_sql_query
from labourtide.sources.schemas import INPUT_SCHEMAS


def run_sql(input_dir, sql):
    """Run SQL in DuckDB against the input tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def reference_rows(input_dir, name):
    """Run the named reference SQL query and return its rows as dictionaries."""
    return run_sql(input_dir, build_sql_query(name)).to_pylist()


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 4) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_matches_reference(df, input_dir, name):
    """Assert that a DataFrame has the same columns, types and rows as the named reference SQL query."""
    actual = df.toArrow()
    expected = run_sql(input_dir, build_sql_query(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_partition_coalescing(spark):
    """Disable AQE partition coalescing so that small test data spans partitions as large data would."""
    return configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(owner, name, after_calls=1):
    """Patch a function on a module or class to raise ``Stopped`` after call number ``after_calls`` completes."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == after_calls:
            raise Stopped
        return result

    with mock.patch.object(owner, name, call_then_raise):
        yield
