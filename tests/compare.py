"""Helpers to compare results with each other and with DuckDB reference SQL, ignoring row order."""

import importlib
import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def compare_all(
    spark: SparkSession, queries: Iterable, data_dir: str
) -> dict[object, Future]:
    """Check queries against their reference SQL concurrently. `result()` raises on a mismatch."""

    def check_query(query) -> None:
        expected = run_sql(get_reference_sql(query), data_dir)
        assert len(expected) > 0
        assert_same_rows(query(spark, data_dir), expected)

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(check_query, query) for query in queries}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows are equal, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: actual_row[name]
            for name in expected_row
            if _values_differ(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"got {mismatches} for {expected_row}"


def _values_differ(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return not (
            both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
        )
    return actual != expected
