"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def to_arrow(result: DataFrame | duckdb.DuckDBPyRelation) -> pa.Table:
    """Convert the result to an Arrow table with nullable columns and naive UTC timestamps."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types)))


def rows(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> list[tuple]:
    """Collect the result's rows in a deterministic order."""
    table = result if isinstance(result, pa.Table) else to_arrow(result)
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(unsorted_rows) -> list[tuple]:
    """Sort rows by their non-float columns first, so that floating-point noise cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, "") if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            (1, round(value, 6)) if isinstance(value, float) else (0, 0.0)
            for value in row
        ]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def assert_rows_equal(actual: list[tuple], expected, tolerance: float = 1e-9) -> None:
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> int:
    """Assert that both results have the same schema and rows, and return the row count."""
    actual_table = to_arrow(actual)
    expected_table = to_arrow(expected)
    assert actual_table.schema == expected_table.schema
    assert_rows_equal(rows(actual_table), rows(expected_table))
    return actual_table.num_rows


def _values_match(
    left: float | int | str | datetime | None, right, tolerance: float
) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())
