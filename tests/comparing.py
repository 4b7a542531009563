"""Assertions that compare Spark results with reference SQL run in DuckDB on the same data."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance of 1e-9 for floats."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(
            tuple(row)
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for value, expected_value in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(value, float)
                and expected_value is not None
                and math.isclose(value, expected_value, abs_tol=1e-9)
            )
            assert (
                value == expected_value or is_close
            ), f"found {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())
