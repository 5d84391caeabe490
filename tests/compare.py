"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillflow.sources.dataset import TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
}


def connect_duckdb(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``sf_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(sf_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    normalized = [tuple(_strip_timezone(value) for value in row) for row in rows]
    return sorted(
        normalized, key=lambda row: [(value is None, _sort_key(value)) for value in row]
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(value):
    return round(value, 6) if isinstance(value, float) else value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for left, right in zip(actual, expected):
        assert all(map(_values_equal, left, right)), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sf_dir: str, query: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB query result.

    If the query does not return ``ingested_at``, that column is only checked for nulls.
    """
    with connect_duckdb(sf_dir) as connection:
        relation = connection.sql(query)
        dtypes = (str(dtype).lower() for dtype in relation.types)
        schema = list(
            zip(
                relation.columns,
                (_DUCKDB_TO_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes),
            )
        )
        expected = sort_rows(relation.fetchall())
    if "ingested_at" in df.columns and "ingested_at" not in dict(schema):
        assert df.filter("ingested_at IS NULL").isEmpty()
        df = df.drop("ingested_at")
    assert df.dtypes == schema, f"got {df.dtypes}, expected {schema}"
    assert_rows_equal(collect_sorted_rows(df), expected)
