"""Helpers for comparing Spark results with plain Python rows and DuckDB results."""

import json
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from postpulse.sources.datasets import TABLE_SCHEMAS

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def _plain(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values so that rounding cannot affect the order."""
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(*([_plain(v) for v in column.to_pylist()] for column in table.columns))
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(actual_row) == [_approx(value) for value in expected_row]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert_same_rows(collect_rows(df), expected)


def open_dataset(dataset: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(dataset, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, dataset: str) -> int:
    """Assert that schema and rows match DuckDB's (``message`` as JSON). Return the row count."""
    expected = open_dataset(dataset).sql(sql)
    actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))

    def normalize_json(rows):
        if df.columns[-1] != "message":
            return rows
        return [
            (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
        ]

    actual = collect_rows(df)
    assert_same_rows(normalize_json(actual), normalize_json(expected.fetchall()))
    return len(actual)
