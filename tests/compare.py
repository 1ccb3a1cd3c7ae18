"""Assertion helpers that compare results as multisets of rows."""

from __future__ import annotations

import glob
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    )


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[Iterable]) -> None:
    """Assert that ``actual_df`` has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(map(_normalize_row, actual_df.collect()))
    expected = Counter(map(_normalize_row, expected_rows))
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows such as {extra[:3]},"
        f" {len(missing)} missing such as {missing[:3]}"
    )


def load_snapshot_into_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = glob.escape(str(path)) + ("/*.parquet" if path.is_dir() else "")
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match those of a DuckDB query on the snapshot."""
    with load_snapshot_into_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(actual_df, expected.fetchall())
