"""Helpers for comparing Spark results against DuckDB and building small test inputs."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from chainmart.session import create_summary_df
from chainmart.sources.schemas import EXTRACTS, SOURCES, build_string_schema

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(extracts_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each extract, and for ``documents`` if present."""
    conn = duckdb.connect()
    corpus_tables = (
        ["documents"] if Path(extracts_dir, "documents.parquet").exists() else []
    )
    for name in (*EXTRACTS, *corpus_tables):
        conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{extracts_dir}/{name}.parquet'")
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, extracts_dir: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query."""
    with connect(extracts_dir) as conn:
        expected = conn.sql(sql)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def create_raw_df(
    spark: SparkSession, source: str, *rows: Mapping[str, str | None]
) -> DataFrame:
    """Create a DataFrame with a raw source's schema. Columns omitted from a row are null."""
    columns = {**EXTRACTS, **SOURCES}[source]
    assert all(set(row) <= set(columns) for row in rows)
    return create_summary_df(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        build_string_schema(columns),
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]
