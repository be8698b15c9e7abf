"""Ingest source extracts into the raw layer without transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainmart.operators.stacking import unpivot_columns, union_by_name
from chainmart.session import run_concurrently, new_scratch_path
from chainmart.sources.extracts import Extracts
from chainmart.sources.schemas import SOURCES
from chainmart.sources.warehouse import RAW, Warehouse


def describe_columns(source: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, empty string count and maximum length in a single pass."""
    stats_df = df.selectExpr(
        *[
            f"""struct(count(*) AS row_count, count_if({column} IS NULL) AS null_count,
                   count_if({column} = '') AS empty_count, max(length({column})) AS max_length) AS {column}"""
            for column in df.columns
        ]
    )
    return unpivot_columns(stats_df, df.columns, source=source).select(
        "source", "column_name", "value.*"
    )


def load_raw_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fifteen sources unchanged into the warehouse's raw layer and profile each stored column.

    Nothing is written if a declared table or column is missing. A rerun overwrites the previous load.
    """
    extracts = Extracts(spark, source_dir)
    extracts.verify(SOURCES)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))

    def load_source(source: str) -> DataFrame:
        table = warehouse.table(RAW, source)
        raw_df = table.read(
            table.overwrite(extracts.read(source), source_dir=str(source_dir))
        )
        raw_df.createOrReplaceTempView(source)
        return describe_columns(source, raw_df)

    return union_by_name(run_concurrently(spark, load_source, SOURCES))
