"""Lightweight profiling of every raw column, to distinguish keys from categorical columns and detect spelling drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least

from chainmart.models.catalog import Models
from chainmart.operators.stacking import unpivot_columns, union_by_name
from chainmart.sources.schemas import EXTRACTS

# A HyperLogLog sketch of 2^14 buckets takes 8 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return the exact non-empty count and the approximate distinct count of each string column.

    Runs in a single pass and shuffles only one sketch per column per task. The sketches ignore nulls and empty strings.
    """
    statistics = df.selectExpr(
        *[
            f"""struct(count_if({column} != '') AS filled_rows,
                   hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_BITS})) AS estimate) AS {column}"""
            for column in df.columns
        ]
    )
    return unpivot_columns(statistics, df.columns, table_name=table_name).select(
        "table_name",
        "column_name",
        "value.filled_rows",
        least("value.estimate", "value.filled_rows").alias("distinct_values"),
    )


def approx_raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the columns of all twelve extracts; see `profile_columns`."""
    models = Models(spark, location)
    return union_by_name(profile_columns(table, models[table]) for table in EXTRACTS)
