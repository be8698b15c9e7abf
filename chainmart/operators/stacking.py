"""Union and unpivot helpers for processing multiple tables or columns in a single aggregation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def unpivot_columns(df: DataFrame, columns: Sequence[str], **labels: str) -> DataFrame:
    """Unpivot `columns` to long format, with `labels` as literal columns followed by ``column_name`` and ``value``."""
    label_cols = [lit(value).alias(name) for name, value in labels.items()]
    return df.unpivot(label_cols, list(columns), "column_name", "value")
