"""Helpers for building, validating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit

from tallywatch.errors import InvalidInputError


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise :class:`InvalidInputError` if any of the columns is missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise InvalidInputError(
            f"missing column {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def select_common_columns(
    reference_df: DataFrame, current_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the common columns from both DataFrames, in the reference's column order."""
    common_cols = [name for name in reference_df.columns if name in current_df.columns]
    if not common_cols:
        raise InvalidInputError("the two tables have no column in common")
    return reference_df.select(*common_cols), current_df.select(*common_cols)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(tag: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``tag`` column that identifies each row's source."""
    return union(df.select(lit(name).alias(tag), "*") for name, df in dfs.items())


def cross_join_values(df: DataFrame, **dimensions: Iterable[Any]) -> DataFrame:
    """Cross join the rows with the given values, adding one column per dimension."""
    for name, values in dimensions.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def create_grid(spark: SparkSession, **dimensions: Iterable[Any]) -> DataFrame:
    """Create a DataFrame with the Cartesian product of the dimension values."""
    return cross_join_values(spark.range(1, numPartitions=1).select(), **dimensions)


def fill_missing_combinations(
    df: DataFrame, zero_fill_cols: Sequence[str] = (), **dimensions: Iterable[Any]
) -> DataFrame:
    """Return a row for every combination of dimension values, adding any that are missing.

    Added rows are null apart from their keys and ``zero_fill_cols``. The dimensions bound the size
    of ``df``, so it is safe to broadcast.
    """
    grid_df = create_grid(df.sparkSession, **dimensions)
    return grid_df.join(broadcast(df), list(dimensions), "left").fillna(
        0, list(zero_fill_cols)
    )


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from records. Their fields must be in schema order."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)), schema)
