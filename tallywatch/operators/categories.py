"""Category frequencies: ordered value counts, top-N categories and cross-tabulations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from tallywatch.functions.text import as_text
from tallywatch.operators.lookup import measure
from tallywatch.operators.staging import get_rows_per_task, stage
from tallywatch.operators.tallies import has_value, rank_by_value, value_text

_MAX_STRIPS = 256


def value_shares(counts_df: DataFrame) -> DataFrame:
    """Return each value's share of non-null rows and its sort rank from staged value counts."""
    return rank_by_value(counts_df.filter(has_value()), ["n"]).select(
        "feature",
        value_text().alias("value_text"),
        col("n").alias("n_rows"),
        (col("n") / col("n_total")).alias("share"),
        "place",
    )


def top_categories(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return each feature's most frequent categories with their percentage of all rows.

    Spark applies the limit before the shuffle, so no single task ranks all of a feature's values.
    """
    # Rank nulls last instead of filtering them first, so both branches reuse one aggregation.
    frequency_window = Window.partitionBy("feature").orderBy(
        isnull("text"), desc("n"), "text"
    )
    ranked_df = counts_df.withColumn("place", row_number().over(frequency_window))
    totals_df = counts_df.groupBy("feature").agg(F.sum("n").alias("size"))
    top_df = ranked_df.filter((col("place") <= limit) & col("text").isNotNull())
    return top_df.join(broadcast(totals_df), "feature").select(
        "feature",
        "place",
        col("text").alias("category"),
        col("n").alias("n_rows"),
        (100.0 * col("n") / col("size")).alias("pct_of_rows"),
    )


def keep_most_frequent(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Filter rows to the column's ``limit`` most frequent values; ties go to the smaller value."""
    counts_df = (
        df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("_n"))
    )
    top_df = counts_df.orderBy(desc("_n"), column).limit(limit)
    return df.join(broadcast(top_df), column, "left_semi").select(*df.columns)


def crosstabs(df: DataFrame, pairs: Sequence[Sequence[str]]) -> DataFrame:
    """Cross-tabulate each pair of columns, returning every cell's count and row percentage.

    Rows with a null in either column are excluded. Zero-count cells are included.
    """
    pair_keys = ["row_feature", "column_feature"]
    cell_keys = [*pair_keys, "row_category", "column_category"]

    def build_cell(names: Sequence[str]) -> Column:
        fields = [*map(lit, names), *[as_text(df.schema, name) for name in names]]
        return struct(*[field.alias(name) for field, name in zip(fields, cell_keys)])

    cells_df = df.select(inline(array(*map(build_cell, pairs)))).dropna()
    counts_df = stage(cells_df.groupBy(*cell_keys).agg(count("*").alias("n_rows")))
    row_totals_df = counts_df.groupBy(*pair_keys, "row_category").agg(
        F.sum("n_rows").alias("line_total")
    )
    columns_df = counts_df.select(*pair_keys, "column_category").distinct()
    return (
        _contingency_cells(row_totals_df, columns_df, pair_keys)
        .join(counts_df, cell_keys, "left")
        .fillna(0, ["n_rows"])
        .select(
            *cell_keys,
            "n_rows",
            (100.0 * col("n_rows") / col("line_total")).alias("row_pct"),
        )
    )


def _contingency_cells(
    row_totals_df: DataFrame, columns_df: DataFrame, pair_keys: list[str]
) -> DataFrame:
    """Return one row per crosstab cell. Very wide tables are joined in blocks across tasks."""
    size = measure(columns_df)
    rows_per_task = get_rows_per_task(columns_df.sparkSession)
    if size.broadcastable and size.rows**2 <= rows_per_task:
        return row_totals_df.join(broadcast(columns_df), pair_keys)
    n_buckets = min(math.ceil(size.rows / math.sqrt(rows_per_task)), _MAX_STRIPS)
    all_buckets = explode(sequence(lit(0), lit(n_buckets - 1)))

    def bucket_and_replicate(
        df: DataFrame, category_col: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket = pmod(F.hash(category_col), lit(n_buckets))
        return df.withColumn(bucket_col, bucket).withColumn(replica_col, all_buckets)

    row_blocks_df = bucket_and_replicate(
        row_totals_df, "row_category", "_down", "_across"
    )
    column_blocks_df = bucket_and_replicate(
        columns_df, "column_category", "_across", "_down"
    )
    join_keys = [*pair_keys, "_down", "_across"]
    return (
        row_blocks_df.repartition(n_buckets**2, *join_keys)
        .join(column_blocks_df, join_keys)
        .drop("_down", "_across")
    )
