"""Tallies: frequency tables of the values in each column.

Nearly every statistic in the library is computed from a tally. Counts use map-side aggregation, so
raw rows are never shuffled and even a heavily skewed value reduces to one row.

A tally has the columns ``feature``, ``number`` and ``text``, any grouping columns, and a count,
usually ``n``. Each value is stored in ``number`` or ``text``; both are null in the null-count row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, nanvl, posexplode
from pyspark.sql.types import IntegralType, NumericType, StructType

from tallywatch.errors import InvalidInputError
from tallywatch.functions.constants import collection_literal
from tallywatch.functions.text import as_text
from tallywatch.operators.frames import require_columns, union
from tallywatch.operators.ordered import running_totals

VALUE_COLUMNS = ("number", "text")


def tally(
    rows: DataFrame,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    by: Sequence[str] = (),
    weights: Sequence[str] = (),
) -> DataFrame:
    """Compute value counts, treating the ``numbers`` columns as numeric and ``texts`` as strings.

    If ``weights`` is given, those columns are summed in place of the row count ``n``.
    """
    if not numbers and not texts:
        raise InvalidInputError("there are no columns to count")
    require_columns(rows, *numbers, *texts)
    count_aggs = [F.sum(name).alias(name) for name in weights] or [
        count("*").alias("n")
    ]

    def count_values(
        columns: Sequence[str], values: Sequence[Column], value_col: str
    ) -> DataFrame:
        melted_df = rows.select(
            *by, *weights, posexplode(array(*values)).alias("feature", value_col)
        )
        counts_df = melted_df.groupBy(*by, "feature", value_col).agg(*count_aggs)
        return counts_df.withColumn(
            "feature",
            collection_literal(list(columns), "array<string>")[col("feature")],
        )

    tallies = []
    if numbers:
        counts_df = count_values(
            numbers, cast_to_common_numeric(rows.schema, numbers), "number"
        )
        tallies.append(counts_df.withColumn("text", lit(None).cast("string")))
    if texts:
        counts_df = count_values(
            texts, [as_text(rows.schema, name) for name in texts], "text"
        )
        tallies.append(counts_df.withColumn("number", lit(None).cast("bigint")))
    return union(tallies)


def tally_by_dtype(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts, treating numeric columns as numbers and all others as strings."""
    require_columns(rows, *columns)
    numeric_cols = [
        name for name in columns if isinstance(rows.schema[name].dataType, NumericType)
    ]
    return tally(
        rows, numeric_cols, [name for name in columns if name not in numeric_cols]
    )


def cast_to_common_numeric(schema: StructType, columns: Sequence[str]) -> list[Column]:
    """Cast the columns to bigint if all are integral, otherwise to double with NaN as null."""
    if all(isinstance(schema[name].dataType, IntegralType) for name in columns):
        return [col(name).cast("bigint").alias(name) for name in columns]
    return [nanvl(col(name).cast("double"), lit(None)).alias(name) for name in columns]


def has_value() -> Column:
    """Return a predicate that excludes a tally's null-count rows."""
    return col("number").isNotNull() | col("text").isNotNull()


def value_text() -> Column:
    """Return a tally row's value as a string."""
    return coalesce("text", col("number").cast("string"))


def mass(count_col: str = "n") -> Column:
    """Return a numeric tally row's value multiplied by its count."""
    return col("number").cast("double") * col(count_col)


def rank_by_value(tally_df: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``place`` to a staged tally: each value's 1-based ascending rank within its feature."""
    with_ones_df = tally_df.withColumn("_one", lit(1))
    cumulative_df = running_totals(
        with_ones_df, ["feature"], VALUE_COLUMNS, ["_one", *sum_cols]
    )
    return cumulative_df.withColumnRenamed("_one_upto", "place").drop(
        "_one", "_one_total"
    )
