"""Data profiling and quality checks: table shape, nulls, duplicates and declared constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    broadcast,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType, TimestampType

from tallywatch.functions.arithmetic import is_true, safe_divide, total
from tallywatch.functions.constants import translate
from tallywatch.operators.frames import fill_missing_combinations
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.tallies import has_value, tally, tally_by_dtype, value_text
from tallywatch.roles import Roles
from tallywatch.settings import GateSettings

# Cannot collide with a value in a serialised record, since percent signs are escaped.
_NULL_MARKER = "%"


def summarise_table(rows: DataFrame) -> DataFrame:
    """Return one row with the table's shape, column names, null count and column counts by type."""

    def count_columns_of_type(*types: type) -> Column:
        return lit(sum(isinstance(field.dataType, types) for field in rows.schema))

    n_cells = count("*") * len(rows.columns)
    return rows.agg(
        count("*").alias("n_rows"),
        lit(len(rows.columns)).alias("n_columns"),
        lit(",".join(rows.columns)).alias("column_names"),
        (n_cells - sum(count(name) for name in rows.columns)).alias("n_missing"),
        count_columns_of_type(IntegralType).alias("n_integer_columns"),
        count_columns_of_type(StringType).alias("n_text_columns"),
        count_columns_of_type(TimestampType, TimestampNTZType).alias(
            "n_timestamp_columns"
        ),
    )


def null_rates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null rate for each column."""
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    return (
        rows.agg(count("*").alias("n_rows"), *null_counts)
        .unpivot("n_rows", list(columns), "column_name", "n_null")
        .select(
            "column_name",
            "n_rows",
            "n_null",
            safe_divide("n_null", "n_rows").alias("null_rate"),
        )
    )


def duplicate_rate(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the duplicate count and rate over ``columns``, treating nulls as equal."""
    counts_df = _count_distinct_records(rows, columns).agg(
        total("_copies").alias("n_rows"),
        total(F.col("_copies") - 1).alias("n_duplicates"),
    )
    return counts_df.withColumn("duplicate_rate", safe_divide("n_duplicates", "n_rows"))


def validate_batches(
    rows: DataFrame, batch_col: str, roles: Roles, gates: GateSettings
) -> DataFrame:
    """Check each batch's duplicate rate and worst feature null rate, with a ``reason`` on failure."""
    record_cols = [name for name in roles.record if name in rows.columns]
    records_df = _count_distinct_records(rows, record_cols, by=[batch_col])
    # The minimum struct is the feature with the fewest non-null values; ties are broken by name.
    non_null_counts = [
        struct(
            total(when(F.col(f"_has_{name}"), F.col("_copies"))).alias("n_values"),
            lit(name).alias("feature"),
        )
        for name in roles.features
    ]
    batch_stats_df = records_df.groupBy(batch_col).agg(
        F.sum("_copies").alias("n_rows"),
        count("*").alias("n_records"),
        array_min(array(*non_null_counts)).alias("worst"),
    )
    n_rows = F.col("n_rows")
    rates_df = batch_stats_df.select(
        batch_col,
        "n_rows",
        ((n_rows - F.col("n_records")) / n_rows).alias("duplicate_rate"),
        F.col("worst.feature").alias("worst_feature"),
        ((n_rows - F.col("worst.n_values")) / n_rows).alias("worst_null_rate"),
    )
    exceeds_null_rate = F.col("worst_null_rate") > gates.max_null_rate
    exceeds_duplicate_rate = F.col("duplicate_rate") > gates.max_duplicate_rate
    reasons = concat_ws(
        "; ",
        when(exceeds_null_rate, concat(lit("too many nulls in "), "worst_feature")),
        when(exceeds_duplicate_rate, "too many duplicates"),
    )
    failed = exceeds_null_rate | exceeds_duplicate_rate
    return rates_df.withColumns({"passed": ~failed, "reason": when(failed, reasons)})


def check_expected_values(
    rows: DataFrame, columns: Sequence[str], specs_df: DataFrame
) -> DataFrame:
    """For each column in ``specs_df``, count the values outside its allowed range or value list.

    Rules are evaluated once per distinct value. Specs for columns not in ``columns`` are returned
    with ``checked`` set to false.
    """
    is_checked = F.col("column_name").isin(*columns)
    value_counts_df = tally_by_dtype(rows, columns).filter(has_value())
    rules_df = specs_df.filter(is_checked).select(
        F.col("column_name").alias("feature"),
        "min_allowed",
        "max_allowed",
        "allowed_values",
    )
    is_below_min = is_true(F.col("number") < F.col("min_allowed"))
    is_above_max = is_true(F.col("number") > F.col("max_allowed"))
    is_listed = is_true(array_contains("allowed_values", value_text()))
    is_unlisted = F.col("allowed_values").isNotNull() & ~is_listed
    count_conditions = {
        "n_values": lit(True),
        "n_below": is_below_min,
        "n_above": is_above_max,
        "n_unlisted": is_unlisted,
        "n_invalid": is_below_min | is_above_max | is_unlisted,
    }
    counts_df = (
        LookupTable(rules_df, ["feature"])
        .join(value_counts_df, "inner")
        .groupBy(F.col("feature").alias("column_name"))
        .agg(
            *[
                F.sum(when(condition, F.col("n"))).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return specs_df.join(broadcast(counts_df), "column_name", "left").select(
        "column_name",
        is_checked.alias("checked"),
        *[
            when(is_checked, coalesce(name, lit(0))).alias(name)
            for name in count_conditions
        ],
    )


def data_dictionary(
    rows: DataFrame, roles: Roles, specs_df: DataFrame, max_categories: int
) -> DataFrame:
    """Return each column's role, description, distinct count, and value range or categories."""
    categorical_cols = [*roles.categorical, roles.target]
    value_counts_df = tally(rows, roles.numerical, categorical_cols).filter(has_value())
    ranges_df = value_counts_df.groupBy("feature").agg(
        count("*").alias("n_distinct"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    # Collect at most max_categories values per column, since longer lists are omitted anyway.
    row_number = F.row_number().over(Window.partitionBy("feature").orderBy("text"))
    categories_df = (
        value_counts_df.withColumn("place", row_number)
        .filter(F.col("place") <= max_categories)
        .groupBy("feature")
        .agg(sort_array(collect_list("text")).alias("categories"))
    )
    profile_df = fill_missing_combinations(
        ranges_df.join(broadcast(categories_df), "feature"),
        ["n_distinct"],
        feature=roles.record,
    ).withColumnRenamed("feature", "column_name")
    include_categories = F.col("column_name").isin(categorical_cols) & (
        F.col("n_distinct") <= max_categories
    )
    return profile_df.join(
        specs_df.select("column_name", "description"), "column_name", "left"
    ).select(
        "column_name",
        translate(F.col("column_name"), roles.by_column).alias("column_role"),
        "description",
        "n_distinct",
        "min_value",
        "max_value",
        when(include_categories, coalesce("categories", array())).alias("categories"),
    )


def _count_distinct_records(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return a ``_copies`` count and ``_has_<column>`` non-null flags per group and distinct record.

    Nearly all records are unique, so nearly all are shuffled, and Spark uses at least eight bytes
    per column of a shuffled row. To reduce shuffle size, string and integer columns are serialised
    into one collision-free, comma-separated key. Other types remain separate columns because their
    string forms compare differently: 0.0 equals -0.0, and two instants can share a local time.
    """
    encoded_cols = {}
    for name in columns:
        data_type = rows.schema[name].dataType
        if data_type == StringType():
            encoded_cols[name] = _percent_encode(F.col(name))
        elif isinstance(data_type, IntegralType):
            encoded_cols[name] = F.col(name).cast("string")
    unencoded_cols = [name for name in columns if name not in encoded_cols]
    record_key = concat_ws(
        ",", *[coalesce(col, lit(_NULL_MARKER)) for col in encoded_cols.values()]
    )
    records_df = rows.groupBy(*by, record_key.alias("_line"), *unencoded_cols).agg(
        count("*").alias("_copies")
    )
    return records_df.withColumn("_fields", split("_line", ",")).select(
        *by,
        "_copies",
        *[
            (F.col("_fields")[index] != _NULL_MARKER).alias(f"_has_{name}")
            for index, name in enumerate(encoded_cols)
        ],
        *[isnotnull(name).alias(f"_has_{name}") for name in unencoded_cols],
    )


def _percent_encode(text: Column) -> Column:
    """URL-encode the percent signs and commas in a string column."""
    return replace(replace(text, lit("%"), lit("%25")), lit(","), lit("%2C"))
