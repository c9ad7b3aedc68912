"""Parse numbered lines from multiple CSV files into records using each file's own header.

The input has the columns ``file_name``, ``line_no`` (1-based) and ``line_text``. Header metadata
is computed once per file and joined to the lines to avoid shuffling them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from tallywatch.functions.constants import translate
from tallywatch.functions.csv_fields import (
    WIDENING_TYPES,
    infer_type_index,
    split_fields,
    try_cast_field,
)
from tallywatch.functions.fences import evaluate_once
from tallywatch.operators.features import many_no
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.staging import stage


def parse_lines(
    lines_df: DataFrame, schema: Mapping[str, str], key_col: str
) -> DataFrame:
    """Parse each non-empty line after the header into the columns declared in ``schema``.

    Columns are matched by name; missing columns and empty fields become null. ``reason`` is null
    for valid lines and otherwise holds the rejection reason. Malformed headers are also reported.
    """
    records_df = _parse_records(lines_df, list(schema), keep_broken_headers=True)
    fields = {name: get("_wanted", index) for index, name in enumerate(schema)}
    typed_df = records_df.withColumns(
        {name: try_cast_field(fields[name], dtype) for name, dtype in schema.items()}
    )
    reason = (
        when(col("_width").isNull(), "no readable header")
        .when(col("_fields").isNull(), "broken quotes")
        .when(~_matches_header_width(), "wrong field count")
    )
    for name, dtype in schema.items():
        if dtype != "string":
            reason = reason.when(
                isnull(name) & (fields[name] != ""), f"{name} is no {dtype}"
            )
    reason = reason.when(isnull(key_col), f"no {key_col}")
    return typed_df.select(
        "file_name", "line_no", "line_text", *schema, reason.alias("reason")
    )


def infer_schemas(lines_df: DataFrame, known_roles: Mapping[str, str]) -> DataFrame:
    """Infer the narrowest compatible data type and the role of each column in each file.

    Columns without a known role are categorical if they are strings, and numerical otherwise.
    """
    column_keys = ["file_name", "index"]
    records_df = _parse_records(lines_df).filter(_matches_header_width())
    stats_df = (
        records_df.select(
            "file_name", posexplode_outer("_fields").alias("index", "field")
        )
        .groupBy(*column_keys)
        .agg(
            count("*").alias("n_records"),
            count_if(col("field") == "").alias("n_empty"),
            F.max(infer_type_index(col("field"))).alias("widest"),
        )
    )
    columns_df = _parse_headers(lines_df).select(
        "file_name", posexplode("_names").alias("index", "name")
    )
    data_type = coalesce(get(lit(list(WIDENING_TYPES)), "widest"), lit("double"))
    inferred_role = when(data_type == "string", "categorical").otherwise("numerical")
    return (
        columns_df.join(stats_df, column_keys, "left")
        .fillna(0, ["n_records", "n_empty"])
        .select(
            "file_name",
            (col("index") + 1).alias("column_no"),
            col("name").alias("column_name"),
            "n_records",
            "n_empty",
            data_type.alias("data_type"),
            coalesce(translate(col("name"), known_roles), inferred_role).alias(
                "column_role"
            ),
        )
    )


def count_many_no(lines_df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count records per file by ``many_no``, which is 0 if the file is missing any flag column."""
    records_df = _parse_records(lines_df, flags).filter(_matches_header_width())
    is_missing_flag = array_contains("_positions", -1)
    score = when(is_missing_flag, 0).otherwise(
        many_no([get("_wanted", i) for i in range(len(flags))])
    )
    return (
        records_df.groupBy(
            "file_name",
            score.alias("many_no"),
            is_missing_flag.alias("columns_missing"),
        )
        .agg(count("*").alias("n_rows"))
        .select("file_name", "many_no", "n_rows", "columns_missing")
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into column ``_names``, skipping files without a valid header."""
    first_lines_df = lines_df.filter((col("line_no") == 1) & (col("line_text") != ""))
    headers_df = first_lines_df.select(
        "file_name", split_fields(col("line_text")).alias("_names")
    )
    return headers_df.filter(col("_names").isNotNull())


def _parse_records(
    lines_df: DataFrame, columns: Sequence[str] = (), keep_broken_headers: bool = False
) -> DataFrame:
    """Split each non-empty line after the header into ``_fields``.

    Also adds the header's field count as ``_width``, the indices of the requested ``columns`` as
    ``_positions`` (-1 if missing), and their values as ``_wanted``.
    """
    positions = [(array_position("_names", name) - 1).cast("int") for name in columns]
    headers_df = _parse_headers(lines_df).select(
        "file_name",
        size("_names").alias("_width"),
        array(*positions).cast("array<int>").alias("_positions"),
    )
    joined_df = LookupTable(stage(headers_df), ["file_name"]).join(
        lines_df.filter(col("line_text") != "")
    )
    should_parse = (col("line_no") > 1) | (col("_width").isNull() & keep_broken_headers)
    parsed_df = joined_df.filter(should_parse).withColumn(
        "_fields", evaluate_once(split_fields(col("line_text")))
    )
    return parsed_df.withColumn(
        "_wanted", transform("_positions", lambda pos: get("_fields", pos))
    )


def _matches_header_width() -> Column:
    return size("_fields") == col("_width")
