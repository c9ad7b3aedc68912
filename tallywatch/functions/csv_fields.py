"""Column expressions for strict CSV parsing.

Spark's CSV reader silently repairs stray quotes and cannot distinguish missing fields from empty
ones. These expressions reject malformed input so that it can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers give linear-time matching and constant stack depth for any line length.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_SAFE_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
WIDENING_TYPES = ("bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quote is misplaced or unclosed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def try_cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or invalid."""
    is_well_formed = (
        field.rlike(_INTEGER_PATTERN) if data_type in INTEGER_TYPES else field != ""
    )
    return when(is_well_formed, field.try_cast(data_type))


def infer_type_index(field: Column) -> Column:
    """Return the ``WIDENING_TYPES`` index of the field's narrowest type, or null if it is empty."""
    return (
        when(field.rlike(_SAFE_INTEGER_PATTERN), 0)
        .when(field.rlike(_DECIMAL_PATTERN), 1)
        .when(field != "", 2)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
