"""String expressions for categorical values and glob matching."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import FractionalType, StructType

MISSING_CATEGORY = "missing"


def as_text(schema: StructType, col_name: str) -> Column:
    """Cast a column to string, preserving nulls.

    Integral values are formatted without a decimal point regardless of type, so 12 remains the
    same category if an export starts writing it as 12.0.
    """
    value = col(col_name)
    if not isinstance(schema[col_name].dataType, FractionalType):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return when(int_value == value, int_value.cast("string")).when(
        ~isnan(value), value.cast("string")
    )


def as_categories(schema: StructType, col_names: Iterable[str]) -> dict[str, Column]:
    """Cast the given columns to string, mapping nulls to the ``missing`` category."""
    return {
        name: coalesce(as_text(schema, name), lit(MISSING_CATEGORY))
        for name in col_names
    }


def matches_glob(name: Column, pattern: str) -> Column:
    """Check whether a name matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    )
    return name.like(pattern.translate(glob_to_like))
