"""Row-level feature engineering."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallywatch.operators.frames import require_columns

log = logging.getLogger(__name__)

TARGET_CLASSES = (0, 1)
MANY_NO = "many_no"
# A contact's many_no score, indexed by the number of flags set to "no" (0 to 3).
MANY_NO_SCORES = (0, 3, 7, 21)


def filter_labelled(df: DataFrame, target: str) -> DataFrame:
    """Return the rows whose target is 0 or 1."""
    require_columns(df, target)
    return df.filter(col(target).isin(*TARGET_CLASSES))


def many_no(flags: Sequence[Column]) -> Column:
    """Score a contact by how many of the three debt flags are exactly ``no``."""
    no_count = sum(flag.eqNullSafe("no").cast("int") for flag in flags)
    return lit(list(MANY_NO_SCORES))[no_count]


def with_many_no(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Add ``many_no``, defaulting to 0 for all rows if any flag column is missing."""
    if missing := [name for name in flag_cols if name not in df.columns]:
        log.warning(
            "%s is set to 0 because the table lacks %s", MANY_NO, ", ".join(missing)
        )
        return df.withColumn(MANY_NO, lit(0))
    return df.withColumn(MANY_NO, many_no([col(name) for name in flag_cols]))


def separate_target(
    df: DataFrame, key_cols: Sequence[str], target: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into feature and target DataFrames that share the key columns."""
    require_columns(df, *key_cols, target)
    return df.drop(target), df.select(*key_cols, target)
