"""Day and hour helpers for ``timestamp_ntz`` columns, independent of the session time zone.

Epoch-based integers are used because they are cheap to group by and allow Parquet data skipping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    hour,
    lit,
    timestamp_add,
    unix_date,
    weekday,
)


def to_epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(timestamp.cast("date"))


def from_epoch_day(epoch_day: Column) -> Column:
    """Return the start of an epoch day as a ``timestamp_ntz``."""
    return date_from_unix_date(epoch_day).cast("timestamp_ntz")


def to_epoch_hour(timestamp: Column) -> Column:
    """Return the number of wall-clock hours since 1970-01-01 00:00."""
    return to_epoch_day(timestamp).cast("bigint") * 24 + hour(timestamp)


def hour_start(epoch_hour: Column) -> Column:
    """Return the start of an epoch hour as a ``timestamp_ntz``."""
    return timestamp_add("HOUR", epoch_hour, lit("1970-01-01").cast("timestamp_ntz"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
