"""Drift distances between DataFrames and selection of the time windows to compare."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallywatch.functions.arithmetic import is_true
from tallywatch.functions.calendar import to_epoch_day, from_epoch_day
from tallywatch.operators.frames import (
    fill_missing_combinations,
    cross_join_values,
    tagged_union,
)
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import tally
from tallywatch.operators.two_sample import (
    COUNT_COLUMNS,
    compare,
    compare_categories,
    align_tallies,
)
from tallywatch.roles import Roles
from tallywatch.settings import DriftSettings


def compute_drift_stats(
    reference_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Compute two-sample statistics with one row per given column, including empty columns."""
    tallies = [tally(df, numeric_cols, categories) for df in (reference_df, current_df)]
    counts_df = stage(align_tallies(*tallies, filled=categories))
    stats_df = compare(counts_df) if numeric_cols else compare_categories(counts_df)
    return fill_missing_combinations(
        stats_df, [*COUNT_COLUMNS, "n_distinct"], feature=[*numeric_cols, *categories]
    )


def compute_drift_stats_by_variant(
    reference_df: DataFrame, variants: Mapping[str, DataFrame], roles: Roles, tag: str
) -> DataFrame:
    """Compute drift statistics for each variant against a reference that is aggregated once."""
    column_groups = roles.numerical, [*roles.categorical, roles.target]
    baseline_df = cross_join_values(
        tally(reference_df, *column_groups), **{tag: variants}
    )
    variants_df = tagged_union(
        tag, {name: tally(df, *column_groups) for name, df in variants.items()}
    )
    stats_df = compare(
        stage(align_tallies(baseline_df, variants_df, roles.categorical, [tag])), [tag]
    )
    return fill_missing_combinations(
        stats_df, **{tag: variants, "feature": roles.record}
    )


def with_distance(
    stats_df: DataFrame, roles: Roles, settings: DriftSettings
) -> DataFrame:
    """Add ``distance`` and ``drifted``, choosing the distance metric by feature role alone."""
    is_numerical = col("feature").isin(list(roles.numerical))
    distance = when(is_numerical, col("normed_wasserstein")).otherwise(
        col("jensen_shannon")
    )
    return with_drift_flag(
        stats_df.withColumn("distance", distance), "distance", settings
    )


def with_drift_flag(
    df: DataFrame, distance_col: str, settings: DriftSettings
) -> DataFrame:
    """Add ``drifted``: whether the distance is at or above the threshold (false if null)."""
    return df.withColumn("drifted", is_true(col(distance_col) >= settings.distance))


def tag_latest_windows(
    df: DataFrame, timestamp_col: str, settings: DriftSettings, tag: str
) -> DataFrame:
    """Return the rows in the two latest windows, tagged ``current`` or ``reference``.

    ``current`` ends on the latest date in the data, and ``reference`` ends the day before
    ``current`` begins.
    """
    timestamp = col(timestamp_col)
    last_day = lit(df.agg(to_epoch_day(F.max(timestamp))).first()[0]).cast("int")
    first_current_day = last_day - (settings.current_days - 1)
    window_name = when(
        timestamp >= from_epoch_day(first_current_day), "current"
    ).otherwise("reference")
    recent_df = df.filter(
        timestamp >= from_epoch_day(first_current_day - settings.reference_days)
    )
    return recent_df.withColumn(tag, window_name)


def in_history_range(
    timestamp: Column, settings: DriftSettings, lookback_days: int = 0
) -> Column:
    """Check that a timestamp is non-null and dated from ``history_since`` to ``history_until``."""
    in_range = timestamp.isNotNull()
    if settings.history_since:
        in_range &= timestamp >= from_epoch_day(
            to_epoch_day(lit(settings.history_since)) - lookback_days
        )
    if settings.history_until:
        in_range &= timestamp < from_epoch_day(
            to_epoch_day(lit(settings.history_until)) + 1
        )
    return in_range
