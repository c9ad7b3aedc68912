"""Drift between sliding reference and current windows, computed for all dates at once.

A value's daily count falls in the windows of many check dates. It is shuffled once and expanded
to those dates only inside the task that aggregates their distances.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from tallywatch.functions.arithmetic import integers_between, safe_divide, total
from tallywatch.functions.calendar import to_epoch_day, from_epoch_day
from tallywatch.functions.distances import normalise_by_stddev
from tallywatch.functions.text import as_categories
from tallywatch.operators.drift import in_history_range, with_drift_flag
from tallywatch.operators.frames import cross_join_values, union
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.ordered import with_slices
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import has_value, mass, tally
from tallywatch.operators.two_sample import COUNT_COLUMNS, jensen_shannon
from tallywatch.roles import Roles
from tallywatch.settings import DriftSettings

_CHECK_KEYS = ["_day", "feature"]
_SLICE_KEYS = ["feature", "_slice"]


def compute_drift_history(
    df: DataFrame, timestamp_col: str, roles: Roles, settings: DriftSettings
) -> DataFrame:
    """Compute distances between the reference and current windows as of each date in the data.

    The rows needed for the dates from ``history_since`` to ``history_until`` are read once and
    aggregated into daily value counts.
    """
    lookback_days = settings.current_days + settings.reference_days - 1
    df = df.filter(in_history_range(col(timestamp_col), settings, lookback_days))
    filled_df = df.withColumns(as_categories(df.schema, roles.categorical))
    dated_df = filled_df.withColumn("_day", to_epoch_day(col(timestamp_col)))
    daily_df = stage(tally(dated_df, roles.numerical, roles.categorical, ["_day"]))
    counts_df = with_slices(daily_df.filter(has_value()), ["feature"], ["number"])
    windows_df = stage(_window_sizes(counts_df, settings))
    sizes_df = windows_df.select(
        *_CHECK_KEYS, *[f"{name}_total" for name in COUNT_COLUMNS]
    ).distinct()

    categories_df = _sliding_counts(counts_df.filter(isnotnull("text")), settings)
    frequencies_df = LookupTable(sizes_df, _CHECK_KEYS).join(categories_df, "inner")
    numeric_windows_df = windows_df.filter(col("feature").isin(list(roles.numerical)))
    days_df = (
        daily_df.select("_day")
        .filter(in_history_range(from_epoch_day(col("_day")), settings))
        .distinct()
    )
    partial_dfs = [
        cross_join_values(days_df, feature=roles.features, is_checked=[True]),
        sizes_df,
        frequencies_df.groupBy(*_CHECK_KEYS).agg(jensen_shannon().alias("distance")),
        _wasserstein(
            counts_df.filter(isnotnull("number")), numeric_windows_df, settings
        ),
    ]
    checks_df = (
        union(partial_dfs)
        .groupBy(*_CHECK_KEYS)
        .agg(
            *[total(f"{name}_total").alias(name) for name in COUNT_COLUMNS],
            *[F.max(name).alias(name) for name in ("distance", "is_checked")],
        )
    )
    return with_drift_flag(checks_df.filter("is_checked"), "distance", settings).select(
        date_from_unix_date("_day").alias("check_date"),
        "feature",
        *COUNT_COLUMNS,
        "distance",
        "drifted",
    )


def _window_sizes(counts_df: DataFrame, settings: DriftSettings) -> DataFrame:
    """Compute both windows' preceding and total counts for each value slice and check date."""
    age = col("age")
    is_current = col("age") < settings.current_days
    ages = sequence(lit(0), lit(settings.current_days + settings.reference_days - 1))
    slice_counts_df = (
        counts_df.groupBy(*_SLICE_KEYS, "_day")
        .agg(F.sum("n").alias("n"), F.sum(mass()).alias("mass"))
        .withColumn("age", explode(ages))
        .groupBy(*_SLICE_KEYS, (col("_day") + age).alias("_day"))
        .agg(
            total(when(~is_current, col("n"))).alias("n_reference"),
            total(when(is_current, col("n"))).alias("n_current"),
            F.sum(when(~is_current, col("mass"))).alias("mass"),
        )
    )
    total_window = Window.partitionBy(*_CHECK_KEYS)
    running_window = total_window.orderBy("_slice")
    return slice_counts_df.select(
        *_CHECK_KEYS,
        "_slice",
        *[
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in COUNT_COLUMNS
        ],
        *[
            F.sum(name).over(total_window).alias(f"{name}_total")
            for name in COUNT_COLUMNS
        ],
        safe_divide(
            F.sum("mass").over(total_window), F.sum("n_reference").over(total_window)
        ).alias("mean"),
    )


def _wasserstein(
    counts_df: DataFrame, windows_df: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Compute the normalised Wasserstein ``distance`` per check date and feature.

    Checks with an empty window are skipped. The absolute difference between the CDFs is 0 at both
    ends, so the area between them is the sum of each value times the decrease in that difference
    at the value. Each slice can compute its partial sum given only the preceding counts.
    """
    current_days = settings.current_days
    total_days = settings.current_days + settings.reference_days

    def compute_partial_sums(value_counts: pa.Table, checks: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("number")
        values, days, weights = (
            np.asarray(value_counts[name]) for name in ("number", "_day", "n")
        )
        areas, variance_terms = np.zeros((2, len(checks)))
        for i, check in enumerate(checks.to_pylist()):
            indices = np.flatnonzero(
                (days <= check["_day"]) & (days > check["_day"] - total_days)
            )
            current = weights[indices] * (days[indices] > check["_day"] - current_days)
            reference, deviations = (
                weights[indices] - current,
                values[indices] - check["mean"],
            )
            cdfs = [
                np.cumsum(np.append(check[f"{name}_before"], counts))
                / check[f"{name}_total"]
                for name, counts in (("n_reference", reference), ("n_current", current))
            ]
            areas[i] = -(np.diff(np.abs(cdfs[0] - cdfs[1])) * deviations).sum()
            variance_terms[i] = (reference * deviations**2).sum() / check[
                "n_reference_total"
            ]
        keys = checks.select(_CHECK_KEYS)
        return keys.append_column("area", [areas]).append_column(
            "squares", [variance_terms]
        )

    non_empty_df = windows_df.filter("n_reference_total > 0 AND n_current_total > 0")
    slices = counts_df.select(*_SLICE_KEYS, "number", "_day", "n").groupBy(*_SLICE_KEYS)
    partial_sums_df = slices.cogroup(non_empty_df.groupBy(*_SLICE_KEYS)).applyInArrow(
        compute_partial_sums, "_day int, feature string, area double, squares double"
    )
    distance = normalise_by_stddev(F.abs(F.sum("area")), sqrt(F.sum("squares")))
    return partial_sums_df.groupBy(*_CHECK_KEYS).agg(distance.alias("distance"))


def _sliding_counts(daily_df: DataFrame, settings: DriftSettings) -> DataFrame:
    """Convert daily value counts to reference and current window counts as of each day.

    A daily count enters the current window, moves to the reference window, then expires. A running
    sum of those three deltas per value avoids copying the count to every window that contains it.
    """
    count = col("n")
    transitions = (
        (0, 0, 1),
        (settings.current_days, 1, -1),
        (settings.current_days + settings.reference_days, -1, 0),
    )
    deltas = [
        struct(
            (col("_day") + day_offset).alias("since"),
            (count * reference_sign).alias("n_reference"),
            (count * current_sign).alias("n_current"),
        )
        for day_offset, reference_sign, current_sign in transitions
    ]
    value_window = Window.partitionBy("feature", "text").orderBy("since")
    running_window = value_window.rowsBetween(Window.unboundedPreceding, 0)
    partitioned_df = daily_df.repartition("feature", "text")
    intervals_df = partitioned_df.select(
        "feature", "text", inline(array(*deltas))
    ).select(
        "feature",
        "text",
        *[F.sum(name).over(running_window).alias(name) for name in COUNT_COLUMNS],
        "since",
        (lead("since").over(value_window) - 1).alias("until"),
    )
    days = explode(integers_between(col("since"), col("until")))
    non_empty_df = intervals_df.filter(col("n_reference") + col("n_current") > 0)
    return non_empty_df.withColumn("_day", days).drop("since", "until")
