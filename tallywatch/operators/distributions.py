"""Exact summary statistics for numeric columns, computed from staged value counts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)
from pyspark.sql.types import IntegralType

from tallywatch.functions.arithmetic import (
    safe_subtract,
    integers_between,
    floor_divide,
    total,
)
from tallywatch.operators.features import TARGET_CLASSES, filter_labelled
from tallywatch.operators.frames import cross_join_values
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.ordered import running_totals
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import mass

IQR_MULTIPLIER = 1.5
# Beyond nine bandwidths the kernel is below 3e-18 of its peak, negligible at any real row count.
_KERNEL_RADIUS = 9


def describe(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, range, quartiles, skewness and kurtosis per feature.

    Quartiles use linear interpolation. Skewness and excess kurtosis are the bias-corrected sample
    estimates, and are 0 for a constant column.
    """
    group_cols = ["feature", *by]
    cumulative_df = running_totals(
        _filter_numeric(counts_df).withColumn("mass", mass()),
        group_cols,
        ["number"],
        ["n", "mass"],
    )
    mean = col("mass_total") / col("n_total")
    deviation = col("number") - mean
    summary_df = cumulative_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n_values"),
        F.max(mean).alias("mean_value"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        *[_quantile(quartile / 4).alias(f"q{quartile}") for quartile in (1, 2, 3)],
        *[
            (F.sum(col("n") * deviation**k) / F.sum("n")).alias(f"m{k}")
            for k in (2, 3, 4)
        ],
    )
    n = col("n_values").cast("double")
    m2 = col("m2")
    m3 = col("m3")
    m4 = col("m4")
    is_constant = (col("min_value") == col("max_value")) | (m2 == 0)
    skew = sqrt(n * (n - 1)) / (n - 2) * m3 / m2**1.5
    kurtosis = (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (m4 / m2**2 - 3) + 6)

    def guard_statistic(statistic: Column, min_count: int) -> Column:
        return when(n >= min_count, when(is_constant, 0.0).otherwise(statistic))

    return summary_df.select(
        *group_cols,
        "n_values",
        "mean_value",
        guard_statistic(sqrt(m2 * n / (n - 1)), min_count=2).alias("std_value"),
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
        guard_statistic(skew, min_count=3).alias("skew"),
        guard_statistic(kurtosis, min_count=4).alias("excess_kurtosis"),
    )


def box_stats(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute box plot quartiles, whiskers and the number of outliers beyond the IQR fences."""
    group_cols = ["feature", *by]
    box_cols = [*group_cols, "n_values", "q1", "q2", "q3"]
    quartile_lookup = LookupTable(
        stage(describe(counts_df, by).select(*box_cols)), group_cols
    )
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("number").between(col("q1") - margin, col("q3") + margin)
    return (
        quartile_lookup.join(_filter_numeric(counts_df), "inner")
        .groupBy(*box_cols)
        .agg(
            F.min(when(is_inlier, col("number"))).alias("whisker_low"),
            F.max(when(is_inlier, col("number"))).alias("whisker_high"),
            total(when(~is_inlier, col("n"))).alias("n_outliers"),
        )
    )


def histograms(counts_df: DataFrame, target: str, num_bins: int) -> DataFrame:
    """Compute a histogram per feature and class, using equal-width bins shared by both classes.

    A value on an inner edge falls in the upper bin. Integers are binned with exact arithmetic.
    """
    counts_df = filter_labelled(_filter_numeric(counts_df), target)
    is_integral = isinstance(counts_df.schema["number"].dataType, IntegralType)
    value = col("number").cast("decimal(20, 0)" if is_integral else "double")
    span = F.max(value) - F.min(value)
    # One row per feature.
    ranges_df = counts_df.groupBy("feature").agg(
        F.min(value).alias("low"), when(span > 0, span).otherwise(1).alias("span")
    )
    scaled = (value - col("low")) * num_bins
    bin_index = (
        floor_divide(scaled, col("span"))
        if is_integral
        else floor(scaled / col("span"))
    )
    bin_keys = ["feature", target, "bin_no"]
    bin_counts_df = (
        counts_df.join(broadcast(ranges_df), "feature")
        .withColumn("bin_no", least(bin_index, lit(num_bins - 1)).cast("int"))
        .groupBy(*bin_keys)
        .agg(F.sum("n").alias("n_rows"))
    )

    def get_bin_edge(index: Column) -> Column:
        return (col("low") * num_bins + index * col("span")).cast("double") / num_bins

    grid_df = cross_join_values(
        ranges_df, **{target: TARGET_CLASSES, "bin_no": range(num_bins)}
    )
    return grid_df.join(broadcast(bin_counts_df), bin_keys, "left").select(
        *bin_keys,
        get_bin_edge(col("bin_no")).alias("bin_low"),
        get_bin_edge(col("bin_no") + 1).alias("bin_high"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
    )


def densities(counts_df: DataFrame, target: str, num_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate per feature and class, with Scott's bandwidth.

    The density is evaluated at evenly spaced points from the minimum to the maximum. Each value
    contributes only to points within the kernel radius, which shrinks as the data grows.
    """
    group_cols = ["feature", target]
    counts_df = filter_labelled(_filter_numeric(counts_df), target)
    # At most two rows per feature.
    kde_params_df = stage(
        describe(counts_df, [target])
        .filter(col("std_value") > 0)
        .select(
            *group_cols,
            "n_values",
            "min_value",
            "max_value",
            (
                safe_subtract(col("max_value"), col("min_value")) / (num_points - 1)
            ).alias("spacing"),
            (col("std_value") * col("n_values") ** -0.2).alias("bandwidth"),
        )
    )
    spacing = col("spacing")
    bandwidth = col("bandwidth")
    point = col("point_no")
    offset = safe_subtract(col("number"), col("min_value"))
    first = greatest(ceil((offset - _KERNEL_RADIUS * bandwidth) / spacing), lit(0))
    last = least(
        floor((offset + _KERNEL_RADIUS * bandwidth) / spacing), lit(num_points - 1)
    )
    z = (point * spacing - offset) / bandwidth
    kernel_sums_df = (
        counts_df.join(broadcast(kde_params_df), group_cols)
        .withColumn(
            "point_no", explode(integers_between(first.cast("int"), last.cast("int")))
        )
        .groupBy(*group_cols, "point_no")
        .agg(F.sum(col("n") * exp(-z * z / 2)).alias("height"))
    )
    inner_x = col("min_value") + point * spacing
    x = when(point == num_points - 1, col("max_value")).otherwise(inner_x)
    normaliser = col("n_values") * bandwidth * math.sqrt(math.tau)
    grid_df = kde_params_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    )
    return grid_df.join(
        broadcast(kernel_sums_df), [*group_cols, "point_no"], "left"
    ).select(
        *group_cols,
        "point_no",
        x.alias("x"),
        "bandwidth",
        (coalesce("height", lit(0.0)) / normaliser).alias("density"),
    )


def _filter_numeric(counts_df: DataFrame) -> DataFrame:
    return counts_df.filter(col("number").isNotNull())


def _quantile(probability: float) -> Column:
    """Aggregate cumulative counts to the quantile at position ``probability * (n - 1)``."""
    position = probability * (col("n_total") - 1)

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("n_upto") > index, col("number")))

    lower = get_value_at(floor(position))
    upper = get_value_at(ceil(position))
    return lower + safe_subtract(upper, lower) * F.max(position - floor(position))
