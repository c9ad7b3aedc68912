"""Exact two-sample statistics between reference and current tables, for all columns at once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    when,
)

from tallywatch.functions.arithmetic import safe_subtract, is_true, safe_divide, total
from tallywatch.functions.distances import (
    divergence_term,
    normalise_by_stddev,
    jensen_shannon_distance,
)
from tallywatch.functions.significance import (
    chi_square_p_value,
    kolmogorov_p_value,
    normal_p_value,
    two_proportion_z,
)
from tallywatch.functions.text import MISSING_CATEGORY
from tallywatch.operators.frames import union
from tallywatch.operators.ordered import running_totals
from tallywatch.operators.tallies import VALUE_COLUMNS, has_value, mass

COUNT_COLUMNS = ("n_reference", "n_current")


def align_tallies(
    reference_df: DataFrame,
    current_df: DataFrame,
    filled: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Align two tallies by value, with their counts in ``n_reference`` and ``n_current``.

    Nulls in the ``filled`` features count as the category ``missing``; other nulls are dropped.
    """
    tallies = [
        df.withColumnRenamed("n", name)
        for name, df in zip(COUNT_COLUMNS, (reference_df, current_df))
    ]
    filled_text = coalesce(
        "text", when(col("feature").isin(list(filled)), MISSING_CATEGORY)
    )
    combined_df = union(tallies).withColumn("text", filled_text).filter(has_value())
    return combined_df.groupBy(*by, "feature", *VALUE_COLUMNS).agg(
        *[total(name).alias(name) for name in COUNT_COLUMNS]
    )


def compare(aligned_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a staged, aligned tally to one row of statistics per group and feature.

    Returns the sample sizes, ``n_distinct``, ``chi2`` and ``jensen_shannon``, plus ``ks``,
    ``wasserstein`` and ``normed_wasserstein`` for numeric features. Test statistics and distances
    are null if either sample is empty. Spark computes only those that the caller selects.
    """
    group_cols = [*by, "feature"]
    cumulative_df = running_totals(
        aligned_df.withColumn("mass", mass("n_reference")),
        group_cols,
        VALUE_COLUMNS,
        [*COUNT_COLUMNS, "mass"],
        ["number"],
    )
    n_reference = col("n_reference")
    cdf_diff = _abs_proportion_diff(lambda name: col(f"{name}_upto"))
    prev_cdf_diff = _abs_proportion_diff(lambda name: col(f"{name}_upto") - col(name))
    step_width = coalesce(safe_subtract(col("number"), col("number_before")), lit(0.0))
    deviation = col("number") - safe_divide("mass_total", "n_reference_total")
    stddev = sqrt(
        safe_divide(F.sum(n_reference * deviation * deviation), F.sum(n_reference))
    )
    wasserstein = F.sum(prev_cdf_diff * step_width)
    return cumulative_df.groupBy(*group_cols).agg(
        *_unordered_statistics(),
        F.max(cdf_diff).alias("ks"),
        wasserstein.alias("wasserstein"),
        normalise_by_stddev(wasserstein, stddev).alias("normed_wasserstein"),
    )


def compare_categories(aligned_df: DataFrame) -> DataFrame:
    """Compute the order-independent statistics of :func:`compare` per feature, without a sort."""
    totals_df = aligned_df.groupBy("feature").agg(
        *[F.sum(name).alias(f"{name}_total") for name in COUNT_COLUMNS]
    )
    with_totals_df = aligned_df.join(broadcast(totals_df), "feature")
    return with_totals_df.groupBy("feature").agg(*_unordered_statistics())


def jensen_shannon() -> Column:
    """Aggregate an aligned tally with both ``_total`` columns to the Jensen-Shannon distance."""
    return jensen_shannon_distance(F.sum(divergence_term(*_proportions(col))))


def ks_p_value() -> Column:
    """Return the p-value of the ``ks`` statistic in the output of :func:`compare`."""
    return kolmogorov_p_value(col("ks"), col("n_reference"), col("n_current"))


def chi2_dof() -> Column:
    """Return the degrees of freedom of the ``chi2`` statistic in the output of :func:`compare`."""
    return when(col("chi2").isNotNull(), col("n_distinct") - 1)


def chi2_p_value() -> Column:
    """Return the p-value of the ``chi2`` statistic in the output of :func:`compare`."""
    return chi_square_p_value(col("chi2"), chi2_dof())


def rate_counts(
    column: str, positive: str | int = 1, negative: str | int = 0
) -> tuple[Column, Column]:
    """Return aggregates counting a binary column's positives, and its positives plus negatives."""
    return count_if(col(column) == positive), count_if(
        col(column).isin(positive, negative)
    )


def with_proportion_z_test(
    df: DataFrame, reference: Sequence[Column], current: Sequence[Column], alpha: float
) -> DataFrame:
    """Add ``z``, ``p_value`` and ``drifted`` for two rates, each given as (successes, trials)."""
    return (
        df.withColumn("z", two_proportion_z(*reference, *current))
        .withColumn("p_value", normal_p_value(col("z")))
        .withColumn("drifted", is_true(col("p_value") < alpha))
    )


def _proportions(count_fn: Callable[[str], Column]) -> list[Column]:
    return [safe_divide(count_fn(name), f"{name}_total") for name in COUNT_COLUMNS]


def _abs_proportion_diff(count_fn: Callable[[str], Column]) -> Column:
    p_reference, p_current = _proportions(count_fn)
    return F.abs(p_reference - p_current)


def _unordered_statistics() -> list[Column]:
    n_reference, n_current = (col(name) for name in COUNT_COLUMNS)
    # For a two-row contingency table, sum((observed - expected)^2 / expected) simplifies to this
    # sum times both sample sizes.
    unscaled_chi2 = F.sum(_abs_proportion_diff(col) ** 2 / (n_reference + n_current))
    return [
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        count("*").alias("n_distinct"),
        (unscaled_chi2 * F.sum(n_reference) * F.sum(n_current)).alias("chi2"),
        jensen_shannon().alias("jensen_shannon"),
    ]
