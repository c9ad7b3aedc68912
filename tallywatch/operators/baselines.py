"""Compare many groups, such as batches or hours, against a fixed reference dataset.

Replicating the reference for every group would cost O(groups * reference values). A baseline
precomputes the reference once, so each group only looks up the values it contains.

``materialize`` controls where the reference counts are stored; streaming jobs store them durably.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tallywatch.functions.arithmetic import safe_divide, total
from tallywatch.functions.distances import (
    divergence_term,
    normalise_by_stddev,
    jensen_shannon_distance,
)
from tallywatch.functions.text import as_categories
from tallywatch.operators.lookup import LookupTable, measure
from tallywatch.operators.ordered import asof_join, running_totals
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import has_value, mass, tally
from tallywatch.operators.two_sample import rate_counts, with_proportion_z_test

RowFilter = Callable[[DataFrame], DataFrame]


class RateBaseline:
    """Positive target rate of the reference dataset."""

    def __init__(
        self, reference: DataFrame, target: str, materialize: RowFilter = stage
    ):
        self.target = target
        self.positives, self.size = materialize(self.count(reference, [])).first()

    def count(self, df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
        """Compute ``n_positive`` and ``n_labelled`` per group. Supports streaming DataFrames."""
        n_positive, n_labelled = rate_counts(self.target)
        return df.groupBy(*by).agg(
            n_positive.alias("n_positive"), n_labelled.alias("n_labelled")
        )

    def compare(self, counts_df: DataFrame, level: float) -> DataFrame:
        """Add each group's ``positive_rate`` and a two-proportion z-test against the reference."""
        group_counts = col("n_positive"), col("n_labelled")
        rates_df = counts_df.withColumn("positive_rate", safe_divide(*group_counts))
        ref_counts = lit(self.positives), lit(self.size)
        return with_proportion_z_test(rates_df, ref_counts, group_counts, level).drop(
            "n_positive"
        )


class CategoryBaseline:
    """Category counts of the reference dataset, with nulls counted as ``missing``."""

    def __init__(
        self,
        reference: DataFrame,
        features: Sequence[str],
        materialize: RowFilter = stage,
    ):
        self.features = features
        counts_df = materialize(self.count(reference, []))
        self.size = counts_df.agg(total("n")).first()[0] // len(features)
        self.counts = LookupTable(
            counts_df.withColumnRenamed("n", "n_reference"), ["feature", "text"]
        )

    def count(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute value counts per group and feature."""
        filled_df = df.withColumns(as_categories(df.schema, self.features))
        return tally(filled_df, texts=self.features, by=by).drop("number")

    def compare(self, counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute ``n_rows``, ``n_unseen`` and Jensen-Shannon ``distance`` from staged counts.

        A reference category absent from the group contributes half its share to the divergence,
        so all absent categories can be handled in one term using the unmatched reference count.
        """
        group_cols = [*by, "feature"]
        first_feature_df = counts_df.filter(col("feature") == self.features[0])
        totals_df = first_feature_df.groupBy(*by).agg(F.sum("n").alias("n_total"))
        joined_df = self.counts.join(LookupTable(stage(totals_df), by).join(counts_df))
        ref_size = lit(self.size)
        ref_share = safe_divide(coalesce("n_reference", lit(0)), ref_size)
        present_term = F.sum(divergence_term(ref_share, col("n") / col("n_total")))
        absent_term = safe_divide(ref_size - total("n_reference"), ref_size) / 2
        return joined_df.groupBy(*group_cols).agg(
            F.sum("n").alias("n_rows"),
            total(when(isnull("n_reference"), col("n"))).alias("n_unseen"),
            jensen_shannon_distance(present_term + absent_term).alias("distance"),
        )


class NumberBaseline:
    """Empirical CDFs of the reference dataset's numerical features, and their integrals."""

    def __init__(
        self,
        reference: DataFrame,
        features: Sequence[str],
        materialize: RowFilter = stage,
    ):
        self.features = features
        cdf_df = stage(
            _empirical_cdf(materialize(self.count(reference, [])), ["feature"])
        )
        centred = col("number") - col("mean")
        # One row per feature.
        self.summary = cdf_df.groupBy("feature").agg(
            F.max("mean").alias("reference_mean"),
            F.max("number").alias("reference_max"),
            sqrt(F.sum(col("n") * centred * centred) / F.sum("n")).alias("deviation"),
        )
        self.by_value = cdf_df.select(
            "feature",
            col("number").alias("at"),
            "share_below",
            "share_upto",
            "moment_upto",
        )
        # Negate the CDF so an as-of join finds the first value that reaches a given level.
        self.by_level = cdf_df.select(
            "feature", (-col("share_upto")).alias("at"), "number", "moment_upto"
        )
        self.size = measure(self.by_value)

    def count(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute value counts per group and feature, excluding nulls."""
        return tally(df, self.features, by=by).filter(has_value()).drop("text")

    def compare(self, counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Compute ``n_values``, ``ks_statistic`` and the Wasserstein ``normed_distance``.

        ``counts_df`` must hold staged value counts.

        Let D(x) be the signed area between the reference and group CDFs up to x. The distance is
        the total variation of D, which has extrema only where the CDFs cross: a maximum where the
        group CDF steps above the reference CDF, and a minimum where the reference CDF reaches it
        again. The reference therefore only needs lookups at the group's values and CDF levels.
        D ends at the difference in means, so the distance is that difference plus twice the total
        decrease in D.
        """
        group_cols = [*by, "feature"]
        joined_df = asof_join(
            self._stretches(counts_df, group_cols), self.by_level, "feature"
        )
        ref_quantile = col("step.number")
        is_crossing = (col("number_before") < ref_quantile) & (
            ref_quantile <= col("number")
        )
        local_min = _signed_area(
            ref_quantile, col("at") - col("step.at"), col("step.moment_upto")
        )
        stats_df = joined_df.groupBy(*group_cols).agg(
            F.sum("n").alias("n_values"),
            F.sum(col("fall") - when(is_crossing, local_min).otherwise(0)).alias(
                "falls"
            ),
            (F.sum("mass") / F.sum("n")).alias("mean"),
            F.max("number").alias("max"),
            F.max("ks").alias("ks"),
        )
        # If the reference has the longer tail, the CDFs meet at its max, where moment equals mean.
        tail = when(col("reference_max") > col("max"), col("reference_mean")).otherwise(
            0
        )
        area = col("mean") - col("reference_mean") + 2 * (col("falls") + tail)
        return stats_df.join(broadcast(self.summary), "feature", "left").select(
            *group_cols,
            "n_values",
            when(col("reference_max").isNotNull(), col("ks")).alias("ks_statistic"),
            normalise_by_stddev(F.abs(area), col("deviation")).alias("normed_distance"),
        )

    def _stretches(self, counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Compute CDF gaps at each group's values, with the negated CDF level as join key ``at``.

        The reference CDF columns dominate the row size, so they are joined after the sort shuffle.
        If the reference is too large to broadcast, the lookups also shuffle. In that case, join
        the narrow counts first and pre-aggregate everything except the few CDF crossings.
        """
        cdf_below = col("share_below")
        if self.size.broadcastable:
            cdf_df = self._with_reference(
                _empirical_cdf(counts_df, group_cols, carried=["number"])
            )
            return _with_cdf_gaps(cdf_df).withColumn("at", -cdf_below)
        cdf_df = _empirical_cdf(
            self._with_reference(counts_df), group_cols, ["number", "reference_upto"]
        )
        is_crossing = (col("reference_upto_before") < cdf_below) & (
            cdf_below <= col("reference_upto")
        )
        grouped_gaps = _with_cdf_gaps(cdf_df).groupBy(
            *group_cols, when(is_crossing, -cdf_below).alias("at")
        )
        return stage(
            grouped_gaps.agg(
                *[F.sum(name).alias(name) for name in ("n", "mass", "fall")],
                *[
                    F.max(name).alias(name)
                    for name in ("ks", "number", "number_before")
                ],
            )
        )

    def _with_reference(self, counts_df: DataFrame) -> DataFrame:
        """Add the reference CDF just below and at each value, and the reference partial moment."""
        value = col("number")
        is_exact_match = col("step.at") == value
        cdf_below = when(is_exact_match, col("step.share_below")).otherwise(
            col("step.share_upto")
        )
        return asof_join(
            counts_df.withColumn("at", value), self.by_value, "feature"
        ).select(
            *counts_df.columns,
            zeroifnull(cdf_below).alias("reference_below"),
            zeroifnull("step.share_upto").alias("reference_upto"),
            zeroifnull("step.moment_upto").alias("reference_moment"),
        )


def _with_cdf_gaps(cdf_df: DataFrame) -> DataFrame:
    """Add each value's ``mass``, its largest CDF gap ``ks`` and its ``fall`` contribution.

    ``fall`` contributes to the decrease in signed area from a local maximum to the next minimum.
    The group's partial moments at those points cancel except for the values between them, where
    the group CDF exceeds the reference CDF, so the group's moment needs no running total.
    """
    cdf_below = col("share_below")
    cdf = col("share_upto")
    ref_cdf = col("reference_upto")
    is_above = ref_cdf < cdf
    was_at_or_below = cdf_below <= ref_cdf
    local_max = _signed_area(
        col("number"), ref_cdf - cdf_below, col("reference_moment")
    )
    decrease = when(was_at_or_below, local_max).otherwise(0) - mass() / col("n_total")
    return cdf_df.withColumns(
        {
            "mass": mass(),
            "ks": greatest(
                F.abs(ref_cdf - cdf), F.abs(col("reference_below") - cdf_below)
            ),
            "fall": when(is_above, decrease).otherwise(0),
        }
    )


def _signed_area(x: Column, cdf_gap: Column, ref_moment: Column) -> Column:
    """Return the signed area between the two CDFs up to x, excluding the group's moment term."""
    return x * cdf_gap - ref_moment


def _empirical_cdf(
    counts_df: DataFrame, group_cols: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Compute the empirical CDF just below and at each value from staged value counts.

    ``moment_upto`` is the partial first moment: the contribution to the mean from values up to
    and including the current one. The area under the CDF up to x is ``x * share - moment``.
    """
    weighted_df = counts_df.withColumn("mass", mass())
    cumulative_df = running_totals(
        weighted_df, group_cols, ["number"], ["n", "mass"], carried
    )
    n_total = col("n_total")
    return cumulative_df.select(
        *counts_df.columns,
        *[f"{name}_before" for name in carried],
        n_total,
        ((col("n_upto") - col("n")) / n_total).alias("share_below"),
        (col("n_upto") / n_total).alias("share_upto"),
        (col("mass_upto") / n_total).alias("moment_upto"),
        (col("mass_total") / n_total).alias("mean"),
    )
