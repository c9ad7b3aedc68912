"""Drift and data quality reports built from a single scan of the reference and current tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallywatch.functions.arithmetic import is_true, total
from tallywatch.operators.distributions import describe
from tallywatch.operators.frames import (
    select_common_columns,
    fill_missing_combinations,
    tagged_union,
)
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import has_value, tally, value_text
from tallywatch.operators.two_sample import (
    chi2_p_value,
    compare,
    ks_p_value,
    align_tallies,
)
from tallywatch.roles import Roles
from tallywatch.settings import DriftSettings

SIDE_NAMES = ("reference", "current")


class DriftComparison:
    """Value counts for comparing rows whose ``side`` is ``reference`` or ``current``.

    Covers the feature columns and, if present, the target column.
    """

    def __init__(self, df: DataFrame, roles: Roles):
        self.roles = roles
        self.columns = [name for name in roles.record if name in df.columns]
        discrete_cols = [name for name in self.columns if name not in roles.numerical]
        self.counts = stage(tally(df, roles.numerical, discrete_cols, by=["side"]))

    @classmethod
    def of(
        cls, reference_df: DataFrame, current_df: DataFrame, roles: Roles
    ) -> DriftComparison:
        """Compare the columns common to both tables, inferring missing roles from data types."""
        dfs_by_side = dict(
            zip(SIDE_NAMES, select_common_columns(reference_df, current_df))
        )
        combined_df = tagged_union("side", dfs_by_side)
        return cls(combined_df, roles.fitted_to(combined_df.drop("side").schema))

    def drift(self, settings: DriftSettings) -> DataFrame:
        """Test each column for drift, choosing the test by column type and reference size.

        ==========  ==================  ==================
        column      small reference     large reference
        ==========  ==================  ==================
        continuous  ``ks``              ``wasserstein``
        discrete    ``chi2``, or ``z``  ``jensen_shannon``
        ==========  ==================  ==================

        ``score`` is a p-value for a small reference and a distance for a large one.
        """
        roles = self.roles
        feature = col("feature")
        n_distinct = col("n_distinct")
        reference_df, current_df = (
            self.counts.filter(col("side") == side) for side in SIDE_NAMES
        )
        stats_df = compare(
            stage(align_tallies(reference_df, current_df, roles.categorical))
        )
        ref_size = (
            reference_df.filter(feature == self.columns[0]).agg(total("n")).first()[0]
        )

        is_continuous = feature.isin(list(roles.numerical)) & (
            n_distinct > settings.max_discrete_values
        )
        if ref_size > settings.max_rows_for_tests:
            test_name = when(is_continuous, "wasserstein").otherwise("jensen_shannon")
            continuous_score = col("normed_wasserstein")
            discrete_score = col("jensen_shannon")
            threshold = lit(settings.distance)
            drifted = col("score") >= col("threshold")
        else:
            # For two values, the chi-square test is equivalent to the two-proportion z-test.
            test_name = (
                when(is_continuous, "ks").when(n_distinct <= 2, "z").otherwise("chi2")
            )
            continuous_score = ks_p_value()
            discrete_score = chi2_p_value()
            is_target = feature == roles.target
            threshold = when(is_target, settings.target_p_value).otherwise(
                settings.p_value
            )
            drifted = col("score") < col("threshold")
        scored_df = fill_missing_combinations(
            stats_df, ["n_distinct"], feature=self.columns
        ).select(
            feature.alias("column_name"),
            test_name.alias("test_name"),
            when(is_continuous, continuous_score)
            .otherwise(discrete_score)
            .alias("score"),
            threshold.alias("threshold"),
        )
        return scored_df.withColumn("drifted", is_true(drifted))

    def quality(self) -> DataFrame:
        """Profile each column on both sides: nulls, distinct and top values, numeric statistics."""
        sort_key = struct((-col("n")).alias("rarity"), value_text().alias("value"))
        summary_df = self.counts.groupBy("side", "feature").agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(~has_value(), col("n"))).alias("n_null"),
            count_if(has_value()).alias("n_distinct"),
            F.min(when(has_value(), sort_key)).alias("top"),
        )
        numeric_stats_df = describe(self.counts, ["side"])
        profiles_df = summary_df.join(
            broadcast(numeric_stats_df), ["side", "feature"], "left"
        )
        count_cols = ["n_rows", "n_null", "n_distinct"]
        return fill_missing_combinations(
            profiles_df, count_cols, side=SIDE_NAMES, feature=self.columns
        ).select(
            "side",
            col("feature").alias("column_name"),
            *count_cols,
            col("top.value").alias("top_value"),
            (-col("top.rarity")).alias("top_count"),
            *["min_value", "max_value", "mean_value", "std_value", "q1", "q2", "q3"],
        )


def to_test_results(report_df: DataFrame, settings: DriftSettings) -> DataFrame:
    """Convert a drift report to pass/fail results: one per column and one for the dataset."""
    column_result = struct(
        col("column_name").alias("subject"),
        "test_name",
        "score",
        (~col("drifted")).alias("passed"),
    )
    dataset_result = struct(
        lit("dataset").alias("subject"),
        lit("drift_share").alias("test_name"),
        _drifted_share().alias("score"),
        (_drifted_share() < settings.dataset_share).alias("passed"),
    )
    results_df = report_df.agg(
        array_append(collect_list(column_result), dataset_result).alias("tests")
    )
    return results_df.select(inline("tests"))


def summarise_drift(
    report_df: DataFrame, target: str, settings: DriftSettings
) -> DataFrame:
    """Summarise a drift report in one row: drifted features, dataset drift and target drift."""
    is_target = col("column_name") == target
    drifted = col("drifted")
    drifted_features = sort_array(
        collect_list(when(drifted & ~is_target, col("column_name")))
    )
    return report_df.agg(
        array_join(drifted_features, ",").alias("drifted_features"),
        _drifted_share().alias("drift_score"),
        (_drifted_share() >= settings.dataset_share).alias("data_drift_detected"),
        F.max(when(is_target, col("score"))).alias("target_drift_score"),
        bool_or(is_target & drifted).alias("target_drift_detected"),
    )


def _drifted_share() -> Column:
    return avg(col("drifted").cast("int"))
