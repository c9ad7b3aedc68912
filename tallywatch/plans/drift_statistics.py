"""Jobs that compute drift statistics between the ``current_contacts`` feed and the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tallywatch.functions.arithmetic import is_true, safe_divide
from tallywatch.functions.text import as_categories
from tallywatch.operators import drift, two_sample
from tallywatch.operators.baselines import CategoryBaseline, NumberBaseline
from tallywatch.operators.dictionary import CategoryDictionary
from tallywatch.operators.frames import (
    select_common_columns,
    cross_join_values,
    tagged_union,
)
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import rank_by_value, tally
from tallywatch.operators.two_sample import COUNT_COLUMNS
from tallywatch.plans.datasets import load_reference
from tallywatch.roles import Roles
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.workspace import Workspace


def ks_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each numerical feature with the exact two-sample Kolmogorov-Smirnov statistic.

    Returns one row per feature with the maximum distance between the two empirical CDFs and its
    asymptotic p-value. Nulls are excluded.
    """
    stats = drift.compute_drift_stats(
        *_load_reference_and_current(spark, data_dir, settings),
        settings.roles.numerical,
    )
    test_results = stats.select(
        "feature",
        *COUNT_COLUMNS,
        col("ks").alias("statistic"),
        two_sample.ks_p_value().alias("p_value"),
    )
    return _flag_drift_by_p_value(test_results, settings)


def wasserstein_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each numerical feature's exact Wasserstein distance, in reference standard deviations.

    The distance is the area between the two empirical CDFs. Unlike a p-value, it measures the
    magnitude of drift regardless of sample size.
    """
    stats = drift.compute_drift_stats(
        *_load_reference_and_current(spark, data_dir, settings),
        settings.roles.numerical,
    )
    distances = stats.select(
        "feature",
        *COUNT_COLUMNS,
        col("wasserstein").alias("distance"),
        col("normed_wasserstein").alias("normed_distance"),
    )
    return drift.with_drift_flag(distances, "normed_distance", settings.drift)


def chi2_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each categorical feature with the chi-square test of homogeneity.

    Nulls are treated as the category ``missing``. Rare categories are not pooled.
    """
    datasets = _load_reference_and_current(spark, data_dir, settings)
    test_results = drift.compute_drift_stats(
        *datasets, categories=settings.roles.categorical
    ).select(
        "feature",
        col("chi2").alias("statistic"),
        two_sample.chi2_dof().alias("dof"),
        two_sample.chi2_p_value().alias("p_value"),
    )
    return _flag_drift_by_p_value(test_results, settings)


def js_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each categorical feature's Jensen-Shannon distance.

    Ranges from 0 (identical distributions) to 1 (disjoint categories). Nulls count as ``missing``.
    """
    datasets = _load_reference_and_current(spark, data_dir, settings)
    distances = drift.compute_drift_stats(
        *datasets, categories=settings.roles.categorical
    ).select(
        "feature",
        col("n_distinct").alias("n_categories"),
        col("jensen_shannon").alias("distance"),
    )
    return drift.with_drift_flag(distances, "distance", settings.drift)


def proportion_z_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test the yes/no columns and the target for a rate change with the two-proportion z-test.

    Only the exact values ``yes`` and ``no``, or 1 and 0, are counted.
    """
    roles = settings.roles
    count_exprs = {
        name: two_sample.rate_counts(name, "yes", "no") for name in roles.flags
    }
    count_exprs[roles.target] = two_sample.rate_counts(roles.target)

    def aggregate_counts(df: DataFrame, side: str) -> DataFrame:
        structs = [
            struct(lit(name), *aggregates) for name, aggregates in count_exprs.items()
        ]
        aggregated = df.agg(array(*structs).alias("columns"))
        return aggregated.select(
            inline("columns").alias("column_name", f"hits_{side}", f"n_{side}")
        )

    reference, current = _load_reference_and_current(spark, data_dir, settings)
    joined = aggregate_counts(reference, "reference").join(
        aggregate_counts(current, "current"), "column_name"
    )
    reference_counts = col("hits_reference"), col("n_reference")
    current_counts = col("hits_current"), col("n_current")
    return two_sample.with_proportion_z_test(
        joined, reference_counts, current_counts, settings.drift.p_value
    ).select(
        "column_name",
        *COUNT_COLUMNS,
        safe_divide(*reference_counts).alias("rate_reference"),
        safe_divide(*current_counts).alias("rate_current"),
        "z",
        "p_value",
        "drifted",
    )


def batch_numeric_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact numerical drift per batch to identify faulty batches.

    Returns one row per batch and feature, each compared with the full reference. A feature that is
    entirely null in a batch has a null distance.
    """
    reference, feed = _load_reference_and_current(spark, data_dir, settings)
    features = settings.roles.numerical
    group_keys = ["batch_id"]
    baseline = NumberBaseline(reference, features)
    stats = baseline.compare(stage(baseline.count(feed, group_keys)), group_keys)
    expected_keys = cross_join_values(
        feed.select(*group_keys).distinct(), feature=features
    )
    filled_stats = expected_keys.join(stats, [*group_keys, "feature"], "left").fillna(
        0, ["n_values"]
    )
    return drift.with_drift_flag(filled_stats, "normed_distance", settings.drift)


def batch_categorical_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute categorical drift and count unseen categories per batch.

    Returns one row per batch and feature with its Jensen-Shannon distance from the full reference.
    """
    reference, feed = _load_reference_and_current(spark, data_dir, settings)
    baseline = CategoryBaseline(reference, settings.roles.categorical)
    group_keys = ["batch_id"]
    stats = baseline.compare(stage(baseline.count(feed, group_keys)), group_keys)
    return drift.with_drift_flag(stats, "distance", settings.drift)


def joint_category_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a shared category dictionary for both datasets, showing added and removed categories.

    Each feature's codes start at 0 and follow the lexicographic order of its categories. A count
    of 0 in one dataset means the category appears only in the other.
    """
    codes = _build_joint_codes(
        *_load_reference_and_current(spark, data_dir, settings), settings.roles
    )
    return codes.withColumnsRenamed({"text": "category", "entry": "code"})


def drift_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union both datasets on their common columns and label-encode text with shared codes.

    The result is intended for external tools that require numeric input. The codes match
    :func:`joint_category_codes`.
    """
    reference, current = select_common_columns(
        *_load_reference_and_current(spark, data_dir, settings)
    )
    roles = settings.roles.fitted_to(reference.schema)
    combined = tagged_union("side", {"reference": reference, "current": current})
    if not roles.text:
        return combined
    codes = CategoryDictionary(stage(_build_joint_codes(reference, current, roles)))
    filled = combined.withColumns(as_categories(combined.schema, roles.text))
    with_codes = codes.look_up(filled, roles.text, "_code")
    encoded = with_codes.withColumns({name: col(f"{name}_code") for name in roles.text})
    return encoded.select(*combined.columns)


def _load_reference_and_current(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir, settings)
    return load_reference(workspace), workspace.read("current_contacts")


def _build_joint_codes(
    reference: DataFrame, current: DataFrame, roles: Roles
) -> DataFrame:
    dataset_counts = [tally(df, texts=roles.text) for df in (reference, current)]
    counts = stage(two_sample.align_tallies(*dataset_counts, filled=roles.text))
    code = (col("place") - 1).alias("entry")
    return rank_by_value(counts).select("feature", "text", code, *COUNT_COLUMNS)


def _flag_drift_by_p_value(test_results: DataFrame, settings: Settings) -> DataFrame:
    return test_results.withColumn(
        "drifted", is_true(col("p_value") < settings.drift.p_value)
    )
