"""Jobs that inject known drift into the training data and backtest the monitor on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywatch.operators import drift
from tallywatch.operators.frames import tagged_union
from tallywatch.operators.perturb import get_applicable_rules, apply_scenarios, perturb
from tallywatch.operators.staging import run_concurrently
from tallywatch.plans.datasets import load_reference, get_or_create_reference
from tallywatch.settings import DEFAULT_SETTINGS, PerturbationRule, Settings
from tallywatch.sources.workspace import Workspace


def drift_scenarios_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a drifted copy of the reference for each scenario to ``scenarios/<name>``.

    Returns the union of all copies, tagged by ``scenario``. Point the ``current_contacts`` input
    at a copy to run the drift reports on it.
    """
    workspace = Workspace(spark, data_dir, settings)
    scenario_dfs = apply_scenarios(
        get_or_create_reference(workspace),
        settings.scenarios,
        settings.roles.target,
        workspace.draws,
    )

    def write_scenario(name: str) -> DataFrame:
        return workspace.table(f"scenarios/{name}").replace(scenario_dfs[name])

    return tagged_union(
        "scenario", run_concurrently(spark, write_scenario, scenario_dfs)
    )


def drift_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute drift distances for every scenario to check which injected changes are detected.

    Returns one row per scenario and column. A mismatch between ``injected`` and ``drifted`` is a
    false negative or false positive at the monitor's threshold.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    reference_df = load_reference(workspace)
    scenario_dfs = apply_scenarios(
        reference_df, settings.scenarios, roles.target, workspace.draws
    )
    stats_df = drift.compute_drift_stats_by_variant(
        reference_df, scenario_dfs, roles, "scenario"
    )
    is_injected = lit(False)
    for name, scenario in settings.scenarios.items():
        rules_by_column = get_applicable_rules(
            reference_df, scenario, roles.target, [roles.key]
        )
        is_injected |= (col("scenario") == name) & col("feature").isin(
            list(rules_by_column)
        )
    return drift.with_distance(stats_df, roles, settings.drift).select(
        "scenario",
        col("feature").alias("column_name"),
        is_injected.alias("injected"),
        "distance",
        "drifted",
    )


def perturb_gaussian_noise(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add Gaussian noise to each numerical feature, scaled to 10% of its standard deviation."""
    return _perturb_numeric_features(
        Workspace(spark, data_dir, settings), PerturbationRule("gaussian_noise")
    )


def perturb_shift_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Shift each numerical feature by 20% of its mean."""
    return _perturb_numeric_features(
        Workspace(spark, data_dir, settings), PerturbationRule("shift_mean")
    )


def perturb_scale_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scale each numerical feature's spread around its mean by a factor of 1.5."""
    return _perturb_numeric_features(
        Workspace(spark, data_dir, settings), PerturbationRule("scale_variance")
    )


def perturb_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace exactly 5% of the call durations with extreme outliers.

    Returns each contact's original and new duration, and whether it was sampled (``picked``).
    """
    return _perturb_column(
        Workspace(spark, data_dir, settings),
        "duration",
        PerturbationRule("outlier_injection"),
    )


def perturb_category_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace ``job`` with a different known category for exactly 10% of the contacts."""
    return _perturb_column(
        Workspace(spark, data_dir, settings), "job", PerturbationRule("category_shift")
    )


def perturb_new_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace ``job`` with an unseen category for exactly 5% of the contacts.

    This tests how monitors and encoders handle a value that is absent from the training data.
    """
    return _perturb_column(
        Workspace(spark, data_dir, settings), "job", PerturbationRule("new_category")
    )


def perturb_label_flip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flip the label for exactly 10% of the contacts."""
    workspace = Workspace(spark, data_dir, settings)
    return _perturb_column(
        workspace, settings.roles.target, PerturbationRule("label_flip")
    )


def perturb_target_noise(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Treat ``duration`` as a continuous target and perturb it in exactly 10% of the rows.

    Sampled rows get Gaussian noise of half the column's standard deviation. A column with at most ten
    distinct values is treated as class labels, and sampled rows get a different class, if one exists.
    """
    workspace = Workspace(spark, data_dir, settings)
    perturbed_df = _perturb_column(
        workspace, "duration", PerturbationRule("label_flip"), fewest_values=1
    )
    return perturbed_df.withColumn("new_duration", col("new_duration").cast("double"))


def perturb_conditional_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Treat ``duration`` as the target and increase it by 30% where ``balance`` exceeds its median.

    This simulates concept drift in one segment: the features are unchanged, but their relationship
    to the target changes.
    """
    rule = PerturbationRule("conditional_shift", condition="balance")
    perturbed_df = _perturb_column(
        Workspace(spark, data_dir, settings), "duration", rule
    )
    return perturbed_df.withColumnRenamed("picked", "above_median").drop("duration")


def _perturb_numeric_features(
    workspace: Workspace, rule: PerturbationRule
) -> DataFrame:
    """Return the training table's key and numerical features, with each feature perturbed."""
    roles = workspace.settings.roles
    df = workspace.read("train_contacts").select(roles.key, *roles.numerical)
    return perturb(
        df, dict.fromkeys(roles.numerical, rule), workspace.draws.fork(rule.kind)
    )


def _perturb_column(
    workspace: Workspace, column: str, rule: PerturbationRule, fewest_values: int = 2
) -> DataFrame:
    """Return a training column before and after perturbation; ``picked`` flags the selected rows."""
    new_col = f"new_{column}"
    df = workspace.read("train_contacts").withColumn(new_col, col(column))
    rng = workspace.draws.fork(rule.kind)
    perturbed_df = perturb(
        df, {new_col: rule}, rng, mark=True, fewest_values=fewest_values
    )
    is_selected = col(f"{new_col}_touched").alias("picked")
    return perturbed_df.select(
        workspace.settings.roles.key, column, is_selected, new_col
    )
