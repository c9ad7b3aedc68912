"""Jobs that write monitoring reports and detect data drift."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tallywatch.functions.calendar import week_start
from tallywatch.operators import drift, drift_history, sketches
from tallywatch.operators.baselines import RateBaseline
from tallywatch.operators.comparison import (
    DriftComparison,
    to_test_results,
    summarise_drift,
)
from tallywatch.operators.staging import run_concurrently, staging_scope
from tallywatch.plans.datasets import load_reference
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.ledger import UpsertTable
from tallywatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

# This many points per profile keeps the rank error within 0.3%.
PROFILE_POINTS = 512


@staging_scope()
def drift_all_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the feed with the reference, write all monitoring reports and return the drift summary.

    Falls back to the stored monitoring batch if the feed is missing. The summary and an alert for
    each detected drift are also written to the run log.
    """
    workspace = Workspace(spark, data_dir, settings)
    return write_reports(workspace, _compare(workspace, _read_feed_or_batch(workspace)))


def data_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report drift per column, selecting the test by column role, values and sample size.

    Returns one row per feature and one for the target. See :meth:`DriftComparison.drift` for how
    the test is selected.
    """
    workspace = Workspace(spark, data_dir, settings)
    comparison = _compare(workspace, workspace.read("current_contacts"))
    return workspace.report("data_drift", comparison.drift(settings.drift))


def data_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the reference and the feed side by side.

    Returns one row per dataset and column with null and distinct counts, the mode and, for
    numerical features, the range, moments and quartiles.
    """
    workspace = Workspace(spark, data_dir, settings)
    comparison = _compare(workspace, workspace.read("current_contacts"))
    return workspace.report("data_quality", comparison.quality())


def drift_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run pass/fail drift tests on the unlabelled ``test_contacts`` table before scoring.

    Returns one row per shared feature, plus a ``dataset`` row that fails when the share of drifted
    features is too high.
    """
    workspace = Workspace(spark, data_dir, settings)
    column_drift = _compare(workspace, workspace.read("test_contacts")).drift(
        settings.drift
    )
    return workspace.report(
        "unlabelled_drift_tests", to_test_results(column_drift, settings.drift)
    )


def target_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test each batch's target rate against the reference rate.

    Returns one row per batch with a two-proportion z-test. Unlabelled batches are not flagged.
    """
    workspace = Workspace(spark, data_dir, settings)
    baseline = RateBaseline(load_reference(workspace), settings.roles.target)
    counts = baseline.count(workspace.read("current_contacts"), ["batch_id"])
    test_results = baseline.compare(counts, settings.drift.target_p_value)
    return workspace.report("batch_target_drift", test_results)


def drift_time_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report drift between the feed's most recent days and the preceding weeks.

    This detects sudden changes in a feed that has already drifted from the training data.
    Rows are assigned to windows by ``contacted_at``.
    """
    feed = Workspace(spark, data_dir, settings).read("current_contacts")
    recent = drift.tag_latest_windows(feed, "contacted_at", settings.drift, tag="side")
    return (
        DriftComparison(recent, settings.roles).drift(settings.drift).drop("threshold")
    )


@staging_scope()
def drift_history_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the windowed drift check for past dates to show when each feature began to drift.

    Overwrites the ``drift_history`` rows for dates between ``history_since`` and ``history_until``.
    Other dates are left unchanged.
    """
    workspace = Workspace(spark, data_dir, settings)
    partition_columns = ["check_date"]
    feed = workspace.read("current_contacts")
    history = UpsertTable(
        workspace.table("drift_history", partition_by=partition_columns),
        partition_columns,
    )
    checks = drift_history.compute_drift_history(
        feed, "contacted_at", settings.roles, settings.drift
    )
    history.add(
        checks.repartition(spark.sparkContext.defaultParallelism, *partition_columns)
    )
    return history.read()


def ks_drift_from_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert compact daily profiles of the feed and estimate weekly drift from the profiles alone.

    Only dates from ``history_since`` to ``history_until`` are recomputed. Profiles for other dates
    are retained, even after their rows have been removed from the feed.
    """
    workspace = Workspace(spark, data_dir, settings)
    features = settings.roles.numerical

    def build_profile(df: DataFrame, *group_keys: str) -> DataFrame:
        return sketches.approximate_tally(df, features, PROFILE_POINTS, group_keys)

    event_time = col("contacted_at")
    feed = workspace.read("current_contacts").filter(
        drift.in_history_range(event_time, settings.drift)
    )
    daily_profiles = build_profile(
        feed.withColumn("_day", event_time.cast("date")), "_day"
    )
    _get_daily_profiles_table(workspace).add(
        daily_profiles.withColumnRenamed("_day", "day")
    )
    workspace.table("profiles/reference").replace(
        build_profile(load_reference(workspace))
    )
    return compute_weekly_drift(workspace)


def write_reports(
    workspace: Workspace, comparison: DriftComparison, dataset: str | None = None
) -> DataFrame:
    """Write a comparison's monitoring reports, log its alerts and return the drift summary.

    If ``dataset`` is given, it is used as the report subfolder and included in the log entry.
    """
    drift_settings = workspace.settings.drift
    target = workspace.settings.roles.target
    folder = f"{dataset}/" if dataset else ""
    column_drift = workspace.report(
        f"{folder}data_drift", comparison.drift(drift_settings)
    )
    reports = {
        "drift_verdict": summarise_drift(column_drift, target, drift_settings),
        "target_drift": column_drift.filter(col("column_name") == target),
        "drift_tests": to_test_results(column_drift, drift_settings),
    }
    if drift_settings.quality_report:
        reports["data_quality"] = comparison.quality()
    stored = run_concurrently(
        workspace.spark,
        lambda name: workspace.report(folder + name, reports[name]),
        reports,
    )

    summary = stored["drift_verdict"].first()
    alerts = _build_alert_messages(summary)
    for alert in alerts:
        log.warning("%s%s", f"{dataset}: " if dataset else "", alert)
    workspace.record("drift", dataset=dataset, **summary.asDict(), alerts=alerts)
    return stored["drift_verdict"]


def compute_weekly_drift(workspace: Workspace) -> DataFrame:
    """Estimate weekly Kolmogorov-Smirnov statistics from the stored profiles, to within 0.01."""
    reference = workspace.table("profiles/reference").read()
    group_keys = ["week_start"]
    daily_profiles = (
        _get_daily_profiles_table(workspace)
        .read()
        .withColumn("week_start", week_start(col("day")))
    )
    return sketches.compare_profiles(reference, daily_profiles, group_keys).select(
        *group_keys, "feature", "n_reference", "n_current", col("ks").alias("statistic")
    )


def _get_daily_profiles_table(workspace: Workspace) -> UpsertTable:
    return UpsertTable(workspace.table("profiles/daily"), ["day"])


def _compare(workspace: Workspace, current: DataFrame) -> DriftComparison:
    return DriftComparison.of(
        load_reference(workspace), current, workspace.settings.roles
    )


def _read_feed_or_batch(workspace: Workspace) -> DataFrame:
    feed_location = workspace.locate("current_contacts")
    batch_table = workspace.table("current_batch")
    if feed_location.exists() or not batch_table.exists():
        return workspace.read("current_contacts")
    log.warning(
        "%s does not exist; comparing %s instead", feed_location, batch_table.folder
    )
    return batch_table.read()


def _build_alert_messages(summary: Row) -> list[str]:
    alerts = [
        f"feature drift: {name}" for name in summary.drifted_features.split(",") if name
    ]
    if summary.data_drift_detected:
        alerts.append(
            f"data drift: {summary.drift_score:.0%} of the columns have moved"
        )
    if summary.target_drift_detected:
        alerts.append(f"target drift: score {summary.target_drift_score:.4g}")
    return alerts
