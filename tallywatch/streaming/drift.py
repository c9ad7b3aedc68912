"""Streaming drift detection against a static reference dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnotnull, sort_array, window

from tallywatch.functions.calendar import to_epoch_hour, hour_start
from tallywatch.operators.baselines import (
    CategoryBaseline,
    NumberBaseline,
    RateBaseline,
)
from tallywatch.operators.drift import with_drift_flag
from tallywatch.plans.datasets import load_reference
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.workspace import Workspace
from tallywatch.streaming.monitor import Monitor

_HOUR_KEY = ["hour_start"]


def stream_hourly_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect categorical feature drift in the contact stream over hourly windows.

    Returns one row per event-time hour and feature with its Jensen-Shannon distance from the
    reference. Late-arriving rows update the result for their hour.
    """
    workspace = Workspace(spark, data_dir, settings)
    monitor = Monitor(workspace, "hourly_drift", _HOUR_KEY)
    features = settings.roles.categorical
    baseline = CategoryBaseline(
        load_reference(workspace), features, monitor.keep_reference
    )
    return _monitor_hourly_drift(workspace, monitor, baseline, "n_rows", "distance")


def stream_hourly_numeric_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect numerical feature drift in the contact stream over hourly windows.

    Returns one row per event-time hour and feature with its exact Wasserstein distance, normalized
    by the reference standard deviation. Late-arriving rows update the result for their hour.
    """
    workspace = Workspace(spark, data_dir, settings)
    monitor = Monitor(workspace, "hourly_numeric_drift", _HOUR_KEY)
    features = settings.roles.numerical
    baseline = NumberBaseline(
        load_reference(workspace), features, monitor.keep_reference
    )
    return _monitor_hourly_drift(
        workspace, monitor, baseline, "n_values", "normed_distance"
    )


def stream_weekly_target_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Test the stream's target rate against the reference over weekly windows with a one-day slide.

    State is only two counters per calendar day, so Spark's built-in state store can retain all of it.
    """
    workspace = Workspace(spark, data_dir, settings)
    target_col = settings.roles.target
    drift_settings = settings.drift
    monitor = Monitor(workspace, "weekly_target_drift", ["window_start"])
    baseline = RateBaseline(
        load_reference(workspace), target_col, monitor.keep_reference
    )
    stream_df = workspace.stream("current_contacts", ["contacted_at", target_col])
    sliding_window = window(
        "contacted_at", f"{drift_settings.current_days} days", "1 day"
    )

    def process_batch(updated_df: DataFrame, batch_id: int) -> None:
        comparison_df = baseline.compare(
            updated_df.filter("n_labelled > 0"), drift_settings.target_p_value
        )
        window_start = col("window.start").alias("window_start")
        results_df = comparison_df.select(
            window_start, "n_labelled", "positive_rate", "z", "drifted"
        )
        monitor.results.add(results_df, batch_id)

    monitor.run_aggregate(baseline.count(stream_df, [sliding_window]), process_batch)
    return monitor.results.read()


def _monitor_hourly_drift(
    workspace: Workspace,
    monitor: Monitor,
    baseline: CategoryBaseline | NumberBaseline,
    count_col: str,
    distance_col: str,
) -> DataFrame:
    """Maintain running counts per hour and recompute drift for each hour that receives new rows."""
    stream_df = workspace.stream(
        "current_contacts", ["contacted_at", *baseline.features]
    )
    epoch_hour = to_epoch_hour(col("contacted_at"))
    group_cols = ["_hour"]
    drift_settings = workspace.settings.drift

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = baseline.count(batch_df, group_cols)
        totals_df = monitor.accumulate(
            counts_df,
            batch_id,
            group_cols,
            within=counts_df.drop(*group_cols, "n").columns,
        )
        distances_df = baseline.compare(totals_df, group_cols).select(
            hour_start(col("_hour")).alias("hour_start"),
            "feature",
            count_col,
            distance_col,
        )
        results_df = monitor.results.add(
            with_drift_flag(distances_df, distance_col, drift_settings), batch_id
        )
        drifted_features = sort_array(collect_list("feature")).alias("drifted_features")
        monitor.alert(
            results_df.filter("drifted").groupBy(*_HOUR_KEY).agg(drifted_features),
            batch_id,
        )

    monitor.run(
        stream_df.filter(isnotnull("contacted_at")).withColumn("_hour", epoch_hour),
        process_batch,
    )
    return monitor.results.read()
