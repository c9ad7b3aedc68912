"""Streaming evaluation of the models in the serving log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, when

from tallywatch.functions.calendar import to_epoch_day
from tallywatch.operators import metrics
from tallywatch.operators.features import filter_labelled
from tallywatch.operators.frames import union
from tallywatch.operators.latest import get_latest_labels
from tallywatch.roles import Roles
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.ledger import IndexedTable
from tallywatch.sources.workspace import Workspace
from tallywatch.streaming.monitor import Monitor


def stream_performance_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track each model's daily accuracy and exact ROC-AUC, and alert when either is too low.

    Returns one row per model and day. Late predictions update the day they were scored on.
    """
    workspace = Workspace(spark, data_dir, settings)
    group_cols = ["day", "model_id"]
    log_df = workspace.stream(
        "predictions", ["model_id", "scored_at", "y_true", "y_pred_proba"]
    )
    dated_df = log_df.withColumn("day", to_epoch_day(col("scored_at")))
    monitor = Monitor(workspace, "performance_alerts", ["score_date", "model_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_counts_df = monitor.accumulate(
            batch_df, batch_id, group_cols, within=["score"]
        )
        summary_df = metrics.ScoreRanking(score_counts_df, group_cols).summary()
        metrics_df = summary_df.select(
            "model_id",
            date_from_unix_date("day").alias("score_date"),
            *["n_rows", "accuracy", "roc_auc"],
            metrics.is_degraded(settings.gates.alert_below).alias("alert"),
        )
        monitor.alert(
            monitor.results.add(metrics_df, batch_id).filter("alert").drop("alert"),
            batch_id,
        )

    monitor.run(
        metrics.outcomes(dated_df, group_cols, "y_true", "y_pred_proba"), process_batch
    )
    return monitor.results.read()


def stream_late_label_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each model's confusion matrix as predictions and labels arrive independently.

    State is stored per contact. For each contact in a batch, its previous contribution is
    subtracted and its updated contribution is added, so a late or corrected label moves earlier
    predictions between confusion matrix cells.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    log_df = workspace.stream("predictions", [roles.key, "model_id", "y_pred_proba"])
    predictions_df = log_df.filter(metrics.is_probability("y_pred_proba")).select(
        roles.key,
        "model_id",
        metrics.predicted_class("y_pred_proba").alias("predicted"),
    )
    outcomes_df = workspace.stream("outcomes", [roles.key, roles.target, "reported_at"])
    events_df = union(
        [
            predictions_df.withColumn("n", lit(1)),
            filter_labelled(outcomes_df, roles.target),
        ]
    )

    monitor = Monitor(workspace, "late_label_confusion", ["model_id"])
    keys = [roles.key, "model_id", "predicted", roles.target]
    state_table = IndexedTable(
        monitor.table("contacts"),
        keys,
        lambda df: df.groupBy(*keys).agg(
            F.sum("n").alias("n"), F.max("reported_at").alias("reported_at")
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before_df, after_df = state_table.update(batch_df, batch_id, [roles.key])
        deltas_df = union(
            [_cells(before_df, roles, sign=-1), _cells(after_df, roles, sign=1)]
        )
        monitor.results.add(
            monitor.accumulate(deltas_df, batch_id, ["model_id"]), batch_id
        )

    monitor.run(events_df, process_batch)
    return monitor.results.read()


def _cells(state_df: DataFrame, roles: Roles, sign: int) -> DataFrame:
    """Return signed contributions to each model's confusion counts, using the latest labels."""
    labels_df = get_latest_labels(state_df, roles.key, roles.target)
    predictions_df = state_df.filter(col("model_id").isNotNull()).drop(roles.target)
    label = col(roles.target)
    cell_conditions = {
        name: (label == actual) & (col("predicted") == predicted)
        for name, (actual, predicted) in metrics.CONFUSION_CELLS.items()
    }
    count_cols = [
        when(condition, sign * col("n")).otherwise(0).alias(name)
        for name, condition in {**cell_conditions, "n_waiting": label.isNull()}.items()
    ]
    return predictions_df.join(labels_df, roles.key, "left").select(
        "model_id", *count_cols
    )
