"""Jobs that evaluate the models in the ``predictions`` serving log.

A row is evaluated only if its label is 0 or 1 and its score is between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_pop

from tallywatch.functions.arithmetic import is_true
from tallywatch.operators import metrics, score_sketches, two_sample
from tallywatch.operators.drift import tag_latest_windows, with_drift_flag
from tallywatch.operators.latest import get_latest_predictions
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.metrics import ScoreRanking
from tallywatch.operators.overlapping import roc_auc_by_membership
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import tally
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.workspace import Workspace

MODEL_KEY = ["model_id"]
LABEL, SCORE = "y_true", "y_pred_proba"
PLOT_INTERVALS = 100


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each model's predictions by true and predicted class.

    Returns all four cells for every model. Scores above 0.5 are classified as 1.
    """
    return metrics.confusion_matrix(
        _confusion_counts(spark, data_dir, settings), MODEL_KEY
    )


def weighted_class_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's precision, recall and F1, weighted by class support."""
    counts = _confusion_counts(spark, data_dir, settings)
    return counts.select(*MODEL_KEY, "n_rows", *metrics.WEIGHTED_METRICS)


def roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's exact area under the ROC curve.

    This is the probability that a positive scores higher than a negative, with ties counted as
    half. It is null if a model's labels contain only one class.
    """
    summary = _build_ranking(spark, data_dir, settings).summary()
    return summary.select(*MODEL_KEY, "n_positive", "n_negative", "roc_auc")


def average_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's exact, uninterpolated average precision.

    Tied scores share a single threshold. The result is null if there are no positives.
    """
    summary = _build_ranking(spark, data_dir, settings).summary()
    return summary.select(*MODEL_KEY, "n_rows", "n_positive", "average_precision")


def roc_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every point on each model's ROC curve.

    Point 0 is the origin, followed by one point per distinct score in descending order.
    """
    return _build_ranking(spark, data_dir, settings).roc_curve()


def pr_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every point on each model's precision-recall curve.

    Point 0 predicts no positives, followed by one point per distinct score in descending order.
    """
    return _build_ranking(spark, data_dir, settings).precision_recall_curve()


def roc_curve_thinned(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate each model's ROC curve, downsampled to 101 points for plotting.

    The points are evenly spaced in false positive rate and lie within 0.002 of the exact curve.
    """
    counts = score_sketches.approximate_score_tally(
        _read_predictions(spark, data_dir, settings), MODEL_KEY, LABEL, SCORE
    )
    return ScoreRanking(stage(counts), MODEL_KEY).roc_curve_on_grid(PLOT_INTERVALS)


def roc_auc_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each model's cumulative ROC-AUC by day, cheaply enough for a dashboard.

    Returns one row per model and scoring date, with exact cumulative class counts and an estimate
    accurate to within 0.005.
    """
    predictions = _read_predictions(spark, data_dir, settings).withColumn(
        "score_date", col("scored_at").cast("date")
    )
    return score_sketches.cumulative_roc_auc(
        predictions, MODEL_KEY, "score_date", LABEL, SCORE
    )


def performance_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check every registered model against the minimum ROC-AUC and accuracy.

    Models without valid predictions are included and fail the check.
    """
    registry = Workspace(spark, data_dir, settings).read("model_versions")
    meets_min_roc_auc = is_true(col("roc_auc") >= settings.gates.min_roc_auc)
    meets_min_accuracy = is_true(col("accuracy") >= settings.gates.min_accuracy)
    return registry.join(
        _build_ranking(spark, data_dir, settings).summary(), MODEL_KEY, "left"
    ).select(
        *MODEL_KEY,
        "stage",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        "roc_auc",
        "accuracy",
        meets_min_roc_auc.alias("roc_auc_pass"),
        meets_min_accuracy.alias("accuracy_pass"),
        (meets_min_roc_auc & meets_min_accuracy).alias("passed"),
    )


def performance_by_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each model's metrics for recent days with the preceding weeks and flag degradation.

    Returns one row per model and window. Windows are anchored to the latest date in the log, not
    the current date.
    """
    workspace = Workspace(spark, data_dir, settings)
    group_keys = [*MODEL_KEY, "window_name"]
    recent = tag_latest_windows(
        workspace.read("predictions"), "scored_at", settings.drift, "window_name"
    )
    summary = ScoreRanking.of(recent, group_keys, LABEL, SCORE).summary()
    report = summary.select(
        *group_keys,
        *["n_rows", "accuracy", "weighted_f1", "roc_auc", "average_precision"],
        metrics.is_degraded(settings.gates.alert_below).alias("alert"),
    )
    return workspace.report("performance", report)


def prediction_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect drift between each model's recent and earlier scores, without requiring labels.

    Returns one row per model with the distances between the two windows used by
    :func:`performance_by_window`. Both labelled and unlabelled rows are included.
    """
    predictions = _read_predictions(spark, data_dir, settings)
    recent = tag_latest_windows(predictions, "scored_at", settings.drift, "side")
    counts = tally(
        recent.filter(metrics.is_probability(SCORE)), [SCORE], by=[*MODEL_KEY, "side"]
    )
    reference, current = (
        counts.filter(col("side") == side) for side in ("reference", "current")
    )
    stats = two_sample.compare(
        stage(two_sample.align_tallies(reference, current, by=MODEL_KEY)), MODEL_KEY
    )
    distances = stats.select(
        *MODEL_KEY,
        *two_sample.COUNT_COLUMNS,
        col("ks").alias("ks_statistic"),
        col("normed_wasserstein").alias("normed_distance"),
    )
    return with_drift_flag(distances, "normed_distance", settings.drift)


def auc_by_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the stability of each model's ROC-AUC across input batches.

    Returns one row per model and batch, with the mean and population standard deviation across the
    model's batches. A contact that appears in several batches is counted once in each.
    """
    workspace = Workspace(spark, data_dir, settings)
    key = settings.roles.key
    scored = metrics.outcomes(
        workspace.read("predictions"), [key, *MODEL_KEY], LABEL, SCORE
    )
    feed = workspace.read("current_contacts")
    batch_auc = stage(roc_auc_by_membership(scored, feed, key, "batch_id", MODEL_KEY))
    auc_stats = batch_auc.groupBy(*MODEL_KEY).agg(
        avg("roc_auc").alias("mean_auc"), stddev_pop("roc_auc").alias("std_auc")
    )
    return LookupTable(auc_stats, MODEL_KEY).join(batch_auc)


def ensemble_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average the models' latest logged probabilities into one prediction per contact.

    Labels are ignored. Each contact's average includes only the models that scored it.
    """
    key = settings.roles.key
    valid_predictions = _read_predictions(spark, data_dir, settings).filter(
        metrics.is_probability(SCORE)
    )
    return (
        get_latest_predictions(valid_predictions, key)
        .groupBy(key)
        .agg(count("*").alias("n_models"), avg(SCORE).alias("probability"))
    )


def _read_predictions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return Workspace(spark, data_dir, settings).read("predictions")


def _build_ranking(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ScoreRanking:
    return ScoreRanking.of(
        _read_predictions(spark, data_dir, settings), MODEL_KEY, LABEL, SCORE
    )


def _confusion_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    scored = metrics.outcomes(
        _read_predictions(spark, data_dir, settings), MODEL_KEY, LABEL, SCORE
    )
    return metrics.confusion_counts(scored, MODEL_KEY)
