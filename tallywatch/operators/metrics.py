"""Exact classification metrics and curves, for any number of models or other groups at once.

The inputs are *outcomes*: rows with a ``score`` and the counts of ``positives`` and ``negatives``
with that score. :func:`outcomes` builds these from scored rows, and :func:`score_tally` aggregates
them to one row per distinct score, so ties are handled before sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from tallywatch.functions.arithmetic import (
    is_true,
    integers_between,
    floor_divide,
    safe_divide,
    total,
)
from tallywatch.operators.ordered import running_totals
from tallywatch.operators.staging import stage

DECISION_THRESHOLD = 0.5
# The cells of the confusion matrix, by true and predicted class.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
WEIGHTED_METRICS = ("weighted_precision", "weighted_recall", "weighted_f1")


def is_probability(score_col: str) -> Column:
    """Return whether a logged score is between 0 and 1. Null and NaN do not qualify."""
    return col(score_col).between(0.0, 1.0)


def is_evaluable(label_col: str, score_col: str) -> Column:
    """Return whether a row has a label of 0 or 1 and a score that is a valid probability."""
    return col(label_col).isin(0, 1) & is_probability(score_col)


def predicted_class(score_col: str) -> Column:
    """Return 1 if the score is above the decision threshold, else 0."""
    return (col(score_col) > DECISION_THRESHOLD).cast("int")


def outcomes(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Filter to evaluable rows and convert them to outcomes."""
    label = col(label_col).cast("int")
    return df.filter(is_evaluable(label_col, score_col)).select(
        *by,
        col(score_col).alias("score"),
        label.alias("positives"),
        (1 - label).alias("negatives"),
    )


def score_tally(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate outcomes to one row per group and distinct score."""
    return scored.groupBy(*by, "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and their derived metrics for each group."""
    return _with_class_metrics(scored.groupBy(*by).agg(*_confusion_aggregates()))


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to long format, with four rows per group."""
    cells = [
        struct(
            lit(y_true).alias("y_true"),
            lit(y_pred).alias("y_pred"),
            col(name).alias("n_rows"),
        )
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, inline(array(*cells)))


def roc_auc() -> Column:
    """Return the ROC-AUC aggregate over outcomes with running totals in descending score order.

    A positive-negative pair counts as 1 if the positive scores higher, and as 0.5 if they tie.
    """
    doubled_concordant_pairs = (2.0 * col("positives_upto") - col("positives")) * col(
        "negatives"
    )
    return safe_divide(
        F.sum(doubled_concordant_pairs), 2.0 * F.sum("positives") * F.sum("negatives")
    )


def is_degraded(alert_threshold: float) -> Column:
    """Return whether a summary's accuracy or ROC-AUC, if defined, is below the alert threshold."""
    return is_true(least("accuracy", "roc_auc") < alert_threshold)


class ScoreRanking:
    """Per-group running totals of staged score counts, in descending score order."""

    def __init__(self, counts: DataFrame, by: Sequence[str]):
        self.by = list(by)
        self.steps = running_totals(
            counts.withColumns({"descending": -col("score"), "point": lit(1)}),
            by,
            ["descending"],
            ["positives", "negatives", "point"],
        )

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], label_col: str, score_col: str
    ) -> ScoreRanking:
        """Build a ranking from each group's evaluable rows."""
        return cls(stage(score_tally(outcomes(df, by, label_col, score_col), by)), by)

    def summary(self) -> DataFrame:
        """Return :func:`confusion_counts` plus ``roc_auc``, ``average_precision`` and ``log_loss``."""
        tp = col("positives_upto")
        fp = col("negatives_upto")
        score = col("score")
        precision_term = col("positives") * (tp / (tp + fp))
        log_loss_term = -sum(
            col(count_col) * log(greatest(probability, lit(1e-15)))
            for count_col, probability in (
                ("positives", score),
                ("negatives", 1 - score),
            )
        )
        totals_df = self.steps.groupBy(*self.by).agg(
            *_confusion_aggregates(),
            roc_auc().alias("roc_auc"),
            safe_divide(F.sum(precision_term), F.sum("positives")).alias(
                "average_precision"
            ),
            safe_divide(
                F.sum(log_loss_term), F.sum("positives") + F.sum("negatives")
            ).alias("log_loss"),
        )
        return _with_class_metrics(totals_df)

    def roc_curve(self) -> DataFrame:
        """Return every point of each group's ROC curve, including the origin."""
        return self._points().select(
            *self.by,
            "point_no",
            "threshold",
            "tp",
            "fp",
            safe_divide("tp", "positives_total").alias("tpr"),
            safe_divide("fp", "negatives_total").alias("fpr"),
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return each group's full precision-recall curve, starting at precision 1 and recall 0."""
        predicted_positives = col("tp") + col("fp")
        is_first_point = col("point_no") == 0
        return self._points().select(
            *self.by,
            "point_no",
            "threshold",
            predicted_positives.alias("n_flagged"),
            when(is_first_point, 1.0)
            .otherwise(safe_divide("tp", predicted_positives))
            .alias("precision_at"),
            when(is_first_point, 0.0)
            .otherwise(safe_divide("tp", "positives_total"))
            .alias("recall_at"),
        )

    def roc_curve_on_grid(self, n_intervals: int) -> DataFrame:
        """Interpolate each group's ROC curve at evenly spaced false positive rates.

        Only groups with both classes are included. Each curve segment is exploded into the grid
        points that it spans.
        """
        negatives = col("negatives")
        total_negatives = col("negatives_total")
        fp = col("negatives_upto")
        grid_index = col("point_no")

        def ceil_to_grid_index(fp_count: Column) -> Column:
            return floor_divide(
                fp_count * n_intervals + total_negatives - 1, total_negatives
            ).cast("int")

        last_index = when(fp == total_negatives, n_intervals).otherwise(
            ceil_to_grid_index(fp) - 1
        )
        spanned_indices = explode(
            integers_between(ceil_to_grid_index(fp - negatives), last_index)
        )
        remaining_fraction = (fp * n_intervals - grid_index * total_negatives) / (
            negatives * n_intervals
        )
        tp = col("positives_upto") - col("positives") * remaining_fraction
        tpr = when(grid_index == n_intervals, 1.0).otherwise(
            tp / col("positives_total")
        )
        segments_df = self.steps.filter((negatives > 0) & (col("positives_total") > 0))
        return segments_df.withColumn("point_no", spanned_indices).select(
            *self.by,
            "point_no",
            (grid_index / n_intervals).alias("fpr"),
            tpr.alias("tpr"),
        )

    def _points(self) -> DataFrame:
        """Convert running totals to curve points. Each group's first row also emits the origin."""
        rank = col("point_upto")
        points_df = self.steps.withColumn(
            "point_no", explode(sequence(when(rank == 1, 0).otherwise(rank), rank))
        )
        has_threshold = col("point_no") > 0
        return points_df.withColumns(
            {
                "threshold": when(has_threshold, col("score")),
                "tp": when(has_threshold, col("positives_upto")).otherwise(0),
                "fp": when(has_threshold, col("negatives_upto")).otherwise(0),
            }
        )


def _confusion_aggregates() -> list[Column]:
    return [
        total(
            when(
                predicted_class("score") == y_pred,
                col("positives" if y_true else "negatives"),
            )
        ).alias(name)
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]


def _with_class_metrics(counts: DataFrame) -> DataFrame:
    """Add row counts, accuracy and support-weighted metrics. Undefined per-class values count as 0."""
    tn, fp, fn, tp = (col(name) for name in CONFUSION_CELLS)
    n_rows = tn + fp + fn + tp

    def average_by_support(
        metric_fn: Callable[[Column, Column, Column], Column],
    ) -> Column:
        class_counts = ((tp, tp + fn, tp + fp), (tn, tn + fp, tn + fn))
        weighted_terms = [
            support * coalesce(metric_fn(n_correct, support, n_pred), lit(0.0))
            for n_correct, support, n_pred in class_counts
        ]
        return safe_divide(sum(weighted_terms), n_rows)

    return counts.withColumns(
        {
            "n_rows": n_rows,
            "n_positive": tp + fn,
            "n_negative": tn + fp,
            "accuracy": safe_divide(tp + tn, n_rows),
            "weighted_precision": average_by_support(
                lambda n_correct, support, n_pred: safe_divide(n_correct, n_pred)
            ),
            "weighted_recall": safe_divide(tp + tn, n_rows),
            "weighted_f1": average_by_support(
                lambda n_correct, support, n_pred: safe_divide(
                    2 * n_correct, support + n_pred
                )
            ),
        }
    )
