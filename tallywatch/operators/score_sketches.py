"""Approximate ranking metrics with bounded error, computed without shuffling raw scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    least,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tallywatch.operators.metrics import is_evaluable, score_tally
from tallywatch.operators.sketches import Kll, approximate_tally

_SKETCH_POINTS = 1024
_POINTS_PER_CLASS = 512
_SCORE_KLL = Kll("double", k=4096)


def approximate_score_tally(
    df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Build a bounded-size score tally per group, with both classes' rates accurate to 0.0014."""
    evaluable_df = df.filter(is_evaluable(label_col, score_col))
    tally_df = approximate_tally(
        evaluable_df, [score_col], _SKETCH_POINTS, [*by, label_col]
    )
    positives = col("n") * col(label_col).cast("int")
    class_counts_df = tally_df.select(
        *by,
        col("number").alias("score"),
        positives.alias("positives"),
        (col("n") - positives).alias("negatives"),
    )
    return score_tally(class_counts_df, by)


def cumulative_roc_auc(
    df: DataFrame, by: Sequence[str], day_col: str, label_col: str, score_col: str
) -> DataFrame:
    """Compute cumulative ROC-AUC (within 0.005) and exact class counts per group and day.

    Scores are sketched per day and class, and the sketches are merged over a cumulative window. The
    estimate is the exact ROC-AUC of 512 evenly spaced quantiles per class, which approximate its
    distribution within ``1 / 1024``. Only sketches are shuffled.
    """
    evaluable_df = df.filter(is_evaluable(label_col, score_col))
    scores_df = evaluable_df.select(
        *by, day_col, label_col, (col(score_col) + 0.0).alias("score")
    )
    window = Window.partitionBy(*by).orderBy(day_col)

    def cumulative_sketch(label: int) -> Column:
        return _SCORE_KLL.merged(when(col(label_col) == label, col("sketch"))).over(
            window
        )

    daily_df = (
        _SCORE_KLL.by_group(scores_df, ["score"], [*by, day_col, label_col])
        .withColumns(
            {"positives": cumulative_sketch(1), "negatives": cumulative_sketch(0)}
        )
        .withColumn("is_first", row_number().over(window) == rank().over(window))
        .filter("is_first")
    )
    class_sizes = _SCORE_KLL.size("positives"), _SCORE_KLL.size("negatives")
    probabilities = [
        (index + 0.5) / _POINTS_PER_CLASS for index in range(_POINTS_PER_CLASS)
    ]
    estimate = _auc_from_quantiles(
        *(
            _SCORE_KLL.quantiles(name, probabilities)
            for name in ("positives", "negatives")
        )
    )
    return daily_df.select(
        *by,
        day_col,
        class_sizes[0].alias("n_positive"),
        class_sizes[1].alias("n_negative"),
        when(least(*class_sizes) > 0, estimate).alias("roc_auc"),
    )


def _auc_from_quantiles(positives: Column, negatives: Column) -> Column:
    """Return the fraction of quantile pairs where the positive is higher, counting ties as half.

    Each negative appears twice in the sorted array, before and after any equal positives. Each
    positive then contributes the number of negative entries that precede it.
    """

    def tag_scores(scores: Column, tiebreaker: int) -> Column:
        return transform(
            scores, lambda x: struct(x.alias("score"), lit(tiebreaker).alias("turn"))
        )

    def update_counts(acc: Column, entry: Column) -> Column:
        negatives_seen, pair_count = acc[0], acc[1]
        when_positive = when(
            entry["turn"] == 1, array(negatives_seen, pair_count + negatives_seen)
        )
        return when_positive.otherwise(array(negatives_seen + 1, pair_count))

    entries = concat(
        tag_scores(negatives, 0), tag_scores(positives, 1), tag_scores(negatives, 2)
    )
    pair_count = aggregate(sort_array(entries), lit([0, 0]), update_counts)[1]
    return pair_count / (2 * _POINTS_PER_CLASS**2)
