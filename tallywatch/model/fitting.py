"""Classifier training and early stopping."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, posexplode, transform, when

from tallywatch.errors import InvalidInputError
from tallywatch.functions.arithmetic import running_sums, total
from tallywatch.functions.constants import collection_literal
from tallywatch.functions.draws import RandomStream
from tallywatch.model.classifier import ENCODED_COL, VECTOR_COL, Classifier
from tallywatch.operators.dictionary import CategoryDictionary
from tallywatch.operators.encoding import smoothed_rate, target_counts
from tallywatch.operators.features import MANY_NO, filter_labelled, with_many_no
from tallywatch.operators.metrics import ScoreRanking
from tallywatch.operators.staging import stage
from tallywatch.roles import Roles
from tallywatch.settings import BoostingSettings

_ENCODING_FOLDS = 5
_MAX_PARTITION_ROWS = 5_000_000


@dataclass(frozen=True)
class RoundMetrics:
    """Validation metrics for the ensemble of the first ``iteration + 1`` trees."""

    iteration: int
    validation_auc: float | None
    validation_loss: float


def category_counts(
    df: DataFrame, roles: Roles, rng: RandomStream, by: Sequence[str] = ()
) -> DataFrame:
    """Compute target-encoding counts for :func:`fit`, reusable across subsets of one table."""
    df, features = _prepare_training_data(df, roles, rng)
    return target_counts(df, features, roles.target, by=[*by, "_fold"])


def fit(
    df: DataFrame,
    roles: Roles,
    boosting: BoostingSettings,
    rng: RandomStream,
    counts: DataFrame | None = None,
) -> Classifier:
    """Fit the classifier on labelled rows, treating all features and ``many_no`` as categorical.

    Encoding a row with a rate that includes its own label would leak the target. Training
    therefore uses 5-fold out-of-fold target encoding, which excludes the row's own fold.
    """
    return _make_trainer(df, roles, boosting, rng, counts)(boosting.rounds)


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    roles: Roles,
    boosting: BoostingSettings,
    rng: RandomStream,
) -> tuple[Classifier, list[RoundMetrics]]:
    """Fit the classifier and truncate it at the round with the best validation ROC-AUC.

    Training stops after ``patience`` rounds without improvement. Spark ML cannot resume training,
    so the model is refitted with double the rounds until that happens, for a total of twice the
    cost of the final fit. The training data is counted and encoded only once.
    """
    fit_rounds = _make_trainer(train_df, roles, boosting, rng)
    rounds = min(boosting.rounds, 2 * boosting.patience)
    while True:
        classifier = fit_rounds(rounds)
        history = evaluate_rounds(classifier, validation_df, roles.target)
        stop_iteration = stopping_round(history, boosting.patience)
        if stop_iteration is not None or rounds == boosting.rounds:
            break
        rounds = min(boosting.rounds, 2 * rounds)
    history = history if stop_iteration is None else history[: stop_iteration + 1]
    best_model = _truncate_ensemble(
        train_df.sparkSession, classifier.trees, best_round(history).iteration + 1
    )
    return replace(classifier, trees=best_model), history


def evaluate_rounds(
    classifier: Classifier, df: DataFrame, target: str
) -> list[RoundMetrics]:
    """Compute the exact ROC-AUC and log loss after each round in a single scoring pass."""
    scored_df = scores_by_round(classifier, df, target)
    summary_df = ScoreRanking.of(
        scored_df, ["iteration"], target, "probability"
    ).summary()
    metric_rows = summary_df.select("iteration", "roc_auc", "log_loss").collect()
    return [RoundMetrics(*row) for row in sorted(metric_rows)]


def scores_by_round(classifier: Classifier, df: DataFrame, target: str) -> DataFrame:
    """Return each row's target and predicted ``probability`` after each ``iteration``."""
    leaf_values = collection_literal(
        _leaf_log_odds(classifier.trees), "array<array<double>>"
    )
    leaves_df = classifier.apply_trees(classifier.encode(df), leafCol="_leaves")
    leaves = vector_to_array("_leaves").cast("array<int>")
    log_odds = running_sums(
        transform(leaves, lambda leaf, tree: leaf_values[tree][leaf]), "double"
    )
    rounds_df = leaves_df.select(
        target, posexplode(log_odds).alias("iteration", "log_odds")
    )
    return rounds_df.withColumn("probability", 1 / (1 + exp(-col("log_odds"))))


def best_round(history: Sequence[RoundMetrics]) -> RoundMetrics:
    """Return the earliest round with the highest validation ROC-AUC."""
    return max(history, key=lambda metrics: metrics.validation_auc or 0.0)


def stopping_round(history: Sequence[RoundMetrics], patience: int) -> int | None:
    """Return the first iteration that reaches ``patience`` rounds without improvement, or None."""
    best = history[0]
    for metrics in history:
        best = best_round([best, metrics])
        if metrics.iteration - best.iteration >= patience:
            return metrics.iteration
    return None


def _prepare_training_data(
    df: DataFrame, roles: Roles, rng: RandomStream
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return labelled rows with ``many_no`` and an encoding fold, plus the available features."""
    df, encoding_rng = with_many_no(
        filter_labelled(df, roles.target), roles.flags
    ), rng.fork("encoding")
    features = (*(name for name in roles.features if name in df.columns), MANY_NO)
    fold = encoding_rng.below(_ENCODING_FOLDS).cast("int")
    return df.withColumns({"_draw": encoding_rng.bits(), "_fold": fold}), features


def _make_trainer(
    df: DataFrame,
    roles: Roles,
    boosting: BoostingSettings,
    rng: RandomStream,
    counts: DataFrame | None = None,
) -> Callable[[int], Classifier]:
    """Encode the training data and return a function that fits a given number of rounds."""
    fold_counts_df = stage(
        _pivot_by_fold(category_counts(df, roles, rng) if counts is None else counts)
    )
    # Every row has one of the four many_no values, so their counts sum to the overall totals.
    many_no_counts = fold_counts_df.filter(col("feature") == MANY_NO).collect()
    n_rows = sum(sum(row.sizes) for row in many_no_counts)
    if n_rows == 0:
        raise InvalidInputError("there are no labelled rows to train on")
    prior = sum(sum(row.positives) for row in many_no_counts) / n_rows

    def target_rate(excluded_fold: int | None = None) -> Column:
        folds = [fold for fold in range(_ENCODING_FOLDS) if fold != excluded_fold]
        sums = [
            " + ".join(f"{name}[{fold}]" for fold in folds)
            for name in ("positives", "sizes")
        ]
        return smoothed_rate(*map(expr, sums), prior, boosting.prior_weight)

    df, features = _prepare_training_data(df, roles, rng)
    oof_rates = array(*map(target_rate, range(_ENCODING_FOLDS)))
    oof_lookup = CategoryDictionary(fold_counts_df.withColumn("entry", oof_rates))
    rates_df = oof_lookup.look_up(df, features, "_rates")
    feature_rates = array(*[f"{name}_rates" for name in features])
    encoded = transform(feature_rates, lambda fold_rates: fold_rates[col("_fold")])
    train_df = _fixed_layout(
        rates_df.select("_draw", roles.target, encoded.alias(ENCODED_COL)), n_rows
    )
    rates = CategoryDictionary(
        fold_counts_df.withColumn("entry", target_rate()), prior, oof_lookup.sizes
    )

    def fit_rounds(rounds: int) -> Classifier:
        trees = GBTClassifier(
            featuresCol=VECTOR_COL,
            labelCol=roles.target,
            maxIter=rounds,
            maxDepth=boosting.depth,
            stepSize=boosting.learning_rate,
            minInstancesPerNode=boosting.min_leaf_rows,
            seed=rng.seed,
        ).fit(train_df.withColumn(VECTOR_COL, array_to_vector(ENCODED_COL)))
        return Classifier(features, roles.flags, rates, trees)

    return fit_rounds


def _pivot_by_fold(counts: DataFrame) -> DataFrame:
    """Pivot each category's counts into ``positives`` and ``sizes`` arrays indexed by fold."""

    def sum_by_fold(count: str) -> Column:
        folds = range(_ENCODING_FOLDS)
        return array(*[total(when(col("_fold") == fold, col(count))) for fold in folds])

    return counts.groupBy("feature", "text").agg(
        sum_by_fold("_positives").alias("positives"),
        sum_by_fold("_size").alias("sizes"),
    )


def _fixed_layout(matrix: DataFrame, size: int) -> DataFrame:
    """Repartition and sort the training data deterministically by row key, then checkpoint it.

    Spark ML samples candidate splits per partition, so a deterministic layout makes the model
    independent of input order and cluster configuration. The checkpoint also avoids re-encoding
    the rows on each training pass or task retry.
    """
    # Each pass has per-partition overhead, so the partition count initially grows as sqrt(size).
    n_partitions = math.ceil(max(math.sqrt(size) / 50, size / _MAX_PARTITION_ROWS))
    sorted_df = matrix.repartition(n_partitions, "_draw").sortWithinPartitions("_draw")
    return sorted_df.drop("_draw").checkpoint()


def _leaf_log_odds(trees: GBTClassificationModel) -> list[list[float]]:
    """Return each leaf's log-odds contribution, indexed by tree and leaf."""

    def iter_leaf_values(node) -> Iterator[float]:
        if node.numDescendants() == 0:
            yield node.prediction()
        else:
            yield from iter_leaf_values(node.leftChild())
            yield from iter_leaf_values(node.rightChild())

    return [
        [2 * weight * value for value in iter_leaf_values(tree.rootNode())]
        for weight, tree in zip(trees.treeWeights, trees._java_obj.trees(), strict=True)
    ]


def _truncate_ensemble(
    spark: SparkSession, trees: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Keep the first ``count`` trees. The required constructor exists only on the JVM class."""
    if count == trees.getNumTrees:
        return trees
    java_model = trees._java_obj
    constructor = getattr(
        spark._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    truncated = constructor(
        java_model.uid(), java_model.trees()[:count], java_model.treeWeights()[:count]
    )
    return GBTClassificationModel(truncated)
