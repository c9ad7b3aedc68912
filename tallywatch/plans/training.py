"""Jobs that train the classifier on the stored split or across cross-validation folds."""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    inline,
    lit,
    stddev_pop,
    struct,
)

from tallywatch.errors import NotFoundError
from tallywatch.functions.arithmetic import is_true
from tallywatch.functions.draws import RandomStream
from tallywatch.model import fitting
from tallywatch.model.classifier import Classifier, SavedClassifier, load, save
from tallywatch.operators import metrics, sampling
from tallywatch.operators.frames import fill_missing_combinations, from_records, union
from tallywatch.operators.staging import run_concurrently, stage, staging_scope
from tallywatch.plans.preparation import Split, resolve_split_source, get_or_build_split
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.tables import CommitStore
from tallywatch.sources.workspace import Workspace


class CrossValidationResult(NamedTuple):
    """The per-fold models, out-of-fold predictions and per-fold metrics."""

    classifiers: list[Classifier]
    scored: DataFrame
    folds: DataFrame


def train_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the classifier on the stored split, save it, and score the train and test sets.

    The split is built if it is missing or stale. Returns each labelled row's ``probability`` and
    ``predicted`` class, computed with the reloaded model.
    """
    workspace = Workspace(spark, data_dir, settings)
    split = get_or_build_split(workspace)
    scored_df = train(workspace, split).score(split.rows)
    return scored_df.select(
        *split.key, settings.roles.target, "split_name", "probability", "predicted"
    )


def best_iteration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train the classifier and report the validation metrics used to select its best iteration.

    Returns the validation ROC-AUC and log loss for each boosting round, with the best one flagged.
    """
    workspace = Workspace(spark, data_dir, settings)
    metadata = train(workspace, get_or_build_split(workspace)).training
    schema = "iteration int, validation_auc double, validation_loss double"
    is_best = col("iteration") == metadata["best_iteration"]
    rounds_df = from_records(spark, metadata["rounds"], schema).withColumn(
        "is_best", is_best
    )
    return workspace.report("boosting_rounds", rounds_df)


def cv_auc_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate the classifier and check that its ROC-AUC is high and stable enough.

    Returns each fold's ROC-AUC; the mean, standard deviation and ``passed`` repeat on every row.
    """
    workspace = Workspace(spark, data_dir, settings)
    gates = settings.gates
    options = settings.splitting
    result = _cross_validate(
        workspace, options.folds, settings.seed, options.best_round_per_fold
    )
    fold_metrics_df = result.folds.drop("best_iteration")
    passed = (col("mean_auc") >= gates.min_roc_auc) & (
        col("std_auc") <= gates.max_cv_std
    )
    return workspace.report(
        "cross_validation", fold_metrics_df.withColumn("passed", is_true(passed))
    )


def cv_ensemble_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model per fold and average their predictions for the unlabelled ``test_contacts``.

    Returns each model's probability and their mean. The per-fold ROC-AUC is written to
    ``reports/ensemble_folds``.
    """
    workspace = Workspace(spark, data_dir, settings)
    options = settings.splitting
    classifiers, _, fold_metrics_df = _cross_validate(
        workspace,
        options.ensemble_folds,
        options.ensemble_seed,
        options.best_round_per_fold,
    )
    workspace.report("ensemble_folds", fold_metrics_df)
    df = workspace.read("test_contacts")
    probability_cols = [
        f"probability_{fold}" for fold in range(1, len(classifiers) + 1)
    ]
    for name, classifier in zip(probability_cols, classifiers):
        df = classifier.score(df).withColumnRenamed("probability", name)
    mean_probability = sum(map(col, probability_cols)) / len(probability_cols)
    return df.select(
        settings.roles.key, *probability_cols, mean_probability.alias("probability")
    )


def cv_out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return out-of-fold scores for all labelled rows, using each model's best iteration.

    Use these scores for calibration and stacking. Each fold's best iteration and ROC-AUC, plus the
    ROC-AUC mean and standard deviation, are written to ``reports/out_of_fold``.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    result = _cross_validate(
        workspace, settings.splitting.folds, settings.seed, choose_round=True
    )
    workspace.report("out_of_fold", result.folds)
    return result.scored.select(
        roles.key, roles.target, "fold", "best_iteration", "probability"
    )


@staging_scope()
def train(
    workspace: Workspace, split: Split, on_trial: bool = False
) -> SavedClassifier:
    """Fit a new model version, save it with its training metadata and reload it.

    The best iteration is selected on a holdout from the train set, to avoid test set leakage. The
    model is released for scoring unless ``on_trial`` marks it as a candidate pending evaluation.
    """
    settings = workspace.settings
    rng = RandomStream(split.key, workspace.settings.seed)
    classifier, round_metrics = _fit_to_best_round(split.part("train"), settings, rng)
    best_round = fitting.best_round(round_metrics)
    metadata = {
        "split_table": split.table,
        "split_version": split.commit.number,
        "n_train": split.summary["n_train"],
        "n_test": split.summary["n_test"],
        "n_features": len(classifier.features),
        "best_iteration": best_round.iteration,
        "best_score": best_round.validation_auc,
        "settings": {**asdict(settings.boosting), "seed": settings.seed},
    }
    store = get_model_store(workspace)
    commit = save(
        classifier, store, **metadata, rounds=[asdict(entry) for entry in round_metrics]
    )
    if not on_trial:
        release_model(workspace, commit.number)
    workspace.record("train", model=commit.folder.uri, **metadata)
    return load(store, commit.number)


def load_or_train_model(workspace: Workspace) -> SavedClassifier:
    """Load the latest model for the split table :func:`train_model` uses, to evaluate or explain.

    If none exists and ``train_if_missing`` is set, train one without releasing it for scoring.
    """
    store = get_model_store(workspace)
    source_table = resolve_split_source(workspace)
    for commit in store.versions():
        if commit.details["training"].get("split_table") == source_table:
            return load(store, commit.number)
    if not workspace.settings.train_if_missing:
        raise NotFoundError(
            f"there is no saved model in {store.folder}; run train_model first"
        )
    return train(workspace, get_or_build_split(workspace), on_trial=True)


def get_model_store(workspace: Workspace) -> CommitStore:
    """Return the store that holds every saved model version."""
    return CommitStore(workspace.output / "model")


def releases(workspace: Workspace) -> CommitStore:
    """Return the log of model versions released for scoring."""
    return CommitStore(workspace.output / "releases")


def release_model(workspace: Workspace, version: int) -> None:
    """Release a saved version of the model for scoring."""
    releases(workspace).commit(lambda _: {"version": version})


def _fit_to_best_round(
    df: DataFrame, settings: Settings, rng: RandomStream
) -> tuple[Classifier, list[fitting.RoundMetrics]]:
    """Fit with early stopping, selecting the best iteration on a stratified validation holdout."""
    validation_share = settings.splitting.validation_share
    split_df = sampling.stratified_split(
        df, settings.roles.target, rng.fork("validation"), validation_share
    )
    train_df, validation_df = (
        split_df.filter(col("split_name") == name) for name in ("train", "test")
    )
    return fitting.fit_with_early_stopping(
        train_df, validation_df, settings.roles, settings.boosting, rng
    )


def _cross_validate(
    workspace: Workspace, n_folds: int, seed: int, choose_round: bool
) -> CrossValidationResult:
    """Train one model per fold concurrently and evaluate each on its held-out fold."""
    settings = workspace.settings
    roles = workspace.settings.roles
    rng = RandomStream([roles.key], seed)
    fold_ids = range(1, n_folds + 1)
    df = sampling.stratified_folds(
        workspace.read("train_contacts"), roles.target, rng, n_folds
    )
    counts_df = (
        None
        if choose_round
        else stage(fitting.category_counts(df, roles, rng, ["fold"]))
    )

    def fit_and_score_fold(fold: int) -> tuple[Classifier, DataFrame]:
        is_train = col("fold") != fold
        if choose_round:
            classifier, _ = _fit_to_best_round(df.filter(is_train), settings, rng)
        else:
            classifier = fitting.fit(
                df.filter(is_train),
                roles,
                settings.boosting,
                rng,
                counts_df.filter(is_train),
            )
        last_round = lit(classifier.trees.getNumTrees - 1).alias("best_iteration")
        scored_df = classifier.score(df.filter(~is_train))
        scored_df = scored_df.select(
            roles.key, roles.target, "fold", last_round, "probability"
        )
        return classifier, stage(scored_df)

    classifiers, fold_dfs = zip(
        *run_concurrently(workspace.spark, fit_and_score_fold, fold_ids).values()
    )
    scored_df = union(fold_dfs)
    group_cols = ["fold", "best_iteration"]
    count_cols = ["n_rows", "n_positive"]
    summary_df = metrics.ScoreRanking.of(
        scored_df, group_cols, roles.target, "probability"
    ).summary()
    overall_df = fill_missing_combinations(summary_df, count_cols, fold=fold_ids).agg(
        collect_list(struct(*group_cols, *count_cols, "roc_auc")).alias("folds"),
        F.sum("n_rows").alias("n_total"),
        avg("roc_auc").alias("mean_auc"),
        stddev_pop("roc_auc").alias("std_auc"),
    )
    report_df = overall_df.select("*", inline("folds"))
    report_df = report_df.select(
        *group_cols, *count_cols, "n_total", "roc_auc", "mean_auc", "std_auc"
    )
    return CrossValidationResult(list(classifiers), scored_df, report_df)
