"""Tests for classifier training, scoring, holdout evaluation and cross-validation."""

from __future__ import annotations

import itertools
import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from tallywatch import Roles, Settings
from tallywatch.errors import NotFoundError
from tallywatch.functions.draws import RandomStream
from tallywatch.model import fitting
from tallywatch.model.classifier import load, save
from tallywatch.model.fitting import RoundMetrics
from tallywatch.plans import deployment, preparation, training
from tallywatch.settings import BoostingSettings, SplitSettings
from tallywatch.sources.locations import Location
from tallywatch.sources.tables import CommitStore
from tallywatch.sources.workspace import Workspace
from tests import made_up
from tests.brute_force import read, roc_auc

DRAWS = RandomStream(["id"], seed=42)
TOY_ROLES = Roles(features={"a": "bigint", "b": "bigint", "c": "bigint"}, numerical=())


@pytest.fixture(scope="module")
def trained(tmp_path_factory) -> Settings:
    """Return settings for the output directory where the ``scores`` fixture saves its model."""
    return Settings(
        output_dir=str(tmp_path_factory.mktemp("trained")), train_if_missing=False
    )


@pytest.fixture(scope="module")
def scores(spark, medium_dir, trained) -> pd.DataFrame:
    return training.train_model(spark, medium_dir, trained).toPandas().set_index("id")


@pytest.fixture(scope="module")
def held_out(scores) -> pd.DataFrame:
    return scores[scores.split_name == "test"]


def make_toy_df(spark, n_rows: int = 1500, seed: int = 0):
    rng = np.random.default_rng(seed)
    a, b, c = rng.integers(0, 4, (3, n_rows))
    y = (rng.random(n_rows) < 0.1 + 0.15 * a + 0.3 * (b == c) + 0.04 * b).astype(int)
    return made_up.make_df(spark, id=np.arange(n_rows), a=a, b=b, c=c, y=y)


def save_and_reload(classifier, spark, model_dir):
    store = CommitStore(Location(spark, str(model_dir)))
    save(classifier, store)
    return load(store)


def test_holdout_auc_exceeds_threshold(scores, held_out):
    assert len(held_out) == math.ceil(len(scores) / 5)
    assert roc_auc(held_out.y, held_out.probability) > 0.8
    assert scores.probability.between(0, 1).all()
    assert (scores.predicted == (scores.probability > 0.5)).all()


def test_edge_case_scores_match_across_query_plans(
    spark, cramped, awkward_dir, trained, scores
):
    default_scores, shuffle_scores = (
        deployment.batch_scoring(session, awkward_dir, trained)
        .sort("id", "received_at")
        .toArrow()
        for session in (spark, cramped)
    )
    assert (
        default_scores.num_rows == made_up.awkward_tables()["current_contacts"].num_rows
    )
    assert default_scores["probability"].null_count == 0 and default_scores.equals(
        shuffle_scores
    )


def test_batch_scoring_auc_exceeds_threshold(spark, small_dir, trained, scores):
    predictions = deployment.batch_scoring(spark, small_dir, trained).toPandas()
    assert roc_auc(predictions.y, predictions.probability) > 0.7


def test_scoring_raises_without_saved_model(spark, small_dir, settings):
    with pytest.raises(NotFoundError, match="no saved model"):
        deployment.batch_scoring(
            spark, small_dir, replace(settings, train_if_missing=False)
        )


def test_cross_validation(spark, medium_dir):
    folds = training.cv_auc_gate(spark, medium_dir).toPandas()
    assert (
        sorted(folds.fold) == [1, 2, 3, 4, 5]
        and (folds.n_total == folds.n_rows.sum()).all()
    )
    assert np.ptp(folds.n_rows) <= 1 and np.ptp(folds.n_positive) <= 1
    assert folds.mean_auc.tolist() == pytest.approx([folds.roc_auc.mean()] * 5)
    assert folds.std_auc.tolist() == pytest.approx([folds.roc_auc.std(ddof=0)] * 5)
    assert folds.passed.all()


def test_cross_validation_has_no_target_leakage(spark, tmp_path):
    noise_df = make_toy_df(spark).withColumns(
        {"c": col("id"), "y": pmod(F.hash("id"), lit(2))}
    )
    data_dir = made_up.write(tmp_path, {"train_contacts": noise_df.toArrow()})
    settings = Settings(
        roles=TOY_ROLES,
        boosting=BoostingSettings(rounds=1),
        splitting=SplitSettings(folds=2),
    )
    result = training.cv_auc_gate(spark, data_dir, settings).first()
    assert result.mean_auc == pytest.approx(0.5, abs=0.06) and not result.passed


def test_cv_ensemble_predicts_delayed_labels(spark, medium_dir):
    predictions = (
        training.cv_ensemble_predictions(spark, medium_dir).toPandas().set_index("id")
    )
    assert len(predictions) == len(read(medium_dir, "test_contacts"))
    assert not predictions.probability_1.equals(predictions.probability_2)
    np.testing.assert_allclose(
        2 * predictions.probability,
        predictions.probability_1 + predictions.probability_2,
    )
    labels = (
        read(medium_dir, "outcomes").sort_values("reported_at").groupby("id").y.last()
    )
    assert roc_auc(labels.reindex(predictions.index), predictions.probability) > 0.8


def test_iteration_report_flags_best_round(spark, small_dir, settings):
    rounds = (
        training.best_iteration(spark, small_dir, settings).sort("iteration").toPandas()
    )
    best = rounds.validation_auc.idxmax()
    assert rounds.is_best.tolist() == [n == best for n in range(5)]
    assert (
        training.load_or_train_model(
            Workspace(spark, small_dir, settings)
        ).trees.getNumTrees
        == best + 1
    )


def test_early_stopping_patience_counts_from_best_round_so_far():
    history = [
        RoundMetrics(n, auc, 0.5)
        for n, auc in enumerate([0.6, 0.5, 0.7, 0.7, 0.6, 0.9])
    ]
    assert [fitting.stopping_round(history, patience) for patience in (1, 2, 3)] == [
        1,
        4,
        None,
    ]
    assert fitting.best_round(history[:5]).iteration == 2


def test_model_does_not_depend_on_row_order(spark):
    df = make_toy_df(spark, 30_000).withColumn("c", col("id") % 500)
    original_trees, reordered_trees = (
        fitting.fit(
            train_df, TOY_ROLES, BoostingSettings(rounds=1), DRAWS
        ).trees.toDebugString.split("\n")[1:]
        for train_df in (df, df.orderBy(desc("id")).repartition(3))
    )
    assert original_trees == reordered_trees


def test_per_round_evaluation_avoids_shuffle_and_second_feature_matrix(
    spark, monkeypatch, capsys
):
    layout_calls = []
    original_fixed_layout = fitting._fixed_layout
    monkeypatch.setattr(
        fitting,
        "_fixed_layout",
        lambda *args: layout_calls.append(1) or original_fixed_layout(*args),
    )
    df = make_toy_df(spark)
    boosting = BoostingSettings(rounds=3, depth=1, patience=1, learning_rate=0.9)
    classifier, history = fitting.fit_with_early_stopping(
        df, df, TOY_ROLES, boosting, DRAWS
    )
    assert len(history) == 3 and len(layout_calls) == 1
    fitting.scores_by_round(classifier, df, "y").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_out_of_fold_scores_match_their_fold_report(spark, medium_dir, settings):
    settings = replace(settings, splitting=SplitSettings(folds=3))
    oof_scores = (
        training.cv_out_of_fold_scores(spark, medium_dir, settings)
        .sort("id")
        .toPandas()
    )
    fold_assignments = (
        preparation.stratified_kfold(spark, medium_dir, settings).sort("id").toPandas()
    )
    assert (
        oof_scores[["id", "y", "fold"]].equals(fold_assignments)
        and oof_scores.probability.between(0, 1).all()
    )
    report = (
        Workspace(spark, medium_dir, settings)
        .table("reports/out_of_fold")
        .read()
        .collect()
    )
    assert len(report) == 3 and 0.75 < report[0].mean_auc < 0.95
    for entry in report:
        fold_scores = oof_scores[oof_scores.fold == entry.fold]
        assert (
            set(fold_scores.best_iteration) == {entry.best_iteration} <= set(range(5))
        )
        assert entry.roc_auc == pytest.approx(
            roc_auc(fold_scores.y, fold_scores.probability)
        )
