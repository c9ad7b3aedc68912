"""Sketch estimates stay within their documented error bounds on adversarial data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallywatch import Roles, Settings
from tallywatch.plans import drift_reports, evaluation, exploration
from tallywatch.sources.workspace import Workspace
from tests import brute_force, made_up

NUM_ROWS = 40_000
ROLES = Roles(
    features={"smooth": "bigint", "spiked": "bigint"}, numerical=("smooth", "spiked")
)


def write_multi_file_tables(data_dir, **tables: pd.DataFrame) -> str:
    """Write each table as multiple files to exercise sketch merging across tasks."""
    for name, pdf in tables.items():
        parts = {
            f"{n}": pa.Table.from_pandas(pdf[n::3], preserve_index=False)
            for n in range(3)
        }
        made_up.write(data_dir / f"{name}.parquet", parts)
    return str(data_dir)


def days_from_start(days) -> np.ndarray:
    return (np.datetime64("2025-04-07") + np.asarray(days)).astype("datetime64[us]")


def contacts(seed: int, shift: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    days = rng.integers(0, 20, NUM_ROWS)
    return pd.DataFrame(
        {
            "contacted_at": days_from_start(days),
            "received_at": days_from_start(days // 5),
            "smooth": (rng.lognormal(12, 2, NUM_ROWS) * (1 + shift * days)).astype(
                np.int64
            ),
            "spiked": np.where(
                rng.random(NUM_ROWS) < 0.8,
                0,
                rng.integers(-999, 999 + 999 * shift, NUM_ROWS),
            ),
            "note": rng.choice(np.array([None, "", "a"], dtype=object), NUM_ROWS),
        }
    )


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("feed")
    return write_multi_file_tables(
        data_dir, train_contacts=contacts(0, 0), current_contacts=contacts(1, 1)
    )


@pytest.fixture(scope="module")
def log() -> pd.DataFrame:
    """Build predictions for models with spread, tied and near-equal scores, and one with one class.

    The first days have very few rows, with near-equal scores that rank the labels perfectly.
    """
    rng = np.random.default_rng(2)
    labels = np.r_[0, 1, 0, 1, rng.random(5996) < 0.3].astype(np.int32)
    days = np.r_[0, 1, 2, 2, rng.choice([3, 4, 9, 400], 5996, p=[0.01, 0.09, 0.4, 0.5])]
    scores = np.where(
        days < 3, 0.5 + labels * 1e-4, 0.7 * rng.random(6000) + 0.3 * labels
    )
    models = [
        (scores, labels),
        (scores.round(1), labels),
        (0.2 + scores * 1e-9, labels),
        (scores, 0 * labels),
    ]
    return pd.concat(
        pd.DataFrame(
            {
                "model_id": n,
                "scored_at": days_from_start(days),
                "y_pred_proba": p,
                "y_true": y,
            }
        )
        for n, (p, y) in enumerate(models)
    )


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory, log) -> str:
    return write_multi_file_tables(tmp_path_factory.mktemp("log"), predictions=log)


def assert_percentiles(estimates: pd.DataFrame, feed: pd.DataFrame, features) -> None:
    assert set(estimates.feature) == set(features)
    for feature, group in estimates.sort_values("pct").groupby("feature"):
        values = np.sort(feed[feature].dropna())
        rank = group.pct / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert group.pct.tolist() == list(range(1, 100))
        assert (
            group.estimate.is_monotonic_increasing and group.estimate.isin(values).all()
        )
        assert (group.n_values == len(values)).all()
        assert (
            np.searchsorted(values, group.estimate, "left") <= rank + tolerance
        ).all()
        assert (
            np.searchsorted(values, group.estimate, "right") >= rank - tolerance
        ).all()


def test_percentiles_on_large_input(spark, feed_dir):
    estimates = exploration.quantiles_approx(
        spark, feed_dir, Settings(roles=ROLES)
    ).toPandas()
    assert_percentiles(estimates, contacts(1, 1), ROLES.numerical)


def test_percentiles_on_small_edge_case_input(spark, awkward_dir):
    estimates = exploration.quantiles_approx(spark, awkward_dir).toPandas()
    feed = brute_force.read(awkward_dir, "current_contacts")
    assert_percentiles(estimates, feed, made_up.ROLES.numerical)


def test_percentiles_on_integers_beyond_double_precision(spark, tmp_path):
    feed = pd.DataFrame({"smooth": 2**62 + 2 * np.arange(300) + 1, "spiked": -(2**63)})
    data_dir = write_multi_file_tables(tmp_path, current_contacts=feed)
    estimates = exploration.quantiles_approx(
        spark, data_dir, Settings(roles=ROLES)
    ).toPandas()
    assert_percentiles(estimates, feed, ROLES.numerical)


@pytest.mark.parametrize("folder", ["feed_dir", "awkward_dir"])
def test_distinct_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    feed = brute_force.read(folder, "current_contacts")
    spans = {
        "all": feed,
        **dict(list(feed.groupby(feed.received_at.dt.strftime("%Y-%m-%d")))),
    }
    estimates = exploration.distinct_counts_approx(spark, folder).collect()
    assert len(estimates) == len(spans) * (len(feed.columns) - 2)
    for row in estimates:
        values = spans[row.span][row.column_name]
        assert row.n_values == values.count()
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05)


def test_cumulative_roc_auc(either, log, log_dir):
    estimates = evaluation.roc_auc_approx(either, log_dir).collect()
    assert len(estimates) == len(log.groupby(["model_id", "scored_at"]))
    for row in estimates:
        history = log[
            (log.model_id == row.model_id)
            & (log.scored_at <= pd.Timestamp(row.score_date))
        ]
        assert (row.n_positive, row.n_negative) == (
            (history.y_true == 1).sum(),
            (history.y_true == 0).sum(),
        )
        exact_auc = brute_force.roc_auc(history.y_true, history.y_pred_proba)
        assert row.roc_auc == pytest.approx(exact_auc, abs=0.005)


def test_downsampled_roc_curve_approximates_exact_curve(spark, log_dir):
    exact = (
        evaluation.roc_curve(spark, log_dir)
        .sort("point_no")
        .toPandas()
        .groupby("model_id")
    )
    downsampled = (
        evaluation.roc_curve_thinned(spark, log_dir).toPandas().sort_values("point_no")
    )
    assert set(downsampled.model_id) == {0, 1, 2}
    for model_id, points in downsampled.groupby("model_id"):
        curve = exact.get_group(model_id)
        assert points.fpr.tolist() == [n / 100 for n in range(101)]
        assert points.tpr.is_monotonic_increasing and points.tpr.iloc[-1] == 1
        assert (
            points.tpr >= np.interp(points.fpr - 0.005, curve.fpr, curve.tpr) - 0.005
        ).all()
        assert (
            points.tpr <= np.interp(points.fpr + 0.005, curve.fpr, curve.tpr) + 0.005
        ).all()


def test_weekly_drift_uses_stored_profiles_after_source_rows_expire(
    spark, feed_dir, tmp_path
):
    settings = Settings(roles=ROLES, output_dir=str(tmp_path / "output"))
    reference, feed = contacts(0, 0), contacts(1, 1)
    drift_reports.ks_drift_from_profiles(spark, feed_dir, settings)
    profiles_df = Workspace(spark, feed_dir, settings).table("profiles/daily").read()
    assert (
        profiles_df.groupBy("day", "feature").count().toPandas()["count"].max() <= 512
    )

    recent = feed[feed.contacted_at > "2025-04-22"]
    recent_dir = write_multi_file_tables(
        tmp_path, train_contacts=reference, current_contacts=recent
    )
    weekly_drift = drift_reports.ks_drift_from_profiles(
        spark, recent_dir, settings
    ).collect()
    assert len(weekly_drift) == 3 * 2
    for row in weekly_drift:
        week = feed[
            (feed.contacted_at - pd.Timestamp(row.week_start)).dt.days.between(0, 6)
        ]
        ks_statistic, _ = brute_force.ks_and_wasserstein(
            reference[row.feature], week[row.feature]
        )
        assert (row.week_start.weekday(), row.n_reference, row.n_current) == (
            0,
            NUM_ROWS,
            len(week),
        )
        assert row.statistic == pytest.approx(ks_statistic, abs=0.01)


def test_weekly_drift_without_reference_values(spark, awkward_dir):
    weekly_drift = drift_reports.ks_drift_from_profiles(spark, awkward_dir).toPandas()
    assert weekly_drift.statistic.isna().equals(weekly_drift.feature == "pdays")
    assert (weekly_drift.n_reference == 0).equals(weekly_drift.feature == "pdays")


@pytest.mark.parametrize(
    "job",
    [
        exploration.quantiles_approx,
        evaluation.roc_auc_approx,
        evaluation.roc_curve_thinned,
        drift_reports.ks_drift_from_profiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_empty_input_has_zero_distinct_counts(spark, empty_dir):
    counts = exploration.distinct_counts_approx(spark, empty_dir).collect()
    assert [row[1:] for row in counts] == [("all", 0, 0)] * 20
