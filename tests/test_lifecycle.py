"""Tests for the daily training run, from ingestion to validation, and for model promotion."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallywatch.errors import (
    InvalidInputError,
    NotFoundError,
    RunInProgressError,
    StageFailedError,
)
from tallywatch.operators import promotion
from tallywatch.plans import daily, datasets, deployment, training
from tallywatch.settings import BoostingSettings, GateSettings
from tallywatch.sources.lease import exclusive_run
from tallywatch.sources.workspace import Workspace
from tallywatch.streaming.scoring import stream_scoring
from tests import made_up
from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_sql


def test_failed_run_is_logged_and_next_run_resumes(
    spark, medium_dir, settings, monkeypatch
):
    settings = replace(settings, gates=GateSettings(min_roc_auc=0.999))
    with monkeypatch.context() as patch, pytest.raises(StageFailedError) as exc_info:
        patch.setattr(daily, "train", lambda *_, **__: 1 / 0)
        daily.daily_training_run(spark, medium_dir, settings)
    assert (exc_info.value.stage, exc_info.value.finished) == (
        "train",
        ["ingest", "transform"],
    )

    run = daily.daily_training_run(spark, medium_dir, settings).first()
    accepted = run_sql(SQL_STATEMENTS["ingest_train_files"], medium_dir).to_pandas()
    assert (run.n_ingested, run.n_labelled) == (
        len(accepted),
        accepted.y.isin([0, 1]).sum(),
    )
    assert run.n_test == run.n_labelled - run.n_train == math.ceil(run.n_labelled / 5)
    assert run.transform_status == "success_cached"
    assert run.roc_auc > 0.7 and not run.passed
    assert not training.releases(Workspace(spark, medium_dir, settings)).exists()

    run_log_df = (
        Workspace(spark, medium_dir, settings)
        .run_log()
        .where("job = 'daily_training_run'")
    )
    failed, resumed = (
        json.loads(e.details)["stages"]
        for e in run_log_df.orderBy("logged_at").collect()
    )
    assert [stage["status"] for stage in failed.values()] == [
        "success",
        "success_new",
        "failed",
    ]
    assert failed["train"]["attempts"] == 3
    assert list(resumed) == ["ingest", "transform", "train", "validate"]
    assert all(
        stage["output"].startswith(settings.output_dir) for stage in resumed.values()
    )

    reference = datasets.reference_build(spark, "no tables here", settings).toPandas()
    assert reference.id.is_unique and 0.95 * run.n_train < len(reference) <= run.n_train


def test_concurrent_run_on_same_output_dir_is_rejected(spark, small_dir, settings):
    with exclusive_run(Workspace(spark, small_dir, settings).output), pytest.raises(
        RunInProgressError
    ):
        daily.daily_training_run(spark, small_dir, settings)


def test_better_model_is_promoted_and_equal_model_is_not(
    spark, small_dir, tmp_path, settings
):
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("train_contacts", "current_contacts")
    }
    # Simulate a champion that gives every contact the same high score.
    predictions = [
        {
            "id": row["id"],
            "model_id": 1,
            "scored_at": row["received_at"],
            "y_pred_proba": 0.9,
            "y_true": row["y"],
        }
        for row in tables["current_contacts"].to_pylist()
    ]
    registry = [{"model_id": 1, "stage": "champion", "registered_at": made_up.START}]
    tables |= {
        "predictions": made_up.table(predictions),
        "model_versions": made_up.table(registry),
    }
    data_dir = made_up.write(tmp_path / "data", tables)

    def run_promotion() -> list:
        fast_settings = replace(settings, boosting=BoostingSettings(rounds=1))
        return (
            deployment.train_and_promote(spark, data_dir, fast_settings)
            .orderBy("model_id")
            .collect()
        )

    archived, promoted = run_promotion()
    assert (archived.stage, promoted.stage, promoted.is_new) == (
        "archived",
        "champion",
        True,
    )
    assert promoted.n_common == len(
        {row["id"] for row in predictions if row["y_true"] is not None}
    )

    _, champion, challenger = run_promotion()
    assert (champion.stage, challenger.stage, challenger.promote) == (
        "champion",
        "challenger",
        False,
    )
    assert (challenger.n_common, challenger.auc_gain) == (promoted.n_common, 0)
    assert (
        deployment.get_serving_model(Workspace(spark, data_dir, settings)).commit.number
        == 0
    )


def test_in_place_label_corrections_invalidate_cached_split(
    spark, tmp_path, settings, monkeypatch
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    settings = replace(settings, raw_dir=str(raw_dir), retries=0)
    workspace = Workspace(spark, "no tables here", settings)
    monkeypatch.setattr(daily, "train", lambda *_, **__: 1 / 0)

    def write_train_csv(n_positive: int) -> None:
        lines = [made_up.csv_line(id=n, y=int(n < n_positive)) for n in range(200)]
        (raw_dir / "train_1.csv").write_text("\n".join([made_up.HEADER, *lines]))

    def run_until_training() -> tuple[str, int]:
        with pytest.raises(StageFailedError, match="train"):
            daily.daily_training_run(spark, "no tables here", settings)
        entry = (
            workspace.run_log()
            .where("job = 'daily_training_run'")
            .sort("logged_at")
            .tail(1)[0]
        )
        status = json.loads(entry.details)["stages"]["transform"]["status"]
        return status, workspace.table("raw_split").read().where("y = 1").count()

    write_train_csv(20)
    assert run_until_training() == ("success_new", 20)
    (raw_dir / "test_1.csv").write_text(made_up.HEADER)
    assert run_until_training() == ("success_cached", 20)
    write_train_csv(100)
    assert run_until_training() == ("success_new", 100)


def test_rejected_challenger_is_not_served(spark, small_dir, settings):
    training.train_model(
        spark, small_dir, replace(settings, boosting=BoostingSettings(rounds=1))
    )
    scores_before = deployment.batch_scoring(spark, small_dir, settings).toArrow()
    weaker_settings = replace(settings, boosting=BoostingSettings(rounds=1, depth=1))
    registry_df = deployment.train_and_promote(spark, small_dir, weaker_settings)
    assert not registry_df.where("is_new").first().promote
    assert_same_rows(
        deployment.batch_scoring(spark, small_dir, settings).toArrow(), scores_before
    )


@pytest.mark.parametrize("job", [deployment.batch_scoring, stream_scoring])
def test_scoring_does_not_auto_train_with_explicit_output_dir(
    spark, small_dir, settings, job
):
    with pytest.raises(NotFoundError, match="no saved model"):
        job(spark, small_dir, settings)


def test_external_models_cannot_use_reserved_internal_ids(spark, tmp_path, settings):
    def register(version: int, *external_ids: int) -> list[int]:
        rows = [{"model_id": n, "stage": "archived"} for n in external_ids]
        data_dir = made_up.write(
            tmp_path / str(version), {"model_versions": made_up.table(rows)}
        )
        registry_df, _ = deployment.register_challenger(
            Workspace(spark, data_dir, settings), version
        )
        return sorted(row.model_id for row in registry_df.collect())

    internal_id = deployment.FIRST_INTERNAL_MODEL_ID
    assert register(0, 1) == [1, internal_id]
    assert register(1, 1, 2) == [1, 2, internal_id, internal_id + 1]
    with pytest.raises(InvalidInputError, match="reserved"):
        register(2, 1, internal_id)


def test_registry_sync_applies_external_changes_and_preserves_local_changes(spark):
    stored_df = made_up.make_df(
        spark,
        model_id=[1, 2, 3, 9],
        stage=["archived", "challenger", None, "champion"],
        outside_stage=["champion", "challenger", None, None],
    )

    def sync_stages(*external_stages: str | None) -> list[str | None]:
        external_df = made_up.make_df(spark, model_id=[1, 2, 3], stage=external_stages)
        return [
            row.stage
            for row in sorted(promotion.sync_registry(stored_df, external_df).collect())
        ]

    assert sync_stages("champion", "archived", None) == [
        "archived",
        "archived",
        None,
        "champion",
    ]
    assert sync_stages("archived", "champion", None) == [
        "archived",
        "champion",
        None,
        "archived",
    ]
