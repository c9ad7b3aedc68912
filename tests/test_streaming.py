"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pytest

from tallywatch import Settings
from tallywatch.errors import NotFoundError
from tallywatch.jobs import discover_jobs
from tallywatch.operators.staging import run_concurrently
from tallywatch.plans import deployment, training
from tallywatch.settings import BoostingSettings, StreamingSettings
from tallywatch.streaming.scoring import stream_scoring
from tests import made_up
from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_sql

MONITORS = [name for name in SQL_STATEMENTS if name.startswith("stream_")]
NUM_CHUNKS = 3


def deliver_chunk(data_dir: Path, chunk_id: int) -> str:
    """Write a random third of each feed. Duplicates and corrections can appear in any chunk."""
    tables = made_up.awkward_tables()
    for name in ("current_contacts", "predictions", "outcomes"):
        indices = list(range(tables[name].num_rows))
        random.Random(name).shuffle(indices)
        made_up.write(
            data_dir / f"{name}.parquet",
            {str(chunk_id): tables[name].take(indices[chunk_id::NUM_CHUNKS])},
        )
    return made_up.write(data_dir, {"train_contacts": tables["train_contacts"]})


def simulate_crash_after_first_batch(settings: Settings) -> None:
    """Delete checkpoint commit markers to simulate a crash right after the first batch's writes."""
    for marker in Path(settings.output_dir).glob("streams/*/checkpoint/commits/*"):
        marker.unlink()


def one_file_per_trigger_settings(base_dir: Path) -> Settings:
    return Settings(
        output_dir=str(base_dir / "output"),
        remove_own_superseded=True,
        streaming=StreamingSettings(max_bytes_per_trigger=1),
    )


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> dict:
    """Return each monitor's result and settings after one chunk, a crash and the remaining chunks.

    The training table changes before the restart, which must not affect a stream's reference data.
    """
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in MONITORS}
    jobs = discover_jobs()

    def run_with_restart(name: str):
        data_dir = data_dirs[name]
        settings = one_file_per_trigger_settings(data_dirs[name])
        jobs[name](spark, deliver_chunk(data_dir, 0), settings)
        simulate_crash_after_first_batch(settings)
        deliver_chunk(data_dir, 1)
        deliver_chunk(data_dir, 2)
        updated_train_table = made_up.awkward_tables()["train_contacts"][:10]
        made_up.write(data_dir, {"train_contacts": updated_train_table})
        return jobs[name](spark, str(data_dir), settings), settings

    return run_concurrently(spark, run_with_restart, MONITORS)


@pytest.mark.parametrize("name", MONITORS)
def test_streaming_monitor_matches_batch_result(finished, awkward_dir, name):
    assert_same_rows(
        finished[name][0].toArrow(), run_sql(SQL_STATEMENTS[name], awkward_dir)
    )


def test_scoring_resumes_with_original_model_and_scores_exactly_once(
    spark, awkward_dir, tmp_path
):
    settings = replace(
        one_file_per_trigger_settings(tmp_path), boosting=BoostingSettings(rounds=1)
    )
    training.train_model(spark, deliver_chunk(tmp_path, 0), settings)
    stream_scoring(spark, str(tmp_path), settings)
    expected_df = deployment.batch_scoring(spark, awkward_dir, settings).distinct()

    simulate_crash_after_first_batch(settings)
    training.train_model(
        spark,
        awkward_dir,
        replace(settings, boosting=BoostingSettings(rounds=1, depth=1)),
    )
    deliver_chunk(tmp_path, 1)
    assert_same_rows(
        stream_scoring(spark, deliver_chunk(tmp_path, 2), settings).toArrow(),
        expected_df.toArrow(),
    )


def test_scoring_raises_without_saved_model(spark, small_dir, settings):
    with pytest.raises(NotFoundError, match="no saved model"):
        stream_scoring(spark, small_dir, replace(settings, train_if_missing=False))
