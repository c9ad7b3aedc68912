"""The daily training pipeline, from raw files to a validated model. Restartable at any point."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywatch.errors import StageFailedError
from tallywatch.operators.staging import staging_scope
from tallywatch.plans.ingest import ingest
from tallywatch.plans.preparation import RAW_SPLIT, build_split
from tallywatch.plans.training import release_model, train
from tallywatch.plans.validation import validate
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.lease import exclusive_run
from tallywatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

# IDs are not unique in raw files, so rows are keyed by source file and line number.
LINE_KEY = ("file_name", "line_no")

Result = TypeVar("Result")


def daily_training_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest, transform, train and validate in one run, recording each stage's status.

    Stages exchange results through the output folder, which is locked by one run at a time. A
    complete split of the same raw files is reused. The model is released for scoring only if it
    passes its quality gate. The run record is logged even if a stage fails.
    """
    workspace = Workspace(spark, data_dir, settings)
    stages = _StageRunner(settings)
    with exclusive_run(workspace.output), staging_scope():
        try:
            return workspace.report("daily_run", _run_stages(workspace, stages))
        finally:
            workspace.record("daily_training_run", stages=stages.record)


def _run_stages(workspace: Workspace, stages: _StageRunner) -> DataFrame:
    ingested = stages.attempt("ingest", lambda: ingest(workspace))
    ingest_counts = {
        name: ingested.summary[name]
        for name in ("n_ingested", "n_rejected", "n_missing")
    }
    stages.note(
        "ingest",
        **ingest_counts,
        output=workspace.table("ingested").version().folder.uri,
    )

    split = stages.attempt(
        "transform",
        lambda: build_split(
            workspace, ingested.accepted, LINE_KEY, ingested.origin, RAW_SPLIT
        ),
    )
    split_counts = {name: split.summary[name] for name in ("n_train", "n_test")}
    status = "success_cached" if split.reused else "success_new"
    stages.note(
        "transform", **split_counts, status=status, output=split.commit.folder.uri
    )

    classifier = stages.attempt("train", lambda: train(workspace, split, on_trial=True))
    best_iteration = classifier.training["best_iteration"]
    stages.note(
        "train", best_iteration=best_iteration, output=classifier.commit.folder.uri
    )

    validation_df = stages.attempt("validate", lambda: validate(workspace, classifier))
    gate_result = validation_df.select("n_test", "roc_auc", "passed").first().asDict()
    stages.note("validate", **gate_result, output=(workspace.output / "reports").uri)
    if gate_result["passed"]:
        release_model(workspace, classifier.commit.number)

    counts = {**ingest_counts, "n_labelled": sum(split_counts.values()), **split_counts}
    return validation_df.select(
        *[lit(count).cast("bigint").alias(name) for name, count in counts.items()],
        "n_features",
        lit(status).alias("transform_status"),
        lit(best_iteration).alias("best_iteration"),
        "roc_auc",
        "passed",
    )


class _StageRunner:
    """Runs stages with the configured retries and records their status."""

    def __init__(self, settings: Settings):
        self.settings = settings
        self.record: dict[str, dict[str, Any]] = {}

    def attempt(self, name: str, func: Callable[[], Result]) -> Result:
        """Run a stage with retries, raising :class:`StageFailedError` once they are exhausted."""
        completed_stages, attempts = list(self.record), 0
        while True:
            attempts += 1
            try:
                result = func()
            except Exception as error:
                self.record[name] = {
                    "status": "failed",
                    "attempts": attempts,
                    "error": str(error),
                }
                if attempts > self.settings.retries:
                    raise StageFailedError(name, completed_stages) from error
                log.warning("stage %s failed on attempt %d: %s", name, attempts, error)
                time.sleep(self.settings.retry_delay_seconds)
            else:
                self.record[name] = {"status": "success", "attempts": attempts}
                return result

    def note(self, name: str, **metadata: Any) -> None:
        """Add metadata to the record of a completed stage."""
        self.record[name].update(metadata)
