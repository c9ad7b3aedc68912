"""Streaming scoring of incoming contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.model.classifier import SavedClassifier, load
from tallywatch.operators.staging import repartition_small_scan, stage
from tallywatch.plans.deployment import get_serving_model
from tallywatch.plans.training import get_model_store
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.ledger import IndexedTable
from tallywatch.sources.tables import CommitStore
from tallywatch.sources.workspace import Workspace
from tallywatch.streaming.monitor import StreamJob


def stream_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each incoming contact record once and append the result to the ``scores`` table.

    Records are deduplicated against that table by key and ``received_at``, regardless of lateness.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    job = StreamJob(workspace, "scoring")
    dedup_keys = [roles.key, "received_at"]
    classifier = _get_pinned_model(workspace, job)
    scores_table = IndexedTable(
        job.table("scores"), dedup_keys, merge=lambda deduped_df: deduped_df
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = stage(batch_df.dropDuplicates(dedup_keys))
        if (
            existing_df := scores_table.matching(
                new_df.select(*dedup_keys), before=batch_id
            )
        ) is not None:
            new_df = new_df.join(existing_df, dedup_keys, "left_anti")
        scores_table.add(
            stage(
                classifier.score(repartition_small_scan(new_df)).drop(*roles.features)
            ),
            batch_id,
        )

    job.run(
        workspace.stream("current_contacts", [*dedup_keys, *roles.record]),
        process_batch,
    )
    return scores_table.read()


def _get_pinned_model(workspace: Workspace, job: StreamJob) -> SavedClassifier:
    """Return the model pinned on the stream's first run. Restarts keep the same version."""
    version_store = CommitStore(job.folder / "model_version")
    if version_store.exists():
        return load(
            get_model_store(workspace), version_store.version().details["version"]
        )
    classifier = get_serving_model(workspace)
    version_store.commit(lambda _: {"version": classifier.commit.number})
    return classifier
