"""Shared streaming utilities for running queries and maintaining counts and check results.

Rows may arrive arbitrarily late and must still be counted, so no watermark can be used to evict
state. Unbounded state is therefore stored in tables on the shared file system instead of on the
executors. Writes are idempotent and keyed by micro-batch ID, so replaying a batch after a restart
neither loses nor duplicates data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.operators.staging import stage, staging_scope
from tallywatch.sources.ledger import CounterTable, UpsertTable
from tallywatch.sources.tables import Table
from tallywatch.sources.workspace import Workspace

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PARTITIONS = "8"

BatchHandler = Callable[[DataFrame, int], None]


class StreamJob:
    """A streaming query whose checkpoint and tables are stored under ``streams/<name>``."""

    def __init__(self, workspace: Workspace, name: str):
        self.name = name
        self.folder = workspace.output / "streams" / name
        self.interval = workspace.settings.streaming.interval
        self._tables = cache(workspace.table)

    def table(self, name: str) -> Table:
        """Return the job's table with the given name."""
        return self._tables(f"streams/{self.name}/{name}")

    def keep_reference(self, counts_df: DataFrame) -> DataFrame:
        """Return the reference counts, saving them on the first run and reusing them on restart."""
        table = self.table("reference")
        return table.read() if table.exists() else table.replace(counts_df)

    def run(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Pass each micro-batch and its ID to ``handler``, resuming from the checkpoint."""
        _await_termination(self._writer(stream_df, handler).start())

    def run_aggregate(self, agg_df: DataFrame, handler: BatchHandler) -> None:
        """Like :meth:`run`, for a low-cardinality aggregation; ``handler`` gets updated groups."""

        def stage_and_process(updated_df: DataFrame, batch_id: int) -> None:
            # Force evaluation so that state is saved even when a replayed write is skipped.
            handler(stage(updated_df), batch_id)

        # A query keeps one state store per shuffle partition; the count is fixed when it starts.
        conf = agg_df.sparkSession.conf
        writer = self._writer(agg_df, stage_and_process)
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_CONF)
        conf.set(_SHUFFLE_PARTITIONS_CONF, _STATE_STORE_PARTITIONS)
        try:
            query = writer.outputMode("update").start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)
        _await_termination(query)

    def _writer(self, stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(staging_scope()(handler))
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(**trigger)
        )


class Monitor(StreamJob):
    """A streaming job that upserts into the ``results`` and ``alerts`` tables by key."""

    def __init__(self, workspace: Workspace, name: str, keys: Sequence[str]):
        super().__init__(workspace, name)
        self.results = UpsertTable(self.table("results"), keys)
        self.alerts = UpsertTable(self.table("alerts"), keys)

    def accumulate(
        self,
        counts_df: DataFrame,
        batch_id: int,
        group_cols: Sequence[str],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add a batch's counts to the running totals and return totals for the affected groups."""
        return (
            CounterTable(self.table("counts"), [*group_cols, *within])
            .update(counts_df, batch_id, group_cols)
            .after
        )

    def alert(self, alerts_df: DataFrame, batch_id: int) -> None:
        """Record one alert per key. Alerts are retained even if later rows resolve them."""
        if alert_count := self.alerts.add(alerts_df, batch_id).count():
            log.warning(
                "%s raised %d alerts; see %s",
                self.name,
                alert_count,
                self.alerts.table.folder,
            )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
