"""Hourly data quality checks on streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, isnull, lit

from tallywatch.functions.calendar import to_epoch_hour, hour_start
from tallywatch.operators.frames import tagged_union, union
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.ledger import IndexedTable
from tallywatch.sources.workspace import Workspace
from tallywatch.streaming.monitor import Monitor


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Monitor the hourly null and duplicate rates of incoming contacts.

    Each contact's first-seen hour is stored. If a late record has an earlier hour, it counts as
    the first delivery instead, and both hours are re-evaluated.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    contacts_df = workspace.stream(
        "current_contacts", [roles.key, "received_at", *roles.features]
    )
    null_flags = {f"n_null_{name}": isnull(name).cast("int") for name in roles.features}
    arrivals_df = contacts_df.select(
        roles.key,
        to_epoch_hour(col("received_at")).alias("hour"),
        lit(1).alias("n_rows"),
        *[flag.alias(name) for name, flag in null_flags.items()],
    )
    monitor = Monitor(workspace, "hourly_quality", ["hour_start"])
    first_seen_table = IndexedTable(
        monitor.table("first_seen"),
        [roles.key],
        lambda df: df.groupBy(roles.key).agg(F.min("hour").alias("hour")),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before_df, after_df = first_seen_table.update(batch_df, batch_id, [roles.key])
        deltas_df = union(
            [batch_df, tagged_union("n_first", {-1: before_df, 1: after_df})]
        ).drop(roles.key)
        totals_df = monitor.accumulate(deltas_df, batch_id, ["hour"])
        monitor.results.add(
            _evaluate_hourly_quality(totals_df, list(null_flags), settings), batch_id
        )

    monitor.run(arrivals_df, process_batch)
    return monitor.results.read()


def _evaluate_hourly_quality(
    totals_df: DataFrame, null_count_cols: list[str], settings: Settings
) -> DataFrame:
    row_count, gates = col("n_rows"), settings.gates
    duplicate_count = row_count - coalesce("n_first", lit(0))
    worst_null_rate = array_max(array(*null_count_cols)) / row_count
    alert = (worst_null_rate > gates.max_null_rate) | (
        duplicate_count / row_count > gates.max_duplicate_rate
    )
    return totals_df.select(
        hour_start(col("hour")).alias("hour_start"),
        "n_rows",
        duplicate_count.alias("n_redelivered"),
        worst_null_rate.alias("worst_null_rate"),
        alert.alias("alert"),
    )
