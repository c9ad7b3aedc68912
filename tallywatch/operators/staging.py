"""Staging of intermediate tables, and the size thresholds operators use to choose a plan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.locations import TemporaryLocation, get_shared_folder

ROWS_PER_TASK_CONF = "spark.tallywatch.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.tallywatch.broadcastBytes"
_MAX_CONCURRENT_JOBS = 5
_STAGING_SCOPE: ContextVar[ExitStack | None] = ContextVar("staging scope", default=None)

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per task before a group is split."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame so that a plan can reuse it without recomputation.

    The data is written as Parquet to the shared folder, so it survives executor loss and supports
    footer-based counts and column pruning. The files are deleted when the enclosing
    :func:`staging_scope` exits, or at application exit if there is none.
    """
    spark = rows.sparkSession
    staging_dir = TemporaryLocation(get_shared_folder(spark) / "staged")
    rows.write.parquet(staging_dir.uri)
    if (scope := _STAGING_SCOPE.get()) is None:
        staging_dir.remove_on_exit()
    else:
        scope.callback(staging_dir.remove)
    return spark.read.schema(rows.schema).parquet(staging_dir.uri)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged within the block on exit. Use for blocks that write out their results."""
    with ExitStack() as scope:
        scope.callback(_STAGING_SCOPE.reset, _STAGING_SCOPE.set(scope))
        yield


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if most would be idle.

    Spark sizes scan partitions by compressed bytes, so this only ever shuffles a small input.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``func`` on each item in a thread pool, so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
