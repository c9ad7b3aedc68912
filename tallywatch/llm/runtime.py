"""Spark runtime helpers for the operators: code distribution, staging and cumulative offsets."""

from __future__ import annotations

import contextvars
import functools
import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from tallywatch.operators import staging
from tallywatch.operators.lookup import measure
from tallywatch.sources.locations import TemporaryLocation, get_shared_folder

BLOCK_BYTES_CONF = "spark.tallywatch.blockBytes"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPED_TO = weakref.WeakSet()


def get_block_bytes(spark: SparkSession) -> int:
    """Return the bytes of text a Python worker processes at once. Memory use is about 30x this."""
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(4 * 2**20)))


def choose_partition_count(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return a partition count high enough to bound partition size and keep all cores busy."""
    return max(
        math.ceil(total_size / partition_size),
        2 * spark.sparkContext.defaultParallelism,
    )


def ship_package(spark: SparkSession) -> None:
    """Make the library importable by the Python workers, once per application.

    Skipped when running from an archive, which was already distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _SHIPPED_TO or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    temp_dir = TemporaryLocation(get_shared_folder(spark) / "code")
    zip_path = temp_dir / f"{package_dir.name}-{temp_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    temp_dir.remove_on_exit()
    sc.addPyFile(zip_path.uri)
    _SHIPPED_TO.add(sc)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable immediate shuffle file cleanup after each write within the context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared folder and clean up its shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return staging.stage(rows)


def staged_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and delete its intermediate staged tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = contextvars.copy_context()
        with staging.staging_scope():
            return caller_context.run(stage, operator(*args, **kwargs))

    return wrapper


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a staged table on a non-skewed key, broadcasting it if its measured size allows."""
    hinted_df = (
        broadcast(lookup_df)
        if measure(lookup_df).broadcastable
        else lookup_df.hint("merge")
    )
    return rows.join(hinted_df, join_key, how)


def with_offsets(
    rows: DataFrame,
    output_col: str,
    size: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``size`` over the preceding rows of each group.

    Rows are evenly range-partitioned regardless of group size. Each partition is summed separately
    and adds one base offset from earlier ones, so the broadcast has at most one row per partition.
    The input should be staged, with non-null group keys and no large ties in the sort order.
    """
    spark = rows.sparkSession
    n_partitions = choose_partition_count(
        spark, rows.count(), staging.get_rows_per_task(spark)
    )
    partitioned = rows.repartitionByRange(n_partitions, *group_by, *order_by)
    partitioned = stage(partitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*group_by, "_range"]

    def preceding_rows(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    base_offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(size).alias("_sum"))
        .select(
            *range_keys,
            F.sum("_sum")
            .over(preceding_rows(group_by, ["_range"]))
            .alias("_inherited"),
        )
        .filter("_inherited > 0")
    )
    return (
        partitioned.withColumn(
            "_own", F.sum(size).over(preceding_rows(range_keys, order_by))
        )
        .join(broadcast(base_offsets), range_keys, "left")
        .select(
            *rows.columns,
            (zeroifnull("_own") + zeroifnull("_inherited")).alias(output_col),
        )
    )
