"""Lookup joins that adapt to table size and join key skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tallywatch.functions.arithmetic import total
from tallywatch.operators.staging import broadcast_bytes, get_rows_per_task, stage

_BYTES_PER_ROW = 16
_BYTES_PER_FIELD = 8
_SAMPLES_PER_TASK = 100
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000


class TableSize(NamedTuple):
    """A table's row count and whether it fits within the broadcast limit."""

    rows: int
    broadcastable: bool


def estimate_broadcast_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size in bytes."""
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return total(row_bytes)


def measure(df: DataFrame) -> TableSize:
    """Scan a DataFrame to count its rows and check whether it can be broadcast."""
    row_count, size_bytes = df.agg(
        count("*"), estimate_broadcast_bytes(df.schema)
    ).first()
    return TableSize(row_count, size_bytes <= broadcast_bytes(df.sparkSession))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``_hot_key`` that exceeds the per-task row limit and its salt count, ``_salts``.

    Counts are estimated from a sample, which affects only partitioning, not the join result.
    """
    rows_per_task = get_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_salts = least(ceil(count("*") / (fraction * rows_per_task)), lit(_MAX_SALTS))
    sample_df = df.select(*keys).sample(fraction, seed=0)
    key = struct(*keys).alias("_hot_key")
    salts_df = sample_df.groupBy(key).agg(num_salts.cast("int").alias("_salts"))
    return stage(
        salts_df.filter("_salts > 1").orderBy(desc("_salts")).limit(_MAX_HOT_KEYS)
    )


class LookupTable:
    """The lookup side of a join. It is read more than once, so it should be staged or cheap.

    The table is broadcast if its measured size allows. Otherwise a salted sort-merge join spreads
    each hot key's rows across several tasks and replicates the matching lookup rows to each.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.size = measure(table)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table using ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.size.broadcastable:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys_df = broadcast(find_hot_keys(df, self.keys))
        num_salts = coalesce("_salts", lit(1))

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            marked_df = input_df.join(
                hot_keys_df, struct(*self.keys) == col("_hot_key"), "left"
            )
            return marked_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

        # Salt by partition ID: this spreads even identical rows, and a retried task assigns the
        # same salt.
        salted_df = add_salt(df, spark_partition_id() % num_salts)
        replicated_df = add_salt(self.table, explode(sequence(lit(0), num_salts - 1)))
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")
