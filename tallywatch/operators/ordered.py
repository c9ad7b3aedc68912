"""Exact running totals and as-of lookups that split large groups across tasks to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    last,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallywatch.functions.constants import collection_literal
from tallywatch.operators.frames import union
from tallywatch.operators.lookup import LookupTable, measure
from tallywatch.operators.staging import get_rows_per_task, stage

MAX_SLICES = 32_768
_SLICES_PER_CORE = 4
_SAMPLES_PER_SLICE = 32


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute running totals within each group, in ascending order.

    For each column ``c`` in ``sum_cols``, adds ``c_upto`` (the sum up to and including the current
    row) and ``c_total`` (the group total). For each ``c`` in ``carried``, adds ``c_before`` (the
    last non-null value in a preceding row). ``carried`` columns must increase with the sort order.

    Groups that one task can sort use plain window functions. Larger groups are range-partitioned
    into slices of roughly equal size, which are summed in parallel and then offset by the totals of
    the preceding slices. Either way the rows are shuffled once. The input is read more than once,
    so it should be staged.
    """
    bounds = _sample_slice_bounds(df, group_cols, order_cols)
    if not bounds:
        return _windowed_totals(df, group_cols, order_cols, sum_cols, carried)

    sliced_df = _assign_slice(df, [*group_cols, *order_cols], bounds)
    partition_cols = [*group_cols, "_slice"]
    carry_df = _compute_slice_carry(sliced_df, group_cols, sum_cols, carried)
    partial_totals_df = _windowed_totals(
        sliced_df, partition_cols, order_cols, sum_cols, carried
    )
    adjusted_cols = {}
    for name in sum_cols:
        adjusted_cols[f"{name}_upto"] = col(f"{name}_upto") + coalesce(
            f"_{name}_in", lit(0)
        )
        adjusted_cols[f"{name}_total"] = coalesce(f"_{name}_all", f"{name}_total")
    for name in carried:
        adjusted_cols[f"{name}_before"] = coalesce(f"{name}_before", f"_{name}_in")
    return (
        partial_totals_df.join(
            broadcast(carry_df), struct(*partition_cols) == col("_cell"), "left"
        )
        .withColumns(adjusted_cols)
        .drop("_slice", *carry_df.columns)
    )


def _windowed_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`running_totals` for groups known to be small, without triggering a job."""
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = group_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return df.select(
        "*",
        *[F.sum(name).over(running_window).alias(f"{name}_upto") for name in sum_cols],
        *[
            last(name, ignorenulls=True).over(preceding_window).alias(f"{name}_before")
            for name in carried
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )


def with_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Split staged rows into task-sized ranges, numbered in sort order in a ``_slice`` column."""
    return _assign_slice(
        df, [*group_cols, *order_cols], _sample_slice_bounds(df, group_cols, order_cols)
    )


def asof_join(probes_df: DataFrame, steps_df: DataFrame, group_col: str) -> DataFrame:
    """Add the ``step`` from :func:`asof_lookup` to each probe row. Step fields must be numeric.

    If the measured size of ``steps_df`` allows, it is broadcast and each probe is matched by binary
    search. Otherwise probes and steps are unioned and sorted together. Inputs should be staged.
    """
    step_fields = ["at", *steps_df.drop(group_col, "at").columns]
    if not measure(steps_df).broadcastable:
        return stage(
            LookupTable(
                asof_lookup(probes_df, steps_df, [group_col]), [group_col, "at"]
            ).join(probes_df)
        )
    steps_table = steps_df.toArrow().sort_by(
        [(group_col, "ascending"), ("at", "ascending")]
    )
    group_counts = (
        steps_table.group_by(group_col)
        .aggregate([([], "count_all")])
        .sort_by(group_col)
    )
    group_ranges = dict(
        zip(
            group_counts[group_col].to_pylist(),
            pairwise(accumulate([0, *group_counts[1].to_pylist()])),
        )
    )
    step_structs = steps_table.select(step_fields).to_struct_array().combine_chunks()
    broadcast_steps = probes_df.sparkSession.sparkContext.broadcast(step_structs)

    @arrow_udf(StructType([steps_df.schema[name] for name in step_fields]).toNullable())
    def find_asof_match(group_keys: pa.Array, probe_values: pa.Array) -> pa.Array:
        step_starts = np.asarray(broadcast_steps.value.field("at"))
        match_indices = np.full(len(probe_values), -1)
        for group_key, (start, end) in group_ranges.items():
            probe_indices = pc.indices_nonzero(
                pc.and_(pc.equal(group_keys, group_key), probe_values.is_valid())
            )
            insertion_points = np.searchsorted(
                step_starts[start:end], probe_values.take(probe_indices), side="right"
            )
            match_indices[probe_indices] = np.where(
                insertion_points > 0, start + insertion_points - 1, -1
            )
        return broadcast_steps.value.take(
            pa.array(match_indices, mask=match_indices < 0)
        )

    return probes_df.withColumn("step", find_asof_match(group_col, "at"))


def asof_lookup(
    probes_df: DataFrame, steps_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the as-of match, ``step``, for each distinct group and ``at`` in ``probes_df``.

    The match is the group's row in ``steps_df`` with the greatest ``at`` less than or equal to the
    probe's, as a struct, or null if there is none. Probes are deduplicated and sorted together with
    the steps, so the cost scales with the sum of their sizes rather than the product. The result is
    staged for use as a lookup table.
    """
    step_struct = struct("at", *steps_df.drop(*group_cols, "at").columns)
    distinct_probes_df = (
        probes_df.select(*group_cols, "at")
        .distinct()
        .withColumn("_is_probe", lit(True))
    )
    combined_df = stage(
        union(
            [
                distinct_probes_df,
                steps_df.select(*group_cols, "at", step_struct.alias("step")),
            ]
        )
    )
    filled_df = running_totals(
        combined_df, group_cols, ["at", "_is_probe"], carried=["step"]
    )
    return stage(
        filled_df.filter("_is_probe").select(
            *group_cols, "at", col("step_before").alias("step")
        )
    )


def _sample_slice_bounds(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> list[str]:
    """Return up to ``MAX_SLICES`` boundary rows, as JSON, that split groups too large for one task.

    The bounds are sampled. They affect only how balanced the slices are, not the totals.
    """
    spark, n_rows = df.sparkSession, df.count()
    n_tasks = n_rows / get_rows_per_task(spark)
    if n_tasks <= 1:
        return []
    # With few tasks, smaller slices balance the load across cores.
    n_slices = max(
        n_tasks, _SLICES_PER_CORE * min(n_tasks, spark.sparkContext.defaultParallelism)
    )
    fraction = min(1.0, min(n_slices, MAX_SLICES) * _SAMPLES_PER_SLICE / n_rows)
    sort_cols = [*group_cols, *order_cols]
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    sample_df = (
        df.select(*sort_cols).sample(fraction, seed=0).withColumn("_place", row_number)
    )
    bounds_df = sample_df.filter(col("_place") % _SAMPLES_PER_SLICE == 0).orderBy(
        *sort_cols
    )
    json_df = bounds_df.limit(MAX_SLICES).select(
        to_json(struct(*sort_cols)).alias("edge")
    )
    return [row.edge for row in json_df.collect()]


def _assign_slice(
    df: DataFrame, sort_cols: Sequence[str], bounds: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the number of bounds less than or equal to the row's sort key.

    The bounds are embedded in the plan as a literal, so slice assignment is deterministic across
    repeated reads and task retries.
    """
    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(df.select(*sort_cols).schema)
    )
    slice_id = _binary_search(
        lambda i: get(bounds_array, i) <= struct(*sort_cols), len(bounds)
    )
    return df.withColumn("_slice", slice_id)


def _compute_slice_carry(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    carried: Sequence[str],
) -> DataFrame:
    """Compute each slice's starting offsets, group totals and forward-filled values.

    Only groups that span a slice boundary are included, so there are at most two rows per slice.
    """
    slice_totals_df = sliced_df.groupBy(*group_cols, "_slice").agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        *[F.max(name).alias(name) for name in carried],
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return slice_totals_df.select(
        struct(*group_cols, "_slice").alias("_cell"),
        count("*").over(group_window).alias("_cells"),
        *[F.sum(name).over(preceding_window).alias(f"_{name}_in") for name in sum_cols],
        *[F.sum(name).over(group_window).alias(f"_{name}_all") for name in sum_cols],
        *[
            last(name, ignorenulls=True).over(preceding_window).alias(f"_{name}_in")
            for name in carried
        ],
    ).filter("_cells > 1")


def _binary_search(predicate: Callable[[Column], Column], length: int) -> Column:
    """Count the leading indices of a sorted array that satisfy ``predicate``, by binary search."""
    strides = collection_literal(
        [2**level for level in reversed(range(length.bit_length()))], "array<int>"
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(predicate(acc + stride - 1), acc + stride).otherwise(
            acc
        ),
    )
