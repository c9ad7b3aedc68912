"""Bounded-size sketches for high-cardinality columns with too many distinct values to shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallywatch.functions.arithmetic import floor_divide, total
from tallywatch.functions.constants import collection_literal
from tallywatch.operators.frames import create_grid, union
from tallywatch.operators.staging import stage
from tallywatch.operators.tallies import cast_to_common_numeric
from tallywatch.operators.two_sample import compare, align_tallies

# Every task emits a sketch per group. They are merged in this many shards first, so that no single
# task has to merge all the partial sketches.
_NUM_SHARDS = 128
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


@dataclass(frozen=True)
class Kll:
    """KLL quantile sketches of ``bigint`` or ``double`` values, stored without loss of precision.

    A sketch is exact up to ``k`` values. Beyond that it retains a random subset, and its normalised
    rank error is below ``3 / k`` with 99% confidence.
    """

    kind: str
    k: int

    def by_group(
        self, df: DataFrame, columns: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Build one ``sketch`` per group and ``feature`` in a single pass, omitting empty ones."""
        sketch_aggs = [
            self._call("sketch_agg", name, lit(self.k)).alias(name) for name in columns
        ]
        grouped = _build_sharded_sketches(df, by, sketch_aggs).groupBy(*by, "feature")
        return grouped.agg(self.merged("sketch").alias("sketch")).filter(
            self.size("sketch") > 0
        )

    def merged(self, sketch: Column | str) -> Column:
        """Return an aggregate expression that merges sketches."""
        return self._call("merge_agg", sketch, lit(self.k))

    def size(self, sketch: Column | str) -> Column:
        """Return the exact number of values added to a sketch."""
        return self._call("sketch_get_n", sketch)

    def quantiles(self, sketch: Column | str, probabilities: Iterable[float]) -> Column:
        """Return, for each probability, the smallest value whose CDF reaches it."""
        return self._call(
            "sketch_get_quantile",
            sketch,
            collection_literal(list(probabilities), "array<double>"),
        )

    def _call(self, name: str, *args: Column | str) -> Column:
        return call_function(f"kll_{name}_{self.kind}", *args)


def approximate_tally(
    df: DataFrame, numeric_cols: Sequence[str], n_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build a numeric tally with at most ``n_points`` rows per group and feature in one pass.

    Each row holds an observed value, and its count includes nearby smaller values. Total counts are
    exact, and the CDF error at any value is at most ``1.4 / n_points``. Use a power of two for
    ``n_points``, up to 4096.
    """
    numeric_df = df.select(*by, *cast_to_common_numeric(df.schema, numeric_cols))
    kll = Kll(numeric_df.dtypes[-1][1], k=8 * n_points)
    quantiles = kll.quantiles(
        "sketch", [index / n_points for index in range(1, n_points + 1)]
    )
    quantiles_df = (
        kll.by_group(numeric_df, numeric_cols, by)
        .withColumn("size", kll.size("sketch"))
        .select(*by, "feature", "size", posexplode(quantiles).alias("index", "number"))
    )

    def rank(index: Column) -> Column:
        return floor_divide(index * col("size") + (n_points - 1), lit(n_points))

    weighted_df = quantiles_df.withColumn(
        "n", rank(col("index") + 1) - rank(col("index"))
    )
    return (
        weighted_df.filter("n > 0")
        .groupBy(*by, "feature", "number")
        .agg(F.sum("n").alias("n"))
    )


def compare_profiles(
    reference_df: DataFrame, current_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute two-sample statistics between an approximate tally and each group of another.

    The reference's size is bounded by its number of points, so it can be replicated per group.
    """
    replicated_df = (
        current_df.select(*by, "feature")
        .distinct()
        .join(broadcast(reference_df), "feature")
    )
    null_text = lit(None).cast("string")
    return compare(
        stage(
            align_tallies(
                replicated_df.withColumn("text", null_text), current_df, by=by
            )
        ),
        by,
    )


def approximate_percentiles(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 per column as observed values within 0.1% of the exact rank."""
    numeric_df = df.select(*cast_to_common_numeric(df.schema, numeric_cols))
    kll = Kll(numeric_df.dtypes[-1][1], k=8192)
    quantiles = kll.quantiles("sketch", [pct / 100 for pct in range(1, 100)])
    return (
        kll.by_group(numeric_df, numeric_cols, by=[])
        .withColumn("n_values", kll.size("sketch"))
        .select("feature", "n_values", posexplode(quantiles).alias("index", "estimate"))
        .select("feature", (col("index") + 1).alias("pct"), "n_values", "estimate")
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], span: Column, overall: str
) -> DataFrame:
    """Compute each column's exact ``n_values`` and estimated ``n_distinct``, per span and overall.

    The overall estimate is the union of the per-span sketches, so the input is scanned once.
    """
    # Hash values first because the sketch ignores empty strings and supports few data types.
    hashed_cols = [
        when(col(name).isNotNull(), xxhash64(name)).alias(name) for name in columns
    ]
    sketch_aggs = [
        struct(
            count(name).alias("size"),
            hll_sketch_agg(name, _LOG2_REGISTERS).alias("registers"),
        ).alias(name)
        for name in columns
    ]
    shards_df = _build_sharded_sketches(
        df.select(span.alias("span"), *hashed_cols), ["span"], sketch_aggs
    )
    with_overall_df = shards_df.withColumn("span", explode(array("span", lit(overall))))
    placeholder_df = create_grid(df.sparkSession, feature=columns, span=[overall])
    return (
        union([with_overall_df, placeholder_df])
        .groupBy("feature", "span")
        .agg(
            total("sketch.size").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch.registers")).alias("n_distinct"),
        )
    )


def _build_sharded_sketches(
    df: DataFrame, by: Sequence[str], sketch_aggs: Sequence[Column]
) -> DataFrame:
    """Build one ``sketch`` per group, ``feature`` and shard."""
    grouped = df.withColumn("_shard", spark_partition_id() % _NUM_SHARDS).groupBy(
        *by, "_shard"
    )
    return (
        grouped.agg(*sketch_aggs)
        .drop("_shard")
        .unpivot(list(by), None, "feature", "sketch")
    )
