"""Target encoding for categorical features."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, shiftright

from tallywatch.functions.draws import RandomStream
from tallywatch.functions.text import as_text
from tallywatch.operators.dictionary import CategoryDictionary
from tallywatch.operators.features import filter_labelled
from tallywatch.operators.staging import get_rows_per_task, stage
from tallywatch.operators.tallies import tally

_COUNT_COLS = ("_size", "_positives")
# A constant column. Counting the preceding rows in its single category gives a global row number.
_GLOBAL_GROUP = "_everyone"


def smoothed_rate(
    positives: Column, count: Column, prior: float | None, weight: float
) -> Column:
    """Return a category's target rate, smoothed with ``weight`` pseudo-counts at the prior rate."""
    return (positives + lit(prior).cast("double") * weight) / (count + weight)


def target_counts(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows (``_size``) and positive labels (``_positives``) per category."""
    weighted_df = df.withColumns(
        {"_size": lit(1), "_positives": col(target).cast("int")}
    )
    return tally(weighted_df, texts=features, by=by, weights=_COUNT_COLS).drop("number")


def target_encode(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    target: str,
    weight: float = 1.0,
) -> DataFrame:
    """Add ``<feature>_enc`` columns with each category's smoothed target rate in ``train_df``.

    Null is treated as its own category. Unseen categories get the overall target rate.
    """
    train_df = filter_labelled(train_df, target)
    prior = train_df.agg(avg(target)).first()[0]
    rate = smoothed_rate(col("_positives"), col("_size"), prior, weight)
    rates_df = stage(
        target_counts(train_df, features, target).withColumn("entry", rate)
    )
    return CategoryDictionary(rates_df, default=prior).look_up(df, features, "_enc")


def ordered_target_encode(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    rng: RandomStream,
    weight: float = 1.0,
) -> DataFrame:
    """Randomly order the labelled rows and target encode each using only the preceding rows.

    Returns the key, the target, the row number (``place``) and a ``<feature>_enc`` per feature.

    The permutation is split into task-sized blocks, regardless of category skew. A window over the
    per-block counts gives each block the totals of the preceding blocks. Rows are then shuffled
    once, by block, instead of being sorted for every feature.
    """
    df, spark = filter_labelled(df, target), df.sparkSession
    row_count, prior = df.agg(F.count("*"), avg(target)).first()
    min_blocks = max(
        2, spark.sparkContext.defaultParallelism, row_count / get_rows_per_task(spark)
    )
    blocks_df = df.select(
        *rng.key,
        target,
        *[as_text(df.schema, name).alias(name) for name in features],
        lit("").alias(_GLOBAL_GROUP),
        rng.bits().alias("_draw"),
        shiftright(rng.bits(), 64 - math.ceil(math.log2(min_blocks))).alias("_block"),
    )
    category_window = Window.partitionBy("feature", "text").orderBy("_block")
    preceding_window = category_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = target_counts(
        blocks_df, [*features, _GLOBAL_GROUP], target, by=["_block"]
    ).select(
        col("_block").alias("_heir"),
        "feature",
        "text",
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in _COUNT_COLS
        ],
    )
    passthrough_cols = [*rng.key, target]
    encoded_ddl = ", ".join(f"`{name}_enc` double" for name in features)
    schema = (
        f"{df.select(*passthrough_cols).schema.toDDL()}, place bigint, {encoded_ddl}"
    )
    encode = _make_block_encoder(
        passthrough_cols, list(features), target, prior, weight
    )
    return (
        blocks_df.groupBy("_block")
        .cogroup(offsets_df.groupBy("_heir"))
        .applyInArrow(encode, schema)
    )


def _make_block_encoder(
    passthrough_cols: list[str],
    features: list[str],
    target: str,
    prior: float,
    weight: float,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that encodes one block, given category counts from the preceding blocks."""

    def encode(block: pa.Table, offsets: pa.Table) -> pa.Table:
        block = block.sort_by("_draw").combine_chunks()
        labels = block[target].to_pandas().astype(np.int64)

        def count_preceding(feature: str) -> tuple[np.ndarray, np.ndarray]:
            feature_offsets = offsets.filter(pc.equal(offsets["feature"], feature))
            codes = pc.index_in(
                block[feature], feature_offsets["text"].combine_chunks()
            ).to_numpy()
            grouped = labels.groupby(codes)
            return (
                feature_offsets["_size"].to_numpy()[codes]
                + grouped.cumcount().to_numpy(),
                feature_offsets["_positives"].to_numpy()[codes]
                + (grouped.cumsum() - labels).to_numpy(),
            )

        columns = {name: block[name] for name in passthrough_cols} | {
            "place": count_preceding(_GLOBAL_GROUP)[0] + 1
        }
        for feature in features:
            counts, positives = count_preceding(feature)
            columns[f"{feature}_enc"] = (positives + prior * weight) / (counts + weight)
        return pa.table(columns)

    return encode
