"""Near-duplicate vector detection using an epsilon grid order join (Böhm et al., 2001).

Two unit vectors meet a cosine similarity threshold if and only if they are within some distance
epsilon, and projection never increases that distance. Vectors are therefore sorted by their cell
in an epsilon-wide grid over the leading principal components, and intervals of that order are
joined recursively: a pair of intervals is pruned if their bounding boxes are more than epsilon
apart, and split otherwise. Spark handles the upper levels, down to block pairs, and each block
pair is then joined within a task.

The result is exact. Pruning depends on the data: if the vectors are spread evenly over many
dimensions, nothing can be pruned and every block pair is compared. Block pairs are joined in
batches, so even then only a few copies of the vectors are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallywatch.errors import InvalidInputError
from tallywatch.llm import arrays
from tallywatch.llm.components import EDGE_SUMMARY_SCHEMA, EdgeAggregator, classes
from tallywatch.llm.runtime import (
    join_lookup,
    get_block_bytes,
    ship_package,
    stage,
    staged_result,
    with_offsets,
)
from tallywatch.operators.frames import union
from tallywatch.operators.lookup import LookupTable

_FAN_OUT = 16
_LEAF_ROWS = 512
_ROUNDING_TOLERANCE = 1e-6
_COPIES_PER_BATCH = 4
_WAVES_PER_MERGE = 32


@staged_result
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    dimensions: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (float64) is at least ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that
    smallest id). ``block_rows`` does not affect the result. Its default is derived from the vector
    length and the cluster's resources.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never
    linked, and neither are two vectors of different lengths. Exact duplicates are linked. Rows with
    a null id are dropped, and rows that share an id are deduplicated, keeping the embedding that
    sorts last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise InvalidInputError("the threshold must be above 0 and at most 1")
    ship_package(vectors.sparkSession)
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(embedding, lambda value: value != 0)
    digest = when(is_valid, unhex(md5(embedding.cast("string"))))
    hashed_vectors = stage(
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("digest", digest)
    )
    members = hashed_vectors.filter("digest IS NOT NULL").select("digest", "vec_id")
    digest_groups = members.groupBy("digest").agg(
        F.min("vec_id").alias("id"), count("*").alias("n")
    )
    digest_groups = stage(digest_groups)
    unique_vectors = hashed_vectors.select(col("vec_id").alias("id"), "embedding")
    unique_vectors = join_lookup(
        unique_vectors, digest_groups.drop("digest"), "id", "inner"
    )

    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    n_vectors = digest_groups.count()
    max_dim = (
        hashed_vectors.filter("digest IS NOT NULL")
        .agg(F.max(size("embedding")))
        .first()[0]
        or 1
    )
    block_rows = block_rows or _rows_per_block(vectors.sparkSession, n_vectors, max_dim)
    n_blocks = math.ceil(n_vectors / block_rows)
    axes = _compute_principal_axes(unique_vectors, max_dim, dimensions)
    blocks = _with_grid_order(unique_vectors, axes, epsilon, block_rows)
    pairs = stage(_find_candidate_block_pairs(blocks, epsilon, n_blocks))
    summaries = _join_in_batches(
        blocks, pairs, n_blocks, lambda p: _join_blocks(p, threshold, epsilon)
    )
    digest_components = digest_groups.join(
        classes(summaries).hint("merge"), "id", "left"
    ).select(
        "digest",
        (zeroifnull("n_links") + col("n") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    clustered = (
        LookupTable(stage(digest_components), ["digest"])
        .join(members, "inner")
        .drop("digest")
    )
    singletons = hashed_vectors.filter("digest IS NULL").select(
        "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
    )
    return clustered.unionByName(singletons).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _rows_per_block(spark: SparkSession, n_vectors: int, max_dim: int) -> int:
    """Choose the largest block size that fits in a worker and yields block pairs for all cores.

    A block is shuffled once per neighbouring block, so larger blocks shuffle less data. One vector
    element needs about as much worker memory as one byte of text.
    """
    n_blocks = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    return max(
        min(get_block_bytes(spark) // max_dim, math.ceil(n_vectors / n_blocks)), 1
    )


def _normalise_vectors(embeddings) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised vectors as a zero-padded matrix, and their original dimensions."""
    dims = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = np.asarray(
        pc.list_flatten(embeddings)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix, dims


def _compute_principal_axes(
    vectors: DataFrame, max_dim: int, n_axes: int
) -> np.ndarray:
    """Return the leading eigenvectors of the unit vectors' covariance matrix, one per column."""
    matrix_size = max_dim + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a 1 to each vector so that one matrix holds the count, sums and cross products.
        moments = np.zeros((matrix_size, matrix_size))
        for batch in batches:
            augmented = np.insert(
                _normalise_vectors(batch["embedding"])[0], 0, 1.0, axis=1
            )
            moments[: augmented.shape[1], : augmented.shape[1]] += (
                augmented.T @ augmented
            )
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"place": flat_indices, "value": moments.ravel()[flat_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "place long, value double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((matrix_size, matrix_size))
    moments.flat[np.asarray(sums["place"])] = np.asarray(sums["value"])
    moments /= max(moments[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes].copy()


def _with_grid_order(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Add each vector's projected ``point``, its ``rank`` in grid order and its ``block``."""

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        unit_vectors, _ = _normalise_vectors(embeddings)
        points = unit_vectors @ axes[: unit_vectors.shape[1]]
        offsets = np.arange(0, points.size + 1, points.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, points.ravel())

    projected = vectors.withColumn("point", project("embedding"))
    projected = stage(
        projected.withColumn("cell", transform("point", lambda x: floor(x / epsilon)))
    )
    ranks = with_offsets(projected.select("id", "cell"), "rank", lit(1), ["cell", "id"])
    ranks = ranks.select("id", "rank", floor(col("rank") / block_rows).alias("block"))
    return join_lookup(projected.drop("cell"), stage(ranks), "id", "inner")


def _find_candidate_block_pairs(
    blocks: DataFrame, epsilon: float, n_blocks: int
) -> DataFrame:
    """Return the block pairs ``left <= right`` whose bounding boxes are within ``epsilon``.

    The search is top-down, so a pair is only considered if its ancestors were not pruned.
    """
    coordinates = blocks.select("block", posexplode("point").alias("axis", "x"))
    extents = coordinates.groupBy("block", "axis").agg(
        F.min("x").alias("a"), F.max("x").alias("b")
    )
    extents = stage(extents)
    depth = 1
    while _FAN_OUT**depth < n_blocks:
        depth += 1

    def squared_gap(left, right):
        return greatest(left.a - right.b, right.a - left.b, lit(0.0)) ** 2

    squared_distance = aggregate(
        zip_with("left_box", "right_box", squared_gap), lit(0.0), lambda acc, x: acc + x
    )
    pairs = blocks.sparkSession.range(1).select(
        col("id").alias("left"), lit(0).alias("right")
    )
    for level in reversed(range(depth)):
        boxes = stage(
            extents.groupBy(
                floor(col("block") / _FAN_OUT**level).alias("interval"), "axis"
            )
            .agg(F.min("a").alias("a"), F.max("b").alias("b"))
            .groupBy("interval")
            .agg(array_sort(collect_list(struct("axis", "a", "b"))).alias("box"))
        )
        for side in ("left", "right"):
            first_child = col(side).cast("bigint") * _FAN_OUT
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = LookupTable(boxes.toDF(side, f"{side}_box"), [side]).join(
                pairs, "inner"
            )
        is_candidate = (col("left") <= col("right")) & (squared_distance <= epsilon**2)
        pairs = (
            pairs.filter(is_candidate)
            .select("left", "right")
            .repartition("left", "right")
        )
    return pairs


def _join_in_batches(
    blocks: DataFrame,
    pairs: DataFrame,
    n_blocks: int,
    join_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Join all block pairs in batches and return their edge summaries.

    Each batch is materialised before the next starts. This frees its shuffle files and avoids
    recomputing completed batches if an executor is lost.
    """
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        math.ceil(pairs.count() / max(n_blocks * _COPIES_PER_BATCH / 2, 2 * n_cores)), 1
    )
    block_id = explode(array_distinct(array("left", "right")))
    summaries = []
    for batch_id in range(n_batches):
        batch_pairs = pairs.filter(
            pmod(xxhash64("left", "right"), lit(n_batches)) == batch_id
        )
        members = LookupTable(
            batch_pairs.withColumn("block", block_id), ["block"]
        ).join(blocks, "inner")
        summaries.append(
            stage(
                members.groupBy("left", "right").applyInArrow(
                    join_fn, EDGE_SUMMARY_SCHEMA
                )
            )
        )
        if len(summaries) == _WAVES_PER_MERGE:
            summaries = [
                stage(
                    union(summaries)
                    .groupBy("id", "root")
                    .agg(F.sum("n_links").alias("n_links"))
                )
            ]
    return union(summaries)


def _join_blocks(block_pair: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Join two blocks, or self-join one, bisecting intervals until they are pruned or leaf-sized.

    Leaf intervals are prefiltered in float32, with a margin for the worst-case rounding error.
    Edges are added only after the cosine similarity is verified in float64.
    """
    block_pair = block_pair.sort_by("rank")
    unit_vectors, dims = _normalise_vectors(block_pair["embedding"])
    vectors_f32 = unit_vectors.astype(np.float32)
    prefilter_threshold = threshold - (unit_vectors.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )
    points = np.asarray(pc.list_flatten(block_pair["point"])).reshape(
        len(block_pair), -1
    )
    aggregator = EdgeAggregator(
        np.asarray(block_pair["id"]), np.asarray(block_pair["n"])
    )

    def split_interval(rows: slice) -> list[slice]:
        middle = (rows.start + rows.stop) // 2
        is_leaf = rows.stop - rows.start <= _LEAF_ROWS
        return (
            [rows] if is_leaf else [slice(rows.start, middle), slice(middle, rows.stop)]
        )

    def join_intervals(left: slice, right: slice) -> None:
        a, b = points[left], points[right]
        gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
        if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
            return
        child_pairs = [
            (x, y)
            for x in split_interval(left)
            for y in split_interval(right)
            if x.start <= y.start
        ]
        if len(child_pairs) > 1:
            for child_pair in child_pairs:
                join_intervals(*child_pair)
            return
        is_candidate = vectors_f32[left] @ vectors_f32[right].T >= prefilter_threshold
        if is_candidate.any():
            i = left.start + np.flatnonzero(is_candidate.any(axis=1))
            j = right.start + np.flatnonzero(is_candidate.any(axis=0))
            is_comparable = (i[:, None] < j) & (dims[i, None] == dims[j])
            aggregator.add_matrix(
                i, j, is_comparable & (unit_vectors[i] @ unit_vectors[j].T >= threshold)
            )

    offsets = arrays.run_bounds(np.asarray(block_pair["block"]))
    join_intervals(slice(*offsets[:2]), slice(*offsets[-2:]))
    return aggregator.summary()
