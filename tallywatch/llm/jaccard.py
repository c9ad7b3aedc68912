"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count every shingle's document frequency to get a global order from common to rare.
2. Apply prefix filtering: two similar sets must share one of their rarest few shingles. A set is
   pruned if those shingles are all unique to it. Otherwise it is assigned to the group of each such
   shingle's leader, which is usually a single group.
3. Deduplicate identical sets, keeping their count, and partition large groups into tiles.
4. Use a prefix tree to join each tile with itself and with the first tile of its group.
5. Merge the task outputs, which are edge counts and spanning trees rather than pairs.
6. Join any sets still outside their group's largest component with the whole group.

The cost of a large group of near-duplicates is therefore linear in its size. An all-pairs join of
its tiles is only needed to count every edge.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallywatch.errors import InvalidInputError
from tallywatch.llm import arrays
from tallywatch.llm.census import HashStats, map_with_hash_stats
from tallywatch.llm.components import EDGE_SUMMARY_SCHEMA, EdgeAggregator, classes
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.prefix_tree import TokenSets, find_similar_pairs
from tallywatch.llm.runtime import (
    join_lookup,
    get_block_bytes,
    choose_partition_count,
    stage,
    staged_result,
)
from tallywatch.operators.lookup import LookupTable

_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, tokens binary, groups array<long>"
)
# Minimum estimated size of a set in bytes, which caps the number of sets per tile.
_MIN_SIZE = 1024
_RARITY_BITS = 6


@staged_result
def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, count_links: bool = False
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets meet the Jaccard similarity threshold.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and, if ``count_links`` is set, ``n_links`` (the number of directly
    linked documents).

    ASCII letters are lower-cased. A text with fewer than ``width`` words is a single shingle; a
    null or blank text has no shingles and is never linked. The threshold is inclusive. Texts are
    never truncated, and shingles are compared by 58-bit hashes. Ids and other columns are handled
    as in :meth:`Corpus.of`. Empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise InvalidInputError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = stage(
        map_with_hash_stats(
            Corpus.of(docs),
            lambda batch: _hash_shingles(batch["text"], width),
            lambda batch, hash_stats: _build_ordered_sets(
                batch, hash_stats, width, min_similarity
            ),
            _SHINGLE_SET_SCHEMA,
        )
    )
    candidates = shingle_sets.filter("digest IS NOT NULL")
    digest_groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("id"), count("*").alias("n")
    )
    digest_groups = stage(digest_groups)
    candidate_sets = candidates.select(
        col("doc_id").alias("id"), "n_shingles", "tokens", "groups"
    )
    group_join = _GroupJoin(
        join_lookup(candidate_sets, digest_groups.drop("digest"), "id", "inner"),
        min_similarity,
    )
    components = group_join.all_links() if count_links else group_join.spanning_links()
    digest_components = digest_groups.join(
        components.hint("merge"), "id", "left"
    ).select(
        "digest",
        coalesce("component_id", "id").alias("component_id"),
        (zeroifnull("n_links") + col("n") - 1).alias("n_links"),
    )
    members = candidates.select("digest", "doc_id", "n_shingles")
    clustered = (
        LookupTable(stage(digest_components), ["digest"])
        .join(members, "inner")
        .drop("digest")
    )
    singletons = shingle_sets.filter("digest IS NULL").select("doc_id", "n_shingles")
    singletons = singletons.withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    result = clustered.unionByName(singletons)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, with all columns.

    If several rows share that id, the one whose text was compared is kept.
    """
    canonical_ids = (
        jaccard_join(docs, width, threshold)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    if not docs.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        sort_key = struct(coalesce("row.text", lit("")), col("row").cast("string"))
        rows = rows.groupBy("doc_id").agg(max_by("row", sort_key).alias("row"))
    return join_lookup(rows, canonical_ids, "doc_id", "left_semi").select("row.*")


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the row index of each hash."""
    words = arrays.WordBatch(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the shingle width still gets its own window.
    padded_offsets = words.bounds + np.arange(len(words.bounds)) * (width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    counts = np.maximum(counts - width + 1, counts > 0)
    hashes = arrays.mix64(
        arrays.hash_windows(padded, width)[
            arrays.concat_ranges(padded_offsets[:-1], counts)
        ]
    )
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    row_indices = arrays.run_indices(offsets)
    unique_indices = arrays.run_bounds(hashes, row_indices)[:-1]
    return hashes[unique_indices], row_indices[unique_indices]


def _build_ordered_sets(
    docs: pa.Table, hash_stats: HashStats, width: int, min_similarity: Fraction
) -> pa.Table:
    """Return each document's shingle count and, for match candidates, shared shingles and groups.

    A token packs a shingle's rarity into the high bits and its hash into the low bits, so sorting
    tokens puts them in the global order.
    """
    hashes, row_indices = _hash_shingles(docs["text"], width)
    counts, leaders = hash_stats.look_up(hashes)
    sizes = np.bincount(row_indices, minlength=len(docs))
    is_shared = counts > 1
    rarity = 2**_RARITY_BITS - 1 - np.frexp(counts[is_shared])[1].astype(np.uint64)
    tokens = rarity << (64 - _RARITY_BITS) | hashes[is_shared] >> _RARITY_BITS
    leaders = leaders[is_shared]
    offsets = np.searchsorted(row_indices[is_shared], np.arange(len(docs) + 1))
    min_overlap = np.maximum(
        -(-sizes * min_similarity.numerator // min_similarity.denominator), 1
    )
    digests, token_blobs, groups = ([None] * len(docs) for _ in range(3))
    for row in np.flatnonzero(np.diff(offsets) >= min_overlap):
        order = offsets[row] + np.argsort(tokens[offsets[row] : offsets[row + 1]])
        token_blobs[row] = tokens[order].tobytes()
        groups[row] = np.unique(leaders[order[min_overlap[row] - 1 :]])
        digests[row] = xxhash.xxh3_128_digest(
            hashes[slice(*np.searchsorted(row_indices, [row, row + 1]))]
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": pa.array(token_blobs, pa.binary()),
            "groups": pa.array(groups, pa.list_(pa.int64())),
        }
    )


class _GroupJoin:
    """Self-joins the distinct sets in each group, in cells of one or two size-bounded tiles."""

    def __init__(self, shingle_sets: DataFrame, min_similarity: Fraction):
        self.least = min_similarity
        self.spark = shingle_sets.sparkSession
        set_bytes = greatest(8 * col("n_shingles"), lit(_MIN_SIZE))
        members = shingle_sets.withColumn("size", set_bytes).withColumn(
            "group", explode("groups")
        )
        groups = members.groupBy("group").agg(*_size_aggregates()).filter("n_sets > 1")
        self.groups = stage(groups.withColumn("n_tiles", self._tiles("size", "n_sets")))
        tile_counts = LookupTable(self.groups.select("group", "n_tiles"), ["group"])
        self.members = tile_counts.join(members, "inner").withColumn(
            "tile", _hash_bucket(col("n_tiles"))
        )

    def all_links(self) -> DataFrame:
        """Compute components (see :func:`classes`) from all edges, counting each edge once."""
        cells = self.members.withColumn(
            "other", explode(_index_sequence(col("n_tiles")))
        )
        return classes(self._join(cells, self._total(self.groups, "size * n_tiles")))

    def spanning_links(self) -> DataFrame:
        """Compute components (see :func:`classes`) from enough edges to preserve connectivity."""
        # Duplicate pairs are harmless here, so there is no need to track a set's other groups.
        members = self.members.withColumn("groups", array("group"))
        tile = col("tile")
        n_tiles = col("n_tiles")
        n_unresolved = col("n_open")
        other_tiles = when(tile == 0, _index_sequence(n_tiles)).otherwise(
            array(lit(0), tile)
        )
        cells = members.withColumn("other", explode(other_tiles))
        components = stage(classes(self._join(cells, self._total(self.groups, "size"))))

        large_group_sets = join_lookup(
            members.filter(n_tiles > 1), components, "id"
        ).drop("n_tiles")
        large_group_sets = large_group_sets.withColumn(
            "component_id", coalesce("component_id", "id")
        )
        unresolved_groups = stage(self._unsettled_groups(large_group_sets))
        if not (shuffle_bytes := self._total(unresolved_groups, "size * n_open")):
            return components
        is_unresolved = col("component_id") != col("largest")
        new_tile = when(is_unresolved, _hash_bucket(n_unresolved)).otherwise(
            n_unresolved + _hash_bucket(n_tiles - n_unresolved)
        )
        cells = (
            LookupTable(unresolved_groups.drop("size"), ["group"])
            .join(large_group_sets, "inner")
            .withColumn("tile", new_tile)
            .withColumn(
                "other",
                explode(
                    _index_sequence(
                        when(is_unresolved, n_tiles).otherwise(n_unresolved)
                    )
                ),
            )
        )
        first_pass_summaries = components.withColumnRenamed("component_id", "root")
        return classes(
            first_pass_summaries.unionByName(self._join(cells, shuffle_bytes))
        )

    def _unsettled_groups(self, members: DataFrame) -> DataFrame:
        """Return the groups that still contain more than one component.

        ``largest`` is the id of the largest component, ``n_open`` is the number of tiles for the
        sets outside it, and ``n_tiles`` is the total number of tiles.
        """
        groups = (
            members.groupBy("group", "component_id")
            .agg(*_size_aggregates())
            .groupBy("group")
            .agg(
                *[F.sum(name).alias(name) for name in ("size", "n_sets")],
                F.max(struct("size", "n_sets", "component_id")).alias("top"),
            )
        )
        n_unresolved = self._tiles("size - top.size", "n_sets - top.n_sets")
        return groups.filter(n_unresolved > 0).select(
            "group",
            "size",
            col("top.component_id").alias("largest"),
            n_unresolved.alias("n_open"),
            (n_unresolved + self._tiles("top.size", "top.n_sets")).alias("n_tiles"),
        )

    def _join(self, cells: DataFrame, shuffle_bytes: int) -> DataFrame:
        """Hash-partition the cells, each a (``tile``, ``other``) pair, into bundles and join them."""
        min_similarity = self.least
        n_bundles = choose_partition_count(
            self.spark, shuffle_bytes, get_block_bytes(self.spark)
        )
        tile, other_tile = col("tile"), col("other")
        cell_id = least(tile, other_tile) * col("n_tiles") + greatest(tile, other_tile)
        return (
            cells.withColumns({"cell": cell_id, "side": signum(tile - other_tile)})
            .select(
                "group", "cell", "side", "id", "n", "n_shingles", "tokens", "groups"
            )
            .withColumn("bundle", pmod(xxhash64("group", "cell"), lit(n_bundles)))
            .groupBy("bundle")
            .applyInArrow(
                lambda bundle: _join_bundle(bundle, min_similarity), EDGE_SUMMARY_SCHEMA
            )
        )

    def _tiles(self, size_expr: str, n_sets_expr: str) -> Column:
        return least(
            ceil(F.expr(size_expr) / get_block_bytes(self.spark)), F.expr(n_sets_expr)
        )

    @staticmethod
    def _total(groups: DataFrame, expr: str) -> int:
        return groups.agg(F.sum(F.expr(expr))).first()[0] or 0


def _size_aggregates() -> list[Column]:
    return [F.sum("size").alias("size"), count("*").alias("n_sets")]


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("id"), n_buckets)


def _index_sequence(length: Column) -> Column:
    return sequence(lit(0), length - 1)


def _join_bundle(bundle: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Join each cell in a bundle. A pair sharing several ``groups`` is counted only in the first."""
    bundle = bundle.sort_by(
        [("group", "ascending"), ("cell", "ascending")]
    ).combine_chunks()
    group_ids, cell_ids, sides, ids, weights, sizes = (
        np.asarray(bundle[name])
        for name in ("group", "cell", "side", "id", "n", "n_shingles")
    )
    tokens, token_offsets = arrays.decode_blobs(bundle["tokens"], np.uint64)
    all_groups = np.asarray(pc.list_flatten(bundle["groups"]))
    row_indices = np.asarray(pc.list_parent_indices(bundle["groups"]))
    is_earlier = all_groups < group_ids[row_indices]
    earlier_groups = all_groups[is_earlier]
    group_offsets = row_indices[is_earlier].searchsorted(range(len(ids) + 1))
    unique_ids, first_indices, nodes = np.unique(
        ids, return_index=True, return_inverse=True
    )
    aggregator = EdgeAggregator(unique_ids, weights[first_indices])
    for start, end in pairwise(arrays.run_bounds(group_ids, cell_ids)):
        rows = slice(start, end)
        offsets = token_offsets[start : end + 1]
        earlier_offsets = group_offsets[start : end + 1]
        probe_rows = np.flatnonzero(sides[rows] > 0) if sides[start] else None
        token_sets = TokenSets(
            tokens[offsets[0] : offsets[-1]], offsets - offsets[0], sizes[rows]
        )
        earlier_bitsets = TokenSets(
            earlier_groups[earlier_offsets[0] : earlier_offsets[-1]],
            earlier_offsets - earlier_offsets[0],
            sizes[rows],
        ).bits
        for row, matches in find_similar_pairs(
            token_sets, np.flatnonzero(sides[rows] <= 0), probe_rows, min_similarity
        ):
            matches = matches[
                ~(earlier_bitsets[matches] & earlier_bitsets[row]).any(axis=1)
            ]
            aggregator.add(
                np.full(len(matches), nodes[start + row]), nodes[start + matches]
            )
    return aggregator.summary()
