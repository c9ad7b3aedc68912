"""Find all byte or word windows of a text that also occur in an earlier document.

Each window has an anchor (minimizer): the minimum hash of its shorter n-grams, usually shared with
adjacent windows. Hash statistics identify the anchors that occur in multiple documents. Only the
text segments around those anchors are shuffled, sharded by their anchors' leader. Identical windows
have the same anchor, so they are compared by content in one shard: hashes only affect partitioning.

A skewed leader, such as a licence found in a third of all documents, is salted across shards. Each
shard then emits its distinct windows once, and a second pass groups them by content hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, lit, pmod, xxhash64

from tallywatch.errors import InvalidInputError
from tallywatch.llm import arrays
from tallywatch.llm.census import HashStats, map_with_hash_stats
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.runtime import get_block_bytes, choose_partition_count, stage
from tallywatch.operators.lookup import LookupTable

Units = arrays.ByteBatch | arrays.WordBatch
_SEGMENT_SCHEMA = "doc_id long, start long, leader long, content binary"
_REPEAT_SCHEMA = "doc_id long, start long, end long, seen_by long, content binary"
_UNRESOLVED_SCHEMA = (
    "windows array<struct<content: binary, doc_id: long, starts: array<long>>>"
)
_SHARDS_PER_BLOCK = 4
# Long documents are split into chunks of this many windows so that every segment fits in a shard.
_CHUNK_LENGTH = 8192


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: row index, chunk index, first window and exclusive end."""

    rows: np.ndarray
    stretches: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class RepeatFinder:
    """Finds repeated windows of ``width`` units.

    ``classify`` assigns an id to the window at each position; identical windows get the same id.
    """

    units: type[Units]
    width: int
    classify: Callable[[Units, int], np.ndarray]

    def __post_init__(self):
        if self.width < 1:
            raise InvalidInputError("a window must have a positive width")

    def repeats(self, corpus: Corpus) -> DataFrame:
        """Find spans covering exactly the windows seen in a smaller ``doc_id``. Spans may overlap.

        Returns ``doc_id``, ``start`` and ``end`` (in units), ``content``, and ``seen_by``: a
        smaller id such that every window of the span occurs in that document or an earlier one.
        """
        spark = corpus.rows.sparkSession
        segments = stage(
            map_with_hash_stats(
                corpus, self._anchor_hashes, self._segments, _SEGMENT_SCHEMA
            )
        )
        shard_bytes = max(get_block_bytes(spark) // _SHARDS_PER_BLOCK, 1)
        sizes = stage(
            segments.groupBy("leader").agg(F.sum(length("content")).alias("size"))
        )
        n_shards = choose_partition_count(
            spark, sizes.agg(F.sum("size")).first()[0] or 0, shard_bytes
        )
        salt_counts = sizes.select(
            "leader", ceil(col("size") / shard_bytes).alias("n_parts")
        )
        salt = pmod(xxhash64("doc_id", "start"), "n_parts")
        shard_results = stage(
            LookupTable(salt_counts.filter("n_parts > 1"), ["leader"])
            .join(segments)
            .withColumn("is_split", col("n_parts").isNotNull())
            .withColumn("shard", pmod(xxhash64("leader", salt), lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: self._compare(shard, n_shards),
                f"{_REPEAT_SCHEMA}, bucket long, {_UNRESOLVED_SCHEMA}",
            )
        )
        unresolved = shard_results.filter("bucket IS NOT NULL").select(
            "bucket", "windows"
        )
        resolved = unresolved.groupBy("bucket").applyInArrow(
            lambda t: self._settle(t), _REPEAT_SCHEMA
        )
        return (
            shard_results.filter("bucket IS NULL")
            .drop("bucket", "windows")
            .unionByName(resolved)
        )

    def _anchors(self, units: Units) -> tuple[np.ndarray, WindowRuns]:
        """Group consecutive windows that share an anchor, and return the anchors and their runs."""
        ngram_size, min_hashes = units.grams(max(2 * self.width // 3, 1))
        n_covered = 1
        ngrams_per_window = self.width - ngram_size + 1
        while n_covered < ngrams_per_window:
            step = min(n_covered, ngrams_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        window_ends = np.maximum(units.bounds[1:] - self.width + 1, units.bounds[:-1])
        is_boundary = np.zeros(units.bounds[-1] + 1, bool)
        is_boundary[1 : max(len(min_hashes), 1)] = min_hashes[1:] != min_hashes[:-1]
        n_chunks = -(-np.diff(units.bounds) // _CHUNK_LENGTH)
        rows = np.repeat(np.arange(len(n_chunks)), n_chunks)
        chunk_offsets = units.bounds[rows] + _CHUNK_LENGTH * arrays.concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        chunk_offsets = np.append(chunk_offsets, units.bounds[-1])
        is_boundary[chunk_offsets] = is_boundary[window_ends] = True
        offsets = np.flatnonzero(is_boundary)
        chunk_ids = arrays.run_indices(np.searchsorted(offsets, chunk_offsets))
        valid = np.flatnonzero(offsets[:-1] < window_ends[rows][chunk_ids])
        runs = WindowRuns(
            rows[chunk_ids[valid]], chunk_ids[valid], offsets[valid], offsets[valid + 1]
        )
        return arrays.mix64(min_hashes[runs.firsts]), runs

    def _anchor_hashes(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchors, runs = self._anchors(self.units(docs["text"]))
        return anchors, runs.stretches

    def _segments(self, docs: pa.Table, hash_stats: HashStats) -> pa.Table:
        """Extract the text whose anchors also occur elsewhere, split where the leader changes."""
        units = self.units(docs["text"])
        anchors, runs = self._anchors(units)
        _, leaders = hash_stats.look_up(anchors)
        offsets = arrays.run_bounds(runs.stretches, leaders)
        is_shared = leaders[offsets[:-1]] >= 0
        first = offsets[:-1][is_shared]
        last = offsets[1:][is_shared] - 1
        return pa.table(
            {
                "doc_id": docs["doc_id"].take(runs.rows[first]),
                "start": runs.firsts[first] - units.bounds[runs.rows[first]],
                "leader": leaders[first],
                "content": units.cut(
                    runs.firsts[first], runs.ends[last] + self.width - 1
                ),
            }
        )

    def _compare(self, shard: pa.Table, n_buckets: int) -> pa.Table:
        """Return the repeats within a shard, plus the unresolved windows of salted leaders."""
        units = self.units(shard["content"])
        n_windows = np.diff(units.bounds) - self.width + 1
        positions = arrays.concat_ranges(units.bounds[:-1], n_windows)
        rows = np.repeat(np.arange(len(shard)), n_windows)
        window_ids = self.classify(units, self.width)[positions]
        doc_ids = np.asarray(shard["doc_id"])[rows]
        starts = positions + (np.asarray(shard["start"]) - units.bounds[:-1])[rows]
        min_doc_ids = _min_doc_id_per_group(window_ids, doc_ids)
        is_repeat = min_doc_ids < doc_ids

        offsets = arrays.run_bounds(rows, is_repeat)
        is_repeat_run = is_repeat[offsets[:-1]]
        first = offsets[:-1][is_repeat_run]
        last = offsets[1:][is_repeat_run] - 1
        repeats = {
            "doc_id": doc_ids[first],
            "start": starts[first],
            "end": starts[last] + self.width,
            "seen_by": np.maximum.reduceat(min_doc_ids, offsets[:-1])[is_repeat_run],
            "content": units.cut(positions[first], positions[last] + self.width),
        }

        pending = np.flatnonzero(~is_repeat & np.asarray(shard["is_split"])[rows])
        pending = pending[np.argsort(window_ids[pending])]
        offsets = arrays.run_bounds(window_ids[pending])
        first = pending[offsets[:-1]]
        windows = {
            "content": units.cut(positions[first], positions[first] + self.width),
            "doc_id": doc_ids[first],
            "starts": pa.ListArray.from_arrays(
                offsets.astype(np.int32), starts[pending]
            ),
        }
        unresolved = _group_by_bucket(pa.record_batch(windows), n_buckets)
        return pa.concat_tables(
            [pa.table(repeats), unresolved], promote_options="default"
        )

    def _settle(self, bucket: pa.Table) -> pa.Table:
        """Find cross-shard repeats among windows that were the earliest in their own shard."""
        windows = pc.list_flatten(bucket["windows"]).combine_chunks()
        contents, doc_ids, starts = windows.flatten()
        doc_ids = np.asarray(doc_ids)
        min_doc_ids = _min_doc_id_per_group(
            np.asarray(contents.dictionary_encode().indices), doc_ids
        )
        rows = np.asarray(starts.value_parent_indices())
        starts = np.asarray(starts.flatten())
        is_repeat = (min_doc_ids < doc_ids)[rows]
        rows, starts = rows[is_repeat], starts[is_repeat]
        return pa.table(
            {
                "doc_id": doc_ids[rows],
                "start": starts,
                "end": starts + self.width,
                "seen_by": min_doc_ids[rows],
                "content": contents.take(rows),
            }
        )


def _min_doc_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return, for each entry, the minimum document id in its group."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids]


def _group_by_bucket(windows: pa.RecordBatch, n_buckets: int) -> pa.Table:
    """Bucket windows by content hash and return one row per bucket."""
    data, offsets = arrays.flat(windows["content"])
    buckets = (arrays.hash_spans(data, offsets[:-1], offsets[1:]) % n_buckets).astype(
        np.int64
    )
    order = np.argsort(buckets)
    offsets = arrays.run_bounds(buckets[order])
    lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), windows.take(order).to_struct_array()
    )
    return pa.table({"bucket": buckets[order[offsets[:-1]]], "windows": lists})
