"""Distributed hash counting to find the hashes each document shares with other documents.

Documents are hash-partitioned into blocks of bounded size. A block sends each distinct hash once
to the bucket that owns it, and the bucket responds only for hashes found in multiple documents.
A hash that occurs everywhere therefore costs one entry per block, and a unique one costs six bytes.

With very many blocks, each bucket would receive too many request rows of only a hash or two.
Requests then go through relays, each of which pre-aggregates a range of blocks and buckets. This
cuts the fan-in of every block, relay and bucket to about sqrt(n_blocks), with identical results.

Hashes are shuffled as a bucket id plus 32 bits, so collisions are possible. A collision can
inflate a hash's count, but all documents containing that hash always get the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tallywatch.llm import arrays
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.runtime import get_block_bytes, choose_partition_count, ship_package
from tallywatch.operators.staging import get_rows_per_task

_KEY_BITS = 32
_OWNER_BITS = 16
# Request rows are wider than typical rows, so each counts as this many when sizing a task.
_ROWS_PER_REQUEST = 4
_REQUEST_SCHEMA = "block long, bucket long, keys binary, counts binary, holders binary"
_RESPONSE_SCHEMA = "block long, bucket long, keys binary, counts binary, leaders binary"


class HashStats:
    """Corpus-wide statistics for the hashes in one block."""

    def __init__(self, key_counts: _KeyCounts, n_buckets: int):
        self._known = key_counts
        self._n_buckets = n_buckets

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's corpus-wide count and leader, or 1 and -1 if only one document has it.

        The leader identifies the first document containing the hash, in a fixed document order.
        Most hashes of a duplicated passage share a leader, so it can serve as a shuffle key that
        co-locates the duplicates without splitting the passage.
        """
        return self._known.find(_bucketed_keys(hashes, self._n_buckets))


def map_with_hash_stats(
    corpus: Corpus,
    hash_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, HashStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each batch of documents and its corpus-wide hash statistics.

    ``hash_fn`` returns a batch's hashes and the zero-based index of each hash's owner. An owner is
    a row, or a part of a row that should be treated as a separate document.
    """
    spark = corpus.rows.sparkSession
    ship_package(spark)
    n_blocks = n_buckets = choose_partition_count(
        spark, corpus.n_bytes, get_block_bytes(spark)
    )
    is_direct = n_blocks * _ROWS_PER_REQUEST <= get_rows_per_task(spark)
    relay_bits = 0 if is_direct else n_blocks.bit_length() // 2
    hop = _ShuffleHop(_KEY_BITS + relay_bits, _OWNER_BITS)

    def build_requests(block: pa.Table) -> pa.Table:
        keys, owners, owner_offset = [], [], 0
        for docs in arrays.slice_batch(block.sort_by("doc_id")):
            hashes, batch_owners = hash_fn(docs)
            keys.append(_bucketed_keys(hashes, n_buckets))
            owners.append((batch_owners + owner_offset).astype(np.int32))
            owner_offset += batch_owners.max(initial=0) + 1
        block_id = block["block"][0].as_py()
        return hop.reports(
            _aggregate_block_keys(
                block_id, np.concatenate(keys), np.concatenate(owners)
            )
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        hash_stats = HashStats(hop.answered(responses), n_buckets)
        return pa.concat_tables(
            map_fn(docs, hash_stats) for docs in arrays.slice_batch(block)
        )

    blocks_df = corpus.rows.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    responses_df = (
        _query_buckets(requests_df, hop)
        if is_direct
        else _query_via_relays(requests_df, hop, relay_bits)
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


class _KeyCounts(NamedTuple):
    """Keys with counts and leaders. A leader packs a block id (high bits) and an owner index."""

    keys: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray

    def merged(self) -> tuple[_KeyCounts, np.ndarray]:
        """Aggregate by key, returning the sorted result and each input entry's index in it."""
        order = np.argsort(self.keys)
        offsets = arrays.run_bounds(self.keys[order])
        inverse = np.empty(len(order), np.int64)
        inverse[order] = arrays.run_indices(offsets)
        counts = np.add.reduceat(self.counts[order], offsets[:-1])
        leaders = np.minimum.reduceat(self.leaders[order], offsets[:-1])
        return _KeyCounts(self.keys[order[offsets[:-1]]], counts, leaders), inverse

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up counts and leaders. Entries must be sorted and end with a sentinel for misses."""
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.searchsorted(self.keys, keys[order])
        indices[self.keys[indices] != keys] = -1
        return self.counts[indices], self.leaders[indices]


class _ShuffleHop(NamedTuple):
    """Row encoding for the requests and responses of one shuffle hop.

    The fields give the low bits stored per key and leader. ``bucket`` and ``block`` hold the rest.
    """

    key_bits: int
    holder_bits: int

    def reports(self, entries: _KeyCounts) -> pa.Table:
        """Encode a sender's key-sorted entries as one request row per receiver."""
        keys, counts, leaders = entries
        offsets = arrays.run_bounds(keys >> self.key_bits)
        return pa.table(
            {
                "block": leaders[offsets[:-1]] >> self.holder_bits,
                "bucket": keys[offsets[:-1]] >> self.key_bits,
                "keys": arrays.encode_blobs(_low_bits(keys, self.key_bits), offsets),
                "counts": arrays.encode_blobs(counts.astype(self._count_type), offsets),
                "holders": arrays.encode_blobs(
                    _low_bits(leaders, self.holder_bits), offsets
                ),
            }
        )

    def reported(self, requests: pa.Table) -> _KeyCounts:
        """Decode requests into entries, preserving row order."""
        return _KeyCounts(
            _combine_bits(requests["bucket"], requests["keys"], self.key_bits),
            arrays.decode_blobs(requests["counts"], self._count_type)[0].astype(
                np.int64
            ),
            _combine_bits(requests["block"], requests["holders"], self.holder_bits),
        )

    def answers(
        self, requests: pa.Table, counts: np.ndarray, leaders: np.ndarray
    ) -> pa.Table:
        """Encode responses for shared keys, given each requested entry's final count and leader."""
        keys, offsets = arrays.decode_blobs(
            requests["keys"], _unsigned_dtype(self.key_bits)
        )
        shared_indices = np.flatnonzero(counts > 1)
        offsets = np.searchsorted(shared_indices, offsets)
        responses = {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "keys": arrays.encode_blobs(keys[shared_indices], offsets),
            "counts": arrays.encode_blobs(counts[shared_indices], offsets),
            "leaders": arrays.encode_blobs(leaders[shared_indices], offsets),
        }
        return pa.table(responses).filter(np.diff(offsets) > 0)

    def answered(self, responses: pa.Table) -> _KeyCounts:
        """Decode the responses to a sender into sorted entries, plus a sentinel for unique keys."""
        responses = responses.sort_by("bucket")
        keys = _combine_bits(responses["bucket"], responses["keys"], self.key_bits)
        return _KeyCounts(
            np.append(keys, np.iinfo(np.int64).max),
            np.append(arrays.decode_blobs(responses["counts"], np.int64)[0], 1),
            np.append(arrays.decode_blobs(responses["leaders"], np.int64)[0], -1),
        )

    @property
    def _count_type(self) -> np.dtype:
        return _unsigned_dtype(2 * self.holder_bits)


def _query_buckets(requests_df: DataFrame, hop: _ShuffleHop) -> DataFrame:
    """Shuffle requests directly to their buckets and return the responses."""

    def build_responses(requests: pa.Table) -> pa.Table:
        totals, inverse = hop.reported(requests).merged()
        return hop.answers(requests, totals.counts[inverse], totals.leaders[inverse])

    return requests_df.groupBy("bucket").applyInArrow(build_responses, _RESPONSE_SCHEMA)


def _query_via_relays(
    requests_df: DataFrame, hop: _ShuffleHop, relay_bits: int
) -> DataFrame:
    """Query buckets via relays that each cover ``2 ** relay_bits`` blocks and as many buckets."""
    next_hop = _ShuffleHop(hop.key_bits - relay_bits, hop.holder_bits + relay_bits)

    def group_by_relay(df: DataFrame, block_bits: int, bucket_bits: int) -> GroupedData:
        relay_id = shiftright("block", block_bits) * 2**32 + shiftright(
            "bucket", bucket_bits
        )
        return df.withColumn("relay", relay_id).groupBy("relay")

    def forward_requests(requests: pa.Table) -> pa.Table:
        return next_hop.reports(hop.reported(requests).merged()[0])

    def forward_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return hop.answers(
            requests, *next_hop.answered(responses).find(hop.reported(requests).keys)
        )

    relays = group_by_relay(requests_df, relay_bits, 0)
    responses_df = _query_buckets(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_hop
    )
    return relays.cogroup(group_by_relay(responses_df, 0, relay_bits)).applyInArrow(
        forward_responses, _RESPONSE_SCHEMA
    )


def _bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys by replacing the high bits of each hash with its bucket id."""
    buckets = (hashes >> _KEY_BITS) * np.uint64(n_buckets) >> (64 - _KEY_BITS)
    return (buckets << _KEY_BITS | hashes & (2**_KEY_BITS - 1)).view(np.int64)


def _aggregate_block_keys(
    block_id: int, keys: np.ndarray, owners: np.ndarray
) -> _KeyCounts:
    """Aggregate a block's keys in ascending order. A key with a single owner gets a count of 1."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    offsets = arrays.run_bounds(keys)
    min_owner = np.minimum.reduceat(owners, offsets[:-1])
    max_owner = np.maximum.reduceat(owners, offsets[:-1])
    leaders = np.int64(block_id << _OWNER_BITS) | _low_bits(min_owner, _OWNER_BITS)
    return _KeyCounts(
        keys[offsets[:-1]],
        np.where(min_owner == max_owner, 1, np.diff(offsets)),
        leaders,
    )


def _unsigned_dtype(bits: int) -> np.dtype:
    return np.min_scalar_type(2**bits - 1)


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return (values & (2**bits - 1)).astype(_unsigned_dtype(bits))


def _combine_bits(high: pa.ChunkedArray, low: pa.ChunkedArray, bits: int) -> np.ndarray:
    """Reconstruct integers from per-row high bits and per-entry low bits."""
    values, offsets = arrays.decode_blobs(low, _unsigned_dtype(bits))
    return np.repeat(np.asarray(high) << bits, np.diff(offsets)) | values.astype(
        np.int64
    )
