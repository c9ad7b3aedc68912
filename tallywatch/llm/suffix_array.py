"""Build a suffix array over one shard's bytes using two-stage sorting (Itoh and Tanaka, 1999)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallywatch.llm import arrays


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. Every other
    (L-type) suffix is one byte followed by a smaller suffix, so its order can be induced: a single
    ascending scan of the buckets visits successors in order and enqueues their predecessors.
    """
    if not len(data):
        return np.empty(0, np.int64)
    run_offsets = arrays.run_bounds(data)
    run_sizes = np.diff(run_offsets)
    run_bytes = data[run_offsets[:-1]]
    run_start = np.repeat(run_offsets[:-1], run_sizes)
    is_s_type = np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), run_sizes)
    s_suffixes = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    bucket_offsets = np.searchsorted(data[s_suffixes], np.arange(257))

    queues: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    sorted_buckets = []
    for byte in np.unique(run_bytes).tolist():
        # Each queued suffix starts at the last byte of a run. The rest follow, shortest first.
        run_ends = np.concatenate(queues[byte])
        sizes = run_ends - run_start[run_ends] + 1
        distances = arrays.concat_ranges(np.zeros_like(sizes), sizes)
        l_suffixes = (np.repeat(run_ends, sizes) - distances)[
            np.argsort(distances, kind="stable")
        ]
        bucket = np.concatenate(
            [l_suffixes, s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]]
        )
        sorted_buckets.append(bucket)

        induced = bucket[bucket > 0] - 1
        induced = induced[data[induced] > byte]
        induced = induced[np.argsort(data[induced], kind="stable")]
        for start, end in pairwise(arrays.run_bounds(data[induced]).tolist()):
            queues[data[induced[start]]].append(induced[start:end])
    return np.concatenate(sorted_buckets)


def lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    words = arrays.read_64bit_windows(data, beyond=depth)
    lengths = np.zeros(len(suffixes), np.int32)
    is_equal = np.ones(max(len(suffixes) - 1, 0), bool)
    for offset in range(0, depth, 8):
        keys = words[suffixes + offset]
        diff_bits = keys[1:] ^ keys[:-1]
        lengths[1:] += is_equal * (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        is_equal &= diff_bits == 0
    lengths[1:] = np.minimum(
        lengths[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    )
    return np.minimum(lengths, depth)


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only tied groups that are out of order."""
    words = arrays.read_64bit_windows(data, ">u8", depth).astype(np.uint64)
    starts = starts[np.argsort(words[starts])]
    keys = words[starts]
    is_tied = keys[1:] == keys[:-1]
    for offset in range(8, depth, 8):
        keys = words[starts + offset]
        if len(inversions := np.flatnonzero(is_tied & (keys[1:] < keys[:-1]))):
            group_ids = arrays.sizes_to_offsets(~is_tied)
            is_unsorted = np.zeros(group_ids[-1] + 1, bool)
            is_unsorted[group_ids[inversions]] = True
            indices = np.flatnonzero(is_unsorted[group_ids])
            sorted_indices = indices[np.lexsort([keys[indices], group_ids[indices]])]
            starts[indices], keys[indices] = (
                starts[sorted_indices],
                keys[sorted_indices],
            )
        is_tied &= keys[1:] == keys[:-1]
    return starts
