"""Jaccard similarity join over a bounded group of sets, using prefix tree traversal."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tallywatch.llm import arrays


class TokenSets:
    """Sorted token sets, stored both as ranks in the group's vocabulary and as bitsets.

    Tokens that occur only once in the group are dropped. ``sizes`` holds the original set sizes,
    which include those tokens and any already dropped for being unique to one set.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray):
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared_indices = np.flatnonzero(counts[inverse] > 1)
        self.sizes = sizes
        self.ranks = (np.cumsum(counts > 1) - 1)[inverse[shared_indices]]
        self.bounds = np.searchsorted(shared_indices, bounds)
        self.lengths = np.diff(self.bounds)
        n_words = np.count_nonzero(counts > 1) // 64 + 1
        self.stride = 64 * n_words
        self.places = arrays.run_indices(self.bounds) * self.stride + self.ranks
        bits = np.zeros(len(sizes) * n_words, np.uint64)
        np.add.at(
            bits, self.places >> 6, np.uint64(1) << (self.places & 63).astype(np.uint64)
        )
        self.bits = bits.reshape(len(sizes), n_words)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.ranks[self.bounds[row] : self.bounds[row + 1]]

    def overlaps(
        self, rows: np.ndarray, row: int, min_rank: int, max_rank: int
    ) -> np.ndarray:
        """Count the ranks in ``[min_rank, max_rank]`` that each of ``rows`` shares with ``row``."""
        word_slice = slice(min_rank >> 6, (max_rank >> 6) + 1)
        mask = self.bits[row, word_slice].copy()
        mask[0] &= np.uint64(2**64 - 2 ** (min_rank & 63))
        mask[-1] &= np.uint64(2 ** ((max_rank & 63) + 1) - 1)
        return np.bitwise_count(self.bits[rows, word_slice] & mask).sum(
            axis=1, dtype=np.int64
        )

    def remaining(self, rows: np.ndarray, rank: int) -> np.ndarray:
        """Count the ranks greater than ``rank`` in each of ``rows``."""
        suffix_starts = np.searchsorted(
            self.places, rows * self.stride + rank, side="right"
        )
        return self.bounds[rows + 1] - suffix_starts


def find_similar_pairs(
    sets: TokenSets, indexed: np.ndarray, probes: np.ndarray | None, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets with the probes whose Jaccard similarity is at least ``threshold``.

    If ``probes`` is None, the indexed sets are self-joined and each pair is reported once.

    The indexed sets are sorted so that each node of their path-compressed trie covers a contiguous
    range. All probes traverse the trie together, and the overlap along an edge is computed once for
    the whole subtree. A probe is pruned when, even if all remaining tokens matched, its overlap
    would fall short of what the subtree's smallest set requires.
    """
    indexed = np.array(
        sorted(indexed, key=lambda row: sets[row].astype(">u4").tobytes()), np.int64
    )
    prefix_lengths = np.array(
        [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(indexed)],
        np.int64,
    )
    lengths = sets.lengths[indexed]
    sizes = sets.sizes[indexed]
    positions = np.full(len(sets.sizes), -1)
    if probes is None:
        probes, positions[indexed] = indexed, np.arange(len(indexed))
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator

    def meets_threshold(
        overlaps: np.ndarray, rows: np.ndarray, size: int
    ) -> np.ndarray:
        return overlaps * overlap_factor >= (sets.sizes[rows] + size) * size_factor

    stack = (
        [(0, len(indexed), 0, probes, np.zeros(len(probes), np.int64))]
        if len(indexed)
        else []
    )
    while stack:
        start, end, parent_depth, candidates, overlaps = stack.pop()
        depth = prefix_lengths[start : end - 1].min(initial=lengths[start])
        path = sets[indexed[start]][:depth]
        if depth > parent_depth:
            edge = int(path[parent_depth]), int(path[-1])
            overlaps = overlaps + sets.overlaps(candidates, indexed[start], *edge)
        remaining = (
            sets.remaining(candidates, path[-1]) if depth else sets.lengths[candidates]
        )
        max_overlaps = overlaps + np.minimum(
            remaining, lengths[start:end].max() - depth
        )
        can_match = meets_threshold(
            max_overlaps, candidates, sizes[start:end].min()
        ) & (positions[candidates] < end - 1)
        candidates, overlaps = candidates[can_match], overlaps[can_match]
        if not len(candidates):
            continue
        while start < end and lengths[start] == depth:
            is_match = meets_threshold(overlaps, candidates, sizes[start]) & (
                positions[candidates] < start
            )
            yield indexed[start], candidates[is_match]
            start += 1
        if start < end:
            splits = (
                start + 1 + np.flatnonzero(prefix_lengths[start : end - 1] == depth)
            ).tolist()
            stack += [
                (a, b, depth, candidates, overlaps)
                for a, b in pairwise([start, *splits, end])
            ]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    return mismatches[0] if len(mismatches) else min_length
