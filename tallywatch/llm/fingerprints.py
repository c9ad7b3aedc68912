"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes determines chunk boundaries, so an edit only affects the
boundaries next to it. Each chunk contributes one character to a signature. A fingerprint has the
format ``block size:signature:signature at twice the block size``, where the block size is the
expected chunk length and is chosen from the length of the text.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    try_divide,
    when,
    zeroifnull,
)

from tallywatch.llm import arrays
from tallywatch.llm.runtime import ship_package

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)
_BYTE_HASHES = arrays.mix64(
    np.arange(1, 257, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
).astype(np.uint32)
_MULTIPLIER = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
_ROLLING_WINDOW_BYTES = 7
_FEWEST_PIECES = 32
_USUAL_PIECES = 128
_MOST_PIECES = 256
_FINEST_LEVEL, _COARSEST_LEVEL = 1, 32


def fingerprint(text: Column) -> Column:
    """Compute a fingerprint of the full text, at most a few hundred characters for any input.

    Identical texts have identical fingerprints, and null is treated as an empty string.
    """
    ship_package(SparkSession.active())
    return arrow_udf(fingerprints, "string")(text.cast("string"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is 1 minus the normalised Levenshtein distance between their signatures at the
    smallest common block size. Identical fingerprints score 1. Fingerprints with no common block
    size come from texts of very different lengths and score 0.
    """
    (left_block_size, *left_signatures), (right_block_size, *right_signatures) = (
        [split_part(side, lit(":"), lit(n)) for n in (1, 2, 3)]
        for side in (left, right)
    )

    def score_signatures(a: Column, b: Column) -> Column:
        max_length = greatest(length(a), length(b))
        return zeroifnull(1 - try_divide(levenshtein(a, b), max_length))

    size_ratio = left_block_size.cast("bigint") / right_block_size.cast("bigint")
    return (
        when(left == right, 1.0)
        .when(
            size_ratio == 1, score_signatures(left_signatures[0], right_signatures[0])
        )
        .when(
            size_ratio == 2, score_signatures(left_signatures[0], right_signatures[1])
        )
        .when(
            size_ratio == 0.5, score_signatures(left_signatures[1], right_signatures[0])
        )
        .when(size_ratio.isNotNull(), 0.0)
    )


def fingerprints(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text in a batch."""
    results = []
    for batch in arrays.slice_batch(pa.record_batch({"text": texts})):
        data, offsets = arrays.flat(batch["text"])
        hashes = _rolling_hashes(data, offsets)
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint32), np.cumsum(hashes, dtype=np.uint32)]
        )
        results += [
            _fingerprint_text(hashes[a:b], prefix_sums[a : b + 1])
            for a, b in pairwise(offsets.tolist())
        ]
    return pa.array(results, pa.string())


def _rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte. Windows do not cross text boundaries."""
    byte_hashes = _BYTE_HASHES.take(data)
    hashes = byte_hashes.copy()
    for lag in range(1, _ROLLING_WINDOW_BYTES):
        byte_hashes *= _MULTIPLIER
        byte_hashes[(offsets[1:] - lag)[np.diff(offsets) >= lag]] = 0
        hashes[lag:] += byte_hashes[:-lag]
    hashes ^= hashes >> 15
    return hashes * _MULTIPLIER


def _fingerprint_text(hashes: np.ndarray, prefix_sums: np.ndarray) -> str:
    """Build one text's fingerprint from its rolling hashes.

    The block size ``2 ** level`` is chosen from the text length, then adjusted for repetitive text.
    """

    def find_chunk_ends(level: int) -> np.ndarray:
        return np.flatnonzero(hashes[:-1] < (2**32 - 1) >> level)

    def build_signature(chunk_ends: np.ndarray) -> str:
        boundary_sums = np.concatenate(
            [prefix_sums[:1], prefix_sums[chunk_ends + 1], prefix_sums[1:][-1:]]
        )
        return (
            _BASE64_ALPHABET[(boundary_sums[1:] - boundary_sums[:-1]) >> 26]
            .tobytes()
            .decode()
        )

    level = max((len(hashes) // _USUAL_PIECES).bit_length(), _FINEST_LEVEL)
    chunk_ends = find_chunk_ends(level)
    while len(chunk_ends) < _FEWEST_PIECES and level > _FINEST_LEVEL:
        level -= 1
        chunk_ends = find_chunk_ends(level)
    while len(chunk_ends) >= _MOST_PIECES and level < _COARSEST_LEVEL:
        level += 1
        chunk_ends = find_chunk_ends(level)
    coarse_ends = chunk_ends[hashes[chunk_ends] < (2**32 - 1) >> (level + 1)]
    return f"{2**level}:{build_signature(chunk_ends)}:{build_signature(coarse_ends)}"
