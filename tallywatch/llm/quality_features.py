"""Feature extraction for the quality classifier: hashed words, text structure and metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallywatch.llm import arrays

# Byte classes whose relative frequencies are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_BYTE_TO_CLASS = np.full(256, len(_BYTE_CLASSES), np.int64)
for _kind, _members in enumerate(_BYTE_CLASSES):
    _BYTE_TO_CLASS[list(_members)] = _kind
_BINS = 12
_STRUCTURE_SLOTS = 512
_BIN_VALUE = 0.25


class SparseFeatures(NamedTuple):
    """A CSR matrix with one non-empty row per document. ``bounds`` holds the row offsets."""

    indexes: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        """Return a matrix containing the given rows."""
        sizes = np.diff(self.bounds)[rows]
        positions = arrays.concat_ranges(self.bounds[rows], sizes)
        return SparseFeatures(
            self.indexes[positions],
            self.values[positions],
            arrays.sizes_to_offsets(sizes),
        )


def feature_count(word_bits: int) -> int:
    """Return the matrix width: structural features plus equal hash spaces for words and metadata."""
    return _STRUCTURE_SLOTS + 2 * 2**word_bits


def features(
    texts: pa.Array, metadata: Sequence[pa.Array], word_bits: int
) -> SparseFeatures:
    """Extract sparse features from full texts and their metadata.

    Words are weighted by the square root of their relative frequency, so weights do not scale with
    text length. Each structural statistic is encoded as both its value and a one-hot bin. Each
    column of ``metadata`` holds one category per document.
    """
    words = arrays.WordBatch(texts)
    n_docs = len(texts)
    hashes = words.hashes()
    rows = arrays.run_indices(words.bounds)
    word_rows, buckets, counts = _count_hashed_features(rows, hashes, word_bits)
    term_weights = np.sqrt(counts / np.diff(words.bounds)[word_rows])

    statistics = np.clip(_structural_features(words, hashes, rows), 0, 1)
    stat_indexes = np.arange(statistics.shape[1]) * (_BINS + 1) + np.zeros(
        (n_docs, 1), np.int64
    )
    indexes = [
        stat_indexes,
        stat_indexes + 1 + np.minimum(statistics * _BINS, _BINS - 1).astype(np.int64),
    ]
    for column in metadata:
        data, bounds = arrays.flat(column)
        category = arrays.hash_spans(data, bounds[:-1], bounds[1:]) >> (64 - word_bits)
        indexes.append(_STRUCTURE_SLOTS + 2**word_bits + category.astype(np.int64))
    indexes = np.column_stack(indexes)
    values = np.full(indexes.shape, _BIN_VALUE)
    values[:, : statistics.shape[1]] = statistics

    bounds = np.searchsorted(word_rows, np.arange(n_docs + 1))
    insert_positions = np.repeat(bounds[:-1], indexes.shape[1])
    return SparseFeatures(
        np.insert(_STRUCTURE_SLOTS + buckets, insert_positions, indexes.ravel()).astype(
            np.int32
        ),
        np.insert(term_weights, insert_positions, values.ravel()).astype(np.float32),
        bounds + np.arange(n_docs + 1) * indexes.shape[1],
    )


def _count_hashed_features(
    rows: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Bucket hashes by their leading bits and count each distinct (row, bucket) pair."""
    keys = np.sort(rows << bits | (hashes >> (64 - bits)).view(np.int64))
    run_bounds = arrays.run_bounds(keys)
    keys = keys[run_bounds[:-1]]
    return keys >> bits, keys & (2**bits - 1), np.diff(run_bounds)


def _structural_features(
    words: arrays.WordBatch, hashes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute byte, word and line statistics for each text, scaled to roughly [0, 1]."""
    n_docs = len(words.bounds) - 1
    n_classes = len(_BYTE_CLASSES) + 1
    n_bytes = np.diff(words.byte_bounds)
    n_words = np.diff(words.bounds)

    def mean_per_doc(
        doc_indices: np.ndarray, values: np.ndarray, total: np.ndarray = n_words
    ) -> np.ndarray:
        return np.bincount(doc_indices, values, n_docs) / np.maximum(total, 1)

    def duplicate_fraction(
        doc_indices: np.ndarray, item_hashes: np.ndarray
    ) -> np.ndarray:
        bucket_rows, _, counts = _count_hashed_features(doc_indices, item_hashes, 40)
        return mean_per_doc(
            bucket_rows, counts - 1, np.bincount(doc_indices, minlength=n_docs)
        )

    doc_class_keys = np.repeat(
        np.arange(n_docs) * n_classes, n_bytes
    ) + _BYTE_TO_CLASS.take(words.data)
    class_counts = np.bincount(doc_class_keys, minlength=n_docs * n_classes).reshape(
        n_docs, n_classes
    )
    word_lengths = words.ends - words.starts
    last_bytes = words.data[words.ends - 1]
    bucket_rows, _, counts = _count_hashed_features(rows, hashes, 40)
    top_word_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(top_word_counts, bucket_rows, counts)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    in_same_doc = rows[2:] == rows[:-2]

    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_bounds = np.union1d(line_starts, words.bounds)
    line_rows = rows[line_bounds[:-1]]
    n_lines = np.bincount(line_rows, minlength=n_docs)
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(n_bytes, 1)[:, None]),
            np.log1p(n_words) / 10,
            mean_per_doc(rows, word_lengths) / 16,
            mean_per_doc(rows, word_lengths <= 3),
            mean_per_doc(rows, word_lengths > 12),
            np.sqrt(mean_per_doc(rows, last_bytes == ord("."))),
            mean_per_doc(rows, words.data[words.starts] - np.uint8(ord("A")) < 26),
            mean_per_doc(bucket_rows, counts - 1),
            np.sqrt(top_word_counts / np.maximum(n_words, 1)),
            np.sqrt(mean_per_doc(rows[1:], is_adjacent_repeat)),
            duplicate_fraction(
                rows[2:][in_same_doc], arrays.hash_windows(hashes, 3)[in_same_doc]
            ),
            duplicate_fraction(line_rows, np.add.reduceat(hashes, line_bounds[:-1])),
            np.log1p(n_words / np.maximum(n_lines, 1)) / 8,
            mean_per_doc(
                line_rows, last_bytes[line_bounds[1:] - 1] == ord("."), n_lines
            ),
        ]
    )
