"""NumPy views of Arrow batches for vectorised text processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_SPAN = 32
_CACHE_CHUNK_SIZE = 2**18


def slice_batch(
    batch, column: str = "text", limit: int = _CACHE_CHUNK_SIZE
) -> Iterator:
    """Split a batch or table into row slices with roughly ``limit`` bytes of ``column`` each."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0)) + 16
    for start, end in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, end - start)


def slice_batches(
    batches: Iterable, column: str = "text", limit: int = _CACHE_CHUNK_SIZE
) -> Iterator:
    """Apply :func:`slice_batch` to each batch and yield the slices in order."""
    for batch in batches:
        yield from slice_batch(batch, column, limit)


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary column, treating nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_binary()).combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode raw values as a binary column, with one blob per pair of consecutive offsets."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def decode_blobs(column, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column built by :func:`encode_blobs` into its values and offsets."""
    data, offsets = flat(column)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert run lengths to offsets, starting at 0 and ending at their sum."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by a span. Spans may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def read_64bit_windows(
    data: np.ndarray, dtype: str = "<u8", beyond: int = 0
) -> np.ndarray:
    """Read the 8-byte window at each position as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = read_64bit_windows(data)
    sizes = ends - starts
    hashes = (windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    ) * GOLDEN_RATIO_64
    hashes = mix64(hashes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = sizes[pending] - offset
        chunks = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunks)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    view = memoryview(data)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Combine each complete sliding window of ``width`` hashes spaced ``step`` apart."""
    n_windows = max(len(hashes) - (width - 1) * step, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(step, width * step, step):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return combined


class ByteBatch:
    """A batch of texts flattened into one byte array. ``bounds`` holds the text offsets."""

    def __init__(self, texts):
        self.data, self.bounds = flat(texts)

    def grams(self, max_width: int) -> tuple[int, np.ndarray]:
        """Return an efficient width up to ``max_width`` and the byte n-gram hashes for it."""
        width = max_width if max_width < 8 else max_width // 8 * 8
        windows = (
            read_64bit_windows(self.data) & _LOW_BYTE_MASKS[min(width, 8)]
        ) * _MIX_MULTIPLIERS[0]
        return width, hash_windows(windows ^ (windows >> 29), max(width // 8, 1), 8)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each span."""
        raw = self.data.tobytes()
        return pa.array(
            [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )


class WordBatch:
    """A batch of texts split on ASCII whitespace and flattened into one word sequence.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``bounds`` holds text offsets in words.
    """

    def __init__(self, texts):
        self.data, self.byte_bounds = flat(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def column(self) -> pa.Array:
        """Return the words as a binary column."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return encode_blobs(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def grams(self, max_width: int) -> tuple[int, np.ndarray]:
        """Return ``max_width`` and the word n-gram hashes for that width."""
        return max_width, hash_windows(self.hashes(), max_width)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the words of each span, joined by single spaces."""
        raw = self.data.tobytes()
        spans = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array([b" ".join(raw[a:b].split()) for a, b in spans], pa.binary())
