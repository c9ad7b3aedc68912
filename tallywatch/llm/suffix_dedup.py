"""Exact substring deduplication across documents using suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tallywatch.llm import arrays
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.repeats import RepeatFinder
from tallywatch.llm.runtime import staged_result
from tallywatch.llm.suffix_array import lcp_array, suffix_array

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, ``n_bytes`` (UTF-8 size), ``spans`` (maximal removed
    ranges, end exclusive) and ``kept`` (the remaining bytes, which may end mid-character).

    Substrings never cross documents, may overlap, and are matched against the original input.
    Repeats confined to one document are kept, and among identical texts the smallest id is left
    intact. Null text is treated as empty, and long text is not truncated. Ids and other columns
    are handled as in :meth:`Corpus.of`. Empty input produces empty output.
    """
    corpus = Corpus.of(docs)
    spans = _find_repeated_spans(corpus, length).hint("merge")
    return corpus.rows.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


@staged_result
def _find_repeated_spans(corpus: Corpus, length: int) -> DataFrame:
    repeats = RepeatFinder(arrays.ByteBatch, length, _assign_window_ids).repeats(corpus)
    return repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def _assign_window_ids(units: arrays.ByteBatch, length: int) -> np.ndarray:
    """Give identical windows one id by grouping adjacent sorted suffixes with LCP >= ``length``."""
    suffixes = suffix_array(units.data, length)
    window_ids = np.empty(len(suffixes), np.int64)
    window_ids[suffixes] = np.cumsum(lcp_array(units.data, suffixes, length) < length)
    return window_ids


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in arrays.slice_batches(batches):
        data, offsets = arrays.flat(docs["text"])
        span_counts = np.asarray(pc.list_value_length(docs["spans"]).fill_null(0))
        doc_starts = np.repeat(offsets[:-1], span_counts)
        starts, ends = (
            np.sort(doc_starts + np.asarray(e))
            for e in docs["spans"].flatten().flatten()
        )
        # Merge spans: with starts and ends sorted independently, split where start > previous end.
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            doc_starts[1:] != doc_starts[:-1]
        )
        starts, ends, doc_starts = (
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
            doc_starts[is_boundary[1:]],
        )
        span_offsets = np.searchsorted(starts, offsets)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
        deduped = np.concatenate([data[start:end] for start, end in gaps])
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": arrays.encode_blobs(
                    deduped,
                    offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
