"""Deduplicate phrases across documents using Aho-Corasick automata.

Repeated passages are first verified by exact word comparison. A single automaton for all of them
would grow with the corpus, as would the number of passes needed to match every document against
every part of it. Instead, documents are sharded, each shard builds an automaton from the passages
found in its own documents, and each document is scanned with its shard's automaton.
"""

from __future__ import annotations

from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallywatch.llm import arrays
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.repeats import RepeatFinder
from tallywatch.llm.runtime import (
    get_block_bytes,
    choose_partition_count,
    staged_result,
)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"
_SHARDS_PER_BLOCK = 4
_WINDOWS_PER_PHRASE = 128
_CHARS_PER_WORD = 3
_ALPHABET_SIZE = 64


def remove_repeated_phrases(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every ``width``-word n-gram that also occurs in a document with a smaller ``doc_id``.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the
    remaining words joined by single spaces).

    Words are matched against the original input without normalisation, ignoring the whitespace
    between them. Phrases repeated only within one document are kept, and among identical texts the
    one with the smallest id is kept intact. Null or blank text has no words, and long text is not
    truncated. Ids and other columns are handled as in :meth:`Corpus.of`. Empty input returns no rows.
    """
    corpus, spark = Corpus.of(docs), docs.sparkSession
    n_shards = choose_partition_count(
        spark, corpus.n_bytes, get_block_bytes(spark) / _SHARDS_PER_BLOCK
    )
    shard = pmod(xxhash64("doc_id"), lit(n_shards)).alias("shard")

    @staged_result
    def find_repeated_passages() -> DataFrame:
        repeats = RepeatFinder(arrays.WordBatch, width, _assign_window_ids).repeats(
            corpus
        )
        return repeats.select(shard, "content", "seen_by")

    def deduplicate_shard(shard_docs: pa.Table, passages: pa.Table) -> pa.Table:
        return _remove_passages(shard_docs, passages, width)

    shards = corpus.rows.select(shard, "doc_id", "text").groupBy("shard")
    return shards.cogroup(find_repeated_passages().groupBy("shard")).applyInArrow(
        deduplicate_shard, _RESULT_SCHEMA
    )


def _assign_window_ids(words: arrays.WordBatch, width: int) -> np.ndarray:
    """Assign collision-free ids to word windows using dictionary encoding and prefix doubling."""
    ids = np.asarray(words.column().dictionary_encode().indices, np.int64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        pairs = pa.array(ids[:-step] << 32 | ids[step:])
        ids = np.asarray(pairs.dictionary_encode().indices, np.int64)
        current_width = current_width + step
    return ids


def _remove_passages(docs: pa.Table, passages: pa.Table, width: int) -> pa.Table:
    """Scan a shard's documents for ``passages`` and remove those seen in an earlier document."""
    words = arrays.WordBatch(docs["text"])
    passage_words = arrays.WordBatch(passages["content"])
    word_array = words.column()
    vocabulary = passage_words.column().dictionary_encode()
    word_ids = pc.index_in(word_array, vocabulary.dictionary).fill_null(
        len(vocabulary.dictionary)
    )
    encoded_passages = _encode_word_ids(np.asarray(vocabulary.indices))
    automaton = _build_automaton(
        encoded_passages, passage_words.bounds, passages["seen_by"].to_pylist(), width
    )

    starts = []
    ends = []
    encoded_docs = _encode_word_ids(np.asarray(word_ids))
    spans = pairwise(words.bounds.tolist()) if len(automaton) else ()
    for doc_id, (start, end) in zip(docs["doc_id"].to_pylist(), spans):
        for match_end, (seen_by, n_words) in automaton.iter(
            encoded_docs[_CHARS_PER_WORD * start : _CHARS_PER_WORD * end]
        ):
            if seen_by < doc_id:
                ends.append(start + match_end // _CHARS_PER_WORD + 1)
                starts.append(ends[-1] - n_words)
    removed_mask = arrays.span_mask(
        len(word_array), np.array(starts, np.int64), np.array(ends, np.int64)
    )

    retained_indices = np.flatnonzero(~removed_mask)
    bounds = np.searchsorted(retained_indices, words.bounds)
    word_lists = pa.ListArray.from_arrays(
        bounds.astype(np.int32), word_array.take(retained_indices)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(words.bounds) - np.diff(bounds),
            "text": pc.binary_join(word_lists, b" ").view(pa.string()),
        }
    )


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as three characters, using a separate alphabet for each position.

    This aligns matches to word boundaries regardless of word length. It also keeps the automaton's
    fan-out low, which matters because each node's edges are searched linearly.
    """
    digits = [
        word_ids % _ALPHABET_SIZE,
        word_ids // _ALPHABET_SIZE % _ALPHABET_SIZE,
        word_ids // _ALPHABET_SIZE**2,
    ]
    code_points = (
        np.column_stack(digits) + _ALPHABET_SIZE * np.arange(_CHARS_PER_WORD) + 1
    )
    return code_points.astype("<u2").tobytes().decode("utf-16-le")


def _build_automaton(
    encoded_passages: str, bounds: np.ndarray, seen_by_ids: list[int], width: int
):
    """Build an automaton that maps each phrase to its ``seen_by`` document id and word count.

    Long passages are split into overlapping phrases to limit the matches ending at any position.
    """
    automaton = ahocorasick.Automaton()
    for seen_by, (passage_start, passage_end) in sorted(
        zip(seen_by_ids, pairwise(bounds.tolist())), reverse=True
    ):
        for start in range(passage_start, passage_end - width + 1, _WINDOWS_PER_PHRASE):
            stop = min(start + _WINDOWS_PER_PHRASE + width - 1, passage_end)
            phrase = encoded_passages[_CHARS_PER_WORD * start : _CHARS_PER_WORD * stop]
            automaton.add_word(phrase, (seen_by, stop - start))
    automaton.make_automaton()
    return automaton
