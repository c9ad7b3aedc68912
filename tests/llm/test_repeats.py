"""Tests for byte- and phrase-level deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import queries
from tallywatch.llm.phrase_dedup import remove_repeated_phrases
from tallywatch.llm.suffix_array import lcp_array, suffix_array
from tallywatch.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    by_id,
    make_documents_df,
    make_dirty_documents_df,
    split_words,
)


def removal_masks(sequences: dict, window_size: int) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        windows = [
            sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        ]
        masks[doc_id] = [False] * len(sequence)
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + window_size] = [True] * window_size
        seen.update(windows)
    return masks


def strip_repeated_bytes(texts: dict, window_size: int = 50) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    result = {}
    for doc_id, mask in removal_masks(encoded, window_size).items():
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        deduped = bytes(
            byte for byte, is_removed in zip(encoded[doc_id], mask) if not is_removed
        )
        result[doc_id] = len(mask), [(run[0], run[-1] + 1) for run in runs], deduped
    return result


def strip_repeated_words(texts: dict, window_size: int = 13) -> dict:
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    result = {}
    for doc_id, mask in removal_masks(words, window_size).items():
        deduped = " ".join(
            word for word, is_removed in zip(words[doc_id], mask) if not is_removed
        )
        result[doc_id] = len(mask), sum(mask), deduped
    return result


def test_byte_dedup_on_dirty_documents(any_limits, texts):
    assert by_id(
        remove_repeated_bytes(make_dirty_documents_df(any_limits, texts))
    ) == strip_repeated_bytes(texts)


def test_phrase_dedup_on_dirty_documents(any_limits, texts):
    assert by_id(
        remove_repeated_phrases(make_dirty_documents_df(any_limits, texts))
    ) == strip_repeated_words(texts)


def test_short_windows(spark, texts):
    docs = make_documents_df(spark, texts.items())
    assert by_id(remove_repeated_bytes(docs, 9)) == strip_repeated_bytes(texts, 9)
    assert by_id(remove_repeated_phrases(docs, 2)) == strip_repeated_words(texts, 2)


def test_sample_document_digests_match_reference(spark, small_dir):
    texts = dict(queries.read(spark, small_dir).select("doc_id", "text").collect())
    assert by_id(queries.suffix_array_dedup(spark, small_dir)) == {
        doc_id: (
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (n_bytes, spans, deduped) in strip_repeated_bytes(texts).items()
    }
    assert by_id(queries.substring_dedup(spark, small_dir)) == {
        doc_id: (n_words, n_removed, hashlib.sha256(deduped.encode()).hexdigest())
        for doc_id, (n_words, n_removed, deduped) in strip_repeated_words(texts).items()
    }


def test_only_blank_documents(spark):
    texts = {1: None, 2: "", 3: " "}
    assert by_id(
        remove_repeated_bytes(make_documents_df(spark, texts.items()))
    ) == strip_repeated_bytes(texts)
    assert by_id(
        remove_repeated_phrases(make_documents_df(spark, texts.items()))
    ) == strip_repeated_words(texts)


def test_empty_input(no_documents):
    assert remove_repeated_bytes(no_documents).collect() == []
    assert remove_repeated_phrases(no_documents).collect() == []


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80),
    st.sampled_from([3, 11, 100]),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(values, depth):
    data = np.array(values, np.uint8)
    suffix_starts = suffix_array(data, depth)
    prefixes = [bytes(values[start : start + depth]) for start in suffix_starts]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_starts) == list(range(len(values))) and padded == sorted(
        padded
    )
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert lcp_array(data, suffix_starts, depth)[1:].tolist() == expected_lcp
