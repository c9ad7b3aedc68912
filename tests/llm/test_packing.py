"""Test that each token is packed once and that bin completion finds optima best fit misses."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallywatch.errors import InvalidInputError
from tallywatch.llm import queries
from tallywatch.llm.bin_completion import (
    best_fit_decreasing,
    pack_bins,
    bin_count_lower_bound,
)
from tallywatch.llm.packing import chunk_documents, pack, assemble_sequences
from tallywatch.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import make_dirty_documents_df


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    best = {0: (1, 0)}
    for mask in range(1, 2 ** len(sizes)):
        predecessors = [
            (best[mask ^ 1 << i], size) for i, size in enumerate(sizes) if mask >> i & 1
        ]
        best[mask] = min(
            (num_bins, load + size) if load + size <= capacity else (num_bins + 1, size)
            for (num_bins, load), size in predecessors
        )
    return best[2 ** len(sizes) - 1][0]


def assert_valid_packing(bins: list[tuple], sizes: list[int], capacity: int) -> None:
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert max(map(sum, bins)) <= capacity


def test_bin_completion_beats_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert len(best_fit_decreasing(sizes, 10)) == 3
    assert sorted(pack_bins(sizes, 10, steps=100)) == [(4, 4, 2), (5, 3, 2)]


def test_completed_search_is_optimal():
    rng = random.Random(0)
    for _ in range(400):
        sizes = [
            rng.randint(rng.choice([1, 9]), rng.choice([22, 40])) for _ in range(10)
        ]
        bins = pack_bins(sizes, 40, steps=10**6)
        assert_valid_packing(bins, sizes, 40)
        assert (
            bin_count_lower_bound(sizes, 40)
            <= len(bins)
            == optimal_bin_count(sizes, 40)
        )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(15, 55), min_size=1, max_size=200), st.integers(0, 500))
def test_step_limited_search_is_no_worse_than_best_fit(sizes, max_steps):
    bins = pack_bins(sizes, 100, max_steps)
    assert_valid_packing(bins, sizes, 100)
    assert len(bins) <= len(best_fit_decreasing(sizes, 100))


def test_packs_every_chunk_exactly_once(spark, texts):
    docs_df = make_dirty_documents_df(spark, texts)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in docs_df.select("doc_id", "text").collect():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 512)):
            chunk = token_ids[start : start + 512]
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1

    chunks_df = chunk_documents(docs_df, tokenizer_path, 1, 512)
    conflicting_df = chunks_df.withColumns(
        {name: lit("x") for name in ("rank", "row", "shard", "offset")}
    )
    packed_df = pack(conflicting_df, 512, shard_size=150)
    rows = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert Counter(tuple(row[:5]) for row in rows) == expected
    assert all(sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in rows)
    assert max(map(len, sequences.values())) <= 4 * 512
    assert len(sequences) <= math.ceil(sum(row.length for row in rows) / 512) + 3
    repacked_df = pack(conflicting_df.repartition(3), 512, shard_size=150)
    assert Counter(repacked_df.collect()) == Counter(rows)


def test_packing_preserves_duplicates_and_matches_checksums(spark, texts, tmp_path):
    docs_df = make_dirty_documents_df(spark, texts)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    checksum_rows = queries.best_fit_packing(spark, str(tmp_path)).collect()
    packed_rows = queries.pack_with_defaults(docs_df).collect()
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert Counter((*r[:4], zlib.crc32(r.ids)) for r in packed_rows) == Counter(
        r[:5] for r in checksum_rows
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None)], "doc_id int, piece int, length int"
    )
    with pytest.raises(InvalidInputError, match="2 pieces"):
        pack(chunks_df, 10)


def test_handles_empty_input(no_documents):
    assert queries.pack_with_defaults(no_documents).collect() == []
