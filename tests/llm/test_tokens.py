"""Tests that fragment-based encoding and token files match full-text tokenization."""

from __future__ import annotations

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywatch.errors import InvalidInputError
from tallywatch.llm import queries
from tallywatch.llm.token_files import TokenShard, read_token_files, write_token_files
from tallywatch.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import by_id, make_dirty_documents_df

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZé語Σİ1 \n\t.,!' \u0085 　́\x1c😀",
    "'s",
    "'re",
    "<|endoftext|>",
    "  ",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(request.param)).read_bytes())


def expected_stream(texts: dict) -> dict[int, tuple[int, int, bytes]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    offset = 0
    result = {}
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        result[doc_id] = offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)
    return result


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.none() | EDGE_CASE_TEXTS, max_size=5))
def test_fragment_encoding_matches_full_text_encoding(encoder, batch):
    assert encoder.by_fragment
    ids, offsets = encoder.encode(pa.array(batch, pa.string()), 7)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in batch
    ]


def test_fragment_encoding_is_disabled_when_tokens_can_span_words():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    assert not Encoder(json.dumps(tokenizer_config).encode()).by_fragment


def test_token_files_round_trip_dirty_documents(spark, texts, tmp_path):
    texts = texts | {7000: "ka lo mi " * 100_000, 7001: "last"}
    output_dir = str(tmp_path / "with space")
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    manifest = write_token_files(
        make_dirty_documents_df(spark, texts),
        output_dir,
        tokenizer_path,
        2,
        sequence_length=48,
    )
    (Path(output_dir) / "shards" / "left-by-a-lost-executor.arrows").write_bytes(
        b"cut short"
    )
    expected = expected_stream(texts)
    assert by_id(read_token_files(spark, output_dir)) == expected

    stream = np.frombuffer(b"".join(ids for _, _, ids in expected.values()), "<u4")
    for entry in manifest.collect():
        shard = TokenShard(f"{output_dir}/{entry.file}")
        expected_ids = stream[entry.first_token :][: entry.n_tokens]
        assert len(shard) == entry.n_sequences
        for sequence_index in (len(shard) - 1, 0, len(shard) // 2):
            ids, mask = shard[sequence_index]
            assert len(ids) == len(mask) == 48 and not ids.flags.owndata
            assert (
                ids[np.array(mask)].tolist()
                == expected_ids[48 * sequence_index :][:48].tolist()
            )
    with pytest.raises(InvalidInputError, match="already holds"):
        write_token_files(
            make_dirty_documents_df(spark, texts), output_dir, tokenizer_path, 2
        )


def test_sample_document_checksums_match_reference(spark, small_dir):
    texts = dict(queries.read(spark, small_dir).select("doc_id", "text").collect())
    assert by_id(queries.token_file_round_trip(spark, small_dir)) == {
        doc_id: (offset, n_tokens, zlib.crc32(ids))
        for doc_id, (offset, n_tokens, ids) in expected_stream(texts).items()
    }


def test_empty_input(spark, no_documents, tmp_path):
    assert write_token_files(
        no_documents, str(tmp_path), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
