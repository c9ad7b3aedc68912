"""Batch tokenization with a cache of encoded text fragments.

A tokenizer spends most of its time on repeated words. When its configuration guarantees that no
token crosses a word end, texts are split at word ends and each distinct fragment is encoded once.
The token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import functools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallywatch.errors import InvalidInputError
from tallywatch.llm import arrays

TEXT_BYTES_PER_CALL = 4 * 2**20
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 40
_FRAGMENTS_PER_CALL = 256
# The pre-tokenization regex used by word-level BPE vocabularies, and the normalisers that act only
# on single characters or within whitespace.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@functools.lru_cache(maxsize=1)
def encoder(definition: bytes) -> Encoder:
    """Return this worker's encoder, whose fragment cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.by_fragment = _splits_at_word_ends(json.loads(definition))
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        data, text_offsets = arrays.flat(texts)
        is_boundary = (
            _word_ends(data) if self.by_fragment else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = arrays.encode_blobs(data, fragment_offsets).dictionary_encode()
        encoded = self._look_up(fragments.dictionary)
        token_ids, token_offsets = arrays.decode_blobs(
            encoded.take(fragments.indices), "<u4"
        )
        token_offsets = token_offsets[np.searchsorted(fragment_offsets, text_offsets)]
        return np.insert(
            token_ids, token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return packed token ids for distinct fragments, caching new short ones up to capacity."""
        keys = np.asarray(fragments)
        cached = pa.array(list(map(self._known.get, keys)), pa.binary())
        misses = np.flatnonzero(cached.is_null())
        encoded = self._tokenize([key.decode(errors="replace") for key in keys[misses]])
        sizes = np.asarray(pc.binary_length(fragments))[misses]
        to_cache = np.flatnonzero(sizes <= _MAX_CACHED_LENGTH)[
            : _MAX_CACHE_ENTRIES - len(self._known)
        ]
        self._known.update(
            zip(keys[misses[to_cache]], np.asarray(encoded.take(to_cache)))
        )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _tokenize(self, fragments: list[str]) -> pa.Array:
        """Encode fragments independently, batching them as the words of a pre-tokenized input."""
        token_ids = [np.empty(0, "<u4")]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            words = fragments[start : start + _FRAGMENTS_PER_CALL]
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, "<u4"))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        return arrays.encode_blobs(
            np.concatenate(token_ids), arrays.sizes_to_offsets(np.concatenate(counts))
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines after a visible character, and periods and commas after a letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes start two-byte and three-byte characters that are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_visible[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_bytes = data[1:]
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_word_end[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return is_word_end


def _splits_at_word_ends(definition: dict) -> bool:
    """Check whether a tokenizer is known to encode both sides of every word end independently."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(steps_key, [step]) if step else []

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return (
            step.get("pattern") == {"Regex": _WORD_SPLIT}
            and step["behavior"] == "Removed"
        )

    def adds_no_prefix(step: dict) -> bool:
        return (
            not step["add_prefix_space"]
            if step["type"] == "ByteLevel"
            else splits_words(step)
        )

    def is_split_safe(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and not set(token["content"]) & set(" \n.,")

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and splits_words(pre_tokenizers[0])
        and all(map(adds_no_prefix, pre_tokenizers))
        and all(
            step in _LOCAL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )
