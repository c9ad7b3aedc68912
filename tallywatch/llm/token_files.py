"""Read and write a tokenized corpus as Arrow stream files that can be memory-mapped for training.

A folder contains ``shards/*.arrows`` and a Parquet ``manifest``. Each row of a shard is a sequence:

==================  ===========================================================================
``input_ids``       fixed-size list of uint16, or of uint32 for a larger vocabulary
``attention_mask``  fixed-size list of booleans, false for the padding at the end of the shard
``document_start``  fixed-size list of booleans, true at the first token of each document
``doc_ids``         ids of the documents that start in the sequence
==================  ===========================================================================

Documents are packed in ascending ``doc_id`` order and may span sequences but not shards. Only files
listed in the manifest belong to the corpus: each task attempt writes to unique file names, and
Spark commits the manifest rows of only one attempt.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.errors import InvalidInputError
from tallywatch.llm import arrays, tokens
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.runtime import (
    choose_partition_count,
    ship_package,
    stage,
    with_offsets,
)
from tallywatch.operators.staging import staging_scope
from tallywatch.sources.locations import Location

_IDS_PER_BATCH = 2**18
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_sequences long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Tokenize the documents into a new folder, with about ``shard_bytes`` of text per file.

    Returns the manifest: ``file``, ``first_doc_id``, ``n_documents``, ``n_tokens``,
    ``n_sequences`` and ``first_token`` (the token count of all preceding files). The folder must be
    on a file system that is shared by the executors and supported by PyArrow.

    Each document ends with ``end_id``; null or empty text produces only that token. Ids and other
    columns are handled as in :meth:`Corpus.of`. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    manifest_path = Location(spark, folder) / "manifest"
    if manifest_path.exists():
        raise InvalidInputError(f"{folder} already holds a tokenized corpus")
    corpus = Corpus.of(docs)
    definition = tokens.broadcast_tokenizer(spark, tokenizer_path)
    root = Location(spark, folder).qualified()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = arrays.slice_batches(batches, limit=tokens.TEXT_BYTES_PER_CALL)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = tokens.encoder(definition.value)
        token_dtype = (
            np.uint16 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else np.uint32
        )
        first_doc_id = first_chunk["doc_id"][0].as_py()
        file = f"shards/{first_doc_id:020d}-{uuid.uuid4().hex}.arrows"
        file_system, path = _resolve_filesystem(root)
        file_system.create_dir(f"{path}/shards")
        with file_system.open_output_stream(f"{path}/{file}") as sink:
            writer = _ShardWriter(sink, token_dtype, sequence_length)
            for chunk in chain([first_chunk], chunks):
                writer.add(
                    np.asarray(chunk["doc_id"]), *encoder.encode(chunk["text"], end_id)
                )
            totals = writer.close()
        yield pa.RecordBatch.from_pylist(
            [{"file": file, "first_doc_id": first_doc_id, **totals}]
        )

    n_partitions = choose_partition_count(spark, corpus.n_bytes, shard_bytes)
    sorted_docs = corpus.rows.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    with staging_scope():
        shards = stage(sorted_docs.mapInArrow(write_shard, _MANIFEST_SCHEMA))
        manifest = with_offsets(
            shards, "first_token", col("n_tokens"), ["first_doc_id"]
        )
        manifest.write.parquet(manifest_path.uri)
    return spark.read.parquet(manifest_path.uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tokenized corpus into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    ship_package(spark)
    root = Location(spark, folder).qualified()
    manifest = spark.read.parquet(f"{root}/manifest").select("file", "first_token")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["first_token"]
            for doc_ids, token_ids, offsets in TokenShard(
                f"{root}/{entry['file']}"
            ).documents():
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.encode_blobs(token_ids.astype("<u4"), offsets),
                    }
                )
                start += len(token_ids)

    files = manifest.repartition(max(manifest.count(), 1), "file")
    return files.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped."""

    def __init__(self, uri: str):
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_stream(path)
        ) as source:
            self.batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return (len(self.batches) - 1) * len(self.batches[0]) + len(self.batches[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(range(len(self))[number], len(self.batches[0]))
        token_ids, mask = (
            self.batches[batch_index][name][row]
            for name in ("input_ids", "attention_mask")
        )
        return token_ids.values.to_numpy(zero_copy_only=True), mask.values

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (document ids, token ids, document offsets)."""

        def flatten_column(name: str) -> list[pa.Array]:
            return [batch[name].flatten() for batch in self.batches]

        token_ids = pa.chunked_array(flatten_column("input_ids"))
        doc_ids = np.concatenate(flatten_column("doc_ids"))
        start_masks = enumerate(flatten_column("document_start"))
        starts = [
            i * len(token_ids.chunk(0)) + np.flatnonzero(mask)
            for i, mask in start_masks
        ]
        n_tokens = sum(mask.true_count for mask in flatten_column("attention_mask"))
        doc_offsets = np.concatenate([*starts, [n_tokens]])
        batch_offsets = arrays.run_bounds(doc_offsets[:-1] // _IDS_PER_BATCH)
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            offsets = doc_offsets[start : end + 1]
            yield doc_ids[start:end], token_ids[
                offsets[0] : offsets[-1]
            ].to_numpy(), offsets - offsets[0]


class _ShardWriter:
    """Packs a stream of documents into fixed-size record batches of fixed-length sequences."""

    def __init__(self, sink: pa.NativeFile, token_dtype: type, length: int):
        self.length = length
        self.batch_size = max(_IDS_PER_BATCH // length, 1) * length
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(token_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "document_start": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.ids = np.empty(0, token_dtype)
        self.starts = self.doc_ids = np.empty(0, np.int64)
        self.totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.doc_ids = np.concatenate([self.doc_ids, doc_ids])
        self.starts = np.concatenate([self.starts, len(self.ids) + offsets[:-1]])
        self.ids = np.concatenate([self.ids, token_ids.astype(self.ids.dtype)])
        while len(self.ids) >= self.batch_size:
            self._flush(self.batch_size)

    def close(self) -> dict[str, int]:
        if len(self.ids):
            self._flush(len(self.ids))
        self.stream.close()
        return self.totals

    def _flush(self, n_tokens: int) -> None:
        padding = -n_tokens % self.length
        list_offsets = np.searchsorted(
            self.starts, np.arange(0, n_tokens + padding + 1, self.length)
        )
        n_docs = int(list_offsets[-1])
        is_start = np.zeros(n_tokens, bool)
        is_start[self.starts[:n_docs]] = True
        columns = [
            pa.FixedSizeListArray.from_arrays(np.pad(values, (0, padding)), self.length)
            for values in (self.ids[:n_tokens], np.ones(n_tokens, bool), is_start)
        ]
        columns.append(
            pa.ListArray.from_arrays(
                list_offsets.astype(np.int32), self.doc_ids[:n_docs]
            )
        )
        self.stream.write_batch(pa.record_batch(columns, schema=self.schema))
        self.totals["n_documents"] += n_docs
        self.totals["n_tokens"] += n_tokens
        self.totals["n_sequences"] += len(list_offsets) - 1
        self.ids, self.doc_ids = self.ids[n_tokens:], self.doc_ids[n_docs:]
        self.starts = self.starts[n_docs:] - n_tokens


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path, which is not URL-encoded, to a PyArrow file system and path."""
    uri = re.sub("^s3a:", "s3:", uri)
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri, safe="/:@") if ":/" in uri else uri
    )
