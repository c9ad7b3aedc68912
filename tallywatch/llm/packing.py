"""Bin-pack tokenized documents into sequences, splitting only those longer than a sequence."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tallywatch.errors import InvalidInputError
from tallywatch.llm import arrays, tokens
from tallywatch.llm.bin_completion import pack_bins
from tallywatch.llm.corpus import select_texts
from tallywatch.llm.runtime import ship_package, stage, staged_result, with_offsets


def pack_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Run :func:`chunk_documents` and assign each piece a ``sequence_id`` and ``offset``.

    Token ids take more space than their text, so only lengths go through :func:`pack`. The ids come
    from a second tokenization pass over the deduplicated rows.
    """
    join_key = struct("doc_id", "text_hash", "piece").alias("key")
    packed = pack(
        chunk_documents(docs, tokenizer, eos_id, capacity).drop("ids"), capacity
    )
    pieces = chunk_documents(
        select_texts(docs).distinct(), tokenizer, eos_id, capacity
    ).select("*", join_key)
    return pieces.join(
        packed.select(join_key, "sequence_id", "offset").hint("merge"), "key"
    ).drop("key")


def chunk_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers) and ``text_hash``, which
    distinguishes texts that share an id.

    Null or empty text produces only the EOS token. Duplicate rows produce duplicate pieces, and
    null ids are preserved. Other columns are ignored. Empty input produces no pieces.
    """
    ship_package(docs.sparkSession)
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, limit=tokens.TEXT_BYTES_PER_CALL):
            ids, bounds = tokens.encoder(tokenizer_broadcast.value).encode(
                batch["text"], eos_id
            )
            first_pieces = arrays.sizes_to_offsets(-(-np.diff(bounds) // capacity))
            row_index = arrays.run_indices(first_pieces)
            piece_index = np.arange(len(row_index)) - first_pieces[row_index]
            piece_bounds = np.append(
                bounds[row_index] + piece_index * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": arrays.encode_blobs(ids, piece_bounds),
                    "text_hash": batch["text_hash"].take(row_index),
                }
            )

    schema = (
        "doc_id long, piece int, start long, length long, ids binary, text_hash long"
    )
    return (
        select_texts(docs)
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(tokenize_and_chunk, schema)
    )


@staged_result
def pack(
    pieces: DataFrame, capacity: int, shard_size: int = 8192, steps_per_piece: int = 20
) -> DataFrame:
    """Bin-pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns.

    Pieces are sorted by length and assigned round-robin to shards of at most ``shard_size``, so
    each shard matches the corpus's length distribution regardless of ties. Each shard starts from a
    best-fit packing and improves it by bin completion, with ``steps_per_piece`` bounding the search.

    ``pieces`` must have a ``length`` from 1 to ``capacity``. Ties are broken deterministically by a
    hash of the whole row. Existing columns with the output names are replaced; others are preserved.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        "length", xxhash64("*").alias("turn"), struct("*").alias("row")
    )
    numbered = stage(numbered.withColumn("copy", monotonically_increasing_id()))
    valid_count = count_if(col("length").between(1, capacity))
    n_pieces, n_valid = numbered.agg(count("*"), valid_count).first()
    if n_valid < n_pieces:
        raise InvalidInputError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    ranked = with_offsets(numbered, "rank", lit(1), ["length", "turn", "copy"])
    shard = col("rank") % max(math.ceil(n_pieces / shard_size), 1)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        bins = pack_bins(
            table["length"].to_pylist(), capacity, steps_per_piece * len(table)
        )
        sizes = np.fromiter(
            (size for bin_items in bins for size in bin_items), np.int64
        )
        bounds = arrays.sizes_to_offsets([len(bin_items) for bin_items in bins])
        token_offsets = arrays.sizes_to_offsets(sizes)
        bin_ids = arrays.run_indices(bounds)
        by_length = np.argsort(sizes, kind="stable")
        return pa.table(
            {
                "row": table["row"],
                "sequence_id": table["shard"][0].as_py() * shard_size
                + bin_ids[by_length],
                "offset": (token_offsets[:-1] - token_offsets[bounds[bin_ids]])[
                    by_length
                ],
            }
        )

    schema = StructType([ranked.schema["row"]]).add("sequence_id", LongType())
    packed = (
        ranked.select("row", "length", "rank", shard.alias("shard"))
        .groupBy("shard")
        .applyInArrow(pack_shard, schema.add("offset", LongType()))
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and ``ids``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
