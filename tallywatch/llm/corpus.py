"""Normalisation of input documents for the text operators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


class Corpus(NamedTuple):
    """Documents with one ``text`` per ``doc_id``, and their total size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Build a corpus for operators that need ``doc_id`` to be a unique key.

        Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the text
        that sorts last. The texts are shuffled only if there are duplicate ids.
        """
        texts = select_texts(docs).filter("doc_id IS NOT NULL")
        doc_bytes = F.max(octet_length("text").cast("bigint") + 16)
        id_stats = texts.groupBy("doc_id").agg(
            count("*").alias("rows"), doc_bytes.alias("size")
        )
        max_rows_per_id, n_bytes = id_stats.agg(F.max("rows"), F.sum("size")).first()
        if max_rows_per_id and max_rows_per_id > 1:
            texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        return cls(texts, n_bytes or 0)
