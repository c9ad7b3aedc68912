"""Test that distributed hash counts match local counts, with and without the relay stage."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallywatch.llm import arrays
from tallywatch.llm.census import map_with_hash_stats
from tallywatch.llm.corpus import Corpus
from tallywatch.llm.runtime import BLOCK_BYTES_CONF
from tallywatch.operators.staging import ROWS_PER_TASK_CONF
from tests.llm.corpora import make_documents_df

DIRECT, RELAYED = 100_000, 40


def word_census(
    spark: SparkSession, texts: list[str | None], rows_per_task: int
) -> DataFrame:
    """Return each word occurrence with its document frequency and leader, using small blocks."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_CONF, "150")
    session.conf.set(ROWS_PER_TASK_CONF, str(rows_per_task))

    def hash_words(docs):
        words = arrays.WordBatch(docs["text"])
        return arrays.mix64(words.hashes()), arrays.run_indices(words.bounds)

    def get_word_stats(docs, hash_stats):
        counts, leaders = hash_stats.look_up(hash_words(docs)[0])
        words = arrays.WordBatch(docs["text"]).column().cast(pa.string())
        return pa.table({"word": words, "n": counts, "leader": leaders})

    corpus = Corpus.of(make_documents_df(session, enumerate(texts)))
    return map_with_hash_stats(
        corpus, hash_words, get_word_stats, "word string, n long, leader long"
    )


def test_relayed_aggregation_matches_direct_aggregation(spark, capsys):
    rng = random.Random(2)
    word_lists = [
        ["all", f"own{i}", *map(str, rng.sample(range(2000), 6))] for i in range(600)
    ]
    texts = [*map(" ".join, word_lists), None, ""]
    counts = Counter(np.ravel(word_lists).tolist())
    results = []
    for limit in (DIRECT, RELAYED):
        stats_df = word_census(spark, texts, limit)
        stats_df.explain()
        assert ("relay" in capsys.readouterr().out) == (limit == RELAYED)
        results.append(sorted(stats_df.collect()))
    assert results[0] == results[1] and len(results[0]) == counts.total()
    assert len(set(results[0])) == len(counts)
    assert all(
        n == counts[word] and (leader < 0) == (n == 1) for word, n, leader in results[0]
    )


@pytest.mark.parametrize("limit", [DIRECT, RELAYED])
def test_word_repeated_within_one_document_counts_once(spark, limit):
    actual = word_census(spark, ["echo echo echo", " ", None], limit).collect()
    assert list(map(tuple, actual)) == [("echo", 1, -1)] * 3
