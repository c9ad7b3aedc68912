"""Test that data mixing meets redistributed source targets in whole blocks and within the caps."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallywatch.llm import mixing, queries
from tests.llm.corpora import make_documents_df, split_words

SOURCES = ["B", "a", "hot", "null", "silent", "é", "😀", None]


def make_traceable_rows() -> list[tuple]:
    """Build document rows in which each word encodes its document ID and position."""
    rng = random.Random(3)
    sources = rng.choices(SOURCES, [1, 4, 12, 2, 0, 4, 3, 3], k=150)
    sizes = [2500, *(rng.randint(1, 60) for _ in sources[1:])]
    rows = [
        (doc_id, "\n".join(f"{doc_id}/{position}" for position in range(size)), source)
        for doc_id, (source, size) in enumerate(zip(sources, sizes))
    ]
    return [*rows, (200, None, "silent"), (201, " ", "a"), (None, "None/0 None/1", "a")]


def redistributed_targets(sizes: dict) -> dict:
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(SOURCES)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        quotas = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in quotas if quotas[source] > 2 * sizes[source]
            ]
        ):
            return targets | quotas
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def make_small_mix(docs_df) -> mixing.DataMixture:
    doc_sizes = mixing.measure_documents(docs_df)
    weights = mixing.cyclic_weights(doc_sizes, [3, 1, 2])
    return mixing.mix_sources(doc_sizes, weights, block_length=16, blocks_per_shard=50)


def test_sampled_word_counts_match_source_targets(any_limits):
    rows = make_traceable_rows()
    sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistributed_targets(sizes)
    docs_df = make_documents_df(any_limits, rows)
    result = {
        row.doc_id: row
        for row in mixing.count_sampled_words(make_small_mix(docs_df)).collect()
    }
    assert len(result) == len(rows)
    for doc_id, text, source in rows:
        row = result[doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source]) and row.taken <= 2 * row.size
        )
        sampled_counts[source] += row.taken
    assert all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 for source in SOURCES
    )


def test_blocks_and_documents_contain_same_words_across_runs(spark):
    rows = make_traceable_rows()
    rows += [rows[5]] * 30 + [(6, "6/other text", "a")]
    docs_df = make_documents_df(spark, rows)
    source_by_id = {row[0]: row[2] for row in rows}
    mix = make_small_mix(docs_df)
    blocks = mixing.materialise_blocks(docs_df, mix).collect()
    contents = [
        [word for part in block.parts for word in split_words(part.text)]
        for block in blocks
    ]
    assert sorted(50 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert max(map(len, contents)) == 16
    assert sum(len(content) < 16 for content in contents) <= 2 * len(SOURCES)

    sources_by_shard = defaultdict(set)
    for block in blocks:
        sources_by_shard[block.shard].add(source_by_id[block.parts[0].doc_id])
    assert all(len(sources_by_shard[shard]) >= 4 for shard in range(len(blocks) // 50))

    mixed_df = mixing.materialise_documents(
        docs_df, make_small_mix(docs_df.repartition(5))
    )
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_counts = Counter(word for content in contents for word in content)
    assert (
        Counter(word for row in mixed_df.collect() for word in split_words(row.text))
        == sampled_counts
    )
    input_counts = Counter(word for row in rows for word in split_words(row[1]))
    assert (
        sampled_counts <= input_counts + input_counts
        and abs(sampled_counts.total() - 1.5 * input_counts.total()) <= len(SOURCES) / 2
    )


def test_splits_long_document_into_thousands_of_blocks(spark):
    size = 160_000
    docs_df = make_documents_df(spark, [(1, " ".join(map(str, range(size))), "a")])
    blocks = (
        mixing.materialise_blocks(docs_df, make_small_mix(docs_df))
        .select("parts.text")
        .collect()
    )
    contents = [list(map(int, split_words(text))) for ((text,),) in blocks]
    assert all(
        content == list(range(content[0], content[0] + 16)) for content in contents
    )
    block_counts = Counter(content[0] for content in contents)
    assert Counter(block_counts.values()) == {1: size // 32, 2: size // 32}


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutations_are_bijections(spark, size):
    positions = spark.range(size).select(
        mixing.permute_index(col("id"), lit(size), lit(5))
    )
    positions = [row[0] for row in positions.collect()]
    assert sorted(positions) == list(range(size))
    assert sum(position == index for index, position in enumerate(positions)) < 8


def test_handles_empty_input(no_documents):
    mix = queries.build_default_mix(no_documents)
    assert mixing.count_sampled_words(mix).collect() == []
    assert mixing.materialise_documents(no_documents, mix).collect() == []
