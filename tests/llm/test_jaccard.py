"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import arrays, queries
from tallywatch.llm.components import connected_components
from tallywatch.llm.jaccard import drop_near_duplicates, jaccard_join
from tallywatch.llm.prefix_tree import TokenSets, find_similar_pairs
from tests.llm.corpora import (
    by_id,
    find_components,
    make_documents_df,
    make_dirty_documents_df,
    split_words,
)


def brute_force_dedup(texts: dict, width: int = 5, threshold_pct: int = 75) -> dict:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}

    def is_similar(a: set, b: set) -> bool:
        return not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    roots = find_components(shingle_sets, edges)
    degree = Counter(node for edge in edges for node in edge)
    return {
        doc_id: (len(shingles), roots[doc_id], degree[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def drop_counts(expected: dict) -> dict:
    return {doc_id: row[:2] for doc_id, row in expected.items()}


def test_edge_case_documents_match_brute_force(any_limits, texts):
    assert by_id(
        jaccard_join(make_dirty_documents_df(any_limits, texts), count_links=True)
    ) == brute_force_dedup(texts)


def test_finds_matches_for_low_degree_documents_in_large_group(tight):
    # Each variant replaces a few of 30 words with one of two alternatives, so no word is rare.
    rng, variants = random.Random(8), []
    for _ in range(260):
        replaced = rng.sample(range(30), rng.choice([1, 1, 4, 5]))
        variants.append(
            " ".join(f"{n}{rng.choice('xy') * (n in replaced)}" for n in range(30))
        )
    texts = dict(enumerate(variants))
    result_df = jaccard_join(make_documents_df(tight, texts.items()), width=1)
    assert by_id(result_df) == drop_counts(brute_force_dedup(texts, 1))


def test_custom_shingle_width_and_threshold(spark, texts):
    result_df = jaccard_join(
        make_documents_df(spark, texts.items()), 2, 0.4, count_links=True
    )
    assert by_id(result_df) == brute_force_dedup(texts, 2, 40)


def test_sample_documents_match_brute_force(spark, small_dir):
    texts = dict(queries.read(spark, small_dir).select("doc_id", "text").collect())
    assert by_id(queries.ngram_jaccard_join(spark, small_dir)) == drop_counts(
        brute_force_dedup(texts)
    )


def test_deduplicates_pair_at_threshold_and_keeps_first_row(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "a b c d e f"),
        (4, None),
        (5, None),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], (3, None), (None, "x")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in deduped_df.collect()) == [rows[0], *rows[2:]]


def test_handles_empty_input(no_documents):
    assert jaccard_join(no_documents).collect() == []


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.booleans(),
)
def test_prefix_tree_finds_each_similar_pair_once(sets, threshold, has_probes):
    sets = [
        {20 * token + offset for token in token_set for offset in range(20)}
        for token_set in sets
    ]
    sizes = np.array([len(token_set) for token_set in sets])
    rows = np.arange(len(sets))
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    indexed_rows, probe_rows = (rows[::2], rows[1::2]) if has_probes else (rows, None)
    actual = find_similar_pairs(
        TokenSets(tokens, arrays.sizes_to_offsets(sizes), sizes),
        indexed_rows,
        probe_rows,
        threshold,
    )
    assert sorted(tuple(sorted((a, b))) for a, matches in actual for b in matches) == [
        (a, b)
        for a, b in combinations(rows, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        and ((a + b) % 2 or not has_probes)
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_labels_long_chains_with_min_id(spark, shuffled):
    nodes = random.Random(2).sample(range(120), 120) if shuffled else list(range(120))
    edges = [
        (max(edge), min(edge))
        for edge in [*pairwise(nodes[:90]), *pairwise(nodes[90:])]
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "child long, parent long")
    )
    expected = {
        node: (root,)
        for node, root in find_components(nodes, edges).items()
        if node != root
    }
    assert by_id(result_df) == expected
