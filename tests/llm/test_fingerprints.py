"""Test that fingerprints depend only on the text and that similarity reflects edit size."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallywatch.llm.fingerprints import (
    fingerprint,
    fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpora import apply_random_edits, random_words, make_dirty_documents_df


def test_fingerprint_is_independent_of_other_rows(spark, texts):
    rows = (
        make_dirty_documents_df(spark, texts)
        .select("text", fingerprint(col("text")))
        .collect()
    )
    assert len(rows) == len(texts) + 22
    for text, actual in rows:
        assert [actual] == fingerprints(pa.array([text or ""])).to_pylist()
        assert len(actual) < 530


def test_similarity_decreases_with_edit_size(spark):
    rng = random.Random(7)
    words = random_words(rng, 3000)
    other_words = random_words(rng, 3000)
    variants = [
        words,
        ["new", "start", *words],
        apply_random_edits(rng, words, 15),
        words[:1500] + other_words[:1500],
        words[1500:],
        other_words,
        words[:20],
    ]
    pairs_df = spark.createDataFrame(
        [(" ".join(words), " ".join(v)) for v in variants], ["a", "b"]
    )
    a = fingerprint(col("a"))
    b = fingerprint(col("b"))
    scores, swapped_scores = zip(
        *pairs_df.select(
            fingerprint_similarity(a, b), fingerprint_similarity(b, a)
        ).collect()
    )
    identical, shifted, edited, spliced, suffix, unrelated, short_prefix = scores
    assert scores == swapped_scores and identical == 1 and shifted > 0.95 > edited > 0.7
    assert (
        0.35 < spliced < 0.65
        and 0.35 < suffix < 0.65
        and unrelated < 0.15
        and short_prefix == 0
    )


def test_similarity_compares_signatures_with_same_block_size(spark):
    cases = [
        ("4:abcd:xy", "4:abed:zz", 0.75),
        ("4:abcd:xy", "8:xz:q", 0.5),
        ("4:abcd:xy", "16:abcd:xy", 0.0),
        ("2::", "2::", 1.0),
        ("2::", "4::", 0.0),
        ("2::", None, None),
    ]
    cases_df = spark.createDataFrame(cases, "a string, b string, expected double")
    for expected, actual in cases_df.select(
        "expected", fingerprint_similarity(col("a"), col("b"))
    ).collect():
        assert actual == pytest.approx(expected)


def test_handles_empty_input(no_documents):
    assert no_documents.select(fingerprint(col("text"))).collect() == []
