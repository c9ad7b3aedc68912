"""Tests for the quality classifier: model maths, held-out accuracy and edge-case input."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tallywatch.llm import queries
from tallywatch.llm.factorisation_machine import FactorisationMachine
from tallywatch.llm.quality import QualityClassifier
from tallywatch.llm.quality_features import SparseFeatures, features
from tests.llm.corpora import make_dirty_documents_df


def test_margin_matches_explicit_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(9, 4))
    indexes = np.array([1, 4, 5, 8])
    values = np.array([0.5, 2.0, -1.0, 0.25])
    pairwise_sum = sum(
        parameters[i, 1:] @ parameters[j, 1:] * x * y
        for (i, x), (j, y) in combinations(zip(indexes, values), 2)
    )
    feature_matrix = SparseFeatures(indexes, values, np.array([0, 4]))
    expected = 0.3 + parameters[indexes, 0] @ values + pairwise_sum
    assert FactorisationMachine(0.3, parameters).margins(
        feature_matrix
    ) == pytest.approx([expected])


def test_interaction_terms_learn_xor():
    feature_matrix = SparseFeatures(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    assert FactorisationMachine.fit(feature_matrix, labels, 4).probabilities(
        feature_matrix
    ) == pytest.approx(labels, abs=0.05)


def test_features_are_independent_of_other_rows_in_batch(texts):
    batch_features = features(pa.array(texts.values()), [], 10)
    for row_index, text in enumerate(texts.values()):
        row_features = features(pa.array([text], pa.string()), [], 10)
        assert all(
            map(
                np.array_equal, row_features, batch_features.take(np.array([row_index]))
            )
        )


def test_predicts_held_out_labels(spark, medium_dir):
    scored_df = queries.quality_classifier(spark, medium_dir).filter("held_out")
    labelled_df = scored_df.join(queries.read(spark, medium_dir, "labels"), "doc_id")
    acceptance_rates = dict(
        labelled_df.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.15


def test_reloaded_model_scores_dirty_rows_identically(spark, texts, tmp_path):
    docs = make_dirty_documents_df(spark, texts)
    label_rows = [
        (doc_id, int(len(text or "") > 200)) for doc_id, text in texts.items()
    ]
    label_rows += [
        (label_rows[0][0], None),
        (label_rows[1][0], 7),
        (None, 1),
        (-999, 0),
        label_rows[2],
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    fitted = QualityClassifier.fit(docs, labels_df, ["n_chars", "source"], max_rows=150)
    fitted.save(spark, str(tmp_path))
    loaded = QualityClassifier.load(spark, str(tmp_path))
    rows = docs.select("text", fitted.score(docs), loaded.score(docs)).collect()
    assert len(rows) == docs.count() and all(0 <= row[1] == row[2] <= 1 for row in rows)
    assert len(set(rows)) == len({row.text for row in rows})
    assert (
        np.mean([(row[1] > 0.5) == (len(row.text or "") > 200) for row in rows]) > 0.9
    )


def test_empty_documents_and_labels(spark, no_documents, texts):
    labels_df = spark.createDataFrame([], "doc_id long, label int")
    classifier = QualityClassifier.fit(no_documents, labels_df)
    docs = make_dirty_documents_df(spark, texts)
    assert no_documents.select(classifier.score(no_documents)).collect() == []
    assert docs.select(classifier.score(docs)).distinct().collect() == [(0.5,)]
