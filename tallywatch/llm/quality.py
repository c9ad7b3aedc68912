"""Score document quality with a factorisation machine trained on labelled documents."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    lit,
    log2,
    rint,
    signum,
    struct,
)
from pyspark.sql.types import NumericType

from tallywatch.functions.draws import RandomStream
from tallywatch.llm import arrays
from tallywatch.llm.factorisation_machine import FactorisationMachine
from tallywatch.llm.quality_features import SparseFeatures, feature_count, features
from tallywatch.llm.runtime import ship_package, stage
from tallywatch.operators.staging import staging_scope
from tallywatch.sources.locations import Location


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier over ``2 ** word_bits`` hashed words, text structure and ``metadata`` columns."""

    model: FactorisationMachine
    metadata: tuple[str, ...]
    word_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_rows: int = 16_000,
        word_bits: int = 15,
        rank: int = 4,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on a hash-based sample of at most ``max_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicts
        resolve to the lower label. Documents are deduplicated by id. Features are extracted on the
        executors, and only the feature vectors are collected to the driver for fitting. If there
        are no labelled documents, every score is 0.5.
        """
        ship_package(docs.sparkSession)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                matrix = features(batch["text"], batch.columns[2:-1], word_bits)
                indexes, values = (
                    arrays.encode_blobs(array, matrix.bounds) for array in matrix[:2]
                )
                columns = [batch["doc_id"], batch["label"], indexes, values]
                yield pa.record_batch(columns, ["doc_id", "label", "indexes", "values"])

        with staging_scope():
            training_data = (
                docs.select(
                    col("doc_id").cast("bigint"), *_input_columns(docs, metadata)
                )
                .join(
                    broadcast(_sample_labelled_docs(docs, labels, max_rows, seed)),
                    "doc_id",
                )
                .mapInArrow(
                    extract_features,
                    "doc_id long, label int, indexes binary, values binary",
                )
                .groupBy("doc_id")
                .agg(F.max(struct("label", "indexes", "values")).alias("row"))
                .select("doc_id", "row.*")
            )
            model = _fit_model(training_data, feature_count(word_bits), rank, seed)
        return cls(model, tuple(metadata), word_bits)

    def score(self, docs: DataFrame) -> Column:
        """Return a column for ``docs`` with the probability of label 1.

        Only the full text and the metadata columns are read, and equal inputs get equal scores.
        Null text is treated as empty and null metadata as its own category, so every row is scored.
        """
        ship_package(docs.sparkSession)
        model_broadcast = docs.sparkSession.sparkContext.broadcast(self.model)
        word_bits = self.word_bits

        @arrow_udf("double")
        def probability(inputs: pa.Array) -> pa.Array:
            batches = arrays.slice_batch(pa.RecordBatch.from_struct_array(inputs))
            matrices = (
                features(batch["text"], batch.columns[1:], word_bits)
                for batch in batches
            )
            return pa.array(
                np.concatenate(
                    [[], *map(model_broadcast.value.probabilities, matrices)]
                )
            )

        return probability(struct(*_input_columns(docs, self.metadata)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature settings to a directory."""
        settings = {"metadata": self.metadata, "word_bits": self.word_bits}
        (Location(spark, path) / "model.npz").write_bytes(self.model.to_bytes())
        (Location(spark, path) / "features.json").write_text(json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by :meth:`save`."""
        model_dir = Location(spark, path)
        settings = json.loads((model_dir / "features.json").read_text())
        model = FactorisationMachine.from_bytes((model_dir / "model.npz").read_bytes())
        return cls(model, tuple(settings["metadata"]), settings["word_bits"])


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents with the smallest random keys."""
    labelled = stage(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    )
    random_key = RandomStream(["doc_id"], seed).uniform()
    # Pre-filter so each task need not send its own top N. The margin leaves ample rows to sample.
    candidates = labelled.filter(random_key * labelled.count() < 2 * sample_size + 100)
    return stage(candidates.orderBy(random_key, "doc_id").limit(sample_size))


def _fit_model(
    training_data: DataFrame, n_features: int, rank: int, seed: int
) -> FactorisationMachine:
    """Collect the training data to the driver one partition at a time and fit the model."""
    rows = sorted(stage(training_data).toLocalIterator(), key=lambda row: row["doc_id"])
    bounds = arrays.sizes_to_offsets([len(row["indexes"]) // 4 for row in rows])
    indexes = np.frombuffer(b"".join(row["indexes"] for row in rows), np.int32)
    values = np.frombuffer(b"".join(row["values"] for row in rows), np.float32)
    labels = np.array([row["label"] for row in rows])
    matrix = SparseFeatures(indexes, values, bounds)
    return FactorisationMachine.fit(matrix, labels, n_features, rank, seed=seed)


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text and one category per metadata column, bucketing numbers on a log2 scale."""
    inputs = [col("text").cast("string").alias("text")]
    for index, name in enumerate(metadata):
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        category = concat_ws("=", lit(name), value.cast("string"))
        inputs.append(category.alias(f"category_{index}"))
    return inputs
