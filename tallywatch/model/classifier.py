"""Fitted classifier bundled with the preprocessing state needed to score raw contacts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get

from tallywatch.errors import NotFoundError
from tallywatch.functions.fences import evaluate_once
from tallywatch.operators.dictionary import CategoryDictionary
from tallywatch.operators.features import with_many_no
from tallywatch.operators.frames import require_columns
from tallywatch.operators.metrics import predicted_class
from tallywatch.sources.locations import Location
from tallywatch.sources.tables import Commit, CommitStore

ENCODED_COL = "_encoded"
VECTOR_COL = "_vector"
_RATES_SCHEMA = "feature string, text string, entry double"


@dataclass(frozen=True)
class Classifier:
    """Gradient-boosted tree classifier over target-encoded categorical features.

    ``rates`` is a lookup table stored separately from the trees, so feature cardinality is
    unbounded. Categories not seen in training default to the overall target rate.
    """

    features: tuple[str, ...]
    flags: tuple[str, ...]
    rates: CategoryDictionary
    trees: GBTClassificationModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``predicted`` class to raw contacts."""
        scored_df = self.predict(self.encode(df)).drop(ENCODED_COL)
        return scored_df.withColumn("predicted", predicted_class("probability"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``ENCODED_COL``, the array of target-encoded features, to raw contacts."""
        features_df = with_many_no(df, self.flags)
        require_columns(features_df, *self.features)
        rate_cols = [f"{name}_rate" for name in self.features]
        rates_df = self.rates.look_up(features_df, self.features, "_rate")
        return rates_df.select(*df.columns, array(*rate_cols).alias(ENCODED_COL))

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 to encoded rows."""
        output_df = self.apply_trees(encoded_df, probabilityCol="_classes")
        probability = evaluate_once(get(vector_to_array("_classes"), 1))
        return output_df.withColumn("probability", probability).drop("_classes")

    def apply_trees(self, encoded_df: DataFrame, **outputs: str) -> DataFrame:
        """Apply the Spark ML model to encoded rows, computing only the requested output columns."""
        disabled = dict.fromkeys(
            ("rawPredictionCol", "probabilityCol", "predictionCol"), ""
        )
        params = {
            self.trees.getParam(name): col for name, col in (disabled | outputs).items()
        }
        params[self.trees.featuresCol] = VECTOR_COL
        vectors_df = encoded_df.withColumn(VECTOR_COL, array_to_vector(ENCODED_COL))
        return self.trees.transform(vectors_df, params).drop(VECTOR_COL)


@dataclass(frozen=True)
class SavedClassifier(Classifier):
    """A classifier loaded from a commit."""

    commit: Commit

    @property
    def training(self) -> dict[str, Any]:
        """Training metadata saved with the model."""
        return self.commit.details["training"]

    def nodes(self) -> DataFrame:
        """Read the tree nodes in Spark ML's storage format."""
        return self.commit.folder.spark.read.parquet(
            (self.commit.folder / "trees/data").uri
        )


def save(classifier: Classifier, store: CommitStore, **training: Any) -> Commit:
    """Save the classifier as a new version in the store. Earlier versions remain loadable."""

    def write_artifacts(folder: Location) -> dict[str, Any]:
        classifier.trees.save((folder / "trees").uri)
        classifier.rates.entries.write.parquet((folder / "rates").uri)
        return {
            "features": classifier.features,
            "flags": classifier.flags,
            "prior": classifier.rates.default,
            "rate_sizes": classifier.rates.sizes,
            "training": training,
        }

    return store.commit(write_artifacts)


def load(store: CommitStore, version: int | None = None) -> SavedClassifier:
    """Load the given version of the classifier, defaulting to the latest."""
    if not store.exists():
        raise NotFoundError(
            f"there is no saved model in {store.folder}; run train_model first"
        )
    commit = store.version(version)
    folder, metadata = commit.folder, commit.details
    rates_df = folder.spark.read.schema(_RATES_SCHEMA).parquet((folder / "rates").uri)
    return SavedClassifier(
        features=tuple(metadata["features"]),
        flags=tuple(metadata["flags"]),
        rates=CategoryDictionary(
            rates_df, metadata["prior"], metadata.get("rate_sizes")
        ),
        trees=GBTClassificationModel.load((folder / "trees").uri),
        commit=commit,
    )
