"""Jobs for batch scoring and champion/challenger model promotion."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywatch.errors import InvalidInputError, NotFoundError
from tallywatch.model.classifier import Classifier, SavedClassifier, load
from tallywatch.operators import promotion
from tallywatch.operators.frames import from_records, union
from tallywatch.operators.latest import get_latest_values
from tallywatch.operators.metrics import is_evaluable
from tallywatch.operators.staging import repartition_small_scan
from tallywatch.plans.preparation import get_or_build_split
from tallywatch.plans.training import get_model_store, release_model, releases, train
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.workspace import Workspace

# Ids of internally trained models start here to avoid collisions with ``model_versions``.
FIRST_INTERNAL_MODEL_ID = 10**15
_REGISTRY_SCHEMA = (
    "model_id bigint, stage string, registered_at timestamp_ntz, version bigint"
)


def batch_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every row of the feed with the saved classifier and write the ``scores`` table.

    Duplicate rows are kept. Rows with nulls or unseen categories still get a probability.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    scored = get_serving_model(workspace).score(
        repartition_small_scan(workspace.read("current_contacts"))
    )
    columns = [roles.key, "received_at", roles.target, "probability", "predicted"]
    return workspace.table("scores").replace(scored.select(*columns))


def promotion_decision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate each challenger against the champion on the contacts that both have scored.

    Returns one row per challenger with its gains in accuracy, ROC-AUC and average precision.
    Promotion requires the minimum gain in the first two, with any drop in the third within tolerance.
    """
    workspace = Workspace(spark, data_dir, settings)
    predictions = workspace.read("predictions")
    registry = workspace.read("model_versions")
    return promotion.evaluate_challengers(
        predictions, registry, settings.roles.key, settings.gates
    )


def train_and_promote(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and register a new model, and promote it if it outperforms the current champion.

    The new model scores the latest record of every contact in the champion's prediction log, and
    the promotion rules compare both models on those contacts. If there is no champion or there are
    no shared contacts, it stays a challenger; challengers are never used for serving. The registry
    is stored in the ``registry`` table and synced with ``model_versions``. The new model's scores
    are also stored, for comparison with future challengers.

    Returns the registry, with the comparison results on the new model's row.
    """
    workspace = Workspace(spark, data_dir, settings)
    classifier = train(workspace, get_or_build_split(workspace), on_trial=True)
    registry, model_id = register_challenger(workspace, classifier.commit.number)
    champion_id = promotion.get_champion_id(registry)

    predictions = _build_comparison_log(workspace, classifier, model_id, champion_id)
    candidates = registry.filter(col("model_id").isin(champion_id, model_id))
    evaluation = promotion.evaluate_challengers(
        predictions, candidates, settings.roles.key, settings.gates
    )
    comparison = workspace.report("promotion", evaluation)
    decision = comparison.first()
    if decision.promote:
        registry = workspace.table("registry").replace(
            promotion.promoted(registry, model_id)
        )
        release_model(workspace, classifier.commit.number)
    workspace.record("promotion", former_champion=champion_id, **decision.asDict())
    is_new = (col("model_id") == model_id).alias("is_new")
    return registry.select("model_id", "stage", is_new).join(
        comparison, "model_id", "left"
    )


def get_serving_model(workspace: Workspace) -> SavedClassifier:
    """Return the champion if it was trained internally, otherwise the latest released model.

    A missing model is trained only in a temporary workspace. With an explicit ``output_dir``, it
    indicates a wrong path or job order, which falling back to an unvalidated model would hide.
    """
    settings = workspace.settings
    store = get_model_store(workspace)
    if (table := workspace.table("registry")).exists():
        champions = table.read().filter(col("stage") == promotion.CHAMPION)
        if (version := champions.agg(F.max("version")).first()[0]) is not None:
            return load(store, version)
    if (release_store := releases(workspace)).exists():
        return load(store, release_store.version().details["version"])
    if settings.output_dir or not settings.train_if_missing:
        raise NotFoundError(
            f"there is no saved model to serve in {store.folder}; run train_model first"
        )
    return train(workspace, get_or_build_split(workspace))


def register_challenger(workspace: Workspace, version: int) -> tuple[DataFrame, int]:
    """Register a saved model as a challenger and return the updated registry and new model id."""
    table = workspace.table("registry")
    external_models = workspace.read("model_versions")
    if not external_models.filter(col("model_id") >= FIRST_INTERNAL_MODEL_ID).isEmpty():
        raise InvalidInputError(
            f"model_versions uses ids from {FIRST_INTERNAL_MODEL_ID} on, which are reserved"
        )
    registry = promotion.sync_registry(
        table.read() if table.exists() else None, external_models
    )
    model_id = FIRST_INTERNAL_MODEL_ID + version
    entry = {
        "model_id": model_id,
        "stage": promotion.CHALLENGER,
        "registered_at": datetime.now(UTC).replace(tzinfo=None),
        "version": version,
    }
    challenger = from_records(workspace.spark, [entry], _REGISTRY_SCHEMA)
    return table.replace(union([registry, challenger])), model_id


def _build_comparison_log(
    workspace: Workspace, classifier: Classifier, model_id: int, champion_id: int | None
) -> DataFrame:
    """Union the champion's evaluable predictions with the new model's for the same contacts."""
    join_keys = [workspace.settings.roles.key]
    trial_table = workspace.table("trial_predictions")
    predictions = workspace.read("predictions").filter(
        col("model_id") < FIRST_INTERNAL_MODEL_ID
    )
    if trial_table.exists():
        predictions = union([predictions, trial_table.read()])
    is_champion = col("model_id") == lit(champion_id)
    champion_predictions = predictions.filter(
        is_champion & is_evaluable("y_true", "y_pred_proba")
    )
    labels = get_latest_values(
        champion_predictions, join_keys, "scored_at", ["scored_at", "y_true"]
    )

    # Score contacts before the join so that only their scores are shuffled.
    scored = classifier.score(
        repartition_small_scan(workspace.read("current_contacts"))
    )
    latest_scores = get_latest_values(scored, join_keys, "received_at", ["probability"])
    trial_predictions = labels.join(
        latest_scores.withColumnRenamed("probability", "y_pred_proba"), join_keys
    )
    stored = trial_table.append(
        trial_predictions.withColumn("model_id", lit(model_id).cast("bigint"))
    )
    return union([champion_predictions, stored])
