"""Use the serving log to decide whether a challenger should replace the champion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallywatch.functions.arithmetic import is_true
from tallywatch.operators.frames import union
from tallywatch.operators.latest import get_latest_predictions
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.metrics import ScoreRanking, is_evaluable
from tallywatch.settings import GateSettings

CHAMPION = "champion"
CHALLENGER = "challenger"
ARCHIVED = "archived"
# Round gains before comparing, so 0.82 - 0.80 meets a 0.02 threshold despite floating-point error.
_ROUNDING_DECIMALS = 12


def get_champion_id(registry_df: DataFrame) -> int | None:
    """Return the ID of the latest model in the champion stage, or None if there is none."""
    return (
        registry_df.filter(col("stage") == CHAMPION).agg(F.max("model_id")).first()[0]
    )


def evaluate_challengers(
    log_df: DataFrame, registry_df: DataFrame, key_col: str, gates: GateSettings
) -> DataFrame:
    """Compute each challenger's metric gains over the champion, and a ``promote`` flag.

    Only contacts scored by both models are compared. Both sides are deduplicated to one prediction
    per contact and model before the join, so frequently scored contacts neither bias the metrics
    nor skew the join.
    """
    is_champion = col("model_id") == lit(get_champion_id(registry_df))
    challengers_df = registry_df.filter(col("stage") == CHALLENGER).select("model_id")
    valid_df = log_df.filter(is_evaluable("y_true", "y_pred_proba"))

    def prepare_predictions(df: DataFrame, side: str) -> DataFrame:
        prediction = struct(lit(side).alias("side"), "y_true", "y_pred_proba")
        return get_latest_predictions(df, key_col).select(
            key_col, "model_id", prediction.alias(side)
        )

    challenger_preds_df = prepare_predictions(
        LookupTable(challengers_df, ["model_id"]).join(valid_df, "left_semi"),
        CHALLENGER,
    )
    paired_df = challenger_preds_df.join(
        prepare_predictions(valid_df.filter(is_champion), CHAMPION).drop("model_id"),
        key_col,
    )
    scored_df = paired_df.select("model_id", inline(array(CHALLENGER, CHAMPION)))
    summary_df = ScoreRanking.of(
        scored_df, ["model_id", "side"], "y_true", "y_pred_proba"
    ).summary()

    def compute_gain(metric: str) -> Column:
        challenger_metric, champion_metric = (
            F.max(when(col("side") == side, col(metric)))
            for side in (CHALLENGER, CHAMPION)
        )
        return challenger_metric - champion_metric

    gains_df = summary_df.groupBy("model_id").agg(
        F.max("n_rows").alias("n_common"),
        compute_gain("accuracy").alias("accuracy_gain"),
        compute_gain("roc_auc").alias("auc_gain"),
        compute_gain("average_precision").alias("ap_gain"),
    )
    meets_thresholds = (
        (F.round("accuracy_gain", _ROUNDING_DECIMALS) >= gates.min_accuracy_gain)
        & (F.round("auc_gain", _ROUNDING_DECIMALS) >= gates.min_auc_gain)
        & (F.round("ap_gain", _ROUNDING_DECIMALS) >= -gates.max_degradation)
    )
    evaluated_df = challengers_df.join(gains_df, "model_id", "left").fillna(
        0, ["n_common"]
    )
    return evaluated_df.withColumn("promote", is_true(meets_thresholds))


def promoted(registry_df: DataFrame, model_id: int) -> DataFrame:
    """Return the registry with ``model_id`` promoted to champion and previous champions archived."""
    new_stage = (
        when(col("model_id") == model_id, CHAMPION)
        .when(col("stage") == CHAMPION, ARCHIVED)
        .otherwise(col("stage"))
    )
    return registry_df.withColumn("stage", new_stage)


def sync_registry(stored_df: DataFrame | None, external_df: DataFrame) -> DataFrame:
    """Upsert new models and stage changes from the external registry into the stored registry.

    ``outside_stage`` records each model's external stage at the last sync, so local decisions are
    preserved until that stage changes. A model promoted to champion externally is promoted here too.
    """
    external_df = external_df.withColumn("outside_stage", col("stage"))
    if stored_df is None:
        return external_df
    last_synced_df = stored_df.select(
        struct("model_id", "outside_stage").alias("known")
    )
    changed_df = external_df.join(
        last_synced_df,
        struct("model_id", "outside_stage") == last_synced_df.known,
        "left_anti",
    )
    registry_df = union(
        [stored_df.join(changed_df, "model_id", "left_anti"), changed_df]
    )
    champion_id = get_champion_id(changed_df)
    return registry_df if champion_id is None else promoted(registry_df, champion_id)
