"""Deduplication of repeated, corrected and late-arriving records into one row per contact.

Every rule is a max aggregation, so it is combined map-side however often a key repeats. The rules
are idempotent and independent of record order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from tallywatch.operators.features import filter_labelled
from tallywatch.operators.frames import union
from tallywatch.roles import Roles


def get_latest_values(
    df: DataFrame,
    key: Sequence[str],
    timestamp_col: str | Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the latest row per key. Tied rows must be duplicates."""
    return df.groupBy(*key).agg(
        *[max_by(name, timestamp_col).alias(name) for name in columns]
    )


def get_latest_predictions(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return the latest logged score and label for each contact and model."""
    return get_latest_values(
        predictions_df, [key, "model_id"], "scored_at", ["y_pred_proba", "y_true"]
    )


def get_latest_labels(reports_df: DataFrame, key: str, target: str) -> DataFrame:
    """Return each contact's latest 0 or 1 label by ``reported_at``; ties resolve to 1."""
    last_positive_at = F.max(when(col(target) == 1, col("reported_at")))
    last_reported_at = F.max("reported_at")
    return (
        filter_labelled(reports_df, target)
        .groupBy(key)
        .agg(
            last_positive_at.eqNullSafe(last_reported_at).cast("int").alias(target),
            last_reported_at.alias("reported_at"),
        )
    )


def build_contact_updates(
    deliveries_df: DataFrame, reports_df: DataFrame, roles: Roles
) -> DataFrame:
    """Union deliveries and label reports into keyed ``delivery`` and ``report`` structs."""
    delivery = struct("received_at", "batch_id", *roles.record)
    report = struct("reported_at", roles.target)
    return union(
        [
            deliveries_df.select(roles.key, delivery.alias("delivery")),
            filter_labelled(reports_df, roles.target).select(
                roles.key, report.alias("report")
            ),
        ]
    )


def merge_contacts(updates: DataFrame, roles: Roles) -> DataFrame:
    """Keep each key's latest delivery and latest report, including reports with no delivery yet."""
    return updates.groupBy(roles.key).agg(
        max_by("delivery", "delivery.received_at").alias("delivery"),
        F.max("report").alias("report"),
    )


def flatten_contacts(merged_df: DataFrame, roles: Roles) -> DataFrame:
    """Flatten merged contacts that have a delivery. Reported labels override delivered labels."""
    return merged_df.filter(col("delivery").isNotNull()).select(
        roles.key,
        *[f"delivery.{name}" for name in ("batch_id", "received_at", *roles.features)],
        coalesce(f"report.{roles.target}", f"delivery.{roles.target}").alias(
            roles.target
        ),
    )
