"""End-to-end monitoring jobs: scheduled checks on the feed and a drift simulation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    lit,
    when,
)

from tallywatch.functions.arithmetic import is_true
from tallywatch.functions.calendar import to_epoch_day, from_epoch_day
from tallywatch.operators import promotion, quality
from tallywatch.operators.comparison import DriftComparison, to_test_results
from tallywatch.operators.frames import tagged_union, union
from tallywatch.operators.metrics import ScoreRanking
from tallywatch.operators.perturb import apply_scenarios
from tallywatch.operators.staging import run_concurrently, staging_scope
from tallywatch.plans.datasets import (
    build_drifted_batch,
    load_reference,
    get_train_records,
)
from tallywatch.plans.drift_reports import write_reports
from tallywatch.plans.preparation import get_or_build_split
from tallywatch.roles import Roles
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.ledger import UpsertTable
from tallywatch.sources.workspace import Workspace

log = logging.getLogger(__name__)


@staging_scope()
def monitoring_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check data quality, drift and champion performance over the feed's latest time window.

    The window spans ``drift.current_days`` days and ends on the latest contact date. Returns a
    ``score`` and an ``alert`` for each check and subject. The results overwrite that date's rows
    in the ``monitoring`` table. Alerts are logged and do not fail the run.
    """
    workspace = Workspace(spark, data_dir, settings)
    enabled = settings.monitoring
    reference_df = load_reference(workspace) if enabled.drift else None
    feed_df = workspace.read("current_contacts")
    last_day = lit(feed_df.agg(to_epoch_day(F.max("contacted_at"))).first()[0]).cast(
        "int"
    )

    def in_period(timestamp_col: str) -> Column:
        start = from_epoch_day(last_day + 1 - settings.drift.current_days)
        end = from_epoch_day(last_day + 1)
        return (col(timestamp_col) >= start) & (col(timestamp_col) < end)

    monitored_cols = [name for name in settings.roles.record if name in feed_df.columns]
    current_df = feed_df.filter(in_period("contacted_at")).select(*monitored_cols)
    check_dfs = []
    if enabled.quality:
        check_dfs.append(_run_quality_checks(current_df, settings))
    if enabled.drift:
        check_dfs.append(_run_drift_checks(reference_df, current_df, settings))
    if enabled.performance:
        check_dfs.append(_run_performance_checks(workspace, in_period("scored_at")))

    results_df = union(check_dfs).select(
        date_from_unix_date(last_day).alias("check_date"), "*"
    )
    stored_df = UpsertTable(workspace.table("monitoring"), ["check_date"]).add(
        results_df
    )
    results = stored_df.collect()
    alerts = [
        f"{row.check_name} of {row.subject}: {row.score}"
        for row in results
        if row.alert
    ]
    for alert in alerts:
        log.warning("%s", alert)
    check_date = results[0].check_date
    workspace.record(
        "monitoring", check_date=check_date and str(check_date), alerts=alerts
    )
    return stored_df


@staging_scope()
def drift_simulation_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inject known drift into the stored train set and write drift reports for each result.

    The reference, each scenario and a drifted batch of ``batch.size`` rows are written under
    ``simulation``, separate from production tables, and the reports under ``reports/<dataset>``.
    Returns one row per dataset, listing the columns that changed and those flagged as drifted.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    reference_df = _get_simulation_reference(workspace)
    n_reference = lit(reference_df.count()).cast("bigint").alias("n_reference")
    datasets = apply_scenarios(
        reference_df, settings.scenarios, roles.target, workspace.draws
    )
    datasets["current_batch"] = build_drifted_batch(
        workspace, reference_df, settings.batch.size
    )

    def write_dataset_and_reports(name: str) -> tuple[DataFrame, DataFrame]:
        stored_df = workspace.table(f"simulation/datasets/{name}").replace(
            datasets[name]
        )
        drift_result_df = write_reports(
            workspace, DriftComparison.of(reference_df, stored_df, roles), name
        )
        return _summarise_changes(reference_df, stored_df, roles), drift_result_df

    results = zip(
        *run_concurrently(spark, write_dataset_and_reports, datasets).values()
    )
    changes_df, drift_df = (
        tagged_union("dataset", dict(zip(datasets, dfs))) for dfs in results
    )
    summary_df = changes_df.select("dataset", n_reference, "n_rows", "changed_columns")
    return workspace.report(
        "simulation", summary_df.join(broadcast(drift_df), "dataset")
    )


def _run_quality_checks(current_df: DataFrame, settings: Settings) -> DataFrame:
    """Check null and duplicate rates. An empty period has undefined rates, which also alert."""
    gates = settings.gates
    columns = current_df.columns
    null_rates_df = quality.null_rates(current_df, columns).select(
        "column_name", "null_rate"
    )
    duplicate_rate_df = quality.duplicate_rate(current_df, columns).select(
        lit("dataset"), "duplicate_rate"
    )

    def with_alert(rates_df: DataFrame, threshold: float) -> DataFrame:
        return rates_df.toDF("subject", "score").withColumn(
            "alert", ~is_true(col("score") <= threshold)
        )

    checks = {
        "missing": with_alert(null_rates_df, gates.max_null_rate),
        "duplicates": with_alert(duplicate_rate_df, gates.max_duplicate_rate),
    }
    return tagged_union("check_name", checks)


def _run_drift_checks(
    reference_df: DataFrame, current_df: DataFrame, settings: Settings
) -> DataFrame:
    drift_df = DriftComparison.of(reference_df, current_df, settings.roles).drift(
        settings.drift
    )
    check_name = when(col("test_name") == "drift_share", "drift_share").otherwise(
        "drift"
    )
    return to_test_results(drift_df, settings.drift).select(
        check_name.alias("check_name"),
        "subject",
        "score",
        (~col("passed")).alias("alert"),
    )


def _run_performance_checks(workspace: Workspace, in_period: Column) -> DataFrame:
    champion_id = promotion.get_champion_id(workspace.read("model_versions"))
    metrics = ["accuracy", "roc_auc"]
    predictions_df = workspace.read("predictions").filter(
        in_period & (col("model_id") == lit(champion_id))
    )
    summary_df = ScoreRanking.of(
        predictions_df, ["model_id"], "y_true", "y_pred_proba"
    ).summary()
    single_row_df = summary_df.agg(*[F.max(name).alias(name) for name in metrics])
    below_threshold = is_true(col("score") < workspace.settings.gates.alert_below)
    scores_df = single_row_df.unpivot([], metrics, "check_name", "score")
    return scores_df.select(
        "check_name",
        lit("champion").alias("subject"),
        "score",
        below_threshold.alias("alert"),
    )


def _get_simulation_reference(workspace: Workspace) -> DataFrame:
    """Return the stored train set, materialised as a separate table once per split version."""
    split = get_or_build_split(workspace)
    table = workspace.table("simulation/reference")
    split_uri = split.commit.folder.uri
    if not table.exists() or table.version().details["made_from"] != split_uri:
        table.replace(
            get_train_records(split, workspace.settings.roles), made_from=split_uri
        )
    version_uri = table.version().folder.uri
    workspace.provenance["reference"] = {
        "source": "split",
        "version": version_uri,
        "made_from": split_uri,
    }
    return table.read()


def _summarise_changes(
    reference_df: DataFrame, drifted_df: DataFrame, roles: Roles
) -> DataFrame:
    """Return one row with the row count and the columns where any value differs from the reference."""
    columns = sorted(drifted_df.drop(roles.key).columns)
    joined_df = drifted_df.alias("new").join(reference_df.alias("old"), roles.key)
    changed_exprs = [
        when(bool_or(~col(f"new.{name}").eqNullSafe(col(f"old.{name}"))), name)
        for name in columns
    ]
    changed_names = concat_ws(",", *changed_exprs)
    return joined_df.agg(
        count("*").alias("n_rows"), changed_names.alias("changed_columns")
    )
