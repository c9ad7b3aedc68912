"""Jobs that profile the tables and validate them against data quality thresholds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallywatch.functions.arithmetic import is_true
from tallywatch.operators import quality
from tallywatch.operators.frames import tagged_union
from tallywatch.operators.lookup import LookupTable
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.workspace import Workspace

CONTACT_TABLES = ("train_contacts", "test_contacts", "current_contacts")


def dataset_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each contact table: its shape, columns, missing values and column types."""
    workspace = Workspace(spark, data_dir, settings)
    return _for_each_table(workspace, lambda df, _: quality.summarise_table(df))


def missing_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check the null rate of every feature and target column against ``max_null_rate``.

    Returns one row per table and column. Only SQL nulls count as missing, and an empty table fails.
    """
    rates_df = _for_each_table(Workspace(spark, data_dir, settings), quality.null_rates)
    return rates_df.withColumn(
        "passed", is_true(col("null_rate") <= settings.gates.max_null_rate)
    )


def duplicate_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each contact table's duplicate rate against ``max_duplicate_rate``.

    Rows are duplicates if their features and target match, ignoring ids and timestamps. An empty
    table fails.
    """
    rates_df = _for_each_table(
        Workspace(spark, data_dir, settings), quality.duplicate_rate
    )
    threshold = settings.gates.max_duplicate_rate
    return rates_df.withColumn("passed", is_true(col("duplicate_rate") <= threshold))


def batch_quality_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate every delivered batch, accepting those that pass and quarantining the rest.

    Feed rows are written to the ``route=accepted`` and ``route=quarantine`` partitions of
    ``gated_contacts``, the latter with a failure reason. Both partitions come from a single write,
    so every row is in exactly one.
    """
    workspace = Workspace(spark, data_dir, settings)
    feed_df = workspace.read("current_contacts")
    validation_df = quality.validate_batches(
        feed_df, "batch_id", settings.roles, settings.gates
    )
    report_df = workspace.report("batch_quality", validation_df)
    failed_batches = LookupTable(
        report_df.filter(~col("passed")).select("batch_id", "reason"), ["batch_id"]
    )
    route = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    routed_df = failed_batches.join(feed_df).select(
        *feed_df.columns, "reason", route.alias("route")
    )
    workspace.table("gated_contacts", partition_by=["route"]).replace(routed_df)
    return report_df.drop("reason")


def expected_values_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count feed values that violate the ranges and allowed values declared in ``column_specs``.

    Returns one row per spec. A null bound or list imposes no constraint, and a spec for an
    unmonitored column is marked as not ``checked``.
    """
    workspace = Workspace(spark, data_dir, settings)
    feed_df = workspace.read("current_contacts")
    specs_df = workspace.read("column_specs")
    return quality.check_expected_values(feed_df, settings.roles.record, specs_df)


def data_dictionary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the training table and write its data dictionary.

    Lists the range of numerical columns and the categories of the others, unless their cardinality
    is too high. Descriptions come from ``column_specs``.
    """
    workspace = Workspace(spark, data_dir, settings)
    dictionary_df = quality.data_dictionary(
        workspace.read("train_contacts"),
        settings.roles,
        workspace.read("column_specs"),
        settings.exploration.max_listed_categories,
    )
    return workspace.report("data_dictionary", dictionary_df)


def _for_each_table(
    workspace: Workspace, check: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """Run a check on each contact table's available feature and target columns; union the results."""
    results = {}
    for table_name in CONTACT_TABLES:
        df = workspace.read(table_name)
        results[table_name] = check(
            df, [c for c in workspace.settings.roles.record if c in df.columns]
        )
    return tagged_union("table_name", results)
