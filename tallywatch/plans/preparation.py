"""Jobs that turn the labelled export into model input: features, encodings, splits and folds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, lit, when

from tallywatch.errors import InvalidInputError
from tallywatch.functions.draws import RandomStream
from tallywatch.functions.text import as_categories
from tallywatch.operators import encoding, sampling
from tallywatch.operators.features import (
    MANY_NO,
    filter_labelled,
    separate_target,
    with_many_no,
)
from tallywatch.operators.frames import require_columns
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.tables import Commit, Table
from tallywatch.sources.workspace import Workspace

# The training export and raw file splits have different keys, so they use separate tables.
EXPORT_SPLIT, RAW_SPLIT = "split", "raw_split"


@dataclass(frozen=True)
class Split:
    """A stored train/test split.

    Features and targets are columns of one table, partitioned by ``split_name``. They can be
    read independently, or together without a join.
    """

    table: str
    rows: DataFrame
    commit: Commit
    reused: bool

    @property
    def key(self) -> list[str]:
        """The key columns that identify a row."""
        return self.commit.details["key"]

    @property
    def summary(self) -> dict[str, Any]:
        """The row count and class proportions of each set, and the ``many_no`` counts."""
        return self.commit.details["summary"]

    def part(self, split_name: str) -> DataFrame:
        """Return the ``train`` or ``test`` partition."""
        return self.rows.filter(col("split_name") == split_name)

    def features_and_targets(self, split_name: str) -> tuple[DataFrame, DataFrame]:
        """Return one partition as feature and target DataFrames that share a join key."""
        df = self.part(split_name).drop("split_name")
        return separate_target(df, self.key, self.commit.details["target"])


def transform_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``many_no`` to the labelled contacts and write them as a train/test split.

    Rows whose target is not 0 or 1 are dropped. The test set is stratified and holds exactly the
    configured fraction of the remaining rows, rounded up. A complete split of the same input is reused.
    """
    return _split_training_table(Workspace(spark, data_dir, settings)).rows


def features_as_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cast every feature and ``many_no`` to non-null strings, for models with categorical input.

    Nulls are filled with ``missing``, and the target is dropped.
    """
    roles = settings.roles
    df = with_many_no(
        Workspace(spark, data_dir, settings).read("train_contacts"), roles.flags
    )
    string_exprs = as_categories(df.schema, [*roles.features, MANY_NO])
    return df.withColumns(string_exprs).select(roles.key, *string_exprs)


def many_no_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training row count and positive rate for each ``many_no`` value."""
    roles = settings.roles
    df = with_many_no(
        Workspace(spark, data_dir, settings).read("train_contacts"), roles.flags
    )
    label = when(col(roles.target).isin(0, 1), col(roles.target))
    return df.groupBy(MANY_NO).agg(
        F.count("*").alias("n_rows"), avg(label).alias("positive_rate")
    )


def target_encode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Target-encode the unlabelled contacts using smoothed category means from the training data.

    Returns the key and a ``<feature>_enc`` column for every feature, including numerical ones.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    train_df = workspace.read("train_contacts")
    unlabelled_df = workspace.read("test_contacts")
    encoded_df = encoding.target_encode(
        train_df, unlabelled_df, list(roles.features), roles.target
    )
    return encoded_df.select(roles.key, *[f"{name}_enc" for name in roles.features])


def ordered_target_encode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Target-encode each training row from the preceding rows in a random order, to avoid leakage.

    Returns the key, the target, the row's position (``place``) and a ``<feature>_enc`` column for
    every feature. The first row of a category gets the global target mean.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    return encoding.ordered_target_encode(
        workspace.read("train_contacts"),
        list(roles.features),
        roles.target,
        workspace.draws.fork("order"),
    )


def random_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomly split all training rows into sets of exact sizes, without stratification.

    Returns the key, the target and ``split_name``. Unlabelled rows are included.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    df = workspace.read("train_contacts").select(roles.key, roles.target)
    return sampling.random_split(df, workspace.draws, settings.splitting.test_share)


def stratified_kfold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign the labelled rows to stratified cross-validation folds.

    Returns the key, the target and a 1-based ``fold``.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    df = workspace.read("train_contacts").select(roles.key, roles.target)
    return sampling.stratified_folds(
        df, roles.target, workspace.draws, settings.splitting.folds
    )


def target_share_by_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return class proportions overall and per set, to verify that the split preserves them."""
    workspace = Workspace(spark, data_dir, settings)
    target_col = settings.roles.target
    split_df = _assign_splits(
        workspace.read("train_contacts"), workspace.draws, settings
    )
    counts_df = (
        split_df.withColumn("split_name", explode(array("split_name", lit("all"))))
        .groupBy("split_name", target_col)
        .agg(F.count("*").alias("n_rows"))
    )
    split_size = F.sum("n_rows").over(Window.partitionBy("split_name"))
    return counts_df.withColumn("share", col("n_rows") / split_size)


def build_split(
    workspace: Workspace,
    contacts_df: DataFrame,
    key_cols: Sequence[str],
    source_signature: str,
    table_name: str = EXPORT_SPLIT,
) -> Split:
    """Split and write the contacts, or reuse a complete split with the same source and settings."""
    settings = workspace.settings
    roles = workspace.settings.roles
    table = split_table(workspace, table_name)
    splitting = settings.splitting
    cache_key = repr(
        (
            source_signature,
            settings.seed,
            splitting.test_share,
            splitting.stratify,
            roles,
        )
    )
    reused = table.exists() and table.version().details["recipe"] == cache_key
    if not reused:
        require_columns(contacts_df, *key_cols, roles.target)
        enriched_df = with_many_no(contacts_df, roles.flags)
        reordered_df = enriched_df.select(
            *enriched_df.drop(roles.target).columns, roles.target
        )
        split_df = _assign_splits(
            reordered_df, RandomStream(key_cols, settings.seed), settings
        )
        summary = _summarise_split(split_df, roles.target)
        table.replace(
            split_df,
            recipe=cache_key,
            key=list(key_cols),
            target=roles.target,
            summary=summary,
        )
    split = Split(table_name, table.read(), table.version(), reused)
    workspace.record("transform", reused=reused, **split.summary)
    return split


def get_or_build_split(workspace: Workspace) -> Split:
    """Return the ``train_contacts`` split for the current settings, building it if missing or stale.

    Without that input, fall back to the latest split in the table from :func:`resolve_split_source`.
    """
    table_name = resolve_split_source(workspace)
    if (
        workspace.has("train_contacts")
        or not split_table(workspace, table_name).exists()
    ):
        return _split_training_table(workspace)
    return split_version(workspace, table_name)


def resolve_split_source(workspace: Workspace) -> str:
    """Return the split table name, falling back to the raw file split if there is no export."""
    has_export = (
        workspace.has("train_contacts") or split_table(workspace, EXPORT_SPLIT).exists()
    )
    return EXPORT_SPLIT if has_export else RAW_SPLIT


def split_version(
    workspace: Workspace, table_name: str, version: int | None = None
) -> Split:
    """Load a stored version of a split, defaulting to the latest."""
    table = split_table(workspace, table_name)
    commit = table.version(version)
    return Split(table_name, table.read_commits([commit]), commit, reused=True)


def split_table(workspace: Workspace, table_name: str) -> Table:
    """Return the versioned split table, partitioned by ``split_name``."""
    return workspace.table(table_name, partition_by=["split_name"])


def _split_training_table(workspace: Workspace) -> Split:
    contacts_df = workspace.read("train_contacts")
    source_signature = workspace.locate("train_contacts").signature()
    return build_split(
        workspace, contacts_df, [workspace.settings.roles.key], source_signature
    )


def _assign_splits(df: DataFrame, rng: RandomStream, settings: Settings) -> DataFrame:
    target_col = settings.roles.target
    test_share = settings.splitting.test_share
    if settings.splitting.stratify:
        return sampling.stratified_split(df, target_col, rng, test_share)
    return sampling.random_split(filter_labelled(df, target_col), rng, test_share)


def _summarise_split(split_df: DataFrame, target_col: str) -> dict[str, Any]:
    """Summarise a split, collecting at most 16 counts grouped by set, class and ``many_no``."""
    split_sizes = Counter()
    class_counts = Counter()
    many_no_counts = Counter()
    for name, label, many_no, count in (
        split_df.groupBy("split_name", target_col, MANY_NO).count().collect()
    ):
        split_sizes[name] += count
        class_counts[name, label] += count
        many_no_counts[many_no] += count
    if not split_sizes:
        raise InvalidInputError("there are no labelled rows to split")
    return {
        "n_train": split_sizes["train"],
        "n_test": split_sizes["test"],
        "class_shares": {
            name: [class_counts[name, label] / size for label in (0, 1)]
            for name, size in split_sizes.items()
        },
        "many_no_counts": dict(sorted(many_no_counts.items())),
    }
