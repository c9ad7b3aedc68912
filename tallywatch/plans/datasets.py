"""Jobs that maintain the monitored tables: the reference, sampled batches and the merged feed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_millis

from tallywatch.errors import NotFoundError
from tallywatch.functions.calendar import to_epoch_hour, hour_start
from tallywatch.operators import latest
from tallywatch.operators.perturb import apply_scenario
from tallywatch.operators.sampling import exact_share, sample
from tallywatch.plans.preparation import (
    Split,
    resolve_split_source,
    split_table,
    split_version,
)
from tallywatch.roles import Roles
from tallywatch.settings import DEFAULT_SETTINGS, REFERENCE_SOURCES, Settings
from tallywatch.sources.ledger import AppendLogTable
from tallywatch.sources.locations import ListingFingerprint
from tallywatch.sources.readers import SUFFIXES
from tallywatch.sources.workspace import Workspace


def reference_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the reference table from separate feature and label inputs, unless it exists.

    ``test_contacts`` is joined on the key with the latest labels in ``outcomes``. Falls back to the
    labelled training data if either input is missing.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    table = workspace.table("reference")
    if table.exists() or not (
        workspace.has("test_contacts") and workspace.has("outcomes")
    ):
        return get_or_create_reference(workspace)
    labels_df = latest.get_latest_labels(
        workspace.read("outcomes"), roles.key, roles.target
    )
    features_df = workspace.read("test_contacts").drop(roles.target)
    labelled_df = features_df.join(labels_df.drop("reported_at"), roles.key)
    return table.replace(labelled_df, made_from="test_contacts and outcomes")


def current_batch_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample the monitoring batch from the reference, as a control that should show no drift.

    The batch has exactly ``batch.size`` rows (all if fewer) and is stored as ``current_batch``.
    """
    workspace = Workspace(spark, data_dir, settings)
    batch_df = sample(
        get_or_create_reference(workspace),
        workspace.draws.fork("batch"),
        settings.batch.size,
    )
    return workspace.table("current_batch").replace(batch_df.hint("rebalance"))


def current_batch_drifted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sample a monitoring batch from the reference and inject the configured drift.

    The batch has ``batch.drifted_size`` rows, or ``batch.drifted_share`` of the reference if unset.
    Drift is scaled by the sample's own statistics. The result overwrites ``current_batch``.
    """
    workspace = Workspace(spark, data_dir, settings)
    batch_settings = settings.batch

    def get_sample_size(n_rows: int) -> int:
        default_size = math.floor(exact_share(n_rows, batch_settings.drifted_share))
        return (
            default_size
            if batch_settings.drifted_size is None
            else batch_settings.drifted_size
        )

    drifted_df = build_drifted_batch(
        workspace, load_reference(workspace), get_sample_size
    )
    return workspace.table("current_batch").replace(drifted_df)


def current_table_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert delivered records, corrections and labels into a table with one row per contact.

    Inputs are split by arrival time into ``merge_loads`` batches, each committed separately, so an
    interrupted run leaves the table readable. Files merged by an earlier run are skipped.
    """
    workspace = Workspace(spark, data_dir, settings)
    roles = settings.roles
    contacts = _get_contact_table(workspace)
    checkpoint = workspace.table("contacts_progress")
    is_resumed = checkpoint.exists() and contacts.table.exists()
    saved_state = checkpoint.version().details if is_resumed else {}
    watermarks = {
        name: ListingFingerprint(*value) for name, value in saved_state.items() if value
    }
    input_batches = []
    for name, timestamp_col in (
        ("current_contacts", "received_at"),
        ("outcomes", "reported_at"),
    ):
        df, watermarks[name] = _read_incremental(workspace, name, watermarks.get(name))
        input_batches.append(
            _split_by_time_range(df, timestamp_col, settings.merge_loads)
        )
    for batch_dfs in zip(*input_batches):
        contacts.add(latest.build_contact_updates(*batch_dfs, roles))
    checkpoint.commit(lambda _: watermarks)
    contacts.compact()
    return load_merged_contacts(workspace)


def build_drifted_batch(
    workspace: Workspace, reference_df: DataFrame, size: int | Callable[[int], int]
) -> DataFrame:
    """Sample ``size`` rows from the reference, then apply the batch's drift rules."""
    settings = workspace.settings
    rng = workspace.draws.fork("batch")
    batch_df = sample(reference_df, rng, size)
    return apply_scenario(batch_df, settings.batch.drift, settings.roles.target, rng)


def load_reference(workspace: Workspace) -> DataFrame:
    """Load the reference data for drift detection, as selected by ``drift.reference``.

    The default order is the ``reference`` table, then ``train_contacts``, then the stored training
    set, which is the only source when the model is trained directly from raw files. The source and
    version are recorded in the run log and in the details of every subsequent report.
    """
    roles = workspace.settings.roles
    table = workspace.table("reference")
    match source := _resolve_reference_source(workspace):
        case "stored":
            df, commit = table.read(), table.version()
            provenance = {
                "version": commit.folder.uri,
                "made_from": commit.details.get("made_from"),
            }
        case "train_contacts":
            df = workspace.read(source)
            provenance = {"version": workspace.locate(source).signature()}
        case _:
            split = split_version(workspace, resolve_split_source(workspace))
            df = get_train_records(split, roles)
            provenance = {"version": split.commit.folder.uri}
    workspace.provenance["reference"] = {"source": source, **provenance}
    workspace.record("reference")
    return df


def get_train_records(split: Split, roles: Roles) -> DataFrame:
    """Return the training set's key, features and target, keeping the last raw line per ID."""
    train_df = split.part("train")
    record_cols = [name for name in roles.record if name in train_df.columns]
    if split.key == [roles.key]:
        return train_df.select(roles.key, *record_cols)
    return latest.get_latest_values(
        train_df, [roles.key], struct(*split.key), record_cols
    )


def get_or_create_reference(workspace: Workspace) -> DataFrame:
    """Return the :func:`load_reference` data, saving it as ``reference`` if the table is absent."""
    table = workspace.table("reference")
    reference_df = load_reference(workspace)
    if table.exists():
        return reference_df
    return table.replace(
        reference_df, made_from=workspace.provenance["reference"]["version"]
    )


def load_merged_contacts(workspace: Workspace) -> DataFrame:
    """Return one row per delivered contact, as of the last committed batch."""
    return latest.flatten_contacts(
        _get_contact_table(workspace).read(), workspace.settings.roles
    )


def _resolve_reference_source(workspace: Workspace) -> str:
    existence_checks = {
        "stored": workspace.table("reference").exists,
        "train_contacts": workspace.locate("train_contacts").exists,
        "split": split_table(workspace, resolve_split_source(workspace)).exists,
    }
    configured_source = workspace.settings.drift.reference
    for source in REFERENCE_SOURCES:
        if configured_source in ("auto", source) and existence_checks[source]():
            return source
    missing_source = (
        "source for one"
        if configured_source == "auto"
        else f"{configured_source!r} source"
    )
    raise NotFoundError(
        f"there is no reference table to use, and no {missing_source} in {workspace.data}"
    )


def _read_incremental(
    workspace: Workspace, name: str, watermark: ListingFingerprint | None
) -> tuple[DataFrame, ListingFingerprint | None]:
    """Return the rows from input files modified after the watermark, and the new watermark.

    A watermark holds the latest modification time and a digest of the file listing. If the listing
    up to that time no longer matches, a file changed or arrived late, so the full input is read.
    """
    location = workspace.locate(name)
    if not (location.name.endswith(SUFFIXES) and location.exists()):
        return workspace.read(name), None
    # List files before reading, so a file that arrives in between is merged again, not missed.
    files_df = location.files()
    df = workspace.read(name)
    modified_at = col("modificationTime")
    if watermark:
        cutoff = timestamp_millis(lit(watermark.newest))
        if ListingFingerprint.of(files_df.filter(modified_at <= cutoff)) == watermark:
            df = df.filter(col("_metadata.file_modification_time") > cutoff)
    return df, ListingFingerprint.of(files_df)


def _get_contact_table(workspace: Workspace) -> AppendLogTable:
    """Return the table that stores each contact's latest record and latest reported label."""
    roles = workspace.settings.roles
    return AppendLogTable(
        workspace.table("contacts"),
        [roles.key],
        lambda df: latest.merge_contacts(df, roles),
    )


def _split_by_time_range(
    df: DataFrame, timestamp_col: str, n_batches: int
) -> Iterator[DataFrame]:
    """Yield ``n_batches`` DataFrames covering consecutive time ranges of equal length."""
    timestamp = col(timestamp_col)
    bounds = df.agg(
        to_epoch_hour(F.min(timestamp)), to_epoch_hour(F.max(timestamp))
    ).first()
    min_hour, max_hour = (hour or 0 for hour in bounds)
    hours_per_batch = math.ceil((max_hour - min_hour + 1) / n_batches)
    boundaries = [
        hour_start(lit(min_hour + i * hours_per_batch)) for i in range(n_batches + 1)
    ]
    for start, end in pairwise(boundaries):
        yield df.filter((timestamp >= start) & (timestamp < end))
