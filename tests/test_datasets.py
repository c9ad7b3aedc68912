"""Tests for building the reference table and incrementally merging the feed."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallywatch.errors import NotFoundError
from tallywatch.operators import latest
from tallywatch.operators.staging import ROWS_PER_TASK_CONF
from tallywatch.plans import datasets, drift_reports, drift_statistics
from tallywatch.settings import DriftSettings
from tallywatch.sources.ledger import AppendLogTable
from tallywatch.sources.tables import Table
from tallywatch.sources.workspace import Workspace
from tests import made_up
from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_sql

TABLES = made_up.awkward_tables()


def test_existing_reference_is_not_overwritten(spark, awkward_dir, small_dir, settings):
    original = datasets.reference_build(spark, awkward_dir, settings).toArrow()
    assert_same_rows(
        datasets.reference_build(spark, small_dir, settings).toArrow(), original
    )


def test_reference_falls_back_to_labelled_table(spark, tmp_path):
    with pytest.raises(NotFoundError, match="no reference table"):
        datasets.reference_build(spark, str(tmp_path))
    made_up.write(
        tmp_path, {name: TABLES[name] for name in ("train_contacts", "test_contacts")}
    )
    assert_same_rows(
        datasets.reference_build(spark, str(tmp_path)).toArrow(),
        TABLES["train_contacts"],
    )


def test_reference_reads_features_and_targets_from_csv(spark, tmp_path):
    (tmp_path / "test_contacts.csv").write_text("id,age\n1,30\n2,40\n3,50\n")
    (tmp_path / "outcomes.csv").write_text(
        "y,id,reported_at\n1,2,2025-01-02 00:00:00\n"
        "0,2,2025-01-01 00:00:00\n0,1,2025-01-01 00:00:00\n"
    )
    reference_df = datasets.reference_build(spark, str(tmp_path))
    assert sorted(map(tuple, reference_df.collect())) == [(1, 30, 0), (2, 40, 1)]


def test_merge_handles_split_out_of_order_replayed_and_interrupted_loads(
    spark, awkward_dir, tmp_path, settings, monkeypatch
):
    settings = replace(settings, merge_loads=1)
    deliveries = TABLES["current_contacts"].sort_by([("received_at", "descending")])
    outcomes = TABLES["outcomes"].sort_by([("reported_at", "descending")])
    newer_dir = made_up.write(
        tmp_path / "newer",
        {"current_contacts": deliveries[:200], "outcomes": outcomes[:300]},
    )
    older_dir = made_up.write(
        tmp_path / "older",
        {"current_contacts": deliveries[150:], "outcomes": outcomes[300:]},
    )
    datasets.current_table_merge(spark, newer_dir, settings)
    workspace = Workspace(spark, newer_dir, settings)
    initial_count = datasets.load_merged_contacts(workspace).count()

    def interrupt_before_commit(table, write, *_):
        write(table.folder / "00000001-00000001-0")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "commit", interrupt_before_commit)
        datasets.current_table_merge(spark, older_dir, settings)
    assert datasets.load_merged_contacts(workspace).count() == initial_count

    datasets.current_table_merge(spark, older_dir, settings)
    merged_df = datasets.current_table_merge(spark, older_dir, settings)
    assert_same_rows(
        merged_df.toArrow(), run_sql(SQL_STATEMENTS["current_table_merge"], awkward_dir)
    )


def test_merge_reprocesses_files_only_when_older_file_arrives_late(
    spark, awkward_dir, tmp_path, settings, monkeypatch
):
    feed_dir = tmp_path / "current_contacts.parquet"
    deliveries = TABLES["current_contacts"]
    made_up.write(tmp_path, {"outcomes": TABLES["outcomes"]})
    settings, appended_dfs, original_add = (
        replace(settings, merge_loads=1),
        [],
        AppendLogTable.add,
    )
    monkeypatch.setattr(
        AppendLogTable, "add", lambda *args: appended_dfs.append(original_add(*args))
    )

    def write_and_merge(name: str, rows, mtime: int) -> int:
        made_up.write(feed_dir, {name: rows})
        os.utime(feed_dir / f"{name}.parquet", (mtime, mtime))
        datasets.current_table_merge(spark, str(tmp_path), settings)
        return appended_dfs[-1].filter("delivery IS NOT NULL").count()

    assert write_and_merge("first", deliveries[:300], mtime=2000) == 300
    assert write_and_merge("second", deliveries[300:400], mtime=3000) == 100
    assert write_and_merge("late", deliveries[400:], mtime=1000) == len(deliveries)
    merged_df = datasets.load_merged_contacts(Workspace(spark, str(tmp_path), settings))
    assert_same_rows(
        merged_df.toArrow(), run_sql(SQL_STATEMENTS["current_table_merge"], awkward_dir)
    )


@pytest.mark.parametrize("is_compacted", [True, False])
@pytest.mark.parametrize("n_copies", [1, 6000])
def test_merge_keeps_partition_sizes_bounded(
    spark, tmp_path, settings, monkeypatch, n_copies, is_compacted
):
    base_rows = TABLES["current_contacts"]
    new_rows = base_rows.take([i % len(base_rows) for i in range(6000)])
    new_rows = new_rows.set_column(0, "id", pa.array(range(10**12, 10**12 + 6000)))
    deliveries = pa.concat_tables(
        [base_rows, new_rows, base_rows.take([100] * n_copies)]
    )
    data_dir = made_up.write(
        tmp_path, {"current_contacts": deliveries, "outcomes": TABLES["outcomes"]}
    )
    session = spark.newSession()
    max_partition_sizes = []
    dataframe_cls = type(spark.range(0))
    session.conf.set(ROWS_PER_TASK_CONF, "500")

    def track_partition_sizes(transform):
        def wrapper(df, *args):
            partition_counts = df.groupBy(spark_partition_id()).count()
            max_partition_sizes.append(partition_counts.agg(F.max("count")).first()[0])
            return transform(df, *args)

        return wrapper

    monkeypatch.setattr(
        latest, "merge_contacts", track_partition_sizes(latest.merge_contacts)
    )
    monkeypatch.setattr(
        dataframe_cls, "repartition", track_partition_sizes(dataframe_cls.repartition)
    )
    if not is_compacted:
        monkeypatch.setattr(AppendLogTable, "compact", lambda *args, **kwargs: None)
    merged_df = datasets.current_table_merge(session, data_dir, settings)
    # On top of its target row count, a task may get a key just below the hot-key split threshold.
    assert max(max_partition_sizes) < 2 * 500
    assert_same_rows(
        merged_df.toArrow(), run_sql(SQL_STATEMENTS["current_table_merge"], data_dir)
    )


def test_reference_source_is_configurable_and_recorded_in_reports(
    spark, awkward_dir, settings
):
    def with_reference(source: str):
        return replace(settings, drift=DriftSettings(reference=source))

    def count_reference_rows(source: str) -> int:
        drift_df = drift_statistics.ks_drift(spark, awkward_dir, with_reference(source))
        return drift_df.filter("feature = 'campaign'").first().n_reference

    with pytest.raises(NotFoundError, match="no reference table"):
        count_reference_rows("stored")
    stored_count = datasets.reference_build(spark, awkward_dir, settings).count()
    assert (count_reference_rows("auto"), count_reference_rows("train_contacts")) == (
        stored_count,
        1100,
    )

    drift_reports.target_drift_report(spark, awkward_dir, settings)
    workspace = Workspace(spark, awkward_dir, settings)
    reference_metadata = (
        workspace.table("reports/batch_target_drift").version().details["reference"]
    )
    assert (
        reference_metadata["version"]
        == workspace.table("reference").version().folder.uri
    )
    log_entries = workspace.run_log().sort("logged_at").collect()
    sources = [
        json.loads(entry.details)["reference"]["source"] for entry in log_entries
    ]
    assert sources == ["stored", "train_contacts", "stored"]
