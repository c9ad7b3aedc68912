"""Query plan tests for column pruning, predicate pushdown, shuffles and unscalable operators."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from tallywatch import Roles
from tallywatch.jobs import discover_jobs
from tallywatch.plans.quality import CONTACT_TABLES

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that runs a job and captures the plans of its result and written tables."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def explain_job(name: str) -> str:
        result_df = discover_jobs()[name](spark, small_dir)
        with redirect_stdout(io.StringIO()) as buffer:
            for df in (*written_dfs, result_df):
                df.explain("formatted")
        return buffer.getvalue()

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return explain_job


def find_scans(plans: str, table: str) -> list[str]:
    """Return the plan nodes that scan the given input table."""
    return [node for node in plans.split("\n\n") if f"/{table}.parquet]" in node]


def columns_read(scan: str) -> list[str]:
    return re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])


def shuffled_columns(plans: str) -> list[list[str]]:
    """Return the input columns of each shuffle exchange."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def test_roc_auc_scans_three_columns_once_with_predicate_pushdown(plans_of):
    (scan,) = find_scans(plans_of("roc_auc"), "predictions")
    assert columns_read(scan) == ["model_id", "y_pred_proba", "y_true"]
    assert "In(y_true" in scan and "LessThanOrEqual(y_pred_proba,1.0)" in scan


@pytest.mark.parametrize(
    "name", ["drift_all_reports", "value_counts", "expected_values_check"]
)
def test_each_monitored_feed_column_is_scanned_once(plans_of, name):
    columns = [
        c
        for scan in find_scans(plans_of(name), "current_contacts")
        for c in columns_read(scan)
    ]
    assert len(columns) == len(set(columns)) == 17


def test_time_window_filters_are_pushed_down(plans_of):
    scans = find_scans(plans_of("drift_time_windows"), "current_contacts")
    assert scans and all("GreaterThanOrEqual(contacted_at" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["transform_dataset", "stratified_kfold", "perturb_outliers"]
)
def test_exact_sampling_does_not_shuffle(plans_of, name):
    assert "Exchange" not in plans_of(name)


@pytest.mark.parametrize(
    "name",
    ["batch_numeric_drift", "crosstab_percent", "density_by_target", "auc_by_batch"],
)
def test_plans_avoid_unscalable_operators_and_single_partition_shuffles(plans_of, name):
    plans = plans_of(name)
    assert not UNSCALABLE_OPERATORS.search(plans) and "SinglePartition" not in plans


def test_batch_numeric_drift_shuffles_only_value_counts(plans_of):
    shuffles = shuffled_columns(plans_of("batch_numeric_drift"))
    value_shuffles = [
        columns for columns in shuffles if {"batch_id", "number"} <= set(columns)
    ]
    assert [len(columns) for columns in value_shuffles] == [4, 4]


def test_batch_validation_uses_one_scan_and_shuffles_no_feature_columns(plans_of):
    plans = plans_of("batch_quality_gate")
    validation_cols, routing_cols = map(
        columns_read, find_scans(plans, "current_contacts")
    )
    assert "note" in routing_cols and "note" not in validation_cols
    shuffled = {name for columns in shuffled_columns(plans) for name in columns}
    assert "batch_id" in shuffled and shuffled.isdisjoint(Roles().record)


def test_duplicate_gate_scans_each_table_once_and_shuffles_at_most_two_columns(
    plans_of,
):
    plans = plans_of("duplicate_gate")
    assert [len(find_scans(plans, table)) for table in CONTACT_TABLES] == [1, 1, 1]
    assert max(map(len, shuffled_columns(plans))) == 2 and "Broadcast" not in plans
