"""Tests that scheduled monitoring matches the individual checks and simulated drift is detected."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pytest

from tallywatch.errors import NotFoundError
from tallywatch.plans.monitoring import drift_simulation_run, monitoring_run
from tallywatch.settings import MonitoringSettings
from tallywatch.sources.workspace import Workspace
from tests import made_up
from tests.brute_force import read
from tests.comparing import SQL_STATEMENTS, run_sql

TABLES = made_up.awkward_tables()


def test_monitoring_run_matches_individual_checks(
    spark, awkward_dir, tmp_path, settings
):
    last_date = pc.max(TABLES["current_contacts"]["contacted_at"]).as_py().date()
    end = datetime(last_date.year, last_date.month, last_date.day) + timedelta(days=1)
    windowed_tables = {
        name: TABLES[name].filter(
            (pc.field(time_col) >= end - timedelta(7)) & (pc.field(time_col) < end)
        )
        for name, time_col in (
            ("current_contacts", "contacted_at"),
            ("predictions", "scored_at"),
        )
    }
    data_dir = made_up.write(tmp_path / "period", TABLES | windowed_tables)

    def run_check(job: str, **filters) -> list[dict]:
        rows = run_sql(SQL_STATEMENTS[job], data_dir).to_pylist()
        return [row for row in rows if filters.items() <= row.items()]

    expected = {}
    for row in run_check("missing_gate", table_name="current_contacts"):
        expected["missing", row["column_name"]] = row["null_rate"], not row["passed"]
    for row in run_check("duplicate_gate", table_name="current_contacts"):
        expected["duplicates", "dataset"] = row["duplicate_rate"], not row["passed"]
    for row in (drift_rows := run_check("data_drift_report")):
        expected["drift", row["column_name"]] = row["score"], row["drifted"]
    drift_share = sum(row["drifted"] for row in drift_rows) / 17
    expected["drift_share", "dataset"] = drift_share, drift_share >= 0.5
    (champion,) = run_check("performance_gate", model_id=1)
    for name in ("accuracy", "roc_auc"):
        expected[name, "champion"] = champion[name], champion[name] < 0.75

    actual = monitoring_run(spark, awkward_dir, settings).collect()
    assert len(actual) == len(expected) == 38 and {
        row.check_date for row in actual
    } == {last_date}
    for row in actual:
        assert (row.score, row.alert) == pytest.approx(
            expected[row.check_name, row.subject]
        )
    entry = (
        Workspace(spark, awkward_dir, settings)
        .run_log()
        .filter("job = 'monitoring'")
        .first()
    )
    log_details = json.loads(entry.details)
    assert len(log_details["alerts"]) == sum(row.alert for row in actual) > 0
    assert log_details["reference"]["source"] == "train_contacts"


def test_empty_feed_triggers_only_quality_alerts(spark, empty_dir):
    actual = monitoring_run(spark, empty_dir).collect()
    assert len(actual) == 38 and {row.check_date for row in actual} == {None}
    for row in actual:
        assert row.alert == (row.check_name in ("missing", "duplicates"))
        assert row.score == (0 if row.check_name == "drift_share" else None)


def test_rerun_overwrites_only_its_check_date(spark, awkward_dir, small_dir, settings):
    quality_settings = replace(
        settings, monitoring=MonitoringSettings(drift=False, performance=False)
    )
    performance_settings = replace(
        settings, monitoring=MonitoringSettings(drift=False, quality=False)
    )
    monitoring_run(spark, awkward_dir, quality_settings)
    monitoring_run(spark, small_dir, quality_settings)
    monitoring_run(spark, awkward_dir, performance_settings)
    stored_df = Workspace(spark, small_dir, settings).table("monitoring").read()
    counts_df = stored_df.groupBy("check_date").count().sort("check_date")
    assert [count for _, count in counts_df.collect()] == [18, 2]


def test_monitoring_run_requires_reference_table(spark, tmp_path):
    data_dir = made_up.write(tmp_path, {"current_contacts": TABLES["current_contacts"]})
    with pytest.raises(NotFoundError, match="no reference table"):
        monitoring_run(spark, data_dir)


def test_simulation_detects_injected_drift(spark, medium_dir, settings):
    n_rows = read(medium_dir, "train_contacts").y.isin([0, 1]).sum()
    n_rows -= math.ceil(n_rows / 5)
    concept, batch, severe = (
        drift_simulation_run(spark, medium_dir, settings).sort(1).collect()
    )
    assert [row[1:4] for row in (concept, batch, severe)] == [
        (n_rows, n_rows, "y"),
        (n_rows, 500, "age"),
        (n_rows, n_rows, "age,balance,duration,job,marital"),
    ]
    drifted = set(severe.drifted_features.split(","))
    assert (
        {"duration", "job", "marital"}
        <= drifted
        <= set(severe.changed_columns.split(","))
    )
    assert concept.drifted_features == "" and 0.16 < concept.target_drift_score < 0.23
    assert batch.target_drift_score < 0.1 and severe.target_drift_score == 0
    assert not any(row.data_drift_detected for row in (concept, batch, severe))

    workspace = Workspace(spark, medium_dir, settings)
    for report in ("data_drift", "target_drift", "drift_tests", "data_quality"):
        assert workspace.table(f"reports/concept_drift/{report}").exists()
    assert workspace.run_log().filter("job = 'drift'").count() == 3
    rerun_df = drift_simulation_run(spark, medium_dir, replace(settings, scenarios={}))
    assert tuple(rerun_df.first()) == pytest.approx(tuple(batch))
    assert workspace.table("simulation/reference").version().number == 0
