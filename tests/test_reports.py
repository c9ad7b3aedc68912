"""Tests for the tables and log entries that the reporting jobs write."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import pyarrow.compute as pc
import pytest

from tallywatch import Roles
from tallywatch.errors import NotFoundError
from tallywatch.plans import (
    datasets,
    drift_reports,
    drift_statistics,
    exploration,
    quality,
    scenarios,
)
from tallywatch.settings import DriftSettings
from tallywatch.sources.workspace import Workspace
from tests import made_up
from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_sql

TABLES = made_up.awkward_tables()


def test_all_reports_are_stored_and_drift_alerts_are_logged(
    spark, awkward_dir, settings
):
    result = drift_reports.drift_all_reports(spark, awkward_dir, settings).first()
    workspace = Workspace(spark, awkward_dir, settings)
    row_counts = {
        "data_drift": 17,
        "target_drift": 1,
        "drift_tests": 18,
        "data_quality": 34,
    }
    assert {
        name: workspace.table(f"reports/{name}").read().count() for name in row_counts
    } == row_counts
    log_details = json.loads(workspace.run_log().where("job = 'drift'").first().details)
    assert log_details["drift_score"] == result.drift_score
    assert "feature drift: age" in log_details["alerts"]


def test_reports_fall_back_to_stored_batch_when_feed_is_missing(
    spark, tmp_path, settings
):
    settings = replace(settings, drift=DriftSettings(quality_report=False))
    data_dir = made_up.write(tmp_path, {"train_contacts": TABLES["train_contacts"]})
    datasets.current_batch_build(spark, data_dir, settings)
    result = drift_reports.drift_all_reports(spark, data_dir, settings).first()
    assert not result.data_drift_detected and not result.target_drift_detected
    assert (
        not Workspace(spark, data_dir, settings).table("reports/data_quality").exists()
    )


def test_reference_is_required_and_stored_reference_is_accepted(
    spark, tmp_path, settings
):
    feed_only_dir = made_up.write(
        tmp_path / "feed", {"current_contacts": TABLES["train_contacts"]}
    )
    with pytest.raises(NotFoundError, match="no reference table"):
        drift_reports.drift_all_reports(spark, feed_only_dir, settings)
    source_dir = made_up.write(
        tmp_path / "source", {"train_contacts": TABLES["train_contacts"]}
    )
    datasets.reference_build(spark, source_dir, settings)
    distances = drift_statistics.js_drift(spark, feed_only_dir, settings).collect()
    assert {row.distance for row in distances} == {0}


def test_reports_accept_stored_scenario_as_input(spark, medium_dir, settings):
    scenarios.drift_scenarios_build(spark, medium_dir, settings)
    inputs = {"current_contacts": f"{settings.output_dir}/scenarios/severe_data_drift"}
    report_df = drift_reports.data_drift_report(
        spark, medium_dir, replace(settings, inputs=inputs)
    )
    shifted_cols = {row.column_name for row in report_df.collect() if row.score > 0}
    assert shifted_cols == set(settings.scenarios["severe_data_drift"].features)


def test_only_common_columns_are_compared_with_roles_inferred_from_schema(
    spark, tmp_path, settings
):
    (tmp_path / "train_contacts.csv").write_text(
        "id,size,gone,day,colour\n1,1.5,x,1,red\n2,2.5,x,2,\n"
    )
    (tmp_path / "current_contacts.csv").write_text(
        "colour,new,day,size,id\nblue,x,2,7,3\n"
    )
    settings = replace(settings, roles=Roles(features={"day": "int"}, numerical=()))
    inputs_df = drift_statistics.drift_inputs(spark, str(tmp_path), settings)
    assert inputs_df.columns == ["side", "id", "size", "day", "colour"]
    assert [row.colour for row in inputs_df.orderBy("id").collect()] == [2, 1, 0]
    roles = settings.roles.fitted_to(inputs_df.drop("side", "colour").schema)
    assert (roles.numerical, roles.categorical) == (("size",), ("day",))
    report_df = drift_reports.data_drift_report(spark, str(tmp_path), settings)
    assert {row.column_name for row in report_df.collect()} == {"size", "day", "colour"}


def test_backfill_overwrites_only_its_date_range(
    spark, awkward_dir, tmp_path, settings
):
    subset_dir = made_up.write(
        tmp_path / "halved", {"current_contacts": TABLES["current_contacts"][:300]}
    )
    drift_reports.drift_history_backfill(spark, subset_dir, settings)
    since, until = date(2025, 9, 6), date(2025, 9, 8)
    backfill_settings = replace(
        settings, drift=DriftSettings(history_since=since, history_until=until)
    )
    history = drift_reports.drift_history_backfill(
        spark, awkward_dir, backfill_settings
    ).toArrow()

    in_range = (pc.field("check_date") >= since) & (pc.field("check_date") <= until)
    for date_filter, source_dir in (in_range, awkward_dir), (~in_range, subset_dir):
        expected = run_sql(SQL_STATEMENTS["drift_history_backfill"], source_dir).filter(
            date_filter
        )
        assert expected.num_rows > 0
        assert_same_rows(history.filter(date_filter), expected)


def test_quality_gate_accepts_or_quarantines_every_row_idempotently(
    either, awkward_dir, settings
):
    quality.batch_quality_gate(either, awkward_dir, settings)
    quality.batch_quality_gate(either, awkward_dir, settings)
    gated_df = Workspace(either, awkward_dir, settings).table("gated_contacts").read()
    assert_same_rows(
        gated_df.drop("route", "reason").toArrow(), TABLES["current_contacts"]
    )
    for batch_id, route, reason in (
        gated_df.select("batch_id", "route", "reason").distinct().collect()
    ):
        assert (route == "accepted") == (reason is None) == (batch_id == 99)


def test_eda_report_matches_individual_jobs(spark, awkward_dir, settings):
    metrics = exploration.eda_report(spark, awkward_dir, settings).toPandas()
    assert metrics.section.nunique() == 8
    assert not metrics.duplicated(list(metrics.columns.drop("value"))).any()
    mean_age = metrics.query(
        "section == 'summaries' and feature == 'age' and measure == 'mean_value'"
    )
    assert mean_age.value.item() == pytest.approx(
        pc.mean(TABLES["train_contacts"]["age"]).as_py()
    )

    workspace = Workspace(spark, awkward_dir, settings)
    for section, job in {
        "boxes": "box_stats",
        "histograms": "histogram_by_target",
        "densities": "density_by_target",
        "top_categories": "top_categories",
        "crosstabs": "crosstab_percent",
    }.items():
        stored_df = workspace.table(f"reports/eda/{section}").read()
        assert_same_rows(stored_df.toArrow(), run_sql(SQL_STATEMENTS[job], awkward_dir))
