"""Tests that ingestion accounts for every raw line, from both table and file sources."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from tallywatch.errors import NotFoundError
from tallywatch.plans.ingest import ingest, ingest_train_files, rejected_lines
from tallywatch.sources.locations import Location
from tallywatch.sources.readers import read_lines
from tallywatch.sources.workspace import Workspace
from tests import made_up
from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_sql

LINES = made_up.awkward_tables()["raw_lines"]


@pytest.fixture
def raw_dir(tmp_path) -> str:
    files = defaultdict(str)
    for line in LINES.to_pylist():
        files[line["file_name"]] += line["line_text"] + "\r\n"
    (tmp_path / "raw").mkdir()
    for name, text in files.items():
        (tmp_path / "raw" / name).write_bytes(text.encode())
    return str(tmp_path / "raw")


def test_rejected_lines_are_kept_with_their_reason(spark, awkward_dir, settings):
    rejected = rejected_lines(spark, awkward_dir, settings).collect()
    reasons = {row.line_text: row.reason for row in rejected}
    assert reasons[made_up.csv_line(age="+5")] == "age is no int"
    assert reasons[made_up.csv_line(balance=2**63)] == "balance is no bigint"
    assert reasons[made_up.csv_line(job='"open')] == "broken quotes"
    assert reasons[made_up.csv_line() + ","] == "wrong field count"
    assert reasons[made_up.csv_line(id="")] == "no id"
    assert reasons['id,"age'] == reasons["1,2"] == "no readable header"

    data_line_filter = (
        "line_no > 1 AND line_text <> '' AND file_name GLOB '*train*.csv'"
    )
    data_line_count = run_sql(
        f"FROM raw_lines WHERE {data_line_filter}", awkward_dir
    ).num_rows
    rerun = ingest(Workspace(spark, awkward_dir, settings))
    accepted = rerun.accepted.toArrow()
    assert rerun.summary["n_ingested"] == accepted.num_rows
    assert rerun.summary["n_rejected"] == data_line_count - accepted.num_rows
    assert rerun.summary["n_missing"] == sum(
        column.null_count for column in accepted.columns
    )


def test_line_numbers_are_preserved_across_input_splits(spark, raw_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert_same_rows(read_lines(Location(session, raw_dir), "*").toArrow(), LINES)


def test_file_source_matches_table_source(spark, awkward_dir, raw_dir, settings):
    ingested_df = ingest_train_files(
        spark, "unused", replace(settings, raw_dir=raw_dir)
    )
    assert_same_rows(
        ingested_df.toArrow(),
        run_sql(SQL_STATEMENTS["ingest_train_files"], awkward_dir),
    )


def test_ingest_raises_when_no_file_matches(spark, empty_dir, raw_dir, settings):
    with pytest.raises(NotFoundError, match="no file .* matches"):
        ingest_train_files(spark, empty_dir, settings)
    with pytest.raises(NotFoundError, match="no file .* matches"):
        ingest_train_files(
            spark, "unused", replace(settings, raw_dir=raw_dir, raw_pattern="*.tsv")
        )
