"""Tests for the persisted train/test split and ordered target encoding."""

from __future__ import annotations

import json
import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tallywatch.errors import InvalidInputError
from tallywatch.plans import preparation
from tallywatch.settings import SplitSettings
from tallywatch.sources.workspace import Workspace
from tests import made_up
from tests.comparing import assert_same_rows

TRAINING = made_up.awkward_tables()["train_contacts"]
LABELLED = {row["id"]: row for row in TRAINING.to_pylist() if row["y"] in (0, 1)}


def test_split_preserves_all_labelled_rows(spark, awkward_dir, settings):
    split_df = preparation.transform_dataset(spark, awkward_dir, settings)
    assert split_df.columns == [
        *TRAINING.column_names[:-1],
        "many_no",
        "y",
        "split_name",
    ]
    assert split_df.filter("split_name = 'test'").count() == math.ceil(
        len(LABELLED) / 5
    )
    assert_same_rows(
        split_df.drop("many_no", "split_name").toArrow(),
        made_up.table([*LABELLED.values()]),
    )

    workspace = Workspace(spark, awkward_dir, settings)
    features_df, targets_df = preparation.get_or_build_split(
        workspace
    ).features_and_targets("test")
    assert "y" not in features_df.columns and targets_df.columns == ["id", "y"]
    log_details = json.loads(workspace.run_log().first().details)
    assert features_df.join(targets_df, "id").count() == log_details["n_test"]
    assert sum(log_details["many_no_counts"].values()) == len(LABELLED)
    assert log_details["class_shares"]["test"] == pytest.approx(
        log_details["class_shares"]["train"], abs=0.01
    )


def test_split_is_reused_only_when_complete_and_up_to_date(
    spark, awkward_dir, settings
):
    contacts_df = Workspace(spark, awkward_dir, settings).read("train_contacts")

    def build(source_id="export 1", run_settings=settings) -> preparation.Split:
        return preparation.build_split(
            Workspace(spark, awkward_dir, run_settings), contacts_df, ["id"], source_id
        )

    first_split = build()
    assert not first_split.reused and build().reused
    Path(first_split.commit.folder.uri, "_SEALED").unlink()
    assert not build().reused
    assert not build("export 2").reused
    even_split = build(
        "export 2",
        replace(settings, splitting=SplitSettings(test_share=0.5, stratify=False)),
    )
    assert not even_split.reused and even_split.part("test").count() == math.ceil(
        len(LABELLED) / 2
    )


@pytest.mark.parametrize(
    ("contacts", "message"),
    [
        (TRAINING.slice(0, 0), "no labelled rows"),
        (TRAINING.drop_columns("y"), "missing column y"),
    ],
)
def test_invalid_input_is_rejected(spark, tmp_path, contacts, message):
    with pytest.raises(InvalidInputError, match=message):
        preparation.transform_dataset(
            spark, made_up.write(tmp_path, {"train_contacts": contacts})
        )


def test_many_no_defaults_to_zero_when_flag_column_is_missing(spark, tmp_path):
    data_dir = made_up.write(
        tmp_path, {"train_contacts": TRAINING.drop_columns("loan")}
    )
    assert (
        preparation.transform_dataset(spark, data_dir).filter("many_no <> 0").isEmpty()
    )


def test_ordered_encoding_matches_sequential_pass_over_permutation(
    spark, cramped, awkward_dir
):
    encoded = preparation.ordered_target_encode(spark, awkward_dir).toArrow()
    rows = encoded.sort_by("place").to_pylist()
    assert [row["place"] for row in rows] == list(range(1, len(LABELLED) + 1))
    assert [row["id"] for row in rows] != sorted(LABELLED)

    prior = sum(row["y"] for row in LABELLED.values()) / len(LABELLED)
    counts, positives = Counter(), Counter()
    for row in rows:
        for feature in made_up.ROLES.features:
            category = feature, LABELLED[row["id"]][feature]
            assert math.isclose(
                row[f"{feature}_enc"],
                (positives[category] + prior) / (counts[category] + 1),
            )
            counts[category] += 1
            positives[category] += LABELLED[row["id"]]["y"]

    assert_same_rows(
        preparation.ordered_target_encode(cramped, awkward_dir).toArrow(), encoded
    )


def test_ordered_encoding_handles_empty_input(spark, empty_dir):
    assert preparation.ordered_target_encode(spark, empty_dir).collect() == []
