"""Tests that splits, folds and samples are exactly sized, random and independent of row order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tallywatch.errors import InvalidInputError
from tallywatch.functions.draws import RandomStream
from tallywatch.operators import sampling
from tallywatch.plans import datasets, preparation
from tests.brute_force import assert_proportion, read
from tests.made_up import make_df

DRAWS = RandomStream(["id"], seed=42)


@pytest.mark.parametrize(
    ("classes", "held_out"),
    [
        ({0: 10067, 1: 4933}, {0: 2013, 1: 987}),
        ({0: 1, 1: 1}, {0: 1, 1: 0}),
        ({0: 1, 1: 2}, {0: 0, 1: 1}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_holdout_sizes_are_allocated_by_largest_remainder(classes, held_out):
    assert sampling.allocate_holdout_sizes(classes, 0.2) == held_out


def test_exact_share_uses_decimal_arithmetic():
    assert math.floor(sampling.exact_share(100, 0.29)) == 29
    with pytest.raises(InvalidInputError):
        sampling.exact_share(100, 1.5)


@pytest.mark.parametrize(
    ("rows", "size"), [(0, 5), (9, 0), (9, 1), (9, 9), (9, 50), (2_000_000, 777_777)]
)
def test_sample_size_is_exact(spark, rows, size):
    assert sampling.sample(spark.range(rows), DRAWS, size).count() == min(rows, size)


def test_sample_flags_have_exact_counts_and_are_independent(spark):
    df = spark.range(10_001)
    flags = sampling.pick(df, DRAWS, {"a": 0.3, "b": 0.3, "all": 1.0, "none": 0.0})
    flagged = df.withColumns(flags).toPandas()
    assert flagged[list(flags)].sum().tolist() == [3000, 3000, 10_001, 0]
    assert_proportion(flagged.a & flagged.b, 0.09)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(5000).withColumn("y", (col("id") % 7 == 0).cast("int"))

    def get_test_ids(input_df, random_stream=DRAWS) -> set[int]:
        split_df = sampling.stratified_split(input_df, "y", random_stream, 0.2)
        return {row.id for row in split_df.where("split_name = 'test'").collect()}

    assert get_test_ids(df) == get_test_ids(df.orderBy(desc("id")).repartition(13))
    assert get_test_ids(df) != get_test_ids(df, RandomStream(["id"], seed=1))


@pytest.mark.parametrize(
    ("negatives", "positives"), [(3, 3), (9, 4), (0, 7), (1, 0), (504, 98)]
)
def test_folds_are_balanced_per_class_and_overall(spark, negatives, positives):
    labels = [0] * negatives + [1] * positives + [None, 2]
    df = make_df(spark, id=list(range(len(labels))), y=labels)
    fold_assignments = sampling.stratified_folds(df, "y", DRAWS, 5).toPandas()
    counts = pd.crosstab(fold_assignments.fold, fold_assignments.y).reindex(
        range(1, 6), fill_value=0
    )
    assert counts.to_numpy().sum() == negatives + positives
    assert np.ptp(counts.to_numpy(), axis=0).max() <= 1
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_random_split_job(spark, medium_dir):
    split = preparation.random_split(spark, medium_dir).toPandas().sort_values("id")
    is_test = (split.split_name == "test").to_numpy()
    assert len(split) == len(read(medium_dir, "train_contacts"))
    assert is_test.sum() == math.ceil(len(split) / 5)
    for quarter in np.array_split(is_test, 4):
        assert_proportion(quarter, 0.2)


def test_folds_are_independent_of_key_order(spark, medium_dir):
    fold_assignments = (
        preparation.stratified_kfold(spark, medium_dir).toPandas().sort_values("id")
    )
    for _, class_rows in fold_assignments.groupby("y"):
        assert_proportion(np.diff(class_rows.fold) == 0, 0.2)


def test_monitoring_batch_is_uniform_sample_of_unmodified_rows(
    spark, medium_dir, settings
):
    source = read(medium_dir, "train_contacts").sort_values("id", ignore_index=True)
    datasets.current_batch_build(spark, medium_dir, settings)
    batch = datasets.current_batch_build(spark, medium_dir, settings).toPandas()
    is_sampled = source.id.isin(batch.id)
    assert len(batch) == 500
    assert all(
        75 <= quarter.sum() <= 175
        for quarter in np.array_split(is_sampled.to_numpy(), 4)
    )
    pd.testing.assert_frame_equal(
        batch.sort_values("id", ignore_index=True),
        source[is_sampled].reset_index(drop=True),
        check_dtype=False,
    )
