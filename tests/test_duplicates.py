"""Tests that duplicate detection compares all column values, not their string representations."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit

from tallywatch import Roles
from tallywatch.operators import quality
from tallywatch.settings import GateSettings
from tests.made_up import make_df

# Synthetic strings resembling delimiters, escapes and nulls, plus NFC and NFD forms of one letter.
TEXTS = [
    None,
    "",
    " ",
    ",",
    "%",
    "%25",
    "%2C",
    ",%",
    "1",
    "1,",
    ",1",
    "\u00e9",
    "e\u0301",
]
NEAR_DUPLICATES = list(product(TEXTS, TEXTS, [None, 1, 11, -(2**63)], [None, 1, 11]))


def near_duplicates(spark):
    return make_df(
        spark, **dict(zip(["a", "b", "c", "y"], map(list, zip(*NEAR_DUPLICATES))))
    )


def collect_batch_results(df, *features: str) -> list[tuple]:
    roles = Roles(features=dict(df.select(*features).dtypes), numerical=())
    validation_df = quality.validate_batches(df, "batch", roles, GateSettings()).drop(
        "reason"
    )
    return [tuple(row) for row in validation_df.sort("batch").collect()]


@pytest.mark.parametrize(("copies", "rate"), [(0, None), (1, 0.0), (4, 0.75)])
def test_duplicate_rate_counts_only_exact_duplicates(spark, copies, rate):
    df = near_duplicates(spark).crossJoin(spark.range(copies))
    n_distinct = len(NEAR_DUPLICATES)
    actual = quality.duplicate_rate(df, ["a", "b", "c", "y"]).collect()
    assert actual == [(copies * n_distinct, max(copies - 1, 0) * n_distinct, rate)]


def test_batch_validation_counts_only_exact_duplicates(spark):
    df = near_duplicates(spark).withColumn("batch", explode(lit([None, 1, 1])))
    n_distinct = len(NEAR_DUPLICATES)
    assert collect_batch_results(df, "a", "b", "c") == [
        (None, n_distinct, 0.0, "c", 0.25, False),
        (1, 2 * n_distinct, 0.5, "c", 0.25, False),
    ]
    assert collect_batch_results(df.limit(0), "a", "b", "c") == []


def test_strings_are_never_counted_as_null(spark):
    df = make_df(spark, batch=list(range(len(TEXTS))), b=TEXTS, a=TEXTS)
    assert collect_batch_results(df, "b", "a") == [
        (batch, 1, 0.0, "a", float(text is None), text is not None)
        for batch, text in enumerate(TEXTS)
    ]


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        ([0.0, -0.0, math.nan], "double"),
        # DST ends between these instants, so both are 23:30 in the session time zone.
        (
            [datetime(2025, 4, 6, hour, 30, tzinfo=UTC) for hour in (2, 2, 3)],
            "timestamp",
        ),
        (["a", "A", "b"], "string collate UTF8_LCASE"),
        # Synthetic bytes that are not valid UTF-8.
        ([b"\xc3", b"\xc3", b"\xe2"], "string"),
    ],
)
def test_duplicate_detection_uses_type_specific_equality(spark, values, data_type):
    df = make_df(spark, batch=[1] * 4, x=pa.array([*values, None]), z=["same"] * 4)
    df = df.withColumn("x", col("x").cast(data_type))
    assert (
        collect_batch_results(df, "x")
        == collect_batch_results(df, "x", "z")
        == [(1, 4, 0.25, "x", 0.25, False)]
    )
    assert quality.duplicate_rate(df, ["x"]).collect() == [(4, 1, 0.25)]
