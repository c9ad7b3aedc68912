"""Tests for column expressions against published and hand-calculated values."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql.functions import col, lit

from tallywatch.functions import significance
from tallywatch.functions.arithmetic import safe_subtract
from tallywatch.functions.csv_fields import split_fields
from tallywatch.functions.draws import RandomStream
from tallywatch.functions.text import as_text, matches_glob
from tallywatch.operators.features import with_many_no
from tests.brute_force import assert_normal, assert_proportion
from tests.made_up import make_df


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def test_normal_p_value(spark):
    df = make_df(spark, z=[0.0, 1.959963985, -2.575829304, 8.0, None])
    actual = values(df, significance.normal_p_value(col("z")))
    assert actual == [1.0, pytest.approx(0.05), pytest.approx(0.01), 0.0, None]


def test_chi_square_p_value_from_zero_to_millions_of_degrees_of_freedom(spark):
    df = make_df(
        spark,
        x=[0.0, 3.841458821, 18.30703805, 4e6, 1e9, None],
        dof=[0, 1, 10, 4 * 10**6, 3, 2],
    )
    actual = values(df, significance.chi_square_p_value(col("x"), col("dof")))
    assert actual == [
        1.0,
        *[pytest.approx(0.05)] * 2,
        pytest.approx(0.5, abs=1e-3),
        0.0,
        None,
    ]


def test_kolmogorov_p_value_on_both_sides_of_series_crossover(spark):
    t_values = [0.05, 0.5, 0.999, 1.0, 1.358098639, 3.0]
    actual = values(
        make_df(spark, t=t_values),
        significance.kolmogorov_p_value(col("t"), lit(2), lit(2)),
    )
    expected = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * t * t) for k in range(1, 999))
        for t in t_values
    ]
    assert actual == pytest.approx(expected, rel=1e-12)
    assert actual[4] == pytest.approx(0.05)


def test_safe_subtract_is_exact_for_adjacent_bigints_and_does_not_overflow(spark):
    df = make_df(spark, a=[2**63 - 1, 2**63 - 1], b=[2**63 - 2, -(2**63)])
    assert values(df, safe_subtract(col("a"), col("b"))) == [1.0, 2.0**64]


def test_as_text_formats_whole_doubles_as_integers(spark):
    df = make_df(spark, x=[12.0, -0.0, 1e7, 1.5, math.nan, None])
    assert values(df, as_text(df.schema, "x")) == [
        "12",
        "0",
        "10000000",
        "1.5",
        None,
        None,
    ]


def test_glob_treats_non_glob_wildcards_as_literals(spark):
    df = make_df(spark, name=["a_1.csv", "ab1.csv", "a_12.csv", "A_1.csv"])
    assert values(df, matches_glob(col("name"), "a_?.*")) == [True, False, False, False]


def test_split_fields_enforces_strict_csv_quoting(spark):
    expected_by_line = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a,"b': None,
        'a,b"c': None,
        '"a" ,b': None,
    }
    actual = values(
        make_df(spark, line=list(expected_by_line)), split_fields(col("line"))
    )
    assert actual == list(expected_by_line.values())


def test_many_no_truth_table(spark):
    flags = [*itertools.product(["no", "yes"], repeat=3), (None, "No", " no")]
    df = make_df(spark, **dict(zip("abc", map(list, zip(*flags)))))
    assert values(with_many_no(df, "abc"), "many_no") == [21, 7, 7, 3, 7, 3, 3, 0, 0]
    assert set(values(with_many_no(df.drop("c"), "abc"), "many_no")) == {0}


def test_random_streams_are_correctly_distributed_and_independent(spark):
    rng = RandomStream(["id"], seed=42)
    uniform_cols = [
        rng.uniform(),
        rng.fork("other").uniform(),
        RandomStream(["id"], seed=43).uniform(),
    ]
    samples = (
        spark.range(20_000)
        .select(rng.normal(), *uniform_cols, "id")
        .toPandas()
        .to_numpy()
    )
    assert_normal(samples[:, 0], 1.0)
    assert_proportion(samples[:, 1] < 0.3, 0.3)
    for i, j in itertools.combinations([1, 2, 3], 2):
        assert_proportion((samples[:, i] < 0.5) & (samples[:, j] < 0.5), 0.25)
