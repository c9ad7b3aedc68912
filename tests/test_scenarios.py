"""Injected drift matches the configured fractions and distributions and changes nothing else."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tallywatch.errors import InvalidInputError
from tallywatch.functions.draws import RandomStream
from tallywatch.operators.perturb import apply_scenario, perturb
from tallywatch.plans import datasets, scenarios
from tallywatch.settings import (
    STANDARD_SCENARIOS,
    BatchSettings,
    PerturbationRule,
    Scenario,
    Settings,
)
from tests import made_up
from tests.brute_force import assert_normal, assert_proportion, read
from tests.made_up import make_df

DRAWS = RandomStream(["id"], seed=42)


@pytest.fixture(scope="module")
def source(medium_dir) -> pd.DataFrame:
    return read(medium_dir, "train_contacts").set_index("id").sort_index()


@pytest.fixture(scope="module")
def built(spark, medium_dir) -> dict[str, pd.DataFrame]:
    pdf = by_id(scenarios.drift_scenarios_build(spark, medium_dir))
    return {
        name: group.drop(columns="scenario") for name, group in pdf.groupby("scenario")
    }


def by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("id").sort_index()


def differs(before, after):
    return (before != after) & (before.notna() | after.notna())


def test_severe_data_drift(source, built):
    drifted = built["severe_data_drift"]
    n_rows = len(source)
    changed = differs(source, drifted)
    assert set(changed.columns[changed.any()]) == {
        "age",
        "balance",
        "duration",
        "job",
        "marital",
    }

    assert drifted.age.isna().equals(source.age.isna())
    assert_normal((drifted.age - source.age).dropna(), 0.6 * source.age.std())
    pd.testing.assert_series_equal(
        drifted.balance, source.balance + source.balance.mean() / 2
    )

    z_scores = (
        drifted.duration[changed.duration] - source.duration.mean()
    ) / source.duration.std()
    assert len(z_scores) == 4 * n_rows // 10
    assert z_scores.abs().between(2.99, 5.01).all()
    assert_proportion(z_scores > 0, 0.5)
    assert_proportion(z_scores.abs() > 4, 0.5)

    assert changed.job.sum() == changed.marital.sum() == 3 * n_rows // 10
    assert drifted.job[changed.job].isin(source.job.dropna()).all()
    assert_proportion(changed.job & changed.marital, 0.09)


def test_concept_drift(source, built):
    changed = differs(source, built["concept_drift"])
    assert changed.y.sum() == changed.to_numpy().sum() == len(source) // 4
    assert built["concept_drift"].y[changed.y].isin([0, 1]).all()


def test_backtest_detects_injected_drift(spark, medium_dir, source):
    result = scenarios.drift_backtest(spark, medium_dir).toPandas()
    assert len(result) == 34 and (result.distance[~result.injected] == 0).all()
    injected = result[result.injected].set_index("column_name")
    assert injected.drifted[["duration", "job", "marital", "y"]].all()
    assert injected.distance.balance == pytest.approx(
        source.balance.mean() / 2 / source.balance.std(ddof=0)
    )
    assert (
        1.0 < injected.distance.duration < 1.6 and 0.08 < injected.distance.age < 0.22
    )


def test_scenario_is_independent_of_row_order(spark, cramped, awkward_dir):
    def apply_drift(session, n_partitions: int):
        df = session.read.parquet(f"{awkward_dir}/train_contacts.parquet").repartition(
            n_partitions
        )
        return by_id(
            apply_scenario(df, STANDARD_SCENARIOS["severe_data_drift"], "y", DRAWS)
        )

    assert apply_drift(spark, 1).equals(apply_drift(cramped, 7))


def test_category_shift_samples_other_categories_uniformly(spark):
    df = make_df(
        spark, id=list(range(9002)), kind=["b"] * 6000 + [None] * 3000 + ["a", "c"]
    )
    shifted = by_id(
        perturb(df, {"kind": PerturbationRule("category_shift", 1.0)}, DRAWS)
    ).kind
    assert (
        set(shifted[:6000]) == {"a", "c"}
        and shifted[9000] != "a"
        and shifted[9001] != "c"
    )
    assert_proportion(shifted[:6000] == "a", 1 / 2)
    for category in "abc":
        assert_proportion(shifted[6000:9000] == category, 1 / 3)


def test_scenario_skips_inapplicable_rules(spark):
    df = make_df(
        spark, id=[1, 2], number=[1, 2], other=[3, 4], text=["a", "b"], y=[0, 1]
    )
    inapplicable_scenario = Scenario(
        features={
            "id": PerturbationRule("shift_mean"),
            "y": PerturbationRule("shift_mean"),
            "absent": PerturbationRule("shift_mean"),
            "text": PerturbationRule("shift_mean"),
            "number": PerturbationRule("new_category", 1.0),
            "other": PerturbationRule("no_such_kind"),
        },
        target=PerturbationRule("conditional_shift", condition="text"),
    )
    assert (
        apply_scenario(df, inapplicable_scenario, "y", DRAWS).collect() == df.collect()
    )
    with pytest.raises(InvalidInputError):
        perturb(df, {"text": PerturbationRule("shift_mean")}, DRAWS)


def test_target_rule_uses_perturbed_features(spark):
    df = make_df(spark, id=[1, 2, 3], x=[1, 2, 3], y=[10, 10, 10])
    scenario = Scenario(
        {"x": PerturbationRule("scale_variance", -1.0)},
        PerturbationRule("conditional_shift", 1.0, condition="x"),
    )
    assert by_id(apply_scenario(df, scenario, "y", DRAWS)).y.tolist() == [20, 10, 10]


def test_columns_with_too_few_values_are_unchanged(spark):
    df = make_df(spark, id=[1, 2], one=[5, None], kind=["a", None])
    df = df.withColumn("none", lit(None).cast("int"))
    rules = {
        "one": PerturbationRule("gaussian_noise"),
        "kind": PerturbationRule("category_shift", 1.0),
        "none": PerturbationRule("outlier_injection", 1.0),
    }
    assert perturb(df, rules, DRAWS).collect() == df.collect()
    assert perturb(df.limit(0), rules, DRAWS).collect() == []


@pytest.mark.parametrize(
    ("job", "column", "one_in"),
    [
        (scenarios.perturb_new_category, "job", 20),
        (scenarios.perturb_category_shift, "job", 10),
        (scenarios.perturb_outliers, "duration", 20),
        (scenarios.perturb_label_flip, "y", 10),
    ],
)
def test_perturbation_changes_exactly_the_sampled_rows(
    spark, medium_dir, source, job, column, one_in
):
    result = by_id(job(spark, medium_dir))
    assert result[column].equals(source[column])
    assert result.picked.sum() == len(source) // one_in
    assert differs(result[column], result[f"new_{column}"]).equals(result.picked)


def test_adds_gaussian_noise_to_all_numeric_columns(spark, medium_dir, source):
    for name, noisy in by_id(
        scenarios.perturb_gaussian_noise(spark, medium_dir)
    ).items():
        assert_normal((noisy - source[name]).dropna(), 0.1 * source[name].std())


def test_adds_noise_to_continuous_target(spark, medium_dir, source):
    result = by_id(scenarios.perturb_target_noise(spark, medium_dir))
    assert result.picked.sum() == len(source) // 10
    assert differs(result.duration, result.new_duration).equals(
        result.picked & result.duration.notna()
    )
    assert_normal(
        (result.new_duration - result.duration)[result.picked].dropna(),
        source.duration.std() / 2,
    )


def test_drifted_batch_samples_quarter_of_rows_and_adds_age_noise(
    spark, medium_dir, source
):
    batch = by_id(datasets.current_batch_drifted(spark, medium_dir))
    sampled = source.loc[batch.index]
    assert len(batch) == len(source) // 4
    assert not differs(sampled, batch).drop(columns="age").to_numpy().any()
    assert_normal((batch.age - sampled.age).dropna(), 0.2 * sampled.age.std())


@pytest.mark.parametrize("n_values", [1, 2, 10, 11])
def test_target_noise_at_cardinality_boundaries(spark, tmp_path, n_values):
    rows = [
        {"id": n, "duration": 7 + n // 2 % n_values if n % 2 else None}
        for n in range(400)
    ]
    data_dir = made_up.write(tmp_path, {"train_contacts": made_up.table(rows)})
    result = scenarios.perturb_target_noise(spark, data_dir).toPandas()
    sampled = result[result.picked]
    unsampled = result[~result.picked]
    non_nulls = sampled[sampled.duration.notna()]
    nulls = sampled[sampled.duration.isna()]
    assert len(sampled) == 40 and len(non_nulls) and len(nulls)
    assert unsampled.new_duration.equals(unsampled.duration)
    assert set(non_nulls.new_duration != non_nulls.duration) == {n_values > 1}
    if n_values <= 10:
        assert sampled.new_duration.isin(range(7, 7 + n_values)).all()
    else:
        assert nulls.new_duration.isna().all()


def test_fixed_size_batch_applies_feature_and_target_drift(spark, medium_dir, source):
    drift = Scenario(
        {"job": PerturbationRule("new_category", 0.1)},
        PerturbationRule("label_flip", 0.2),
    )
    settings = Settings(batch=BatchSettings(drifted_size=120, drift=drift))
    batch = by_id(datasets.current_batch_drifted(spark, medium_dir, settings))
    assert len(batch) == 120 and (batch.job == "DRIFT_CATEGORY").sum() == 12
    assert (batch.y.fillna(-1) != source.y[batch.index].fillna(-1)).sum() == 24
