"""Operators for large or skewed data return exact results and keep partitions balanced."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when

from tallywatch.operators import dictionary, overlapping
from tallywatch.operators.baselines import NumberBaseline
from tallywatch.operators.dictionary import CategoryDictionary
from tallywatch.operators.lookup import LookupTable, measure
from tallywatch.operators.metrics import outcomes
from tallywatch.operators.ordered import running_totals, asof_lookup
from tallywatch.operators.staging import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF, stage
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import make_df


@pytest.fixture(scope="module")
def wide(spark):
    """Create a session with many shuffle partitions, and coalescing and broadcasts disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_CONF, "500")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    return session


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_running_totals_match_pandas(either):
    rng = np.random.default_rng(0)
    data = pd.DataFrame(
        {
            "group": rng.choice(
                np.array(["hot", "hot", None, "a", "b"], dtype=object), 3000
            ),
            "value": rng.permutation(3000) ** 3 - 10**9,
            "n": rng.integers(0, 9, 3000),
        }
    )
    data.loc[0, "group"] = "single"
    totals_df = running_totals(
        make_df(either, **data), ["group"], ["value"], ["n"], ["value"]
    )
    result = totals_df.toPandas().sort_values("value", ignore_index=True)

    groups = data.sort_values("value", ignore_index=True).groupby("group", dropna=False)
    assert result.n_upto.tolist() == groups.n.cumsum().tolist()
    assert result.n_total.tolist() == groups.n.transform("sum").tolist()
    assert result.value_before.equals(groups.value.shift())


def test_running_totals_avoid_skew_for_single_group_of_near_equal_values(wide):
    df = wide.range(30_000).select(
        lit("only").alias("group"), (0.5 + col("id") * 1e-15).alias("x")
    )
    assert largest_task_share(running_totals(df, ["group"], ["x"], ["x"])) < 0.1


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_avoids_skew_for_hot_key_with_identical_rows(wide, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    df = wide.range(30_000, numPartitions=30).select(key.alias("key"))
    lookup_df = wide.range(30_000).select(
        col("id").alias("key"), lit("found").alias("entry")
    )
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(LookupTable(lookup_df, ["key"]).join(df)) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(cramped, how):
    df = make_df(
        cramped, key=[1] * 90 + [None] * 50 + [9] * 50 + [2, 3, 4]
    ).repartition(5)
    lookup_df = make_df(cramped, key=[1, 1, 2, 5, None], entry=list("abcde"))
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.size.broadcastable
    assert_same_rows(
        lookup.join(df, how).toArrow(), df.join(lookup_df, ["key"], how).toArrow()
    )


def test_broadcast_limit_uses_bytes_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "1000")
    assert measure(make_df(session, text=["short"] * 3)) == (3, True)
    assert measure(make_df(session, text=["long" * 100] * 3)) == (3, False)


def test_asof_lookup_returns_latest_step_at_or_before_each_probe(either):
    steps_df = make_df(
        either, group=["a", "a", "a", "b"], at=[10, 20, 300, 0], name=list("xyzw")
    )
    probes_df = make_df(
        either, group=["a"] * 800 + ["c"], at=[*range(400), *range(400), 50]
    )
    result_df = (
        asof_lookup(probes_df, steps_df, ["group"])
        .orderBy("group", "at")
        .select("step.name")
    )
    expected = [None] * 10 + ["x"] * 10 + ["y"] * 280 + ["z"] * 100 + [None]
    assert [row.name for row in result_df.collect()] == expected


def test_dictionary_distinguishes_null_empty_and_numerically_equal_strings(either):
    categories = [None, "", "7", "007", "-0", "0"]
    filler = [str(n) for n in range(1000, 1200)]
    entries_df = make_df(
        either,
        feature=["short"] * 6 + ["number"] * 206 + ["long"] * 206,
        text=categories + (categories + filler) * 2,
        entry=[*range(6), *range(206), *range(206)],
    )
    keys = [None, "", "007", "unseen"]
    df = make_df(
        either, serial=[0, 1, 2, 3], short=keys, long=keys, number=[None, 0, 7, 8]
    )
    result_df = (
        CategoryDictionary(entries_df)
        .look_up(df, ["short", "long", "number"], "_entry")
        .sort("serial")
    )
    assert [row[-3:] for row in result_df.collect()] == [
        (0, 0, 0),
        (1, 1, 5),
        (3, 3, 2),
        (None,) * 3,
    ]


def test_group_distances_are_exact_when_cdfs_cross_or_touch(either):
    rng = np.random.default_rng(3)
    reference = np.repeat([-7, 0, 1, 2, 5, 40], [2, 4, 1, 1, 2, 2])
    groups = [
        reference,
        *[rng.choice([-9, -7, 0, 1, 3, 5, 40, 41], 1 + n % 12) for n in range(300)],
    ]
    df = make_df(
        either,
        group=np.repeat(range(len(groups)), [len(group) for group in groups]),
        x=np.concatenate(groups),
    )
    baseline = NumberBaseline(make_df(either, x=reference), ["x"])
    result = baseline.compare(stage(baseline.count(df, ["group"])), ["group"]).collect()
    assert len(result) == len(groups)
    for row in result:
        ks_statistic, wasserstein = brute_force.ks_and_wasserstein(
            reference, groups[row.group]
        )
        assert row.ks_statistic == pytest.approx(ks_statistic)
        assert row.normed_distance == pytest.approx(wasserstein / reference.std())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_group_distances_are_exact_when_group_spans_partitions(spark, broadcast_bytes):
    session = spark.newSession()
    rng = np.random.default_rng(5)
    session.conf.set(ROWS_PER_TASK_CONF, "50")
    session.conf.set(BROADCAST_BYTES_CONF, str(broadcast_bytes))
    reference, large, small = (
        rng.normal(10**6, 9, size).round(1) for size in (900, 2000, 3)
    )
    df = make_df(session, group=[None] * 2000 + [1] * 3, x=np.r_[large, small])
    baseline = NumberBaseline(make_df(session, x=reference), ["x"])
    result_df = baseline.compare(stage(baseline.count(df, ["group"])), ["group"]).sort(
        "group"
    )
    for row, values in zip(result_df.collect(), [large, small], strict=True):
        ks_statistic, wasserstein = brute_force.ks_and_wasserstein(reference, values)
        assert row[2:] == pytest.approx(
            (len(values), ks_statistic, wasserstein / reference.std())
        )


def test_roc_auc_by_membership_avoids_join_explosion(spark, monkeypatch):
    rng = np.random.default_rng(4)
    members = pd.DataFrame(
        {
            "key": np.r_[[0] * 300, [1] * 200, rng.integers(2, 400, 600)],
            "group": np.r_[range(300), range(150, 350), rng.integers(50, 400, 600)],
        }
    )
    keys = np.r_[[0] * 400, [1] * 400, rng.integers(2, 500, 800)]
    scored = pd.DataFrame(
        {"key": keys, "model": rng.integers(0, 2 + (keys > 0))}
    ).assign(p=rng.integers(0, 200, len(keys)) / 200, y=rng.integers(0, 2, len(keys)))
    staged = []
    monkeypatch.setattr(
        overlapping, "stage", lambda df: staged.append(stage(df)) or staged[-1]
    )
    outcomes_df = outcomes(make_df(spark, **scored), ["key", "model"], "y", "p")
    result = overlapping.roc_auc_by_membership(
        outcomes_df, make_df(spark, **members), "key", "group", ["model"]
    ).collect()

    expected = scored.merge(members.drop_duplicates()).groupby(["model", "group"])
    assert len(result) == len(expected)
    for row in result:
        group = expected.get_group((row.model, row.group))
        assert row.n_rows == len(group)
        assert row.roc_auc == pytest.approx(brute_force.roc_auc(group.y, group.p))
    assert max(staged_df.count() for staged_df in staged) < expected.size().sum() / 20


def test_roc_auc_by_membership_avoids_skew_for_key_with_many_groups_and_few_scores(
    wide, monkeypatch
):
    id_col = col("id")
    key = when(id_col % 2 == 0, 0).otherwise(id_col).alias("key")
    members_df = wide.range(20_000).select(key, id_col.alias("group"))
    scored_df = wide.range(20_000).select(id_col.alias("key"), lit(0).alias("model"))
    scored_df = scored_df.withColumn("y", explode(lit([0, 1]))).withColumn(
        "p", col("y") / 2
    )
    task_shares = []
    original_score_tally = overlapping.score_tally

    def score_tally_spy(df, by):
        if "group" in by:
            task_shares.append(largest_task_share(df))
        return original_score_tally(df, by)

    monkeypatch.setattr(overlapping, "score_tally", score_tally_spy)
    outcomes_df = outcomes(scored_df, ["key", "model"], "y", "p")
    result_df = overlapping.roc_auc_by_membership(
        outcomes_df, members_df, "key", "group", ["model"]
    )
    assert result_df.groupBy("n_rows", "roc_auc").count().collect() == [
        (2, 1.0, 20_000)
    ]
    assert task_shares and max(task_shares) < 0.25


def test_dictionary_detects_hot_keys_for_all_features_in_one_pass(wide, monkeypatch):
    features = ["a", "b", "c", "d"]
    id_col = col("id")
    entries_df = wide.range(4000).select(
        id_col.cast("string").alias("text"), (-id_col).alias("entry")
    )
    entries_df = entries_df.withColumn("feature", explode(lit(features)))
    # Half the rows have a known hot key in a, an unknown one in b, and null in c.
    hot_keys = {"a": lit(7), "b": lit(99_999), "c": lit(None), "d": id_col}
    keys = [
        when(id_col % 2 == 0, key).otherwise(id_col).alias(name)
        for name, key in hot_keys.items()
    ]
    df = wide.range(8000, numPartitions=32).select(*keys)
    calls = []
    original_tally = dictionary.tally
    monkeypatch.setattr(
        dictionary,
        "tally",
        lambda df, texts: calls.append(texts) or original_tally(df, texts=texts),
    )
    result_df = CategoryDictionary(entries_df, default=1).look_up(
        df, features, "_entry"
    )
    assert [sorted(names) for names in calls] == [features] and largest_task_share(
        result_df
    ) < 0.1
    result = result_df.toPandas()
    assert len(result) == 8000
    for name in features:
        assert (
            result[f"{name}_entry"] == (-result[name]).where(result[name] < 4000, 1)
        ).all()


def test_dictionary_broadcast_limit_is_shared_across_features(spark, monkeypatch):
    session = spark.newSession()
    features = ["a", "b", "c"]
    shuffled = []
    entries_df = session.range(200).selectExpr("string(id) AS text", "id AS entry")
    category_dict = CategoryDictionary(
        entries_df.withColumn("feature", explode(lit(features)))
    )
    session.conf.set(BROADCAST_BYTES_CONF, str(2 * category_dict.sizes["a"][1]))
    original_tally = dictionary.tally
    monkeypatch.setattr(
        dictionary,
        "tally",
        lambda df, texts: shuffled.extend(texts) or original_tally(df, texts=texts),
    )
    result_df = category_dict.look_up(
        make_df(session, a=[1], b=[2], c=[3]), features, "_entry"
    )
    assert result_df.first()[3:] == (1, 2, 3) and len(shuffled) == 1
