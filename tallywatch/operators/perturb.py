"""Inject synthetic drift into a table to test how monitors and models respond.

=====================  ===========  ============================================================
kind                   applies to   effect, for strength s
=====================  ===========  ============================================================
``gaussian_noise``     numeric      adds Gaussian noise of s standard deviations
``shift_mean``         numeric      adds s times the mean
``scale_variance``     numeric      multiplies the distance from the mean by s
``outlier_injection``  numeric      sets a fraction s of rows to 3-5 stddevs from the mean
``category_shift``     string       sets a fraction s of rows to another of the column's values
``new_category``       string       sets a fraction s of rows to the rule's ``category``
``label_flip``         target       flips a fraction s of labels, or adds noise if continuous
``conditional_shift``  target       multiplies by 1 + s where ``condition`` exceeds its median
=====================  ===========  ============================================================

Sampling fractions are exact, and every random draw depends only on the row's key. After a few
aggregations each rule is a projection, so the rows are not shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, ceil, col, count, floor, lit, when
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from tallywatch.errors import InvalidInputError
from tallywatch.functions.arithmetic import is_true
from tallywatch.functions.draws import RandomStream
from tallywatch.functions.text import as_text
from tallywatch.operators.distributions import describe
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.sampling import pick
from tallywatch.operators.staging import run_concurrently, stage
from tallywatch.operators.tallies import (
    cast_to_common_numeric,
    has_value,
    rank_by_value,
    tally,
)
from tallywatch.settings import PerturbationRule, Scenario

log = logging.getLogger(__name__)


class PerturbationSpec(NamedTuple):
    """Requirements and default strength for one kind of perturbation rule."""

    data_type: type[DataType]
    strength: float
    picks_rows: bool = False
    for_target: bool = False


PERTURBATION_SPECS = {
    "gaussian_noise": PerturbationSpec(NumericType, 0.1),
    "shift_mean": PerturbationSpec(NumericType, 0.2),
    "scale_variance": PerturbationSpec(NumericType, 1.5),
    "outlier_injection": PerturbationSpec(NumericType, 0.05, picks_rows=True),
    "category_shift": PerturbationSpec(StringType, 0.1, picks_rows=True),
    "new_category": PerturbationSpec(StringType, 0.05, picks_rows=True),
    "label_flip": PerturbationSpec(DataType, 0.1, picks_rows=True, for_target=True),
    "conditional_shift": PerturbationSpec(NumericType, 0.3, for_target=True),
}
OUTLIER_STDDEV_RANGE = (3.0, 5.0)
# A numeric target with more distinct values is treated as continuous and gets noise, not flips.
MAX_CLASS_LABELS = 10
TARGET_NOISE_STDDEVS = 0.5


class _Moments(NamedTuple):
    mean: Column
    deviation: float


def apply_scenarios(
    df: DataFrame, scenarios: Mapping[str, Scenario], target_col: str, rng: RandomStream
) -> dict[str, DataFrame]:
    """Return one perturbed DataFrame per scenario, each using an independent random stream."""
    return run_concurrently(
        df.sparkSession,
        lambda name: apply_scenario(df, scenarios[name], target_col, rng.fork(name)),
        scenarios,
    )


def apply_scenario(
    df: DataFrame, scenario: Scenario, target_col: str, rng: RandomStream
) -> DataFrame:
    """Apply a scenario's feature rules, then apply its target rule to the result."""
    rules = get_applicable_rules(df, scenario, target_col, rng.key)
    target_rules = {target_col: rules.pop(target_col)} if target_col in rules else {}
    return perturb(perturb(df, rules, rng), target_rules, rng)


def get_applicable_rules(
    df: DataFrame, scenario: Scenario, target_col: str, key_cols: Sequence[str]
) -> dict[str, PerturbationRule]:
    """Return the scenario's rules that are valid for the table, keyed by column.

    Other rules are skipped with a warning, so a scenario can be reused across different schemas.
    """
    candidates = [(column, rule, False) for column, rule in scenario.features.items()]
    if scenario.target:
        candidates.append((target_col, scenario.target, True))
    rules = {}
    for column, rule, for_target in candidates:
        error = _get_rule_error(df, column, rule, key_cols)
        if column == target_col and not for_target:
            error = "the target is no feature"
        elif not error and PERTURBATION_SPECS[rule.kind].for_target != for_target:
            error = "features and the target take different kinds of rule"
        if error:
            log.warning("skipping rule %s for %s: %s", rule.kind, column, error)
        else:
            rules[column] = rule
    return rules


def perturb(
    df: DataFrame,
    rules: Mapping[str, PerturbationRule],
    rng: RandomStream,
    mark: bool = False,
    fewest_values: int = 2,
) -> DataFrame:
    """Perturb each column independently according to its rule.

    If ``mark`` is set, a ``<name>_touched`` column flags the rows each rule was applied to. Rules
    that swap values skip columns with fewer than ``fewest_values`` distinct values. When it is 1,
    sampled nulls in a column with a single distinct value are filled with that value.
    """
    for column, rule in rules.items():
        if error := _get_rule_error(df, column, rule, rng.key):
            raise InvalidInputError(f"cannot apply {rule.kind} to {column}: {error}")
    if not rules:
        return df

    conditions = _build_rule_conditions(df, rules, rng)
    swap_cols = [
        column for column, rule in rules.items() if _swaps_values(df, column, rule)
    ]
    numeric_cols = [
        c for c in rules if c not in swap_cols and _column_has_type(df, c, NumericType)
    ]
    moments = _compute_moments(df, numeric_cols)
    joined_df, replacements = _with_replacement_values(
        df, swap_cols, rng, fewest_values
    )
    for column, rule in rules.items():
        if rule.kind == "new_category":
            replacements[column] = lit(rule.category)
        elif column in numeric_cols:
            replacements[column] = _perturb_numeric(
                df, column, rule, moments[column], rng.fork(column)
            )

    def build_output_column(column: str) -> Column:
        if column not in replacements:
            return col(column)
        return (
            when(conditions[column], replacements[column])
            .otherwise(col(column))
            .alias(column)
        )

    flag_cols = [
        conditions[column].alias(f"{column}_touched") for column in rules if mark
    ]
    return joined_df.select(*map(build_output_column, df.columns), *flag_cols)


def _resolve_strength(rule: PerturbationRule) -> float:
    return (
        PERTURBATION_SPECS[rule.kind].strength
        if rule.strength is None
        else rule.strength
    )


def _column_has_type(
    df: DataFrame, column: str | None, data_type: type[DataType]
) -> bool:
    return column in df.columns and isinstance(df.schema[column].dataType, data_type)


def _get_rule_error(
    df: DataFrame, column: str, rule: PerturbationRule, key_cols: Sequence[str]
) -> str | None:
    if rule.kind not in PERTURBATION_SPECS:
        return "there is no such kind of rule"
    if column in key_cols:
        return "the key cannot be changed"
    if not _column_has_type(df, column, PERTURBATION_SPECS[rule.kind].data_type):
        return "the column is absent or of the wrong type"
    if rule.kind == "conditional_shift" and not _column_has_type(
        df, rule.condition, NumericType
    ):
        return "the condition is no numeric column"
    return None


def _build_rule_conditions(
    df: DataFrame, rules: Mapping[str, PerturbationRule], rng: RandomStream
) -> dict[str, Column]:
    """Build a predicate for each column that selects the rows its rule applies to."""
    fractions = {
        column: _resolve_strength(rule)
        for column, rule in rules.items()
        if PERTURBATION_SPECS[rule.kind].picks_rows
    }
    conditions = dict.fromkeys(rules, lit(True)) | pick(df, rng, fractions)
    for column, rule in rules.items():
        if rule.kind == "conditional_shift":
            median_row = (
                describe(stage(tally(df, [rule.condition]))).select("q2").first()
            )
            conditions[column] = is_true(
                col(rule.condition) > lit(median_row and median_row.q2)
            )
    return conditions


def _swaps_values(df: DataFrame, column: str, rule: PerturbationRule) -> bool:
    if rule.kind != "label_flip":
        return rule.kind == "category_shift"
    if not _column_has_type(df, column, NumericType):
        return True
    labels_df = df.select(column).dropna().distinct()
    return labels_df.limit(MAX_CLASS_LABELS + 1).count() <= MAX_CLASS_LABELS


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, _Moments]:
    """Compute each column's mean and sample standard deviation (0 for fewer than two values)."""
    if not columns:
        return {}
    numeric_df = df.select(*cast_to_common_numeric(df.schema, columns))
    stats_row = numeric_df.agg(
        *[array(avg(name), F.stddev(name)) for name in columns]
    ).first()
    # Round the standard deviation for reproducibility: its last digits depend on summation order.
    return {
        name: _Moments(lit(mean).cast("double"), float(f"{stddev or 0:.10g}"))
        for name, (mean, stddev) in zip(columns, stats_row)
    }


def _perturb_numeric(
    df: DataFrame,
    column: str,
    rule: PerturbationRule,
    moments: _Moments,
    rng: RandomStream,
) -> Column:
    value = col(column)
    strength = _resolve_strength(rule)
    mean, stddev = moments
    match rule.kind:
        case "gaussian_noise":
            return value + rng.normal() * (strength * stddev)
        case "label_flip":
            return value + rng.normal() * (TARGET_NOISE_STDDEVS * stddev)
        case "shift_mean":
            return value + mean * strength
        case "scale_variance":
            return (value - mean) * strength + mean
        case "conditional_shift":
            return value * (1.0 + strength)
    min_stddevs, max_stddevs = OUTLIER_STDDEV_RANGE
    n_stddevs = min_stddevs + (max_stddevs - min_stddevs) * rng.fork("reach").uniform()
    outlier = mean + (rng.fork("side").below(2) * 2 - 1) * n_stddevs * stddev
    if not _column_has_type(df, column, IntegralType):
        return outlier
    # Unlike a cast, ceil and floor saturate at the limits of the integer range.
    return when(outlier < 0, ceil(outlier)).otherwise(floor(outlier))


def _with_replacement_values(
    df: DataFrame, columns: Sequence[str], rng: RandomStream, fewest_values: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Uniformly sample a different value per row, for each column with enough distinct values.

    Each row samples from all values except the last, and uses the last if it drew its current
    value. The only join key is that uniform draw, so frequent values do not cause skew.
    """
    if not columns:
        return df, {}
    counts_df = stage(tally(df, texts=columns).filter(has_value()))
    ranked_df = stage(rank_by_value(counts_df))
    replacements = {}
    column_stats_df = counts_df.groupBy("feature").agg(count("*"), F.max("text"))
    for column, n_distinct, last_value in column_stats_df.collect():
        if n_distinct < fewest_values:
            continue
        current_value = as_text(df.schema, column)
        sampled_value = col(f"_{column}_drawn")
        n_choices = when(current_value.isNull(), n_distinct).otherwise(
            max(n_distinct - 1, 1)
        )
        values_df = ranked_df.filter(col("feature") == column).select(
            col("place").alias("_place"), col("text").alias(f"_{column}_drawn")
        )
        sampled_rank = rng.fork(column).below(n_choices) + 1
        df = LookupTable(values_df, ["_place"]).join(
            df.withColumn("_place", sampled_rank)
        )
        replacement = when(sampled_value == current_value, last_value).otherwise(
            sampled_value
        )
        replacements[column] = replacement.cast(df.schema[column].dataType)
    return df, replacements
