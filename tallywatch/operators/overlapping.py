"""Exact ROC-AUC for overlapping groups, where a key's rows can belong to several groups.

Joining scores to memberships duplicates a key's scores for each of its groups. This fan-out is
harmless for most keys, but a key with many scores and many groups would explode the join. These
*hot keys* are excluded from it. Groups with the same set of hot keys form a *family*, whose shared
scores are ranked once; each group's remaining scores are then looked up in that ranking.

Partial results are summed as a ``margin``: the number of concordant positive-negative pairs minus
the number of discordant pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, concat_ws, lit, when, xxhash64

from tallywatch.functions.arithmetic import safe_divide
from tallywatch.operators.frames import union
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.metrics import ScoreRanking, score_tally
from tallywatch.operators.ordered import asof_lookup
from tallywatch.operators.staging import stage

# A key is hot if its group count and score count both reach roughly this threshold. The counts are
# estimated from a sample, since the result does not depend on which keys are treated as hot.
_HOT_KEY_ROW_THRESHOLD = 64
_SAMPLE_FRACTION = 1 / 8
_CLASS_COUNT_COLS = ("positives", "negatives")


def roc_auc_by_membership(
    outcomes_df: DataFrame,
    members_df: DataFrame,
    key: str,
    group: str,
    by: Sequence[str],
) -> DataFrame:
    """Compute ``n_rows`` and ``roc_auc`` for each combination of ``by`` and ``group``.

    ``outcomes_df`` holds outcomes with their key, and ``members_df`` maps keys to groups. An
    outcome counts once in each group its key belongs to.
    """
    members_df = stage(members_df.select(key, group).distinct())
    scores_df, fanout_keys = score_tally(outcomes_df, [key, *by]), _find_frequent_keys(
        members_df, key
    )

    def join_scores(memberships_df: DataFrame) -> DataFrame:
        return LookupTable(memberships_df, [key]).join(scores_df, "inner")

    def aggregate_scores(group_col: str, joined_df: DataFrame) -> DataFrame:
        return stage(score_tally(joined_df, [*by, group_col]))

    if fanout_keys.size.rows:
        scores_df = stage(scores_df)
        fanout_scores_df = fanout_keys.join(scores_df, "left_semi")
        hot_keys = _find_frequent_keys(fanout_scores_df, key)
        # For keys with many groups but few scores, keep memberships distributed and look up scores.
        score_lookup = LookupTable(
            stage(hot_keys.join(fanout_scores_df, "left_anti")), [key]
        )
        fanout_joined_df = score_lookup.join(
            fanout_keys.join(members_df, "left_semi"), "inner"
        )
        group_scores_df = aggregate_scores(
            group,
            union(
                [
                    fanout_joined_df,
                    join_scores(fanout_keys.join(members_df, "left_anti")),
                ]
            ),
        )
    else:
        hot_keys = fanout_keys
        group_scores_df = aggregate_scores(group, join_scores(members_df))
    margin_dfs = [_within_group_margin(ScoreRanking(group_scores_df, [*by, group]))]
    if hot_keys.size.rows:
        hot_members_df = stage(hot_keys.join(members_df, "left_semi"))
        families_df = _fingerprint_groups(hot_members_df, key, group)
        family_lookup = LookupTable(families_df, [group])
        family_keys_df = stage(
            family_lookup.join(hot_members_df).select(key, "_family").distinct()
        )
        shared_ranking = ScoreRanking(
            aggregate_scores("_family", join_scores(family_keys_df)), [*by, "_family"]
        )
        margin_dfs.append(
            LookupTable(stage(_within_group_margin(shared_ranking)), ["_family"]).join(
                families_df, "inner"
            )
        )
        margin_dfs.append(
            _margin_against_shared(
                family_lookup.join(group_scores_df, "inner"), shared_ranking
            )
        )

    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    grouped_margins = union(margin_dfs).groupBy(*by, group)
    return grouped_margins.agg(
        (F.sum("positives") + F.sum("negatives")).alias("n_rows"),
        safe_divide(n_pairs + F.sum("margin"), 2 * n_pairs).alias("roc_auc"),
    )


def _find_frequent_keys(df: DataFrame, key: str) -> LookupTable:
    counts_df = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    frequent_df = counts_df.filter(
        col("count") >= _HOT_KEY_ROW_THRESHOLD * _SAMPLE_FRACTION
    )
    return LookupTable(stage(frequent_df.select(key)), [key])


def _fingerprint_groups(members_df: DataFrame, key: str, group: str) -> DataFrame:
    """Compute each group's ``_family``, a 128-bit fingerprint of its set of keys."""
    hashes = [bit_xor(xxhash64(lit(salt), key)) for salt in (0, 1)]
    return stage(
        members_df.groupBy(group).agg(concat_ws(":", *hashes).alias("_family"))
    )


def _within_group_margin(ranking: ScoreRanking) -> DataFrame:
    """Compute each group's class counts and the margin over pairs within the group."""
    net_positives_above = (
        2.0 * col("positives_upto") - col("positives") - col("positives_total")
    )
    return ranking.steps.groupBy(*ranking.by).agg(
        *[F.sum(name).alias(name) for name in _CLASS_COUNT_COLS],
        F.sum(col("negatives") * net_positives_above).alias("margin"),
    )


def _margin_against_shared(
    group_scores_df: DataFrame, shared_ranking: ScoreRanking
) -> DataFrame:
    """Compute the margin between each row of score counts and its family's shared scores."""
    probes_df = group_scores_df.withColumn("at", -col("score"))
    steps_df = shared_ranking.steps.withColumn("at", -col("score")).select(
        *shared_ranking.by,
        "at",
        *[f"{name}{suffix}" for name in _CLASS_COUNT_COLS for suffix in ("", "_upto")],
    )
    asof_df = LookupTable(
        asof_lookup(probes_df, steps_df, shared_ranking.by), [*shared_ranking.by, "at"]
    ).join(probes_df)
    class_totals_df = steps_df.groupBy(*shared_ranking.by).agg(
        *[F.sum(c).alias(f"{c}_total") for c in _CLASS_COUNT_COLS]
    )

    def count_net_above(count_col: str) -> Column:
        """Count the family's rows of one class that score above this row, minus those below it."""
        n_tied = when(col("step.at") == col("at"), col(f"step.{count_col}")).otherwise(
            0
        )
        return (
            2.0 * coalesce(f"step.{count_col}_upto", lit(0))
            - n_tied
            - col(f"{count_col}_total")
        )

    margin = col("negatives") * count_net_above("positives") - col(
        "positives"
    ) * count_net_above("negatives")
    joined_df = LookupTable(stage(class_totals_df), shared_ranking.by).join(
        asof_df, "inner"
    )
    return joined_df.withColumn("margin", margin).drop(*_CLASS_COUNT_COLS)
