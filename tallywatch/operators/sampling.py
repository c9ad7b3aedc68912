"""Exact-size splits, folds and samples that need no sort or shuffle of the input rows.

Each row gets a pseudorandom 64-bit hash of its key. Selecting exactly k rows means finding a cutoff
with exactly k hashes below it. A few histogram passes over the keys find the cutoff, after which
membership is a comparison with a constant.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from tallywatch.errors import InvalidInputError
from tallywatch.functions.draws import RandomStream
from tallywatch.operators.features import filter_labelled

# Each pass resolves up to 12 more bits of a cutoff, so it returns at most 4096 bins per cutoff.
_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)

Stratum = Hashable
QuotaFunction = Callable[[Mapping[Stratum, int]], Mapping[Stratum, Sequence[int]]]


def exact_share(size: int, fraction: float) -> Fraction:
    """Return ``fraction * size``, parsing the fraction as a decimal to avoid float error."""
    if not 0 <= fraction <= 1:
        raise InvalidInputError(f"a share must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction)) * size


def sample(
    df: DataFrame, rng: RandomStream, size: int | Callable[[int], int]
) -> DataFrame:
    """Sample exactly ``size`` rows (all if fewer). ``size`` may be a function of the row count."""
    return df.filter(_is_in_sample(df, rng.fork("sample"), size))


def pick(
    df: DataFrame, rng: RandomStream, fractions: Mapping[str, float]
) -> dict[str, Column]:
    """Return a predicate per name that matches exactly its fraction of the rows, rounded down.

    The samples are independent, but their cutoffs are computed in the same passes.
    """
    if not fractions:
        return {}
    hashes = {name: rng.fork(f"pick {name}").bits() for name in fractions}
    hashes_df = df.unpivot(
        [], [hashes[name].alias(name) for name in fractions], "pile", "draw"
    )
    cutoffs = _compute_cutoffs(
        hashes_df,
        lambda sizes: {
            name: [math.floor(exact_share(n, fractions[name]))]
            for name, n in sizes.items()
        },
    )
    return {name: _bucket_index(hashes[name], cutoffs[name]) == 0 for name in fractions}


def random_split(df: DataFrame, rng: RandomStream, test_fraction: float) -> DataFrame:
    """Add ``split_name``: ``test`` for the given fraction of rows, rounded up, else ``train``."""
    is_test = _is_in_sample(
        df, rng.fork("split"), lambda size: math.ceil(exact_share(size, test_fraction))
    )
    return _with_split_name(df, is_test)


def stratified_split(
    df: DataFrame, target: str, rng: RandomStream, test_fraction: float
) -> DataFrame:
    """Split the labelled rows like :func:`random_split`, preserving class proportions."""
    df = filter_labelled(df, target)
    bucket = _assign_stratified_buckets(
        df,
        target,
        rng.fork("split"),
        lambda sizes: {
            label: [n]
            for label, n in allocate_holdout_sizes(sizes, test_fraction).items()
        },
    )
    return _with_split_name(df, bucket == 0)


def stratified_folds(
    df: DataFrame, target: str, rng: RandomStream, n_folds: int
) -> DataFrame:
    """Return the labelled rows with a 1-based ``fold`` column.

    Fold sizes differ by at most one row, within each class and overall.
    """
    if n_folds < 2:
        raise InvalidInputError(
            f"cross-validation needs at least 2 folds, not {n_folds}"
        )

    def compute_boundaries(sizes: Mapping[Stratum, int]) -> dict[Stratum, list[int]]:
        # Allocate round-robin: each class continues from the fold where the previous one stopped.
        ranks, offset = {}, 0
        for label, size in sorted(sizes.items()):
            fold_sizes = [
                len(range((fold - offset) % n_folds, size, n_folds))
                for fold in range(n_folds - 1)
            ]
            ranks[label] = list(accumulate(fold_sizes))
            offset += size
        return ranks

    df = filter_labelled(df, target)
    return df.withColumn(
        "fold",
        _assign_stratified_buckets(df, target, rng.fork("fold"), compute_boundaries)
        + 1,
    )


def allocate_holdout_sizes(
    class_sizes: Mapping[Stratum, int], fraction: float
) -> dict[Stratum, int]:
    """Allocate holdout rows to classes by largest remainder, breaking ties by lowest label."""
    size = sum(class_sizes.values())
    n_holdout = math.ceil(exact_share(size, fraction))
    allocation = {
        label: n_holdout * count // size for label, count in class_sizes.items()
    }
    ranked_labels = sorted(
        class_sizes, key=lambda label: (-(n_holdout * class_sizes[label] % size), label)
    )
    for label in ranked_labels[: n_holdout - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def _with_split_name(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split_name", when(is_test, "test").otherwise("train"))


def _is_in_sample(
    df: DataFrame, rng: RandomStream, size: int | Callable[[int], int]
) -> Column:
    cutoffs = _compute_cutoffs(
        df.select(lit(0).alias("pile"), rng.bits().alias("draw")),
        lambda sizes: {
            stratum: [size(n) if callable(size) else size]
            for stratum, n in sizes.items()
        },
    )
    return _bucket_index(rng.bits(), cutoffs[0]) == 0


def _assign_stratified_buckets(
    df: DataFrame, target: str, rng: RandomStream, quota_fn: QuotaFunction
) -> Column:
    row_hash = rng.bits()
    cutoffs = _compute_cutoffs(
        df.select(col(target).alias("pile"), row_hash.alias("draw")), quota_fn
    )
    return when(col(target) == 1, _bucket_index(row_hash, cutoffs[1])).otherwise(
        _bucket_index(row_hash, cutoffs[0])
    )


def _bucket_index(row_hash: Column, cutoffs: Sequence[int]) -> Column:
    """Return the number of cutoffs less than or equal to ``row_hash``."""
    return sum(((row_hash >= cutoff).cast("int") for cutoff in cutoffs), lit(0))


def _compute_cutoffs(
    hashes_df: DataFrame, quota_fn: QuotaFunction
) -> defaultdict[Stratum, list[int]]:
    """Find the cutoffs with given numbers of hashes below them, for each of a few strata.

    ``quota_fn`` maps stratum sizes to those numbers. A quota that covers a whole stratum needs no
    cutoff. Each pass counts the hashes by their leading bits, within the unresolved bins.
    """
    cutoffs = defaultdict(list)
    histograms = _compute_histogram(hashes_df, _BIT_SHIFTS[0])
    quotas = quota_fn(
        {stratum: sum(counts.values()) for stratum, counts in histograms.items()}
    )
    searches = [
        (stratum, histograms[stratum], rank)
        for stratum, ranks in quotas.items()
        for rank in ranks
    ]
    for shift, next_shift in zip(_BIT_SHIFTS, (*_BIT_SHIFTS[1:], None)):
        unresolved = []
        for stratum, counts, rank in searches:
            for prefix, count in sorted(counts.items()):
                if rank < count:
                    if rank == 0 or next_shift is None:
                        cutoffs[stratum].append(prefix << shift)
                    else:
                        unresolved.append((stratum, prefix, rank))
                    break
                rank -= count
        if not unresolved:
            break
        in_unresolved_bin = shiftright("draw", shift).isin(
            [prefix for _, prefix, _ in unresolved]
        )
        histograms = _compute_histogram(hashes_df.filter(in_unresolved_bin), next_shift)
        searches = [
            (
                stratum,
                {
                    p: n
                    for p, n in histograms[stratum].items()
                    if p >> (shift - next_shift) == prefix
                },
                rank,
            )
            for stratum, prefix, rank in unresolved
        ]
    return cutoffs


def _compute_histogram(
    hashes_df: DataFrame, shift: int
) -> dict[Stratum, dict[int, int]]:
    histograms = defaultdict(dict)
    for stratum, prefix, count in (
        hashes_df.groupBy("pile", shiftright("draw", shift)).count().collect()
    ):
        histograms[stratum][prefix] = count
    return histograms
