"""Brute-force reference implementations of statistics, used to validate the library."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def read(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table from Parquet."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def roc_auc(labels, scores) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return (signs.mean() + 1) / 2 if signs.size else None


def ks_and_wasserstein(sample_a, sample_b) -> tuple[float, float]:
    """Return the Kolmogorov-Smirnov statistic and Wasserstein distance between two samples."""
    sample_a = np.sort(sample_a)
    sample_b = np.sort(sample_b)
    values = np.union1d(sample_a, sample_b)
    cdf_diffs = np.abs(
        np.searchsorted(sample_a, values, "right") / len(sample_a)
        - np.searchsorted(sample_b, values, "right") / len(sample_b)
    )
    return cdf_diffs.max(), cdf_diffs[:-1] @ np.diff(values)


def assert_proportion(flags, expected: float) -> None:
    """Assert that the proportion of true values is within five standard errors of ``expected``."""
    flags = np.asarray(flags)
    assert abs(flags.mean() - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(flags)
    )


def assert_normal(noise, stddev: float) -> None:
    """Assert that the noise is roughly normal with mean zero and the given standard deviation."""
    noise = np.asarray(noise)
    assert abs(noise.mean()) <= 5 * stddev / math.sqrt(len(noise))
    assert abs(noise.std() - stddev) <= 5 * stddev / math.sqrt(2 * len(noise))
    assert_proportion(np.abs(noise) < stddev, 0.6827)
