"""Expressions shared by all implementations of the drift distance metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log2, sqrt, when

MIN_STDDEV = 0.001


def normalise_by_stddev(distance: Column, stddev: Column) -> Column:
    """Divide a distance by the reference standard deviation, floored to handle constant columns."""
    return distance / greatest(stddev, lit(MIN_STDDEV))


def divergence_term(p: Column, q: Column) -> Column:
    """Return the base-2 Jensen-Shannon divergence term for a category with proportions p and q."""

    def kl_term(prob: Column) -> Column:
        return when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))

    return (kl_term(p) + kl_term(q)) / 2


def jensen_shannon_distance(divergence: Column) -> Column:
    """Return the square root of the total divergence, clamped to [0, 1] against rounding error."""
    return (
        when(divergence < 0, 0.0).when(divergence > 1, 1.0).otherwise(sqrt(divergence))
    )
