"""Test statistics and their p-values.

The special functions come from Commons Math, which ships with Spark, so all data stays in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, reflect, sqrt, when

from tallywatch.functions.arithmetic import safe_divide

NEGLIGIBLE_P_VALUE = 1e-12


def two_proportion_z(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Return the pooled z-statistic for rate b minus rate a, or null if either sample is empty."""
    rate_diff = safe_divide(successes_b, n_b) - safe_divide(successes_a, n_a)
    pooled = safe_divide(successes_a + successes_b, n_a + n_b)
    variance = (
        pooled * (1 - pooled) * (safe_divide(lit(1), n_a) + safe_divide(lit(1), n_b))
    )
    return when(variance == 0, 0.0).otherwise(safe_divide(rate_diff, sqrt(variance)))


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return when(
        z.isNotNull(),
        _commons_math_tail_probability("Erf", "erfc", F.abs(z) / math.sqrt(2)),
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or 1 for zero degrees of freedom."""
    p_value = _commons_math_tail_probability(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )
    return when(statistic.isNotNull(), when(dof == 0, 1.0).otherwise(p_value))


def kolmogorov_p_value(statistic: Column, n_a: Column, n_b: Column) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic.

    The Kolmogorov distribution has two series expansions. One converges quickly below t = 1 and
    the other above, so four terms of the appropriate series reach double precision.
    """
    t = statistic * sqrt(safe_divide(n_a.cast("double") * n_b, n_a + n_b))
    small_t_series = sum(exp(-((k * math.pi) ** 2) / (8 * t * t)) for k in (1, 3, 5, 7))
    large_t_series = sum(
        (-1) ** (k - 1) * exp(-2 * k * k * t * t) for k in (1, 2, 3, 4)
    )
    return (
        when(t == 0, 1.0)
        .when(t < 1, 1 - math.sqrt(math.tau) / t * small_t_series)
        .otherwise(_zero_if_negligible(2 * large_t_series))
    )


def _commons_math_tail_probability(
    class_name: str, method_name: str, *args: Column
) -> Column:
    """Compute a tail probability by calling a Commons Math special function via reflection."""
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return _zero_if_negligible(
        reflect(java_class, lit(method_name), *args).cast("double")
    )


def _zero_if_negligible(p_value: Column) -> Column:
    return when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value)
