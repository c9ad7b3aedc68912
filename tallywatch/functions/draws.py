"""Deterministic pseudorandom values derived from a row's key.

Unlike ``rand()``, they do not depend on row order or partitioning, so a task retried after
executor loss produces the same values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)


@dataclass(frozen=True)
class RandomStream:
    """A seeded stream of random values for rows identified by the ``key`` columns."""

    key: Sequence[str]
    seed: int
    purpose: str = ""

    def fork(self, purpose: str) -> RandomStream:
        """Derive a stream independent of this one and of forks with a different ``purpose``."""
        return replace(self, purpose=f"{self.purpose}/{purpose}")

    def bits(self) -> Column:
        """Return a uniform 64-bit integer, collision-free for a single integer key column."""
        return xxhash64(lit(f"{self.seed}{self.purpose}"), *self.key)

    def below(self, bound: Column | int) -> Column:
        """Return a uniform integer in ``[0, bound)``."""
        return pmod(self.bits(), lit(bound))

    def uniform(self) -> Column:
        """Return a uniform double in the open interval (0, 1)."""
        return (shiftrightunsigned(self.bits(), 12) + 0.5) / 2.0**52

    def normal(self) -> Column:
        """Return a standard normal sample using the Box-Muller transform."""
        radius = sqrt(-2.0 * log(self.fork("radius").uniform()))
        return radius * cos(math.tau * self.fork("angle").uniform())
