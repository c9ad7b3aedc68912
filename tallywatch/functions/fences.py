"""Optimisation barriers that prevent Spark from inlining expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, get, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter that references it.
    Generator output is not inlined, so this wraps the expression in a single-row generator.
    """
    return explode_outer(array(expr))


def isolate_codegen(expr: Column) -> Column:
    """Exclude the enclosing projection from whole-stage codegen without changing the value.

    Whole-stage codegen emits one method, which the JVM JIT-compiles late if large and never above
    8 KB. Spark compiles a projection containing a lambda separately, into many small methods.
    """
    return get(transform(array(expr), lambda x: x), 0)
