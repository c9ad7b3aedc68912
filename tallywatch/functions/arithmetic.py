"""Arithmetic expressions that handle empty input, nulls and extreme values safely."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    try_subtract,
    when,
    zip_with,
)

_SUM_CHUNK_SIZE = 128


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return try_divide(numerator, denominator)


def total(count_col: Column | str) -> Column:
    """Sum a count column over a group, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(count_col), lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def safe_subtract(upper: Column, lower: Column) -> Column:
    """Return ``upper - lower`` as a double, without overflow. Exact for nearby integers."""
    exact_diff = try_subtract(upper, lower).cast("double")
    return coalesce(exact_diff, upper.cast("double") - lower.cast("double"))


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact floor division of non-negative integers."""
    return call_function("div", numerator, denominator)


def integers_between(start: Column, stop: Column) -> Column:
    """Return an inclusive integer range, or null (which explodes to no rows) if it is empty."""
    return when(start <= stop, sequence(start, stop))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def running_sums(values: Column, data_type: str) -> Column:
    """Return the prefix sums of a non-empty array, chunked because each append copies the array."""
    zero = lit(0).cast(data_type)

    def prefix_sums(chunk: Column, offset: Column) -> Column:
        initial = array(offset)
        return aggregate(
            chunk, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SUM_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _SUM_CHUNK_SIZE))

    def accumulate_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: acc + x)
        )
        sums = zip_with(
            chunks, F.slice(prefix_sums(totals, zero), 1, size(chunks)), prefix_sums
        )
        return flatten(
            transform(sums, lambda chunk: F.slice(chunk, 2, _SUM_CHUNK_SIZE))
        )

    return let(let(values, split_into_chunks), accumulate_chunks)
