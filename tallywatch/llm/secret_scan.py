"""Detect and redact credentials using only Spark SQL expressions, without a shuffle.

Regular expressions match secrets in known formats. Others are detected by entropy: a window slides
over each long run of hexadecimal or base64 characters, and the run is reported if any window's
Shannon entropy reaches the threshold for its character class, unless the run matches the
allowlist.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallywatch.functions.arithmetic import let, floor_divide, running_sums


class SecretPattern(NamedTuple):
    """A regex whose trailing ``group`` is a secret if it has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


class CharacterClass(NamedTuple):
    """An alphabet with the window size and entropy threshold (in bits) used to flag secrets."""

    kind: str
    alphabet: str
    window: int
    threshold: float


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
SECRET_PATTERNS = (
    SecretPattern("assign", f"(?i){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    SecretPattern("hex", "[0-9a-f]{32,}", 0, 32),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
# Common false positives: words, identifiers and paths made of words and numbers, camel case,
# UUIDs, and documentation placeholders.
ALLOWLIST_PATTERNS = (
    r"^[-_/+]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|(?=[0-9]))[0-9]*+(?:[-_/+]++|$))++$",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|placeholder|changeme|abcdefghij|0123456789)",
)
_SPANS_TYPE = "array<struct<start: bigint, rule: int, end: bigint, kind: string, value_start: bigint>>"
# Indexing by code point scans from the start, so text is first split into pages of this length.
_PAGE_SIZE = 256


def scan_secrets(
    docs: DataFrame, allowlist: Sequence[str] = ALLOWLIST_PATTERNS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its secrets; see :func:`secret_spans`.

    Rows are processed independently, so duplicate rows and null ids are preserved. Other columns
    are ignored. Empty input produces empty output.
    """
    spans = secret_spans(col("text").cast("string"), allowlist)
    # A generator is evaluated only once, no matter how often downstream steps use its result.
    return docs.select("doc_id", explode(array(spans)).alias("spans"))


def secret_spans(text: Column, allowlist: Sequence[str] = ALLOWLIST_PATTERNS) -> Column:
    """Return the spans of all secrets in a text, sorted by start and then by rule.

    Each has a ``kind``, a zero-based ``start`` and exclusive ``end`` in code points, and a
    ``value_start`` that skips the key of an assignment. Spans of the same kind never overlap, but
    several rules may report the same secret. Entropy detection only adds to the pattern matches,
    and ``allowlist`` applies only to entropy detection. Null or empty text yields no spans.
    """

    def find_spans(text: Column) -> Column:
        spans = [
            _pattern_spans(text, rule, rule_id)
            for rule_id, rule in enumerate(SECRET_PATTERNS)
        ]
        for rule_id, char_class in enumerate(CHARACTER_CLASSES, len(SECRET_PATTERNS)):
            spans.append(_high_entropy_spans(text, char_class, rule_id, allowlist))
        return sort_array(concat(*spans))

    return let(coalesce(text, lit("")), find_spans)


def redacted(
    text: Column, mask: str = "[SECRET]", allowlist: Sequence[str] = ALLOWLIST_PATTERNS
) -> Column:
    """Replace each secret value, or group of overlapping values, with a single ``mask``."""

    def build_masked_text(pages: Column, starts: Column, ends: Column) -> Column:
        # Starts and ends are sorted independently; keep the text between an end and the next start.
        def gap_before(start: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(ends, i - 1))
            gap = _paged_substring(pages, prev_end, start)
            return when((i == 0) | (i == size(ends)) | (start > prev_end), gap)

        gap_ends = array_append(starts, size(pages).cast("bigint") * _PAGE_SIZE)
        return array_join(transform(gap_ends, gap_before), mask)

    def redact_spans(spans: Column) -> Column:
        parts = struct(
            regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0).alias("pages"),
            sort_array(spans["value_start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        )
        masked = let(
            parts, lambda p: build_masked_text(p["pages"], p["starts"], p["ends"])
        )
        return when(size(spans) == 0, text).otherwise(masked)

    return let(secret_spans(text, allowlist), redact_spans)


def peak_entropy(text: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits, of text in an ASCII alphabet.

    The entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts.
    Each step changes two counts, and therefore two terms of the sum. The counts are stored as the
    code points of a string, which, unlike an array, can be updated at a single position.
    """
    terms = lit([count * math.log2(max(count, 1)) for count in range(window_size + 1)])

    def update_count(state: Column, char: Column, delta: int) -> Column:
        def update_at(position: Column) -> Column:
            count = F.ascii(substring(state["counts"], position, 1))
            return struct(
                overlay(state["counts"], F.char(count + delta), position, 1).alias(
                    "counts"
                ),
                (state["sum"] - terms[count] + terms[count + delta]).alias("sum"),
                state["least"].alias("least"),
            )

        return let(F.position(char, lit(alphabet)), update_at)

    def min_window_sum(text_bytes: Column) -> Column:
        def char_at(i: Column) -> Column:
            return substring(text_bytes, i + 1, 1).cast("string")

        def advance_window(state: Column, i: Column) -> Column:
            after_remove = when(i < window_size, state).otherwise(
                update_count(state, char_at(i - window_size), -1)
            )
            after_add = let(
                after_remove, lambda state: update_count(state, char_at(i), 1)
            )

            def update_min(state: Column) -> Column:
                full_window_sum = when(i >= window_size - 1, state["sum"])
                return state.withField("least", least(state["least"], full_window_sum))

            return let(after_add, update_min)

        initial_state = struct(
            lit("\0" * len(alphabet)).alias("counts"),
            lit(0.0).alias("sum"),
            lit(math.inf).alias("least"),
        )
        return aggregate(
            sequence(lit(0), length(text_bytes) - 1), initial_state, advance_window
        )["least"]

    return (
        math.log2(window_size) - let(text.cast("binary"), min_window_sum) / window_size
    )


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the code points of a paged text from ``start`` to ``end`` (exclusive)."""
    first_page, last_page = (
        floor_divide(position, lit(_PAGE_SIZE)) for position in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(
        page_text, (start % _PAGE_SIZE + 1).cast("int"), (end - start).cast("int")
    )


def _pattern_spans(text: Column, rule: SecretPattern, rule_id: int) -> Column:
    def value_length(match: Column) -> Column:
        return length(regexp_extract(match, rule.pattern, rule.group))

    def is_secret(match: Column) -> Column:
        return value_length(match) >= rule.shortest

    return _extract_spans(
        text, rule.pattern, rule.kind, rule_id, is_secret, value_length
    )


def _high_entropy_spans(
    text: Column, char_class: CharacterClass, rule_id: int, allowlist: Sequence[str]
) -> Column:
    kind, alphabet, window_size, threshold = char_class
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowlist) or "(?!)"

    def is_secret(match: Column) -> Column:
        return ~match.rlike(allowlist_regex) & (
            peak_entropy(match, alphabet, window_size) >= threshold
        )

    charset = f"[{re.escape(alphabet)}]"
    for char_range in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        charset = charset.replace(char_range, f"{char_range[0]}-{char_range[-1]}")
    return _extract_spans(
        text,
        f"(?<!{charset}){charset}{{{window_size},}}",
        kind,
        rule_id,
        is_secret,
        length,
    )


def _extract_spans(
    text: Column,
    pattern: str,
    kind: str,
    rule_id: int,
    is_secret: Callable[[Column], Column],
    value_length: Callable[[Column], Column],
) -> Column:
    """Return the spans of matches that are secrets. Only texts with secrets are scanned twice."""

    def evaluate_match(match: Column) -> Column:
        secret_length = when(is_secret(match), value_length(match))
        return struct(length(match).alias("size"), secret_length.alias("value"))

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            end - match["size"], lit(rule_id), end, lit(kind), end - match["value"]
        )

    def locate_secrets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern, -1), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["size"]
        )
        spans = zip_with(matches, running_sums(strides, "bigint"), build_span).cast(
            _SPANS_TYPE
        )
        secrets = F.filter(spans, lambda span: span["value_start"].isNotNull())
        has_secret = exists(matches, lambda match: match["value"].isNotNull())
        return when(has_secret, secrets).otherwise(array().cast(_SPANS_TYPE))

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        locate_secrets,
    )
