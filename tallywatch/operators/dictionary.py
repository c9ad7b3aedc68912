"""Category lookups across multiple columns of any cardinality."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    get,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tallywatch.functions.constants import collection_literal
from tallywatch.functions.fences import isolate_codegen
from tallywatch.functions.text import as_text
from tallywatch.operators.lookup import estimate_broadcast_bytes
from tallywatch.operators.staging import broadcast_bytes, stage
from tallywatch.operators.tallies import tally

_MAX_INLINE_ENTRIES = 128
_MAX_INLINE_BYTES = 2**16
_SAMPLE_FRACTION = 1 / 16
_MAX_HOT_KEYS = 10_000
_MAX_HOT_KEY_BYTES = 2048


class CategoryDictionary:
    """A staged lookup table with one ``entry`` per ``feature`` and ``text``, including null text.

    Free-text and numeric categories grow in cardinality with the data, so each feature's mapping
    is measured unless ``sizes`` provides its row count and byte size. Small mappings are inlined
    as literals in the query plan. Larger ones are broadcast, smallest first, while their combined
    size fits the broadcast limit. For the rest, only hot-key entries are broadcast, and rows with
    other keys use a shuffle join.
    """

    def __init__(
        self,
        entries: DataFrame,
        default: Any = None,
        sizes: Mapping[str, Sequence[int]] | None = None,
    ):
        self.entries = entries.select("feature", "text", "entry")
        self.default = default
        if sizes is None:
            size_stats = array(
                F.count("*"), estimate_broadcast_bytes(self.entries.schema)
            )
            sizes = dict(self.entries.groupBy("feature").agg(size_stats).collect())
        self.sizes = sizes

    def look_up(self, df: DataFrame, features: Sequence[str], suffix: str) -> DataFrame:
        """Add a ``<feature><suffix>`` column per feature with the matching entry or the default."""
        entry_array_type = (
            f"array<{self.entries.schema['entry'].dataType.simpleString()}>"
        )
        large_features = [
            feature for feature in self._long_parts if feature in features
        ]
        cumulative_bytes = accumulate(
            self.sizes[feature][1] for feature in large_features
        )
        broadcast_limit = broadcast_bytes(df.sparkSession)
        shuffle_features = [
            feature
            for feature, size in zip(large_features, cumulative_bytes)
            if size > broadcast_limit
        ]
        joined_df = self._join_shuffled(df, shuffle_features, suffix)
        entry_cols = []
        for feature in features:
            # Match integers directly to avoid casting every value to a string.
            if isinstance(df.schema[feature].dataType, IntegralType):
                key, key_type = col(feature).cast("bigint"), "bigint"
            else:
                key, key_type = as_text(df.schema, feature), "string"
            inline_rows = [row for row in self._inline if row.feature == feature]
            null_entry = next(
                (row.entry for row in inline_rows if row.text is None), self.default
            )
            mapping = {
                row[key_type]: row.entry
                for row in inline_rows
                if row[key_type] is not None
            }
            # array_position returns 0 for an unknown key and null for a null key.
            key_array = collection_literal(list(mapping), f"array<{key_type}>")
            position = array_position(
                key_array, key if entry_cols else isolate_codegen(key)
            )
            entry_array = collection_literal(
                [self.default, *mapping.values(), null_entry], entry_array_type
            )
            entry = get(
                entry_array, coalesce(position.cast("int"), lit(len(mapping) + 1))
            )
            if feature in large_features:
                entry = coalesce(feature + suffix, entry)
            if feature in large_features and feature not in shuffle_features:
                lookup_df = _select_feature_entries(
                    self._keyed, feature, col(key_type), feature + suffix
                )
                joined_df = joined_df.join(
                    broadcast(lookup_df), key == col("_key"), "left"
                ).drop("_key")
            entry_cols.append(entry.alias(feature + suffix))
        return joined_df.select(*df.columns, *entry_cols)

    def _join_shuffled(
        self, df: DataFrame, features: Sequence[str], suffix: str
    ) -> DataFrame:
        """Left join the mappings that are too large to broadcast; unmatched keys get null.

        Rows whose keys are all hot or null skip the shuffle. In the remaining rows, hot and null
        keys are replaced with the partition ID, which never matches and avoids skew.
        """
        if not features:
            return df
        hot_df = self._hot_entries(df, features)
        marked_df = df
        is_resolved = {}
        for feature in features:
            text = as_text(df.schema, feature)
            hot_col = f"_{feature}_hot"
            lookup_df = broadcast(
                _select_feature_entries(hot_df, feature, col("text"), hot_col)
            )
            marked_df = marked_df.join(lookup_df, text == col("_key"), "left").drop(
                "_key"
            )
            is_resolved[feature] = text.isNull() | col(hot_col).isNotNull()
        all_resolved = reduce(operator.and_, is_resolved.values())
        shuffle_df = marked_df.filter(~all_resolved)
        for feature in features:
            join_key = concat(lit("="), as_text(df.schema, feature))
            salt_key = when(is_resolved[feature], spark_partition_id().cast("string"))
            lookup_df = _select_feature_entries(
                self.entries, feature, concat(lit("="), "text"), feature + suffix
            )
            shuffle_df = shuffle_df.withColumn("_key", salt_key.otherwise(join_key))
            shuffle_df = shuffle_df.join(lookup_df.hint("merge"), "_key", "left").drop(
                "_key"
            )
        combined_df = shuffle_df.unionByName(
            marked_df.filter(all_resolved), allowMissingColumns=True
        )
        return combined_df.withColumns(
            {
                name + suffix: coalesce(f"_{name}_hot.entry", name + suffix)
                for name in features
            }
        )

    def _hot_entries(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Find the most frequent keys across all features in one pass, with their entries if any.

        Frequencies come from a sample, which affects only the join strategy, not the result.
        """
        counts_df = tally(
            df.select(*features).sample(_SAMPLE_FRACTION, seed=0), texts=features
        )
        candidates_df = counts_df.filter(octet_length("text") <= _MAX_HOT_KEY_BYTES)
        top_df = candidates_df.orderBy(desc("n")).limit(_MAX_HOT_KEYS)
        keys_df = stage(top_df.select("feature", "text"))
        matched_df = self.entries.join(broadcast(keys_df), keys_df.columns)
        entries_df = keys_df.join(broadcast(matched_df), keys_df.columns, "left")
        return stage(entries_df.withColumn("entry", struct("entry")))

    @cached_property
    def _keyed(self) -> DataFrame:
        """Entries with a ``string`` join key and, for canonical integer text, a ``bigint`` key."""
        text = col("text")
        integer_key = when(
            text.rlike(r"\A(0|-?[1-9][0-9]*)\z"), text.try_cast("bigint")
        )
        return self.entries.withColumns({"string": text, "bigint": integer_key})

    @cached_property
    def _long_parts(self) -> list[str]:
        """Features whose mappings are too large to inline, in ascending order of byte size."""
        return [
            feature
            for feature, (count, size) in sorted(
                self.sizes.items(), key=lambda item: item[1][1]
            )
            if count > _MAX_INLINE_ENTRIES or size > _MAX_INLINE_BYTES
        ]

    @cached_property
    def _inline(self) -> list[Row]:
        """Entries to inline: all small mappings, plus each feature's null-key entry."""
        is_small = ~col("feature").isin(self._long_parts)
        return self._keyed.filter(is_small | isnull("text")).collect()


def _select_feature_entries(
    entries_df: DataFrame, feature: str, key: Column, name: str
) -> DataFrame:
    """Select one feature's entries as ``name``, with the join key as ``_key``."""
    feature_df = entries_df.filter(col("feature") == feature)
    return feature_df.select(key.alias("_key"), col("entry").alias(name))
