"""Keyed merge-on-read tables that support incremental updates without full rewrites."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from tallywatch.functions.arithmetic import safe_subtract
from tallywatch.operators.lookup import LookupTable, find_hot_keys
from tallywatch.operators.ordered import running_totals
from tallywatch.operators.staging import get_rows_per_task, stage
from tallywatch.sources.tables import REVISION_COLUMN, Commit, Table, newest_revision

COMPACT_AFTER = 16
_COMPACTION_SIZE_RATIO = 4
_MAX_KEY_RANGES = 256
_PAGE_ROWS = 1000


class ChangeSet(NamedTuple):
    """Merged rows for the affected keys, before and after an update."""

    before: DataFrame
    after: DataFrame


class MergeOnReadTable:
    """A table whose delta commits are combined by ``merge`` at read time.

    ``merge`` reduces rows to one per key. Like sum or max, it must give the same result on
    pre-merged rows as on the original rows. Deltas are compacted as they accumulate.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        **details: Any,
    ):
        self.table = table
        self.keys = list(keys)
        self.merge = merge
        self.details = details

    def read(self) -> DataFrame:
        """Return the merged rows of the current snapshot."""
        commits = self.table.live()
        read_fn = self.table.read_commits if self._are_merged(commits) else self._merged
        return read_fn(commits).drop(REVISION_COLUMN)

    def add(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append a delta and read it back. The write is idempotent per commit ``number``."""
        number = self.table.next_number() if number is None else number
        self.compact(COMPACT_AFTER, before=number)
        delta_df = self._increment(df, number)
        return self.table.append(delta_df, number, **self.details).drop(REVISION_COLUMN)

    def compact(self, min_commits: int = 2, before: float = math.inf) -> None:
        """Compact the latest commits into one if at least ``min_commits`` are eligible.

        A commit much larger than all later commits combined is skipped until they reach a
        comparable size, so small deltas do not trigger a rewrite of a large table.
        """
        commits = self.table.live(before)
        sizes = [commit.folder.size() for commit in commits]
        while commits and sizes[0] > _COMPACTION_SIZE_RATIO * sum(sizes[1:]):
            del commits[0], sizes[0]
        if len(commits) >= min_commits:
            merged_df = self._arranged(self._merged(commits))
            self.table.write(
                merged_df, commits[0].first, commits[-1].number, **self.details
            )

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame | None:
        """Look up merged rows by key in the snapshot preceding commit ``before``.

        ``keys_df`` holds a prefix of the key columns, the first of which must be an integer. Only
        the ranges covering those keys are scanned. Returns None if there are no earlier commits.
        """
        if not (prior_commits := self.table.live(before)):
            return None
        lookup_df = stage(keys_df.distinct())
        pruned_df = self.table.read_commits(prior_commits).filter(
            _build_key_range_predicate(lookup_df, self.keys[0])
        )
        return self.merge(
            LookupTable(lookup_df, lookup_df.columns).join(pruned_df, "left_semi")
        )

    def update(self, df: DataFrame, number: int, scope: Sequence[str]) -> ChangeSet:
        """Append delta ``number`` and return the affected groups before and after the update.

        ``scope`` lists the leading key columns that identify a group. Replaying an update, as
        happens after a stream restart, returns the same result.
        """
        delta_df = self.add(df, number)
        if (existing_df := self.matching(delta_df.select(*scope), number)) is None:
            return ChangeSet(delta_df.limit(0), delta_df)
        before_df = stage(existing_df)
        return ChangeSet(before_df, stage(self.merge(before_df.unionByName(delta_df))))

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        return self.merge(self.table.read_commits(commits))

    def _increment(self, df: DataFrame, number: int) -> DataFrame:
        return self._arranged(self.merge(df))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.keys)

    def _are_merged(self, commits: Sequence[Commit]) -> bool:
        return len(commits) == 1


class IndexedTable(MergeOnReadTable):
    """A merge-on-read table optimized for point lookups.

    Files are range-partitioned by key and use small pages, so Parquet statistics limit a lookup to
    about one page per key and commit, regardless of history size.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]
    ):
        options = {"parquet.page.row.count.limit": _PAGE_ROWS}
        super().__init__(table, keys, merge, parquet_options=options)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return super()._arranged(df.repartitionByRange(*self.keys))


class AppendLogTable(MergeOnReadTable):
    """A table for wide rows that appends deltas as is and merges only on read or compaction.

    A task buffers its entire input when shuffling or aggregating wide rows, so files and the tasks
    on both sides of the shuffle are sized by row count rather than by compressed bytes.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]
    ):
        options = {"maxRecordsPerFile": get_rows_per_task(table.folder.spark)}
        super().__init__(table, keys, merge, parquet_options=options)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        spark = self.table.folder.spark
        stored_df = self.table.read_commits(commits)
        num_partitions = math.ceil(stored_df.count() / get_rows_per_task(spark))
        if num_partitions <= 1:
            return self.merge(stored_df)
        df = self.table.read_by_file(commits)
        hot_keys_df = broadcast(find_hot_keys(stored_df, self.keys))
        if not hot_keys_df.isEmpty():
            # Pre-aggregate hot keys map-side, since each has too many rows for a single task.
            is_hot_key = struct(*self.keys) == col("_hot_key")
            preaggregated_df = self.merge(df.join(hot_keys_df, is_hot_key, "left_semi"))
            df = df.join(hot_keys_df, is_hot_key, "left_anti").unionByName(
                preaggregated_df
            )
        num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
        return self.merge(df.repartition(num_partitions, *self.keys))

    def _increment(self, df: DataFrame, number: int) -> DataFrame:
        return df

    def _are_merged(self, commits: Sequence[Commit]) -> bool:
        return len(commits) == 1 and commits[0].first < commits[0].number


class CounterTable(MergeOnReadTable):
    """A merge-on-read table that sums all non-key columns by key."""

    def __init__(self, table: Table, keys: Sequence[str]):
        super().__init__(table, keys, self._sum)

    def _sum(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)


class UpsertTable(MergeOnReadTable):
    """A merge-on-read table where the latest write for a key replaces all its earlier rows."""

    def __init__(self, table: Table, keys: Sequence[str]):
        super().__init__(
            table, keys, partial(newest_revision, keys=keys), upsert_keys=list(keys)
        )

    def _increment(self, df: DataFrame, number: int) -> DataFrame:
        return self._arranged(
            df.withColumn(REVISION_COLUMN, lit(number).cast("bigint"))
        )


def _build_key_range_predicate(keys: DataFrame, column: str) -> str:
    """Build a SQL predicate covering all keys that can be pushed down for Parquet page skipping.

    Small key sets are matched exactly. Larger sets are covered by a bounded number of ranges, split
    at the widest gaps, so a late-arriving key among many recent ones still gets its own range.
    """
    values_df = keys.select(col(column).alias("key")).dropna()
    ranges = [
        (value, value)
        for (value,) in values_df.distinct().limit(_MAX_KEY_RANGES + 1).collect()
    ]
    if len(ranges) > _MAX_KEY_RANGES:
        lagged_df = running_totals(values_df, [], ["key"], carried=["key"]).select(
            "key", "key_before"
        )
        gap = safe_subtract(col("key").cast("bigint"), col("key_before"))
        widest_gaps_df = lagged_df.orderBy(gap.desc_nulls_first()).limit(
            _MAX_KEY_RANGES
        )
        starts, previous_keys = zip(*sorted(widest_gaps_df.collect()))
        ranges = list(
            zip(starts, [*previous_keys[1:], values_df.agg(F.max("key")).first()[0]])
        )

    def build_predicate(ranges: list[tuple[int, int]]) -> str:
        """Nest the range checks so that each row is evaluated by binary search."""
        bounds = f"`{column}` >= {ranges[0][0]}L AND `{column}` <= {ranges[-1][1]}L"
        mid = len(ranges) // 2
        return (
            f"{bounds} AND ({build_predicate(ranges[:mid])} OR {build_predicate(ranges[mid:])})"
            if mid
            else bounds
        )

    return build_predicate(sorted(ranges)) if ranges else "false"
