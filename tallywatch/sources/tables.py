"""Versioned output storage with atomic commits.

Each write goes to a new numbered subdirectory, a *commit*, which becomes visible once its commit
marker is written. A failed job leaves the previous snapshot readable, a job can read a table while
replacing it, and nothing is overwritten. A directory is only ever deleted by the run that wrote it.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from tallywatch.errors import InvalidInputError, NotFoundError
from tallywatch.sources.locations import Location, TemporaryLocation

REVISION_COLUMN = "_revision"
_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")
_DETAILS_FILE = "_details.json"
_COMMIT_MARKER_FILE = "_SEALED"


@dataclass(frozen=True)
class Commit:
    """A single write that covers and supersedes the commits numbered ``first`` to ``number``."""

    first: int
    number: int
    folder: Location

    @cached_property
    def details(self) -> dict[str, Any]:
        """The commit metadata recorded by the writer."""
        return json.loads((self.folder / _DETAILS_FILE).read_text())

    def is_sealed(self) -> bool:
        """Return whether the commit marker exists, meaning the write completed."""
        return (self.folder / _COMMIT_MARKER_FILE).exists()


class CommitStore:
    """A directory of commits that supports a single writer at a time.

    With ``remove_own``, commits written by this instance are deleted once superseded.
    """

    def __init__(self, base_dir: Location, remove_own: bool = False):
        self.folder = base_dir
        self.remove_own = remove_own
        self._own: dict[str, TemporaryLocation] = {}

    def exists(self) -> bool:
        """Return whether the store has at least one completed commit."""
        return bool(self.live())

    def live(self, before: float = math.inf) -> list[Commit]:
        """Return the commits in the latest snapshot, optionally prior to ``before``, oldest first."""
        live_commits = []
        for commit in sorted(
            self._listed(), key=lambda commit: (-commit.number, commit.first)
        ):
            if commit.number < before and commit.is_sealed():
                live_commits.append(commit)
                before = commit.first
        return live_commits[::-1]

    def version(self, number: int | None = None) -> Commit:
        """Return the completed commit with the given number, or the latest by default."""
        live_commits = self.live() if number is None else self.live(before=number + 1)
        if not live_commits or number not in (None, live_commits[-1].number):
            raise NotFoundError(f"version {number or 0} is not stored in {self.folder}")
        return live_commits[-1]

    def versions(self) -> Iterator[Commit]:
        """Iterate over the completed commits still in storage, newest first."""
        return filter(
            Commit.is_sealed, sorted(self._listed(), key=lambda commit: -commit.number)
        )

    def superseded(self) -> list[Location]:
        """Return the commit directories that a retention job can safely delete.

        Excludes in-progress writes and any commit needed by the current snapshot or by the
        previous one, which a restarted stream reads.
        """
        latest = self.next_number() - 1
        retained_names = {
            commit.folder.name for commit in (*self.live(), *self.live(before=latest))
        }
        older_dirs = [
            commit.folder for commit in self._listed() if commit.number < latest
        ]
        return [
            commit_dir
            for commit_dir in older_dirs
            if commit_dir.name not in retained_names
        ]

    def next_number(self) -> int:
        """Return the latest completed commit number plus one, or 0 if there is none."""
        return max((commit.number + 1 for commit in self.live()), default=0)

    def commit(
        self,
        write_fn: Callable[[Location], dict[str, Any]],
        first: int = 0,
        number: int | None = None,
    ) -> Commit:
        """Run ``write_fn`` on a new directory, save the returned metadata and write the marker."""
        number = self.next_number() if number is None else number
        commit_dir = TemporaryLocation(self.folder, prefix=f"{first:08d}-{number:08d}-")
        (commit_dir / _DETAILS_FILE).write_text(json.dumps(write_fn(commit_dir)))
        (commit_dir / _COMMIT_MARKER_FILE).write_text("")
        if self.remove_own:
            self._own[commit_dir.name] = commit_dir
            for name in self._own.keys() & {
                old_dir.name for old_dir in self.superseded()
            }:
                self._own.pop(name).remove()
        return Commit(first, number, commit_dir)

    def _listed(self) -> list[Commit]:
        return [
            Commit(int(match[1]), int(match[2]), child)
            for child in self.folder.children()
            if (match := _COMMIT_NAME_PATTERN.fullmatch(child.name))
        ]


class Table(CommitStore):
    """A table that stores each commit as a plain Parquet directory."""

    def __init__(
        self,
        base_dir: Location,
        partition_by: Sequence[str] = (),
        remove_own: bool = False,
    ):
        super().__init__(base_dir, remove_own)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the current snapshot, keeping only the latest revision per key for upserted rows."""
        commits = self.live()
        df = self.read_commits(commits)
        if len(commits) > 1 and (keys := commits[-1].details.get("upsert_keys")):
            df = newest_revision(df, keys)
        return df.drop(REVISION_COLUMN)

    def replace(self, rows: DataFrame, **details: Any) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        return self.write(rows, 0, self.next_number(), **details)

    def append(
        self, rows: DataFrame, number: int | None = None, **details: Any
    ) -> DataFrame:
        """Append ``rows`` and read them back. Replaying the latest ``number`` writes nothing."""
        next_number = self.next_number()
        number = next_number if number is None else number
        if number == next_number - 1:
            return self.read_commits([self.version()])
        if number < next_number:
            raise InvalidInputError(
                f"{self.folder} is already past write {number}; was a checkpoint lost?"
            )
        return self.write(rows, number, number, **details)

    def write(
        self, rows: DataFrame, first: int, number: int, **details: Any
    ) -> DataFrame:
        """Write ``rows`` as one commit covering ``first`` to ``number`` and read them back."""

        def write_parquet(commit_dir: Location) -> dict[str, Any]:
            writer = rows.write.options(**details.get("parquet_options", {}))
            writer.parquet(commit_dir.uri, partitionBy=self.partition_by or None)
            return {
                "schema": rows.schema.jsonValue(),
                "partition_by": self.partition_by,
                **details,
            }

        return self.read_commits([self.commit(write_parquet, first, number)])

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits into a single DataFrame."""
        if not commits:
            raise NotFoundError(f"no complete table is stored in {self.folder}")
        details = commits[-1].details
        schema = StructType.fromJson(details["schema"])
        reader = self.folder.spark.read.schema(schema)
        paths = [commit.folder.uri for commit in commits]
        if not details["partition_by"]:
            return reader.parquet(*paths)
        # Spark's partition discovery supports only one root directory per read.
        return reduce(DataFrame.unionByName, map(reader.parquet, paths)).select(
            *schema.names
        )

    def read_by_file(self, commits: Sequence[Commit]) -> DataFrame:
        """Read commits like :meth:`read_commits`, with at most one file per task."""
        # File bin-packing is only configurable per session, so the scan uses a separate session.
        spark = self.folder.spark
        scan_session = self.folder.spark.newSession()
        for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
            scan_session.conf.set(name, value)
        max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        scan_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
        scan_df = Table(Location(scan_session, self.folder.uri)).read_commits(commits)
        # A union inherits its left side's session, so the result belongs to the caller's session.
        return self.read_commits(commits).limit(0).unionByName(scan_df)


def find_commit_stores(root: Location) -> Iterator[CommitStore]:
    """Recursively find all tables and model stores under a directory."""
    subdirs = [child for child in root.children() if not child.is_file()]
    if any(_COMMIT_NAME_PATTERN.fullmatch(subdir.name) for subdir in subdirs):
        yield CommitStore(root)
    else:
        for subdir in subdirs:
            yield from find_commit_stores(subdir)


def newest_revision(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with the highest ``REVISION_COLUMN`` value for each key."""
    revision_rank = rank().over(
        Window.partitionBy(*keys).orderBy(desc(REVISION_COLUMN))
    )
    return rows.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")
