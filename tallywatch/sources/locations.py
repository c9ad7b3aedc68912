"""Path utilities for any Spark-supported file system: local, HDFS or an object store."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, unix_millis, xxhash64

from tallywatch.errors import InvalidInputError

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class Location:
    """A file or directory accessed through the Hadoop ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._path)

    def children(self) -> list[Location]:
        """List the directory's entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string, since long-running streams have large listings.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [
            self / path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        ]

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds (file system clock), or None if missing."""
        statuses = self._file_system.globStatus(self._path)
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def files(self, pattern: str | None = None) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of each data file.

        With a glob pattern, only matching top-level files are listed; otherwise listing is recursive.
        """
        options = (
            {"pathGlobFilter": pattern} if pattern else {"recursiveFileLookup": True}
        )
        return self.spark.read.load(self.uri, "binaryFile", **options).drop("content")

    def signature(self, pattern: str | None = None) -> str:
        """Return a fingerprint that changes if any of :meth:`files` is added, deleted or modified."""
        if self.is_file():
            return f"{self}:{self.size()}:{self.modified_at()}"
        return f"{self}:{ListingFingerprint.of(self.files(pattern)).digest}"

    def read_text(self) -> str:
        """Read a small file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating parent directories as needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, creating parent directories as needed."""
        stream = self._file_system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryLocation(Location):
    """A new, uniquely named path in a directory. These are the only paths the library deletes."""

    def __init__(self, parent_dir: Location, prefix: str = ""):
        super().__init__(parent_dir.spark, f"{parent_dir}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the Spark application exits."""
        self._file_system.deleteOnExit(self._path)


class ListingFingerprint(NamedTuple):
    """A file listing's order-independent ``digest`` and ``newest`` modification time in epoch ms."""

    digest: str
    newest: int

    @classmethod
    def of(cls, files_df: DataFrame) -> ListingFingerprint:
        """Compute the fingerprint of a :meth:`Location.files` listing."""
        row_hash = xxhash64(*files_df.columns)
        max_mtime = unix_millis(F.max("modificationTime"))
        count, digest, max_mtime = files_df.agg(
            F.count("*"), bit_xor(row_hash), max_mtime
        ).first()
        return cls(f"{count}:{digest}", max_mtime or 0)


def get_shared_folder(spark: SparkSession) -> Location:
    """The library's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it gets a temporary folder instead.
    Afterwards ``DataFrame.checkpoint`` is ready for use.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise InvalidInputError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallywatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir) / "tallywatch"
