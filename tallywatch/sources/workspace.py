"""Resolution of a job's input and output locations."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywatch.functions.draws import RandomStream
from tallywatch.settings import Settings
from tallywatch.sources.locations import Location, get_shared_folder
from tallywatch.sources.readers import SUFFIXES, read_stream, read_table
from tallywatch.sources.tables import Table

log = logging.getLogger(__name__)

# Data types of the input columns other than the contact key, features and target.
FEED_TYPES = {
    "batch_id": "bigint",
    "contacted_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "reported_at": "timestamp_ntz",
    "registered_at": "timestamp_ntz",
    "model_id": "bigint",
    "scored_at": "timestamp_ntz",
    "y_pred_proba": "double",
    "y_true": "int",
    "note": "string",
}


class Workspace:
    """Access by name to the inputs in a data directory and the tables in an output directory."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.data = Location(spark, data_dir)
        self.settings = settings
        # Lineage metadata for the job's results, stored with every report and run log entry.
        self.provenance: dict[str, Any] = {}
        self._run_id = uuid.uuid4().hex

    @cached_property
    def output(self) -> Location:
        """The configured output directory, defaulting to a new one on the shared file system."""
        if self.settings.output_dir:
            return Location(self.spark, self.settings.output_dir)
        run_dir = get_shared_folder(self.spark) / "runs" / self._run_id
        log.info("no output_dir is configured; any output goes to %s", run_dir)
        return run_dir

    @property
    def draws(self) -> RandomStream:
        """A per-contact random number generator based on the configured key and seed."""
        return RandomStream([self.settings.roles.key], self.settings.seed)

    def locate(self, name: str) -> Location:
        """Resolve an input path from settings, falling back to ``<name>.parquet`` or ``<name>.csv``."""
        if name in self.settings.inputs:
            return Location(self.spark, self.settings.inputs[name])
        candidates = [self.data / f"{name}{suffix}" for suffix in SUFFIXES]
        return next((path for path in candidates if path.exists()), candidates[0])

    def has(self, name: str) -> bool:
        """Return whether the named input exists."""
        return self.locate(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the named input as a batch DataFrame."""
        return read_table(self.locate(name), self._types)

    def stream(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns of an input as a stream, using their declared types."""
        column_types = {column: self._types[column] for column in columns}
        return read_stream(
            self.locate(name),
            column_types,
            self.settings.streaming.max_bytes_per_trigger,
        )

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the named table in the output directory."""
        return Table(
            self.output / name, partition_by, self.settings.remove_own_superseded
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the ``reports/<name>`` table with ``df`` and read it back."""
        return self.table(f"reports/{name}").replace(df, **self.provenance)

    def record(self, job: str, **details: Any) -> None:
        """Append an entry to the run log."""
        now = datetime.now(UTC)
        details = self.provenance | details
        entry = json.dumps(
            {"job": job, "logged_at": now.isoformat(), "details": details}
        )
        log_file = (
            self.output
            / "run_log"
            / f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        )
        log_file.write_text(entry + "\n")
        log.info("%s", entry)

    def run_log(self) -> DataFrame:
        """Read all run log entries, with ``details`` as a JSON string."""
        schema = "job string, logged_at timestamp, details string"
        return self.spark.read.json((self.output / "run_log").uri, schema=schema)

    @property
    def _types(self) -> Mapping[str, str]:
        return {**FEED_TYPES, **self.settings.roles.types}
