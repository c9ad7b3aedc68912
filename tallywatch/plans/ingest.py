"""Jobs that ingest and inspect the raw CSV exports.

They read the ``raw_lines`` table, or read the files directly if ``raw_dir`` is configured.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, when

from tallywatch.errors import NotFoundError
from tallywatch.functions.text import matches_glob
from tallywatch.operators import csv_records
from tallywatch.operators.staging import repartition_small_scan
from tallywatch.settings import DEFAULT_SETTINGS, Settings
from tallywatch.sources.locations import Location
from tallywatch.sources.readers import read_lines
from tallywatch.sources.workspace import Workspace


@dataclass(frozen=True)
class IngestResult:
    """The stored output of an ingestion run. ``origin`` is the signature of its source files."""

    accepted: DataFrame
    rejected: DataFrame
    summary: dict[str, Any]
    origin: str


def ingest_train_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the raw training files into one typed table and quarantine malformed lines.

    Returns one row per accepted line, keyed by file name and line number. Each file is parsed using
    its own header. Lines are rejected for invalid quoting, a wrong field count, a missing id or a
    type mismatch; implausible values and duplicates are kept.
    """
    return ingest(Workspace(spark, data_dir, settings)).accepted


def rejected_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rejected raw training lines with their rejection reasons, so they can be fixed."""
    return ingest(Workspace(spark, data_dir, settings)).rejected


def csv_schema_inference(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer each raw file's column types and roles to detect schema drift.

    Returns one row per file and header position, inferred from all of the file's well-formed lines.
    """
    lines = _read_raw_lines(Workspace(spark, data_dir, settings), "*")
    return csv_records.infer_schemas(lines, settings.roles.by_column)


def many_no_by_file(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count ``many_no`` values per raw CSV file, showing the files where it defaults to 0.

    Returns one row per file and score. ``columns_missing`` marks files that lack a flag column.
    """
    lines = _read_raw_lines(Workspace(spark, data_dir, settings), "*.csv")
    return csv_records.count_many_no(lines, settings.roles.flags)


def ingest(workspace: Workspace) -> IngestResult:
    """Parse the matching raw files into the ``ingested`` table and log a summary.

    Typed rows go to the ``status=accepted`` partition and rejected lines to ``status=rejected``.
    Both are written in a single pass, so they always come from the same run.
    """
    roles = workspace.settings.roles
    pattern = workspace.settings.raw_pattern
    if not (source := _resolve_raw_source(workspace)).exists():
        raise NotFoundError(f"there is no folder or table of raw files at {source}")
    # Compute the signature first so that a file modified mid-read is detected on the next run.
    source_signature = (
        f"{source.signature(pattern if workspace.settings.raw_dir else None)}:{pattern}"
    )
    lines = _read_raw_lines(workspace, pattern)
    if lines.isEmpty():
        raise NotFoundError(f"no file in {source} matches {pattern}")
    parsed = csv_records.parse_lines(lines, roles.types, roles.key)
    is_valid = col("reason").isNull()
    with_status = parsed.withColumns(
        {
            "line_text": when(~is_valid, col("line_text")),
            "status": when(is_valid, "accepted").otherwise("rejected"),
        }
    )
    stored = workspace.table("ingested", partition_by=["status"]).replace(with_status)
    line_keys = ["file_name", "line_no"]
    accepted = stored.filter("status = 'accepted'").select(*line_keys, *roles.types)
    rejected = stored.filter("status = 'rejected'").select(
        *line_keys, "reason", "line_text"
    )

    counts = stored.agg(
        count_if(is_valid).alias("n_ingested"),
        count_if(~is_valid & (col("line_no") > 1)).alias("n_rejected"),
        sum(count_if(is_valid & isnull(name)) for name in roles.record).alias(
            "n_missing"
        ),
    ).first()
    summary = {
        **counts.asDict(),
        "n_columns": len(roles.types),
        "column_types": roles.types,
    }
    workspace.record("ingest", **summary)
    return IngestResult(accepted, rejected, summary, source_signature)


def _resolve_raw_source(workspace: Workspace) -> Location:
    raw_dir = workspace.settings.raw_dir
    return (
        Location(workspace.spark, raw_dir) if raw_dir else workspace.locate("raw_lines")
    )


def _read_raw_lines(workspace: Workspace, pattern: str) -> DataFrame:
    if workspace.settings.raw_dir:
        return read_lines(_resolve_raw_source(workspace), pattern)
    return repartition_small_scan(
        workspace.read("raw_lines").filter(matches_glob(col("file_name"), pattern))
    )
