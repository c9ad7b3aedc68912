"""Path-based readers for batch tables, streams and raw text files with line numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullifzero,
    replace,
    url_decode,
    when,
)

from tallywatch.errors import InvalidInputError, NotFoundError
from tallywatch.operators.lookup import LookupTable
from tallywatch.operators.staging import stage
from tallywatch.sources.locations import Location
from tallywatch.sources.tables import Table

SUFFIXES = (".parquet", ".csv")
# An undeclared CSV column gets the first of these types that fits all its values, or else string.
_INFERRED_TYPES = ("bigint", "double", "timestamp_ntz")


def read_table(
    path: Location, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a Parquet or CSV file or directory (detected by suffix), or a table written by a job.

    CSV input requires a header. Columns are parsed using ``column_types``, and a malformed value
    fails the read. Only undeclared columns need an extra full scan for schema inference.
    """
    if not path.exists():
        raise NotFoundError(f"there is no table at {path}")
    if path.name.endswith(".parquet"):
        return path.spark.read.parquet(path.uri)
    if path.name.endswith(".csv"):
        return _read_csv(path, column_types or {})
    if not path.is_file() and (table := Table(path)).exists():
        return table.read()
    raise InvalidInputError(
        f"cannot read {path}: only {' and '.join(SUFFIXES)} are supported"
    )


def read_stream(
    path: Location, column_types: Mapping[str, str], max_bytes_per_trigger: int
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    if not path.exists():
        raise NotFoundError(f"there is nothing to follow at {path}")
    if path.name.endswith(".csv"):
        raise InvalidInputError(
            f"cannot follow {path}: streams are read from Parquet files"
        )
    # The file source requires a directory or glob, so wrap a single file name in a one-item glob.
    uri = (
        path.uri.removesuffix(path.name) + f"{{{path.name}}}"
        if path.is_file()
        else path.uri
    )
    reader = path.spark.readStream.schema(_to_ddl_schema(column_types))
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(uri)


def read_lines(input_dir: Location, pattern: str) -> DataFrame:
    """Read files matching a glob pattern as rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel splits. Each task numbers its lines locally, and the numbers
    are then offset by the line counts of the file's preceding splits, which avoids sorting the lines.
    """
    if not input_dir.exists():
        raise NotFoundError(f"there is no folder {input_dir}")
    text_df = input_dir.spark.read.text(input_dir.uri, pathGlobFilter=pattern)
    # Spark URI-encodes the file name. Escape "+" so that url_decode does not turn it into a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines_df = stage(
        text_df.select(
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - col("last_serial")).alias("shift")
    )
    return (
        LookupTable(stage(offsets_df), ["file_name", "split"])
        .join(lines_df)
        .select(
            "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
        )
    )


def _read_csv(path: Location, column_types: Mapping[str, str]) -> DataFrame:
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    raw_df = path.spark.read.csv(path.uri, **options)
    if undeclared_cols := [name for name in raw_df.columns if name not in column_types]:
        inferred_types = raw_df.agg(
            *[_infer_narrowest_type(col(f"`{name}`")) for name in undeclared_cols]
        ).first()
        column_types = {**column_types, **dict(zip(undeclared_cols, inferred_types))}
    schema = _to_ddl_schema({name: column_types[name] for name in raw_df.columns})
    return path.spark.read.csv(path.uri, schema=schema, **options)


def _infer_narrowest_type(column: Column) -> Column:
    candidate_types = [
        when(count(column.try_cast(data_type)) == nullifzero(count(column)), data_type)
        for data_type in _INFERRED_TYPES
    ]
    return coalesce(*candidate_types, lit("string"))


def _to_ddl_schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
